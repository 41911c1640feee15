"""cuadra: data-quality and sales analytics on Spark DataFrames.

The library turns raw sales drop files into validated, deduplicated and merged
bronze, silver and gold tables, reports KPIs over them, and derives metadata,
link graphs, tag pages and search indexes from a Markdown notes corpus.

Every public operator is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst can push filters into scans, prune columns
and plan joins and aggregations for the cluster at hand.
"""

__version__ = "0.1.0"
