"""The drop-file manifest: batch ids, processing order and per-file facts.

The manifest has one row per delivered file. It is small next to the lines
(one row per file), but it still grows with the number of files, so nothing
here gathers it on the driver: ranks are computed with a distributed sort
and joins to line tables are left to adaptive execution, which broadcasts
the manifest only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.functions.text import trim_blanks
from cuadra.operators.ranking import global_rank

SALE_FIELDS = ["fecha", "id_cliente", "id_producto", "nombre_producto", "unidades",
               "precio_unitario"]


def _hint_supplied() -> F.Column:
    hint = trim_blanks("batch_hint")
    return hint.isNotNull() & (hint != "")


def batch_id_column() -> F.Column:
    """Stable batch id of a manifest row: the supplied hint, else SHA-256 of name|bytes|mtime.

    The id depends only on the file's own row, so a re-delivery under another
    name gets a new id and re-running never changes an id.
    """
    digest = F.sha2(F.concat_ws("|", F.col("file_name"), F.col("n_bytes").cast("string"),
                                F.unix_micros("modified").cast("string")), 256)
    return F.when(_hint_supplied(), trim_blanks("batch_hint")).otherwise(digest)


def batch_fingerprint(files: DataFrame) -> DataFrame:
    """Batch id per file and whether it was supplied or fingerprinted."""
    return files.select(
        "file_name", batch_id_column().alias("_batch_id"),
        F.when(_hint_supplied(), F.lit("supplied")).otherwise(F.lit("fingerprint")).alias("source"))


def file_lineage(files: DataFrame) -> DataFrame:
    """Per-file lineage attached to every line: ingest time, batch id and sender."""
    return files.select("file_name", F.col("arrived").alias("_ingest_ts"), "emisor", "fmt",
                        batch_id_column().alias("_batch_id"))


def drop_manifest(files: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Every delivered file with its processing rank and line count.

    ``rank`` orders files by arrival, then name, then format, so later files
    win ties downstream; it is dense and unique.
    """
    ranked = global_rank(files, ["arrived", "file_name", "fmt"], "rank")
    out = ranked.select(
        "file_name", "fmt", F.col("rank").cast("bigint").alias("rank"),
        F.col("arrived").alias("_ingest_ts"),
        F.when(F.col("fmt") == "csv", F.col("header")).alias("csv_header"),
        F.when(F.col("fmt") == "csv", F.coalesce(F.array_contains("header", "nombre_producto"),
                                                 F.lit(False)))
         .otherwise(F.lit(True)).alias("has_name"),
    )
    if lines is None:
        return out
    counts = lines.groupBy(F.col("_source_file").alias("file_name")).agg(F.count("*").alias("n_lines"))
    return (out.join(counts, "file_name", "left")
               .withColumn("n_lines", F.coalesce("n_lines", F.lit(0)).cast("bigint")))


def conform_report(files: DataFrame) -> DataFrame:
    """Which expected sale columns each file lacks, which extras it has, and order changes."""
    expected = F.array(*[F.lit(c) for c in SALE_FIELDS])
    header = F.col("header")
    is_csv = F.col("fmt") == "csv"
    present_in_order = F.filter(header, lambda h: F.array_contains(expected, h))
    expected_present = F.filter(expected, lambda e: F.array_contains(header, e))
    empty = F.array().cast("array<string>")
    listed = (is_csv & header.isNotNull()) | F.col("fmt").isin("jsonl", "ndjson")
    return files.filter(listed).select(
        "file_name",
        F.when(is_csv, F.filter(expected, lambda e: ~F.array_contains(F.coalesce(header, empty), e)))
         .otherwise(empty).alias("missing"),
        F.when(is_csv, F.coalesce(F.filter(header, lambda h: ~F.array_contains(expected, h)), empty))
         .otherwise(empty).alias("extra"),
        F.when(is_csv, F.coalesce(present_in_order != expected_present, F.lit(False)))
         .otherwise(F.lit(False)).alias("reordered"),
    )
