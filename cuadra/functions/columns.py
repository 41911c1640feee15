"""Evaluate expensive expressions once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_MARK = "_x_row"


def compute_once(df: DataFrame, exprs: dict[str, Column], keep: list[str] | None = None) -> DataFrame:
    """Add ``exprs`` as columns that later operators refer to instead of re-evaluating.

    Catalyst pushes a filter below the projection that defines the columns it
    tests, substituting their defining expressions, so a validity filter over
    many rules would re-run every parse inside the predicate. The projection
    here also carries a row mark (``monotonically_increasing_id``); the
    optimizer never moves a filter below a non-deterministic projection, so a
    filter that refers to the mark (see ``row_mark_kept``) is evaluated on the
    computed columns. The projection stays inside whole-stage code generation.
    """
    base = [F.col(c) for c in (keep if keep is not None else df.columns) if c != ROW_MARK]
    if df.isStreaming:
        # Row ids are not available in streaming plans; a one-row generator
        # (``inline`` of a one-element array) is the barrier there instead.
        struct = F.struct(*[c.alias(n) for n, c in exprs.items()],
                          F.lit(0).cast("long").alias(ROW_MARK))
        return df.select(*base, F.inline(F.array(struct)))
    return df.select(*base, *[c.alias(n) for n, c in exprs.items()],
                     F.monotonically_increasing_id().alias(ROW_MARK))


def row_mark_kept() -> Column:
    """Always true; ties a predicate to the row mark of ``compute_once``."""
    return F.col(ROW_MARK) >= 0
