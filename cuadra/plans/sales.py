"""Sales queries over a folder of landed tables.

Each function takes ``(spark, data_dir)`` where ``data_dir`` holds the
``ventas_raw`` (one row per drop-file line), ``drop_files`` (the manifest),
``productos_raw`` and ``conteo_esperado`` Parquet tables, and returns a lazy
DataFrame. The shared steps (bronze with lineage, strict validation, silver)
are plain functions, so every query is one logical plan that Catalyst
optimises end to end, pruning the columns each query does not use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.parsing import money_value
from cuadra.functions.text import standard_category, standard_code, standard_text
from cuadra.operators import cleaning, metrics, quality, reviews
from cuadra.operators.validation import validate, validate_first_failure, validate_mask
from cuadra.sources.manifest import batch_fingerprint as _fingerprint
from cuadra.sources.manifest import conform_report, drop_manifest as _manifest
from cuadra.plans import jobs
from cuadra.plans.report import report_figures, sales_report
from cuadra.session import scratch_dir, stored_once
from cuadra.sources.tables import read_table, write_text_file

MERGE_CUTOFF = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


# ---- shared steps -----------------------------------------------------------

def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ventas_raw")


def files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drop_files")


def bronze(spark: SparkSession, data_dir: str, with_rank: bool = False) -> DataFrame:
    return cleaning.lineage_rows(lines(spark, data_dir), files(spark, data_dir), with_rank)


def validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate(bronze(spark, data_dir), "strict")


def silver_from(bronze_rows: DataFrame) -> DataFrame:
    return cleaning.dedupe_latest(cleaning.typed_sales(validate(bronze_rows, "strict")))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_from(bronze(spark, data_dir))


def _arrived_split(spark: SparkSession, data_dir: str, before: bool) -> DataFrame:
    b = bronze(spark, data_dir)
    cut = F.col("_ingest_ts") < F.lit(MERGE_CUTOFF)
    return b.filter(cut if before else ~cut)


# ---- manifest and lineage ---------------------------------------------------

def drop_manifest(spark, data_dir):
    return _manifest(files(spark, data_dir), lines(spark, data_dir))


def batch_fingerprint(spark, data_dir):
    return _fingerprint(files(spark, data_dir))


def lineage_rows(spark, data_dir):
    cols = [*cleaning.BRONZE_FIELDS, "_source_file", "_line", "_ingest_ts", "_batch_id", "_rank"]
    return bronze(spark, data_dir, with_rank=True).select(*cols)


def conform_columns(spark, data_dir):
    return conform_report(files(spark, data_dir))


# ---- validation -------------------------------------------------------------

def _validation_cols(df: DataFrame, with_reasons: bool = True) -> DataFrame:
    cols = ["_source_file", "_line", "_valid"] + (["_reasons", "_reason"] if with_reasons else [])
    return df.select(*cols)


def validate_strict(spark, data_dir):
    return _validation_cols(validate(lines(spark, data_dir), "strict"))


def validate_basic(spark, data_dir):
    return _validation_cols(validate(lines(spark, data_dir), "basic"))


def validate_first_failure_q(spark, data_dir):
    return validate_first_failure(lines(spark, data_dir)).select(
        "_source_file", "_line", "_valid", "_reason")


def validate_mask_q(spark, data_dir):
    return validate_mask(lines(spark, data_dir)).select("_source_file", "_line", "_valid")


def domain_check(spark, data_dir):
    return validate(lines(spark, data_dir), "domain").select(
        "_source_file", "_line", "_valid", "_reasons")


def parse_money(spark, data_dir):
    texts = lines(spark, data_dir).select(F.col("precio_unitario").alias("precio_text")) \
        .filter(F.col("precio_text").isNotNull()).distinct()
    return texts.select("precio_text", money_value("precio_text").alias("value"))


def standardize_text(spark, data_dir):
    raw = lines(spark, data_dir)
    cat = read_table(spark, data_dir, "productos_raw")
    parts = [
        raw.select(F.lit("id_cliente").alias("field"), F.col("id_cliente").alias("raw")),
        raw.select(F.lit("id_producto").alias("field"), F.col("id_producto").alias("raw")),
        raw.select(F.lit("nombre_producto").alias("field"), F.col("nombre_producto").alias("raw")),
        cat.select(F.lit("categoria").alias("field"), F.col("categoria").alias("raw")),
    ]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    values = values.filter(F.col("raw").isNotNull()).distinct()
    f = F.col("field")
    std = (F.when(f.isin("id_cliente", "id_producto"), standard_code(F.col("raw")))
           .when(f == "categoria", standard_category(F.col("raw")))
           .otherwise(standard_text(F.col("raw"))))
    return values.select("field", "raw", std.alias("standard"))


# ---- bronze to silver -------------------------------------------------------

def typed_sales(spark, data_dir):
    return cleaning.typed_sales(validated(spark, data_dir)).drop("_batch_id")


def dedupe_latest(spark, data_dir):
    return silver(spark, data_dir)


def sales_amounts(spark, data_dir):
    return cleaning.sales_amounts(silver(spark, data_dir))


def quarantine_rows(spark, data_dir):
    """The rejected lines, after writing them to a new quarantine folder as CSV files and as a table."""
    return jobs.write_quarantine(validated(spark, data_dir), scratch_dir(spark, "quarantine"))


# ---- gold metrics -----------------------------------------------------------

def sales_kpis(spark, data_dir):
    return metrics.sales_kpis(silver(spark, data_dir))


def sales_kpis_distinct(spark, data_dir):
    return metrics.sales_kpis_distinct(silver(spark, data_dir))


def period_bounds(spark, data_dir):
    return metrics.period_bounds(silver(spark, data_dir))


def daily_sales(spark, data_dir):
    """The gold daily view, registered as ``ventas_diarias`` over the silver rows."""
    silver(spark, data_dir).createOrReplaceTempView("clean_ventas")
    spark.sql("""CREATE OR REPLACE TEMP VIEW ventas_diarias AS
                 SELECT fecha, CAST(SUM(unidades * precio_unitario) AS DECIMAL(38,5)) AS importe_total,
                        COUNT(*) AS lineas
                 FROM clean_ventas GROUP BY fecha""")
    return spark.table("ventas_diarias")


def daily_summary(spark, data_dir):
    return metrics.daily_summary(silver(spark, data_dir))


def daily_customers(spark, data_dir):
    return metrics.daily_customers(silver(spark, data_dir))


def daily_customers_approx(spark, data_dir):
    return metrics.daily_customers_approx(silver(spark, data_dir))


def product_revenue(spark, data_dir):
    return metrics.product_revenue(silver(spark, data_dir))


def sales_profile(spark, data_dir):
    return metrics.sales_profile(silver(spark, data_dir))


def sales_profile_approx(spark, data_dir):
    return metrics.sales_profile_approx(silver(spark, data_dir))


def monthly_sales(spark, data_dir):
    return metrics.monthly_sales(silver(spark, data_dir))


def customer_average(spark, data_dir):
    return metrics.customer_average(silver(spark, data_dir))


def count_above_cap(spark, data_dir):
    return metrics.count_above_cap(silver(spark, data_dir))


def top_products(spark, data_dir):
    return metrics.top_products(silver(spark, data_dir))


def top_products_units(spark, data_dir):
    return metrics.top_products(silver(spark, data_dir), cap=None, with_units=True)


def leading_product(spark, data_dir):
    s = silver(spark, data_dir)
    return metrics.leading_product(s)


def latest_days(spark, data_dir):
    return metrics.latest_days(metrics.daily_summary(silver(spark, data_dir)))


def share_of_top(spark, data_dir):
    return metrics.share_of_top(metrics.top_products(silver(spark, data_dir)))


def share_of_total(spark, data_dir):
    return metrics.share_of_total(silver(spark, data_dir))


def top_product_shares_after_cleaning(spark, data_dir):
    """Raw drop lines to the five best-selling products and their share of the five.

    validate -> quarantine split -> type -> latest version per key -> amount ->
    price cap -> top five -> share of the subtotal.
    """
    return share_of_top(spark, data_dir)


def weekly_change(spark, data_dir):
    return metrics.weekly_change(silver(spark, data_dir))


def daily_extremes(spark, data_dir):
    return metrics.daily_extremes(metrics.daily_sales(silver(spark, data_dir)))


# ---- quality ----------------------------------------------------------------

def layer_counts(spark, data_dir):
    return quality.layer_counts(validated(spark, data_dir))


def file_counts(spark, data_dir):
    return quality.file_counts(validate(lines(spark, data_dir), "strict"))


def quarantine_rate(spark, data_dir):
    return quality.quarantine_rate(validate(lines(spark, data_dir), "strict"))


def reason_counts(spark, data_dir):
    return quality.reason_counts(validate(lines(spark, data_dir), "strict"))


def top_reasons(spark, data_dir):
    return quality.top_reasons(reason_counts(spark, data_dir))


def daily_vs_expected(spark, data_dir):
    return quality.daily_vs_expected(bronze(spark, data_dir),
                                     read_table(spark, data_dir, "conteo_esperado"))


def batch_quality_summary(spark, data_dir):
    return quality.batch_quality_summary(validated(spark, data_dir))


# ---- changes over time --------------------------------------------------------

def weekly_product_movers(spark, data_dir):
    return reviews.weekly_product_movers(silver(spark, data_dir))


def quarantine_trend(spark, data_dir):
    return reviews.quarantine_trend(validated(spark, data_dir))


def redelivered_files(spark, data_dir):
    return reviews.redelivered_files(lines(spark, data_dir), files(spark, data_dir))


def month_close_changes(spark, data_dir):
    return reviews.month_close_changes(cleaning.typed_sales(validated(spark, data_dir)))


def sales_history_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the change history of every sale to ``out`` and return it as read back."""
    out = out or scratch_dir(spark, "sales-history")
    reviews.sale_versions(cleaning.typed_sales(validated(spark, data_dir))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def saved_report_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Save the sales report as a Markdown file at ``path`` and return the figures read back from it."""
    path = path or scratch_dir(spark, "informe") + ".md"
    checked = validated(spark, data_dir)
    clean = stored_once(cleaning.dedupe_latest(cleaning.typed_sales(checked)))
    write_text_file(spark, path, sales_report(clean, checked))
    return report_figures(spark, path)
