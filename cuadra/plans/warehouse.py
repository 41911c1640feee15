"""Warehouse jobs: product dimension, sales fact, and merges into stored tables.

Each job writes its tables under an output root and returns the table as read
back. The query forms below take ``(spark, data_dir)`` and write to a fresh
folder under the session's checkpoint root, so a run never touches its input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators import catalog, merge, reviews
from cuadra.operators.cleaning import SALE_KEY
from cuadra.plans import sales
from cuadra.session import scratch_dir, stored_once
from cuadra.sources.tables import read_table

CLEAN_COLUMNS = ["fecha", "id_cliente", "id_producto", "unidades", "precio_unitario",
                 "_ingest_ts", "_source_file", "_line"]


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("anio", F.year("fecha")).withColumn("mes", F.month("fecha"))


def record_batches(spark: SparkSession, ledger_path: str, batches: DataFrame) -> None:
    """Append merged batch ids to the ledger; call only after the data write finished."""
    batches.select("_batch_id").distinct().write.mode("append").parquet(ledger_path)


def merge_clean_batch(spark: SparkSession, root: str, updates: DataFrame) -> DataFrame:
    """Upsert silver rows into the clean table under ``root`` (strictly newer wins).

    Rewrites only the year/month partitions the batch touches, then records
    the batch ids in the ledger. The batch is computed once for both.
    """
    table = os.path.join(root, "clean_ventas")
    staging = os.path.join(root, "_staging", "clean_ventas")
    rows = stored_once(_with_month(updates.select(*CLEAN_COLUMNS, "_batch_id")))
    merged = merge.merge_into_partitioned(spark, table, staging, rows.drop("_batch_id"),
                                          SALE_KEY, ["anio", "mes"], mode="upsert", computed=True)
    record_batches(spark, os.path.join(root, "ledger_merged"), rows)
    return merged


def upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored: silver of files that arrived before the cutoff; update: silver of the rest."""
    root = scratch_dir(spark, "upsert")
    stored = sales.silver_from(sales._arrived_split(spark, data_dir, before=True))
    updates = sales.silver_from(sales._arrived_split(spark, data_dir, before=False))
    merge_clean_batch(spark, root, stored)
    merged = merge_clean_batch(spark, root, updates)
    return merged.select(*CLEAN_COLUMNS)


def catalog_dimension_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Validate catalogue lines, quarantine bad ones, write the product dimension."""
    out = out or scratch_dir(spark, "catalog")
    validated = catalog.validate_catalog(read_table(spark, data_dir, "productos_raw"))
    catalog.catalog_quarantine(validated).write.mode("overwrite").parquet(
        os.path.join(out, "quarantine_productos"))
    catalog.product_dimension(validated).write.mode("overwrite").parquet(
        os.path.join(out, "dim_producto"))
    return spark.read.parquet(os.path.join(out, "dim_producto"))


def dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension as a lazy plan (no write)."""
    return catalog.product_dimension(
        catalog.validate_catalog(read_table(spark, data_dir, "productos_raw")))


def fact_from(silver: DataFrame, dim: DataFrame) -> DataFrame:
    return catalog.sales_fact(silver, dim)


def sales_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table partitioned by sale date; orphans quarantined; reruns replace by key."""
    out = scratch_dir(spark, "fact")
    dim = catalog_dimension_job(spark, data_dir, out)
    silver = sales.silver(spark, data_dir)
    catalog.catalog_orphans(silver, dim).write.mode("overwrite").parquet(
        os.path.join(out, "quarantine_huerfanos"))
    fact = fact_from(silver, dim)
    table = os.path.join(out, "fact_ventas")
    return merge.merge_into_partitioned(spark, table, os.path.join(out, "_staging"), fact, SALE_KEY, ["fecha"],
                                        mode="replace")


def catalog_orphans(spark, data_dir):
    return catalog.catalog_orphans(sales.silver(spark, data_dir), dimension(spark, data_dir))


def fact(spark, data_dir):
    return fact_from(sales.silver(spark, data_dir), dimension(spark, data_dir))


def fact_replace_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = dimension(spark, data_dir)
    stored = fact_from(sales.silver_from(sales._arrived_split(spark, data_dir, True)), dim)
    batch = fact_from(sales.silver_from(sales._arrived_split(spark, data_dir, False)), dim)
    return merge.replace_by_key(stored, batch, SALE_KEY)


def daily_product_sales(spark, data_dir):
    return catalog.daily_product_sales(fact(spark, data_dir))


def category_sales(spark, data_dir):
    per_product = catalog.product_totals(sales.silver(spark, data_dir))
    categories = dimension(spark, data_dir).select("id_producto", "categoria")
    return catalog.category_sales(per_product.join(categories, "id_producto"))


def daily_category_sales(spark, data_dir):
    return catalog.daily_category_sales(fact(spark, data_dir))


def price_vs_list(spark, data_dir):
    return reviews.price_vs_list(sales.silver(spark, data_dir),
                                 catalog.validate_catalog(read_table(spark, data_dir, "productos_raw")))
