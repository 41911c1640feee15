"""End-to-end jobs over a folder of drop files and an output root.

Layout under ``root``::

    bronze/_batch_id=<id>/          every landed line with lineage (replaced per file)
    quarantine_csv/_batch_id=<id>/  rejected lines with reasons, CSV with header
    quarantine/_grupo=<n>/          the same rejects as a queryable table (_row as JSON)
    silver/                         snapshot of the run's latest valid versions
    clean_ventas/anio=/mes=/        merged clean table, strictly newer wins
    ledger_merged/, ledger_landed/  batch ids recorded after their writes finished
    report/                         KPI, layer-count and top-product tables
    informe.md                      the sales report, replaced by each report run

Most files are a batch of their own. Creating a folder costs far more than the
few lines in it, so only the layers meant to be browsed by batch have one for each.

Every write either replaces the files it carries or merges by key, so running a job again over the same drops leaves every table
as it was.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators import cleaning, metrics, quality
from cuadra.operators.cleaning import SALE_KEY, VERSION_ORDER
from cuadra.operators.merge import merge_into_partitioned
from cuadra.operators.validation import validate
from cuadra.plans import report as report_mod
from cuadra.sources.drops import read_drops
from cuadra.sources.manifest import batch_fingerprint, drop_manifest
from cuadra.session import checkpoint, scratch_dir, stored_once
from cuadra.sources.tables import path_exists, write_text_file

RAW_FIELDS = ["fecha", "id_cliente", "id_producto", "nombre_producto", "unidades", "precio_unitario"]
CLEAN_COLUMNS = ["fecha", "id_cliente", "id_producto", "nombre_producto", "unidades",
                 "precio_unitario", "importe", "_ingest_ts", "_source_file", "_line", "_batch_id"]


# Partitions of the quarantine table; a batch's rejects lie in one of them.
QUARANTINE_GROUPS = 32

# Layers are read with their schema, so that one without any rows can be read too.
_RAW = ", ".join(f"{c} string" for c in cleaning.BRONZE_FIELDS)
_CLEAN = ("fecha date, id_cliente string, id_producto string, nombre_producto string, unidades decimal(18,3), "
          "precio_unitario decimal(18,2), importe decimal(38,5), _ingest_ts timestamp, _source_file string, "
          "_line int, _batch_id string, anio int, mes int")
LAYERS = {
    "bronze": f"{_RAW}, _line int, _ingest_ts timestamp, _valid boolean, _reason string, _batch_id string, "
              "_source_file string",
    "quarantine": "_reason string, _row string, _ingest_ts timestamp, _line int, _batch_id string, _source_file string, "
                  "_grupo int",
    "clean_ventas": _CLEAN,
    "clean_dataset": _CLEAN,
}


def read_layer(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A written layer as a table; empty if nothing has been written to it."""
    path = os.path.join(root, name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], LAYERS[name])
    return spark.read.schema(LAYERS[name]).parquet(path)


def _overwrite_partitions(df: DataFrame, path: str, cols: list[str], fmt: str = "parquet",
                          **options) -> None:
    writer = (df.hint("rebalance", *cols).write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic").partitionBy(*cols))
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.format(fmt).save(path)


def land_bronze(bronze: DataFrame, root: str) -> None:
    """Write bronze rows, replacing those of the same batch and file.

    Files that share a batch id may arrive in different runs; each keeps its rows.
    """
    spark = bronze.sparkSession
    merge_into_partitioned(spark, os.path.join(root, "bronze"), os.path.join(scratch_dir(spark, "merge"), "bronze"),
                           bronze, ["_source_file"], ["_batch_id"], mode="replace")


def by_group(rejects: DataFrame) -> DataFrame:
    """Rejects with the partition of the quarantine table that holds their batch."""
    return rejects.withColumn("_grupo", F.pmod(F.xxhash64("_batch_id"), F.lit(QUARANTINE_GROUPS)).cast("int"))


def store_rejects(rejects: DataFrame, root: str, name: str) -> DataFrame:
    """Write rejects to the table ``name``, replacing those of the same batch and file; return the table."""
    spark = rejects.sparkSession
    return merge_into_partitioned(spark, os.path.join(root, name), os.path.join(scratch_dir(spark, "merge"), name),
                                  by_group(rejects), ["_batch_id", "_source_file"], ["_grupo"], mode="replace")


def write_quarantine(validated: DataFrame, root: str) -> DataFrame:
    """Rejects as a table and as one CSV folder per batch; returns them.

    A batch's folder is replaced by all that the table holds of the batch. A
    run that rejects nothing leaves a CSV file with only the header.
    """
    rejects = checkpoint(cleaning.quarantine_rows(validated))
    raw = ["fecha", "id_cliente", "id_producto", "unidades", "precio_unitario"]
    fields = [*raw, "_source_file", "_ingest_ts", "_reason"]
    folder = os.path.join(root, "quarantine_csv")
    if rejects.isEmpty():
        write_text_file(validated.sparkSession, os.path.join(folder, "_batch_id=ninguno", "rechazos.csv"),
                        ",".join(fields) + "\n")
    table = store_rejects(rejects.select("_reason", "_row", "_ingest_ts", "_source_file", "_line", "_batch_id"),
                          root, "quarantine")
    given = rejects.select(F.col("_batch_id").alias("_given")).distinct()
    held = table.join(given, F.col("_batch_id").eqNullSafe(F.col("_given")), "left_semi").withColumn(
        "_raw", F.from_json("_row", ", ".join(f"{c} string" for c in raw)))
    _overwrite_partitions(held.select(*[F.col(f"_raw.{c}") for c in raw], *fields[len(raw):], "_batch_id"),
                          folder, ["_batch_id"], "csv", header=True)
    return rejects


def write_silver_snapshot(spark: SparkSession, silver: DataFrame, root: str) -> None:
    """Overwrite the silver snapshot; an empty run still writes an empty table."""
    silver.write.mode("overwrite").parquet(os.path.join(root, "silver"))


def merge_clean(spark: SparkSession, silver: DataFrame, root: str,
                version: list[str] | None = None) -> DataFrame:
    """Merge silver rows into the clean table, rewriting only touched year/month partitions.

    Batch ids are recorded in the ledger only after the table write finished.
    """
    silver = stored_once(silver)
    rows = silver.withColumn("anio", F.year("fecha")).withColumn("mes", F.month("fecha"))
    table = os.path.join(root, "clean_ventas")
    staging = os.path.join(root, "_staging", "clean_ventas")
    merged = merge_into_partitioned(spark, table, staging, rows, SALE_KEY, ["anio", "mes"],
                                    version=version or VERSION_ORDER, mode="upsert", computed=True)
    path = os.path.join(root, "ledger_merged")
    batches = silver.select("_batch_id").distinct()
    if path_exists(spark, path):
        batches = batches.join(spark.read.schema("_batch_id string").parquet(path), "_batch_id", "left_anti")
    batches.write.mode("append").parquet(path)
    return merged


def register_layers(spark: SparkSession, root: str) -> None:
    """Expose the layers and the gold daily view to SQL as temporary views."""
    for name, sub in [("raw_ventas", "bronze"), ("quarantine_ventas", "quarantine"),
                      ("clean_ventas", "clean_ventas")]:
        read_layer(spark, root, sub).createOrReplaceTempView(name)
    spark.sql("""CREATE OR REPLACE TEMP VIEW ventas_diarias AS
                 SELECT fecha, CAST(SUM(unidades * precio_unitario) AS DECIMAL(38,5)) AS importe_total,
                        COUNT(*) AS lineas
                 FROM clean_ventas GROUP BY fecha""")


def write_report_tables(spark: SparkSession, validated: DataFrame, silver: DataFrame,
                        root: str) -> None:
    out = os.path.join(root, "report")
    metrics.sales_kpis(silver).write.mode("overwrite").parquet(os.path.join(out, "kpis"))
    quality.layer_counts(validated).write.mode("overwrite").parquet(
        os.path.join(out, "layer_counts"))
    metrics.top_products(silver).write.mode("overwrite").parquet(os.path.join(out, "top_products"))
    metrics.daily_summary(silver).write.mode("overwrite").parquet(os.path.join(out, "daily_summary"))
    quality.reason_counts(validated).write.mode("overwrite").parquet(os.path.join(out, "reasons"))


def sales_batch_job(spark: SparkSession, drops_dir: str, files: DataFrame, root: str,
                    only: list[str] | None = None) -> DataFrame:
    """One full run: ingest with lineage, validate, quarantine, dedupe, merge, report.

    ``files`` is the delivery manifest (``drop_files`` layout). Returns the
    clean table after the run.
    """
    paths = None if only is None else [os.path.join(drops_dir, n) for n in only]
    lines = read_drops(spark, drops_dir, files, paths)
    bronze = cleaning.lineage_rows(lines, files, with_rank=False)
    land_bronze(bronze.select(*cleaning.BRONZE_FIELDS, "_source_file", "_line", "_ingest_ts",
                              "_batch_id"), root)
    landed = read_layer(spark, root, "bronze")
    if only is not None:
        landed = landed.filter(F.col("_source_file").isin(only))
    validated = stored_once(validate(landed, "strict"))
    write_quarantine(validated, root)
    silver = stored_once(cleaning.dedupe_latest(cleaning.typed_sales(validated)))
    write_silver_snapshot(spark, silver, root)
    merged = merge_clean(spark, silver, root)
    register_layers(spark, root)
    write_report_tables(spark, validated, silver, root)
    return merged.select(*CLEAN_COLUMNS)


def sales_ingest_stage(spark: SparkSession, drops_dir: str, files: DataFrame, root: str) -> DataFrame:
    """Stage one: land every line in bronze with lineage and validity; rejects per batch."""
    lines = read_drops(spark, drops_dir, files)
    bronze = cleaning.lineage_rows(lines, files, with_rank=False)
    checked = stored_once(validate(bronze, "strict").select(
        *bronze.columns, "_valid", "_reason"))
    cols = ["_source_file", "_line", "_batch_id", "_ingest_ts", *RAW_FIELDS, "_valid", "_reason"]
    land_bronze(checked.select(*cols, "canal", "_corrupt_record"), root)
    write_quarantine(checked, root)
    (checked.select("_batch_id").distinct().write.mode("overwrite")
     .parquet(os.path.join(root, "ledger_landed")))
    return read_layer(spark, root, "bronze").select(*cols)


def sales_clean_stage(spark: SparkSession, root: str) -> DataFrame:
    """Stage two: all of bronze -> valid, typed, deduplicated; replace the clean dataset."""
    bronze = read_layer(spark, root, "bronze")
    silver = cleaning.dedupe_latest(cleaning.typed_sales(validate(bronze, "strict")))
    clean = silver.withColumn("anio", F.year("fecha")).withColumn("mes", F.month("fecha"))
    path = os.path.join(root, "clean_dataset")
    clean.hint("rebalance", "anio", "mes").write.mode("overwrite").partitionBy("anio", "mes").parquet(path)
    read_layer(spark, root, "clean_dataset").createOrReplaceTempView("clean_ventas_dataset")
    return read_layer(spark, root, "clean_dataset").select(*CLEAN_COLUMNS, "anio", "mes")


def sales_report_job(spark: SparkSession, root: str, layout: str = "script") -> DataFrame:
    """Stage three: the Markdown report over the clean dataset and the quarantine, saved as ``informe.md``."""
    silver = read_layer(spark, root, "clean_dataset").select(*CLEAN_COLUMNS)
    bronze = read_layer(spark, root, "bronze")
    validated = validate(bronze, "strict")
    text = report_mod.sales_report(silver, validated, layout)
    write_text_file(spark, os.path.join(root, "informe.md"), text)
    return spark.createDataFrame([(text,)], "report string")


def ledger(spark: SparkSession, root: str) -> DataFrame:
    path = os.path.join(root, "ledger_files")
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], "file_name string, _batch_id string, lines long, valid long, "
                                     "rejected long")


def files_to_load(spark: SparkSession, files: DataFrame, root: str, max_files: int | None = None) -> list[str]:
    """Names of the files that the ledger lacks, or has with another batch id, oldest rank first."""
    done = ledger(spark, root).select("file_name", "_batch_id")
    todo = (drop_manifest(files).join(batch_fingerprint(files), "file_name")
            .join(done, ["file_name", "_batch_id"], "left_anti")
            .orderBy("rank"))
    if max_files is not None:
        todo = todo.limit(max_files)
    return [r["file_name"] for r in todo.select("file_name").collect()]


def load_files(spark: SparkSession, drops_dir: str, files: DataFrame, names: list[str], root: str) -> DataFrame:
    """Land the named files, quarantine their rejects and merge the rest; return the validated lines.

    Loading files again replaces their bronze partitions and merges the same
    versions, so it changes nothing.
    """
    batch = files.filter(F.col("file_name").isin(names))
    lines = read_drops(spark, drops_dir, batch, [os.path.join(drops_dir, n) for n in names])
    bronze = cleaning.lineage_rows(lines, batch, with_rank=False)
    validated = stored_once(validate(bronze, "strict"))
    land_bronze(validated.select(*cleaning.BRONZE_FIELDS, "_source_file", "_line", "_ingest_ts",
                                 "_batch_id"), root)
    write_quarantine(validated, root)
    silver = cleaning.dedupe_latest(cleaning.typed_sales(validated))
    merge_clean(spark, silver, root)
    return validated


def ingest_new_files(spark: SparkSession, drops_dir: str, files: DataFrame, root: str,
                     max_files: int | None = None) -> int:
    """Load at most ``max_files`` drop files that are not yet in the ledger; return how many.

    The ledger is appended only after all other writes, so a run that stops
    earlier is simply redone.
    """
    names = files_to_load(spark, files, root, max_files)
    if not names:
        return 0
    validated = load_files(spark, drops_dir, files, names, root)
    batch = files.filter(F.col("file_name").isin(names))
    counts = validated.groupBy(F.col("_source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("_valid").alias("valid"),
        F.count_if(~F.col("_valid")).alias("rejected"))
    entries = (batch.select("file_name").join(batch_fingerprint(batch), "file_name")
               .join(counts, "file_name", "left")
               .select("file_name", "_batch_id",
                       *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["lines", "valid", "rejected"]]))
    entries.write.mode("append").parquet(os.path.join(root, "ledger_files"))
    return len(names)
