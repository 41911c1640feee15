"""The lasting sales warehouse: one folder with tables, gold views and their definitions.

``objects.sql`` in the folder has a CREATE statement for every object, so a
session that knows only the folder can open it and query all of them by name.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators import cleaning
from cuadra.operators.cleaning import SALE_KEY, VERSION_ORDER
from cuadra.operators.merge import merge_into_partitioned
from cuadra.plans import sales, warehouse
from cuadra.session import scratch_dir, stored_once
from cuadra.sources.tables import path_exists, write_text_file

MONTH = ["anio", "mes"]
DEFINITIONS = "objects.sql"
# {database} is the name under which a session opens the folder.
VIEWS = {
    "ventas_diarias": """
        SELECT fecha, CAST(SUM(unidades * precio_unitario) AS DECIMAL(38,5)) AS importe_total, COUNT(*) AS lineas
        FROM {database}.clean_ventas GROUP BY fecha""",
    "ventas_diarias_producto": """
        SELECT fecha, id_producto, CAST(SUM(importe) AS DECIMAL(38,5)) AS importe,
               CAST(SUM(unidades) AS DECIMAL(38,3)) AS unidades, COUNT(*) AS lineas,
               CAST(SUM(importe) AS DOUBLE) / COUNT(*) AS ticket_medio
        FROM {database}.fact_ventas GROUP BY fecha, id_producto""",
}
AMOUNTS = {"clean_ventas": "importe", "fact_ventas": "importe", "ventas_diarias": "importe_total",
           "ventas_diarias_producto": "importe"}


def _create_table(name: str, rows: DataFrame) -> str:
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    months = f" PARTITIONED BY ({', '.join(MONTH)})" if set(MONTH) <= set(rows.columns) else ""
    return (f"CREATE TABLE IF NOT EXISTS {{database}}.{name} ({columns}) USING parquet{months} "
            f"LOCATION '{{folder}}/{name}'")


def _append_new(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Append the lines that the table at ``path`` does not hold yet."""
    if path_exists(spark, path):
        stored = spark.read.schema(rows.schema).parquet(path).select("_source_file", "_line")
        rows = rows.join(stored, ["_source_file", "_line"], "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(path)


def _by_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("anio", F.year("fecha")).withColumn("mes", F.month("fecha"))


def fill_warehouse(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Create the tables and views that ``folder`` lacks, and bring the tables up to date.

    Lines are appended once and sales are merged by key, so filling the
    warehouse from the same input again changes no table.
    """
    silver = stored_once(sales.silver(spark, data_dir))
    dimension = warehouse.dimension(spark, data_dir)
    tables = {"raw_ventas": sales.lineage_rows(spark, data_dir), "quarantine_ventas": cleaning.quarantine_rows(sales.validated(spark, data_dir)),
              "dim_producto": dimension, "clean_ventas": _by_month(silver),
              "fact_ventas": _by_month(warehouse.fact_from(silver, dimension))}
    for name in ["raw_ventas", "quarantine_ventas"]:
        _append_new(spark, os.path.join(folder, name), tables[name])
    dimension.write.mode("overwrite").parquet(os.path.join(folder, "dim_producto"))
    for name, version, mode in [("clean_ventas", VERSION_ORDER, "upsert"), ("fact_ventas", "_ingest_ts", "replace")]:
        merge_into_partitioned(spark, os.path.join(folder, name), os.path.join(scratch_dir(spark, "merge"), name),
                               tables[name], SALE_KEY, MONTH, version=version, mode=mode)
    path = os.path.join(folder, DEFINITIONS)
    if not path_exists(spark, path):
        views = [f"CREATE VIEW IF NOT EXISTS {{database}}.{name} AS {query}" for name, query in VIEWS.items()]
        write_text_file(spark, path, ";\n".join([_create_table(n, rows) for n, rows in tables.items()] + views))


def _objects(spark: SparkSession, database: str) -> list:
    # The listing also has the session's temporary views, which belong to no database.
    return [t for t in spark.catalog.listTables(database) if not t.isTemporary]


def open_warehouse(spark: SparkSession, folder: str, database: str) -> None:
    """Make every object of the warehouse in ``folder`` available as ``<database>.<name>``.

    Call it again to see what other sessions have written since.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}/_database'")
    text = spark.read.text(os.path.join(folder, DEFINITIONS), wholetext=True).first()[0]
    for statement in text.split(";\n"):
        spark.sql(statement.format(database=database, folder=folder))
    for table in _objects(spark, database):
        if table.tableType != "VIEW":
            name = f"{database}.{table.name}"
            if set(MONTH) <= set(spark.table(name).columns):
                spark.catalog.recoverPartitions(name)
            spark.catalog.refreshTable(name)


def warehouse_objects(spark: SparkSession, database: str) -> DataFrame:
    """Rows and total amount of every table and view of an opened warehouse."""
    parts = []
    for table in _objects(spark, database):
        amount = F.coalesce(F.sum(AMOUNTS[table.name]), F.lit(0)) if table.name in AMOUNTS else F.lit(None)
        parts.append(spark.table(f"{database}.{table.name}").agg(
            F.count(F.lit(1)).alias("filas"), amount.cast("decimal(38,5)").alias("importe")).select(
            F.lit(table.name).alias("objeto"), F.lit("view" if table.tableType == "VIEW" else "table").alias("kind"),
            "filas", "importe"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def warehouse_tables_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Fill the warehouse in ``folder``, then open it by its folder alone and sum up each object."""
    folder = folder or scratch_dir(spark, "warehouse")
    fill_warehouse(spark, data_dir, folder)
    database = f"warehouse_{uuid.uuid4().hex}"
    open_warehouse(spark, folder, database)
    return warehouse_objects(spark, database)
