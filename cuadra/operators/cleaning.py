"""Bronze to silver: lineage, typing, quarantine and last-write-wins dedup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.functions.parsing import ParsedNumber
from cuadra.sources.manifest import SALE_FIELDS, drop_manifest, file_lineage

SALE_KEY = ["fecha", "id_cliente", "id_producto"]
VERSION_ORDER = ["_ingest_ts", "_source_file", "_line"]
BRONZE_FIELDS = [*SALE_FIELDS, "canal", "_corrupt_record"]
SILVER_COLUMNS = ["fecha", "id_cliente", "id_producto", "nombre_producto", "unidades",
                  "precio_unitario", "importe", "_ingest_ts", "_source_file", "_line", "_batch_id"]
AMOUNT_TYPE = "decimal(38,5)"


def conform_lines(lines: DataFrame) -> DataFrame:
    """Give lines the full expected column set: absent ones become null text."""
    missing = [c for c in BRONZE_FIELDS if c not in lines.columns]
    return lines.withColumns({c: F.lit(None).cast("string") for c in missing}) if missing else lines


def lineage_rows(lines: DataFrame, files: DataFrame, with_rank: bool = True) -> DataFrame:
    """Bronze rows: every line, fields bound by name, plus its file's lineage.

    ``_ingest_ts`` is the file's arrival, ``_batch_id`` its fingerprint and
    ``_rank`` its manifest position. A left join keeps every line.
    """
    lin = file_lineage(files).withColumnRenamed("file_name", "_source_file")
    out = conform_lines(lines).join(lin, "_source_file", "left")
    if with_rank:
        ranks = drop_manifest(files).select(F.col("file_name").alias("_source_file"),
                                            F.col("rank").alias("_rank"))
        out = out.join(ranks, "_source_file", "left")
    return out


def typed_sales(validated: DataFrame) -> DataFrame:
    """Valid lines as typed values: day, trimmed ids, decimal units and price.

    Takes the output of strict ``validate`` and reuses its parsed parts.
    """
    units = ParsedNumber.from_columns("_x_u")
    price = ParsedNumber.from_columns("_x_p")
    return validated.filter(F.col("_valid")).select(
        "_source_file", "_line",
        F.col("_x_day").alias("fecha"),
        F.col("_x_cli").alias("id_cliente"),
        F.col("_x_prod").alias("id_producto"),
        "nombre_producto",
        units.rounded(3).alias("unidades"),
        price.rounded(2).alias("precio_unitario"),
        "_ingest_ts", "_batch_id",
    )


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, all columns kept.

    Written as a grouped ``max`` over a struct that leads with the order
    columns. The aggregate is computed partially on each map task before the
    shuffle, so a key holding a large share of all rows sends one row per task
    across the network instead of all of them to one reducer. That partial
    step sorts the rows of its task, so they are first dealt out in parts of
    even size: a task that scans a large, well compressed split would
    otherwise hold all of it at once.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = df.hint("rebalance", *keys, *order).groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [*order, *rest]])


def dedupe_latest(typed: DataFrame, keys: list[str] = SALE_KEY,
                  order: list[str] = VERSION_ORDER) -> DataFrame:
    """Silver sales: the latest valid version of each key, with its exact amount."""
    latest = latest_per_key(typed, keys, order)
    amount = (F.col("unidades") * F.col("precio_unitario")).cast(AMOUNT_TYPE)
    return latest.withColumn("importe", amount).select(*SILVER_COLUMNS)


def quarantine_rows(validated: DataFrame) -> DataFrame:
    """Rejected lines with raw text, lineage, joined reasons and a JSON copy."""
    raw = ["fecha", "id_cliente", "id_producto", "unidades", "precio_unitario"]
    return validated.filter(~F.col("_valid")).select(
        "_source_file", "_line", *raw, "_ingest_ts", "_batch_id", "_reason",
        F.to_json(F.struct(*raw)).alias("_row"),
    )


def sales_amounts(silver: DataFrame) -> DataFrame:
    """Line amount plus year and month partition columns."""
    return silver.select(*SALE_KEY, "importe",
                         F.year("fecha").alias("anio"), F.month("fecha").alias("mes"))
