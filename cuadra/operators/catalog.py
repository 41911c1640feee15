"""Product catalogue dimension, the sales fact table and category reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.functions.parsing import money_value
from cuadra.functions.text import standard_category, trim_blanks
from cuadra.operators.cleaning import SALE_KEY, latest_per_key
from cuadra.operators.validation import PRODUCT_PATTERN, Rule, reasons_column

AMOUNT = "decimal(38,5)"
UNITS = "decimal(38,3)"
CATALOG_ORDER = ["_ingest_ts", "_source_file", "_line"]
ORPHAN_REASON = "id_producto no catalogado"


def _blank(col: str) -> F.Column:
    t = trim_blanks(col)
    return t.isNull() | (t == "")


def catalog_rules() -> list[Rule]:
    price = money_value("precio_lista")
    return [
        Rule("id_formato", "id formato inválido",
             F.coalesce(~trim_blanks("id").rlike(PRODUCT_PATTERN), F.lit(True))),
        Rule("nombre_faltante", "nombre faltante", _blank("nombre")),
        Rule("categoria_faltante", "categoria faltante", _blank("categoria")),
        Rule("precio_lista_invalido", "precio_lista inválido",
             F.coalesce(price.isNull() | (price < 0), F.lit(True))),
    ]


def validate_catalog(lines: DataFrame) -> DataFrame:
    """Catalogue lines with ``_reasons``, ``_reason`` and ``_valid``."""
    reasons = reasons_column(catalog_rules())
    return (lines.withColumn("_reasons", reasons)
                 .withColumn("_reason", F.array_join("_reasons", "; "))
                 .withColumn("_valid", F.size("_reasons") == 0))


def catalog_quarantine(validated: DataFrame) -> DataFrame:
    return validated.filter(~F.col("_valid")).select(
        "_source_file", "_line", "id", "nombre", "categoria", "precio_lista", "_ingest_ts", "_reason")


def listed_products(validated: DataFrame) -> DataFrame:
    """Valid catalogue lines as typed values."""
    return validated.filter(F.col("_valid")).select(
        trim_blanks("id").alias("id_producto"),
        trim_blanks("nombre").alias("nombre"),
        standard_category(F.col("categoria")).alias("categoria"),
        money_value("precio_lista").alias("precio_lista"),
        *CATALOG_ORDER)


def product_dimension(validated: DataFrame) -> DataFrame:
    """Latest valid catalogue line per product; a newer bad line never wins."""
    latest = latest_per_key(listed_products(validated), ["id_producto"], CATALOG_ORDER)
    return latest.select("id_producto", "nombre", "categoria", "precio_lista", "_ingest_ts")


def sales_fact(silver: DataFrame, dim: DataFrame) -> DataFrame:
    """Silver sales with product name and category; the amount uses the sale price.

    The dimension has one row per product. Adaptive execution broadcasts it
    when its measured size is under the threshold and shuffles both sides
    otherwise, with skewed product keys split by the skew-join handling.
    """
    d = dim.select("id_producto", "nombre", "categoria")
    return silver.join(d, "id_producto", "inner").select(
        *SALE_KEY, "nombre", "categoria", "unidades", "precio_unitario",
        (F.col("unidades") * F.col("precio_unitario")).cast(AMOUNT).alias("importe"),
        "_ingest_ts")


def catalog_orphans(silver: DataFrame, dim: DataFrame) -> DataFrame:
    return (silver.join(dim.select("id_producto"), "id_producto", "left_anti")
            .select(*SALE_KEY, F.lit(ORPHAN_REASON).alias("_reason")))


def daily_product_sales(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("fecha", "id_producto").agg(
        F.sum("importe").cast(AMOUNT).alias("importe"),
        F.sum("unidades").cast(UNITS).alias("unidades"),
        F.count(F.lit(1)).alias("lineas"))
    return agg.withColumn("ticket_medio", F.col("importe").cast("double") / F.col("lineas"))


def product_totals(silver: DataFrame) -> DataFrame:
    """Revenue and units per product, small enough to look up each product's category once."""
    return silver.groupBy("id_producto").agg(
        F.sum((F.col("unidades") * F.col("precio_unitario")).cast(AMOUNT)).cast(AMOUNT).alias("importe"),
        F.sum("unidades").cast(UNITS).alias("unidades"))


def category_sales(fact: DataFrame) -> DataFrame:
    """Revenue and units per category with its rank and the total units.

    ``fact`` has a category, revenue and units in each row: single sales or totals.
    """
    from cuadra.operators.ranking import global_rank
    per = fact.groupBy("categoria").agg(F.sum("importe").cast(AMOUNT).alias("importe"),
                                       F.sum("unidades").cast(UNITS).alias("unidades"))
    ranked = global_rank(per, [F.desc("importe"), F.asc("categoria")], "rank")
    # The ranked table has one row per category, so the grand total is a small aggregate of it.
    total = ranked.agg(F.sum("unidades").cast(UNITS).alias("unidades_total"))
    return (ranked.crossJoin(total)
            .select("categoria", "importe", "unidades", F.col("rank").cast("int").alias("rank"),
                    "unidades_total"))


def daily_category_sales(fact: DataFrame) -> DataFrame:
    return fact.groupBy("fecha", "categoria").agg(
        F.sum("importe").cast(AMOUNT).alias("importe"),
        F.sum("unidades").cast(UNITS).alias("unidades"))
