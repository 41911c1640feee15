"""Reviews of how sales, prices and files changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadra.operators.cleaning import AMOUNT_TYPE, BRONZE_FIELDS, SALE_KEY, VERSION_ORDER, latest_per_key
from cuadra.operators.catalog import CATALOG_ORDER, listed_products
from cuadra.operators.ranking import rank_within
from cuadra.session import checkpoint


def _sum_amount(col) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(AMOUNT_TYPE)


def weekly_product_movers(silver: DataFrame) -> DataFrame:
    """Every product whose revenue changed from the calendar week before, ranked by absolute change.

    Each weekly total counts once in its own week and once as the earlier side
    of the next week, so a single sum compares both without a self-join.
    """
    totals = checkpoint(silver.groupBy(F.trunc("fecha", "week").alias("semana"), "id_producto")
                        .agg(_sum_amount("importe").alias("total")))
    none = F.lit(0).cast(AMOUNT_TYPE)
    sides = totals.select("id_producto", F.inline(F.array(
        F.struct("semana", F.col("total").alias("now"), none.alias("before")),
        F.struct(F.date_add("semana", 7).alias("semana"), none.alias("now"), F.col("total").alias("before")))))
    moves = (sides.groupBy("semana", "id_producto")
             .agg(_sum_amount("now").alias("importe"), _sum_amount("before").alias("importe_previo"))
             .withColumn("cambio", (F.col("importe") - F.col("importe_previo")).cast(AMOUNT_TYPE))
             .filter(F.col("cambio") != 0))
    bounds = totals.agg(F.min("semana").alias("_first"), F.max("semana").alias("_last"))
    compared = moves.join(F.broadcast(bounds), (F.col("semana") > F.col("_first")) & (F.col("semana") <= F.col("_last")))
    ranked = rank_within(compared, ["semana"], [F.desc(F.abs("cambio")), F.asc("id_producto")])
    return ranked.select("semana", "id_producto", F.col("rank").cast("int").alias("rank"),
                         "importe", "importe_previo", "cambio")


def quarantine_trend(validated: DataFrame) -> DataFrame:
    """Rejected lines per arrival week, sender and reason, with their share and change.

    Every line also counts once under no reason, which gives the total of its
    sender and week in the same pass. The windows hold one row per reason or
    week.
    """
    counts = (validated.select(
        F.trunc("_ingest_ts", "week").alias("semana"), "emisor",
        F.explode(F.concat(F.array(F.lit(None).cast("string")), F.array_distinct("_reasons"))).alias("reason"))
        .groupBy("semana", "emisor", "reason").agg(F.count(F.lit(1)).alias("lines")))
    total = F.max(F.when(F.col("reason").isNull(), F.col("lines"))).over(Window.partitionBy("semana", "emisor"))
    earlier = F.lag(F.struct("semana", "lines")).over(Window.partitionBy("emisor", "reason").orderBy("semana"))
    rejected = (counts.withColumn("total", total).filter(F.col("reason").isNotNull())
                .withColumn("_earlier", earlier))
    week_before = F.when(F.col("_earlier.semana") == F.date_sub("semana", 7), F.col("_earlier.lines"))
    return rejected.select(
        "semana", "emisor", "reason", "lines", "total",
        (F.col("lines") * F.lit(100.0) / F.col("total")).alias("pct"),
        (F.col("lines") - F.coalesce(week_before, F.lit(0))).cast("bigint").alias("cambio"))


def redelivered_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """For each file with lines, the first delivered file that holds the same lines, if another.

    A file's fingerprint is the sum of its lines' SHA-256 digests, taken in
    four parts. The digest covers the line number, so order counts, while the
    sum is combined in each task and no file has to fit into one.
    """
    # JSON leaves out null fields, so a null differs from an empty text.
    digest = F.sha2(F.to_json(F.struct("_line", *BRONZE_FIELDS)), 256)
    parts = [f"_part{i}" for i in range(4)]
    contents = (lines.select("_source_file", digest.alias("_digest")).groupBy(F.col("_source_file").alias("file_name"))
                .agg(F.count(F.lit(1)).alias("lineas"),
                     *[F.sum(F.conv(F.substring("_digest", 16 * i + 1, 16), 16, 10).cast("decimal(20,0)")).alias(p)
                       for i, p in enumerate(parts)]))
    delivered = checkpoint(contents.join(files.select("file_name", "arrived"), "file_name"))
    first = delivered.groupBy("lineas", *parts).agg(F.min(F.struct("arrived", "file_name")).alias("_first"))
    original = F.col("_first.file_name")
    return (delivered.join(first, ["lineas", *parts])
            .select("file_name", F.when(original != F.col("file_name"), original).alias("original"), "lineas"))


def month_close_changes(typed: DataFrame) -> DataFrame:
    """Revenue of each month when it closed and now, with the sales added and corrected since.

    A month closes when the next one starts. Both states of a sale are
    grouped maxima of the same pass: over all its lines, and over those that
    had arrived by the close.
    """
    version = F.struct(*VERSION_ORDER, "unidades", "precio_unitario")
    close = F.add_months(F.trunc("fecha", "month"), 1).cast("timestamp")
    sales = typed.groupBy(*SALE_KEY).agg(
        F.max(version).alias("now"), F.max(F.when(F.col("_ingest_ts") < close, version)).alias("closed"))

    def amount(state: str) -> F.Column:
        return (F.col(f"{state}.unidades") * F.col(f"{state}.precio_unitario")).cast(AMOUNT_TYPE)

    corrected = ((F.col("closed.unidades") != F.col("now.unidades"))
                 | (F.col("closed.precio_unitario") != F.col("now.precio_unitario")))
    months = sales.groupBy(F.trunc("fecha", "month").alias("mes")).agg(
        _sum_amount(amount("closed")).alias("importe_cierre"), _sum_amount(amount("now")).alias("importe_actual"),
        F.count_if(F.col("closed").isNull()).alias("nuevas"), F.count_if(corrected).alias("corregidas"))
    return months.select("mes", "importe_cierre", "importe_actual",
                         (F.col("importe_actual") - F.col("importe_cierre")).cast(AMOUNT_TYPE).alias("cambio"),
                         "nuevas", "corregidas")


def sale_versions(typed: DataFrame) -> DataFrame:
    """Each accepted version of a sale with the period in which it was the valid one.

    Lines that arrived together are reduced to the last of them first, so the
    windows hold at most one row per sale and arrival time.
    """
    arrivals = latest_per_key(typed.select(*SALE_KEY, *VERSION_ORDER, "unidades", "precio_unitario"),
                              [*SALE_KEY, "_ingest_ts"], ["_source_file", "_line"])
    by_time = Window.partitionBy(*SALE_KEY).orderBy("_ingest_ts")
    values = F.struct("unidades", "precio_unitario")
    starts = (arrivals.withColumn("_before", F.lag(values).over(by_time))
              .filter(F.col("_before").isNull() | (F.col("_before") != values)))
    return starts.select(*SALE_KEY, F.row_number().over(by_time).alias("version"), "unidades", "precio_unitario",
                         F.col("_ingest_ts").alias("desde"), F.lead("_ingest_ts").over(by_time).alias("hasta"))


def price_vs_list(silver: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Revenue per product against the list prices in force on the days of its sales.

    ``catalogue`` has validated catalogue lines. Sales and list prices are
    first reduced to one row per product and day; the price in force is then
    the last one in a product's days, so no sale is paired with a price range.
    """
    sold = silver.groupBy("id_producto", "fecha").agg(
        F.count(F.lit(1)).alias("n"), F.sum("importe").alias("importe"), F.sum("unidades").alias("unidades"))
    prices = listed_products(catalogue).withColumn("fecha", F.to_date("_ingest_ts"))
    changes = latest_per_key(prices.select("id_producto", "fecha", *CATALOG_ORDER, "precio_lista"),
                             ["id_producto", "fecha"], CATALOG_ORDER).select("id_producto", "fecha", "precio_lista")
    so_far = Window.partitionBy("id_producto").orderBy("fecha")
    days = (sold.join(changes, ["id_producto", "fecha"], "full")
            .withColumn("price", F.last("precio_lista", ignorenulls=True).over(so_far))
            .filter(F.col("n").isNotNull()))
    priced = F.col("price").isNotNull()
    totals = days.groupBy("id_producto").agg(
        F.coalesce(F.sum(F.when(priced, F.col("n"))), F.lit(0)).alias("lineas"),
        F.coalesce(F.sum(F.when(~priced, F.col("n"))), F.lit(0)).alias("sin_lista"),
        _sum_amount(F.when(priced, F.col("importe"))).alias("importe"),
        _sum_amount((F.col("unidades") * F.col("price")).cast(AMOUNT_TYPE)).alias("importe_lista"))
    above = (F.col("importe") - F.col("importe_lista")).cast("double") * 100
    return totals.withColumn("desvio_pct", F.when(F.col("importe_lista") != 0,
                                                  above / F.col("importe_lista").cast("double")))
