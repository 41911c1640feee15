"""Gold metrics over silver sales.

Every aggregate here is algebraic (sum, count, min, max, distinct count), so
Spark computes a partial aggregate on each map task and shuffles one row per
group and task. A day or product that holds a large share of the lines is
therefore reduced before the shuffle rather than inside a single reducer.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadra.operators.ranking import neighbours, top_k
from cuadra.session import checkpoint

AMOUNT = "decimal(38,5)"
UNITS = "decimal(38,3)"
REPORT_PRICE_CAP = Decimal("150.00")


def cap_price(silver: DataFrame, cap: Decimal = REPORT_PRICE_CAP) -> DataFrame:
    """Rows priced at or below the report cap (the KPIs stay uncapped)."""
    return silver.filter(F.col("precio_unitario") <= F.lit(cap))


def _amount_sum(col: str = "importe") -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(AMOUNT)


def sales_kpis(silver: DataFrame) -> DataFrame:
    """Revenue, line count and revenue per line; zeros on empty input."""
    agg = silver.agg(_amount_sum().alias("ingresos"), F.count(F.lit(1)).alias("transacciones"))
    return agg.withColumn("ticket_medio", F.coalesce(
        F.try_divide(F.col("ingresos").cast("double"), F.col("transacciones")), F.lit(0.0)))


def sales_kpis_distinct(silver: DataFrame) -> DataFrame:
    """Revenue, lines, mean amount, units and exact distinct customers and products."""
    return silver.agg(
        _amount_sum().alias("ingresos"),
        F.count(F.lit(1)).alias("lineas"),
        F.avg(F.col("importe").cast("double")).alias("importe_medio"),
        F.coalesce(F.sum("unidades"), F.lit(0)).cast(UNITS).alias("unidades"),
        F.count_distinct("id_cliente").alias("clientes"),
        F.count_distinct("id_producto").alias("productos"),
    )


def period_bounds(silver: DataFrame) -> DataFrame:
    return silver.agg(F.min("fecha").alias("desde"), F.max("fecha").alias("hasta"))


def daily_sales(silver: DataFrame) -> DataFrame:
    """Revenue and line count per sale date."""
    return silver.groupBy("fecha").agg(
        F.sum(F.col("unidades") * F.col("precio_unitario")).cast(AMOUNT).alias("importe_total"),
        F.count(F.lit(1)).alias("lineas"))


def daily_summary(silver: DataFrame, cap: Decimal = REPORT_PRICE_CAP) -> DataFrame:
    """Per-day amount and transactions after the report price cap."""
    return cap_price(silver, cap).groupBy("fecha").agg(
        F.sum("importe").cast(AMOUNT).alias("importe_total"),
        F.count("importe").alias("transacciones"))


def daily_customers(silver: DataFrame) -> DataFrame:
    """Per-day revenue and exact distinct customers, in date order."""
    return (silver.groupBy("fecha")
            .agg(F.sum("importe").cast(AMOUNT).alias("importe_total"),
                 F.count_distinct("id_cliente").alias("clientes"))
            .orderBy("fecha"))


def daily_customers_approx(silver: DataFrame, rsd: float = 0.01,
                           exact_below: int = 100) -> DataFrame:
    """Per-day distinct customers from a HyperLogLog++ sketch.

    Sketches merge map-side, so no day's customers meet in one task. Days
    whose estimate is small (under twice ``exact_below``) are recounted
    exactly; those days hold few customers, so the recount is cheap and makes
    small counts exact. Both passes read the checkpointed totals per day and
    customer.
    """
    silver = checkpoint(silver.groupBy("fecha", "id_cliente").agg(F.sum("importe").alias("importe")))
    est = silver.groupBy("fecha").agg(
        F.sum("importe").cast(AMOUNT).alias("importe_total"),
        F.approx_count_distinct("id_cliente", rsd).alias("_est"))
    small_days = est.filter(F.col("_est") < 2 * exact_below).select("fecha")
    exact = (silver.join(small_days, "fecha", "left_semi")
             .groupBy("fecha").agg(F.count_distinct("id_cliente").alias("_exact")))
    return (est.join(exact, "fecha", "left")
            .select("fecha", "importe_total",
                    F.coalesce("_exact", "_est").cast("bigint").alias("clientes_aprox")))


def product_revenue(silver: DataFrame) -> DataFrame:
    """Revenue of every product, largest first (ties by id)."""
    return (silver.groupBy("id_producto").agg(F.sum("importe").cast(AMOUNT).alias("importe"))
            .orderBy(F.desc("importe"), "id_producto"))


def monthly_sales(silver: DataFrame) -> DataFrame:
    return silver.groupBy(F.trunc("fecha", "month").alias("mes")).agg(
        F.sum("importe").cast(AMOUNT).alias("importe_total"),
        F.count(F.lit(1)).alias("lineas"),
        F.sum("unidades").cast(UNITS).alias("unidades"))


def customer_average(silver: DataFrame) -> DataFrame:
    agg = silver.groupBy("id_cliente").agg(F.count(F.lit(1)).alias("lineas"),
                                           F.sum("importe").cast(AMOUNT).alias("importe_total"))
    return agg.withColumn("importe_medio", F.col("importe_total").cast("double") / F.col("lineas"))


def count_above_cap(silver: DataFrame, cap: Decimal = REPORT_PRICE_CAP) -> DataFrame:
    return silver.agg(F.count_if(F.col("precio_unitario") > F.lit(cap)).alias("n"))


MEASURES = ["unidades", "precio_unitario", "importe"]


def _measure_values(silver: DataFrame) -> DataFrame:
    stack = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in MEASURES]))
    return silver.select(stack.alias("_m")).select("_m.measure", "_m.v")


def sales_profile(silver: DataFrame, quantiles=(0.25, 0.5, 0.75)) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max.

    Values are first counted per distinct value (combined map-side). Nothing
    is sorted: each wanted position is found by counting how many values lie
    in each part of a range, and narrowing the range to the part that has it.
    Only these counts leave the tasks.
    """
    freq = checkpoint(_measure_values(silver).filter(F.col("v").isNotNull())
                      .groupBy("measure", "v").agg(F.count(F.lit(1)).alias("w")))
    stats = {r.measure: r for r in freq.groupBy("measure").agg(
        F.sum("w").alias("n"), (F.sum(F.col("v") * F.col("w")) / F.sum("w")).alias("mean"),
        F.min("v").alias("min"), F.max("v").alias("max")).collect()}
    mean = F.coalesce(*[F.when(F.col("measure") == m, F.lit(r.mean)) for m, r in stats.items()], F.lit(None))
    squares = dict(freq.groupBy("measure").agg(F.sum(F.col("w") * (F.col("v") - mean) ** 2)).collect())
    places = {(m, q): (r.n - 1) * q for m, r in stats.items() for q in quantiles}
    values = _values_at(freq, stats, {(m, place) for (m, _), h in places.items() for place in (math.floor(h), math.ceil(h))})
    rows = []
    for m in MEASURES:
        if m not in stats:
            rows.append((m, 0, *[None] * (len(quantiles) + 4)))
            continue
        r, found = stats[m], []
        for q in quantiles:
            h = places[m, q]
            low, high = values[m, math.floor(h)], values[m, math.ceil(h)]
            found.append(low + (h - math.floor(h)) * (high - low))
        rows.append((m, r.n, r.mean, math.sqrt(squares[m] / (r.n - 1)) if r.n >= 2 else None, r.min, *found, r.max))
    names = ["mean", "std", "min", *[f"p{int(q * 100)}" for q in quantiles], "max"]
    return silver.sparkSession.createDataFrame(rows, "measure string, n bigint, " + ", ".join(f"{c} double" for c in names))


def _values_at(freq: DataFrame, stats: dict, wanted: set[tuple[str, int]], parts: int = 1000) -> dict:
    """The value at each wanted (measure, 0-based place) of the sorted values.

    One pass over the distinct values splits all open ranges into ``parts``.
    A range ends at values that occur, so that each pass splits it further.
    """
    found, ranges = {}, {key: (stats[key[0]].min, stats[key[0]].max, key[1]) for key in wanted}
    while ranges:
        keys = list(ranges)
        each = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m).alias("m"), F.lit(low).alias("low"), F.lit(high).alias("high"))
                                   for i, ((m, _), (low, high, _)) in enumerate(ranges.items())]))
        part = F.coalesce(F.floor(F.expr("try_divide(v - r.low, r.high - r.low)") * parts), F.lit(0))
        counts = (freq.select("*", each.alias("r")).filter("measure = r.m AND v BETWEEN r.low AND r.high")
                  .groupBy("r.i", part.alias("part")).agg(F.sum("w").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
                  .orderBy("i", "part").collect())
        ahead = {i: ranges[key][2] for i, key in enumerate(keys)}
        ranges = {}
        for r in counts:
            if 0 <= ahead[r.i] < r.n:
                if r.low == r.high:
                    found[keys[r.i]] = r.low
                else:
                    ranges[keys[r.i]] = (r.low, r.high, ahead[r.i])
            ahead[r.i] -= r.n
    return found


def sales_profile_approx(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """The same profile with mergeable approximate quartiles (rank error ~ n/accuracy), one pass."""
    values = _measure_values(silver).filter(F.col("v").isNotNull())
    stats = values.groupBy("measure").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    base = silver.sparkSession.range(1).select(F.explode(F.array(*[F.lit(m) for m in MEASURES])).alias("measure"))
    return (base.join(stats, "measure", "left")
            .select("measure", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean", "std", "min",
                    F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75"), "max"))


def top_products(silver: DataFrame, k: int = 5, cap: Decimal | None = REPORT_PRICE_CAP,
                 with_units: bool = False) -> DataFrame:
    """The ``k`` products with most revenue (after the cap unless ``cap`` is None)."""
    rows = cap_price(silver, cap) if cap is not None else silver
    aggs = [F.sum("importe").cast(AMOUNT).alias("importe")]
    if with_units:
        aggs.append(F.sum("unidades").cast(UNITS).alias("unidades"))
    per_product = rows.groupBy("id_producto").agg(*aggs)
    ranked = top_k(per_product, k, [F.desc("importe"), F.asc("id_producto")])
    cols = ["rank", "id_producto", "importe"] + (["unidades"] if with_units else [])
    return ranked.select(F.col("rank").cast("int").alias("rank"), *cols[1:])


def whole_percent(share) -> F.Column:
    """Share rounded half-to-even to a whole number, written with '%'."""
    return F.concat(F.bround(share, 0).cast("bigint").cast("string"), F.lit("%"))


def share_of_top(top: DataFrame) -> DataFrame:
    """Each ranked product's share of the ranked subtotal (a zero subtotal counts as 1)."""
    # The ranked input holds at most k rows, so one window over all of them is bounded.
    subtotal = F.sum("importe").over(Window.partitionBy())
    total = F.when(F.coalesce(subtotal, F.lit(0)) == 0, F.lit(1)).otherwise(subtotal)
    pct = F.col("importe").cast("decimal(38,10)") * 100 / total
    return top.select("rank", "id_producto", "importe", whole_percent(pct).alias("pct")).orderBy("rank")


def share_of_total(silver: DataFrame) -> DataFrame:
    """Every product's share of all revenue."""
    per = silver.groupBy("id_producto").agg(F.sum("importe").cast(AMOUNT).alias("importe"))
    total = per.agg(F.sum("importe").alias("_total"))
    share = F.when(F.col("_total") == 0, F.lit(0.0)).otherwise(
        F.col("importe").cast("double") * 100.0 / F.col("_total").cast("double"))
    exact_share = F.when(F.col("_total") == 0, F.lit(0)).otherwise(
        F.col("importe").cast("decimal(38,10)") * 100 / F.col("_total"))
    # The one-row total is joined to every product without a key.
    return (per.crossJoin(total)
            .select("id_producto", "importe", share.alias("share"),
                    whole_percent(exact_share).alias("pct"))
            .orderBy(F.desc("importe"), "id_producto"))


def latest_days(summary: DataFrame, n: int = 20) -> DataFrame:
    return summary.orderBy(F.desc("fecha")).limit(n)


def daily_extremes(daily: DataFrame) -> DataFrame:
    """'pico' above both neighbouring days present, 'valle' below both, else null."""
    with_nb = neighbours(daily, ["fecha"], "importe_total", "_")
    v, p, n = F.col("importe_total"), F.col("_prev"), F.col("_next")
    flag = (F.when(p.isNull() | n.isNull(), F.lit(None))
            .when((v > p) & (v > n), F.lit("pico"))
            .when((v < p) & (v < n), F.lit("valle")))
    return with_nb.select("fecha", "importe_total", flag.alias("flag"))


def weekly_change(silver: DataFrame) -> DataFrame:
    """Weekly revenue (weeks from Monday), its change, and the product that moved most.

    Empty weeks between the first and last one are filled with 0. Week-over-
    week comparisons are joins on the week shifted by seven days, so no
    window spans the whole series. The per-week, per-product totals are read
    four times, so they are checkpointed once (they are far smaller than the
    sales they summarise).
    """
    week = F.date_trunc("week", F.col("fecha")).cast("date")
    per_prod = checkpoint(silver.groupBy(week.alias("semana"), "id_producto").agg(
        F.sum("importe").cast(AMOUNT).alias("imp")))
    bounds = per_prod.agg(F.min("semana").alias("w0"), F.max("semana").alias("w1"))
    weeks = bounds.select(F.explode(F.sequence("w0", "w1", F.expr("INTERVAL 7 DAYS"))).alias("semana"))
    totals = per_prod.groupBy("semana").agg(F.sum("imp").cast(AMOUNT).alias("importe"))
    series = (weeks.join(totals, "semana", "left")
              .withColumn("importe", F.coalesce("importe", F.lit(0)).cast(AMOUNT)))
    prev = series.select(F.date_add("semana", 7).alias("semana"), F.col("importe").alias("_prev"))
    first = bounds.select(F.col("w0").alias("_first"))
    out = series.join(prev, "semana", "left").crossJoin(first)
    is_first = F.col("semana") == F.col("_first")
    cambio = F.when(~is_first, (F.col("importe") - F.coalesce("_prev", F.lit(0))).cast(AMOUNT))
    pct = F.when(~is_first & (F.coalesce("_prev", F.lit(0)) != 0),
                 F.col("cambio").cast("double") * 100.0 / F.col("_prev").cast("double"))
    # Product with the largest absolute change against the previous week.
    cur = per_prod.select("semana", "id_producto", F.col("imp").alias("cur"))
    before = per_prod.select(F.date_add("semana", 7).alias("semana"), "id_producto",
                             F.col("imp").alias("old"))
    moves = (cur.join(before, ["semana", "id_producto"], "full")
             .join(bounds, (F.col("semana") > F.col("w0")) & (F.col("semana") <= F.col("w1")))
             .select("semana", "id_producto",
                     F.abs(F.coalesce("cur", F.lit(0)) - F.coalesce("old", F.lit(0))).alias("delta")))
    mover = moves.groupBy("semana").agg(
        F.min(F.struct(F.negative("delta").alias("d"), F.col("id_producto").alias("p"))).alias("_m"))
    return (out.withColumn("cambio", cambio).withColumn("pct", pct)
            .join(mover, "semana", "left")
            .select("semana", "importe", "cambio", "pct",
                    F.when(~is_first, F.col("_m.p")).alias("producto"))
            .orderBy("semana"))


def leading_product(silver: DataFrame, cap: Decimal = REPORT_PRICE_CAP) -> DataFrame:
    """Headline label of the top product: 'id (name)', 'id', or '—' without sales.

    One pass over the capped sales yields revenue and line count per
    (product, written name); that small table is checkpointed and gives both
    the leading product and its most frequent normalised name (ties to the
    smallest).
    """
    from cuadra.functions.text import nfc_name
    spark = silver.sparkSession
    per_name = checkpoint(cap_price(silver, cap).groupBy("id_producto", "nombre_producto").agg(
        F.sum("importe").alias("imp"), F.count(F.lit(1)).alias("c")))
    leader = top_k(per_name.groupBy("id_producto").agg(F.sum("imp").alias("importe")), 1,
                   [F.desc("importe"), F.asc("id_producto")]).select("id_producto")
    # Normalise each distinct written name once, then merge the variants.
    names = (per_name.join(leader, "id_producto", "left_semi")
             .filter(F.col("nombre_producto").isNotNull())
             .select(nfc_name(F.col("nombre_producto")).alias("name"), "c")
             .filter(F.col("name").isNotNull())
             .groupBy("name").agg(F.sum("c").alias("c")))
    best = names.agg(F.min(F.struct(F.negative("c").alias("c"), F.col("name"))).alias("_b")) \
        .select(F.col("_b.name").alias("name"))
    label = (F.when(F.col("id_producto").isNull(), F.lit("—"))
             .when(F.col("name").isNull(), F.col("id_producto"))
             .otherwise(F.format_string("%s (%s)", F.col("id_producto"), F.col("name"))))
    # One output row even on empty input: a single seed row left-joined to the leader.
    return (spark.range(1).join(leader, F.lit(True), "left").join(best, F.lit(True), "left")
            .select(label.alias("lider")))
