"""Order-dependent operators: global positions, neighbours and top-k.

``global_rank`` gives every row its 1-based position in a total order without
a window over the whole table: rows are range-partitioned and sorted in
parallel, each partition is counted, and a row's position is its partition's
offset plus its index inside the partition. Only one row per partition ever
meets in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadra.session import checkpoint


def _order_exprs(order: list) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_rank(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Append the dense, unique 1-based position of each row in ``order``.

    Ties in ``order`` get distinct consecutive positions; give a total order
    when positions must be reproducible. The sorted rows are checkpointed so
    the partition counts and the numbering always see the same partitions.
    """
    exprs = _order_exprs(order)
    ordered = checkpoint(df.repartitionByRange(*exprs).sortWithinPartitions(*exprs)
                         .withColumn("_gr_pid", F.spark_partition_id())
                         .withColumn("_gr_mid", F.monotonically_increasing_id()))
    # One row per partition: the running count of rows in earlier partitions.
    offsets = (ordered.groupBy("_gr_pid").agg(F.count(F.lit(1)).alias("_gr_n"))
               .withColumn("_gr_off", F.coalesce(F.sum("_gr_n").over(
                   Window.orderBy("_gr_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .drop("_gr_n"))
    local_index = F.col("_gr_mid") - F.shiftleft(F.col("_gr_pid").cast("bigint"), 33)
    return (ordered.join(F.broadcast(offsets), "_gr_pid")
            .withColumn(name, F.col("_gr_off") + local_index + 1)
            .drop("_gr_pid", "_gr_mid", "_gr_off"))


def running_total(df: DataFrame, order: list, weight: str, name: str = "cum") -> DataFrame:
    """Append the running sum of ``weight`` in the total ``order`` (inclusive).

    Same scheme as ``global_rank``: a range-partitioned sort, one total per
    partition, and a running sum inside each partition (a window over one
    partition's rows), so no task ever holds more than its own range.
    """
    exprs = _order_exprs(order)
    ordered = checkpoint(df.repartitionByRange(*exprs).sortWithinPartitions(*exprs)
                         .withColumn("_rt_pid", F.spark_partition_id())
                         .withColumn("_rt_mid", F.monotonically_increasing_id()))
    offsets = (ordered.groupBy("_rt_pid").agg(F.sum(weight).alias("_rt_t"))
               .withColumn("_rt_off", F.coalesce(F.sum("_rt_t").over(
                   Window.orderBy("_rt_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .drop("_rt_t"))
    inside = Window.partitionBy("_rt_pid").orderBy("_rt_mid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (ordered.join(F.broadcast(offsets), "_rt_pid")
            .withColumn(name, F.col("_rt_off") + F.sum(weight).over(inside))
            .drop("_rt_pid", "_rt_mid", "_rt_off"))


def rank_within(df: DataFrame, group: list[str], order: list, name: str = "rank") -> DataFrame:
    """1-based position inside each group, for groups of any size.

    Uses ``global_rank`` over (group, order) and subtracts the first position
    of each group, so a huge group is still sorted across many tasks.
    """
    ranked = global_rank(df, [*group, *order], "_rw_pos")
    starts = ranked.groupBy(*group).agg(F.min("_rw_pos").alias("_rw_start"))
    return (ranked.join(starts, group)
            .withColumn(name, F.col("_rw_pos") - F.col("_rw_start") + 1)
            .drop("_rw_pos", "_rw_start"))


def top_k(df: DataFrame, k: int, order: list, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1..k rank.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one merge
    of at most ``k`` rows per partition, so the input is never sorted whole.
    """
    top = df.orderBy(*_order_exprs(order)).limit(k)
    # At most k rows remain, so numbering them in one task is bounded by k.
    return top.withColumn(name, F.row_number().over(Window.orderBy(*_order_exprs(order))))


def neighbours(df: DataFrame, order: list, value: str, prefix: str = "") -> DataFrame:
    """Attach the previous and next row's ``value`` in ``order`` (null at the ends)."""
    ranked = global_rank(df, order, "_nb_pos")
    side = ranked.select(F.col("_nb_pos"), F.col(value).alias("_nb_v"))
    prev = side.select((F.col("_nb_pos") + 1).alias("_nb_pos"), F.col("_nb_v").alias(f"{prefix}prev"))
    nxt = side.select((F.col("_nb_pos") - 1).alias("_nb_pos"), F.col("_nb_v").alias(f"{prefix}next"))
    return ranked.join(prev, "_nb_pos", "left").join(nxt, "_nb_pos", "left").drop("_nb_pos")
