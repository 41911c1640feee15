"""Point-of-sale event feed: exactly-once events and running daily sales.

Events are delivered at least once: a resent copy shares the event id and
payload and arrives later, sometimes weeks later. A watermark cannot bound
that lateness without dropping valid copies or events, so deduplication keeps
its memory in a table instead of in streaming state: each micro-batch keeps
the earliest copy per event id, drops ids already stored (the anti join reads
only the event-day partitions the batch touches) and appends the rest. The
stored table is therefore append-only and itself a clean stream source.

Daily sales are a second streaming query over that table: a stateful
aggregation keyed by sale date. The state holds one row per day, so it stays
small without a watermark, and late events update their day.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (StringType, StructField, StructType, TimestampType, LongType,
                               DateType)

from cuadra.functions.parsing import ParsedNumber
from cuadra.operators.validation import validate
from cuadra.sources.tables import path_exists

EVENT_SCHEMA = StructType([
    StructField("event_id", LongType()),
    StructField("event_ts", TimestampType()),
    StructField("received_ts", TimestampType()),
    StructField("emisor", StringType()),
    StructField("fecha", StringType()),
    StructField("id_cliente", StringType()),
    StructField("id_producto", StringType()),
    StructField("unidades", StringType()),
    StructField("precio_unitario", StringType()),
])
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]
STORED_SCHEMA = StructType(EVENT_SCHEMA.fields + [StructField("dia", DateType())])


def event_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Event files landing in ``source_dir`` (Parquet), oldest first."""
    return (spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
            .option("recursiveFileLookup", True).parquet(source_dir))


def earliest_copies(events: DataFrame) -> DataFrame:
    """One row per event id: the copy received first (copies share everything else)."""
    payload = [c for c in EVENT_COLUMNS if c not in ("event_id", "received_ts")]
    best = events.groupBy("event_id").agg(F.min(F.struct("received_ts", *payload)).alias("_e"))
    return best.select("event_id", *[F.col(f"_e.{c}").alias(c) for c in ["received_ts", *payload]]) \
        .select(*EVENT_COLUMNS)


def store_new_events(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Append the batch's first-seen events to the event table (partitioned by event day)."""
    fresh = earliest_copies(batch).withColumn("dia", F.to_date("event_ts"))
    if path_exists(spark, table):
        days = fresh.select("dia").distinct()
        stored = (spark.read.schema(STORED_SCHEMA).parquet(table)
                  .join(F.broadcast(days), "dia", "left_semi").select("dia", "event_id"))
        fresh = fresh.join(stored, ["dia", "event_id"], "left_anti")
    # One task per day: else each task adds a small file to every day, and later reads open all of them.
    fresh.hint("rebalance", "dia").write.mode("append").partitionBy("dia").parquet(table)


def run_event_dedupe(spark: SparkSession, source_dir: str, table: str, checkpoint_dir: str,
                     max_files_per_trigger: int = 1) -> DataFrame:
    """Deduplicate every available event file into ``table``; return the stored events."""
    query = (event_stream(spark, source_dir, max_files_per_trigger).writeStream
             .foreachBatch(lambda df, _: store_new_events(spark, df, table))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(STORED_SCHEMA).parquet(table).select(*EVENT_COLUMNS)


def dedupe_events_within(stream: DataFrame, delay: str) -> DataFrame:
    """Drop resent copies that arrive within ``delay`` of the first one (bounded state).

    For feeds whose copies are known to arrive within a bounded delay; state
    is kept per event id until the watermark on the receive time passes it.
    """
    return (stream.withWatermark("received_ts", delay)
            .dropDuplicatesWithinWatermark(["event_id"]))


def daily_event_sales(events: DataFrame) -> DataFrame:
    """Per parsed sale date: exact revenue and event count of strictly valid events."""
    checked = validate(events, "strict").filter(F.col("_valid"))
    units = ParsedNumber.from_columns("_x_u").rounded(3)
    price = ParsedNumber.from_columns("_x_p").rounded(2)
    return (checked.groupBy(F.col("_x_day").alias("fecha"))
            .agg(F.sum(units * price).cast("decimal(38,5)").alias("importe_total"),
                 F.count(F.lit(1)).alias("lineas")))


def run_event_daily(spark: SparkSession, table: str, out: str, checkpoint_dir: str) -> DataFrame:
    """Stream the stored events into the running daily totals written to ``out``."""
    source = spark.readStream.schema(STORED_SCHEMA).parquet(table)

    def publish(batch: DataFrame, _: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    query = (daily_event_sales(source.select(*EVENT_COLUMNS)).writeStream
             .outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out)


def sender_hours(checked: DataFrame) -> DataFrame:
    """Events, rejects and longest delay in seconds per sender and hour, over validated events."""
    delay = (F.unix_micros("received_ts") - F.unix_micros("event_ts")) / F.lit(1e6)
    return (checked.groupBy("emisor", F.date_trunc("hour", "event_ts").alias("hora"))
            .agg(F.count(F.lit(1)).alias("eventos"), F.count_if(~F.col("_valid")).alias("rechazados"),
                 F.max(delay).alias("retraso_max")))


def start_event_monitor(spark: SparkSession, table: str, out: str, dead_letters: str, checkpoint_dir: str,
                        interval: str = "30 seconds") -> list[StreamingQuery]:
    """Watch the deduplicated event table: hourly figures to ``out``, rejects with reasons to ``dead_letters``.

    Both queries look for new events every ``interval`` until they are
    stopped, and resume from ``checkpoint_dir``. The state has one row per
    sender and hour and no watermark, so an event updates its hour however
    late it arrives.
    """
    stored = spark.readStream.schema(STORED_SCHEMA).parquet(table)
    checked = validate(stored.select(*EVENT_COLUMNS), "strict")

    def publish(batch: DataFrame, _: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    hours = (sender_hours(checked).writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", os.path.join(checkpoint_dir, "hours"))
             .trigger(processingTime=interval).start())
    rejects = (checked.filter(~F.col("_valid")).select(*EVENT_COLUMNS, "_reason").writeStream
               .format("parquet").option("path", dead_letters)
               .option("checkpointLocation", os.path.join(checkpoint_dir, "rejects"))
               .trigger(processingTime=interval).start())
    return [hours, rejects]
