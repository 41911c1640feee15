"""Hourly sales of the point-of-sale feed, published once an hour is final.

An event counts if a copy of it arrived within a stated delay. Event time,
less that delay, is the watermark: it tells when nothing more can arrive for
an hour, and lets Spark forget the event ids and sums of hours that are over.
The state therefore covers about two delays, however long the feed runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.validation import validate
from cuadra.functions.parsing import ParsedNumber
from cuadra.streaming.events import EVENT_COLUMNS, event_stream

HOURS_SCHEMA = "emisor string, hora timestamp, lineas bigint, importe decimal(38,5)"


def on_time(delay_hours: int) -> Column:
    """Whether a copy arrived no earlier than its event and at most ``delay_hours`` after it."""
    delay = F.unix_micros("received_ts") - F.unix_micros("event_ts")
    return delay.between(0, delay_hours * 3_600_000_000)


def closed_hours(events: DataFrame, delay_hours: int = 24) -> DataFrame:
    """(emisor, hora, lineas, importe) of each final hour, from a stream of events in the order of their arrival.

    Resent copies count once, and only valid sales count, but any event that
    is on time moves the watermark. An hour without valid sales gives no row.
    """
    delay = f"{delay_hours} hours"
    counted = (events.select(*EVENT_COLUMNS).filter(on_time(delay_hours)).withWatermark("event_ts", delay)
               .dropDuplicatesWithinWatermark(["event_id"]))
    amount = ParsedNumber.from_columns("_x_u").rounded(3) * ParsedNumber.from_columns("_x_p").rounded(2)
    return (validate(counted, "strict").filter("_valid")
            .groupBy("emisor", F.window("event_ts", "1 hour").alias("hour"))
            .agg(F.count("*").alias("lineas"), F.sum(amount).cast("decimal(38,5)").alias("importe"))
            .select("emisor", F.col("hour.start").alias("hora"), "lineas", "importe"))


def publish_closed_hours(spark: SparkSession, source_dir: str, root: str, delay_hours: int = 24,
                         max_files_per_trigger: int = 1) -> DataFrame:
    """Process the event files that have arrived in ``source_dir``; return all hours published so far.

    Final hours are appended to ``root/hours`` and copies that are not on time
    to ``root/late``. Both are written exactly once: a later call goes on where
    the last one ended or stopped.
    """
    def run(rows: DataFrame, name: str) -> None:
        (rows.writeStream.format("parquet").outputMode("append").option("path", os.path.join(root, name))
         .option("checkpointLocation", os.path.join(root, "progress", name)).trigger(availableNow=True).start()
         .awaitTermination())

    run(closed_hours(event_stream(spark, source_dir, max_files_per_trigger), delay_hours), "hours")
    run(event_stream(spark, source_dir, max_files_per_trigger).filter(~on_time(delay_hours)), "late")
    return spark.read.schema(HOURS_SCHEMA).parquet(os.path.join(root, "hours"))
