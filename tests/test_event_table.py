"""How new events are stored. All events are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from cuadra.streaming.events import EVENT_SCHEMA, store_new_events


def test_a_day_gets_one_file_however_many_tasks_read_the_events(spark, tmp_path):
    rows = spark.range(0, 4000, 1, 8).select(
        F.col("id").alias("event_id"), F.timestamp_seconds(F.col("id") % 5 * 86400).alias("event_ts"),
        F.timestamp_seconds(F.lit(864000)).alias("received_ts"))
    events = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit("x").alias(f.name) for f in EVENT_SCHEMA])
    with_many_tasks = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(with_many_tasks, "false")
    try:
        store_new_events(spark, events, str(tmp_path / "events"))
    finally:
        spark.conf.set(with_many_tasks, "true")
    assert spark.read.parquet(str(tmp_path / "events")).count() == 4000
    assert [len(list(day.glob("part-*"))) for day in (tmp_path / "events").glob("dia=*")] == [1] * 5
