"""Hours are published once, when they are final. All events are made up for the tests."""

from __future__ import annotations

import datetime as dt

from cuadra.streaming.events import EVENT_SCHEMA
from cuadra.streaming.hours import publish_closed_hours

T = dt.datetime(2025, 5, 1, 10, 0)


def hours(n: float) -> dt.timedelta:
    return dt.timedelta(hours=n)


def test_hours_close_once_and_late_copies_are_set_aside(spark, tmp_path):
    source, root = str(tmp_path / "feed"), str(tmp_path / "out")

    def arrive(*events):
        rows = [(i, T + hours(at), T + hours(at + delay), shop, "2025-05-01", "C001", "P001", units, "2.50")
                for i, shop, at, delay, units in events]
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(source)

    def published():
        return {(r.emisor, (r.hora - T) / hours(1), r.lineas, float(r.importe)) for r in
                publish_closed_hours(spark, source, root).collect()}

    arrive((1, "a", 0, 0, "2"), (1, "a", 0, 0.5, "2"), (2, "a", 0.5, 0.1, "3"), (3, "b", 0.9, 0, "cero"))
    arrive((4, "a", 24.9, 0, "1"), (5, "a", 0.95, 24, "1"))
    assert published() == set()  # the first hour ends at 1, and is final from 25 on
    arrive((6, "b", 25, 0, "-1"), (7, "a", 0.2, 25, "9"), (1, "a", 0, 30, "2"), (8, "b", 26, -1, "1"))
    assert published() == {("a", 0, 3, 15.0)}
    assert published() == {("a", 0, 3, 15.0)}
    arrive((4, "a", 24.9, 3, "1"), (9, "b", 60, 0, "1"))
    assert published() == {("a", 0, 3, 15.0), ("a", 24, 1, 2.5)}
    assert sorted(r.event_id for r in spark.read.parquet(root + "/late").collect()) == [1, 7, 8]
