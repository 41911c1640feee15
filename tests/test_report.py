"""The saved sales report and the figures of the event monitor."""

from __future__ import annotations

import datetime as dt
from cuadra.operators.validation import validate
from cuadra.streaming.events import EVENT_SCHEMA, sender_hours

LINES = ("fecha string, id_cliente string, id_producto string, nombre_producto string, unidades string, "
         "precio_unitario string, canal string, _corrupt_record string, _source_file string, _line int, "
         "_ingest_ts timestamp, _batch_id string")
T = dt.datetime(2025, 5, 2)


def test_sender_hours_count_rejects_and_delays(spark):
    def event(i, minute, delay, units):
        at = dt.datetime(2025, 5, 1, 9, minute)
        return i, at, at + dt.timedelta(seconds=delay), "T1", "2025-05-01", "C001", "P001", units, "2.50"

    events = spark.createDataFrame([event(1, 5, 1.5, "1"), event(2, 59, 90000.25, "-1")], EVENT_SCHEMA)
    assert [tuple(r) for r in sender_hours(validate(events, "strict")).collect()] == [
        ("T1", dt.datetime(2025, 5, 1, 9), 2, 1, 90000.25)]
