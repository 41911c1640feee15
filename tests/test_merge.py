"""Last-write-wins dedup, upserts and replace-by-key on small tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from cuadra.operators.cleaning import latest_per_key
from cuadra.plans.warehouse import merge_clean_batch

T0 = dt.datetime(2025, 1, 1, 10, 0, 0)
SCHEMA = "k string, v int, _ingest_ts timestamp, _source_file string, _line int"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_per_key_is_independent_of_split_and_order(spark):
    data = [("hot", i % 7, T0 + dt.timedelta(seconds=i % 5), f"f{i % 3}", i) for i in range(300)]
    data += [("cold", 1, T0, "f", 1), ("cold", 2, T0, "f", 2)]
    one = spark.createDataFrame(data, SCHEMA).repartition(1)
    many = spark.createDataFrame(list(reversed(data)), SCHEMA).repartition(7)
    order = ["_ingest_ts", "_source_file", "_line"]
    a, b = latest_per_key(one, ["k"], order), latest_per_key(many, ["k"], order)
    assert rows(a) == rows(b)
    best = max((d for d in data if d[0] == "hot"), key=lambda d: (d[2], d[3], d[4]))
    assert {r["k"]: r["_line"] for r in a.collect()}["hot"] == best[4]
    assert {r["k"]: r["v"] for r in a.collect()}["cold"] == 2


def test_latest_per_key_sorts_parts_of_even_size(spark):
    rows = spark.range(100).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    latest = latest_per_key(rows, ["k"], ["v"])
    assert sorted(r["v"] for r in latest.collect()) == list(range(93, 100))
    assert "REBALANCE_PARTITIONS_BY_COL" in latest._jdf.queryExecution().executedPlan().toString()


def test_a_batch_is_computed_once_for_the_clean_table_and_its_ledger(spark, tmp_path):
    schema = ("fecha date, id_cliente string, id_producto string, unidades int, precio_unitario int, "
              "_ingest_ts timestamp, _source_file string, _line int, _batch_id string")
    rows = spark.createDataFrame([(dt.date(2025, 1, 5), "C001", "P001", 1, 2, dt.datetime(2025, 1, 6), "a.csv", 1, "b")], schema)
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    for runs in [1, 2]:
        assert merge_clean_batch(spark, str(tmp_path), rows.mapInPandas(count, schema)).count() == 1
        assert computed.value == runs
