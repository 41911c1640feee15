"""Distributed ordering helpers against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cuadra.operators.ranking import global_rank, neighbours, rank_within, running_total, top_k


def test_global_rank_matches_sorting(spark):
    random.seed(7)
    data = [(random.randint(0, 50), f"k{i:04d}") for i in range(500)]
    df = spark.createDataFrame(data, "v int, k string").repartition(5)
    got = {r["k"]: r["rank"] for r in global_rank(df, ["v", "k"]).collect()}
    want = {k: i + 1 for i, (v, k) in enumerate(sorted(data))}
    assert got == want


def test_rank_within_groups_and_running_total(spark):
    data = [("a" if i % 3 else "b", i % 11, 1 + i % 4) for i in range(200)]
    df = spark.createDataFrame(data, "g string, v int, w int").repartition(4)
    ranked = rank_within(df.withColumn("id", F.monotonically_increasing_id()), ["g"], ["v", "id"])
    for g in ("a", "b"):
        ranks = sorted(r["rank"] for r in ranked.filter(F.col("g") == g).collect())
        assert ranks == list(range(1, len([d for d in data if d[0] == g]) + 1))
    freq = df.groupBy("g", "v").agg(F.sum("w").alias("w"))
    cum = {(r["g"], r["v"]): r["cum"] for r in running_total(freq, ["g", "v"], "w").collect()}
    total, want = 0, {}
    for key, w in sorted({(g, v): sum(d[2] for d in data if (d[0], d[1]) == (g, v))
                          for g, v, _ in data}.items()):
        total += w
        want[key] = total
    assert cum == want


def test_top_k_and_neighbours(spark):
    df = spark.createDataFrame([(i, (i * 37) % 101) for i in range(60)], "d int, x int")
    top = [r["d"] for r in top_k(df, 5, [F.desc("x"), "d"]).orderBy("rank").collect()]
    assert top == [d for d, _ in sorted([(i, (i * 37) % 101) for i in range(60)], key=lambda t: (-t[1], t[0]))[:5]]
    nb = {r["d"]: (r["_prev"], r["_next"]) for r in neighbours(df, ["d"], "x", "_").collect()}
    assert nb[0] == (None, 37) and nb[59] == ((58 * 37) % 101, None)
