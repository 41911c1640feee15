"""What a run leaves in the quarantine folder, and numbers too small for a decimal. All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cuadra.operators.cleaning import BRONZE_FIELDS
from cuadra.operators.validation import validate
from cuadra.plans import jobs

T = dt.datetime(2025, 6, 1)
LINES = ("fecha string, id_cliente string, id_producto string, nombre_producto string, unidades string, "
         "precio_unitario string, canal string, _corrupt_record string, _source_file string, _line int, "
         "_ingest_ts timestamp, _batch_id string")


def checked(spark, *amounts):
    return validate(spark.createDataFrame([
        ("2025-05-01", "C001", "P001", None, units, price, None, None, "a.csv", i, T, "b1")
        for i, (units, price) in enumerate(amounts, 1)], LINES), "strict")


def test_quarantine_has_a_header_even_without_rejects(spark, tmp_path):
    assert jobs.write_quarantine(checked(spark, ("1", "2")), str(tmp_path)).isEmpty()
    empty = spark.read.option("header", True).csv(str(tmp_path / "quarantine_csv"))
    assert empty.columns[:2] == ["fecha", "id_cliente"] and empty.isEmpty()
    jobs.write_quarantine(checked(spark, ("1", "2"), ("x", "2")), str(tmp_path))
    stored = spark.read.option("header", True).csv(str(tmp_path / "quarantine_csv"))
    assert [(r.unidades, r["_batch_id"]) for r in stored.collect()] == [("x", "b1")]
    assert jobs.read_layer(spark, str(tmp_path), "quarantine").count() == 1


def test_files_of_one_batch_share_its_folder_and_the_table_has_few(spark, tmp_path):
    lines = checked(spark, ("x", "2"), ("y", "2"))
    runs = [lines, lines.withColumn("_source_file", F.lit("b.csv")), lines.withColumn("_source_file", F.lit("b.csv"))]
    for run in runs:
        jobs.land_bronze(run.select(*BRONZE_FIELDS, "_source_file", "_line", "_ingest_ts", "_batch_id"), str(tmp_path))
        jobs.write_quarantine(run, str(tmp_path))
    for layer in ["bronze", "quarantine"]:
        rows = jobs.read_layer(spark, str(tmp_path), layer).select("_source_file", "_line").collect()
        assert sorted(map(tuple, rows)) == [("a.csv", 1), ("a.csv", 2), ("b.csv", 1), ("b.csv", 2)]
    for layer in ["bronze", "quarantine_csv"]:
        assert not [p for p in (tmp_path / layer / "_batch_id=b1").iterdir() if p.is_dir()]
    stored = spark.read.option("header", True).csv(str(tmp_path / "quarantine_csv"))
    assert sorted(r.unidades for r in stored.collect()) == ["x", "x", "y", "y"]

    batches = lines.withColumn("_batch_id", F.explode(F.transform(F.sequence(F.lit(1), F.lit(200)), lambda n: n.cast("string"))))
    jobs.write_quarantine(batches, str(tmp_path / "many"))
    assert jobs.read_layer(spark, str(tmp_path / "many"), "quarantine").count() == 400
    assert len(list((tmp_path / "many" / "quarantine").glob("_*=*"))) <= jobs.QUARANTINE_GROUPS


def test_tiny_numbers_keep_their_sign(spark):
    rows = checked(spark, ("1e-19", "1"), ("-1e-19", "1"), ("0e5", "1"), ("1", "-1e-30"), ("1", "0.00")).orderBy("_line").collect()
    assert [r["_valid"] for r in rows] == [True, False, False, False, True]
    assert "negativas" in rows[1]["_reason"] and "cero" in rows[2]["_reason"] and "negativo" in rows[3]["_reason"]
