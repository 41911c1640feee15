"""The lasting warehouse can be opened by its folder alone, and filling it again changes nothing."""

from __future__ import annotations

from cuadra.plans import sales, warehouse
from cuadra.plans.warehouse_store import warehouse_tables_job
from table_comparison import data_dir


def test_warehouse_is_kept_and_refilled_without_change(spark, tmp_path):
    data, folder = data_dir("sf0.001"), str(tmp_path / "store")
    first = {r["objeto"]: (r["kind"], r["filas"], r["importe"]) for r in warehouse_tables_job(spark, data, folder).collect()}
    total = sales.sales_kpis(spark, data).first()
    fact = warehouse.fact(spark, data)
    assert first["clean_ventas"] == ("table", total["transacciones"], total["ingresos"])
    assert first["ventas_diarias"] == ("view", sales.daily_sales(spark, data).count(), total["ingresos"])
    assert first["raw_ventas"] == ("table", sales.lines(spark, data).count(), None)
    assert first["fact_ventas"][1] == fact.count()
    assert first["ventas_diarias_producto"] == (
        "view", fact.select("fecha", "id_producto").distinct().count(), first["fact_ventas"][2])
    assert len(first) == 7
    again = warehouse_tables_job(spark, data, folder)
    assert {r["objeto"]: (r["kind"], r["filas"], r["importe"]) for r in again.collect()} == first


def test_empty_input_gives_every_object(spark, tmp_path):
    data = tmp_path / "empty"
    for name in ["ventas_raw", "drop_files", "productos_raw"]:
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").limit(0).write.parquet(str(data / f"{name}.parquet"))
    objects = warehouse_tables_job(spark, str(data), str(tmp_path / "store")).collect()
    assert len(objects) == 7 and all(r["filas"] == 0 and not r["importe"] for r in objects)
