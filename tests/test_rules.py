"""Validation profiles on hand-built drop lines, including odd ones."""

from __future__ import annotations

import pytest

from cuadra.operators.validation import validate, validate_first_failure, validate_mask

COLS = "fecha string, id_cliente string, id_producto string, nombre_producto string, " \
       "unidades string, precio_unitario string, _source_file string, _line int"

# (fecha, cliente, producto, unidades, precio) -> strict reasons
STRICT = [
    (("2025-06-30", "C417", "P082", "-7", "3.20"), ["unidades negativas"]),
    (("2025-06-31", "C417", "P082", "7", "3.20"), ["fecha inválida o faltante"]),
    (("2025-06-30", " \t", "P082", "0.0", "3.20"), ["id_cliente faltante", "unidades cero"]),
    (("2025-06-30", "C417", "nan", "7", "gratis"), ["id_producto faltante", "precio no numérico o faltante"]),
    (("2025-06-30", "C417", "P082", "una docena", None), ["unidades no numéricas", "precio no numérico o faltante"]),
    (("2025-06-30", "C417", "P082", "7", "12345678901234567890"), ["precio fuera de rango"]),
    (("2025-01-01", "C001", "P001", "100", "0"), []),
    (("2025-01-01", "C001", "P001", "2.5", "1000"), []),
    (("2025-01-01", "C001", "P001", "101", "12,50"), ["unidades fuera de rango"]),
    (("2025-01-01", "C001", "P001", "2,5", "1000.01"), ["unidades no numéricas", "precio fuera de rango"]),
    (("2025-01-01", "C001", "P001", "1", "1.234,56"), ["precio no numérico o faltante"]),
    (("2025-12-31", " C001 ", "\tP001", "1e2", " 5 "), []),
    (("2024-12-31", "c001", "C0001", "1", "5"), ["fecha fuera de rango", "id_cliente formato inválido",
                                                "id_producto formato inválido"]),
    (("2026-01-01", "N/A", "null", "NaN", "inf"), ["fecha fuera de rango", "id_cliente faltante",
                                                   "id_producto faltante", "unidades no numéricas",
                                                   "precio no numérico o faltante"]),
    (("ayer", "C001", "P001", "1", "-5.00"), ["fecha inválida o faltante", "precio negativo"]),
    (("2025/3/17", "C001", "P001", "1", "5"), []),
    (("3/17/2025", "C001", "P001", "1", "5"), []),
    (("20250317", "C001", "P001", "1", "5"), []),
    (("2025-03-17T23:30:00-05:00", "C001", "P001", "1", "5"), []),
    (("2025-02-30", "C001", "P001", "1", "5"), ["fecha inválida o faltante"]),
    (("2025-003-04", "C001", "P001", "1", "5"), ["fecha inválida o faltante"]),
    ((None, None, None, None, None), ["fecha inválida o faltante", "id_cliente faltante",
                                      "id_producto faltante", "unidades no numéricas",
                                      "precio no numérico o faltante"]),
    (("2025-01-01", "C１２３", "P001", "1", "€12"), ["id_cliente formato inválido",
                                                   "precio no numérico o faltante"]),
]


def _frame(spark, cases):
    rows = [(f, c, p, None, u, pr, "f.csv", i + 1) for i, ((f, c, p, u, pr), _) in enumerate(cases)]
    return spark.createDataFrame(rows, COLS)


def _by_line(df, col):
    return {r["_line"]: r[col] for r in df.collect()}


def test_strict_lists_every_failure_in_rule_order(spark):
    got = _by_line(validate(_frame(spark, STRICT), "strict"), "_reasons")
    for i, (_, want) in enumerate(STRICT):
        assert got[i + 1] == want, (STRICT[i][0], got[i + 1])


def test_strict_joined_reason_and_flag(spark):
    rows = validate(_frame(spark, STRICT), "strict").collect()
    for r in rows:
        assert r["_reason"] == "; ".join(r["_reasons"])
        assert r["_valid"] == (len(r["_reasons"]) == 0)


def test_basic_is_lenient_and_implied_by_strict(spark):
    df = _frame(spark, STRICT)
    strict = _by_line(validate(df, "strict"), "_valid")
    basic = _by_line(validate(df, "basic"), "_reasons")
    for line, ok in strict.items():
        if ok:
            assert basic[line] == []
    assert basic[13] == []
    assert basic[3] == ["id_cliente faltante", "unidades cero"]
    assert basic[9] == []


def test_first_failure_reports_one_code(spark):
    got = _by_line(validate_first_failure(_frame(spark, STRICT)), "_reason")
    assert [got[line] for line in (1, 2, 3, 4, 5)] == [
        "unidades_no_positivas", "parse_fecha", "unidades_no_positivas", "parse_precio", "parse_unidades"]
    assert got[7] == "precio_no_positivo"
    assert got[9] == "parse_precio"


def test_mask_differs_from_strict_only_on_zero_units(spark):
    df = _frame(spark, STRICT)
    strict = validate(df, "strict").collect()
    mask = _by_line(validate_mask(df), "_valid")
    for r in strict:
        if r["_reasons"] == ["unidades cero"]:
            assert mask[r["_line"]] is True
        else:
            assert mask[r["_line"]] == r["_valid"]


@pytest.mark.parametrize("units,ok", [("0", True), ("-0", True), ("2.5", False), ("1e2", False),
                                      ("-3", False), ("+4", True), (None, False)])
def test_domain_integer_units(spark, units, ok):
    df = spark.createDataFrame([("2025-01-01", "C1", "P12", None, units, "1", "f", 1)], COLS)
    reasons = validate(df, "domain").first()["_reasons"]
    assert ("unidades_entero" not in reasons) == ok


def test_long_prices_and_accents_of_any_script(spark):
    from cuadra.functions.parsing import money_value
    from cuadra.functions.text import standard_text

    rows = spark.createDataFrame([("12345678901234567890", "Ελλάδα й Ñandú")], "price string, name string")
    got = rows.select(money_value("price").alias("price"), standard_text(rows.name).alias("name")).first()
    assert got.price is None and got.name == "Ελλαδα и Nandu"


def test_validity_and_reason_need_no_array_of_reasons(spark):
    rows = spark.createDataFrame([("2025-01-05T10:00", "C001", "P001", "1", "2,50"), ("5/1/2025", "C1", "", "0", "x")],
                                 "fecha string, id_cliente string, id_producto string, unidades string, precio_unitario string")
    checked = validate(rows, "strict")
    assert [(r["_valid"], r["_reason"]) for r in checked.collect()] == [
        (not r["_reasons"], "; ".join(r["_reasons"])) for r in checked.collect()]
    plan = checked.select("_valid", "_reason")._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan
