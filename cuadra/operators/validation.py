"""Validation profiles for sales drop lines.

A profile is an ordered list of rules. Each rule has a stable code, a label
for reports, and a boolean column that is true when the line breaks it. The
profiles only read the six raw text fields, so validation is a narrow
projection evaluated next to the scan, before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.functions.parsing import (ParsedNumber, money_value, parse_iso_date,
                                      parse_number, parse_sale_date)
from cuadra.functions.columns import compute_once, row_mark_kept
from cuadra.functions.text import is_missing, trim_blanks

# Report labels of the strict and basic rules, in rule order.
LABELS = {
    "fecha_invalida": "fecha inválida o faltante",
    "fecha_fuera_de_rango": "fecha fuera de rango",
    "cliente_faltante": "id_cliente faltante",
    "cliente_formato": "id_cliente formato inválido",
    "producto_faltante": "id_producto faltante",
    "producto_formato": "id_producto formato inválido",
    "unidades_no_numericas": "unidades no numéricas",
    "unidades_negativas": "unidades negativas",
    "unidades_cero": "unidades cero",
    "unidades_fuera_de_rango": "unidades fuera de rango",
    "precio_no_numerico": "precio no numérico o faltante",
    "precio_negativo": "precio negativo",
    "precio_fuera_de_rango": "precio fuera de rango",
}

PERIOD_START = dt.date(2025, 1, 1)
DEFAULT_AS_OF = dt.date(2025, 12, 31)
CUSTOMER_PATTERN = r"^C[0-9]{3}$"
PRODUCT_PATTERN = r"^P[0-9]{3}$"
MAX_UNITS = 100
MAX_PRICE = 1000


@dataclass(frozen=True)
class Rule:
    """One check: ``fails`` is a never-null boolean column."""
    code: str
    label: str
    fails: Column


def _rule(code: str, fails: Column, label: str | None = None) -> Rule:
    return Rule(code, label or LABELS.get(code, code), F.coalesce(fails, F.lit(True)))


# Parsed parts of the raw fields, computed once per row (see ``with_parsed``).
PARSED = {
    "_x_day": lambda: parse_sale_date("fecha"),
    "_x_cli": lambda: trim_blanks("id_cliente"),
    "_x_cli_missing": lambda: is_missing("id_cliente"),
    "_x_prod": lambda: trim_blanks("id_producto"),
    "_x_prod_missing": lambda: is_missing("id_producto"),
}


def _number_parts(prefix: str, col: str, decimal_comma: bool) -> dict:
    return parse_number(col, decimal_comma).columns(prefix)


def parsed_columns(profile: str) -> dict[str, Column]:
    """The parsed parts a profile needs, as named columns."""
    cols = {name: make() for name, make in PARSED.items()}
    cols.update(_number_parts("_x_u", "unidades", False))
    cols.update(_number_parts("_x_p", "precio_unitario", True))
    if profile == "first_failure":
        cols.update(_number_parts("_x_pn", "precio_unitario", False))
    if profile == "domain":
        cols["_x_money"] = money_value("precio_unitario")
        cols["_x_iso"] = parse_iso_date("fecha")
        cols["_x_units_text"] = trim_blanks("unidades")
    return cols


def with_parsed(df: DataFrame, profile: str = "strict") -> DataFrame:
    """Add the parsed parts of the sale fields as ``_x_*`` columns.

    The parts are computed once per row (``compute_once``), so a later filter
    on the validation result refers to these columns instead of re-inlining
    every regular expression and date parse into the predicate.
    """
    return compute_once(df, parsed_columns(profile))


def drop_parsed(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_x_")])


def _col(name: str) -> Column:
    return F.col(name)


def _date_rules(start: dt.date | None, as_of: dt.date | None) -> list[Rule]:
    day = _col("_x_day")
    rules = [_rule("fecha_invalida", day.isNull())]
    if start is not None and as_of is not None:
        outside = (day < F.lit(start)) | (day > F.lit(as_of))
        rules.append(_rule("fecha_fuera_de_rango", day.isNotNull() & outside))
    return rules


def _id_rules(short: str, name: str, pattern: str | None) -> list[Rule]:
    missing = _col(f"_x_{short}_missing")
    rules = [_rule(f"{name}_faltante", missing)]
    if pattern is not None:
        rules.append(_rule(f"{name}_formato", ~missing & ~_col(f"_x_{short}").rlike(pattern)))
    return rules


def strict_rules(as_of: dt.date = DEFAULT_AS_OF, start: dt.date = PERIOD_START,
                 max_units: float = MAX_UNITS, max_price: float = MAX_PRICE) -> list[Rule]:
    """All failures, in order: date, customer, product, units, price."""
    units = ParsedNumber.from_columns("_x_u")
    price = ParsedNumber.from_columns("_x_p")
    return [
        *_date_rules(start, as_of),
        *_id_rules("cli", "cliente", CUSTOMER_PATTERN),
        *_id_rules("prod", "producto", PRODUCT_PATTERN),
        _rule("unidades_no_numericas", ~units.ok),
        _rule("unidades_negativas", units.ok & units.lt(0)),
        _rule("unidades_cero", units.ok & units.eq(0)),
        _rule("unidades_fuera_de_rango", units.ok & units.gt(max_units)),
        _rule("precio_no_numerico", ~price.ok),
        _rule("precio_negativo", price.ok & price.lt(0)),
        _rule("precio_fuera_de_rango", price.ok & price.gt(max_price)),
    ]


def basic_rules() -> list[Rule]:
    """Lenient checks: a real day, ids present, units > 0, price >= 0."""
    units = ParsedNumber.from_columns("_x_u")
    price = ParsedNumber.from_columns("_x_p")
    return [
        *_date_rules(None, None),
        *_id_rules("cli", "cliente", None),
        *_id_rules("prod", "producto", None),
        _rule("unidades_no_numericas", ~units.ok),
        _rule("unidades_negativas", units.ok & units.lt(0)),
        _rule("unidades_cero", units.ok & units.eq(0)),
        _rule("precio_no_numerico", ~price.ok),
        _rule("precio_negativo", price.ok & price.lt(0)),
    ]


def first_failure_rules() -> list[Rule]:
    """Parse errors, then non-positive units, then non-positive price; no comma rule."""
    units = ParsedNumber.from_columns("_x_u")
    price = ParsedNumber.from_columns("_x_pn")
    return [
        _rule("parse_fecha", _col("_x_day").isNull()),
        _rule("parse_unidades", ~units.ok),
        _rule("parse_precio", ~price.ok),
        _rule("unidades_no_positivas", ~(units.gt(0))),
        _rule("precio_no_positivo", ~(price.gt(0))),
    ]


def domain_rules() -> list[Rule]:
    """Documented domain rules: ISO date, integer units >= 0, price >= 0, required ids."""
    units_text = _col("_x_units_text")
    integer = units_text.rlike(r"^[+-]?[0-9]+$")
    negative = units_text.rlike(r"^-[0-9]*[1-9][0-9]*$")
    price = _col("_x_money")
    return [
        _rule("fecha_iso", _col("_x_iso").isNull()),
        _rule("cliente_requerido", _col("_x_cli_missing")),
        _rule("producto_formato", _col("_x_prod_missing") | ~_col("_x_prod").rlike(r"^P[0-9]+$")),
        _rule("unidades_entero", ~integer | negative),
        _rule("precio_no_negativo", price.isNull() | (price < 0)),
    ]


def mask_rules(as_of: dt.date = DEFAULT_AS_OF, start: dt.date = PERIOD_START) -> list[Rule]:
    """The strict rules without the zero-units rule."""
    return [r for r in strict_rules(as_of, start) if r.code != "unidades_cero"]


PROFILES = {
    "strict": strict_rules,
    "basic": basic_rules,
    "first_failure": first_failure_rules,
    "mask": mask_rules,
    "domain": domain_rules,
}


def failed_labels(rules: list[Rule], use_codes: bool = False) -> list[Column]:
    """For each rule its label, or code, if the line fails it, else null."""
    return [F.when(r.fails, F.lit(r.code if use_codes else r.label)) for r in rules]


def reasons_column(rules: list[Rule], use_codes: bool = False) -> Column:
    """Array of every failed rule, in rule order (empty when the line passes)."""
    return F.array_compact(F.array(*failed_labels(rules, use_codes)))


def first_failure_column(rules: list[Rule]) -> Column:
    """Code of the first failed rule, or null."""
    expr = F.lit(None).cast("string")
    for r in reversed(rules):
        expr = F.when(r.fails, F.lit(r.code)).otherwise(expr)
    return expr


def validate(df: DataFrame, profile: str | list[Rule] = "strict", *,
             as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Append ``_reasons``, ``_reason`` ('; '-joined) and ``_valid`` to drop lines.

    ``profile`` is a profile name or a user-supplied rule list; custom rules
    may refer to the raw fields or to the parsed ``_x_*`` parts. The strict
    and basic profiles report labels; the domain profile reports rule codes.
    The ``_x_*`` parts stay on the result for typing; ``drop_parsed`` removes
    them. ``_valid`` and ``_reason`` don't refer to the array of reasons, whose
    filter runs outside generated code, so it is built only where it is used.
    """
    if isinstance(profile, str):
        factory = PROFILES[profile]
        rules = factory(as_of) if profile in ("strict", "mask") else factory()
        use_codes = profile == "domain"
        parsed = with_parsed(df, profile)
    else:
        rules, use_codes = profile, False
        parsed = with_parsed(df, "strict")
    ok = row_mark_kept()
    for r in rules:
        ok = ok & ~F.coalesce(r.fails, F.lit(False))
    return parsed.withColumns({
        "_reasons": reasons_column(rules, use_codes),
        "_reason": F.concat_ws("; ", *failed_labels(rules, use_codes)),
        "_valid": ok})


def validate_first_failure(df: DataFrame) -> DataFrame:
    """Append ``_reason`` (first failed check or null) and ``_valid``."""
    return (with_parsed(df, "first_failure")
              .withColumn("_reason", first_failure_column(first_failure_rules()))
              .withColumn("_valid", F.col("_reason").isNull() & row_mark_kept()))


def validate_mask(df: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Append one never-null ``_valid`` flag; zero units are allowed."""
    ok = F.lit(True)
    for r in mask_rules(as_of):
        ok = ok & ~r.fails
    return with_parsed(df, "mask").withColumn("_valid", ok & row_mark_kept())
