"""Parsing expressions for sale fields written as text.

All parsers are null-safe built-in expressions (no Python UDFs), so they run
inside whole-stage code generation next to the scan.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadra.functions.text import trim_blanks

# Number syntax accepted for units and prices: optional sign, digits, an
# optional fraction and an optional exponent. NaN, inf, '.5' and '5.' fail.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Sale date layouts yyyy-M-d, yyyy/M/d, M/d/yyyy and yyyyMMdd: a shape check and
# the rewrite that turns the layout into yyyy-M-d. The shape checks keep a
# layout from accepting a neighbour's text (for example '2025-003-04'). The
# first layout, by far the most common, needs no rewrite.
DATE_LAYOUTS = [
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", None),
    (r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$", "$1-$2-$3"),
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", "$3-$1-$2"),
    (r"^([0-9]{4})([0-9]{2})([0-9]{2})$", "$1-$2-$3"),
]

WIDE_DECIMAL = "decimal(38,18)"


def number_text(col: Column | str, decimal_comma: bool = False) -> Column:
    """Trimmed number text, with every comma turned into a dot when asked."""
    t = trim_blanks(col)
    return F.replace(t, F.lit(","), F.lit(".")) if decimal_comma else t


def is_number(text: Column) -> Column:
    """True when the (already normalised) text is a finite number; null-safe."""
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


class ParsedNumber:
    """A number parsed from text, compared exactly where the value fits.

    ``wide`` is the value as DECIMAL(38,18) (null when it does not fit), and
    ``approx`` the double value, only where comparisons need it: for numbers
    beyond that range, and for those so small that they round to zero there.
    """

    def __init__(self, text: Column, ok: Column | None = None, wide: Column | None = None,
                 approx: Column | None = None):
        self.text = text
        self.ok = is_number(text) if ok is None else ok
        self.wide = F.when(self.ok, text.try_cast(WIDE_DECIMAL)) if wide is None else wide
        tiny = (self.wide == 0) & text.rlike("^[^eE]*[1-9]")
        self.approx = (F.when(self.ok & (self.wide.isNull() | tiny), text.try_cast("double"))
                       if approx is None else approx)

    def columns(self, prefix: str) -> dict[str, Column]:
        """The parsed parts as named columns, to compute them once per row."""
        return {f"{prefix}_ok": self.ok, f"{prefix}_wide": self.wide,
                f"{prefix}_approx": self.approx}

    @classmethod
    def from_columns(cls, prefix: str) -> "ParsedNumber":
        """Refer to parts previously materialised with ``columns``."""
        return cls(F.lit(None).cast("string"), F.col(f"{prefix}_ok"), F.col(f"{prefix}_wide"),
                   F.col(f"{prefix}_approx"))

    def _cmp(self, op: str, bound) -> Column:
        # Integer or Decimal literals keep the comparison in exact decimal arithmetic.
        lit = F.lit(int(bound) if float(bound).is_integer() else Decimal(str(bound)))
        exact = {"<": self.wide < lit, "=": self.wide == lit, ">": self.wide > lit}[op]
        rough = {"<": self.approx < lit, "=": self.approx == lit, ">": self.approx > lit}[op]
        return F.when(self.approx.isNull(), exact).otherwise(rough)

    def lt(self, bound: float) -> Column:
        return self._cmp("<", bound)

    def eq(self, bound: float) -> Column:
        return self._cmp("=", bound)

    def gt(self, bound: float) -> Column:
        return self._cmp(">", bound)

    def rounded(self, scale: int, precision: int = 18) -> Column:
        """Value rounded half-up to ``scale`` decimals; null if it has too many digits."""
        return F.round(self.wide, scale).try_cast(f"decimal({precision},{scale})")


def parse_number(col: Column | str, decimal_comma: bool = False) -> ParsedNumber:
    return ParsedNumber(number_text(col, decimal_comma))


def money_value(col: Column | str) -> Column:
    """Price text with the decimal comma rule, rounded half-up to cents."""
    return parse_number(col, decimal_comma=True).rounded(2)


def date_text(col: Column | str) -> Column:
    """Trimmed date text with a 'T' time suffix removed, so the written day stays."""
    t = trim_blanks(col)
    return F.when(t.contains("T"), F.regexp_replace(t, "T.*$", "")).otherwise(t)


def parse_sale_date(col: Column | str, layouts=None) -> Column:
    """Real calendar day from any accepted layout, else null.

    The text is rewritten to year-month-day and read with the date cast,
    which rejects impossible days; no per-row formatter is involved.
    """
    s = date_text(col)
    iso = F.coalesce(*[F.when(s.rlike(shape), F.regexp_replace(s, shape, to) if to else s)
                       for shape, to in (layouts or DATE_LAYOUTS)])
    return iso.try_cast("date")


def parse_iso_date(col: Column | str) -> Column:
    """Day written exactly as yyyy-MM-dd (after trimming), else null."""
    s = trim_blanks(col)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.call_function("try_to_date", s, F.lit("yyyy-MM-dd")))
