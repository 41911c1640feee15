"""Text expressions: trimming, missing-value tokens and standard forms."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Tokens that senders write instead of leaving an id blank; compared lower-cased.
MISSING_TOKENS = ["", "na", "n/a", "null", "nan"]


def trim_blanks(col: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs (nothing else)."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(" \t"))


def is_missing(col: Column | str) -> Column:
    """True for null, blank or a missing-value token such as ``N/A`` (any case)."""
    t = trim_blanks(col)
    return t.isNull() | F.lower(t).isin(MISSING_TOKENS)


def _accent_table() -> tuple[str, str]:
    """Precomposed letters of all scripts and their base letters, derived from Unicode data.

    A letter is listed when its canonical decomposition is one base letter
    followed only by combining marks.
    """
    src, dst = [], []
    for letter in map(chr, range(0x00C0, 0xD800)):
        d = unicodedata.normalize("NFD", letter)
        if len(d) > 1 and all(unicodedata.combining(x) for x in d[1:]):
            src.append(letter)
            dst.append(d[0])
    return "".join(src), "".join(dst)


_ACCENTED, _BASE = _accent_table()


def strip_accents(col: Column) -> Column:
    """Remove accents whether written precomposed (NFC) or decomposed (NFD).

    Precomposed letters map to their base letter with ``translate`` and any
    remaining combining marks are dropped, all inside the JVM.
    """
    return F.regexp_replace(F.translate(col, _ACCENTED, _BASE), r"\p{M}+", "")


# Ship this module's UDF code with the task, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode canonical composition (NFC); apply to distinct values only."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def squash_spaces(col: Column) -> Column:
    """Trim Unicode white space at both ends and collapse inner runs to one space."""
    ws = r"[\s\p{Z}\x{FEFF}]+"
    return F.regexp_replace(F.regexp_replace(col, f"^{ws}|{ws}$", ""), ws, " ")


def standard_text(col: Column) -> Column:
    """Trimmed, collapsed, accent-free text; empty results become null."""
    s = squash_spaces(strip_accents(col))
    return F.when(s != "", s)


def standard_code(col: Column) -> Column:
    """Standard form of a code: accent-free, trimmed and upper-cased."""
    return F.upper(standard_text(col))


def standard_category(col: Column) -> Column:
    """Standard form of a category: lower-cased with the first letter upper-cased."""
    s = F.lower(standard_text(col))
    return F.concat(F.upper(F.substring(s, 1, 1)), F.substring(s, 2, 1 << 30))


def nfc_name(col: Column) -> Column:
    """Product name for display: trimmed, inner blanks collapsed, NFC composed."""
    s = squash_spaces(nfc(col))
    return F.when(s != "", s)
