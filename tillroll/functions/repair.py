"""Value repairs used by the cleansing job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Known country misspellings and their correction (whole, case-sensitive values).
COUNTRY_FIXES = {"EIREs": "EIRE"}

#: Characters the stock-code repair deletes: ASCII capital letters.
STOCK_LETTERS = "[A-Z]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fix_country(c, fixes: dict[str, str] | None = None) -> Column:
    """Replace whole, exactly-equal misspelt values; every other value (null included) is kept."""
    c = _col(c)
    out = None
    for bad, good in (fixes or COUNTRY_FIXES).items():
        out = (F.when(c == F.lit(bad), F.lit(good)) if out is None
               else out.when(c == F.lit(bad), F.lit(good)))
    return out.otherwise(c) if out is not None else c


def strip_capitals(c, pattern: str = STOCK_LETTERS) -> Column:
    """Delete every match of ``pattern`` (by default each ASCII capital) from the text."""
    return F.regexp_replace(_col(c), pattern, "")


def fill_missing(c, value=-1) -> Column:
    """The column with nulls replaced by ``value``, keeping the column's own type."""
    c = _col(c)
    return F.coalesce(c, F.lit(value).cast("bigint"))


def fold_text(c) -> Column:
    """Trim surrounding white space, collapse inner runs to one blank, upper-case (Unicode rules)."""
    c = _col(c)
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.upper(F.regexp_replace(trimmed, r"(?U)\s+", " "))
