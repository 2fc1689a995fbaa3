"""Data rules of the sales table, as boolean column expressions.

Rules follow SQL three-valued logic, so they can be used directly in ``where``; the ``not_*``
forms treat unknown (null) as a failure, which is what counting and quarantining need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A valid stock code: exactly five ASCII digits and nothing else (``\z`` also rejects a final newline).
FIVE_DIGITS = r"^[0-9]{5}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_sale(price="UnitPrice", quantity="Quantity") -> Column:
    """Positive price and positive quantity; null when either is null (so ``where`` drops it)."""
    return (_col(price) > 0) & (_col(quantity) > 0)


def not_valid_sale(price="UnitPrice", quantity="Quantity") -> Column:
    """True for rows the cleansing drops, nulls included."""
    return ~F.coalesce(is_valid_sale(price, quantity), F.lit(False))


def is_five_digit_code(c="StockCode") -> Column:
    return _col(c).rlike(FIVE_DIGITS)


def is_cancellation(c="InvoiceNo") -> Column:
    """Invoice numbers starting with C or c mark a cancellation."""
    return F.lower(F.substring(_col(c), 1, 1)) == F.lit("c")


def contains_word(c, word: str) -> Column:
    """Case-insensitive substring test (Unicode lower-casing); null for null text."""
    return F.lower(_col(c)).contains(word.lower())


#: Invoices in a block (invoice numbers are issued in time order).
INVOICES_PER_BLOCK = 100_000


def invoice_block(size: int = INVOICES_PER_BLOCK) -> Column:
    """The block of a line's invoice: its number's digits divided by ``size`` (null when it has none)."""
    digits = F.regexp_extract(F.col("InvoiceNo"), "[0-9]+", 0)
    return F.floor(F.nullif(digits, F.lit("")).try_cast("decimal(38,0)") / F.lit(size)).cast("bigint")
