"""Strict parsers from landing text to typed values.

Landing files hold text.  A value is accepted only when the whole text has the
expected shape; anything else becomes null instead of raising or being
silently truncated (``2.5`` is not an integer, ``2025/01/02`` is not a date).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text shapes.
ISO_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
INTEGER_TEXT = r"^[+-]?\d+$"
PRICE_TEXT = r"^\d+(\.\d{1,2})?$"
NUMBER_TEXT = r"^[+-]?\d+(\.\d+)?$"

# Words read as a true or false flag, after trimming and lower-casing.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: Column | str) -> Column:
    """A real calendar date written ``yyyy-MM-dd``, else null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def integer(c: Column | str) -> Column:
    """Integer text (optional sign) that fits an int, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def price(c: Column | str) -> Column:
    """Plain non-negative decimal text with at most two decimals, as decimal(10,2)."""
    c = _col(c)
    return F.when(c.rlike(PRICE_TEXT), c.try_cast("decimal(10,2)"))


def number(c: Column | str) -> Column:
    """Plain decimal text (optional sign) as a finite double, else null."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast("double"))


def flag(c: Column | str) -> Column:
    """true/t/yes/y/1 and false/f/no/n/0 in any case and padding; else null."""
    w = F.lower(F.trim(_col(c)))
    return F.when(w.isin(TRUE_WORDS), F.lit(True)).when(w.isin(FALSE_WORDS), F.lit(False))


def std_key(c: Column | str) -> Column:
    """Identifier cleanup: surrounding spaces removed and upper-cased."""
    return F.upper(F.trim(_col(c)))


def present(c: Column | str) -> Column:
    """True when a key is neither null nor empty."""
    c = _col(c)
    return c.isNotNull() & (c != "")
