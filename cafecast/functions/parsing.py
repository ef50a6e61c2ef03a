"""Parsing of exported text into typed values; anything unparseable becomes null.

All parsers are plain Spark expressions (``try_cast``, regular expressions), so they stay
inside whole-stage code generation and never raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cafecast.functions.text import _col

# Wide decimal used as the common number parser: NaN and infinities are not
# decimals, so they come out null, and 18 fractional digits keep truncation exact.
_WIDE = "decimal(38,18)"

_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_TEXT = r"^(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"
_PLAIN_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"


def parse_long(c: Column | str) -> Column:
    """Number text to a 64-bit integer, truncated toward zero (``7.0`` is 7, ``-3.9`` is -3).

    Null when the text is not a number, is NaN or does not fit in 64 bits.
    """
    return _col(c).try_cast(_WIDE).try_cast("bigint")


def parse_quantity(c: Column | str) -> Column:
    """Integral number text to INT (``2.0`` is 2); fractions and non-numbers are null."""
    d = _col(c).try_cast(_WIDE)
    return F.when(d == F.floor(d), d.try_cast("int"))


def parse_price(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Plain signed decimal text to DECIMAL(12,2) (``3.4`` is 3.40).

    Currency signs, thousands or decimal commas, exponents and NaN give null.
    """
    c = _col(c)
    return F.when(c.rlike(_PLAIN_DECIMAL), F.trim(c).try_cast(f"decimal({precision},{scale})"))


def parse_date(c: Column | str) -> Column:
    """``yyyy-M-d`` text (one- or two-digit month and day) to DATE; impossible dates are null."""
    c = _col(c)
    return F.when(c.rlike(_DATE_TEXT), c.try_cast("date"))


def parse_iso_date(c: Column | str) -> Column:
    """Strict ``yyyy-MM-dd`` text to DATE; anything else is null."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE_TEXT), c.try_cast("date"))


def parse_time(c: Column | str) -> Column:
    """``H:m:s`` text (one or two digits each) to ``HH:mm:ss`` text.

    Hours must be 0-23 and minutes and seconds 0-59, so ``24:00:00``,
    ``23:59:60`` and ``07:15`` are null.  One regular expression checks the
    text, another puts a zero before each single digit.
    """
    c = _col(c)
    return F.when(c.rlike(_TIME_TEXT), F.regexp_replace(c, r"\b[0-9]\b", "0$0"))
