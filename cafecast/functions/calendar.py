"""Calendar parts with the reporting conventions: English names, Monday as day 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cafecast.functions.text import _col


def month_name(d: Column | str) -> Column:
    """Full English month name (``January``); Spark's ``monthname`` gives ``Jan``."""
    return F.date_format(_col(d), "MMMM")


def month_number(d: Column | str) -> Column:
    return F.month(_col(d))


def weekday_name(d: Column | str) -> Column:
    """Full English weekday name (``Monday``)."""
    return F.date_format(_col(d), "EEEE")


def day_of_week(d: Column | str) -> Column:
    """Weekday number with Monday 0 and Sunday 6 (``dayofweek`` would give Monday 2)."""
    return F.weekday(_col(d))


# Full English month names in calendar order.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June",
               "July", "August", "September", "October", "November", "December"]


def month_order(name: Column | str) -> Column:
    """Calendar number (1-12) of a full English month name; other text is null."""
    lookup = F.create_map(*[x for i, m in enumerate(MONTH_NAMES, 1) for x in (F.lit(m), F.lit(i))])
    return F.try_element_at(lookup, _col(name))
