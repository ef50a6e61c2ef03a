"""Exact money arithmetic and the rounding conventions of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cafecast.functions.text import _col

# Type of summed money: exact, so totals do not depend on partitioning or order.
MONEY = "decimal(38,2)"


def line_revenue(price: Column | str = "unit_price", qty: Column | str = "transaction_qty") -> Column:
    """Line revenue, unit price times quantity, as an exact decimal."""
    return _col(price) * _col(qty)


def money_sum(c: Column | str) -> Column:
    """Exact sum of decimal money, typed DECIMAL(38,2)."""
    return F.sum(_col(c)).cast(MONEY)


def mean_money(total: Column | str, count: Column | str, half_even: bool = False) -> Column:
    """An exact total divided by a count and rounded once to cents; null without rows.

    Halves go away from zero (SQL ``ROUND``) or to the even cent.  The division is one of whole cents, as
    a decimal or double quotient would be rounded before it is rounded to cents.
    """
    cents, n = (_col(total) * 100).cast("bigint"), F.nullif(_col(count), F.lit(0))
    whole, rest = F.call_function("div", F.abs(cents), n), F.abs(cents) % n
    up = (rest * 2 > n) | ((rest * 2 == n) & ((whole % 2 == 1) if half_even else F.lit(True)))
    return ((whole + up.cast("int")) * F.when(cents < 0, -1).otherwise(1) * F.lit(1).cast("decimal(3,2)") / 100).cast(MONEY)


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round a double half to even after scaling, as ``numpy.round`` does: ``rint(x * 10^p) / 10^p``."""
    scale = float(10 ** places)
    return F.rint(_col(c).cast("double") * scale) / scale
