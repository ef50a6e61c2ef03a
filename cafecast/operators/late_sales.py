"""What sales that arrive late do to revenue already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cafecast.functions.money import line_revenue, money_sum

SHOP_DAY = ["store_id", "store_location", "transaction_date"]


def _lateness(sales: DataFrame, order: str) -> DataFrame:
    """Per shop-day, when its shop moved on to a later day and how late its last sale was.

    A shop moves on with the first line of any later day, so one row per shop-day settles what is late.
    ``closed`` is that line, null if there is none.  ``days_late`` looks from the day's last line back to
    the latest day seen until then.  Windows of a shop hold its days, never its sales.
    """
    days = sales.groupBy(*SHOP_DAY).agg(F.min(order).alias("first"), F.max(order).alias("last"))
    later = Window.partitionBy("store_id").orderBy(F.unix_date("transaction_date").desc()).rangeBetween(
        Window.unboundedPreceding, -1)
    until = Window.partitionBy("store_id").orderBy("line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = days.withColumn("closed", F.min("first").over(later)).select(
        *SHOP_DAY, "closed", "last",
        F.explode(F.array_distinct(F.array("first", "last"))).alias("line"))
    seen = lines.withColumn("latest", F.max("transaction_date").over(until)).where("line = last")
    return seen.select(*SHOP_DAY, "closed", F.date_diff("latest", "transaction_date").alias("days_late"))


def late_sales_restatement(sales: DataFrame, order: str = "line_no") -> DataFrame:
    """Revenue per shop-day in time and late, with how many sales were late and by how many days at most.

    A sale is late if its shop (``store_id``) already had a sale of a later day on a line before it by
    ``order``.  Both revenues add up to the day's revenue.  ``sales`` is read twice.
    """
    revenue, late = line_revenue(), F.coalesce(F.col(order) > F.col("closed"), F.lit(False))
    nothing = F.lit(0).cast("decimal(12,2)")
    return sales.join(_lateness(sales, order), SHOP_DAY).groupBy(*SHOP_DAY).agg(
        money_sum(F.when(late, nothing).otherwise(revenue)).alias("first_revenue"),
        F.count_if(late).alias("late_sales"),
        money_sum(F.when(late, revenue).otherwise(nothing)).alias("late_revenue"),
        F.max("days_late").alias("days_late"))
