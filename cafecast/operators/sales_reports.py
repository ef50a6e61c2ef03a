"""Revenue reports over accepted sales: daily, monthly, totals and per-shop rankings.

The reports read *revenue facts*: rows with ``store_id, store_location,
transaction_date, product_type`` and an exact decimal ``revenue``.  Facts are
either one row per sale (``revenue_facts``) or the shop x day x product-type
aggregate (``store_day_type_revenue``); sums of exact decimals agree either way,
so one aggregate can feed all six published reports.  Rows with a null in a
report's keys are left out, as the reports have always done.
Rankings aggregate first and rank afterwards, so the window only ever sees one
row per shop and product type; ties go to the alphabetically smaller type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cafecast.functions.calendar import month_name, month_order
from cafecast.functions.money import MONEY, line_revenue, money_sum


def _keys_present(df: DataFrame, keys: list[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


FACT_KEYS = ["store_id", "store_location", "transaction_date", "product_type"]


def revenue_facts(sales: DataFrame) -> DataFrame:
    """One fact per sale: its keys and line revenue (unit price times quantity)."""
    return sales.select(*FACT_KEYS, line_revenue().alias("revenue"))


def store_day_type_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per shop, day and product type (null keys kept as groups), the shared report input."""
    return revenue_facts(sales).groupBy(*FACT_KEYS).agg(F.sum("revenue").alias("revenue"))


def with_month(sales: DataFrame) -> DataFrame:
    return sales.withColumn("month", month_name("transaction_date"))


def daily_store_revenue(sales: DataFrame) -> DataFrame:
    keys = ["store_id", "store_location", "transaction_date"]
    return (_keys_present(sales, keys).groupBy(*keys)
            .agg(money_sum("revenue").alias("revenue_per_day")))


def monthly_store_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per month name and shop, every year of the same month merged; calendar order."""
    keys = ["transaction_date", "store_location"]
    return (with_month(_keys_present(sales, keys)).groupBy("month", "store_location")
            .agg(money_sum("revenue").alias("revenue"))
            .orderBy(month_order("month"), "store_location"))


def monthly_store_revenue_by_year(sales: DataFrame) -> DataFrame:
    keys = ["transaction_date", "store_location"]
    return (_keys_present(sales, keys)
            .groupBy(F.year("transaction_date").alias("sales_year"),
                     F.month("transaction_date").alias("month_number"),
                     month_name("transaction_date").alias("month"), "store_location")
            .agg(money_sum("revenue").alias("revenue"))
            .orderBy("sales_year", "month_number", "store_location"))


def month_store_matrix(monthly: DataFrame) -> DataFrame:
    return (monthly.groupBy("month", "store_location").agg(F.sum("revenue").cast(MONEY).alias("revenue"))
            .withColumn("month_order", month_order("month").cast("int"))
            .orderBy("month_order", "store_location"))


def monthly_revenue(monthly: DataFrame) -> DataFrame:
    return (monthly.groupBy("month").agg(F.sum("revenue").cast(MONEY).alias("revenue"))
            .withColumn("month_order", month_order("month").cast("int"))
            .orderBy("month_order"))


def total_revenue(monthly: DataFrame) -> DataFrame:
    return monthly.agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"))


def rank_within(df: DataFrame, groups: list[str], value: str, k: int, ascending: bool = False,
                tie: str = "product_type") -> DataFrame:
    """Keep the ``k`` rows with the largest (or smallest) ``value`` per group; ties by ``tie`` ascending."""
    order = F.col(value).asc() if ascending else F.col(value).desc()
    w = Window.partitionBy(*groups).orderBy(order, F.col(tie).asc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def top_products(sales: DataFrame, k: int = 5, ascending: bool = False,
                 value_name: str = "revenue") -> DataFrame:
    keys = ["store_location", "product_type"]
    totals = _keys_present(sales, keys).groupBy(*keys).agg(money_sum("revenue").alias(value_name))
    ranked = rank_within(totals, ["store_location"], value_name, k, ascending)
    return ranked.orderBy("store_location", F.col(value_name).asc() if ascending else F.col(value_name).desc(),
                          "product_type")


def bottom_products(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` lowest-revenue product types each shop sold (unsold types never appear)."""
    return top_products(sales, k, ascending=True, value_name="least_revenue")


def top_products_by_month(sales: DataFrame, k: int = 5) -> DataFrame:
    keys = ["store_id", "store_location", "month", "product_type"]
    totals = (_keys_present(with_month(sales), keys).groupBy(*keys)
              .agg(money_sum("revenue").alias("revenue_per_day")))
    ranked = rank_within(totals, keys[:3], "revenue_per_day", k)
    return ranked.orderBy("store_id", month_order("month"), F.col("revenue_per_day").desc(), "product_type")


def best_day_by_month(sales: DataFrame) -> DataFrame:
    """Each shop's best day in each month name (years merged); on a tie the earliest date."""
    keys = ["store_location", "transaction_date"]
    daily = (_keys_present(sales, keys).groupBy(*keys).agg(money_sum("revenue").alias("revenue"))
             .withColumn("month", month_name("transaction_date")))
    ranked = rank_within(daily, ["month", "store_location"], "revenue", 1, tie="transaction_date")
    return (ranked.select("store_location", "month", "transaction_date", "revenue")
            .orderBy("store_location", month_order("month")))


def distinct_months(top_by_month: DataFrame) -> DataFrame:
    """Month names that have rankings, in alphabetical order."""
    return top_by_month.select("month").distinct().orderBy("month")


def filter_store_month(top_by_month: DataFrame, store_id: int, month: str) -> DataFrame:
    return top_by_month.where((F.col("store_id") == store_id) & (F.col("month") == month))


def attach_product_groups(sales: DataFrame, type_groups: DataFrame) -> DataFrame:
    """Add the reporting ``product_group`` of each sale's product type (exact match; null if none)."""
    groups = type_groups.select("product_type", "product_group").dropDuplicates(["product_type"])
    return sales.join(groups, "product_type", "left").select(*sales.columns, "product_group")
