"""The dashboard's weather and product reports for each single shop, in one table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cafecast.functions.money import MONEY, line_revenue, mean_money

# Each report with its one or two key columns.
REPORTS = {
    "revenue_by_weather": ("weather_condition", "temp_category"),
    "category_by_weather": ("weather_condition", "product_category"),
    "revenue_per_day_by_temp": ("temp_category",),
    "revenue_per_day_by_weather": ("weather_condition",),
    "top_products": ("product_type",),
    "bottom_products": ("product_type",),
}
RANKED = ["top_products", "bottom_products"]
KEYS = ["store_location", "report", "label", "sublabel"]


def _report_keys(name: str, label: str, sublabel: str | None = None) -> Column:
    return F.struct(F.lit(name).alias("report"), F.col(label).alias("label"),
                    (F.col(sublabel) if sublabel else F.lit(None).cast("string")).alias("sublabel"))


def shop_reports(joined: DataFrame, k: int = 5) -> DataFrame:
    """Six reports per shop: rows of ``report``, its one or two labels, ``quantity``, ``revenue`` and ``average``.

    ``quantity`` counts transactions or days and ``average`` is per transaction or day, where the report
    has them.  Product reports keep the ``k`` types with the most or least revenue.  Sales are summed per
    shop, day and labels first; only those sums are dealt to the reports.
    """
    labels = ["weather_condition", "temp_category", "product_category", "product_type"]
    facts = joined.groupBy("store_location", "transaction_date", *labels).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(line_revenue()).alias("revenue"))
    dealt = facts.select("store_location", "transaction_date", "lines", "revenue", F.inline(
        F.array(*[_report_keys(name, *keys) for name, keys in REPORTS.items()])))
    ranked = F.col("report").isin(RANKED)
    days = dealt.where(~ranked | F.col("label").isNotNull()).groupBy(*KEYS, "transaction_date").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    totals = days.groupBy(*KEYS).agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("days"),
                                     F.sum("revenue").cast(MONEY).alias("revenue"))
    best_first = F.when(F.col("report") == "top_products", -F.col("revenue")).otherwise(F.col("revenue"))
    place = F.row_number().over(Window.partitionBy("store_location", "report").orderBy(best_first, "label"))
    per_day = F.col("report").startswith("revenue_per_day")
    quantity = F.when(F.col("report") == "revenue_by_weather", F.col("lines")).when(per_day, F.col("days"))
    return (totals.withColumns({"place": place, "quantity": quantity}).where(~ranked | (F.col("place") <= k))
            .select(*KEYS, "quantity", "revenue", mean_money("revenue", "quantity").alias("average")))
