"""Report jobs over accepted history sales and the sales-weather relation.

Each job builds one lazy plan from the raw inputs: cleanse, join and aggregate.
Catalyst prunes the columns each report needs down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cafecast.operators import enrich, ordering, sales_reports, weather_reports
from cafecast.operators.quality import SALE_COLUMNS
from cafecast.plans.history import accepted_sales, clean_weather, joined_sales_weather
from cafecast.sources import tables
from cafecast.sources.messages import decode_forecasts

# Shop left out by the per-shop variant of the weather-day report unless told otherwise.
DEFAULT_EXCLUDED_STORES = ["Lantern Wharf"]
# Shop and month of the product page's default selection.
DEFAULT_STORE_ID = 7
DEFAULT_MONTH = "March"


def _facts(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    return sales_reports.revenue_facts(accepted_sales(spark, data_dir, shop))


# ----------------------------------------------------------- sales reports

def daily_store_revenue(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    return sales_reports.daily_store_revenue(_facts(spark, data_dir, shop))


def monthly_store_revenue(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    return sales_reports.monthly_store_revenue(_facts(spark, data_dir, shop))


def monthly_store_revenue_by_year(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    return sales_reports.monthly_store_revenue_by_year(_facts(spark, data_dir, shop))


def month_store_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_reports.month_store_matrix(monthly_store_revenue(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_reports.monthly_revenue(monthly_store_revenue(spark, data_dir))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_reports.total_revenue(monthly_store_revenue(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    return sales_reports.top_products(_facts(spark, data_dir, shop))


def bottom_products(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    return sales_reports.bottom_products(_facts(spark, data_dir, shop))


def top_products_by_month(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    return sales_reports.top_products_by_month(_facts(spark, data_dir, shop))


def best_day_by_month(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    return sales_reports.best_day_by_month(_facts(spark, data_dir, shop))


def distinct_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_reports.distinct_months(top_products_by_month(spark, data_dir))


def store_month_top_products(spark: SparkSession, data_dir: str, store_id: int = DEFAULT_STORE_ID,
                             month: str = DEFAULT_MONTH) -> DataFrame:
    return sales_reports.filter_store_month(top_products_by_month(spark, data_dir), store_id, month)


def transactions_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted sales numbered in listing order: date, shop, time of day, then id."""
    sales = accepted_sales(spark, data_dir)
    order = ["transaction_date", "store_location", "transaction_time", "transaction_id"]
    numbered = ordering.number_in_order(sales, order, "list_position")
    return numbered.select("list_position", *SALE_COLUMNS)


# ------------------------------------------------ coordinates and spellings

def sales_with_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    gazetteer = tables.read_table(spark, data_dir, "gazetteer")
    return enrich.attach_coordinates(accepted_sales(spark, data_dir), gazetteer)


def store_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    gazetteer = tables.read_table(spark, data_dir, "gazetteer")
    return enrich.store_coordinates(accepted_sales(spark, data_dir), gazetteer)


def location_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    till = tables.read_table(spark, data_dir, "till_export")
    archive = tables.read_table(spark, data_dir, "weather_archive")
    forecasts = decode_forecasts(tables.read_table(spark, data_dir, "forecast_feed"))
    return enrich.location_spellings(till, archive, forecasts)


# --------------------------------------------------------- weather reports

def sales_weather_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_reports.serve_sales_weather(joined_sales_weather(spark, data_dir))


def revenue_by_weather(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    return weather_reports.revenue_by_weather(joined_sales_weather(spark, data_dir, shop))


def category_by_weather(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    return weather_reports.category_by_weather(joined_sales_weather(spark, data_dir, shop))


def revenue_per_day_by_temp(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    return weather_reports.revenue_per_day_by(joined_sales_weather(spark, data_dir, shop), "temp_category")


def revenue_per_day_by_weather(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """What an average day earns under each kind of weather."""
    return weather_reports.revenue_per_day_by(joined_sales_weather(spark, data_dir, shop), "weather_condition")


def store_filtered_weather_days(spark: SparkSession, data_dir: str,
                                excluded: list[str] | None = None) -> DataFrame:
    stores = DEFAULT_EXCLUDED_STORES if excluded is None else excluded
    kept = weather_reports.exclude_stores(joined_sales_weather(spark, data_dir), stores)
    return weather_reports.revenue_per_day_by(kept, "weather_condition")


def weather_coverage_gaps(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    return weather_reports.weather_coverage_gaps(joined_sales_weather(spark, data_dir, shop))


def daily_weather_summary(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    return weather_reports.daily_weather_summary(joined_sales_weather(spark, data_dir, shop))


def summary_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_reports.summary_by_temperature(daily_weather_summary(spark, data_dir))


def peak_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_reports.peak_temperature(summary_by_temperature(spark, data_dir))


def weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_reports.weather_correlations(daily_weather_summary(spark, data_dir))


def weather_correlations_line_total(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    summary = weather_reports.daily_weather_summary(joined_sales_weather(spark, data_dir, shop), "line_total")
    return weather_reports.weather_correlations(summary)


def mean_revenue_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_reports.mean_revenue_by_label(daily_weather_summary(spark, data_dir))


# ------------------------------------------------------ date-only analysis

def sales_weather_by_date_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.join_weather_by_date(accepted_sales(spark, data_dir), clean_weather(spark, data_dir))


def revenue_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_reports.revenue_by_temperature(accepted_sales(spark, data_dir), clean_weather(spark, data_dir))


def units_by_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_reports.units_by_product_type(accepted_sales(spark, data_dir), clean_weather(spark, data_dir))


def units_by_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_reports.units_by_rain(accepted_sales(spark, data_dir), clean_weather(spark, data_dir))
