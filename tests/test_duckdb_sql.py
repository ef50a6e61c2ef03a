"""Each job against its DuckDB statement, on the smallest data folder and on the odd-rows folder."""

import pytest
from compare import diff, duck_connection, duck_rows, spark_rows

from cafecast.plans import forecasting, history, planning, reports
from cafecast.plans import history_sql as H
from cafecast.plans import reports_sql as R

PAIRS = [
    (history.sales_history_clean, H.SALES_HISTORY_CLEAN_SQL),
    (history.sales_history_cleanse, H.SALES_HISTORY_CLEANSE_SQL),
    (history.duplicate_flags, H.DUPLICATE_FLAGS_SQL),
    (history.rejection_summary, H.REJECTION_SUMMARY_SQL),
    (history.null_row_rate, H.NULL_ROW_RATE_SQL),
    (history.historic_sales_upsert, H.HISTORIC_SALES_UPSERT_SQL),
    (history.weather_archive_flatten, H.WEATHER_ARCHIVE_FLATTEN_SQL),
    (history.weather_archive_cleanse, H.WEATHER_ARCHIVE_CLEANSE_SQL),
    (history.weather_rejects, H.WEATHER_REJECTS_SQL),
    (history.weather_tables_publish, H.WEATHER_TABLES_PUBLISH_SQL),
    (history.weather_label_counts, H.WEATHER_LABEL_COUNTS_SQL),
    (history.sales_weather_joined_build, H.SALES_WEATHER_JOINED_BUILD_SQL),
    (reports.daily_store_revenue, R.DAILY_STORE_REVENUE_SQL),
    (reports.monthly_store_revenue, R.MONTHLY_STORE_REVENUE_SQL),
    (reports.monthly_store_revenue_by_year, R.MONTHLY_STORE_REVENUE_BY_YEAR_SQL),
    (reports.month_store_matrix, R.MONTH_STORE_MATRIX_SQL),
    (reports.monthly_revenue, R.MONTHLY_REVENUE_SQL),
    (reports.total_revenue, R.TOTAL_REVENUE_SQL),
    (reports.top_products, R.TOP_PRODUCTS_SQL),
    (reports.bottom_products, R.BOTTOM_PRODUCTS_SQL),
    (reports.top_products_by_month, R.TOP_PRODUCTS_BY_MONTH_SQL),
    (reports.distinct_months, R.DISTINCT_MONTHS_SQL),
    (reports.store_month_top_products, R.STORE_MONTH_TOP_PRODUCTS_SQL),
    (reports.best_day_by_month, R.BEST_DAY_BY_MONTH_SQL),
    (reports.transactions_in_order, R.TRANSACTIONS_IN_ORDER_SQL),
    (reports.revenue_by_weather, R.REVENUE_BY_WEATHER_SQL),
    (reports.category_by_weather, R.CATEGORY_BY_WEATHER_SQL),
    (reports.revenue_per_day_by_temp, R.REVENUE_PER_DAY_BY_TEMP_SQL),
    (reports.revenue_per_day_by_weather, R.REVENUE_PER_DAY_BY_WEATHER_SQL),
    (reports.store_filtered_weather_days, R.STORE_FILTERED_WEATHER_DAYS_SQL),
    (reports.daily_weather_summary, R.DAILY_WEATHER_SUMMARY_SQL),
    (reports.weather_coverage_gaps, R.WEATHER_COVERAGE_GAPS_SQL),
    (reports.summary_by_temperature, R.SUMMARY_BY_TEMPERATURE_SQL),
    (reports.peak_temperature, R.PEAK_TEMPERATURE_SQL),
    (reports.weather_correlations, R.WEATHER_CORRELATIONS_SQL),
    (reports.weather_correlations_line_total, R.WEATHER_CORRELATIONS_LINE_TOTAL_SQL),
    (reports.mean_revenue_by_label, R.MEAN_REVENUE_BY_LABEL_SQL),
    (forecasting.training_set, R.TRAINING_SET_SQL),
    (reports.sales_weather_serving, R.SALES_WEATHER_SERVING_SQL),
    (reports.sales_weather_by_date_only, R.SALES_WEATHER_BY_DATE_ONLY_SQL),
    (reports.revenue_by_temperature, R.REVENUE_BY_TEMPERATURE_SQL),
    (reports.units_by_product_type, R.UNITS_BY_PRODUCT_TYPE_SQL),
    (reports.units_by_rain, R.UNITS_BY_RAIN_SQL),
    (reports.sales_with_coordinates, R.SALES_WITH_COORDINATES_SQL),
    (reports.store_coordinates, R.STORE_COORDINATES_SQL),
    (planning.product_mix, R.PRODUCT_MIX_SQL),
]


def _check(spark, data_dir, fn, sql):
    df = fn(spark, data_dir)
    cols = df.columns
    only_spark, only_duck = diff(spark_rows(df, cols), duck_rows(duck_connection(data_dir), sql, cols))
    assert not only_spark and not only_duck, (only_spark, only_duck)


@pytest.mark.parametrize("fn,sql", PAIRS, ids=[fn.__name__ for fn, _ in PAIRS])
def test_matches_duckdb_sql(spark, small_dir, fn, sql):
    _check(spark, small_dir, fn, sql)


@pytest.mark.parametrize("fn,sql", PAIRS, ids=[fn.__name__ for fn, _ in PAIRS])
def test_matches_duckdb_sql_on_odd_rows(spark, odd_dir, fn, sql):
    _check(spark, odd_dir, fn, sql)
