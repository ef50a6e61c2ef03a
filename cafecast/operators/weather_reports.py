"""Reports that relate sales to weather: per-label revenue, shop-day summaries, correlations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cafecast.functions.money import MONEY, line_revenue, mean_money, money_sum, round_half_even

SUMMARY_KEYS = ["transaction_date", "store_location", "temperature_mean", "rain_sum", "temp_category",
                "weather_condition"]
SERVED_MEASURES = ["temperature_mean", "temperature_max", "temperature_min", "rain_sum", "snowfall_sum",
                   "wind_speed_max"]


def _keys_present(df: DataFrame, keys: list[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def _money_round(c: Column) -> Column:
    """Round an exact decimal to cents, halves away from zero."""
    return F.round(c, 2).cast(MONEY)


def revenue_by_weather(joined: DataFrame) -> DataFrame:
    """Transactions, revenue and mean line value per (condition, band); null groups kept."""
    rev = line_revenue()
    return (joined.groupBy("weather_condition", "temp_category")
            .agg(F.count(F.lit(1)).alias("transactions"), money_sum(rev).alias("revenue"),
                 mean_money(F.sum(rev), F.count(rev)).alias("avg_order_value"))
            .orderBy(F.col("revenue").desc_nulls_last(), "weather_condition", "temp_category"))


def category_by_weather(joined: DataFrame) -> DataFrame:
    return (joined.groupBy("weather_condition", "product_category")
            .agg(money_sum(line_revenue()).alias("revenue"))
            .orderBy(F.col("weather_condition").asc_nulls_last(), F.col("revenue").desc_nulls_last(),
                     "product_category"))


def revenue_per_day_by(joined: DataFrame, label: str) -> DataFrame:
    """Distinct dates, revenue and revenue per day per label value (dates counted over all shops)."""
    totals = joined.groupBy(label).agg(F.count_distinct("transaction_date").alias("days"),
                                       money_sum(line_revenue()).alias("revenue"))
    per_day = F.try_divide(F.col("revenue"), F.col("days").cast("decimal(20,0)"))
    return (totals.withColumn("revenue_per_day", _money_round(per_day))
            .orderBy(F.col("days").desc(), F.col(label).asc_nulls_last()))


def only_store(joined: DataFrame, location: str) -> DataFrame:
    """Sales of one shop, compared exactly."""
    return joined.where(F.col("store_location") == location)


def exclude_stores(joined: DataFrame, excluded: list[str]) -> DataFrame:
    """Sales with a location that is not in ``excluded`` (compared exactly)."""
    kept = joined.where(F.col("store_location").isNotNull())
    return kept.where(~F.col("store_location").isin(list(excluded))) if excluded else kept


def daily_weather_summary(joined: DataFrame, revenue: str = "unit_price") -> DataFrame:
    """One row per shop-day with its weather.

    ``revenue="unit_price"`` sums unit prices and ignores quantity (the
    historical definition the correlation report was built on);
    ``revenue="line_total"`` sums price times quantity.
    """
    value = F.col("unit_price") if revenue == "unit_price" else line_revenue()
    summary = (_keys_present(joined, SUMMARY_KEYS).groupBy(*SUMMARY_KEYS)
               .agg(money_sum(value).alias("total_revenue"),
                    F.sum("transaction_qty").cast("bigint").alias("total_qty")))
    avg = F.try_divide(F.col("total_revenue").cast("double"), F.col("total_qty").cast("double"))
    return summary.withColumn("avg_revenue", F.when(F.col("total_qty") != 0, avg))


def summary_by_temperature(summary: DataFrame) -> DataFrame:
    return (summary.groupBy("temperature_mean").agg(F.sum("total_revenue").cast(MONEY).alias("total_revenue"))
            .orderBy("temperature_mean"))


def peak_temperature(by_temperature: DataFrame) -> DataFrame:
    return by_temperature.orderBy(F.col("total_revenue").desc(), F.col("temperature_mean").asc()).limit(1)


def pearson(y: str, x: str) -> Column:
    """Pearson correlation that is null, not an error, for a constant column or fewer than two rows."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def weather_correlations(summary: DataFrame, places: int = 4) -> DataFrame:
    """Correlation of shop-day ``total_revenue`` with mean temperature and with rain, shops pooled."""
    both = summary.agg(
        round_half_even(pearson("total_revenue", "temperature_mean"), places).alias("temperature_vs_revenue"),
        round_half_even(pearson("total_revenue", "rain_sum"), places).alias("rain_vs_revenue"),
    )
    return both.unpivot([], ["temperature_vs_revenue", "rain_vs_revenue"], "metric", "correlation_value")


def mean_revenue_by_label(summary: DataFrame) -> DataFrame:
    """Mean shop-day ``total_revenue`` per condition and, separately, per band (one grouping-sets pass)."""
    means = (summary.groupingSets([["weather_condition"], ["temp_category"]], "weather_condition",
                                  "temp_category")
             .agg(mean_money(F.sum("total_revenue"), F.count("total_revenue"), half_even=True).alias("_mean"), F.grouping_id().alias("_gid")))
    return means.select(
        F.when(F.col("_gid") == 1, "weather_condition").otherwise("temp_category").alias("label_kind"),
        F.when(F.col("_gid") == 1, F.col("weather_condition")).otherwise(F.col("temp_category")).alias("label"),
        F.col("_mean").cast("double").alias("avg_revenue"),
    ).where(F.col("label").isNotNull())


def correlation_report(summary: DataFrame, analysis_date: Column | None = None) -> DataFrame:
    """Correlations and per-label mean revenue stacked as (analysis_date, metric, correlation_value)."""
    stamp = (analysis_date if analysis_date is not None else F.current_date()).cast("date")
    corr = weather_correlations(summary)
    means = mean_revenue_by_label(summary).select(
        F.concat(F.lit("avg_revenue_"), F.col("label")).alias("metric"),
        F.col("avg_revenue").alias("correlation_value"))
    return corr.unionByName(means).select(stamp.alias("analysis_date"), "metric", "correlation_value")


def _pair_terms(metric: str, y: str, x: str) -> Column:
    """Terms of a correlation that can be merged: size, means, centred sums and ranges of the paired values."""
    paired_x, paired_y = F.when(F.col(y).isNotNull(), F.col(x)), F.when(F.col(x).isNotNull(), F.col(y).cast("double"))
    return F.struct(
        F.lit(metric).alias("metric"), F.regr_count(y, x).alias("n"), F.regr_avgx(y, x).alias("x"),
        F.regr_avgy(y, x).alias("y"), F.regr_sxx(y, x).alias("xx"), F.regr_syy(y, x).alias("yy"),
        F.regr_sxy(y, x).alias("xy"), F.min(paired_x).alias("low_x"), F.max(paired_x).alias("high_x"),
        F.min(paired_y).alias("low_y"), F.max(paired_y).alias("high_y"))


def _merged_correlations(terms: DataFrame, keys: list[str]) -> DataFrame:
    """The correlation over all terms of each key, rounded; null for a constant column or fewer than two rows."""
    whole = Window.partitionBy(*keys)

    def off(c: str) -> Column:
        return F.col(c) - F.sum(F.col("n") * F.col(c)).over(whole) / F.nullif(F.sum("n").over(whole), F.lit(0))

    def total(product: str, a: str, b: str) -> Column:
        return F.sum(F.col(product) + F.col("n") * F.col(a) * F.col(b))

    varies = (F.min("low_x") < F.max("high_x")) & (F.min("low_y") < F.max("high_y"))
    value = F.try_divide(total("xy", "dx", "dy"), F.sqrt(total("xx", "dx", "dx") * total("yy", "dy", "dy")))
    return terms.withColumns({"dx": off("x"), "dy": off("y")}).groupBy(*keys).agg(
        F.when(varies, round_half_even(value, 4)).alias("correlation_value"))


def correlation_history(summary: DataFrame) -> DataFrame:
    """The correlation report as of the end of every month with rows, over all rows up to then.

    Rows are summed up once, per month.  A month's terms then count for its own report and every later
    one, so that only the small monthly table is repeated.
    """
    month = F.last_day("transaction_date").alias("month")
    months = summary.select(F.collect_set(F.last_day("transaction_date"))).scalar()

    def for_reports(monthly: DataFrame) -> DataFrame:
        later = F.explode(F.filter("months", lambda m: m >= F.col("month"))).alias("analysis_date")
        return monthly.withColumn("months", months).select(later, *monthly.columns)

    pairs = summary.groupBy(month).agg(F.array(
        _pair_terms("temperature_vs_revenue", "total_revenue", "temperature_mean"),
        _pair_terms("rain_vs_revenue", "total_revenue", "rain_sum")).alias("pairs"))
    labels = (summary.select(month, "total_revenue", F.explode(F.array("weather_condition", "temp_category")).alias("label"))
              .where(F.col("label").isNotNull()).groupBy("month", "label")
              .agg(F.sum("total_revenue").alias("total"), F.count("total_revenue").alias("n")))
    correlations = _merged_correlations(for_reports(pairs.select("month", F.inline("pairs"))), ["analysis_date", "metric"])
    means = for_reports(labels).groupBy("analysis_date", "label").agg(
        mean_money(F.sum("total"), F.sum("n"), half_even=True).cast("double").alias("correlation_value"))
    return correlations.unionByName(means.select(
        "analysis_date", F.concat(F.lit("avg_revenue_"), "label").alias("metric"), "correlation_value"))


def weather_label_counts(features: DataFrame) -> DataFrame:
    counts = (features.groupingSets([["temp_category"], ["weather_condition"]], "temp_category",
                                    "weather_condition")
              .agg(F.count(F.lit(1)).alias("days"), F.grouping_id().alias("_gid")))
    return counts.select(
        F.when(F.col("_gid") == 1, "temp_category").otherwise("weather_condition").alias("label_kind"),
        F.when(F.col("_gid") == 1, F.col("temp_category")).otherwise(F.col("weather_condition")).alias("label"),
        "days",
    ).orderBy("label_kind", "label")


def _by_measure(days: DataFrame, clean_weather: DataFrame, measure: str, total: str) -> DataFrame:
    """Attach daily totals to every location's weather of the day and sum them per value of ``measure``.

    This equals joining each sale with every location by date, without building that product.
    """
    weather = clean_weather.where(F.col(measure).isNotNull()).select("date", measure)
    joined = days.join(weather, days["transaction_date"] == weather["date"])
    return joined.groupBy(measure).agg(F.sum(total).alias(total))


def revenue_by_temperature(sales: DataFrame, clean_weather: DataFrame) -> DataFrame:
    days = sales.groupBy("transaction_date").agg(money_sum(line_revenue()).alias("revenue"))
    return (_by_measure(days, clean_weather, "temperature_mean", "revenue")
            .select("temperature_mean", F.col("revenue").cast(MONEY).alias("revenue")).orderBy("temperature_mean"))


def units_by_product_type(sales: DataFrame, clean_weather: DataFrame) -> DataFrame:
    """Units per product type, each sale counted once per location with weather that day, at least once."""
    days = (sales.where(F.col("product_type").isNotNull()).groupBy("transaction_date", "product_type")
            .agg(F.sum("transaction_qty").alias("units")))
    locations = clean_weather.groupBy(F.col("date").alias("transaction_date")).agg(F.count("*").alias("locations"))
    return (days.join(locations, "transaction_date", "left").groupBy("product_type")
            .agg(F.sum(F.col("units") * F.coalesce("locations", F.lit(1))).cast("bigint").alias("transaction_qty"))
            .orderBy(F.col("transaction_qty").desc(), "product_type"))


def units_by_rain(sales: DataFrame, clean_weather: DataFrame) -> DataFrame:
    days = sales.groupBy("transaction_date").agg(F.sum("transaction_qty").cast("bigint").alias("transaction_qty"))
    return _by_measure(days, clean_weather, "rain_sum", "transaction_qty").orderBy("rain_sum")


def serve_sales_weather(joined: DataFrame) -> DataFrame:
    """Joined sales with weather measures as DECIMAL(8,2), rounded half away from zero."""
    return joined.withColumns({m: F.round(F.col(m), 2).try_cast("decimal(8,2)") for m in SERVED_MEASURES})


def weather_coverage_gaps(joined: DataFrame) -> DataFrame:
    """Shop-days with sales but no clean weather, per shop and calendar month, with their revenue.

    A matched weather row always carries a condition label, so a null label
    marks a sale without weather.  Days are counted per shop, then rolled up to
    months, which shows the archive windows that need fetching again.
    """
    missing = joined.where(F.col("weather_condition").isNull() & F.col("store_location").isNotNull()
                           & F.col("transaction_date").isNotNull())
    days = missing.groupBy("store_location", "transaction_date").agg(money_sum(line_revenue()).alias("revenue"))
    return (days.groupBy("store_location", F.year("transaction_date").alias("sales_year"),
                         F.month("transaction_date").alias("month_number"))
            .agg(F.count(F.lit(1)).alias("days_without_weather"),
                 F.sum("revenue").cast(MONEY).alias("revenue_without_weather"))
            .orderBy("store_location", "sales_year", "month_number"))
