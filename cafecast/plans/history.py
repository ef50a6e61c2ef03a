"""History jobs: cleanse the till export and weather archive, publish the keyed tables.

The refresh runs, in dependency order, sales cleansing, the historic sales
load, weather cleansing, the weather tables, the sales-weather relation, the
sales analytics and the correlation report, each reading what the earlier ones
wrote.  Every table is written as a versioned snapshot, so a rerun on the same
input leaves every table's content unchanged.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cafecast.operators import enrich, quality, sales_reports, weather_reports
from cafecast.operators.enrich import CLEAN_WEATHER_COLUMNS
from cafecast.operators.quality import SALE_COLUMNS
from cafecast.operators.weather_reports import only_store
from cafecast.session import materialize, run_folder
from cafecast.sources import tables
from cafecast.sources.archive import FLAT_COLUMNS, flatten_weather_archive
from cafecast.sources.files import read_sales_export, read_stage_csv, write_stage_csv

VALIDATED_COLUMNS = ["line_no", *SALE_COLUMNS, "status", "reason"]
# Columns of the cleaned and rejected CSV outputs.
STAGE_SCHEMA = ("line_no bigint, transaction_id bigint, transaction_date date, transaction_time string, "
                "transaction_qty int, store_id bigint, store_location string, product_id bigint, "
                "unit_price decimal(12,2), product_category string, product_type string, product_detail string")

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- lazy plans

def validated_till(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every till line typed, tidied and judged: status and the reasons it failed."""
    raw = tables.read_table(spark, data_dir, "till_export")
    return quality.judge_sales(raw, keep=["line_no"]).select(*VALIDATED_COLUMNS)


def accepted_sales(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Accepted sales, of one shop (its exact location) if given."""
    sales = validated_till(spark, data_dir).where(F.col("status") == "accepted").select(*SALE_COLUMNS)
    return sales if shop is None else only_store(sales, shop)


def judged_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = flatten_weather_archive(tables.read_table(spark, data_dir, "weather_archive"))
    return quality.judge_weather(flat)


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    judged = judged_weather(spark, data_dir)
    return judged.where(~F.col("failed") & ~F.col("is_repeat")).select(*CLEAN_WEATHER_COLUMNS)


def joined_sales_weather(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    return enrich.join_sales_weather(accepted_sales(spark, data_dir, shop), clean_weather(spark, data_dir))


# ------------------------------------------------------ publishing steps

def path_of(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def _counted(judged: DataFrame) -> tuple[DataFrame, Observation]:
    """``judged`` with its input, accepted and rejected lines counted as it is written."""
    counts = Observation()
    return judged.observe(counts, F.count(F.lit(1)).alias("input"),
                          F.count_if(F.col("status") == "accepted").alias("accepted"),
                          F.count_if(F.col("status") == "rejected").alias("rejected")), counts


def cleanse_sales_export(spark: SparkSession, export: str, accepted: str, rejected: str,
                         numbered: bool = False) -> dict[str, int]:
    """Judge a pipe-delimited till export and write two CSV folders; returns input, accepted and rejected counts.

    Lines are in file order, or in that of the ``line_no`` column of a ``numbered`` export, which both
    outputs then keep.
    """
    order = "line_no" if numbered else "_seq"
    lines = read_sales_export(spark, export, numbered=numbered)
    judged, counts = _counted(quality.judge_sales(lines, keep=[order], order_col=order))
    judged = materialize(spark, judged, "judged-export")
    columns = ["line_no"] * numbered + SALE_COLUMNS
    write_stage_csv(judged.where("status = 'accepted'").select(*columns), accepted)
    write_stage_csv(judged.where("status = 'rejected'").select(*columns, "reason"), rejected)
    return counts.get


def publish_sales_cleanse(spark: SparkSession, data_dir: str, root: str) -> dict[str, int]:
    """Write accepted lines to the cleaned zone and rejected lines, with reasons, to the rejected zone.

    One pass: the judged lines are written once, partitioned by status, so the
    two zones are the ``status=accepted`` and ``status=rejected`` folders.
    Returns the input, accepted and rejected counts.
    """
    judged, counts = _counted(validated_till(spark, data_dir))
    version = (tables.current_version(spark, path_of(root, "sales_zones")) or 0) + 1
    judged.write.mode("overwrite").partitionBy("status").parquet(
        f"{path_of(root, 'sales_zones')}/v{version:06d}")
    return counts.get


def sales_zone(spark: SparkSession, root: str, status: str) -> DataFrame:
    zones = tables.read_output(spark, path_of(root, "sales_zones"))
    return zones.where(F.col("status") == status).select(*VALIDATED_COLUMNS)


# historic_sales is partitioned by the first day of each sale's month, so a load
# rewrites only the months it touches.
SALE_MONTH = "sale_month"


def with_sale_month(sales: DataFrame) -> DataFrame:
    return sales.withColumn(SALE_MONTH, F.trunc("transaction_date", "month"))


def read_historic_sales(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(path_of(root, "historic_sales")).drop(SALE_MONTH)


def publish_historic_sales(spark: SparkSession, root: str, type_groups: DataFrame | None = None) -> None:
    """Upsert the accepted lines, with the reporting group of their product type if the groups are given."""
    accepted = with_sale_month(sales_zone(spark, root, "accepted").select(*SALE_COLUMNS))
    if type_groups is not None:
        accepted = sales_reports.attach_product_groups(accepted, type_groups)
    tables.upsert_partitioned(spark, accepted, path_of(root, "historic_sales"), ["transaction_id"], SALE_MONTH)


def publish_weather_cleanse(spark: SparkSession, data_dir: str, root: str) -> None:
    """Write kept location-days to the clean zone and failures and repeats to the rejected zone."""
    judged = judged_weather(spark, data_dir).withColumn(
        "outcome", F.when(~F.col("failed") & ~F.col("is_repeat"), "clean").otherwise("rejected"))
    version = (tables.current_version(spark, path_of(root, "weather_zones")) or 0) + 1
    judged.drop("failed").write.mode("overwrite").partitionBy("outcome").parquet(
        f"{path_of(root, 'weather_zones')}/v{version:06d}")


def weather_zone(spark: SparkSession, root: str, outcome: str) -> DataFrame:
    zones = tables.read_output(spark, path_of(root, "weather_zones")).where(F.col("outcome") == outcome)
    if outcome == "clean":
        return zones.select(*CLEAN_WEATHER_COLUMNS)
    return zones.select(*FLAT_COLUMNS, "is_repeat")


def publish_weather_tables(spark: SparkSession, root: str) -> None:
    clean = weather_zone(spark, root, "clean")
    keys = ["store_location", "date"]
    tables.upsert(spark, clean, path_of(root, "historic_weather"), keys)
    tables.upsert(spark, enrich.weather_features(clean), path_of(root, "weather_features"), keys)


def publish_sales_weather_joined(spark: SparkSession, root: str) -> None:
    sales = sales_zone(spark, root, "accepted").select(*SALE_COLUMNS)
    weather = tables.read_output(spark, path_of(root, "historic_weather"))
    tables.replace(spark, enrich.join_sales_weather(sales, weather), path_of(root, "sales_weather_joined"))


def publish_sales_analytics(spark: SparkSession, root: str) -> None:
    """Publish the six sales analytics tables from historic_sales.

    The sales are read once: a shop x day x product-type revenue aggregate is
    written once and all six reports are derived from it.
    """
    sales = read_historic_sales(spark, root)
    facts = materialize(spark, sales_reports.store_day_type_revenue(sales), "sales-facts")
    daily = sales_reports.daily_store_revenue(facts)
    tables.upsert(spark, daily, path_of(root, "daily_store_revenue"),
                  ["store_id", "store_location", "transaction_date"])
    monthly = sales_reports.monthly_store_revenue(facts)
    tables.upsert(spark, monthly, path_of(root, "monthly_store_revenue"), ["month", "store_location"])
    tables.upsert(spark, sales_reports.best_day_by_month(facts), path_of(root, "best_day_by_month"),
                  ["store_location", "month"])
    tables.replace(spark, sales_reports.top_products(facts), path_of(root, "top_products"))
    tables.replace(spark, sales_reports.top_products_by_month(facts), path_of(root, "top_products_by_month"))
    tables.replace(spark, sales_reports.bottom_products(facts), path_of(root, "bottom_products"))


def publish_weather_correlation(spark: SparkSession, root: str, analysis_date: str | None = None) -> None:
    joined = tables.read_output(spark, path_of(root, "sales_weather_joined"))
    tables.replace(spark, weather_reports.daily_weather_summary(joined), path_of(root, "weather_sales_summary"))
    summary = tables.read_output(spark, path_of(root, "weather_sales_summary"))
    stamp = F.lit(analysis_date).cast("date") if analysis_date else None
    tables.upsert(spark, weather_reports.correlation_report(summary, stamp),
                  path_of(root, "weather_correlation_results"), ["analysis_date", "metric"])


def publish_correlation_history(spark: SparkSession, root: str, dates: list[str] | None = None) -> None:
    """Upsert the correlation reports of all month ends, or only of those in ``dates``, from the stored summary."""
    reports = weather_reports.correlation_history(tables.read_output(spark, path_of(root, "weather_sales_summary")))
    if dates is not None:
        reports = reports.where(F.col("analysis_date").isin([datetime.date.fromisoformat(d) for d in dates]))
    tables.upsert(spark, reports, path_of(root, "weather_correlation_results"), ["analysis_date", "metric"])


# Tables the refresh writes, in the order they are reported.
REFRESH_TABLES = [
    "cleaned_sales", "rejected_sales", "historic_sales", "clean_weather", "rejected_weather",
    "historic_weather", "weather_features", "sales_weather_joined", "daily_store_revenue",
    "monthly_store_revenue", "top_products", "top_products_by_month", "best_day_by_month",
    "bottom_products", "weather_sales_summary", "weather_correlation_results",
]


def refresh_history(spark: SparkSession, data_dir: str, root: str, analysis_date: str | None = None) -> None:
    """Run the seven history jobs in dependency order, writing every table under ``root``."""
    publish_sales_cleanse(spark, data_dir, root)
    publish_historic_sales(spark, root, tables.read_table(spark, data_dir, "type_groups"))
    publish_weather_cleanse(spark, data_dir, root)
    publish_weather_tables(spark, root)
    publish_sales_weather_joined(spark, root)
    publish_sales_analytics(spark, root)
    publish_weather_correlation(spark, root, analysis_date)


def read_refreshed(spark: SparkSession, root: str, table: str) -> DataFrame:
    if table == "cleaned_sales":
        return sales_zone(spark, root, "accepted")
    if table == "rejected_sales":
        return sales_zone(spark, root, "rejected")
    if table == "clean_weather":
        return weather_zone(spark, root, "clean")
    if table == "rejected_weather":
        return weather_zone(spark, root, "rejected")
    if table == "historic_sales":
        return read_historic_sales(spark, root)
    return tables.read_output(spark, path_of(root, table))


def refresh_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per written table with its row count."""
    counts = [(name, tables.row_count(read_refreshed(spark, root, name))) for name in REFRESH_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# ------------------------------------------------------------ named jobs

def sales_history_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every till line typed, tidied and validated, with status and every failed rule.

    Accepted lines go to the cleaned zone and rejected lines to the rejected
    zone; the result is both zones read back.
    """
    root = run_folder(spark, "sales-cleanse")
    publish_sales_cleanse(spark, data_dir, root)
    return sales_zone(spark, root, "accepted").unionByName(sales_zone(spark, root, "rejected"))


def sales_csv_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the till lines by way of files: the CSV export, then the cleaned and the rejected CSV output.

    The result is both outputs read back, each line with the status of the one it came from.
    """
    root = run_folder(spark, "sales-csv")
    export, accepted, rejected = (f"{root}/{name}" for name in ("export", "cleaned", "rejected"))
    write_stage_csv(tables.read_table(spark, data_dir, "till_export").select("line_no", *SALE_COLUMNS), export, sep="|")
    counts = cleanse_sales_export(spark, export, accepted, rejected, numbered=True)
    log.info("till export: %s", counts)
    cleaned = read_stage_csv(spark, accepted, STAGE_SCHEMA).withColumn("reason", F.lit(None).cast("string"))
    failed = read_stage_csv(spark, rejected, f"{STAGE_SCHEMA}, reason string")
    return (cleaned.withColumn("status", F.lit("accepted"))
            .unionByName(failed.withColumn("status", F.lit("rejected"))).select(*VALIDATED_COLUMNS))


def sales_history_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.read_table(spark, data_dir, "till_export")
    return quality.clean_sales(raw, keep=["line_no"])


def duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = sales_history_clean(spark, data_dir).select("line_no", "transaction_id")
    return quality.flag_repeats(clean, ["transaction_id"], ["line_no"]).select(
        "line_no", "transaction_id", "is_repeat")


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.status_summary(validated_till(spark, data_dir), "lines")


def null_row_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_row_rate(sales_history_clean(spark, data_dir))


def historic_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accepted sales into an empty keyed historic_sales table twice; the reload changes nothing."""
    root = run_folder(spark, "historic-sales")
    publish_sales_cleanse(spark, data_dir, root)
    publish_historic_sales(spark, root)
    publish_historic_sales(spark, root)
    return read_historic_sales(spark, root).select(*SALE_COLUMNS)


def weather_archive_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_weather_archive(tables.read_table(spark, data_dir, "weather_archive"))


def weather_archive_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept location-days, one per location and date; failures and repeats go to the rejected zone."""
    root = run_folder(spark, "weather-cleanse")
    publish_weather_cleanse(spark, data_dir, root)
    return weather_zone(spark, root, "clean")


def weather_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    judged = judged_weather(spark, data_dir)
    return judged.where(F.col("failed") | F.col("is_repeat")).select(*FLAT_COLUMNS, "is_repeat")


def weather_tables_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert clean weather and its labelled features, twice; returns weather_features."""
    root = run_folder(spark, "weather-tables")
    publish_weather_cleanse(spark, data_dir, root)
    publish_weather_tables(spark, root)
    publish_weather_tables(spark, root)
    return tables.read_output(spark, path_of(root, "weather_features"))


def weather_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_reports.weather_label_counts(enrich.weather_features(clean_weather(spark, data_dir)))


def sales_weather_joined_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted sale with its own shop's weather, persisted as the sales_weather_joined table."""
    root = run_folder(spark, "sales-weather")
    path = path_of(root, "sales_weather_joined")
    tables.replace(spark, joined_sales_weather(spark, data_dir), path)
    return tables.read_output(spark, path)


def sales_analytics_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted sales with their product group, after publishing the six sales analytics tables."""
    root = run_folder(spark, "sales-analytics")
    publish_sales_cleanse(spark, data_dir, root)
    publish_historic_sales(spark, root, tables.read_table(spark, data_dir, "type_groups"))
    publish_sales_analytics(spark, root)
    return read_historic_sales(spark, root).select(*SALE_COLUMNS, "product_group")


def weather_correlation_publish(spark: SparkSession, data_dir: str, analysis_date: str | None = None) -> DataFrame:
    """Correlations and per-label mean revenue of ``analysis_date`` (today), after writing the shop-day summary."""
    root = run_folder(spark, "weather-correlation")
    tables.replace(spark, joined_sales_weather(spark, data_dir), path_of(root, "sales_weather_joined"))
    publish_weather_correlation(spark, root, analysis_date)
    return tables.read_output(spark, path_of(root, "weather_correlation_results"))


def weather_correlation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correlation report as of every month end with sales, each over all history up to then."""
    root = run_folder(spark, "correlation-history")
    summary = weather_reports.daily_weather_summary(joined_sales_weather(spark, data_dir))
    tables.replace(spark, summary, path_of(root, "weather_sales_summary"))
    publish_correlation_history(spark, root)
    return tables.read_output(spark, path_of(root, "weather_correlation_results"))


def history_batch_refresh(spark: SparkSession, data_dir: str, analysis_date: str | None = None) -> DataFrame:
    """Refresh every history table from the raw inputs; one row per table with its row count.

    The correlation report is stamped with ``analysis_date`` (today); reports of other dates stay.
    """
    root = run_folder(spark, "history-refresh")
    refresh_history(spark, data_dir, root, analysis_date)
    return refresh_report(spark, root)
