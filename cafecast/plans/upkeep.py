"""Jobs that repair history and show what late or revised data changed.

They start from the same cleansed sales and weather as the history jobs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cafecast.operators import recovery, weather_repair
from cafecast.operators.late_sales import SHOP_DAY
from cafecast.operators.late_sales import late_sales_restatement as restatement
from cafecast.operators.quality import SALE_COLUMNS
from cafecast.operators.shop_dashboard import shop_reports
from cafecast.plans.history import (
    accepted_sales,
    clean_weather,
    joined_sales_weather,
    path_of,
    publish_historic_sales,
    publish_sales_cleanse,
    read_historic_sales,
    sales_zone,
    validated_till,
    with_sale_month,
)
from cafecast.session import materialize, run_folder
from cafecast.sources import tables
from cafecast.sources.archive import flatten_weather_archive

log = logging.getLogger(__name__)


def publish_recovered_sales(spark: SparkSession, data_dir: str, root: str) -> None:
    """Repair the rejected zone below ``root`` and load what then passes into historic_sales.

    Recovered and still rejected lines, with their remaining reasons, form the ``recovery_zones`` table,
    partitioned by status.  The rejected zone itself stays as first judged, so another run finds the same.
    """
    repaired = recovery.recover_sales(sales_zone(spark, root, "rejected"), tables.read_table(spark, data_dir, "shops"),
                                      tables.read_table(spark, data_dir, "menu"))
    path = path_of(root, "recovery_zones")
    version = (tables.current_version(spark, path) or 0) + 1
    repaired.write.mode("overwrite").partitionBy("status").parquet(f"{path}/v{version:06d}")
    recovered = tables.read_output(spark, path).where("status = 'recovered'").select(*SALE_COLUMNS)
    tables.upsert_partitioned(spark, with_sale_month(recovered), path_of(root, "historic_sales"),
                              ["transaction_id"], "sale_month")


def rejected_sales_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected till line after repair from the shop list and the menu, recovered or still rejected."""
    root = run_folder(spark, "sales-recovery")
    publish_sales_cleanse(spark, data_dir, root)
    publish_historic_sales(spark, root)
    publish_recovered_sales(spark, data_dir, root)
    log.info("historic sales after recovery: %s", tables.row_count(read_historic_sales(spark, root)))
    return tables.read_output(spark, path_of(root, "recovery_zones")).select(
        "line_no", *SALE_COLUMNS, "status", "reason", "remaining_reason")


def late_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much late till lines changed each shop-day's revenue after the shop had moved on to a later day."""
    sales = validated_till(spark, data_dir).where("status = 'accepted'")
    columns = ["line_no", *SHOP_DAY, "unit_price", "transaction_qty"]
    return restatement(materialize(spark, sales.select(*columns), "arrivals"))


def weather_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose archived weather a later fetch revised, with the sales reported under the older values."""
    flat = flatten_weather_archive(tables.read_table(spark, data_dir, "weather_archive"))
    return weather_repair.revision_impact(flat, accepted_sales(spark, data_dir))


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop-days without weather of their own, with that of the nearest location that has some."""
    weather = materialize(spark, clean_weather(spark, data_dir), "clean-weather")
    gaps = weather_repair.weather_gaps(accepted_sales(spark, data_dir), weather,
                                       tables.read_table(spark, data_dir, "weather_archive"))
    return weather_repair.fill_weather_gaps(gaps, weather, lambda df, name: materialize(spark, df, f"weather-{name}"))


def shop_dashboard_publish(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Publish the dashboard's six weather and product reports of every shop, or of ``shop`` alone."""
    path = path_of(run_folder(spark, "shop-dashboard"), "shop_reports")
    tables.replace(spark, shop_reports(joined_sales_weather(spark, data_dir, shop)), path)
    return tables.read_output(spark, path)
