"""Demand planning jobs over the forecast window and the fault-injection audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cafecast.operators import demand, quality
from cafecast.operators.forecast import accuracy_by_lead
from cafecast.plans.history import accepted_sales, clean_weather, joined_sales_weather, validated_till
from cafecast.plans.live import forecast_revision_history, stored_forecasts
from cafecast.session import materialize
from cafecast.sources import tables

# Default planning window (inclusive).
DEFAULT_START = "2024-12-20"
DEFAULT_END = "2024-12-26"
# First id of generated sales and the seed of every draw.
DEFAULT_START_ID = 900_000_000
DEFAULT_SEED = 42


def forecast_window_features(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                             end: str = DEFAULT_END) -> DataFrame:
    """Labelled forecast days in [start, end] with plain shop names; an empty window is an error."""
    window = demand.forecast_window(stored_forecasts(spark, data_dir), start, end)
    if window.isEmpty():
        raise ValueError(f"no forecast days between {start} and {end}")
    return window


def store_forecast_days(spark: SparkSession, data_dir: str) -> DataFrame:
    shops = tables.read_table(spark, data_dir, "shops")
    return demand.store_forecast_days(forecast_window_features(spark, data_dir), shops)


def expected_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    factors = tables.read_table(spark, data_dir, "demand_factors")
    return demand.expected_demand(store_forecast_days(spark, data_dir), factors)


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    factors = tables.read_table(spark, data_dir, "demand_factors")
    return demand.hourly_demand(expected_demand(spark, data_dir), factors)


def product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.product_mix(tables.read_table(spark, data_dir, "menu"),
                              tables.read_table(spark, data_dir, "demand_factors"))


def demand_plan_by_hour_product(spark: SparkSession, data_dir: str) -> DataFrame:
    factors = tables.read_table(spark, data_dir, "demand_factors")
    return demand.demand_plan(expected_demand(spark, data_dir), factors, product_mix(spark, data_dir))


def demand_vs_actual_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected units of the plan beside the units that the tills sold in the planning window."""
    sales = accepted_sales(spark, data_dir).where(F.col("transaction_date").between(
        F.lit(DEFAULT_START).cast("date"), F.lit(DEFAULT_END).cast("date")))
    return demand.plan_against_sales(demand_plan_by_hour_product(spark, data_dir), sales,
                                     tables.read_table(spark, data_dir, "menu"))


def planning_factors_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The planner's factors, estimated anew from all past sales and their weather."""
    return demand.refit_factors(joined_sales_weather(spark, data_dir), tables.read_table(spark, data_dir, "menu"))


def forecast_accuracy_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far forecasts are off by days ahead, to learn how far ahead a plan can trust them."""
    return accuracy_by_lead(forecast_revision_history(spark, data_dir), clean_weather(spark, data_dir))


def synthetic_sales_expand(spark: SparkSession, data_dir: str, start_id: int = DEFAULT_START_ID,
                           seed: int = DEFAULT_SEED) -> DataFrame:
    factors = tables.read_table(spark, data_dir, "demand_factors")
    menu = tables.read_table(spark, data_dir, "menu")
    return demand.expand_demand(expected_demand(spark, data_dir), factors, product_mix(spark, data_dir), menu,
                                start_id=start_id, seed=seed)


def _accepted_text(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted = validated_till(spark, data_dir).where(F.col("status") == "accepted")
    return materialize(spark, demand.sales_as_text(accepted), "sales-text")


def inject_faults(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Accepted history sales as export text with about 5% of rows given one fault each."""
    return demand.inject_faults(_accepted_text(spark, data_dir), seed)


def fault_catch_audit(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per injected fault kind: rows, rows validation rejected and the share caught."""
    faulted = inject_faults(spark, data_dir, seed)
    return demand.fault_audit(quality.judge_sales(faulted, keep=["line_no", "fault"]))
