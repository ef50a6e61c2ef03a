"""Demand planning laws and the fault-injection audit."""

import re

from pyspark.sql import functions as F

from cafecast.operators import demand, quality
from cafecast.plans import planning
from cafecast.sources import tables


def test_product_shares_sum_to_one(spark, small_dir):
    sums = planning.product_mix(spark, small_dir).groupBy("band").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r["s"] - 1.0) < 1e-9 for r in sums)


def test_hourly_spread_and_plan_conserve_demand(spark, small_dir):
    expected = planning.expected_demand(spark, small_dir)
    hourly = planning.hourly_demand(spark, small_dir)
    per_day = hourly.groupBy("store_id", "date").agg(F.sum("expected_transactions").alias("h"))
    joined = expected.join(per_day, ["store_id", "date"]).collect()
    assert joined and all(abs(r["h"] - r["expected_transactions"]) < 1e-6 for r in joined)

    factors = tables.read_table(spark, small_dir, "demand_factors")
    mean_qty = spark.range(1).select(demand.mean_quantity(factors)).first()[0]
    plan = planning.demand_plan_by_hour_product(spark, small_dir)
    units = plan.groupBy("store_id", "date").agg(F.sum("expected_units").alias("u"))
    checked = expected.join(units, ["store_id", "date"]).collect()
    assert checked and all(abs(r["u"] - r["expected_transactions"] * mean_qty) < 1e-6 for r in checked)


def test_expected_demand_factors(spark):
    # Made-up planning factors and forecast days for the test.
    factors = spark.createDataFrame(
        [("base_transactions", "daily", None, 100.0), ("temp_band", "warm", None, 1.2),
         ("temp_band", "warm", None, 1.2), ("condition", "clear", None, 1.15)],
        "kind string, factor_key string, band string, factor double")
    days = spark.createDataFrame([(1, "A", "2024-12-20", "warm", "clear"), (2, "B", "2024-12-20", "cold", "unknown")],
                                 "store_id long, store_location string, date string, temp_category string, "
                                 "weather_condition string")
    got = {r["store_id"]: r["expected_transactions"] for r in demand.expected_demand(days, factors).collect()}
    assert got == {1: int(100.0 * 1.2 * 1.15), 2: 100}


def test_synthetic_sales_are_consecutive_and_partition_independent(spark, small_dir):
    sales = planning.synthetic_sales_expand(spark, small_dir, start_id=1000)
    ids = sorted(r[0] for r in sales.select("transaction_id").collect())
    assert ids == list(range(1000, 1000 + len(ids)))
    factors = tables.read_table(spark, small_dir, "demand_factors")
    menu = tables.read_table(spark, small_dir, "menu")
    expected = planning.expected_demand(spark, small_dir).repartition(5)
    again = demand.expand_demand(expected, factors, planning.product_mix(spark, small_dir), menu, start_id=1000)
    assert sales.exceptAll(again).isEmpty() and again.exceptAll(sales).isEmpty()
    assert sales.where(F.col("product_type").isNull() | (F.col("transaction_qty") < 1)).isEmpty()


def test_synthetic_ids_follow_dates_and_shops(spark, small_dir):
    sales = planning.synthetic_sales_expand(spark, small_dir)
    days = [tuple(r) for r in sales.orderBy("transaction_id").select("transaction_date", "store_id").collect()]
    assert days == sorted(days)
    # Only sums come together in one task, never the shop-days themselves.
    plan = sales._jdf.queryExecution().executedPlan().toString()
    gathered = re.findall(r"Exchange SinglePartition.*\n\W*(?:\d+\W+)?(\w+)", plan)
    assert gathered
    assert all("Aggregate" in x for x in gathered), gathered


def test_validation_catches_injected_faults(spark, small_dir):
    faulted = planning.inject_faults(spark, small_dir)
    validated = quality.judge_sales(faulted, keep=["line_no", "fault"])
    missed = validated.where(F.col("fault").isNotNull() & (F.col("fault") != "duplicate_id")
                             & (F.col("status") == "accepted"))
    assert missed.isEmpty()
    clean_rejected = validated.where(F.col("fault").isNull() & (F.col("status") == "rejected"))
    assert clean_rejected.isEmpty()
    share = faulted.where(F.col("fault").isNotNull()).count() / faulted.count()
    assert 0.02 < share < 0.09


def test_every_labelled_fault_changes_its_row(spark):
    # Made-up sales for the test: one shop-day whose lines lie far apart.
    lines = spark.range(0, 60000, 3000).withColumnRenamed("id", "line_no")
    sales = lines.select("line_no", *[F.lit("1").alias(c) if c != "transaction_id" else F.col("line_no").cast("string")
                                      .alias(c) for c in demand.TEXT_SALE_COLUMNS])
    faulted = demand.inject_faults(sales, rate=1.0).alias("f").join(sales.alias("s"), "line_no")
    same = F.lit(True)
    for c in demand.TEXT_SALE_COLUMNS:
        same = same & F.col(f"f.{c}").eqNullSafe(F.col(f"s.{c}"))
    assert faulted.where(F.col("fault").isNull() != same).isEmpty()
    got = {r.line_no: r._previous_id for r in demand._with_previous_id(sales, "line_no").collect()}
    assert got == {n: str(n - 3000) if n else None for n in range(0, 60000, 3000)}
