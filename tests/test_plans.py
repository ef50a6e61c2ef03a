"""Physical plans stay inside the JVM and keep fact rows partitioned."""

import pytest

from cafecast.plans import history, planning, reports
from cafecast.sources import tables

QUERIES = [reports.revenue_per_day_by_weather, reports.daily_store_revenue, reports.top_products_by_month,
           reports.weather_correlations, history.rejection_summary, reports.sales_weather_serving]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", QUERIES, ids=[f.__name__ for f in QUERIES])
def test_no_python_evaluation(spark, small_dir, fn):
    plan = _plan(fn(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(reports.daily_store_revenue(spark, small_dir))
    assert "product_detail" not in plan and "product_category" not in plan


def test_sales_are_parsed_before_they_meet_every_location(spark, small_dir):
    plan = _plan(reports.sales_weather_by_date_only(spark, small_dir))
    assert "REPARTITION_BY_NUM" in plan  # parsed rows are handed over, not the expressions that parse them


def test_repeat_rule_uses_a_hash_aggregate(spark, small_dir):
    plan = _plan(history.duplicate_flags(spark, small_dir))
    assert "SortAggregate" not in plan


def test_only_rows_that_copy_an_id_travel_whole(spark, small_dir):
    assert "Union" in _plan(planning.inject_faults(spark, small_dir))


def test_partitions_replaced_whole_are_not_read(spark, tmp_path, monkeypatch):
    table, kept = str(tmp_path / "table"), []
    rows = spark.range(20).selectExpr("id", "id % 2 as part")
    original = tables._kept_rows
    monkeypatch.setattr(tables, "_kept_rows", lambda *args: kept.append(original(*args)) or kept[-1])
    for load in (rows, rows, rows.where("id = 3")):
        tables.upsert_partitioned(spark, load, table, ["id"], "part")
    assert "FileScan" not in _plan(kept[0]) and "FileScan" in _plan(kept[1])
    assert spark.read.parquet(table).count() == 20
