"""Laws that hold for any input: conservation, idempotence, partition independence, rerun stability."""

import os

from pyspark.sql import functions as F

from cafecast.operators import ordering, sales_reports
from cafecast.plans import history, reports
from cafecast.session import run_folder
from cafecast.sources import tables


def test_accepted_plus_rejected_equals_input(spark, odd_dir):
    validated = history.validated_till(spark, odd_dir)
    counts = {r["status"]: r["count"] for r in validated.groupBy("status").count().collect()}
    total = tables.read_table(spark, odd_dir, "till_export").count()
    assert counts.get("accepted", 0) + counts.get("rejected", 0) == total
    assert validated.where((F.col("status") == "rejected") != F.col("reason").isNotNull()).isEmpty()


def test_joined_relation_keeps_every_sale(spark, odd_dir):
    accepted = history.accepted_sales(spark, odd_dir)
    joined = history.joined_sales_weather(spark, odd_dir)
    assert joined.count() == accepted.count()
    assert joined.select("transaction_id").distinct().count() == accepted.count()


def test_revenue_totals_agree(spark, small_dir):
    daily = reports.daily_store_revenue(spark, small_dir).agg(F.sum("revenue_per_day")).first()[0]
    monthly = reports.monthly_store_revenue(spark, small_dir).agg(F.sum("revenue")).first()[0]
    total = reports.total_revenue(spark, small_dir).first()[0]
    by_year = reports.monthly_store_revenue_by_year(spark, small_dir).agg(F.sum("revenue")).first()[0]
    assert daily == monthly == total == by_year


def test_shared_aggregate_gives_the_same_reports(spark, small_dir):
    sales = history.accepted_sales(spark, small_dir)
    per_line = sales_reports.revenue_facts(sales)
    shared = sales_reports.store_day_type_revenue(sales)
    for report in (sales_reports.daily_store_revenue, sales_reports.top_products, sales_reports.bottom_products,
                   sales_reports.top_products_by_month, sales_reports.best_day_by_month,
                   sales_reports.monthly_store_revenue):
        a, b = report(per_line), report(shared)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), report.__name__


def test_repartitioning_changes_nothing(spark, small_dir):
    sales = history.accepted_sales(spark, small_dir)
    facts = sales_reports.revenue_facts(sales)
    a = sales_reports.top_products_by_month(facts)
    b = sales_reports.top_products_by_month(sales_reports.revenue_facts(sales.repartition(13, "product_id")))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_positions_match_a_single_sort(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 97).alias("a"), F.when(F.col("id") % 11 == 0, None).otherwise(F.col("id") % 5).alias("b"),
        F.col("id"))
    numbered = ordering.number_in_order(df, ["a", "b", "id"], "pos").collect()
    expected = sorted(((r["a"], r["b"] is None, r["b"] or 0, r["id"]) for r in numbered))
    by_pos = sorted(numbered, key=lambda r: r["pos"])
    assert [r["pos"] for r in by_pos] == list(range(1, 5001))
    assert [(r["a"], r["b"] is None, r["b"] or 0, r["id"]) for r in by_pos] == expected


def test_upsert_replaces_by_key_and_reload_changes_nothing(spark):
    path = f"{run_folder(spark, 'upsert-test')}/t"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    tables.upsert(spark, first, path, ["k"])
    tables.upsert(spark, spark.createDataFrame([(2, "c"), (3, "d")], "k long, v string"), path, ["k"])
    got = sorted(tuple(r) for r in tables.read_output(spark, path).collect())
    assert got == [(1, "a"), (2, "c"), (3, "d")]
    before = tables.read_output(spark, path)
    tables.upsert(spark, spark.createDataFrame([(2, "c"), (3, "d")], "k long, v string"), path, ["k"])
    assert tables.same_content(before, tables.read_output(spark, path))


def test_history_refresh_rerun_leaves_tables_unchanged(spark, small_dir):
    root = run_folder(spark, "refresh-test")
    history.refresh_history(spark, small_dir, root, analysis_date="2025-01-01")
    first = {t: history.read_refreshed(spark, root, t).persist() for t in history.REFRESH_TABLES}
    counts = {t: df.count() for t, df in first.items()}
    history.refresh_history(spark, small_dir, root, analysis_date="2025-01-01")
    for table in history.REFRESH_TABLES:
        again = history.read_refreshed(spark, root, table)
        assert again.count() == counts[table], table
        assert tables.same_content(first[table], again), table
    assert counts["cleaned_sales"] + counts["rejected_sales"] == tables.read_table(
        spark, small_dir, "till_export").count()
    assert counts["historic_sales"] == counts["cleaned_sales"] == counts["sales_weather_joined"]


def test_partitioned_upsert_rewrites_only_touched_partitions(spark):
    path = f"{run_folder(spark, 'partitioned-upsert-test')}/t"
    schema = "k long, v string, p int"
    tables.upsert_partitioned(spark, spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "c", 2)], schema),
                              path, ["k"], "p")
    untouched = sorted(os.listdir(os.path.join(path.replace("file:", ""), "p=2")))
    # Key 2 moves from partition 1 to partition 3; partition 2 is not touched.
    tables.upsert_partitioned(spark, spark.createDataFrame([(2, "B", 3), (4, "d", 1)], schema), path, ["k"], "p")
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v", "p").collect())
    assert got == [(1, "a", 1), (2, "B", 3), (3, "c", 2), (4, "d", 1)]
    assert sorted(os.listdir(os.path.join(path.replace("file:", ""), "p=2"))) == untouched


def test_partition_left_by_its_last_row_is_emptied(spark):
    path = f"{run_folder(spark, 'emptied-partition-test')}/t"
    schema = "k long, v string, p int"
    tables.upsert_partitioned(spark, spark.createDataFrame([(1, "a", 1), (2, "b", 2)], schema), path, ["k"], "p")
    tables.upsert_partitioned(spark, spark.createDataFrame([(1, "A", 2)], schema), path, ["k"], "p")
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v", "p").collect()) == [
        (1, "A", 2), (2, "b", 2)]


def test_correlation_reports_of_other_dates_stay(spark, small_dir):
    root = run_folder(spark, "correlation-history-test")
    tables.replace(spark, history.joined_sales_weather(spark, small_dir), history.path_of(root, "sales_weather_joined"))
    for day in ("2025-01-01", "2025-01-02", "2025-01-02"):
        history.publish_weather_correlation(spark, root, day)
    report = tables.read_output(spark, history.path_of(root, "weather_correlation_results"))
    counts = {str(r.analysis_date): r["count"] for r in report.groupBy("analysis_date").count().collect()}
    assert set(counts) == {"2025-01-01", "2025-01-02"}
    assert len(set(counts.values())) == 1
