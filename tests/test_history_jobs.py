"""History, model and planning jobs against plain Python versions of the same rules."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from cafecast.functions.money import mean_money
from cafecast.functions.text import location_key
from cafecast.operators.demand import expected_demand, refit_factors
from cafecast.operators.enrich import label_weather
from cafecast.operators.model import NUMERIC_FEATURES, backtest
from cafecast.operators.weather_reports import correlation_history, correlation_report
from cafecast.plans import forecasting, history, live, planning, reports
from cafecast.session import run_folder
from cafecast.sources import tables
from cafecast.sources.files import read_stage_csv, write_stage_csv


def test_means_of_money_are_rounded_once(spark):
    rows = [("0.05", 2), ("0.15", 2), ("-0.05", 2), ("10.00", 3), ("4999.99", 1_000_001), ("5000.01", 1_000_001), ("1.00", 0)]
    got = spark.createDataFrame(rows, "t string, n long").withColumn("t", F.col("t").cast("decimal(38,2)")).select(
        "t", "n", mean_money("t", "n").alias("up"), mean_money("t", "n", half_even=True).alias("even")).collect()
    for r in got:
        exact = r.t / r.n if r.n else None
        assert r.up == (None if exact is None else exact.quantize(Decimal("0.01"), ROUND_HALF_UP))
        assert r.even == (None if exact is None else exact.quantize(Decimal("0.01"), ROUND_HALF_EVEN))


def test_every_text_survives_a_csv_file(spark, tmp_path):
    # Texts made up for the test, with all that could break a record.
    texts = ["a|b,c", '"', '""', 'q"x"', "\\", "a\\", '\\"', "a\nb", "a\r\nb", "\r", "\n", " lead", "trail ", "\t", "\x00", "#c",
             " ", "é ", "", None, "\\n", "﻿x", "NaN", "null", '"a"|"b"']
    df = spark.createDataFrame([*enumerate(texts)], "n long, text string").repartition(3)
    for sep in ("|", ","):
        write_stage_csv(df, str(tmp_path / "texts"), sep)
        back = read_stage_csv(spark, str(tmp_path / "texts"), "n long, text string", sep).collect()
        assert len(back) == len(texts)
        assert {r.n: r.text for r in back} == {i: t or None for i, t in enumerate(texts)}


def test_cleansing_by_way_of_files_changes_nothing(spark, small_dir, odd_dir, tmp_path):
    for folder in (small_dir, odd_dir):
        direct = history.sales_history_cleanse(spark, folder)
        direct = direct.select(*[F.nullif(c, F.lit("")).alias(c) if t == "string" else c for c, t in direct.dtypes])
        assert tables.same_content(history.sales_csv_cleanse(spark, folder), direct)
    export = spark.read.parquet(f"{small_dir}/till_export.parquet").limit(0)
    export.write.parquet(str(tmp_path / "till_export.parquet"))
    assert history.sales_csv_cleanse(spark, str(tmp_path)).isEmpty()


def test_correlation_reports_of_all_months(spark, small_dir):
    summary = reports.daily_weather_summary(spark, small_dir)
    got = {(r.analysis_date, r.metric): r.correlation_value for r in correlation_history(summary).collect()}
    last = max(d for d, _ in got)
    latest = {r.metric: r.correlation_value for r in correlation_report(summary).collect()}
    assert {m: v for (d, m), v in got.items() if d == last} == latest
    rows = summary.collect()
    for date in {d for d, _ in got}:
        seen = [r for r in rows if r.transaction_date <= date]
        revenue = np.array([float(r.total_revenue) for r in seen])
        for metric, values in (("temperature_vs_revenue", [r.temperature_mean for r in seen]),
                               ("rain_vs_revenue", [r.rain_sum for r in seen])):
            assert got[date, metric] == pytest.approx(np.corrcoef(revenue, values)[0, 1], abs=6e-5)
        labels = {x for r in seen for x in (r.weather_condition, r.temp_category)}
        assert {m for d, m in got if d == date} == {f"avg_revenue_{x}" for x in labels} | {
            "temperature_vs_revenue", "rain_vs_revenue"}


def test_a_constant_column_has_no_correlation(spark):
    rows = [(dt.date(2024, m, d), 0.1, float(d), "rain", None, Decimal(d * m)) for m in (1, 2, 3) for d in (1, 2, 3)]
    summary = spark.createDataFrame(rows, "transaction_date date, temperature_mean double, rain_sum double, "
                                          "weather_condition string, temp_category string, total_revenue decimal(38,2)")
    got = {(r.analysis_date.month, r.metric): r.correlation_value for r in correlation_history(summary).collect()}
    assert [got[m, "temperature_vs_revenue"] for m in (1, 2, 3)] == [None] * 3
    assert got[1, "rain_vs_revenue"] == 1.0 and len(got) == 9


def test_correlation_reports_do_not_depend_on_their_order(spark, small_dir):
    summary = reports.daily_weather_summary(spark, small_dir)
    results = []
    for order in (["2023-02-28", "2023-01-31", "2023-02-28"], ["2023-01-31", "2023-02-28"]):
        root = run_folder(spark, "history-test")
        tables.replace(spark, summary, history.path_of(root, "weather_sales_summary"))
        for date in order:
            history.publish_correlation_history(spark, root, [date])
        results.append(tables.read_output(spark, history.path_of(root, "weather_correlation_results")))
    assert tables.same_content(*results) and results[0].select("analysis_date").distinct().count() == 2


def _least_squares(rows, scored):
    """Scores of the minimum-norm solution on centred data, by numpy on the whole design matrix."""
    labels = [("weather_condition", sorted({r.weather_condition for r in rows})),
              ("temp_category", sorted({r.temp_category for r in rows}))]

    def design(part):
        return np.array([[float(r[f]) for f in NUMERIC_FEATURES]
                         + [float(r[c] == v) for c, values in labels for v in values] for r in part])

    x, y = design(rows), np.array([r.total_revenue for r in rows])
    beta = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=1e-10)[0]
    return np.maximum(y.mean() + (design(scored) - x.mean(0)) @ beta, 0.0), y.mean()


def test_backtest_scores_months_it_has_not_seen(spark, small_dir):
    train = forecasting.training_set(spark, small_dir)
    rows = train.collect()
    got = {r.month: r for r in backtest(spark, train).collect()}
    months = sorted({r.transaction_date.replace(day=1) for r in rows})
    assert sorted(got) == months[1:]
    for month in months[1:]:
        before = [r for r in rows if r.transaction_date < month]
        tested = [r for r in rows if r.transaction_date.replace(day=1) == month]
        revenue = np.array([r.total_revenue for r in tested])
        scores, mean = _least_squares(before, tested)
        r = got[month]
        assert (r.training_rows, r.scored_rows) == (len(before), len(tested))
        assert r.mean_revenue == pytest.approx(revenue.mean())
        assert r.baseline_error == pytest.approx(np.abs(mean - revenue).mean())
        assert r.model_error == pytest.approx(np.abs(scores - revenue).mean(), rel=1e-6)
    assert backtest(spark, train.where(F.trunc("transaction_date", "month") == F.lit(months[0]))).isEmpty()


def test_refitted_factors_are_those_of_past_sales(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        sales = history.joined_sales_weather(spark, folder).collect()
        menu = Counter(r.product_category for r in spark.read.parquet(f"{folder}/menu.parquet").collect())
        days, expected = Counter((r.store_id, r.store_location, r.transaction_date) for r in sales), {}
        expected["base_transactions", "daily", None] = len(sales) / len(days)
        for kind, label, usual in (("temp_band", "temp_category", "mild"), ("condition", "weather_condition", "cloudy")):
            labelled = defaultdict(set)
            for r in sales:
                labelled[r[label]].add((r.store_id, r.store_location, r.transaction_date))
            means = {k: sum(days[d] for d in v) / len(v) for k, v in labelled.items() if k is not None}
            expected |= {(kind, k, None): v / means[usual] for k, v in means.items() if usual in means}
        expected |= {("hour_weight", str(int(k)), None): n for k, n in Counter(r.transaction_time[:2] for r in sales).items()}
        expected |= {("qty_weight", str(k), None): n / len(sales) for k, n in Counter(r.transaction_qty for r in sales).items()}
        categories, bands = Counter(r.product_category for r in sales), Counter(r.temp_category for r in sales)
        both = Counter((r.temp_category, r.product_category) for r in sales)
        for category, products in menu.items():
            expected["category_weight", category, None] = categories[category.title()] / len(sales) / products
            expected |= {("category_boost", category, band): n / bands[band] / (categories[c] / len(sales))
                         for (band, c), n in both.items() if band is not None and c == category.title()}
        refit = planning.planning_factors_refit(spark, folder)
        rows = refit.collect()
        assert {(r.kind, r.factor_key, r.band): r.factor for r in rows} == pytest.approx(expected)
        assert len(rows) == len(expected)


def test_refitted_factors_feed_the_planner(spark, small_dir):
    menu = tables.read_table(spark, small_dir, "menu")
    factors = refit_factors(history.joined_sales_weather(spark, small_dir), menu)
    given = tables.read_table(spark, small_dir, "demand_factors")
    assert factors.schema.simpleString() == given.schema.simpleString()
    demand = expected_demand(planning.store_forecast_days(spark, small_dir), factors)
    assert not demand.isEmpty() and demand.where("expected_transactions is null").isEmpty()


def test_plan_and_sales_add_up(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = planning.demand_vs_actual_units(spark, folder).collect()
        assert len({(r.store_id, r.date, r.product_type) for r in rows}) == len(rows)
        plan = planning.demand_plan_by_hour_product(spark, folder).agg(F.sum("expected_units")).first()[0]
        assert sum(r.expected_units or 0 for r in rows) == pytest.approx(plan)
        sold = Counter()
        for r in history.accepted_sales(spark, folder).where("transaction_date between '2024-12-20' and '2024-12-26'").collect():
            sold[r.store_id, r.transaction_date, r.product_type] += r.transaction_qty
        assert {(r.store_id, r.date, r.product_type): r.units_sold for r in rows if r.units_sold} == sold
        assert all(r.difference == (None if r.expected_units is None else r.units_sold - r.expected_units) for r in rows)


def test_forecast_accuracy_by_lead(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        keyed = [label_weather(df).withColumn("key", location_key("store_location")).collect() for df in (
            live.forecast_revision_history(spark, folder), history.clean_weather(spark, folder))]
        seen, leads = {(r.key, r.date): r for r in keyed[1]}, defaultdict(list)
        for r in keyed[0]:
            if (r.key, r.date) in seen:
                leads[(r.date - r.fetched_at.date()).days].append((r, seen[r.key, r.date]))

        def mean(values):
            values = [v for v in values if v is not None]
            return pytest.approx(sum(values) / len(values)) if values else None

        def off(pairs, field):
            return [None if None in (f[field], o[field]) else f[field] - o[field] for f, o in pairs]

        got = {r.lead_days: tuple(r)[1:] for r in planning.forecast_accuracy_by_lead(spark, folder).collect()}
        assert got == {lead: (
            len(p), mean(off(p, "temperature_mean")), mean([v and abs(v) for v in off(p, "temperature_mean")]),
            mean([v and abs(v) for v in off(p, "rain_sum")]), mean([f.temp_category == o.temp_category for f, o in p]),
            mean([f.weather_condition == o.weather_condition for f, o in p])) for lead, p in leads.items()}
