"""What the prediction, planning and lookup pages show, against plain Python versions."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from cafecast.functions.labels import TEMPERATURE_BANDS, WEATHER_CODE_LABELS
from cafecast.operators.model import NUMERIC_FEATURES
from cafecast.plans import forecasting, history, live, planning, reports


def _condition(code, default):
    return WEATHER_CODE_LABELS.get(code, default)


def _band(temperature):
    return next((name for bound, name in TEMPERATURE_BANDS if temperature is not None and temperature < bound), "warm")


@pytest.fixture(scope="module")
def forecasts(spark, small_dir):
    return live.stored_forecasts(spark, small_dir).collect()


def test_scoring_rows_have_labels_and_calendar(spark, small_dir, forecasts):
    expected = {(f.store_location.split(",")[0], f.date): (
        f.temperature_mean, f.rain_sum or 0.0, _condition(f.weather_code, "cloudy"), _band(f.temperature_mean),
        f.date.weekday(), f.date.month) for f in forecasts}
    got = {(r.store_location, r.date): tuple(r)[2:] for r in forecasting.forecast_scoring_features(spark, small_dir).collect()}
    assert got == expected and len(got) == len(forecasts)


def test_planning_window_and_its_shops(spark, small_dir, forecasts):
    window = {(f.store_location.replace(", New York, United States", ""), f.date): (
        f.weather_code, _condition(f.weather_code, "unknown"), f.temperature_mean, _band(f.temperature_mean), f.rain_sum,
        f.snowfall_sum) for f in forecasts if dt.date(2024, 12, 20) <= f.date <= dt.date(2024, 12, 26)}
    got = planning.forecast_window_features(spark, small_dir).collect()
    assert {(r.store_location, r.date): tuple(r)[2:] for r in got} == window and len(got) == len(window)
    shops = {r.store_location: r.store_id for r in spark.read.parquet(f"{small_dir}/shops.parquet").collect()}
    days = {(r.store_id, r.store_location, r.date): tuple(r)[3:] for r in planning.store_forecast_days(spark, small_dir).collect()}
    assert days == {(shops[s], s, d): v for (s, d), v in window.items() if s in shops}


def test_predictions_and_their_pages(spark, small_dir):
    train = forecasting.training_set(spark, small_dir).collect()
    labels = [("weather_condition", sorted({r.weather_condition for r in train})), ("temp_category", sorted({r.temp_category for r in train}))]

    def design(rows):
        return [[float(r[f]) for f in NUMERIC_FEATURES] + [float(r[c] == v) for c, values in labels for v in values] for r in rows]

    matrix = {(r.transaction_date, r.store_location): (r.total_revenue, r.features)
              for r in forecasting.model_feature_matrix(spark, small_dir).collect()}
    assert matrix == {(r.transaction_date, r.store_location): (r.total_revenue, f) for r, f in zip(train, design(train), strict=True)}

    x, y = np.array(design(train)), np.array([r.total_revenue for r in train])
    beta = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=1e-10)[0]
    scoring = forecasting.forecast_scoring_features(spark, small_dir).collect()
    known = [r for r in scoring if r.temperature_mean is not None]
    scores = np.maximum(y.mean() + (np.array(design(known)) - x.mean(0)) @ beta, 0)
    listing = forecasting.prediction_listing(spark, small_dir).collect()
    got = {(r.store_location, r.prediction_date): r.predicted_revenue for r in listing}
    assert len(got) == len(listing) == len(scoring)
    assert all(abs(got[r.store_location, r.date] - s) <= 0.5 + 1e-6 for r, s in zip(known, scores, strict=True))
    assert all(got[r.store_location, r.date] is None for r in scoring if r.temperature_mean is None)
    assert [(r.prediction_date, r.store_location) for r in listing] == sorted((d, s) for s, d in got)
    assert all(r.weekday == r.prediction_date.strftime("%A") and r.day_of_week == r.prediction_date.weekday() for r in listing)

    for page, keys in ((forecasting.predicted_by_weekday_weather, ["weekday", "day_of_week", "weather_condition"]),
                       (forecasting.predicted_by_weekday, ["weekday", "day_of_week"]), (forecasting.predicted_by_weather, ["weather_condition"])):
        groups = defaultdict(list)
        for r in listing:
            groups[tuple(r[k] for k in keys)] += [r.predicted_revenue] if r.predicted_revenue is not None else []
        shown = {tuple(r[k] for k in keys): r.avg_predicted_revenue for r in page(spark, small_dir).collect()}
        assert shown == {k: pytest.approx(np.mean(v), abs=0.00501) if v else None for k, v in groups.items()}

    revenue = defaultdict(int)
    for r in live.sales_stream_validate_route(spark, small_dir).collect():
        revenue[r.store_location.lower(), r.transaction_date] += r.unit_price * r.transaction_qty
    compared = forecasting.predicted_vs_actual_revenue(spark, small_dir).collect()
    assert len(compared) == len(listing) and any(r.actual_revenue for r in compared)
    for r in compared:
        assert r.predicted_revenue == got[r.store_location, r.prediction_date]
        assert r.actual_revenue == revenue.get((r.store_location.lower(), r.prediction_date))
        assert r.error == (None if None in (r.actual_revenue, r.predicted_revenue) else pytest.approx(float(r.actual_revenue) - r.predicted_revenue))


def test_live_listing_is_the_curated_table_in_order(spark, small_dir):
    curated = live.sales_stream_validate_route(spark, small_dir).collect()
    listing = live.live_sales_listing(spark, small_dir).collect()
    columns = [c for c in listing[0].asDict() if c != "generated_at"]
    assert Counter(tuple(r[c] for c in columns) for r in listing) == Counter(tuple(r[c] for c in columns) for r in curated)
    keys = [(r.transaction_date, r.store_location, r.transaction_time) for r in listing]
    assert keys == sorted(keys)


def test_location_spellings_and_product_groups(spark, small_dir):
    def read(name):
        return spark.read.parquet(f"{small_dir}/{name}.parquet").collect()

    spelled = Counter(("till", r.store_location) for r in read("till_export")) + Counter(
        ("archive", r.store_location) for r in read("weather_archive")) + Counter(
        ("forecast", r.store_location) for r in live.forecast_messages_parse(spark, small_dir).where("is_valid").collect())
    got = {(r.source, r.spelling): (r.row_count, r.location_key) for r in reports.location_key_map(spark, small_dir).collect()}
    assert got == {k: (n, k[1].split(",")[0].strip().lower()) for k, n in spelled.items() if k[1] is not None}

    groups = {r.product_type: r.product_group for r in read("type_groups")}
    grouped = history.sales_analytics_publish(spark, small_dir).collect()
    assert len(grouped) == history.accepted_sales(spark, small_dir).count()
    assert all(r.product_group == groups.get(r.product_type) for r in grouped)


def test_audit_counts_the_faults_that_validation_catches(spark, small_dir):
    from cafecast.operators.quality import judge_sales

    judged = judge_sales(planning.inject_faults(spark, small_dir), keep=["line_no", "fault"]).where("fault is not null").collect()
    rows, caught = Counter(r.fault for r in judged), Counter(r.fault for r in judged if r.status == "rejected")
    audit = [tuple(r) for r in planning.fault_catch_audit(spark, small_dir).collect()]
    assert {r[0]: r[1:3] for r in audit if r[0] in rows} == {f: (n, caught[f]) for f, n in rows.items()}
