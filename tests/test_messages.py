"""Live jobs against plain Python versions of the same rules."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from cafecast.operators.quality import SALE_COLUMNS, judge_sales, reused_ids
from cafecast.plans import forecasting, live
from cafecast.session import run_folder
from cafecast.sources import tables
from cafecast.sources.messages import decode_forecasts, decode_sales

MEASURES = ["temperature_mean", "temperature_max", "temperature_min", "rain_sum", "snowfall_sum", "wind_speed_10m_max"]


def _sale(**fields) -> str:
    """A made-up sales message; values are JSON text."""
    values = {"transaction_id": "1.0", "transaction_date": '"2024-12-20"', "transaction_time": '"09:00:00"',
              "transaction_qty": "2.0", "store_id": "7", "store_location": '"Lantern Wharf"', "product_id": "10",
              "unit_price": "3.40", "product_category": '"Coffee"', "product_type": '"Espresso"',
              "product_detail": "null", "is_synthetic": "true", **fields}
    return "{" + ", ".join(f'"{k}": {v}' for k, v in values.items()) + "}"


def test_only_top_level_fields_are_read_as_written(spark):
    # Messages made up for the test.
    payloads = ['{"meta": {"unit_price": 9.99, "store_id": [5, 6]}, "unit_price": 3.40, "store_id": 7.0}',
                r'{"product_detail": "\"unit_price\": 1.5, \\", "unit_price": 1.50e1, "transaction_id": 12.9}',
                '{"unit_price": 2.0}],{}', '{"unit_price": 2.0},{"unit_price": 3.0}', '{"unit_price": 01}',
                '{"unit_price": NaN, "store_id": -Infinity}', '{"unit_price": 1,}', '{"unit_price": "4.80", "a": [1, {"b": 2}]}']
    feed = spark.createDataFrame([*enumerate(payloads)], "message_id long, payload string")
    got = {r.message_id: (r.unit_price, r.store_id) for r in decode_sales(feed).collect()}
    assert got == {0: ("3.40", "7.0"), 1: ("1.50e1", None), 5: ("NaN", "-Infinity"), 7: ("4.80", None)}
    second = decode_sales(feed).where("message_id = 1").first()
    assert (second.product_detail, second.transaction_id) == ('"unit_price": 1.5, \\', 12)
    valid = {r.message_id for r in decode_forecasts(feed).where("is_valid").collect()}
    assert valid == {0, 1, 5, 7}


def test_responses_reach_the_forecast_table_in_order(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        expected = {}
        for r in sorted(spark.read.parquet(f"{folder}/weather_archive.parquet").collect(), key=lambda r: r.payload_id):
            days = r.daily.asDict()
            for i, date in enumerate(days.pop("time") or []):
                try:
                    date = dt.date.fromisoformat(date)
                except (TypeError, ValueError):
                    continue
                values = [v[i] if v is not None and i < len(v) else None for v in days.values()]
                values = [None if v is None or not math.isfinite(v) else v for v in values]
                first = expected.get((r.store_location, date), (r.latitude, r.longitude))
                expected[r.store_location, date] = (*first[:2], *values)
        order = list(days)
        names = [{"temperature_2m_mean": "temperature_mean", "temperature_2m_max": "temperature_max",
                  "temperature_2m_min": "temperature_min"}.get(n, n) for n in order]
        table = live.forecast_payload_ingest(spark, folder).collect()
        got = {(r.store_location, r.date): (r.latitude, r.longitude, *(r[n] for n in names)) for r in table}
        assert len(got) == len(table) and got == expected


def test_ingest_goes_on_with_new_responses(spark, tmp_path):
    # Responses made up for the test: a second fetch with a null, a shorter list, and a date that does not exist.
    schema = ("payload_id long, store_location string, latitude double, longitude double, daily struct<time: array<string>, "
              "weather_code: array<int>, temperature_2m_mean: array<double>, temperature_2m_max: array<double>, "
              "temperature_2m_min: array<double>, rain_sum: array<double>, snowfall_sum: array<double>, "
              "wind_speed_10m_max: array<double>>")
    days = ["2024-12-20", "2024-12-21"]
    responses = [(1, "A", 1.0, 2.0, (days, [1, 2], [5.5, 6.5], None, [1.0], [0.1, 0.0], [0.0, 0.0], [3.0, 4.0])),
                 (2, "A", 9.0, 9.0, (days[1:] + ["2024-02-30"], [None, 3], [7.25, 1.0], None, None, [], None, None))]
    for response in responses:
        spark.createDataFrame([response], schema).write.mode("append").parquet(str(tmp_path / "weather_archive.parquet"))
        table = live.forecast_payload_ingest(spark, str(tmp_path), str(tmp_path / "live"))
    rows = [(r.latitude, str(r.date), r.weather_code, r.temperature_mean, r.temperature_min, r.rain_sum)
            for r in table.orderBy("date").collect()]
    assert rows == [(1.0, days[0], 1, 5.5, 1.0, 0.1), (1.0, days[1], None, 7.25, None, None)]


def test_revisions_are_numbered_by_fetch_time(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        decoded = decode_forecasts(spark.read.parquet(f"{folder}/forecast_feed.parquet")).where("is_valid").collect()
        days = {}
        for r in sorted(decoded, key=lambda r: r.message_id):
            if None not in (r.store_location, r.date, r.fetched_at):
                days.setdefault((r.store_location, r.date), {}).setdefault(r.fetched_at, r)
        expected = {}
        for key, revisions in days.items():
            before = None
            for number, (fetched, r) in enumerate(sorted(revisions.items()), 1):
                changes = [None if before is None or None in (r[m], before[m]) else r[m] - before[m] for m in MEASURES]
                expected[(*key, number)] = (fetched, r.weather_code, before and before.weather_code, *changes)
                before = r
        got = {(r.store_location, r.date, r.revision_no): (
            r.fetched_at, r.weather_code, r.previous_weather_code, *(r[f"{m}_change"] for m in MEASURES))
            for r in live.forecast_revision_history(spark, folder).collect()}
        assert got == expected


def test_sales_lost_to_reused_ids(spark):
    # Messages made up for the test: sale 1, a copy, another sale under its id (twice), and one with a second fault.
    sales = [_sale(), _sale(), _sale(unit_price="5"), _sale(unit_price="5.00"), _sale(transaction_qty="0"),
             _sale(transaction_id="2", store_id="8")]

    def report(payloads):
        feed = spark.createDataFrame([*enumerate(payloads)], "message_id long, payload string")
        judged = judge_sales(decode_sales(feed), keep=["message_id"], order_col="message_id")
        return [(r.store_id, r.lost_sales, r.copies, str(r.lost_revenue)) for r in reused_ids(judged, "message_id").collect()]

    assert report(sales) == [(7, 1, 2, "10.00")]
    assert sorted(report(sales + sales)) == [(7, 1, 6, "10.00"), (8, 0, 1, "0.00")]


def test_lost_sales_and_copies_add_up_to_the_rejects(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        judged = judge_sales(decode_sales(spark.read.parquet(f"{folder}/sales_feed.parquet")), keep=["message_id"],
                             order_col="message_id").collect()
        seen, expected = set(), {}
        for r in sorted(judged, key=lambda r: r.message_id):
            sale = tuple(r[c] for c in SALE_COLUMNS)
            if r.reason == "duplicate_transaction_id":
                day = expected.setdefault((r.store_id, r.transaction_date), [0, 0, 0])
                day[sale in seen] += 1
                day[2] += 0 if sale in seen else r.unit_price * r.transaction_qty
            seen.add(sale)
        got = {(r.store_id, r.transaction_date): [r.lost_sales, r.copies, r.lost_revenue]
               for r in live.reused_id_lost_sales(spark, folder).collect()}
        assert got == expected


def _content(spark, run):
    """Every live table without its time stamps, as sorted text, and the version of the keyed ones."""
    plain = [spark.read.parquet(p) for p in (run.raw, run.curated, run.rejects)]
    keyed = [tables.read_output(spark, p) for p in (run.forecasts, run.revenue, run.predictions)]
    stamps = ("received_at", "processed_at", "rejected_at", "created_at")
    return [sorted(map(str, t.drop(*stamps).collect())) for t in [*plain, *keyed]]


def test_live_refresh_ends_alike_after_a_stop_and_changes_nothing_without_news(spark, small_dir, monkeypatch):
    whole, stopped = (run_folder(spark, "refresh-test") for _ in range(2))
    counts = {r.table_name: r.row_count for r in forecasting.live_feeds_refresh(spark, small_dir, whole).collect()}
    assert counts["curated_sales"] + counts["rejected_sales"] == counts["raw_sales"] > 0
    assert counts["sales_prediction"] == counts["weather_forecast"] > 0

    def fail(*args):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(forecasting, "live_revenue", fail)
        with pytest.raises(RuntimeError, match="stopped for the test"):
            forecasting.refresh_live(spark, small_dir, stopped)
    run = forecasting.refresh_live(spark, small_dir, stopped)
    assert _content(spark, run) == _content(spark, live.LiveRun(whole))

    stamps = [spark.read.parquet(run.raw).agg(F.max("received_at")).first()[0],
              *(tables.current_version(spark, p) for p in (run.forecasts, run.revenue, run.predictions))]
    before = _content(spark, run)
    forecasting.refresh_live(spark, small_dir, stopped)
    assert _content(spark, run) == before
    assert stamps == [spark.read.parquet(run.raw).agg(F.max("received_at")).first()[0],
                      *(tables.current_version(spark, p) for p in (run.forecasts, run.revenue, run.predictions))]


def test_every_message_holds_its_sale(spark, small_dir):
    messages = live.sales_message_encode(spark, small_dir).collect()
    from cafecast.plans.history import validated_till
    sales = {r.line_no: r for r in validated_till(spark, small_dir).where("status = 'accepted'").collect()}
    assert len(messages) == len(sales)
    for m in messages:
        fields, sale = json.loads(m.message), sales[m.line_no]
        assert fields.pop("is_synthetic") is False
        assert {k: str(v) for k, v in fields.items()} == {c: str(float(sale[c])) if c == "unit_price" else str(sale[c])
                                                          for c in SALE_COLUMNS}


def test_each_payload_is_parsed_once(spark, capsys):
    feed = spark.createDataFrame([(1, "{}")], "message_id long, payload string")
    for decode in (decode_sales, decode_forecasts):
        decode(feed).explain()
        assert capsys.readouterr().out.count("from_json(") == 1
