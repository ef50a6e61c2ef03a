"""Streaming jobs: several batches, a stop and restart, and a replayed batch give the batch result."""

import os


import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cafecast.operators.forecast import FORECAST_TABLE_COLUMNS, current_forecasts
from cafecast.operators.quality import SALE_COLUMNS
from cafecast.plans import live
from cafecast.sources import tables
from cafecast.sources.messages import decode_forecasts, decode_sales
from cafecast.streaming.common import arrival_number, file_stream, run_to_end
from cafecast.streaming.forecast import forecast_upsert_stream
from cafecast.streaming.sales import landing_stream, live_revenue_stream, route_batch, routing_stream


def _split_feed(src: str, folder, parts: int) -> list[str]:
    """Write a feed table as ``parts`` files cut at message_id boundaries; return their paths."""
    table = pq.read_table(src).sort_by("message_id")
    n = table.num_rows
    paths = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(piece, path)
        paths.append(path)
    return paths


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_forecast_stream_survives_restart_and_batch_splits(spark, small_dir, tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    paths = _split_feed(f"{small_dir}/forecast_feed.parquet", str(staged), 3)
    for p in paths[:2]:
        os.rename(p, feed_dir / os.path.basename(p))
    table, ckpt = str(tmp_path / "weather_forecast"), str(tmp_path / "ckpt")

    def run():
        feed = file_stream(spark, str(feed_dir), max_files_per_trigger=1)
        run_to_end(forecast_upsert_stream(spark, feed, table, ckpt))

    run()
    os.rename(paths[2], feed_dir / os.path.basename(paths[2]))
    run()
    streamed = tables.read_output(spark, table).select(*FORECAST_TABLE_COLUMNS)
    batch = current_forecasts(decode_forecasts(tables.read_table(spark, small_dir, "forecast_feed")))
    assert _same(streamed, batch)


def test_forecast_last_arrival_wins_and_first_coordinates_stay(spark):
    # Made-up forecast messages for the test: the second arrives later with an older fetched_at.
    msgs = [
        (1, '{"store_location": "A, New York, United States", "latitude": 1.0, "longitude": 2.0, "date": "2024-12-20",'
            ' "weather_code": 3, "temperature_mean": 5.0, "rain_sum": 1.0, "fetched_at": "2024-12-10T00:00:00"}'),
        (2, '{"store_location": "A, New York, United States", "latitude": 1.5, "longitude": 2.5, "date": "2024-12-20",'
            ' "weather_code": 61, "temperature_mean": null, "rain_sum": 2.0, "fetched_at": "2024-12-09T00:00:00"}'),
        (3, '{"store_location": "A, New York, United States", "date": "2024-12-2'),
    ]
    feed = spark.createDataFrame(msgs, "message_id long, payload string")
    rows = current_forecasts(decode_forecasts(feed)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["latitude"], r["longitude"], r["weather_code"], r["temperature_mean"], r["rain_sum"]) == \
        (1.0, 2.0, 61, None, 2.0)
    assert r["fetched_at"].isoformat().startswith("2024-12-09")


def _landed(spark, rows):
    df = spark.createDataFrame(rows, "message_id long, transaction_id long, transaction_qty string")
    return df.select(
        "message_id", "transaction_id", F.lit("2024-12-20").alias("transaction_date"),
        F.lit("09:00:00").alias("transaction_time"), "transaction_qty", F.lit("7").alias("store_id"),
        F.lit("Lantern Wharf").alias("store_location"), F.lit("1001").alias("product_id"),
        F.lit("3.40").alias("unit_price"), F.lit("Coffee").alias("product_category"),
        F.lit("Espresso Bar").alias("product_type"), F.lit("Flat White Sm").alias("product_detail"),
        F.lit(True).alias("is_synthetic"))


def test_routing_first_write_wins_and_replay_is_safe(spark, tmp_path):
    curated, rejects = str(tmp_path / "curated"), str(tmp_path / "rejects")
    route_batch(_landed(spark, [(1, 1, "1"), (2, 1, "1"), (3, 2, "1")]), 0, curated, rejects)
    second = _landed(spark, [(4, 2, "1"), (5, 3, "1")])
    route_batch(second, 1, curated, rejects)
    files = {*spark.read.parquet(curated).inputFiles(), *spark.read.parquet(rejects).inputFiles()}
    route_batch(second, 1, curated, rejects)
    assert files == {*spark.read.parquet(curated).inputFiles(), *spark.read.parquet(rejects).inputFiles()}
    ids = sorted(r["transaction_id"] for r in spark.read.parquet(curated).collect())
    assert ids == [1, 2, 3]
    rejected = spark.read.parquet(rejects).collect()
    assert [(r["message_id"], r["reason"]) for r in rejected] == [(2, "duplicate_transaction_id")]


def test_live_revenue_updates_changed_shop_days_and_keeps_the_others(spark, tmp_path):
    curated, table = str(tmp_path / "curated"), str(tmp_path / "revenue")

    def add(name, rows):  # made-up curated sales for the test: shop, day, quantity
        df = spark.createDataFrame(rows, "store_id int, day string, transaction_qty int")
        df.select("store_id", F.lit("Lantern Wharf").alias("store_location"),
                  F.col("day").cast("date").alias("transaction_date"), "transaction_qty",
                  F.lit("3.40").cast("decimal(10,2)").alias("unit_price")).write.parquet(f"{curated}/{name}")

    def revenue(checkpoint, source):
        feed = file_stream(spark, source)
        run_to_end(live_revenue_stream(spark, feed, table, str(tmp_path / checkpoint)))
        return {(r["store_id"], str(r["transaction_date"])): float(r["revenue_per_day"])
                for r in tables.read_output(spark, table).collect()}

    add("batch_id=0", [(7, "2024-12-20", 1), (7, "2024-12-21", 2), (None, "2024-12-21", 2)])
    assert revenue("a", curated) == {(7, "2024-12-20"): 3.4, (7, "2024-12-21"): 6.8}
    add("batch_id=1", [(7, "2024-12-21", 1), (8, "2024-12-21", 1)])
    expected = {(7, "2024-12-20"): 3.4, (7, "2024-12-21"): 10.2, (8, "2024-12-21"): 3.4}
    assert revenue("a", curated) == expected
    assert revenue("new", f"{curated}/batch_id=0") == expected | {(7, "2024-12-21"): 6.8}


def test_sales_landing_and_routing_resume_without_loss(spark, small_dir, tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    paths = _split_feed(f"{small_dir}/sales_feed.parquet", str(staged), 2)
    os.rename(paths[0], feed_dir / os.path.basename(paths[0]))
    run = live.LiveRun(str(tmp_path / "live"))

    def run_both():
        feed = file_stream(spark, str(feed_dir))
        run_to_end(landing_stream(spark, feed, run.raw, run.batch_log, run.checkpoint("landing")))
        raw = file_stream(spark, run.raw)
        run_to_end(routing_stream(spark, raw, run.curated, run.rejects, run.checkpoint("routing")))

    run_both()
    os.rename(paths[1], feed_dir / os.path.basename(paths[1]))
    run_both()
    landed = spark.read.parquet(run.raw)
    expected = decode_sales(tables.read_table(spark, small_dir, "sales_feed"))
    assert landed.count() == expected.count()
    assert landed.select("message_id").distinct().count() == landed.count()
    curated = spark.read.parquet(run.curated)
    rejected = spark.read.parquet(run.rejects)
    assert curated.select("transaction_id").distinct().count() == curated.count()
    routed = curated.select("message_id").unionByName(rejected.select("message_id"))
    assert routed.distinct().count() == routed.count()
    assert routed.join(landed, "message_id", "left_anti").isEmpty()
    log = spark.read.parquet(run.batch_log).agg(F.sum("batch_size")).first()[0]
    assert log == landed.count()
    assert set(curated.columns) >= set(SALE_COLUMNS)


def test_sales_landing_keeps_number_literals(spark):
    # Made-up sales messages for the test: numbers as floats, a bare NaN, a cut-short and an empty payload.
    msgs = [
        (1, '{"transaction_id": 200001.0, "transaction_date": "2024-12-20", "transaction_time": "09:00:00", '
            '"transaction_qty": 2.0, "store_id": 7.0, "store_location": "Lantern Wharf", "product_id": 1001, '
            '"unit_price": 4.80, "product_category": "Coffee", "product_type": "Espresso Bar", '
            '"product_detail": "x \\"quoted\\" \\u00e9", "is_synthetic": true}'),
        (2, '{"transaction_id": NaN, "unit_price": NaN, "transaction_qty": null, "is_synthetic": false}'),
        (3, '{"transaction_id": 5, "trans'),
        (4, ''),
    ]
    rows = {r["message_id"]: r for r in decode_sales(
        spark.createDataFrame(msgs, "message_id long, payload string")).collect()}
    assert sorted(rows) == [1, 2]
    one = rows[1]
    assert (one["transaction_id"], one["transaction_qty"], one["store_id"], one["unit_price"]) == \
        (200001, "2.0", "7.0", "4.80")
    assert one["product_detail"] == 'x "quoted" é' and one["is_synthetic"] is True
    two = rows[2]
    assert (two["transaction_id"], two["unit_price"], two["transaction_qty"], two["store_location"]) == \
        (None, "NaN", None, None)



def test_messages_are_ordered_by_arrival_across_partitions(spark):
    rows = [("2024-12-20 09:00:00", 5, 1), ("2024-12-20 09:00:01", 0, 900), ("2024-12-20 09:00:01", 0, 1000),
            ("2024-12-20 09:00:01", 2, 3)]
    feed = spark.createDataFrame(rows, "ts string, partition int, offset long")
    number = arrival_number(F.col("ts").cast("timestamp"), F.col("partition"), F.col("offset"))
    assert [tuple(r) for r in feed.orderBy(number.desc()).collect()] == rows[::-1]


def test_rejection_rate_by_day_adds_up(spark, small_dir):
    per_day = live.live_rejection_rate_by_day(spark, small_dir).collect()
    totals = {r["metric"]: r["row_count"] for r in live.live_rejection_summary(spark, small_dir).collect()}
    assert sum(r["landed"] for r in per_day) == totals["landed"]
    assert sum(r["rejected"] for r in per_day) == totals["rejected"]
    assert all(0 <= r["rejected_pct"] <= 100 for r in per_day)
