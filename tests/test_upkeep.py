"""Jobs that repair history and explain its changes, against plain Python versions of the same rules."""

import math
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from cafecast.functions.text import location_key
from cafecast.operators.enrich import label_weather
from cafecast.operators.late_sales import late_sales_restatement
from cafecast.operators.model import NUMERIC_FEATURES
from cafecast.operators.quality import SALE_COLUMNS, judge_weather
from cafecast.operators.recovery import recover_sales
from cafecast.operators.weather_repair import fill_weather_gaps, weather_revisions
from cafecast.plans import forecasting, history, reports, upkeep
from cafecast.session import materialize, run_folder
from cafecast.sources import tables


def late_by_hand(sales):
    """(first revenue, late sales, late revenue, days late) per shop-day; each sale looks at all before it."""
    days, latest = defaultdict(lambda: [Decimal(0), 0, Decimal(0), 0]), {}
    for r in sorted(sales, key=lambda r: r.line_no):
        day, seen = days[r.store_id, r.store_location, r.transaction_date], latest.get(r.store_id, r.transaction_date)
        revenue, late = r.unit_price * r.transaction_qty, (seen - r.transaction_date).days
        if late > 0:
            day[1:] = day[1] + 1, day[2] + revenue, max(day[3], late)
        else:
            day[0] += revenue
        latest[r.store_id] = max(seen, r.transaction_date)
    return {k: tuple(v) for k, v in days.items()}


def test_late_sales_are_those_after_a_later_day(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        sales = history.validated_till(spark, folder).where("status = 'accepted'")
        got = upkeep.late_sales_restatement(spark, folder)
        assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == late_by_hand(sales.collect())
        daily = reports.daily_store_revenue(spark, folder)
        both = got.select("store_id", "store_location", "transaction_date",
                          (F.col("first_revenue") + F.col("late_revenue")).cast("decimal(38,2)").alias("revenue_per_day"))
        assert tables.same_content(both, daily)
        # Lines in a scrambled order: most sales are late, some by years.
        mixed = sales.withColumn("line_no", F.xxhash64("line_no"))
        got = late_sales_restatement(mixed).collect()
        assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == late_by_hand(mixed.collect())
        assert sum(r.late_sales for r in got) > len(got) / 2
        assert late_sales_restatement(mixed.limit(0)).isEmpty()


def test_weather_revisions_and_their_sales(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        flat = judge_weather(history.weather_archive_flatten(spark, folder)).where("not failed")
        versions = defaultdict(list)
        for r in sorted(label_weather(flat).withColumn("key", location_key("store_location")).collect(),
                        key=lambda r: (r.payload_id, r.day_index)):
            versions[r.store_location, r.date].append(r)
        sales = defaultdict(list)
        for r in history.accepted_sales(spark, folder).withColumn("key", location_key("store_location")).collect():
            sales[r.key, r.transaction_date].append(r.unit_price * r.transaction_qty)
        expected = {}
        for k, (first, *_, last) in ((k, (v[0], *v)) for k, v in versions.items()):
            if any(first[c] != last[c] for c in ("temperature_mean", "rain_sum", "weather_condition")):
                sold = sales[first.key, first.date]
                expected[k] = tuple(x[c] for c in ("temperature_mean", "rain_sum", "temp_category", "weather_condition")
                                    for x in (first, last)) + (len(sold), sum(sold))
        got = upkeep.weather_revision_impact(spark, folder)
        assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == expected


def test_fetching_the_newest_weather_again_revises_nothing(spark):
    rows = [(1, 0, "Pier", 10.0, 0.0, 1), (2, 0, "Pier", 11.0, 0.0, 1), (1, 1, "Dock", 5.0, 1.0, 61), (3, 0, "Dock", 5.0, 1.0, 63),
            (4, 0, "Dock", None, 9.0, 0), (1, 2, "Quay", 3.0, 0.0, 2), (2, 2, "Quay", 8.0, 0.0, 2), (3, 2, "Quay", 3.0, 0.0, 2)]
    flat = spark.createDataFrame(rows, "payload_id long, day_index int, store_location string, temperature_mean double, "
                                       "rain_sum double, weather_code int").selectExpr(
        "*", "date'2024-05-01' date", "0D snowfall_sum", "12D temperature_max", "1D temperature_min")
    revised = weather_revisions(flat).collect()
    # The fault of the fourth payload doesn't count, codes 61 and 63 have one label, and Quay is back where it was.
    assert [(r.store_location, r.used_temperature_mean, r.newest_temperature_mean) for r in revised] == [("Pier", 10.0, 11.0)]
    again = flat.unionByName(flat.where("payload_id = 2 and store_location = 'Pier'").withColumn("payload_id", F.lit(9).cast("long")))
    assert tables.same_content(weather_revisions(again), weather_revisions(flat))


def kilometres(a, b):
    (p, l), (q, m) = (map(math.radians, x) for x in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_gaps_take_the_weather_of_the_nearest_location(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        weather = label_weather(history.clean_weather(spark, folder)).withColumn("key", location_key("store_location")).collect()
        known, by_day = {(r.key, r.date) for r in weather}, defaultdict(list)
        for r in weather:
            by_day[r.date].append(r)
        places = {}
        archive = tables.read_table(spark, folder, "weather_archive").withColumn("key", location_key("store_location"))
        for r in archive.orderBy(F.desc("payload_id")).collect():
            places[r.key] = r.latitude, r.longitude
        sales = history.accepted_sales(spark, folder).withColumn("key", location_key("store_location")).collect()
        gaps = Counter((r.store_location, r.key, r.transaction_date) for r in sales if (r.key, r.transaction_date) not in known)
        got = {(r.store_location, r.date): r for r in upkeep.weather_gap_fill(spark, folder).collect()}
        assert len(got) == len(gaps) > 0
        for (shop, key, date), n in gaps.items():
            r = got[shop, date]
            near = min(((kilometres(places[key], (w.latitude, w.longitude)), w.store_location, w) for w in by_day[date]),
                       key=lambda x: x[:2], default=None) if key in places else None
            assert r.sales == n and r.source_location == (near and near[1])
            assert (r.distance_km is None) == (near is None)
            if near:
                assert r.distance_km == pytest.approx(near[0], abs=1e-6)
                assert tuple(r)[5:] == tuple(near[2][c] for c in r.__fields__[5:])


def test_nearest_locations_all_over_the_earth(spark):
    draw = np.random.default_rng(3)
    points = np.vstack([np.degrees(np.arcsin(draw.uniform(-1, 1, 300))), draw.uniform(-180, 180, 300)]).T
    points[100:200] = [40.7, -74.0] + draw.normal(0, 0.2, (100, 2))
    points[:6] = [[90, 0], [-90, 50], [0, 180], [0, -179.99], [10, 10], [10, 10]]
    places = [(f"place {i:03}", float(a), float(b)) for i, (a, b) in enumerate(points)]
    columns = "store_location string, latitude double, longitude double"
    weather = spark.createDataFrame(places[::2], columns).selectExpr(
        "*", "date'2024-05-01' date", "1 weather_code", "5D temperature_mean", "5D temperature_max", "5D temperature_min",
        "0D rain_sum", "0D snowfall_sum", "0D wind_speed_max")
    gaps = spark.createDataFrame(places[1::2] + [("nowhere", None, None)], columns).selectExpr("*", "date'2024-05-01' date", "2L sales")
    filled = fill_weather_gaps(gaps, weather, lambda df, name: materialize(spark, df, name))
    got = {r.store_location: (r.source_location, r.distance_km) for r in filled.collect()}
    assert got.pop("nowhere") == (None, None)
    for name, *place in places[1::2]:
        distance, source = min((kilometres(place, other[1:]), other[0]) for other in places[::2])
        assert got[name] == (source, pytest.approx(distance, abs=1e-6))
    other_day = fill_weather_gaps(gaps.withColumn("date", F.date_add("date", 1)), weather, lambda df, name: materialize(spark, df, name))
    assert other_day.where("source_location is null").count() == len(got) + 1


def test_each_shop_is_expected_to_earn_what_its_own_model_says(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        shops, expected = defaultdict(list), {}
        for r in forecasting.training_set(spark, folder).collect():
            shops[r.store_location].append(r)
        for shop, rows in shops.items():
            labels = [(c, v) for c in ("weather_condition", "temp_category") for v in sorted({r[c] for r in rows})]
            x = np.array([[1.0] + [float(r[f]) for f in NUMERIC_FEATURES] + [float(r[c] == v) for c, v in labels] for r in rows])
            y = np.array([r.total_revenue for r in rows])
            fitted = x @ np.linalg.lstsq(x, y, rcond=None)[0]
            for r, value in zip(rows, fitted, strict=True):
                sums = expected.setdefault((shop, r.transaction_date.replace(day=1)), np.zeros(3))
                sums += [1, r.total_revenue, value]
        got = {tuple(r)[:2]: tuple(r)[2:] for r in forecasting.weather_adjusted_trend(spark, folder).collect()}
        assert got.keys() == expected.keys()
        for k, v in expected.items():
            assert got[k] == pytest.approx(tuple(v), rel=1e-6, abs=1e-4)


def test_rejected_lines_are_repaired(spark):
    # Shops, products and faulty lines made up for the test.
    shops = spark.createDataFrame([(1, " pier "), (2, "Dock"), (3, "dock"), (4, None)], "store_id long, store_location string")
    menu = spark.createDataFrame([(10, "3.50"), (11, "120.00")], "product_id long, price string").selectExpr(
        "product_id", "cast(price as decimal(12,2)) unit_price")
    lines = [  # id, store, location, product, price, first reason, then store, location, price and reason after repair
        (1, None, "Pier", 10, "3.50", "missing_store_id", 1, "Pier", "3.50", None),
        (2, None, "Dock", 10, "3.50", "missing_store_id", None, "Dock", "3.50", "missing_store_id"),
        (3, 3, "", 10, "3.50", "missing_store_location", 3, "Dock", "3.50", None),
        (4, 9, "", 10, "3.50", "missing_store_location", 9, "", "3.50", "missing_store_location"),
        (5, 1, "Pier", 11, None, "missing_unit_price", 1, "Pier", "120.00", None),
        (6, 1, "Pier", 12, "-1.00", "negative_unit_price", 1, "Pier", "-1.00", "negative_unit_price"),
        (7, 1, "Pier", 10, "999.00", "unrealistic_price, duplicate_transaction_id", 1, "Pier", "3.50", "duplicate_transaction_id"),
        (None, None, None, None, None, "missing_transaction_id, missing_store_id, missing_store_location, missing_unit_price",
         None, None, None, "missing_transaction_id, missing_store_id, missing_store_location, missing_unit_price")]
    rejected = spark.createDataFrame([x[:6] for x in lines], "transaction_id long, store_id long, store_location string, "
                                                            "product_id long, price string, reason string").selectExpr(
        "coalesce(transaction_id, 0) line_no", "* except (price)", "cast(price as decimal(12,2)) unit_price",
        "date'2024-05-01' transaction_date", "'08:00:00' transaction_time", "1 transaction_qty",
        "'Tea' product_category", "'Tea' product_type", "'Tea' product_detail")
    got = {r.transaction_id: r for r in recover_sales(rejected, shops, menu).collect()}
    assert len(got) == len(lines)
    for n, *_, reason, store, location, price, remaining in lines:
        r = got[n]
        assert (r.store_id, r.store_location, r.unit_price) == (store, location, price and Decimal(price))
        assert (r.reason, r.remaining_reason, r.status) == (reason, remaining, "rejected" if remaining else "recovered")


def test_recovered_sales_join_the_history_once(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        root = run_folder(spark, "recovery-test")
        history.publish_sales_cleanse(spark, folder, root)
        history.publish_historic_sales(spark, root)
        before = history.read_historic_sales(spark, root).select(*SALE_COLUMNS)
        before = materialize(spark, before, "before")
        upkeep.publish_recovered_sales(spark, folder, root)
        after = materialize(spark, history.read_historic_sales(spark, root).select(*SALE_COLUMNS), "after")
        zones = tables.read_output(spark, f"{root}/recovery_zones")
        recovered = zones.where("status = 'recovered'").select(*SALE_COLUMNS)
        assert recovered.count() > 0 and tables.same_content(after, before.unionByName(recovered))
        assert after.select("transaction_id").distinct().count() == after.count()
        rejected = history.sales_zone(spark, root, "rejected")
        assert tables.same_content(zones.select("line_no", "reason"), rejected.select("line_no", "reason"))
        upkeep.publish_recovered_sales(spark, folder, root)
        assert tables.same_content(history.read_historic_sales(spark, root).select(*SALE_COLUMNS), after)
        assert tables.same_content(tables.read_output(spark, f"{root}/recovery_zones"), zones)


def test_shop_reports_are_the_reports_of_single_shops(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        whole = upkeep.shop_dashboard_publish(spark, folder)
        rows = whole.collect()
        shops = {r[0] for r in history.accepted_sales(spark, folder).select("store_location").distinct().collect()}
        assert {r.store_location for r in rows} == shops
        shop = sorted(shops)[0]
        got = {(r.report, r.label, r.sublabel): tuple(r)[4:] for r in rows if r.store_location == shop}
        expected = {}
        for name in ("revenue_by_weather", "category_by_weather", "revenue_per_day_by_temp", "revenue_per_day_by_weather",
                     "top_products", "bottom_products"):
            for r in getattr(reports, name)(spark, folder, shop=shop).drop("store_location").collect():
                fields = r.asDict()
                keys = [v for c, v in fields.items() if c in (
                    "weather_condition", "temp_category", "product_category", "product_type")]
                expected[name, keys[0], keys[1] if len(keys) > 1 else None] = (
                    fields.get("transactions", fields.get("days")), fields.get("revenue", fields.get("least_revenue")),
                    fields.get("avg_order_value", fields.get("revenue_per_day")))
        assert got == expected
        assert tables.same_content(upkeep.shop_dashboard_publish(spark, folder, shop), whole.where(F.col("store_location") == shop))
