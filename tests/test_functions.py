"""Column builders and validation rules on small hand-written rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from cafecast.functions import (
    location_key,
    parse_date,
    parse_long,
    parse_price,
    parse_quantity,
    parse_time,
    temperature_band,
    tidy_text,
    weather_condition,
)
from cafecast.functions.calendar import day_of_week, month_name, month_order, weekday_name
from cafecast.operators.quality import clean_sales, judge_weather, retidy_sales, validate_sales

SALE_TEXT = ("line_no long, transaction_id string, transaction_date string, transaction_time string, "
             "transaction_qty string, store_id string, store_location string, product_id string, unit_price string, "
             "product_category string, product_type string, product_detail string")


def _one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_long_truncates_and_rejects(spark):
    got = _one_column(spark, ["12.7", "9223372036854775807", "9223372036854775808", "NaN", "7.0", "-3.9", "", None,
                              "abc"], parse_long)
    assert got == [12, 9223372036854775807, None, None, 7, -3, None, None, None]


def test_parse_quantity_needs_integral_numbers(spark):
    got = _one_column(spark, ["2", "2.0", "1.5", "NaN", "two", "-1", "0", ""], parse_quantity)
    assert got == [2, 2, None, None, None, -1, 0, None]


def test_parse_price_plain_decimals_only(spark):
    got = _one_column(spark, ["3.40", "3.4", "$3.40", "3,50", "NaN", "n/a", "-2", "0", "1e2", ""], parse_price)
    assert got == [Decimal("3.40"), Decimal("3.40"), None, None, None, None, Decimal("-2.00"), Decimal("0.00"),
                   None, None]


def test_parse_date_and_time(spark):
    dates = _one_column(spark, ["2023-01-05", "2023-1-5", "2024-02-30", "not-a-date", "31/13/2023", "2023", ""],
                        parse_date)
    assert [d.isoformat() if d else None for d in dates] == ["2023-01-05", "2023-01-05", None, None, None, None, None]
    times = _one_column(spark, ["07:06:11", "7:6:1", "24:00:00", "25:61:00", "07:15", "23:59:60", "noon", ""],
                        parse_time)
    assert times == ["07:06:11", "07:06:01", None, None, None, None, None, None]


def test_tidy_text_strips_unicode_space_and_title_cases(spark):
    got = _one_column(spark, ["  fisher's ROW\t", " élan market ", "hell's kitchen", "", None], tidy_text)
    assert got == ["Fisher'S Row", "Élan Market", "Hell'S Kitchen", "", None]
    again = _one_column(spark, [g for g in got if g is not None], tidy_text)
    assert again == [g for g in got if g is not None]


def test_location_key_joins_all_spellings(spark):
    got = _one_column(spark, ["Fisher'S Row", " FISHER'S ROW", "Fisher's Row, New York, United States", ""],
                      location_key)
    assert got == ["fisher's row", "fisher's row", "fisher's row", ""]


def test_labels(spark):
    bands = _one_column(spark, [-0.1, 0.0, 8.9, 9.0, 16.9, 17.0, None], temperature_band, "double")
    assert bands == ["freezing", "cold", "cold", "mild", "mild", "warm", "warm"]
    codes = _one_column(spark, [77, 42, None, 0, 99], weather_condition, "int")
    assert codes == ["heavy_snow", "unknown", "unknown", "clear", "thunderstorm"]
    cloudy = _one_column(spark, [42, None], lambda c: weather_condition(c, "cloudy"), "int")
    assert cloudy == ["cloudy", "cloudy"]


def test_calendar_parts(spark):
    df = spark.createDataFrame([("2024-12-23",)], "d string").select(F.col("d").cast("date").alias("d"))
    row = df.select(month_name("d"), weekday_name("d"), day_of_week("d"), month_order(F.lit("December"))).first()
    assert tuple(row) == ("December", "Monday", 0, 12)


def _sales_rows(spark):
    # Made-up till lines for the test, one per validation outcome.
    rows = [
        (1, "1", "2023-01-05", "07:06:11", "2", "1", "riverside", "10", "3.50", "c", "t", "d"),
        (2, "2", "2023-1-5", "7:6:1", "1", "3", "king's CROSS", "10", "0", "c", "t", "d"),
        (3, "3.0", "2023-01-05", "08:00:00", "1.0", "1", "Riverside", "10", "100", "c", "t", "d"),
        (4, "4", "2023-01-05", "08:00:00", "1", "1", "Riverside", "10", "100.01", "c", "t", "d"),
        (5, "1", "2023-01-06", "08:00:00", "1", "1", "Riverside", "10", "2", "c", "t", "d"),
        (6, "4", "2023-01-06", "08:00:00", "1", "1", "Riverside", "10", "2", "c", "t", "d"),
        (7, None, "2023-01-06", "08:00:00", "1", "1", "Riverside", "10", "2", "c", "t", "d"),
        (8, None, "2023-01-06", "08:00:00", "1", "1", "Riverside", "10", "2", "c", "t", "d"),
        (9, "9", "2023-02-30", "24:00:00", "1", "1", "Riverside", "10", "2", "c", "t", "d"),
        (10, "10", "2023-01-06", "08:00:00", "0", "1", "Riverside", "10", "-2", "c", "t", "d"),
        (11, "11", "2023-01-06", "08:00:00", "NaN", "1", "Riverside", "10", "$3", "c", "t", "d"),
        (12, "12", "2023-01-06", "08:00:00", "1", None, " ", "10", "2", "c", "t", "d"),
    ]
    return spark.createDataFrame(rows, SALE_TEXT)


def test_validation_outcomes(spark):
    validated = validate_sales(clean_sales(_sales_rows(spark), keep=["line_no"]), "line_no")
    got = {r["line_no"]: r["reason"] for r in validated.collect()}
    assert got == {
        1: None, 2: None, 3: None, 4: "unrealistic_price", 5: "duplicate_transaction_id",
        6: "duplicate_transaction_id", 7: "missing_transaction_id", 8: "missing_transaction_id",
        9: "missing_transaction_date, missing_transaction_time", 10: "negative_unit_price, non_positive_qty",
        11: "missing_unit_price, missing_qty", 12: "missing_store_id, missing_store_location",
    }
    status = {r["line_no"]: r["status"] for r in validated.collect()}
    assert sorted(k for k, v in status.items() if v == "accepted") == [1, 2, 3]
    locations = {r["line_no"]: r["store_location"] for r in validated.collect()}
    assert locations[2] == "King'S Cross"


def test_cleaning_is_idempotent(spark):
    clean = clean_sales(_sales_rows(spark), keep=["line_no"])
    assert clean.exceptAll(retidy_sales(clean)).isEmpty()


def test_weather_rules_and_repeats(spark):
    # Made-up location-days for the test: one per rule, plus a repeat and an unchecked mean.
    rows = [
        (1, 0, "2023-01-01", 5.0, 60.0, -70.0, 0.0, 0.0, "valid"),
        (1, 1, "2023-01-01", 6.0, 8.0, 2.0, 0.0, 0.0, "repeat"),
        (1, 2, "2023-01-02", 5.0, None, None, 0.0, 0.0, "valid"),
        (1, 3, "2023-01-03", 5.0, 8.0, 2.0, -0.1, 0.0, "invalid"),
        (1, 4, "2023-01-03", 5.0, 8.0, 2.0, 0.0, 0.0, "valid"),
        (1, 5, "2023-01-04", 5.0, 2.0, 8.0, 0.0, 0.0, "invalid"),
        (1, 6, "2023-01-05", 5.0, 60.1, 2.0, 0.0, 0.0, "invalid"),
        (1, 7, "2023-01-06", 5.0, 8.0, -70.1, 0.0, 0.0, "invalid"),
        (1, 8, "2023-01-07", None, 8.0, 2.0, 0.0, 0.0, "invalid"),
        (1, 9, None, 5.0, 8.0, 2.0, 0.0, 0.0, "invalid"),
        (1, 10, "2023-01-08", 5.0, 8.0, 2.0, 0.0, None, "invalid"),
        (1, 11, "2023-01-09", 99.0, 8.0, 2.0, 0.0, 0.0, "valid"),
    ]
    df = spark.createDataFrame(rows, "payload_id long, day_index int, d string, temperature_mean double, "
                                     "temperature_max double, temperature_min double, rain_sum double, "
                                     "snowfall_sum double, expected string")
    df = df.select("*", F.lit("Riverside, United States").alias("store_location"),
                   F.col("d").cast("date").alias("date"))
    judged = judge_weather(df).collect()
    for r in judged:
        outcome = "invalid" if r["failed"] else ("repeat" if r["is_repeat"] else "valid")
        assert outcome == r["expected"], r


def test_only_one_complete_object_is_decoded(spark):
    from cafecast.sources.messages import decode_forecasts

    # Payloads made up for this test.
    payloads = {'{"date":"2024-01-01"}': True, ' {"latitude": NaN}\n': True, "{}": True, '{"a":1} x': False,
                '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False, "{'date':'2024-01-01'}": False, '{"a":': False,
                "": False, "[{}]": False, "null": False, '"x"': False}
    feed = spark.createDataFrame([*enumerate(payloads)], "message_id long, payload string")
    got = {r.message_id: r.is_valid for r in decode_forecasts(feed).collect()}
    assert got == dict(enumerate(payloads.values()))


def test_text_after_a_time_or_date_makes_it_null(spark):
    from cafecast.functions.parsing import parse_date, parse_time

    row = spark.createDataFrame([("07:06:05\n", "2024-01-05\n")], "t string, d string").select(
        parse_time("t").alias("t"), parse_date("d").alias("d")).first()
    assert (row.t, row.d) == (None, None)
