"""Stage-file readers and writers, and the JSON message sink: exact round trips."""

import json

from pyspark.sql import functions as F

from cafecast.operators.quality import SALE_COLUMNS
from cafecast.plans import history, reports
from cafecast.sources.files import read_sales_export, read_stage_csv, write_stage_csv
from cafecast.streaming.common import run_to_end
from cafecast.streaming.publish import publish_stream, to_messages


def test_sales_export_keeps_text_and_file_order(spark, tmp_path):
    # Made-up export lines for the test, including an empty field and a padded name.
    lines = ["|".join(SALE_COLUMNS),
             "1|2023-01-05|07:06:11|2|1| riverside |10|3.50|Coffee|Latte|Oat Latte",
             "2|2023-1-5|7:6:1||3|King's Cross|11|$3|Tea|Chai|Chai Lg",
             "3.0|2023-01-06|08:00:00|1.0|1|Riverside|12|100|Bakery|Scone|Plain Scone"]
    path = tmp_path / "export.csv"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    df = read_sales_export(spark, str(path))
    rows = df.orderBy("_seq").collect()
    assert [r["transaction_id"] for r in rows] == ["1", "2", "3.0"]
    assert rows[0]["store_location"] == " riverside " and rows[1]["transaction_qty"] is None
    assert df.schema["unit_price"].dataType.simpleString() == "string"


def test_stage_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("Riverside", "2023-01-05", 3.5), ("King'S Cross", "2023-01-06", None)],
                               "store_location string, d string, rain_sum double") \
        .select("store_location", F.col("d").cast("date").alias("date"), "rain_sum")
    out = str(tmp_path / "stage")
    write_stage_csv(df, out)
    back = read_stage_csv(spark, out, "store_location string, date date, rain_sum double")
    assert df.exceptAll(back).isEmpty() and back.exceptAll(df).isEmpty()


def test_numbered_stage_csv_quotes_only_where_needed(spark, tmp_path):
    # Made-up texts for the test, each hard on a CSV file in its own way.
    texts = ["Oat Latte", " padded\t", "a,b|c", 'say "hi"', '"', "back\\slash\\", "two\nlines", "cr\rcr", "\r\n", "\r", "\x00nul",
             "#no comment", "\u2028", "\ufeffbom", "é😀", "'", "\\", "\x1f", " ", "\n", "tail\\\"", None]
    df = spark.createDataFrame(list(enumerate(texts)), "line_no long, text string").select("*", F.col("text").alias("last"))
    for sep in ",|":
        out = tmp_path / f"stage{ord(sep)}"
        write_stage_csv(df, str(out), sep)
        back = read_stage_csv(spark, str(out), "line_no long, text string, last string", sep).orderBy("line_no").collect()
        assert [(r.text, r.last) for r in back] == [(x, x) for x in texts]
        assert any(f"0{sep}Oat Latte{sep}Oat Latte\n" in f.read_text(encoding="utf-8") for f in out.glob("*.csv"))


def test_json_messages_round_trip(spark, tmp_path):
    # Made-up sale rows for the test, one with nulls and characters that need escaping.
    df = spark.createDataFrame([(1, "Fisher'S Row", 3.4, True), (2, None, None, False),
                                (3, 'Quote " and \\ back', 1.0, None)],
                               "transaction_id long, store_location string, unit_price double, is_synthetic boolean")
    values = [json.loads(r["value"]) for r in to_messages(df).collect()]
    assert values[1] == {"transaction_id": 2, "store_location": None, "unit_price": None, "is_synthetic": False}
    source = tmp_path / "rows"
    df.write.parquet(str(source))
    stream = spark.readStream.schema(df.schema).parquet(str(source))
    folder = str(tmp_path / "messages")
    run_to_end(publish_stream(stream, str(tmp_path / "ckpt"), folder=folder))
    published = sorted((json.loads(r["value"]) for r in spark.read.text(folder).collect()),
                       key=lambda m: m["transaction_id"])
    assert published == sorted(values, key=lambda m: m["transaction_id"])


def test_export_is_judged_from_csv_to_csv(spark, tmp_path):
    # Made-up till lines for the test: prices just outside the limits, one too large for the column, a repeated id.
    lines = [(1, "3.40"), (2, "-0.004"), (3, "100.004"), (4, "99999999999.00"), (1, "3.40"), (5, "100.00")]
    export = tmp_path / "export.csv"
    export.write_text("|".join(SALE_COLUMNS) + "\n" + "".join(
        f"{i}|2024-3-1|7:05:00|2|7|lantern wharf|10|{price}|coffee|espresso|small\n" for i, price in lines))
    accepted, rejected = str(tmp_path / "accepted"), str(tmp_path / "rejected")
    counts = history.cleanse_sales_export(spark, str(export), accepted, rejected)
    assert counts == {"input": 6, "accepted": 2, "rejected": 4}
    ids = sorted(r.transaction_id for r in spark.read.option("header", "true").csv(accepted).collect())
    reasons = sorted((r.transaction_id, r.reason) for r in spark.read.option("header", "true").csv(rejected).collect())
    assert ids == ["1", "5"]
    assert reasons == [("1", "duplicate_transaction_id"), ("2", "negative_unit_price"), ("3", "unrealistic_price"),
                       ("4", "unrealistic_price")]


def test_reports_of_one_shop_are_its_rows_of_the_whole(spark, small_dir):
    whole = reports.daily_store_revenue(spark, small_dir)
    shop = whole.orderBy("store_location").first().store_location
    one = reports.daily_store_revenue(spark, small_dir, shop)
    assert sorted(map(str, one.collect())) == sorted(map(str, whole.where(whole.store_location == shop).collect()))
