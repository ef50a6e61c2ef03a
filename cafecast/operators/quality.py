"""Typing, tidying and validation of sales and weather rows.

Validation never drops a row: each operator returns every input row with a
status, so accepted plus rejected always equals the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cafecast.functions.money import line_revenue, money_sum
from cafecast.functions.parsing import parse_date, parse_long, parse_price, parse_quantity, parse_time
from cafecast.functions.text import tidy_text

SALE_COLUMNS = ["transaction_id", "transaction_date", "transaction_time", "transaction_qty", "store_id",
                "store_location", "product_id", "unit_price", "product_category", "product_type",
                "product_detail"]

TEXT_COLUMNS = ["store_location", "product_category", "product_type", "product_detail"]

# Null-key rows are spread over this many join partitions so that they never
# pile up in one task.
_NULL_SPREAD = 4096


def clean_sales(raw: DataFrame, keep: list[str | Column] | None = None) -> DataFrame:
    """Parse and tidy raw sale text into typed columns; no row is dropped or judged.

    ``keep`` names columns passed through unchanged (``line_no``, ``message_id``, ...).
    """
    return raw.select(
        *(keep or []),
        parse_long("transaction_id").alias("transaction_id"),
        parse_date("transaction_date").alias("transaction_date"),
        parse_time("transaction_time").alias("transaction_time"),
        parse_quantity("transaction_qty").alias("transaction_qty"),
        parse_long("store_id").alias("store_id"),
        tidy_text("store_location").alias("store_location"),
        parse_long("product_id").alias("product_id"),
        parse_price("unit_price").alias("unit_price"),
        *[tidy_text(c).alias(c) for c in TEXT_COLUMNS[1:]],
    )


def judge_sales(raw: DataFrame, keep: list[str], order_col: str = "line_no") -> DataFrame:
    """Clean and validate raw sale text; prices are judged as written, before they are rounded to cents."""
    price = parse_price("unit_price", 38, 18)
    # The rules only ask on which side of their limits a price lies, so a small number stands for it.
    side = F.when(price < 0, -1).when(price > 100, 101).when(price.isNotNull(), 0).alias("_written_price")
    return validate_sales(clean_sales(raw, keep=[*keep, side]), order_col)


def retidy_sales(clean: DataFrame) -> DataFrame:
    """Apply the text tidying again to already clean rows (an identity on clean data)."""
    return clean.withColumns({c: tidy_text(c) for c in TEXT_COLUMNS})


def flag_repeats(df: DataFrame, keys: list[str], order: list[str], flag: str = "is_repeat") -> DataFrame:
    """Mark every row whose key already appeared on a row that is earlier by ``order``.

    The first row of each key and every row with a null key are not repeats.
    Instead of a window over each key (a hot key would land in one task), the
    earliest position per key is found with a partially aggregated group-by and
    joined back; adaptive execution splits a skewed key across tasks, and rows
    with a null key are salted over many partitions.
    """
    # A single ordering column is compared as itself so the aggregate stays a hash
    # aggregate; several columns are compared as a struct.
    position = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    firsts = (df.where(has_key).groupBy(*keys).agg(F.min(position).alias("_first"))
              .withColumn("_salt", F.lit(-1)))
    salted = df.withColumn(
        "_salt", F.when(has_key, F.lit(-1)).otherwise(F.pmod(F.xxhash64(*order), F.lit(_NULL_SPREAD)))
    )
    joined = salted.join(firsts, [*keys, "_salt"], "left")
    return joined.withColumn(flag, F.coalesce(position > F.col("_first"), F.lit(False))).drop("_first", "_salt")


def sale_rules(repeat_flag: str = "is_repeat", price: str = "unit_price") -> list[tuple[str, Column]]:
    """The eleven sale rules in reporting order, as (name, fails-when) pairs."""
    c = F.col
    return [
        ("missing_transaction_id", c("transaction_id").isNull()),
        ("missing_transaction_date", c("transaction_date").isNull()),
        ("missing_transaction_time", c("transaction_time").isNull()),
        ("missing_store_id", c("store_id").isNull()),
        ("missing_store_location", c("store_location").isNull() | (c("store_location") == "")),
        ("missing_unit_price", c(price).isNull()),
        ("negative_unit_price", c(price) < 0),
        ("missing_qty", c("transaction_qty").isNull()),
        ("non_positive_qty", c("transaction_qty") <= 0),
        ("unrealistic_price", c(price) > 100),
        ("duplicate_transaction_id", c(repeat_flag)),
    ]


def validate_sales(clean: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Add ``status`` (accepted / rejected) and ``reason``, every failed rule joined by ``', '``.

    A repeated id is judged on all earlier rows, valid or not, ordered by ``order_col``.
    """
    flagged = flag_repeats(clean, ["transaction_id"], [order_col], "_repeat")
    rules = sale_rules("_repeat", "_written_price" if "_written_price" in clean.columns else "unit_price")
    reason = F.concat_ws(", ", *[F.when(fails, F.lit(name)) for name, fails in rules])
    return (
        flagged.withColumn("reason", F.when(reason != "", reason))
        .withColumn("status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))
        .drop("_repeat", "_written_price")
    )


def reused_ids(validated: DataFrame, order_col: str) -> DataFrame:
    """Per shop and day, what became of rows rejected for nothing but a repeated transaction id.

    Such a row is a copy if an earlier row, accepted or not, equals it in every sale column, nulls
    included; else it is a lost sale: another sale under an id already used.  Equal rows are therefore one
    group, of which only the earliest can be a lost sale, and a group needs no look at any other.
    """
    repeated = F.when(F.col("reason") == "duplicate_transaction_id", F.col(order_col))
    groups = validated.groupBy(*SALE_COLUMNS).agg(
        F.count(repeated).alias("repeated"), F.min(repeated).alias("first_repeated"), F.min(order_col).alias("first"))
    lost = F.col("first_repeated") == F.col("first")
    revenue = F.when(lost, line_revenue()).otherwise(F.lit(0).cast("decimal(12,2)"))
    return groups.where("repeated > 0").groupBy("store_id", "transaction_date").agg(
        F.count_if(lost).alias("lost_sales"), (F.sum("repeated") - F.count_if(lost)).alias("copies"),
        money_sum(revenue).alias("lost_revenue"))


def status_summary(validated: DataFrame, value_name: str, input_name: str = "input") -> DataFrame:
    """Rows (metric, count): input, accepted and rejected totals, and one row per full reason.

    Rows are counted once, per outcome; every total is a sum of those few counts.
    """
    outcomes = validated.groupBy("status", "reason").agg(F.count(F.lit(1)).alias("n"))
    reason = F.when(F.col("status") == "rejected", F.concat(F.lit("reason:"), F.coalesce("reason", F.lit(""))))
    metrics = outcomes.select(F.explode(F.array(F.lit(input_name), "status", reason)).alias("metric"), "n")
    totals = validated.sparkSession.createDataFrame([(m, 0) for m in (input_name, "accepted", "rejected")],
                                                    "metric string, n bigint")
    return (metrics.where(F.col("metric").isNotNull()).unionByName(totals)
            .groupBy("metric").agg(F.sum("n").alias(value_name)))


def null_row_rate(clean: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Lines, lines with a null in any sale column, and their percentage (2 places, halves up; null without lines)."""
    any_null = F.lit(False)
    for c in columns or SALE_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    counts = clean.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(any_null).alias("rows_with_null"))
    pct = F.round(F.try_divide(F.col("rows_with_null").cast("decimal(38,0)") * 100,
                               F.col("total_rows").cast("decimal(38,0)")), 2)
    return counts.select("total_rows", "rows_with_null", pct.cast("double").alias("null_row_pct"))


# Weather rules: a row is rejected when any holds.  A comparison with a missing
# max or min passes, so only the listed nulls reject.
def weather_rule_failed() -> Column:
    c = F.col
    missing = (c("date").isNull() | c("temperature_mean").isNull() | c("rain_sum").isNull()
               | c("snowfall_sum").isNull())
    out_of_range = [c("rain_sum") < 0, c("snowfall_sum") < 0, c("temperature_max") < c("temperature_min"),
                    c("temperature_max") > 60, c("temperature_min") < -70]
    failed = missing
    for cond in out_of_range:
        failed = failed | F.coalesce(cond, F.lit(False))
    return failed


def judge_weather(flat: DataFrame) -> DataFrame:
    """Flattened weather rows with ``failed`` (a rule) and ``is_repeat`` (a later copy of a kept day).

    Rules come first: only rows passing every rule compete for their
    (store_location, date), and the smallest (payload_id, day_index) wins.  A
    failing row gets a null competition key, so it is never a repeat and the
    whole judgement is one pass.
    """
    judged = flat.withColumns({
        "failed": weather_rule_failed(),
    }).withColumn("_key_location", F.when(~F.col("failed"), F.col("store_location")))
    ranked = flag_repeats(judged, ["_key_location", "date"], ["payload_id", "day_index"])
    return ranked.drop("_key_location")
