"""Decoding of landed JSON messages (forecasts and live sales).

Payloads are parsed with ``from_json`` against an all-text schema, so a
cut-short, empty or non-object payload gives null instead of raising.  Values are then typed with the same parsers as the till
export.  Numbers of live sales are turned into strings before parsing, because
Spark re-renders parsed numbers (``4.80`` would come back as ``4.8``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cafecast.functions.parsing import parse_iso_date, parse_long

FORECAST_FIELDS = ["store_location", "latitude", "longitude", "date", "weather_code",
                   "temperature_mean", "temperature_max", "temperature_min", "rain_sum",
                   "snowfall_sum", "wind_speed_10m_max", "fetched_at"]
FORECAST_MEASURES = ["temperature_mean", "temperature_max", "temperature_min", "rain_sum",
                     "snowfall_sum", "wind_speed_10m_max"]

SALE_FIELDS = ["transaction_id", "transaction_date", "transaction_time", "transaction_qty", "store_id",
               "store_location", "product_id", "unit_price", "product_category", "product_type",
               "product_detail"]

# A JSON number token, including the non-standard NaN and Infinity, up to the end of its value.
_NUMBER = (r'(?:-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|NaN|-?Infinity)'
           r'(?=\s*(?:[,}\]"]|\z))')
# Whatever stands before the next number: whole strings, and characters that start no number.
_BEFORE_NUMBER = rf'(?:[^"0-9NI-]++|"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+"|(?!{_NUMBER})[^"])*+'
# Text in braces without control characters that JSON can't hold, though the parser may pass over them.
_BRACED = r"^\s*\{[^\x01\x02]*\}\s*\z"


def parse_objects(feed: DataFrame, fields: list[str], text: Column | None = None) -> DataFrame:
    """``message_id`` and ``obj``: the payload's top-level fields as text, null when it is not one complete JSON object.

    The parser stops at the end of a value, so the payload is parsed as the first of two elements of a
    list.  The second holds the payload's hash, which only arrives if the payload was a single value.
    ``text`` is the JSON text to parse, if it is a rewritten form of the payload.  Exploding a list of one
    parses each payload once, however often its fields are used or filtered on.
    """
    payload = F.col("payload")
    text = payload if text is None else text
    end = F.xxhash64(payload).cast("string")
    schema = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in [*fields, "_end"]]))
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":"'), end, F.lit('"}]')), schema,
                         {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"})

    def whole(values: Column) -> Column:
        complete = payload.rlike(_BRACED) & (F.size(values) == 2) & (F.get(values, F.lit(1))["_end"] == end)
        return F.when(complete, F.get(values, F.lit(0)))

    return feed.select("message_id", F.explode(F.transform(F.array(parsed), whole)).alias("obj"))


def quote_numbers(payload: Column) -> Column:
    """The payload with every number outside strings written as a string, which keeps its literal (``4.80``)."""
    return F.regexp_replace(payload, rf"\G({_BEFORE_NUMBER})({_NUMBER})", '$1"$2"')


def _double(c: Column) -> Column:
    d = c.try_cast("double")
    return F.when(~F.isnan(d), d)


def decode_forecasts(feed: DataFrame) -> DataFrame:
    """One typed row per forecast message, with ``is_valid`` false for undecodable payloads."""
    obj = F.col("obj")
    code = obj["weather_code"].try_cast("decimal(38,18)")
    fetched = F.concat(obj["fetched_at"], F.lit("Z")).try_cast("timestamp")
    return parse_objects(feed, FORECAST_FIELDS).select(
        "message_id",
        obj.isNotNull().alias("is_valid"),
        obj["store_location"].alias("store_location"),
        _double(obj["latitude"]).alias("latitude"),
        _double(obj["longitude"]).alias("longitude"),
        parse_iso_date(obj["date"]).alias("date"),
        F.when(code == F.floor(code), code.try_cast("int")).alias("weather_code"),
        *[_double(obj[m]).alias(m) for m in FORECAST_MEASURES],
        fetched.alias("fetched_at"),
    )


def decode_sales(feed: DataFrame) -> DataFrame:
    """Landed sales rows: every field as text, a safe 64-bit id and the synthetic flag.

    Messages that are not one complete JSON object are dropped.
    """
    obj = F.col("obj")
    synthetic = obj["is_synthetic"]
    messages = parse_objects(feed, [*SALE_FIELDS, "is_synthetic"], quote_numbers(F.col("payload")))
    return messages.where(obj.isNotNull()).select(
        "message_id",
        parse_long(obj["transaction_id"]).alias("transaction_id"),
        *[obj[f].alias(f) for f in SALE_FIELDS if f != "transaction_id"],
        F.when(synthetic.isin("true", "false"), synthetic == "true").alias("is_synthetic"),
    )
