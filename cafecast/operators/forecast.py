"""Current forecast per location and day, folded from decoded forecast messages.

Arrival order is ``message_id`` order.  The last arriving message sets the code,
the six measures and ``fetched_at`` (nulls included, even when its
``fetched_at`` is older), while latitude and longitude keep the values of the
first arriving message.  ``max_by``/``min_by`` make the fold an ordinary
aggregation, so batch runs and streaming state give the same table however the
messages are split into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cafecast.functions.text import location_key
from cafecast.operators.enrich import label_weather
from cafecast.sources.messages import FORECAST_MEASURES

LATEST_FIELDS = ["weather_code", *FORECAST_MEASURES, "fetched_at"]
FORECAST_TABLE_COLUMNS = ["store_location", "latitude", "longitude", "date", *LATEST_FIELDS]
KEYS = ["store_location", "date"]


def usable_forecasts(decoded: DataFrame) -> DataFrame:
    """Decoded messages that can update the table: valid, with a location and a date."""
    return decoded.where(F.col("is_valid") & F.col("store_location").isNotNull() & F.col("date").isNotNull())


def fold_aggregates() -> list:
    return [
        F.max_by(F.struct(*LATEST_FIELDS), "message_id").alias("_latest"),
        F.min_by(F.struct("latitude", "longitude"), "message_id").alias("_first"),
        F.max("message_id").alias("last_message_id"),
        F.min("message_id").alias("first_message_id"),
    ]


def expand_fold(folded: DataFrame, keep_ids: bool = False) -> DataFrame:
    ids = ["first_message_id", "last_message_id"] if keep_ids else []
    return folded.select(
        "store_location", F.col("_first.latitude").alias("latitude"), F.col("_first.longitude").alias("longitude"),
        "date", *[F.col(f"_latest.{c}").alias(c) for c in LATEST_FIELDS], *ids)


def current_forecasts(decoded: DataFrame) -> DataFrame:
    """One row per (store_location, date): the forecast table after every message is applied."""
    return expand_fold(usable_forecasts(decoded).groupBy(*KEYS).agg(*fold_aggregates()))


def forecast_revisions(decoded: DataFrame) -> DataFrame:
    """Number the revisions of each (store_location, date) by ``fetched_at`` and compare each with the one before.

    Messages that agree in location, date and ``fetched_at`` are one revision, of which the first to arrive
    counts.  A change is null where either value is, and for the first revision.
    """
    measures = ["weather_code", *FORECAST_MEASURES]
    keys = [*KEYS, "fetched_at"]
    revisions = (usable_forecasts(decoded).where(F.col("fetched_at").isNotNull()).groupBy(*keys)
                 .agg(F.min_by(F.struct(*measures), "message_id").alias("now")))
    by_time = Window.partitionBy(*KEYS).orderBy("fetched_at")
    numbered = revisions.select(*keys, "now", F.row_number().over(by_time).alias("revision_no"),
                                F.lag("now").over(by_time).alias("before"))
    changes = [c for m in FORECAST_MEASURES
               for c in (F.col(f"now.{m}"), (F.col(f"now.{m}") - F.col(f"before.{m}")).alias(f"{m}_change"))]
    return numbered.select(*KEYS, "revision_no", "fetched_at", "now.weather_code",
                           F.col("before.weather_code").alias("previous_weather_code"), *changes)


def accuracy_by_lead(revisions: DataFrame, clean_weather: DataFrame) -> DataFrame:
    """Compare every forecast revision with the weather observed later, by days from its fetch to its date.

    Forecasts without observed weather are left out.  A forecast whose value is missing is left out of the
    mean of that value only.
    """
    forecast = label_weather(revisions).select(
        location_key("store_location").alias("_key"), "date", "temperature_mean", "rain_sum", "weather_condition",
        "temp_category", F.date_diff("date", F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400)
                                                                   .cast("int"))).alias("lead_days"))
    observed = label_weather(clean_weather).select(
        location_key("store_location").alias("_key"), "date", *[
            F.col(c).alias(f"seen_{c}") for c in ("temperature_mean", "rain_sum", "weather_condition", "temp_category")])
    warmer = F.col("temperature_mean") - F.col("seen_temperature_mean")

    def hit_rate(label: str) -> Column:
        return F.avg((F.col(label) == F.col(f"seen_{label}")).cast("double"))

    return forecast.join(observed, ["_key", "date"]).groupBy("lead_days").agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg(warmer).alias("temperature_bias"),
        F.avg(F.abs(warmer)).alias("temperature_error"),
        F.avg(F.abs(F.col("rain_sum") - F.col("seen_rain_sum"))).alias("rain_error"),
        hit_rate("temp_category").alias("band_hit_rate"), hit_rate("weather_condition").alias("condition_hit_rate"))
