"""Historical weather payloads: parallel daily lists to one row per location and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cafecast.functions.parsing import parse_iso_date
from cafecast.sources.messages import FORECAST_FIELDS

# Daily lists of an archive payload and the column name each one gets.
DAILY_MEASURES = [
    ("weather_code", "weather_code"),
    ("temperature_2m_mean", "temperature_mean"),
    ("temperature_2m_max", "temperature_max"),
    ("temperature_2m_min", "temperature_min"),
    ("rain_sum", "rain_sum"),
    ("snowfall_sum", "snowfall_sum"),
    ("wind_speed_10m_max", "wind_speed_max"),
]

# Measures that forecast messages name otherwise than the archive.
_FEED_NAMES = {"wind_speed_max": "wind_speed_10m_max"}

FLAT_COLUMNS = ["payload_id", "day_index", "store_location", "latitude", "longitude", "date",
                *[name for _, name in DAILY_MEASURES]]


def flatten_weather_archive(archive: DataFrame) -> DataFrame:
    """One row per payload and position of its ``daily.time`` list.

    Element ``i`` of every other list belongs to ``time[i]``; a list shorter than
    ``time`` gives null for the missing positions.  Nothing is checked, dropped
    or deduplicated, so the row count is the total length of all time lists.
    The explode runs inside each payload row, so it needs no shuffle.
    """
    exploded = archive.select(
        "payload_id", "store_location", "latitude", "longitude", "daily",
        F.posexplode("daily.time").alias("day_index", "day_text"),
    )
    return exploded.select(
        "payload_id",
        F.col("day_index").cast("int").alias("day_index"),
        "store_location", "latitude", "longitude",
        parse_iso_date("day_text").alias("date"),
        *[F.try_element_at(F.col(f"daily.{src}"), F.col("day_index") + 1).alias(dst)
          for src, dst in DAILY_MEASURES],
    )


def forecast_messages(responses: DataFrame) -> DataFrame:
    """Forecast responses of parallel daily lists as one JSON message per location and listed day.

    The payload has the fields of the forecast feed.  A missing element and a number that isn't finite are
    null, and the date stays the text it was.  ``message_id`` orders messages by response, then by position
    in it.  Works on a stream too.
    """
    days = responses.select("payload_id", "store_location", "latitude", "longitude", "daily",
                            F.posexplode("daily.time").alias("day_index", "date"))
    fields = {"store_location": F.col("store_location"), "latitude": _finite("latitude"),
              "longitude": _finite("longitude"), "date": F.col("date"),
              "fetched_at": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                          "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")}
    for source, name in DAILY_MEASURES:
        value = F.try_element_at(F.col(f"daily.{source}"), F.col("day_index") + 1)
        fields[_FEED_NAMES.get(name, name)] = value if name == "weather_code" else _finite(value)
    number = F.col("payload_id").cast("decimal(28,0)") * F.lit(10 ** 10).cast("decimal(11,0)") + F.col("day_index")
    return days.select(
        number.cast("decimal(38,0)").alias("message_id"), F.current_timestamp().alias("published_at"),
        F.to_json(F.struct(*[fields[f].alias(f) for f in FORECAST_FIELDS]), {"ignoreNullFields": "false"}).alias("payload"))


def _finite(value: Column | str) -> Column:
    c = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(c) < float("inf"), c)
