"""Weather that was revised after its first fetch, and weather borrowed from nearby where a shop has none."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cafecast.functions.money import MONEY, line_revenue, money_sum
from cafecast.functions.text import location_key
from cafecast.operators.enrich import WEATHER_MEASURES, label_weather
from cafecast.operators.quality import weather_rule_failed

REVISED = ["temperature_mean", "rain_sum", "temp_category", "weather_condition"]
# Differences in these make a revision; the temperature band follows from the temperature.
COMPARED = ["temperature_mean", "rain_sum", "weather_condition"]

EARTH_RADIUS_KM = 6371.0
# Sides of the search cells as shares of the Earth's radius: about 12, 100 and 800 km, then the whole Earth.
CELL_SIDES = [2.0 ** -9, 2.0 ** -6, 2.0 ** -3, 2.0]
LABELLED = [*WEATHER_MEASURES, "weather_condition", "temp_category"]


def weather_revisions(flat: DataFrame) -> DataFrame:
    """Location-days whose newest valid version differs from the first, which is the one in use.

    ``flat`` holds flattened payloads; versions are in order of payload, then position in it.
    """
    version, position = F.struct(*REVISED), F.struct("payload_id", "day_index")
    days = label_weather(flat.where(~weather_rule_failed())).groupBy("store_location", "date").agg(
        F.min_by(version, position).alias("used"), F.max_by(version, position).alias("newest"))
    same = F.lit(True)
    for c in COMPARED:
        same = same & F.col(f"used.{c}").eqNullSafe(F.col(f"newest.{c}"))
    return days.where(~same).select("store_location", "date", *[
        F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in REVISED for side in ("used", "newest")])


def revision_impact(flat: DataFrame, sales: DataFrame) -> DataFrame:
    """Revised location-days with the number and revenue of the sales reported under the older values."""
    sold = sales.groupBy(location_key("store_location").alias("key"), F.col("transaction_date").alias("date")).agg(
        F.count(F.lit(1)).alias("sales"), money_sum(line_revenue()).alias("revenue"))
    revised = weather_revisions(flat)
    return revised.withColumn("key", location_key("store_location")).join(sold, ["key", "date"], "left").select(
        *revised.columns, F.coalesce("sales", F.lit(0)).alias("sales"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"))


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Distance of two points, in degrees, on a sphere of the Earth's radius (haversine formula); null without both."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    turn = F.radians(F.col(lon_b) - F.col(lon_a))
    h = F.sin((b - a) / 2) ** 2 + F.cos(a) * F.cos(b) * F.sin(turn / 2) ** 2
    # Rounding may take h just above 1.
    return F.asin(F.when(h < 1, F.sqrt(h)).when(h < 2, F.lit(1.0))) * (2 * EARTH_RADIUS_KM)


def _cell(side: float, latitude: str, longitude: str, neighbours: bool = False) -> Column:
    """The cube of ``side`` around a point of the unit sphere, or an array of that cube and those that touch it."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    x, y, z = (F.floor(c / side) for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)))
    if not neighbours:
        return F.struct(x.alias("x"), y.alias("y"), z.alias("z"))
    steps = (-1, 0, 1)
    return F.array(*[F.struct((x + i).alias("x"), (y + j).alias("y"), (z + k).alias("z"))
                     for i in steps for j in steps for k in steps])


def weather_gaps(sales: DataFrame, clean_weather: DataFrame, archive: DataFrame) -> DataFrame:
    """Shop-days with sales but no weather of their own: sales, and the shop's position in the archive if known."""
    days = sales.groupBy("store_location", F.col("transaction_date").alias("date")).agg(F.count(F.lit(1)).alias("sales"))
    known = clean_weather.select(location_key("store_location").alias("key"), "date")
    places = archive.groupBy(location_key("store_location").alias("key")).agg(
        F.min_by(F.struct("latitude", "longitude"), "payload_id").alias("place"))
    return (days.withColumn("key", location_key("store_location")).join(known, ["key", "date"], "left_anti")
            .join(places, "key", "left").select("store_location", "date", "sales", "place.*"))


def fill_weather_gaps(gaps: DataFrame, clean_weather: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Give each gap the weather of the nearest location that has some that day; nulls if there is none.

    Gaps look in the small cells around them first.  What lies nearer than a cell's side can't be outside
    them, so such a find is final; the other gaps go on with larger cells, the last of which cover the
    Earth.  So a gap never meets all locations while one is near.  Of equally near locations the first by
    name is taken.  ``store(df, name)`` writes a table and gives it back, once per size of cells.
    """
    weather = label_weather(clean_weather).select(
        "date", F.col("store_location").alias("source_location"), F.col("latitude").alias("source_latitude"),
        F.col("longitude").alias("source_longitude"), *LABELLED)
    distance = great_circle_km("latitude", "longitude", "source_latitude", "source_longitude")
    columns = ["store_location", "date", "sales", "latitude", "longitude"]
    nearest = F.min(F.when(F.col("distance_km").isNotNull(),
                           F.struct("distance_km", "source_location", *LABELLED))).alias("nearest")
    open_gaps, filled = gaps, None
    for side in CELL_SIDES:
        cells = open_gaps.withColumn("cell", F.explode(_cell(side, "latitude", "longitude", neighbours=True)))
        near = weather.withColumn("cell", _cell(side, "source_latitude", "source_longitude"))
        found = cells.join(near, ["date", "cell"], "left").withColumn("distance_km", distance)
        found = store(found.groupBy(*columns).agg(nearest), f"within-{side}")
        # An arc is longer than its chord, and a little less than the side leaves room for rounding.
        final = F.lit(True) if side == CELL_SIDES[-1] else F.coalesce(
            F.col("nearest.distance_km") < 0.999 * side * EARTH_RADIUS_KM, F.lit(False))
        done = found.where(final)
        filled = done if filled is None else filled.unionByName(done)
        open_gaps = found.where(~final).select(*columns)
        if open_gaps.isEmpty():
            break
    return filled.select("store_location", "date", "sales", *[
        F.col(f"nearest.{c}").alias(c) for c in ("source_location", "distance_km", *LABELLED)])
