"""Weather labelling and the joins of sales to weather, coordinates and shops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cafecast.functions.labels import temperature_band, weather_condition
from cafecast.functions.text import location_key
from cafecast.operators.quality import SALE_COLUMNS

WEATHER_MEASURES = ["weather_code", "temperature_mean", "temperature_max", "temperature_min", "rain_sum",
                    "snowfall_sum", "wind_speed_max"]
CLEAN_WEATHER_COLUMNS = ["store_location", "latitude", "longitude", "date", *WEATHER_MEASURES]
FEATURE_COLUMNS = ["store_location", "date", "weather_code", "weather_condition", "temperature_mean",
                   "temp_category", "rain_sum", "snowfall_sum"]


def label_weather(weather: DataFrame, unmapped: str = "unknown") -> DataFrame:
    """Add ``weather_condition`` (from the code) and ``temp_category`` (from the mean temperature)."""
    return weather.withColumns({
        "weather_condition": weather_condition("weather_code", unmapped),
        "temp_category": temperature_band("temperature_mean"),
    })


def weather_features(clean_weather: DataFrame) -> DataFrame:
    """The labelled weather table: one row per location and date with codes, measures and labels."""
    return label_weather(clean_weather).select(*FEATURE_COLUMNS)


def join_sales_weather(sales: DataFrame, clean_weather: DataFrame) -> DataFrame:
    """Each sale with its own shop's weather and labels for that day (left join).

    Sales and weather meet on the location key (text before the first comma,
    trimmed, lower-cased) and the date.  Labels are attached to the weather
    before the join, so a sale without weather keeps null labels.  Spark picks a
    broadcast join when the weather side is small enough and a sort-merge join
    otherwise; no hint is forced.
    """
    weather = label_weather(clean_weather).select(
        location_key("store_location").alias("_location_key"),
        F.col("date").alias("transaction_date"),
        *WEATHER_MEASURES, "weather_condition", "temp_category",
    )
    keyed = sales.withColumn("_location_key", location_key("store_location"))
    joined = keyed.join(weather, ["_location_key", "transaction_date"], "left")
    return joined.select(*SALE_COLUMNS, *WEATHER_MEASURES, "weather_condition", "temp_category")


def join_weather_by_date(sales: DataFrame, clean_weather: DataFrame) -> DataFrame:
    """Each sale paired with every weather location's row for its date (left join on date only).

    Output size is sales times locations per day.  The shared location column
    becomes ``store_location_x`` (sale) and ``store_location_y`` (weather).

    Sales are dealt out by id before the join.  Otherwise Spark may parse and tidy a sale anew for each
    weather row it meets, and small inputs would leave the many output rows to few tasks.
    """
    left = sales.select(*[F.col(c).alias("store_location_x") if c == "store_location" else F.col(c)
                          for c in SALE_COLUMNS])
    right = clean_weather.select(F.col("store_location").alias("store_location_y"),
                                 *[c for c in CLEAN_WEATHER_COLUMNS if c != "store_location"])
    left = left.repartition(int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions")), "transaction_id")
    joined = left.join(right, left["transaction_date"] == right["date"], "left")
    return joined.select(*left.columns, *right.columns)


def gazetteer_by_key(gazetteer: DataFrame) -> DataFrame:
    """One coordinate pair per location key (the alphabetically first place name wins a clash)."""
    return (gazetteer.groupBy(location_key("full_location").alias("_location_key"))
            .agg(F.min_by(F.struct("latitude", "longitude"), "full_location").alias("_coords"))
            .select("_location_key", F.col("_coords.latitude").alias("latitude"),
                    F.col("_coords.longitude").alias("longitude")))


def attach_coordinates(sales: DataFrame, gazetteer: DataFrame, country: str = "United States") -> DataFrame:
    """Add ``full_location`` (location plus country) and the gazetteer coordinates; unknown places get nulls."""
    keyed = sales.withColumn("_location_key", location_key("store_location"))
    joined = keyed.join(gazetteer_by_key(gazetteer), "_location_key", "left")
    return joined.select(*sales.columns,
                         F.concat(F.col("store_location"), F.lit(f", {country}")).alias("full_location"),
                         "latitude", "longitude")


def store_coordinates(sales: DataFrame, gazetteer: DataFrame, country: str = "United States") -> DataFrame:
    """One entry per distinct cleaned shop location, looked up after the distinct."""
    shops = sales.select("store_location").where(F.col("store_location").isNotNull()).distinct()
    return attach_coordinates(shops, gazetteer, country)


def location_spellings(till: DataFrame, archive: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Every spelling of a location per source with its row count and join key."""
    def counted(df: DataFrame, source: str) -> DataFrame:
        return (df.where(F.col("store_location").isNotNull()).groupBy("store_location").count()
                .select(F.lit(source).alias("source"), F.col("store_location").alias("spelling"),
                        F.col("count").alias("row_count")))

    valid = forecasts.where(F.col("is_valid"))
    spellings = counted(till, "till").unionByName(counted(archive, "archive")).unionByName(
        counted(valid, "forecast"))
    return spellings.select("source", "spelling", location_key("spelling").alias("location_key"), "row_count")
