"""Weather labels: WMO weather codes to condition names, mean temperature to bands."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from cafecast.functions.text import _col

# WMO weather interpretation codes and the condition label each one gets.
WEATHER_CODE_LABELS: dict[int, str] = {
    0: "clear", 1: "clear",
    2: "cloudy", 3: "cloudy",
    45: "foggy", 48: "foggy",
    51: "drizzle", 53: "drizzle", 55: "drizzle",
    56: "freezing_drizzle", 57: "freezing_drizzle",
    61: "rain", 63: "rain", 65: "rain",
    66: "freezing_rain", 67: "freezing_rain",
    71: "snow", 73: "snow", 75: "snow",
    77: "heavy_snow",
    80: "rain_showers", 81: "rain_showers", 82: "rain_showers",
    85: "snow_showers", 86: "snow_showers",
    95: "thunderstorm", 96: "thunderstorm", 99: "thunderstorm",
}

# Temperature bands by mean temperature in degrees Celsius: below 0 freezing,
# below 9 cold, below 17 mild, anything else (a missing value included) warm.
TEMPERATURE_BANDS: list[tuple[float, str]] = [(0.0, "freezing"), (9.0, "cold"), (17.0, "mild")]
WARM = "warm"


def weather_condition(code: Column | str, default: str = "unknown",
                      labels: dict[int, str] | None = None) -> Column:
    """Condition label of a weather code; unmapped or null codes get ``default``."""
    mapping = labels or WEATHER_CODE_LABELS
    lookup = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    return F.coalesce(F.try_element_at(lookup, _col(code)), F.lit(default))


def temperature_band(temp: Column | str, bands: list[tuple[float, str]] | None = None) -> Column:
    """Temperature band of a mean temperature; a null temperature is ``warm``."""
    t = _col(temp)
    expr = None
    for bound, name in bands or TEMPERATURE_BANDS:
        expr = F.when(t < bound, name) if expr is None else expr.when(t < bound, name)
    return expr.otherwise(WARM)
