"""Column builders shared by batch and streaming operators."""

from cafecast.functions.calendar import day_of_week, month_name, month_number, weekday_name
from cafecast.functions.labels import (
    TEMPERATURE_BANDS,
    WEATHER_CODE_LABELS,
    temperature_band,
    weather_condition,
)
from cafecast.functions.money import MONEY, line_revenue, mean_money, money_sum, round_half_even
from cafecast.functions.parsing import (
    parse_date,
    parse_iso_date,
    parse_long,
    parse_price,
    parse_quantity,
    parse_time,
)
from cafecast.functions.text import location_key, strip_unicode, tidy_text, title_case

__all__ = [
    "MONEY",
    "TEMPERATURE_BANDS",
    "WEATHER_CODE_LABELS",
    "day_of_week",
    "line_revenue",
    "location_key",
    "mean_money",
    "money_sum",
    "month_name",
    "month_number",
    "parse_date",
    "parse_iso_date",
    "parse_long",
    "parse_price",
    "parse_quantity",
    "parse_time",
    "round_half_even",
    "strip_unicode",
    "temperature_band",
    "tidy_text",
    "title_case",
    "weather_condition",
    "weekday_name",
]
