"""DuckDB statements of what the report jobs return, used by the tests as an independent check.

Ratios of money are rounded in integer cents, so exact halves round the same
way in every engine.
"""

from cafecast.plans.history_sql import JOINED_CTE, VALIDATED_TILL_CTE, WEATHER_FLAT_CTE

_MONTH_ORDER = ("CASE month WHEN 'January' THEN 1 WHEN 'February' THEN 2 WHEN 'March' THEN 3 WHEN 'April' THEN 4 "
                "WHEN 'May' THEN 5 WHEN 'June' THEN 6 WHEN 'July' THEN 7 WHEN 'August' THEN 8 "
                "WHEN 'September' THEN 9 WHEN 'October' THEN 10 WHEN 'November' THEN 11 "
                "WHEN 'December' THEN 12 END")


def _cents_ratio(total: str, count: str) -> str:
    """Money ``total`` divided by a positive ``count``, rounded half away from zero to cents."""
    cents = f"CAST(round({total} * 100) AS HUGEINT)"
    return (f"CAST(CAST(sign({cents}) * ((abs({cents}) * 2 + {count}) // ({count} * 2)) AS DECIMAL(38,0)) "
            f"* 0.01 AS DECIMAL(38,2))")


FACTS_CTE = VALIDATED_TILL_CTE + """,
facts AS (
  SELECT store_id, store_location, transaction_date, product_type, strftime(transaction_date, '%B') AS month,
         unit_price * transaction_qty AS revenue
  FROM accepted)"""

DAILY_STORE_REVENUE_SQL = f"""WITH {FACTS_CTE}
SELECT store_id, store_location, transaction_date, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue_per_day
FROM facts WHERE store_id IS NOT NULL AND store_location IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY 1, 2, 3"""

MONTHLY_CTE = FACTS_CTE + """,
monthly AS (
  SELECT month, store_location, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
  FROM facts WHERE store_location IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2)"""

MONTHLY_STORE_REVENUE_SQL = f"WITH {MONTHLY_CTE} SELECT * FROM monthly"

MONTHLY_STORE_REVENUE_BY_YEAR_SQL = f"""WITH {FACTS_CTE}
SELECT CAST(year(transaction_date) AS INTEGER) AS sales_year, CAST(month(transaction_date) AS INTEGER) AS month_number,
       month, store_location, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM facts WHERE store_location IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2, 3, 4"""

MONTH_STORE_MATRIX_SQL = f"""WITH {MONTHLY_CTE}
SELECT month, store_location, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, {_MONTH_ORDER} AS month_order
FROM monthly GROUP BY 1, 2"""

MONTHLY_REVENUE_SQL = f"""WITH {MONTHLY_CTE}
SELECT month, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, {_MONTH_ORDER} AS month_order
FROM monthly GROUP BY 1"""

TOTAL_REVENUE_SQL = f"WITH {MONTHLY_CTE} SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue FROM monthly"

TOP_PRODUCTS_SQL = f"""WITH {FACTS_CTE},
totals AS (SELECT store_location, product_type, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM facts
           WHERE store_location IS NOT NULL AND product_type IS NOT NULL GROUP BY 1, 2)
SELECT store_location, product_type, revenue FROM totals
QUALIFY row_number() OVER (PARTITION BY store_location ORDER BY revenue DESC, product_type) <= 5"""

BOTTOM_PRODUCTS_SQL = f"""WITH {FACTS_CTE},
totals AS (SELECT store_location, product_type, CAST(sum(revenue) AS DECIMAL(38,2)) AS least_revenue FROM facts
           WHERE store_location IS NOT NULL AND product_type IS NOT NULL GROUP BY 1, 2)
SELECT store_location, product_type, least_revenue FROM totals
QUALIFY row_number() OVER (PARTITION BY store_location ORDER BY least_revenue, product_type) <= 5"""

TOP_BY_MONTH_CTE = FACTS_CTE + """,
totals AS (SELECT store_id, store_location, month, product_type, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue_per_day
           FROM facts WHERE store_id IS NOT NULL AND store_location IS NOT NULL AND month IS NOT NULL
             AND product_type IS NOT NULL GROUP BY 1, 2, 3, 4),
top_by_month AS (
  SELECT * FROM totals
  QUALIFY row_number() OVER (PARTITION BY store_id, store_location, month
                             ORDER BY revenue_per_day DESC, product_type) <= 5)"""

TOP_PRODUCTS_BY_MONTH_SQL = f"WITH {TOP_BY_MONTH_CTE} SELECT * FROM top_by_month"

DISTINCT_MONTHS_SQL = f"WITH {TOP_BY_MONTH_CTE} SELECT DISTINCT month FROM top_by_month ORDER BY month"

STORE_MONTH_TOP_PRODUCTS_SQL = f"WITH {TOP_BY_MONTH_CTE} SELECT * FROM top_by_month WHERE store_id = 7 AND month = 'March'"

BEST_DAY_BY_MONTH_SQL = f"""WITH {FACTS_CTE},
daily AS (SELECT store_location, transaction_date, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM facts
          WHERE store_location IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2)
SELECT store_location, strftime(transaction_date, '%B') AS month, transaction_date, revenue FROM daily
QUALIFY row_number() OVER (PARTITION BY strftime(transaction_date, '%B'), store_location
                           ORDER BY revenue DESC, transaction_date) = 1"""

TRANSACTIONS_IN_ORDER_SQL = f"""WITH {VALIDATED_TILL_CTE}
SELECT row_number() OVER (ORDER BY transaction_date NULLS LAST, store_location NULLS LAST,
                          transaction_time NULLS LAST, transaction_id NULLS LAST) AS list_position, *
FROM accepted"""

REVENUE_BY_WEATHER_SQL = f"""WITH {JOINED_CTE}
SELECT weather_condition, temp_category, count(*) AS transactions,
       CAST(sum(unit_price * transaction_qty) AS DECIMAL(38,2)) AS revenue,
       {_cents_ratio('sum(unit_price * transaction_qty)', 'count(*)')} AS avg_order_value
FROM joined GROUP BY 1, 2"""

CATEGORY_BY_WEATHER_SQL = f"""WITH {JOINED_CTE}
SELECT weather_condition, product_category, CAST(sum(unit_price * transaction_qty) AS DECIMAL(38,2)) AS revenue
FROM joined GROUP BY 1, 2"""


def _per_day(label: str, where: str = "") -> str:
    return f"""WITH {JOINED_CTE}
SELECT {label}, count(DISTINCT transaction_date) AS days,
       CAST(sum(unit_price * transaction_qty) AS DECIMAL(38,2)) AS revenue,
       {_cents_ratio('sum(unit_price * transaction_qty)', 'count(DISTINCT transaction_date)')} AS revenue_per_day
FROM joined {where} GROUP BY 1"""


REVENUE_PER_DAY_BY_TEMP_SQL = _per_day("temp_category")
REVENUE_PER_DAY_BY_WEATHER_SQL = _per_day("weather_condition")
STORE_FILTERED_WEATHER_DAYS_SQL = _per_day(
    "weather_condition", "WHERE store_location IS NOT NULL AND store_location NOT IN ('Lantern Wharf')")

WEATHER_COVERAGE_GAPS_SQL = f"""WITH {JOINED_CTE},
days AS (SELECT store_location, transaction_date, sum(unit_price * transaction_qty) AS revenue FROM joined
         WHERE weather_condition IS NULL AND store_location IS NOT NULL AND transaction_date IS NOT NULL
         GROUP BY 1, 2)
SELECT store_location, CAST(year(transaction_date) AS INTEGER) AS sales_year,
       CAST(month(transaction_date) AS INTEGER) AS month_number, count(*) AS days_without_weather,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue_without_weather
FROM days GROUP BY 1, 2, 3"""

SUMMARY_CTE = JOINED_CTE + """,
summary AS (
  SELECT transaction_date, store_location, temperature_mean, rain_sum, temp_category, weather_condition,
         CAST(sum(unit_price) AS DECIMAL(38,2)) AS total_revenue, CAST(sum(transaction_qty) AS BIGINT) AS total_qty,
         CASE WHEN sum(transaction_qty) <> 0 THEN CAST(sum(unit_price) AS DOUBLE) / sum(transaction_qty) END
           AS avg_revenue,
         CAST(sum(unit_price * transaction_qty) AS DECIMAL(38,2)) AS line_total
  FROM joined
  WHERE transaction_date IS NOT NULL AND store_location IS NOT NULL AND temperature_mean IS NOT NULL
    AND rain_sum IS NOT NULL AND temp_category IS NOT NULL AND weather_condition IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5, 6)"""

DAILY_WEATHER_SUMMARY_SQL = f"""WITH {SUMMARY_CTE}
SELECT transaction_date, store_location, temperature_mean, rain_sum, temp_category, weather_condition,
       total_revenue, total_qty, avg_revenue FROM summary"""

SUMMARY_BY_TEMPERATURE_SQL = f"""WITH {SUMMARY_CTE}
SELECT temperature_mean, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue FROM summary GROUP BY 1"""

PEAK_TEMPERATURE_SQL = f"""WITH {SUMMARY_CTE},
by_temperature AS (SELECT temperature_mean, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue
                   FROM summary GROUP BY 1)
SELECT * FROM by_temperature ORDER BY total_revenue DESC, temperature_mean LIMIT 1"""


def _correlations(revenue: str) -> str:
    def corr(x: str) -> str:
        c = f"corr(CAST({revenue} AS DOUBLE), {x})"
        return f"round_even(CASE WHEN isnan({c}) THEN NULL ELSE {c} END * 10000, 0) / 10000"

    return f"""WITH {SUMMARY_CTE}
SELECT 'temperature_vs_revenue' AS metric, {corr('temperature_mean')} AS correlation_value FROM summary
UNION ALL SELECT 'rain_vs_revenue', {corr('rain_sum')} FROM summary"""


WEATHER_CORRELATIONS_SQL = _correlations("total_revenue")
WEATHER_CORRELATIONS_LINE_TOTAL_SQL = _correlations("line_total")

MEAN_REVENUE_BY_LABEL_SQL = f"""WITH {SUMMARY_CTE}
SELECT 'weather_condition' AS label_kind, weather_condition AS label,
       round_even(avg(total_revenue) * 100, 0) / 100 AS avg_revenue FROM summary GROUP BY 2
UNION ALL
SELECT 'temp_category', temp_category, round_even(avg(total_revenue) * 100, 0) / 100 FROM summary GROUP BY 2"""

TRAINING_SET_SQL = f"""WITH {SUMMARY_CTE}
SELECT transaction_date, store_location, temperature_mean, rain_sum, temp_category, weather_condition,
       CAST(line_total AS DOUBLE) AS total_revenue, CAST(isodow(transaction_date) - 1 AS INTEGER) AS day_of_week,
       CAST(month(transaction_date) AS INTEGER) AS month
FROM summary"""

SALES_WEATHER_SERVING_SQL = f"""WITH {JOINED_CTE}
SELECT transaction_id, transaction_date, transaction_time, transaction_qty, store_id, store_location, product_id,
       unit_price, product_category, product_type, product_detail, weather_code,
       CAST(round(temperature_mean, 2) AS DECIMAL(8,2)) AS temperature_mean,
       CAST(round(temperature_max, 2) AS DECIMAL(8,2)) AS temperature_max,
       CAST(round(temperature_min, 2) AS DECIMAL(8,2)) AS temperature_min,
       CAST(round(rain_sum, 2) AS DECIMAL(8,2)) AS rain_sum,
       CAST(round(snowfall_sum, 2) AS DECIMAL(8,2)) AS snowfall_sum,
       CAST(round(wind_speed_max, 2) AS DECIMAL(8,2)) AS wind_speed_max,
       weather_condition, temp_category
FROM joined"""

BY_DATE_CTE = VALIDATED_TILL_CTE + ", " + WEATHER_FLAT_CTE + """,
by_date AS (
  SELECT s.transaction_id, s.transaction_date, s.transaction_time, s.transaction_qty, s.store_id,
         s.store_location AS store_location_x, s.product_id, s.unit_price, s.product_category, s.product_type,
         s.product_detail, w.store_location AS store_location_y, w.latitude, w.longitude, w.date, w.weather_code,
         w.temperature_mean, w.temperature_max, w.temperature_min, w.rain_sum, w.snowfall_sum, w.wind_speed_max
  FROM accepted s LEFT JOIN clean_weather w ON s.transaction_date = w.date)"""

SALES_WEATHER_BY_DATE_ONLY_SQL = f"WITH {BY_DATE_CTE} SELECT * FROM by_date"

REVENUE_BY_TEMPERATURE_SQL = f"""WITH {BY_DATE_CTE}
SELECT temperature_mean, CAST(sum(unit_price * transaction_qty) AS DECIMAL(38,2)) AS revenue
FROM by_date WHERE temperature_mean IS NOT NULL GROUP BY 1"""

UNITS_BY_PRODUCT_TYPE_SQL = f"""WITH {BY_DATE_CTE}
SELECT product_type, CAST(sum(transaction_qty) AS BIGINT) AS transaction_qty
FROM by_date WHERE product_type IS NOT NULL GROUP BY 1"""

UNITS_BY_RAIN_SQL = f"""WITH {BY_DATE_CTE}
SELECT rain_sum, CAST(sum(transaction_qty) AS BIGINT) AS transaction_qty
FROM by_date WHERE rain_sum IS NOT NULL GROUP BY 1"""

_GAZETTEER_KEYED = """
gazetteer_keyed AS (
  SELECT lower(regexp_replace(split_part(full_location, ',', 1), '^[\\s\\x{0B}\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\x{0B}\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g')) AS location_key,
         arg_min(latitude, full_location) AS latitude, arg_min(longitude, full_location) AS longitude
  FROM gazetteer GROUP BY 1)"""

_SALE_KEY = ("lower(regexp_replace(split_part(s.store_location, ',', 1), '^[\\s\\x{0B}\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|"
             "[\\s\\x{0B}\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'))")

SALES_WITH_COORDINATES_SQL = f"""WITH {VALIDATED_TILL_CTE}, {_GAZETTEER_KEYED}
SELECT s.*, s.store_location || ', United States' AS full_location, g.latitude, g.longitude
FROM accepted s LEFT JOIN gazetteer_keyed g ON {_SALE_KEY} = g.location_key"""

STORE_COORDINATES_SQL = f"""WITH {VALIDATED_TILL_CTE}, {_GAZETTEER_KEYED},
shops_seen AS (SELECT DISTINCT store_location FROM accepted WHERE store_location IS NOT NULL)
SELECT s.store_location, s.store_location || ', United States' AS full_location, g.latitude, g.longitude
FROM shops_seen s LEFT JOIN gazetteer_keyed g ON {_SALE_KEY} = g.location_key"""

PRODUCT_MIX_SQL = """WITH f AS (SELECT kind, factor_key, band, max(factor) AS factor FROM demand_factors GROUP BY 1, 2, 3),
bands AS (SELECT factor_key AS band FROM f WHERE kind = 'temp_band'),
grid AS (
  SELECT b.band, m.product_id, m.product_category,
         coalesce(w.factor, 0.1) * coalesce(x.factor, 1.0) AS weight
  FROM menu m CROSS JOIN bands b
  LEFT JOIN f w ON w.kind = 'category_weight' AND w.factor_key = m.product_category
  LEFT JOIN f x ON x.kind = 'category_boost' AND x.factor_key = m.product_category AND x.band = b.band)
SELECT band, product_id, product_category, weight / sum(weight) OVER (PARTITION BY band) AS share FROM grid"""
