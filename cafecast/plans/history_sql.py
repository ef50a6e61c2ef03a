"""DuckDB statements of what the history jobs return, used by the tests as an independent check.

Each constant is a complete query over the input tables registered as views
under their own names (``till_export``, ``weather_archive``, ...).  The SQL
states the same rules as the Spark operators in plain window-and-group form.
"""

# Whitespace stripped from both ends of text: Java's \s, Unicode space separators,
# the information separators U+001C-U+001F and NEL.
_SPACE = r"[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _title(col: str) -> str:
    return (f"array_to_string(list_transform(range(1, length({col}) + 1), lambda i: CASE WHEN i = 1 OR NOT "
            f"regexp_matches(substr({col}, i - 1, 1), '\\p{{L}}') THEN upper(substr({col}, i, 1)) "
            f"ELSE lower(substr({col}, i, 1)) END), '')")


def _long(col: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST({col} AS DECIMAL(38,18))) AS BIGINT)"


def _time(col: str) -> str:
    part = [f"TRY_CAST(split_part({col}, ':', {i}) AS INTEGER)" for i in (1, 2, 3)]
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') AND {part[0]} <= 23 "
            f"AND {part[1]} <= 59 AND {part[2]} <= 59 THEN printf('%02d:%02d:%02d', {part[0]}, {part[1]}, "
            f"{part[2]}) END")


CLEAN_TILL_CTE = f"""
stripped AS (
  SELECT line_no, transaction_id, transaction_date, transaction_time, transaction_qty, store_id, product_id,
         unit_price, {_strip('store_location')} AS s_location, {_strip('product_category')} AS s_category,
         {_strip('product_type')} AS s_type, {_strip('product_detail')} AS s_detail
  FROM till_export),
clean_till AS (
  SELECT line_no,
    {_long('transaction_id')} AS transaction_id,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
         THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END AS transaction_date,
    {_time('transaction_time')} AS transaction_time,
    CASE WHEN TRY_CAST(transaction_qty AS DECIMAL(38,18)) = floor(TRY_CAST(transaction_qty AS DECIMAL(38,18)))
         THEN TRY_CAST(TRY_CAST(transaction_qty AS DECIMAL(38,18)) AS INTEGER) END AS transaction_qty,
    {_long('store_id')} AS store_id,
    {_title('s_location')} AS store_location,
    {_long('product_id')} AS product_id,
    CASE WHEN regexp_full_match(unit_price, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\s*')
         THEN TRY_CAST(trim(unit_price) AS DECIMAL(12,2)) END AS unit_price,
    {_title('s_category')} AS product_category,
    {_title('s_type')} AS product_type,
    {_title('s_detail')} AS product_detail
  FROM stripped)"""

SALE_COLUMNS_SQL = ("transaction_id, transaction_date, transaction_time, transaction_qty, store_id, store_location, "
                    "product_id, unit_price, product_category, product_type, product_detail")

VALIDATED_TILL_CTE = CLEAN_TILL_CTE + f""",
repeats AS (
  SELECT *, coalesce(transaction_id IS NOT NULL
                     AND line_no > min(line_no) OVER (PARTITION BY transaction_id), false) AS is_repeat
  FROM clean_till),
reasons AS (
  SELECT *, NULLIF(concat_ws(', ',
    CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id' END,
    CASE WHEN transaction_date IS NULL THEN 'missing_transaction_date' END,
    CASE WHEN transaction_time IS NULL THEN 'missing_transaction_time' END,
    CASE WHEN store_id IS NULL THEN 'missing_store_id' END,
    CASE WHEN store_location IS NULL OR store_location = '' THEN 'missing_store_location' END,
    CASE WHEN unit_price IS NULL THEN 'missing_unit_price' END,
    CASE WHEN unit_price < 0 THEN 'negative_unit_price' END,
    CASE WHEN transaction_qty IS NULL THEN 'missing_qty' END,
    CASE WHEN transaction_qty <= 0 THEN 'non_positive_qty' END,
    CASE WHEN unit_price > 100 THEN 'unrealistic_price' END,
    CASE WHEN is_repeat THEN 'duplicate_transaction_id' END), '') AS reason
  FROM repeats),
validated AS (
  SELECT line_no, {SALE_COLUMNS_SQL},
         CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason
  FROM reasons),
accepted AS (SELECT {SALE_COLUMNS_SQL} FROM validated WHERE status = 'accepted')"""

SALES_HISTORY_CLEAN_SQL = f"WITH {CLEAN_TILL_CTE} SELECT * FROM clean_till"

SALES_HISTORY_CLEANSE_SQL = f"WITH {VALIDATED_TILL_CTE} SELECT * FROM validated"

ACCEPTED_SALES_SQL = f"WITH {VALIDATED_TILL_CTE} SELECT * FROM accepted"

DUPLICATE_FLAGS_SQL = f"WITH {VALIDATED_TILL_CTE} SELECT line_no, transaction_id, is_repeat FROM repeats"

REJECTION_SUMMARY_SQL = f"""WITH {VALIDATED_TILL_CTE}
SELECT 'input' AS metric, count(*) AS lines FROM validated
UNION ALL SELECT 'accepted', count(*) FILTER (WHERE status = 'accepted') FROM validated
UNION ALL SELECT 'rejected', count(*) FILTER (WHERE status = 'rejected') FROM validated
UNION ALL SELECT 'reason:' || reason, count(*) FROM validated WHERE status = 'rejected' GROUP BY reason"""

NULL_ROW_RATE_SQL = f"""WITH {CLEAN_TILL_CTE}
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE transaction_id IS NULL OR transaction_date IS NULL OR transaction_time IS NULL
                        OR transaction_qty IS NULL OR store_id IS NULL OR store_location IS NULL
                        OR product_id IS NULL OR unit_price IS NULL OR product_category IS NULL
                        OR product_type IS NULL OR product_detail IS NULL) AS rows_with_null,
       round(100.0 * rows_with_null / total_rows, 2) AS null_row_pct
FROM clean_till"""

WEATHER_FLAT_CTE = """
positions AS (
  SELECT payload_id, store_location, latitude, longitude, daily,
         unnest(generate_series(1, len(daily.time))) AS i
  FROM weather_archive),
flat AS (
  SELECT payload_id, CAST(i - 1 AS INTEGER) AS day_index, store_location, latitude, longitude,
         CASE WHEN regexp_full_match(daily.time[i], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(daily.time[i], '%Y-%m-%d') AS DATE) END AS date,
         daily.weather_code[i] AS weather_code, daily.temperature_2m_mean[i] AS temperature_mean,
         daily.temperature_2m_max[i] AS temperature_max, daily.temperature_2m_min[i] AS temperature_min,
         daily.rain_sum[i] AS rain_sum, daily.snowfall_sum[i] AS snowfall_sum,
         daily.wind_speed_10m_max[i] AS wind_speed_max
  FROM positions),
judged AS (
  SELECT *, (date IS NULL OR temperature_mean IS NULL OR rain_sum IS NULL OR snowfall_sum IS NULL
             OR coalesce(rain_sum < 0, false) OR coalesce(snowfall_sum < 0, false)
             OR coalesce(temperature_max < temperature_min, false) OR coalesce(temperature_max > 60, false)
             OR coalesce(temperature_min < -70, false)) AS failed
  FROM flat),
ranked AS (
  SELECT *, CASE WHEN NOT failed THEN row_number() OVER (PARTITION BY store_location, date, failed
                                                         ORDER BY payload_id, day_index) > 1
                 ELSE false END AS is_repeat
  FROM judged),
clean_weather AS (
  SELECT store_location, latitude, longitude, date, weather_code, temperature_mean, temperature_max,
         temperature_min, rain_sum, snowfall_sum, wind_speed_max
  FROM ranked WHERE NOT failed AND NOT is_repeat),
labelled AS (
  SELECT *,
    CASE WHEN weather_code IN (0, 1) THEN 'clear' WHEN weather_code IN (2, 3) THEN 'cloudy'
         WHEN weather_code IN (45, 48) THEN 'foggy' WHEN weather_code IN (51, 53, 55) THEN 'drizzle'
         WHEN weather_code IN (56, 57) THEN 'freezing_drizzle' WHEN weather_code IN (61, 63, 65) THEN 'rain'
         WHEN weather_code IN (66, 67) THEN 'freezing_rain' WHEN weather_code IN (71, 73, 75) THEN 'snow'
         WHEN weather_code = 77 THEN 'heavy_snow' WHEN weather_code IN (80, 81, 82) THEN 'rain_showers'
         WHEN weather_code IN (85, 86) THEN 'snow_showers' WHEN weather_code IN (95, 96, 99) THEN 'thunderstorm'
         ELSE 'unknown' END AS weather_condition,
    CASE WHEN temperature_mean < 0 THEN 'freezing' WHEN temperature_mean < 9 THEN 'cold'
         WHEN temperature_mean < 17 THEN 'mild' ELSE 'warm' END AS temp_category
  FROM clean_weather)"""

WEATHER_ARCHIVE_FLATTEN_SQL = f"WITH {WEATHER_FLAT_CTE} SELECT * FROM flat"

WEATHER_ARCHIVE_CLEANSE_SQL = f"WITH {WEATHER_FLAT_CTE} SELECT * FROM clean_weather"

WEATHER_REJECTS_SQL = f"""WITH {WEATHER_FLAT_CTE}
SELECT payload_id, day_index, store_location, latitude, longitude, date, weather_code, temperature_mean,
       temperature_max, temperature_min, rain_sum, snowfall_sum, wind_speed_max, is_repeat
FROM ranked WHERE failed OR is_repeat"""

WEATHER_TABLES_PUBLISH_SQL = f"""WITH {WEATHER_FLAT_CTE}
SELECT store_location, date, weather_code, weather_condition, temperature_mean, temp_category, rain_sum,
       snowfall_sum
FROM labelled"""

WEATHER_LABEL_COUNTS_SQL = f"""WITH {WEATHER_FLAT_CTE}
SELECT 'temp_category' AS label_kind, temp_category AS label, count(*) AS days FROM labelled GROUP BY 2
UNION ALL
SELECT 'weather_condition', weather_condition, count(*) FROM labelled GROUP BY 2"""

# Accepted sales joined to their own shop's labelled weather on (location key, date).
JOINED_CTE = f"""{VALIDATED_TILL_CTE}, {WEATHER_FLAT_CTE},
keyed_weather AS (
  SELECT lower({_strip("split_part(store_location, ',', 1)")}) AS location_key, date, weather_code,
         temperature_mean, temperature_max, temperature_min, rain_sum, snowfall_sum, wind_speed_max,
         weather_condition, temp_category
  FROM labelled),
joined AS (
  SELECT s.*, w.weather_code, w.temperature_mean, w.temperature_max, w.temperature_min, w.rain_sum,
         w.snowfall_sum, w.wind_speed_max, w.weather_condition, w.temp_category
  FROM accepted s LEFT JOIN keyed_weather w
    ON lower({_strip("split_part(s.store_location, ',', 1)")}) = w.location_key AND s.transaction_date = w.date)"""

SALES_WEATHER_JOINED_BUILD_SQL = f"WITH {JOINED_CTE} SELECT * FROM joined"

HISTORIC_SALES_UPSERT_SQL = ACCEPTED_SALES_SQL
