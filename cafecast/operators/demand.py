"""Demand planning from forecasts: expected transactions, hourly spread, product mix, synthetic sales.

Every factor comes from the ``demand_factors`` table (kind, factor_key, band,
factor), matched on kind and exact key, so planning parameters change without
code changes.  Factor tables are tiny and fixed in size; they are joined by
equi-joins (Spark broadcasts them by size) or, for the fixed grids of hours
and bands, expanded from a scalar subquery that returns their array.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cafecast.functions.labels import temperature_band, weather_condition
from cafecast.functions.text import tidy_text

# Draws use the low 53 bits of a hash, so dividing by 2^53 gives exact doubles in [0, 1).
_UNIT = float(1 << 53)


def factors_of(factors: DataFrame, kind: str) -> DataFrame:
    """Rows of one factor kind, copies removed."""
    return (factors.where(F.col("kind") == kind).groupBy("factor_key", "band")
            .agg(F.max("factor").alias("factor")))


def strip_region(location: Column | str) -> Column:
    """Plain shop name: drop a trailing ``, New York, United States`` or, failing that, ``, United States``."""
    c = F.col(location) if isinstance(location, str) else location
    return F.regexp_replace(c, r", (New York, )?United States$", "")


def forecast_window(forecasts: DataFrame, start: str, end: str) -> DataFrame:
    """Labelled forecast days with a date in [start, end], with plain shop names."""
    rows = forecasts.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return rows.select(
        strip_region("store_location").alias("store_location"), "date", "weather_code",
        weather_condition("weather_code").alias("weather_condition"), "temperature_mean",
        temperature_band("temperature_mean").alias("temp_category"), "rain_sum", "snowfall_sum",
    )


def store_forecast_days(window: DataFrame, shops: DataFrame) -> DataFrame:
    """Inner join of shops to their forecast days on the exact location name."""
    return window.join(shops.select("store_id", "store_location"), "store_location").select(
        "store_id", "store_location", "date", "weather_code", "weather_condition", "temperature_mean",
        "temp_category", "rain_sum", "snowfall_sum")


def expected_demand(days: DataFrame, factors: DataFrame) -> DataFrame:
    """Expected transactions: base x band factor x condition factor, truncated toward zero.

    A label without a factor counts as 1.
    """
    base = factors_of(factors, "base_transactions").where(F.col("factor_key") == "daily") \
        .select(F.max("factor")).scalar()
    bands = factors_of(factors, "temp_band").select(F.col("factor_key").alias("temp_category"),
                                                    F.col("factor").alias("_band_factor"))
    conds = factors_of(factors, "condition").select(F.col("factor_key").alias("weather_condition"),
                                                    F.col("factor").alias("_condition_factor"))
    joined = days.join(bands, "temp_category", "left").join(conds, "weather_condition", "left")
    expected = (base * F.coalesce("_band_factor", F.lit(1.0))) * F.coalesce("_condition_factor", F.lit(1.0))
    return joined.select("store_id", "store_location", "date", "temp_category", "weather_condition",
                         expected.cast("bigint").alias("expected_transactions"))


def hour_shares(factors: DataFrame) -> Column:
    """Scalar subquery: array of (hour_of_day, hour_share) ordered by hour."""
    hours = factors_of(factors, "hour_weight").select(F.col("factor_key").cast("int").alias("hour_of_day"),
                                                      F.col("factor").alias("weight"))
    return hours.agg(F.array_sort(F.collect_list(F.struct("hour_of_day", "weight"))).alias("h"),
                     F.sum("weight").alias("t")) \
        .select(F.transform("h", lambda s: F.struct(s["hour_of_day"].alias("hour_of_day"),
                                                    (s["weight"] / F.col("t")).alias("hour_share")))).scalar()


def hourly_demand(expected: DataFrame, factors: DataFrame, keep_band: bool = False) -> DataFrame:
    """Each shop-day's expected transactions spread over the opening hours by weight."""
    spread = expected.select("*", F.explode(hour_shares(factors)).alias("_h"))
    band = ["temp_category"] if keep_band else []
    return spread.select("store_id", "date", F.col("_h.hour_of_day").alias("hour_of_day"),
                         F.col("_h.hour_share").alias("hour_share"),
                         (F.col("expected_transactions") * F.col("_h.hour_share")).alias("expected_transactions"),
                         *band)


def product_mix(menu: DataFrame, factors: DataFrame, default_weight: float = 0.1) -> DataFrame:
    """Each product's share per band: category weight x band boost, normalised over products."""
    bands = factors_of(factors, "temp_band").select(F.array_sort(F.collect_set("factor_key"))).scalar()
    grid = menu.select("product_id", "product_category", F.explode(bands).alias("band"))
    weights = factors_of(factors, "category_weight").select(F.col("factor_key").alias("product_category"),
                                                            F.col("factor").alias("_weight"))
    boosts = factors_of(factors, "category_boost").select(F.col("factor_key").alias("product_category"),
                                                          "band", F.col("factor").alias("_boost"))
    weighted = grid.join(weights, "product_category", "left").join(boosts, ["band", "product_category"], "left")
    w = F.coalesce("_weight", F.lit(default_weight)) * F.coalesce("_boost", F.lit(1.0))
    share = w / F.sum(w).over(Window.partitionBy("band"))
    return weighted.select("band", "product_id", "product_category", share.alias("share"))


def mean_quantity(factors: DataFrame) -> Column:
    """Scalar subquery: weighted mean basket quantity from the qty_weight factors."""
    q = factors_of(factors, "qty_weight")
    return q.agg(F.sum(F.col("factor_key").cast("double") * F.col("factor")) / F.sum("factor")).scalar()


def demand_plan(expected: DataFrame, factors: DataFrame, mix: DataFrame) -> DataFrame:
    """Expected units per shop, day, hour and product."""
    hourly = hourly_demand(expected, factors, keep_band=True)
    joined = hourly.join(mix.withColumnRenamed("band", "temp_category"), "temp_category")
    units = F.col("expected_transactions") * F.col("share") * mean_quantity(factors)
    return joined.select("store_id", "date", "hour_of_day", "product_id", units.alias("expected_units"))


def plan_against_sales(plan: DataFrame, sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Planned and sold units side by side per shop, day and product type.

    Both are summed first and then stacked, so that sales without a type or without a plan, and plans without
    sales, keep a row each.  Types are compared tidied.
    """
    keys = ["store_id", "date", "product_type"]
    types = menu.select("product_id", tidy_text("product_type").alias("product_type"))
    planned = plan.join(types, "product_id", "left").groupBy(*keys).agg(F.sum("expected_units").alias("expected_units"))
    sold = (sales.withColumnRenamed("transaction_date", "date").groupBy(*keys)
            .agg(F.sum("transaction_qty").cast("bigint").alias("units_sold")))
    both = planned.unionByName(sold, allowMissingColumns=True).groupBy(*keys).agg(
        F.max("expected_units").alias("expected_units"), F.coalesce(F.max("units_sold"), F.lit(0)).alias("units_sold"))
    return both.withColumn("difference", F.col("units_sold") - F.col("expected_units"))


def refit_factors(joined: DataFrame, menu: DataFrame) -> DataFrame:
    """Planning factors as past sales and their weather suggest them, in the form of ``demand_factors``.

    One pass counts sales per shop-day, hour, quantity, category, and band and category; all factors are
    ratios of these counts.  Band and condition factors relate to ``mild`` and ``cloudy`` days, and are left
    out if there are none.
    """
    hour = F.split("transaction_time", ":")[0].cast("int").cast("string")
    columns = {"day": F.struct("store_id", "store_location", "transaction_date"), "temp": F.col("temp_category"),
               "condition": F.col("weather_condition"), "hour": hour, "qty": F.col("transaction_qty").cast("string"),
               "category": F.col("product_category")}
    sets = [["day", "temp", "condition"], ["hour"], ["qty"], ["category"], ["temp", "category"]]
    counts = joined.select(*[c.alias(n) for n, c in columns.items()]).groupingSets(sets, *columns).agg(
        F.count(F.lit(1)).alias("sales"), *[F.grouping(n).alias(f"no_{n}") for n in columns])

    def entry(kind: str, key: Column | str, band: str | None = None) -> Column:
        return F.struct(F.lit(kind).alias("kind"), (F.lit(key) if isinstance(key, str) else key).alias("factor_key"),
                        (F.col(band) if band else F.lit(None).cast("string")).alias("band"))

    entries = (F.when(F.col("no_day") == 0, F.array(entry("base_transactions", "daily"), entry("temp_band", F.col("temp")),
                                                    entry("condition", F.col("condition"))))
               .when(F.col("no_hour") == 0, F.array(entry("hour_weight", F.col("hour"))))
               .when(F.col("no_qty") == 0, F.array(entry("qty_weight", F.col("qty"))))
               .when(F.col("no_temp") == 0, F.array(entry("category_boost", F.col("category"), "temp")))
               .otherwise(F.array(entry("category_weight", F.col("category")))))
    summed = counts.select(F.explode(entries).alias("e"), "sales").groupBy("e.kind", "e.factor_key", "e.band").agg(
        F.sum("sales").alias("sales"), F.avg("sales").alias("mean"))

    def over(value: Column, *keys: str) -> Column:
        return value.over(Window.partitionBy("kind", *keys))

    usual = F.when(F.col("factor_key").isin("mild", "cloudy"), F.col("mean"))
    shares = summed.withColumns({"share": F.col("sales") / over(F.sum("sales"), "band"), "usual": over(F.max(usual))})
    plain = shares.where(~F.col("kind").startswith("category_") & F.col("factor_key").isNotNull()).select(
        "kind", "factor_key", "band",
        F.when(F.col("kind") == "base_transactions", F.col("mean")).when(F.col("kind") == "hour_weight", F.col("sales"))
        .when(F.col("kind") == "qty_weight", F.col("share")).otherwise(F.col("mean") / F.col("usual")).alias("factor"))

    listed = menu.groupBy("product_category").agg(F.count(F.lit(1)).alias("products")).select(
        F.col("product_category").alias("factor_key"), "products", tidy_text("product_category").alias("category"))
    by_category = shares.where(F.col("kind").startswith("category_")).groupBy(F.col("factor_key").alias("category")).agg(
        F.max(F.when(F.col("kind") == "category_weight", F.col("share"))).alias("share"),
        F.collect_list(F.when((F.col("kind") == "category_boost") & F.col("band").isNotNull(),
                              F.struct("band", "share"))).alias("bands"))
    known = listed.join(by_category, "category", "left")
    weights = known.select(F.lit("category_weight").alias("kind"), "factor_key", F.lit(None).cast("string").alias("band"),
                           (F.coalesce("share", F.lit(0.0)) / F.col("products")).alias("factor"))
    boosts = known.select("factor_key", "share", F.explode("bands").alias("b")).select(
        F.lit("category_boost").alias("kind"), "factor_key", "b.band", (F.col("b.share") / F.col("share")).alias("factor"))
    return plain.where(F.col("factor").isNotNull()).unionByName(weights).unionByName(boosts)


def uniform(seed: int, *parts: Column | str) -> Column:
    """Deterministic uniform draw in [0, 1) from a hash of the seed and the given columns."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    h = F.xxhash64(F.lit(seed), *cols)
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_UNIT)


def _cumulative_table(df: DataFrame, group: str, key: str, weight: str, name: str) -> DataFrame:
    """Per group, an array of (cum, key) with the running share of ``weight`` in ``key`` order."""
    running = Window.partitionBy(group).orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(group)
    shares = df.withColumn("cum", F.sum(weight).over(running) / F.sum(weight).over(total))
    return shares.groupBy(group).agg(F.array_sort(F.collect_list(F.struct("cum", key))).alias(name))


def _draw(cdf: Column, u: Column, key: str) -> Column:
    """The first entry whose cumulative share exceeds ``u`` (the last one if rounding leaves none)."""
    hit = F.element_at(F.filter(cdf, lambda x: x["cum"] > u), 1)
    return F.coalesce(hit, F.element_at(cdf, -1))[key]


def draw_tables(factors: DataFrame, mix: DataFrame) -> DataFrame:
    """One row per band with the cumulative product, hour and quantity distributions."""
    bands = factors_of(factors, "temp_band").select(F.array_sort(F.collect_set("factor_key"))).scalar()
    hours = factors_of(factors, "hour_weight").select(
        F.col("factor_key").cast("int").alias("hour_of_day"), F.col("factor").alias("weight"),
        F.explode(bands).alias("band"))
    qty = factors_of(factors, "qty_weight").select(
        F.col("factor_key").cast("int").alias("qty"), F.col("factor").alias("weight"),
        F.explode(bands).alias("band"))
    return (_cumulative_table(mix, "band", "product_id", "share", "_mix")
            .join(_cumulative_table(hours, "band", "hour_of_day", "weight", "_hours"), "band")
            .join(_cumulative_table(qty, "band", "qty", "weight", "_qty"), "band"))


def expand_demand(expected: DataFrame, factors: DataFrame, mix: DataFrame, menu: DataFrame,
                  start_id: int, seed: int = 42, jitter: float = 0.1) -> DataFrame:
    """Synthetic line items for every shop-day, with consecutive ids from ``start_id``.

    Counts are the expected transactions with normal jitter (relative standard
    deviation ``jitter``), at least 1.  Products are drawn by the band's mix,
    hours by the hour weights, quantities by the quantity weights; minutes and
    seconds are uniform.  Draws hash (seed, shop, day, line), so output does not
    depend on partitioning.  The running id offset is a window over dates plus
    one over the shops of each date, so no task holds all shop-days.
    """
    z = F.sqrt(-2.0 * F.log(1.0 - uniform(seed, "store_id", "date", F.lit("n1")))) * \
        F.cos(2.0 * 3.141592653589793 * uniform(seed, "store_id", "date", F.lit("n2")))
    counted = expected.withColumn(
        "_n", F.greatest(F.lit(1), (F.col("expected_transactions") * (1.0 + jitter * z)).cast("bigint")))
    dates = Window.orderBy("_date").rowsBetween(Window.unboundedPreceding, -1)
    shops = Window.partitionBy("date").orderBy("store_id").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.groupBy(F.col("date").alias("_date")).agg(F.sum("_n").alias("_of_date")).select(
        "_date", F.coalesce(F.sum("_of_date").over(dates), F.lit(0)).alias("_before"))
    offsets = counted.join(before, F.col("date").eqNullSafe(F.col("_date"))).withColumn(
        "_first_id", F.lit(start_id) + F.col("_before") + F.coalesce(F.sum("_n").over(shops), F.lit(0)))
    lines = offsets.select("*", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("_i"))

    draws = draw_tables(factors, mix).withColumnRenamed("band", "temp_category")
    key = ["store_id", "date", "_i"]
    drawn = lines.join(draws, "temp_category").select(
        (F.col("_first_id") + F.col("_i")).alias("transaction_id"),
        F.col("date").alias("transaction_date"),
        _draw(F.col("_mix"), uniform(seed, *key, F.lit("product")), "product_id").alias("product_id"),
        _draw(F.col("_hours"), uniform(seed, *key, F.lit("hour")), "hour_of_day").alias("_hour"),
        F.floor(uniform(seed, *key, F.lit("minute")) * 60).cast("int").alias("_minute"),
        F.floor(uniform(seed, *key, F.lit("second")) * 60).cast("int").alias("_second"),
        _draw(F.col("_qty"), uniform(seed, *key, F.lit("qty")), "qty").alias("transaction_qty"),
        "store_id", "store_location",
    )
    with_menu = drawn.join(menu, "product_id", "left")
    return with_menu.select(
        "transaction_id", "transaction_date",
        F.format_string("%02d:%02d:%02d", "_hour", "_minute", "_second").alias("transaction_time"),
        "transaction_qty", "store_id", "store_location", "product_id", "unit_price", "product_category",
        "product_type", "product_detail", F.lit(True).alias("is_synthetic"))


# Fault kinds injected into sales, in the order their draw selects them.
FAULT_KINDS = [
    "null_transaction_id", "null_transaction_date", "null_transaction_time", "null_store_id",
    "null_store_location", "null_unit_price", "null_transaction_qty", "negative_unit_price",
    "negative_qty", "zero_qty", "unrealistic_price", "bad_date", "bad_time", "duplicate_id",
]
TEXT_SALE_COLUMNS = ["transaction_id", "transaction_date", "transaction_time", "transaction_qty", "store_id",
                     "store_location", "product_id", "unit_price", "product_category", "product_type",
                     "product_detail"]
# Line numbers per window when looking up the previous id of the same shop-day.
_LOOKBACK_LINES = 4096


def sales_as_text(sales: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Typed sales back to export text, one column per field."""
    return sales.select(
        order_col,
        *[F.date_format(c, "yyyy-MM-dd").alias(c) if c == "transaction_date" else F.col(c).cast("string").alias(c)
          for c in TEXT_SALE_COLUMNS])


def _with_previous_id(sales: DataFrame, order_col: str) -> DataFrame:
    """Add ``_previous_id``, the id on the previous row of the same shop-day.

    Windows span a range of lines each, so none holds a whole hot shop-day; the first row of
    a range takes the last id of the shop-day's range before.
    """
    day = ["store_id", "transaction_date"]
    ranged = sales.withColumn("_range", F.floor(F.col(order_col) / _LOOKBACK_LINES))
    lasts = ranged.groupBy(*day, "_range").agg(F.max(F.struct(order_col, "transaction_id")).alias("_last"))
    before = lasts.select(*(F.col(c).alias(f"_{c}") for c in day), F.col("_range").alias("_of"),
                          F.lag("_last.transaction_id").over(Window.partitionBy(*day).orderBy("_range")).alias("_before"))
    rows = Window.partitionBy(*day, "_range").orderBy(order_col)
    ranged = ranged.withColumns({"_previous_id": F.lag("transaction_id").over(rows), "_place": F.row_number().over(rows)})
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in day])
    return (ranged.join(before, same & (F.col("_range") == F.col("_of")), "left")
            .withColumn("_previous_id", F.when(F.col("_place") == 1, F.col("_before")).otherwise(F.col("_previous_id"))))


def inject_faults(text_sales: DataFrame, seed: int = 42, rate: float = 0.05,
                  order_col: str = "line_no") -> DataFrame:
    """Give about ``rate`` of the rows one of fourteen equally likely faults; adds ``fault``.

    The duplicate fault copies the id of the previous row of the same shop-day.
    Rows that their fault leaves as they were (the first of a shop-day, a field
    that was null before) have none.  Only rows that get this fault travel whole to find that id, all others
    with their keys alone; ``text_sales`` is read three times and best comes from a table.
    """
    u_row = uniform(seed, order_col, F.lit("row"))
    kind = F.floor(uniform(seed, order_col, F.lit("kind")) * len(FAULT_KINDS)).cast("int")
    fault = F.when(u_row < rate, F.element_at(F.array(*[F.lit(k) for k in FAULT_KINDS]), kind + 1))
    f = F.col("fault")
    marked = text_sales.withColumn("fault", fault)
    copies = F.coalesce(f == "duplicate_id", F.lit(False))
    ids = marked.select("store_id", "transaction_date", order_col, "transaction_id",
                        F.when(copies, F.struct(*marked.columns)).alias("_row"))
    copying = _with_previous_id(ids, order_col).where(F.col("_row").isNotNull()).select("_row.*", "_previous_id")
    marked = marked.where(~copies).withColumn("_previous_id", F.lit(None).cast("string")).unionByName(copying)
    price_draw = F.format_string("%.2f", F.lit(150.0) + uniform(seed, order_col, F.lit("price")) * 849.99)

    def negate(c: str) -> Column:
        return F.when(F.col(c).startswith("-"), F.substring(c, 2, 1 << 30)).otherwise(F.concat(F.lit("-"), c))

    changes = {
        "transaction_id": F.when(f == "null_transaction_id", F.lit(None))
        .when(f == "duplicate_id", F.coalesce("_previous_id", "transaction_id")).otherwise(F.col("transaction_id")),
        "transaction_date": F.when(f == "null_transaction_date", F.lit(None))
        .when(f == "bad_date", F.lit("not-a-date")).otherwise(F.col("transaction_date")),
        "transaction_time": F.when(f == "null_transaction_time", F.lit(None))
        .when(f == "bad_time", F.lit("25:61:00")).otherwise(F.col("transaction_time")),
        "store_id": F.when(f == "null_store_id", F.lit(None)).otherwise(F.col("store_id")),
        "store_location": F.when(f == "null_store_location", F.lit(None)).otherwise(F.col("store_location")),
        "unit_price": F.when(f == "null_unit_price", F.lit(None)).when(f == "negative_unit_price", negate("unit_price"))
        .when(f == "unrealistic_price", price_draw).otherwise(F.col("unit_price")),
        "transaction_qty": F.when(f == "null_transaction_qty", F.lit(None))
        .when(f == "negative_qty", negate("transaction_qty")).when(f == "zero_qty", F.lit("0"))
        .otherwise(F.col("transaction_qty")),
    }
    changed = reduce(Column.__or__, [~new.eqNullSafe(F.col(c)) for c, new in changes.items()])
    return marked.withColumns(changes | {"fault": F.when(changed, f)}).select(order_col, *TEXT_SALE_COLUMNS, "fault")


def fault_audit(validated: DataFrame) -> DataFrame:
    """Per fault kind (``none`` for untouched rows): rows, rows rejected and the share caught."""
    return (validated.groupBy(F.coalesce("fault", F.lit("none")).alias("fault"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("status") == "rejected").alias("rejected"))
            .withColumn("caught_pct", F.round(F.col("rejected").cast("decimal(38,0)") * 100
                                              / F.col("rows").cast("decimal(38,0)"), 2).cast("double"))
            .orderBy("fault"))
