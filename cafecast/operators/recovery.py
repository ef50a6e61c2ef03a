"""Repair of rejected till lines from the shop list and the menu."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cafecast.functions.text import tidy_text
from cafecast.operators.quality import SALE_COLUMNS, sale_rules

REPEATED_ID = "duplicate_transaction_id"


def recover_sales(rejected: DataFrame, shops: DataFrame, menu: DataFrame) -> DataFrame:
    """Rejected lines with what can be looked up filled in, judged again.

    * A missing ``store_id`` is that of the only shop with the line's location as its name.
    * A missing or empty ``store_location`` is the name of the shop with the line's id.
    * A price that is missing, negative or above 100 is the menu's, which passes every price rule.

    A repeated id stays a fault, so recovered sales never share an id with each other or with an accepted
    sale.  ``status`` becomes ``recovered`` or stays ``rejected``, with what is still wrong in ``remaining_reason``.
    """
    named = shops.select("store_id", tidy_text("store_location").alias("name")).where("name != ''")
    ids = named.groupBy(F.col("name").alias("store_location")).agg(
        F.min("store_id").alias("least"), F.max("store_id").alias("greatest"))
    ids = ids.where("least = greatest").select("store_location", F.col("least").alias("known_id"))
    names = named.groupBy("store_id").agg(F.min("name").alias("known_name"))
    prices = menu.groupBy("product_id").agg(F.min("unit_price").cast("decimal(12,2)").alias("menu_price"))

    price = F.col("unit_price")
    wrong_price = price.isNull() | (price < 0) | (price > 100)
    looked_up = (rejected.join(ids, "store_location", "left").join(names, "store_id", "left")
                 .join(prices, "product_id", "left").withColumn("from_menu", wrong_price & F.col("menu_price").isNotNull()))
    repaired = looked_up.withColumns({
        "store_id": F.coalesce("store_id", "known_id"),
        "store_location": F.coalesce(F.nullif("store_location", F.lit("")), "known_name", "store_location"),
        "unit_price": F.when(F.col("from_menu"), F.col("menu_price")).otherwise(price),
        "judged_price": F.when(~F.col("from_menu"), price).otherwise(F.lit(0)),
        "repeated": F.array_contains(F.split("reason", ", "), REPEATED_ID),
    })
    remaining = F.concat_ws(", ", *[F.when(fails, F.lit(name)) for name, fails in sale_rules("repeated", "judged_price")])
    return repaired.withColumn("remaining_reason", F.nullif(remaining, F.lit(""))).select(
        "line_no", *SALE_COLUMNS,
        F.when(F.col("remaining_reason").isNull(), "recovered").otherwise("rejected").alias("status"),
        "reason", "remaining_reason")
