"""Live sales: land raw messages, validate and route them, keep shop-day revenue current.

* Landing decodes each message into an unvalidated raw row (fields as text, a
  safe 64-bit id, a receipt time) and logs one row per landed batch.
* Routing validates each landed batch with the history rules (``message_id``
  orders repeats), appends accepted rows whose id was not curated by an earlier
  batch to the curated table and every failure, with its reasons, to the
  dead-letter table.  Curated rows never change; the first write per id wins.
* The revenue job keeps per shop-day totals over the curated stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cafecast.functions.money import line_revenue, money_sum
from cafecast.operators.quality import SALE_COLUMNS, judge_sales
from cafecast.sources.messages import decode_sales
from cafecast.streaming.common import folder_exists, start, upsert_batch, write_batch

CURATED_COLUMNS = ["message_id", *SALE_COLUMNS, "is_synthetic"]


def landing_stream(spark: SparkSession, feed: DataFrame, raw_path: str, log_path: str, checkpoint: str,
                   available_now: bool = True, processing_time: str | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        landed = decode_sales(batch)
        target = write_batch(landed.withColumn("received_at", F.current_timestamp()), raw_path, batch_id)
        size = session.read.parquet(target).count()
        log = session.createDataFrame([(batch_id, size)], "batch_id bigint, batch_size bigint")
        write_batch(log.withColumn("triggered_at", F.current_timestamp()), log_path, batch_id)

    writer = feed.writeStream.foreachBatch(write).queryName("sales_landing")
    return start(writer, checkpoint, available_now, processing_time)


def route_batch(batch: DataFrame, batch_id: int, curated_path: str, rejects_path: str) -> None:
    """Validate one landed batch and append its curated and rejected rows under ``batch_id``."""
    session = batch.sparkSession
    validated = judge_sales(batch, keep=["message_id", "is_synthetic"], order_col="message_id").persist()
    try:
        accepted = validated.where(F.col("status") == "accepted").select(*CURATED_COLUMNS)
        if folder_exists(session, curated_path):
            # Ids rise with time, so their range in this batch lets the scan skip most of what is stored.
            ids = accepted.agg(F.min("transaction_id").alias("low"), F.max("transaction_id").alias("high")).first()
            earlier = session.read.parquet(curated_path).where(
                (F.col("batch_id") < batch_id) & F.col("transaction_id").between(F.lit(ids.low), F.lit(ids.high)))
            accepted = accepted.join(earlier.select("transaction_id"), "transaction_id", "left_anti") \
                .select(*CURATED_COLUMNS)
        write_batch(accepted.withColumn("processed_at", F.current_timestamp()), curated_path, batch_id)
        rejected = validated.where(F.col("status") == "rejected").select(*CURATED_COLUMNS, "reason")
        write_batch(rejected.withColumn("rejected_at", F.current_timestamp()), rejects_path, batch_id)
    finally:
        validated.unpersist()


def routing_stream(spark: SparkSession, raw: DataFrame, curated_path: str, rejects_path: str, checkpoint: str,
                   available_now: bool = True, processing_time: str | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        route_batch(batch, batch_id, curated_path, rejects_path)

    writer = raw.writeStream.foreachBatch(write).queryName("sales_routing")
    return start(writer, checkpoint, available_now, processing_time)


def live_revenue_stream(spark: SparkSession, curated: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None):
    """Per shop-day revenue over curated rows, kept in streaming state; late rows still count."""
    keys = ["store_id", "store_location", "transaction_date"]
    present = F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull() & F.col(keys[2]).isNotNull()
    totals = curated.where(present).groupBy(*keys).agg(money_sum(line_revenue()).alias("revenue_per_day"))

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, table_path, keys)

    writer = totals.writeStream.outputMode("update").foreachBatch(write).queryName("live_revenue")
    return start(writer, checkpoint, available_now, processing_time)
