"""Live jobs: forecast messages and sales messages, run as checkpointed streams.

A named job starts the streams with an ``availableNow`` trigger, so they
process everything that has landed and stop; the same functions run
continuously with a processing-time trigger.  The forecast table and the live
revenue table are also available as batch folds of the same messages, which
give the same rows as the streams' final tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cafecast.operators.forecast import FORECAST_TABLE_COLUMNS, current_forecasts, forecast_revisions
from cafecast.operators.quality import SALE_COLUMNS, judge_sales, reused_ids
from cafecast.session import run_folder
from cafecast.sources import tables
from cafecast.plans.history import validated_till
from cafecast.sources.archive import forecast_messages
from cafecast.sources.messages import decode_forecasts, decode_sales
from cafecast.streaming.common import file_stream, run_to_end
from cafecast.streaming.forecast import forecast_upsert_stream
from cafecast.streaming.publish import log_stream
from cafecast.streaming.sales import (
    CURATED_COLUMNS,
    landing_stream,
    live_revenue_stream,
    routing_stream,
)

LANDED_COLUMNS = ["message_id", "transaction_id", *SALE_COLUMNS[1:], "is_synthetic", "received_at"]


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# ------------------------------------------------------------- forecasts

def forecast_messages_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_forecasts(tables.read_table(spark, data_dir, "forecast_feed"))


def stored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast table after every landed message, as a batch fold."""
    return current_forecasts(forecast_messages_parse(spark, data_dir))


def forecast_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the forecast messages from the earliest into the keyed forecast table; return the table."""
    run = LiveRun(run_folder(spark, "forecast-stream"))
    ingest_forecasts(spark, data_dir, run)
    return tables.read_output(spark, run.forecasts).select(*FORECAST_TABLE_COLUMNS)


def forecast_payload_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Take forecast responses to the current forecast table in two streams; returns the table.

    The first publishes a message per location and day, the second folds the messages into the table.
    Responses have the form of archived weather payloads.  With a lasting ``root`` each run takes up the
    responses that have arrived since the last one.
    """
    root = root or run_folder(spark, "forecast-ingest")
    log, table = f"{root}/forecast_messages", f"{root}/weather_forecast"
    messages = forecast_messages(file_stream(spark, feed_path(data_dir, "weather_archive")))
    run_to_end(log_stream(messages, log, f"{root}/_checkpoints/messages"))
    feed = file_stream(spark, log, schema=messages.schema)
    run_to_end(forecast_upsert_stream(spark, feed, table, f"{root}/_checkpoints/forecast"))
    return tables.read_output(spark, table).select(*FORECAST_TABLE_COLUMNS)


def forecast_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revision of each location's forecast for a day, by the time it was fetched, with its changes."""
    return forecast_revisions(forecast_messages_parse(spark, data_dir))


def forecast_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_forecasts(spark, data_dir).orderBy("date")


# ----------------------------------------------------------------- sales

@dataclass
class LiveRun:
    """Where the tables and checkpoints of the live jobs lie below one folder."""

    root: str

    @property
    def forecasts(self) -> str:
        return f"{self.root}/weather_forecast"

    @property
    def predictions(self) -> str:
        return f"{self.root}/sales_prediction"

    @property
    def raw(self) -> str:
        return f"{self.root}/raw_sales"

    @property
    def batch_log(self) -> str:
        return f"{self.root}/landing_batch_log"

    @property
    def curated(self) -> str:
        return f"{self.root}/curated_sales"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejected_sales"

    @property
    def revenue(self) -> str:
        return f"{self.root}/live_store_day_revenue"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def ingest_forecasts(spark: SparkSession, data_dir: str, run: LiveRun) -> None:
    feed = file_stream(spark, feed_path(data_dir, "forecast_feed"))
    run_to_end(forecast_upsert_stream(spark, feed, run.forecasts, run.checkpoint("forecast")))


def land_sales(spark: SparkSession, data_dir: str, run: LiveRun) -> None:
    feed = file_stream(spark, feed_path(data_dir, "sales_feed"))
    run_to_end(landing_stream(spark, feed, run.raw, run.batch_log, run.checkpoint("landing")))


def route_sales(spark: SparkSession, run: LiveRun) -> None:
    raw = file_stream(spark, run.raw)
    run_to_end(routing_stream(spark, raw, run.curated, run.rejects, run.checkpoint("routing")))


def live_revenue(spark: SparkSession, run: LiveRun) -> None:
    curated = file_stream(spark, run.curated)
    run_to_end(live_revenue_stream(spark, curated, run.revenue, run.checkpoint("revenue")))


def live_run(spark: SparkSession, data_dir: str, stages: int = 2) -> LiveRun:
    """Run landing, then routing, then (``stages=3``) the live revenue stream over all landed messages."""
    run = LiveRun(run_folder(spark, "live-sales"))
    land_sales(spark, data_dir, run)
    if stages >= 2:
        route_sales(spark, run)
    if stages >= 3:
        live_revenue(spark, run)
    return run


def sales_stream_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    run = live_run(spark, data_dir, stages=1)
    return spark.read.parquet(run.raw).select(*LANDED_COLUMNS)


def sales_landing_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    run = live_run(spark, data_dir, stages=1)
    return spark.read.parquet(run.batch_log).select("batch_id", "batch_size", "triggered_at")


def sales_stream_validate_route(spark: SparkSession, data_dir: str) -> DataFrame:
    run = live_run(spark, data_dir)
    return spark.read.parquet(run.curated).select(*CURATED_COLUMNS, "processed_at")


def sales_stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    run = live_run(spark, data_dir)
    return spark.read.parquet(run.rejects).select(*CURATED_COLUMNS, "reason", "rejected_at")


def live_store_day_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = live_run(spark, data_dir, stages=3)
    return tables.read_output(spark, run.revenue).select("store_id", "store_location", "transaction_date",
                                                  "revenue_per_day")


def live_sales_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated live sales without ids, stamped with their processing time, in listing order."""
    curated = sales_stream_validate_route(spark, data_dir)
    return curated.select(*SALE_COLUMNS[1:], "is_synthetic", F.col("processed_at").alias("generated_at")) \
        .orderBy("transaction_date", "store_location", "transaction_time")


def live_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed, curated and rejected counts, then rejected rows per full reason string."""
    run = live_run(spark, data_dir)
    counts = [("landed", spark.read.parquet(run.raw)), ("curated", spark.read.parquet(run.curated)),
              ("rejected", spark.read.parquet(run.rejects))]
    totals = None
    for name, df in counts:
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("metric"), "row_count")
        totals = part if totals is None else totals.unionByName(part)
    reasons = (spark.read.parquet(run.rejects).groupBy("reason").count()
               .select(F.concat(F.lit("reason:"), F.coalesce("reason", F.lit(""))).alias("metric"),
                       F.col("count").alias("row_count")))
    return totals.unionByName(reasons)


def live_rejection_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed and rejected live sales per arrival day (UTC broker day), with the rejected share.

    Watches feed quality over time: a day whose share jumps points at a
    producer fault.  Days come from each message's broker timestamp.
    """
    run = live_run(spark, data_dir)
    arrivals = tables.read_table(spark, data_dir, "sales_feed").select(
        "message_id", F.date_from_unix_date(F.floor(F.unix_seconds("published_at") / 86400).cast("int"))
        .alias("arrival_date"))
    landed = spark.read.parquet(run.raw).select("message_id")
    rejected = spark.read.parquet(run.rejects).select("message_id", F.lit(True).alias("_rejected"))
    per_day = (landed.join(arrivals, "message_id").join(rejected, "message_id", "left")
               .groupBy("arrival_date")
               .agg(F.count(F.lit(1)).alias("landed"), F.count("_rejected").alias("rejected")))
    share = F.round(F.col("rejected").cast("decimal(38,0)") * 100 / F.col("landed").cast("decimal(38,0)"), 2)
    return per_day.withColumn("rejected_pct", share.cast("double")).orderBy("arrival_date")


def reused_id_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop and day, the live sales rejected only because an id was used before: lost sales and mere copies."""
    landed = decode_sales(tables.read_table(spark, data_dir, "sales_feed"))
    return reused_ids(judge_sales(landed, keep=["message_id"], order_col="message_id"), "message_id")


def sales_message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted history sales as one JSON message each, also written to a folder sink."""
    accepted = validated_till(spark, data_dir).where(F.col("status") == "accepted")
    fields = [F.col(c) for c in SALE_COLUMNS] + [F.lit(False).alias("is_synthetic")]
    messages = accepted.select("line_no", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
                               .alias("message"))
    root = run_folder(spark, "sales-messages")
    messages.write.mode("overwrite").parquet(f"{root}/sales_messages")
    return spark.read.parquet(f"{root}/sales_messages")
