"""Shared pieces of the streaming jobs: sources, triggers and batch folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cafecast.session import scratch_tables
from cafecast.sources import tables


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                schema: StructType | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` (a file or a folder), with the schema of the data unless given."""
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    source = path.rstrip("/")
    if not _is_dir(spark, source):
        # A single file: stream it through a glob that matches only that file, so
        # partition discovery starts at its folder rather than at the file.
        reader = reader.option("basePath", source.rsplit("/", 1)[0])
        source = f"{source[:-1]}[{source[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def arrival_number(timestamp: Column, partition: Column, offset: Column) -> Column:
    """One number that orders messages by broker time, then partition, then offset."""
    digits = F.format_string("%015d%06d%015d", F.unix_millis(timestamp), partition, offset)
    return digits.cast("decimal(38,0)")


def kafka_stream(spark: SparkSession, servers: str, topic: str, max_offsets: int | None = None) -> DataFrame:
    """Stream a Kafka topic from the earliest offset on first start, as the feed tables' columns."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets))
    return reader.load().select(
        arrival_number(F.col("timestamp"), F.col("partition"), F.col("offset")).alias("message_id"),
        F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("published_at"), F.col("value").cast("string").alias("payload"))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def folder_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def write_batch(df: DataFrame, path: str, batch_id: int) -> str:
    """Write the rows of a batch to its own folder once, and return the folder.

    A replayed batch has the same rows, so a complete folder stays as it is: files written anew
    would be new rows to the streams that read them.  Tables and checkpoint belong together.
    """
    folder = batch_folder(path, batch_id)
    if not folder_exists(df.sparkSession, f"{folder}/_SUCCESS"):
        df.write.mode("overwrite").parquet(folder)
    return folder


def upsert_batch(batch: DataFrame, path: str, keys: list[str]) -> None:
    """Replace the rows of a keyed table whose keys a batch holds; a replayed batch changes nothing.

    The batch is written once first, so that its streaming state is computed only once.
    """
    with scratch_tables(batch.sparkSession, "stream-changes") as scratch:
        tables.upsert(batch.sparkSession, scratch(batch, "changes"), path, keys)


def run_to_end(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its source, surfacing any failure."""
    if not query.awaitTermination(timeout_s) and query.isActive:
        query.stop()
        raise TimeoutError(f"stream {query.name} did not end within {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()


def start(df_writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = df_writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
