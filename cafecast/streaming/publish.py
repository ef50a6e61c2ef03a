"""Publishing rows as one UTF-8 JSON message each, to Kafka or to a folder of JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cafecast.streaming.common import start


def to_messages(df: DataFrame, key: str | None = None) -> DataFrame:
    """One ``value`` per row: the row as a JSON object, nulls written as JSON null."""
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    cols = [value.alias("value")]
    if key:
        cols.insert(0, F.col(key).cast("string").alias("key"))
    return df.select(*cols)


def publish_stream(df: DataFrame, checkpoint: str, kafka_servers: str | None = None, topic: str | None = None,
                   folder: str | None = None, available_now: bool = True):
    """Start a stream writing each row as a JSON message to a Kafka topic or a text folder."""
    messages = to_messages(df)
    if kafka_servers:
        writer = (messages.writeStream.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
                  .option("topic", topic))
    else:
        writer = messages.writeStream.format("text").option("path", folder)
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def log_stream(messages: DataFrame, folder: str, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None):
    """Start a stream that appends messages to a folder of Parquet files, which other streams can follow."""
    writer = messages.writeStream.format("parquet").option("path", folder).queryName("message_log")
    return start(writer, checkpoint, available_now, processing_time)
