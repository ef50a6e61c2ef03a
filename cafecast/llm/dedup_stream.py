"""Exact duplicates in a stream of texts, remembered for as long as the stream lives.

The state store keeps, for each digest of a normalised text, how many texts had it and the smallest id
among them with the place of that text in the input files.  It lies on the executors' disks (RocksDB),
is backed up in the checkpoint folder and never expires.  A digest alone does not drop a text: each
text that meets a known digest is compared with the kept one in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cafecast.session import materialize, run_folder
from cafecast.streaming.common import file_stream, run_to_end

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",  # only the partitions at work take disk and memory
}


def normalised(text: Column) -> Column:
    """White space as single spaces; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _placed(docs: DataFrame, id_col: str, text_col: str, digest) -> DataFrame:
    place = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"),
                     F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return docs.select(place.alias("place"), normalised(F.col(text_col)).alias("text")).withColumn(
        "digest", digest(F.col("text")))


def track_texts(stream: DataFrame, target: str, checkpoint: str, id_col: str = "doc_id", text_col: str = "text",
                digest=sha256):
    """Start a query that writes what has become known of each digest, a folder for each batch of the stream.

    A batch that is repeated after a failure replaces its own folder.  ``stream`` must read Parquet files.
    """
    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={number}")

    known = _placed(stream, id_col, text_col, digest).groupBy("digest").agg(
        F.min("place").alias("kept"), F.count("*").alias("group_size"))
    session = stream.sparkSession
    before = {key: session.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        session.conf.set(key, value)
    try:
        return (known.writeStream.outputMode("update").foreachBatch(write)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        for key, value in before.items():
            session.conf.set(key, value) if value is not None else session.conf.unset(key)


def resolve_texts(spark: SparkSession, docs: DataFrame, known: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", digest=sha256) -> DataFrame:
    """Which of the tracked documents stay: ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    A row per row of ``docs``.  Of equal texts the one with the smallest id stays, ids that are null coming
    last, and of rows with equal ids the first in the files.  Null texts equal empty ones.  Should two
    different texts ever share a digest, the job fails rather than drop one of them.
    """
    latest = known.groupBy("digest").agg(F.max_by(F.struct("kept", "group_size"), "batch").alias("known"))
    rows = _placed(docs, id_col, text_col, digest).join(latest.select("digest", "known.*"), "digest")
    rows = materialize(spark, rows.withColumn("text", F.when(F.col("group_size") > 1, F.col("text"))), "resolved-texts")
    stays = F.struct("place.file", "place.row") == F.struct("kept.file", "kept.row")
    answer = [F.col("place.id").alias(id_col), F.col("kept.id").alias("keep_id"), "group_size", stays.alias("kept"),
              "digest"]
    hits = rows.where("group_size > 1").where(~stays).join(
        rows.where("group_size > 1").where(stays).select("digest", F.col("text").alias("kept_text")), "digest")
    same = F.when(F.col("text") == F.col("kept_text"), F.col("digest")).otherwise(
        F.raise_error(F.lit("two different texts have the same digest")))
    return rows.where(stays).select(*answer).unionByName(hits.withColumn("digest", same).select(*answer))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all documents through the duplicate tracker and tell for each one which text stays."""
    path, folder = f"{data_dir}/documents.parquet", run_folder(spark, "dedup-stream")
    run_to_end(track_texts(file_stream(spark, path), f"{folder}/known", f"{folder}/checkpoint"))
    return resolve_texts(spark, spark.read.parquet(path), spark.read.parquet(f"{folder}/known")).withColumnRenamed(
        "digest", "text_sha256")
