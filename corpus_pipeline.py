"""From raw documents to token shards: quality, near copies, benchmark passages, source mix, token ids.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps, in the columns of ``docs``; the
last one returns where each document lies in the token shards.  Between stages the documents are written
as Parquet and read again, so a lost executor costs no more than the stage it worked on.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cafecast.llm.contamination import benchmark_passages, is_contaminated
from cafecast.llm.curriculum import in_training_order, mix_sources, rising_schedule, word_count
from cafecast.llm.jaccard import jaccard_groups
from cafecast.llm.quality import THRESHOLD, score_quality, train_quality
from cafecast.llm.tokens import read_token_shards, write_token_shards
from cafecast.session import materialize, run_folder

PLACE = ("_metadata.file_path", "_metadata.row_index")


def _in_files(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` as rows of Parquet files, whose places tell equal rows apart."""
    try:
        docs.select(*PLACE)
    except AnalysisException:
        return materialize(spark, docs, "documents")
    return docs


def _whole(docs: DataFrame) -> Column:
    return F.struct(*(docs[f"`{c}`"] for c in docs.columns))


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality score, learnt from the labels table, rejects."""
    model = train_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, model).where(F.col("score") >= THRESHOLD).select("doc.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by four fifths of their five-word shingles keep the one with the smallest id."""
    docs = _in_files(spark, docs)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *PLACE)
    groups = jaccard_groups(spark, docs.select(place.alias("place"), "text"), id_col="place", width=5, percent=80)
    stay = groups.where("place = component_id").select(F.col("place.file_path").alias("_file"),
                                                       F.col("place.row_index").alias("_row"))
    rows = docs.select(_whole(docs).alias("doc"), F.col(PLACE[0]).alias("_file"), F.col(PLACE[1]).alias("_row"))
    return rows.join(stay, ["_file", "_row"], "left_semi").select("doc.*")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are passages of benchmark items."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = benchmark_passages(spark, docs.select(_whole(docs).alias("doc"), "text"), benchmark, id_col="doc")
    return found.where(~is_contaminated()).select("doc.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Use each source as often and as late in training as its weights ask, a row for each use, in that order."""
    sized = docs.select(_whole(docs).alias("doc"), "source", word_count(F.col("text")).alias("words"))
    return in_training_order(mix_sources(sized, rising_schedule(docs), "words")).select("doc.*")


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as shards, in the order of their files and rows."""
    docs = _in_files(spark, docs)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_shards(write_token_shards(spark, docs, tokenizer, run_folder(spark, "tokens"),
                                                order=[F.col(x) for x in PLACE]))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("mixing sources to target weights", mix_by_source),
    ("token-ID output", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents table through all stages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(spark, stage(spark, docs, data_dir), "corpus")
    return STAGES[-1][1](spark, docs, data_dir)
