"""Language identification: mean subword embeddings and a linear softmax, with a calibrated rejection.

The subwords are byte runs of three to five letters inside words, hashed into buckets.  A text's vector
is the mean embedding of its subwords.  Both layers are trained by stochastic gradient descent; a part of
the sample that they do not see then sets the temperature of the softmax, so that a score is the chance of
being right, and the score below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cafecast.llm.text import fold_case, gram_counts, slices

BUCKETS = 4096
DIMENSIONS = 16
SAMPLE_ROWS = 4_000
SLICE_ROWS = 1_000
LEAST_ROWS = 100
PRECISION = 0.99
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    """``logits[b]`` is what a text made of bucket ``b`` alone would get: both layers are linear."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float


def subwords(texts: pa.Array) -> Iterator[np.ndarray]:
    """Rows of subword shares by bucket, a slice of texts at a time.  All that is no letter counts as a space."""
    letters = fold_case()
    letters[:97] = letters[123:128] = 32
    letters[65:91] = np.arange(97, 123)
    for part in slices(texts, rows=SLICE_ROWS):
        codes = letters[part.data]
        kept = np.ones(len(codes), bool)
        kept[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
        bounds = np.concatenate([[0], np.cumsum(kept)])[part.bounds]
        codes = codes[kept]
        counts = sum(gram_counts(codes, bounds, size, BUCKETS) for size in (3, 4, 5))
        yield (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def fit_language(shares: np.ndarray, answers: np.ndarray, languages: list[str], steps: int = 3_000, rate: float = 20.0,
                 seed: int = 3) -> LanguageModel:
    """Train on four fifths of the rows, with at least one of each language, and calibrate on the rest."""
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(shares))
    held, order = order[:len(order) // 5], order[len(order) // 5:]
    needed = np.isin(held, np.unique(answers, return_index=True)[1])
    held, order = held[~needed], np.concatenate([order, held[needed]])
    embeddings = draw.normal(0, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for step in range(steps if len(order) else 0):
        rows = draw.choice(order, 32)
        pace = rate * (1 - step / steps)
        hidden = shares[rows] @ embeddings
        error = _softmax(hidden @ weights + bias)
        error[np.arange(len(rows)), answers[rows]] -= 1
        error /= len(rows)
        back = shares[rows].T @ (error @ weights.T)
        weights -= pace * (hidden.T @ error)
        bias -= pace / 100 * error.sum(axis=0)
        embeddings -= pace * back
    logits = embeddings @ weights
    raw, right = shares[held] @ logits + bias, answers[held]
    heat = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(raw / t)[np.arange(len(held)), right] + 1e-12).sum() for t in heat]
    temperature = float(heat[int(np.argmin(loss))]) if len(held) else 1.0
    scores = _softmax(raw / temperature)
    # The lowest score above which at least PRECISION of the held-out predictions are right.
    best = np.argsort(-scores.max(axis=1))
    share = np.cumsum(scores[best].argmax(axis=1) == right[best]) / np.arange(1, len(best) + 1)
    good = np.flatnonzero(share >= PRECISION)
    least = float(scores[best[good[-1]]].max()) if len(good) else 1.0
    return LanguageModel(languages, logits, bias, temperature, least)


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [x.astype("<f2").tobytes() for block in subwords(batch["text"]) for x in block]
        yield pa.record_batch({"lang": batch["lang"], "shares": pa.array(rows, pa.binary())})


def _language_sample(known: DataFrame, sizes: dict[str, int], sample_rows: int) -> DataFrame:
    """Rows of each language in proportion to its size, but ``LEAST_ROWS`` or all it has where that is less."""
    total, draw = sum(sizes.values()), F.xxhash64(F.lit("sample"), "id", "text")
    limits = {x: max(LEAST_ROWS, sample_rows * n // total) for x, n in sizes.items()}
    of = lambda values: F.create_map(*(F.lit(x) for pair in values.items() for x in pair))[F.col("lang")]
    # A few more than wanted pass the hash, so that ranking them is cheap at any table size.
    bounds = {x: int(min(1.0, (1.2 * limits[x] + 50) / n) * (1 << 30)) for x, n in sizes.items()}
    passed = known.where(F.pmod(draw, F.lit(1 << 30)) < of(bounds))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(draw))
    return passed.withColumn("place", place).where(F.col("place") <= of(limits)).drop("place")


def train_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                   sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on a sample of the texts with a language, drawn by a hash and the same in every run.

    Of each language it takes at most its share of ``sample_rows``, or ``LEAST_ROWS`` if that is more, so that
    every language is learnt however rare it is.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1)), np.zeros(1), 1.0, 1.0)
    chosen = _language_sample(known, sizes, sample_rows)
    rows = chosen.repartition(16).mapInArrow(_shares, "lang string, shares binary").toPandas()
    rows = rows.sort_values(["lang", "shares"])
    languages = sorted(set(rows.lang))
    shares = np.frombuffer(b"".join(rows.shares), "<f2").reshape(-1, BUCKETS).astype(np.float32)
    return fit_language(shares, np.searchsorted(languages, rows.lang.to_numpy(str)), languages)


def _predict(model: LanguageModel):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, logits, bias, temperature, _ = model
        for batch in batches:
            found = np.concatenate([*(_softmax((x @ logits + bias) / temperature) for x in subwords(batch["text"])),
                                    np.zeros((0, len(languages)))])
            best = found.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["lettered"], pa.array(np.array(languages, object)[best], pa.string()),
                 pa.array(found.max(axis=1), pa.float64())], names=["id", "lettered", "lang_pred", "score"])
    return work


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """A row per row of ``docs``: ``id_col``, ``lang_pred``, ``score`` (the chance of being right) and ``rejected``,
    true where the score is too low to trust.  Null texts and texts without a letter are ``und``, with score 0."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    schema = rows.select("id", "lettered", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    lettered = F.col("lettered")
    return rows.mapInArrow(_predict(model), schema).select(
        F.col("id").alias(id_col), F.when(lettered, F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(lettered, F.col("score")).otherwise(0.0).alias("score"),
        (~lettered | (F.col("score") < model.least_score)).alias("rejected"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, having learnt from two thirds of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    return identify_language(docs, train_language(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
