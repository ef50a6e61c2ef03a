"""A text-quality score learnt from trusted good texts and unlabelled ones.

A linear model over hashed byte pairs and a few measures of repetition minimises the non-negative
unbiased risk: good texts stand for the positive class, and the negative class is what remains of the
unlabelled texts once the expected share of positives is taken out.  Where that remainder turns negative,
the model has begun to fit single texts, and the step goes back instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cafecast.llm.learn import Adam, hash_sample
from cafecast.llm.text import SPACES, find_words, gram_counts, slices

BUCKETS = 1024
FEATURES = BUCKETS + 34
SAMPLE_ROWS = 6_000
SLICE_BYTES, SLICE_ROWS = 1 << 19, 2_000
THRESHOLD = 0.3


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Rows of features of texts, a slice at a time: byte pairs, repeated words, symbols and case."""
    for part in slices(texts, SLICE_BYTES, SLICE_ROWS):
        count = len(part.bounds) - 1
        size = np.maximum(np.diff(part.bounds), 1)[:, None]
        pairs = gram_counts(part.data, part.bounds, 2, BUCKETS)
        words = find_words(part, SPACES)
        text = np.repeat(np.arange(count), np.diff(words.first))
        n = np.maximum(np.diff(words.first), 1)
        same = np.zeros(len(text), bool)
        same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
        fresh = [len(np.unique(words.hashes[a:b])) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        where = np.repeat(np.arange(count), np.diff(part.bounds))
        kinds = [np.bincount(where[(part.data >= a) & (part.data <= b)], minlength=count)
                 for a, b in ((65, 90), (33, 47), (91, 96), (123, 126), (48, 57), (10, 10))]
        shape = np.stack([np.bincount(text[same], minlength=count) / n, np.array(fresh) / n,
                          *(x / size[:, 0] for x in kinds), np.log1p(n) / 10, np.diff(part.bounds) / n / 20], axis=1)
        steps = [shape[:, :8] > x for x in (0.02, 0.1, 0.4)]
        yield np.concatenate([np.sqrt(pairs / size), shape, *steps], axis=1).astype(np.float32)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [x.astype("<f2").tobytes() for block in features(batch["text"]) for x in block]
        yield pa.record_batch({"trusted": batch["trusted"], "features": pa.array(rows, pa.binary())})


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _training_rows(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The half-precision features of the trusted and of the other texts, each in ascending order of their bytes."""
    table = rows.toArrow()
    order = pc.sort_indices(table, [("trusted", "ascending"), ("features", "ascending")]).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    found = np.empty((len(order), FEATURES), "<f2")
    first = 0
    for chunk in table["features"].chunks:
        found[place[first:first + len(chunk)]] = np.frombuffer(b"".join(chunk.to_pylist()), "<f2").reshape(-1, FEATURES)
        first += len(chunk)
    others = len(order) - (pc.sum(table["trusted"]).as_py() or 0)
    return found[others:], found[:others]


def _mean_and_scale(rows: np.ndarray, columns: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Of each column; only ``columns`` of them are held in single precision at a time."""
    blocks = (rows[:, i:i + columns].astype(np.float32) for i in range(0, rows.shape[1], columns))
    means, scales = zip(*((x.mean(axis=0), x.std(axis=0) + 1e-2) for x in blocks), strict=True)
    return np.concatenate(means), np.concatenate(scales)


def _scaled(rows: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Scaled features in single precision and a last column of ones, without copies on the way."""
    out = np.ones((len(rows), rows.shape[1] + 1), np.float32)
    out[:, :-1] = rows
    out[:, :-1] -= mean
    out[:, :-1] /= scale
    return out


def fit_quality(positive: np.ndarray, unlabelled: np.ndarray, prior: float, epochs: int = 60,
                rate: float = 0.02, seed: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimise the non-negative unbiased risk with the logistic loss; ``prior`` is the share of good texts
    among the unlabelled.  Returns the mean and scale of the features and the weights, the bias last.

    Each epoch shuffles row numbers, not rows, so the driver holds one scaled copy of the samples."""
    draw = np.random.default_rng(seed)
    mean, scale = _mean_and_scale(unlabelled)
    positives, others = (_scaled(x, mean, scale) for x in (positive, unlabelled))
    good, mixed = np.arange(len(positive)), np.arange(len(unlabelled))
    weights = np.zeros(len(mean) + 1, np.float32)
    adam = Adam([weights], rate)
    for _ in range(epochs):
        good, mixed = good[draw.permutation(len(good))], mixed[draw.permutation(len(mixed))]
        parts = max(1, len(mixed) // 256)
        for p, u in zip(np.array_split(good, parts), np.array_split(mixed, parts), strict=True):
            if not len(p) or not len(u):
                continue
            p, u = positives[p], others[u]
            at_p, at_u = p @ weights, u @ weights
            rest = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
            as_positive = -prior * (p.T @ _sigmoid(-at_p)) / len(p)
            as_negative = (u.T @ _sigmoid(at_u)) / len(u) - prior * (p.T @ _sigmoid(at_p)) / len(p)
            adam.step([(as_positive + as_negative if rest >= 0 else -as_negative) + 1e-4 * weights])
    return mean, scale, weights


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, seed: int = 5) -> float:
    """The share of good texts among the unlabelled, from these two samples alone.

    A logistic model learns on one half of each to tell them apart.  Above any score there are at least
    ``share`` times as many of the unlabelled texts as of the trusted ones, and just as many where no other text
    comes as high.  So the share is the least such ratio on the other halves, among scores that half the
    trusted texts reach.
    """
    draw = np.random.default_rng(seed)
    good, mixed = draw.permutation(len(positive)), draw.permutation(len(unlabelled))
    x = np.concatenate([positive[good[::2]], unlabelled[mixed[::2]]])
    mean, scale = _mean_and_scale(x)
    first = np.arange(len(x)) < len(good[::2])
    share = np.where(first, 0.5 / first.sum(), 0.5 / (~first).sum()).astype(np.float32)
    x, weights = x.astype(np.float32), np.zeros(x.shape[1] + 1, np.float32)
    x -= mean
    x /= scale
    adam = Adam([weights], 0.01)
    for _ in range(150):
        off = (_sigmoid(x @ weights[:-1] + weights[-1]) - first) * share
        adam.step([np.append(x.T @ off, off.sum()) + 1e-3 * weights])
    trusted, others = (np.sort((part[rows[1::2]] - mean) / scale @ weights[:-1])
                       for part, rows in ((positive, good), (unlabelled, mixed)))
    if not len(trusted) or not len(others):
        return 0.5
    below = np.arange(len(trusted) // 2 + 1)
    above = 1 - np.searchsorted(others, trusted[below]) / len(others)
    return float(min(1.0, (above / (1 - below / len(trusted))).min()))


def _score(model: tuple[np.ndarray, np.ndarray, np.ndarray]):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, scale, weights = model
        for batch in batches:
            found = [_sigmoid((x - mean) / scale @ weights[:-1] + weights[-1]) for x in features(batch["text"])]
            scores = pa.array(np.concatenate([*found, np.zeros(0)]), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], names=[*batch.schema.names[:-1], "score"])
    return work


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> tuple:
    """Fit the score on at most ``sample_rows`` trusted texts (label 1) and as many unlabelled ones.

    The share of good texts among the unlabelled is estimated by that among the labelled, which no other
    use is made of; where only trusted texts are labelled, by comparing both samples.  Both samples are spread evenly over their rows.  Without trusted texts there is
    nothing to learn from, and every text scores one half.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marks = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.max(label_col).alias("label"))
    known = marks.join(texts.select("id").distinct(), "id", "left_semi")
    prior = known.agg(F.avg("label")).first()[0]
    trusted = hash_sample(known.where("label = 1"), ["id"], sample_rows).select("id")
    sample = texts.join(trusted, "id").select("text", F.lit(True).alias("trusted")).unionByName(
        hash_sample(texts, ["id"], sample_rows).select("text", F.lit(False).alias("trusted")))
    positive, unlabelled = _training_rows(
        sample.repartition(16).mapInArrow(_feature_rows, "trusted boolean, features binary"))
    if not len(positive) or not len(unlabelled):
        return np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES + 1)
    return fit_quality(positive, unlabelled, prior if prior < 1 else estimate_prior(positive, unlabelled))


def score_quality(docs: DataFrame, model: tuple, text_col: str = "text") -> DataFrame:
    """A row per row of ``docs``: ``doc``, a struct of its columns, and ``score``, from 0 to 1.

    Null and empty texts are scored alike, by features that are all zero.
    """
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"), docs[text_col].alias("text"))
    return rows.mapInArrow(_score(model), rows.select("doc", F.lit(0.0).alias("score")).schema)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, having learnt from four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    model = train_quality(docs.where(~held_out), labels)
    rows = docs.select("doc_id", "text")
    scored = rows.select("doc_id", "text").mapInArrow(_score(model), "doc_id long, score double")
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
