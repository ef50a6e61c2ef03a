"""Whitening of embeddings: directions without correlation and with unit variance, strongest first.

Vectors are made whole numbers, so that equal ones can be grouped exactly.  Each distinct vector then enters
the covariance once, weighted by how often it occurs (or by one), is whitened once, and is joined
back to its rows.  Tasks centre vectors by the exact mean before they multiply them, and hand on one matrix
each; the driver only sees the sums of a few tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cafecast.session import materialize

SUMMING_TASKS = 16
HOT_SHARES = 200  # a vector with more than this fraction of all rows has its rows spread over several tasks
NO_VARIANCE = 1e-12


def whole_numbers(vector: Column, scale: float = 1024.0, offset: int = 100_000) -> Column:
    """Each entry as ``floor(scale * entry) + offset``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + F.lit(offset))


def is_finite(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf"))), F.lit(False))


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _sum_over(spark: SparkSession, rows: DataFrame, term: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum of ``term`` over all batches of ``rows``, added up within tasks and then by a few tasks."""
    dtype = np.int64 if kind == "long" else np.float64

    def add(terms: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for t in terms:
            total = t if total is None else total + t
        if total is not None:
            yield pa.record_batch({"total": pa.array([total.ravel()], pa.list_(pa.from_numpy_dtype(dtype)))})

    schema = f"total array<{kind}>"
    partial = rows.mapInArrow(lambda batches: add(term(b) for b in batches if b.num_rows), schema)
    few = partial.repartition(SUMMING_TASKS).mapInArrow(
        lambda batches: add(_matrix(b["total"], dtype).sum(axis=0) for b in batches if b.num_rows), schema)
    totals = [np.array(r["total"], dtype) for r in few.collect()]
    return sum(totals) if totals else None


def _deviation(batch: pa.RecordBatch, n: int, sums: np.ndarray) -> np.ndarray:
    """n times each vector's difference to the mean, exactly."""
    return _matrix(batch["x"], np.int64) * n - sums


def _squared_length(off: np.ndarray) -> pa.Array:
    """The exact sum of squares per row; null where it exceeds 64 bits."""
    most = int(np.abs(off).max(initial=0))
    if most * most * off.shape[1] < 1 << 63:
        return pa.array((off * off).sum(axis=1))
    exact = (off.astype(object) ** 2).sum(axis=1)
    return pa.array([int(v) if v < 1 << 63 else None for v in exact], pa.int64())


def _covariance(spark: SparkSession, rows: DataFrame, centred: Callable[[pa.RecordBatch], np.ndarray], n: int) -> np.ndarray:
    def term(batch: pa.RecordBatch) -> np.ndarray:
        off = centred(batch)
        return off.T @ (off * batch["weight"].to_numpy()[:, None])

    total = _sum_over(spark, rows, term, "double")
    return total.reshape(int(len(total) ** 0.5), -1) / n


def whiten(spark: SparkSession, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "x", components: int = 8,
           by_count: bool = True) -> DataFrame:
    """Whiten vectors of whole numbers along their ``components`` strongest principal directions.

    The fit weighs each distinct vector by its rows, or all alike unless ``by_count``.  Null vectors, and
    vectors shorter than the longest, are left out.  Rows with equal ids stay rows of their own.

    Returns a row per vector and component (from 1 on): ``id_col``, ``component``, ``n`` (sum of weights),
    ``deviation`` (squared length of n times the difference to the mean, null beyond 64 bits), ``whitened`` (null
    for a direction without variance), ``explained`` (share of the variance) and ``identity_error``, how far the
    covariance of all whitened vectors is from the identity.  Without vectors there are no rows.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("x"))
    kind = rows.schema["id"].dataType.simpleString()
    size = rows.agg(F.max(F.size("x"))).first()[0] or 0
    if size <= 0:
        return spark.createDataFrame([], f"`{id_col}` {kind}, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    rows = rows.where(F.size("x") == size).withColumn("key", F.unhex(F.sha2(F.array_join("x", ","), 256)))
    weight = F.count(F.lit(1)) if by_count else F.lit(1).cast("long")
    distinct = materialize(spark, rows.groupBy("key").agg(
        F.any_value("x").alias("x"), weight.alias("weight"), F.count(F.lit(1)).alias("rows")), "distinct-vectors")

    def weighted_sums(batch: pa.RecordBatch) -> np.ndarray:
        weights = batch["weight"].to_numpy()
        return np.append(weights.sum(), weights @ _matrix(batch["x"], np.int64))

    n, *sums = map(int, _sum_over(spark, distinct, weighted_sums, "long"))
    sums = np.array(sums, np.int64)
    covariance = _covariance(spark, distinct, lambda b: _deviation(b, n, sums) / n, n)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    directions = directions * np.where(directions[np.abs(directions).argmax(axis=0), np.arange(len(values))] < 0, -1.0, 1.0)
    there = values > NO_VARIANCE * max(float(np.trace(covariance)), NO_VARIANCE)
    scaled = directions[:, there] / np.sqrt(values[there])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            off = _deviation(b, n, sums)
            white = (off / n) @ scaled
            offsets = pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [b["key"], b["weight"], b["rows"], _squared_length(off), pa.ListArray.from_arrays(offsets, pa.array(white.ravel()))],
                ["key", "weight", "rows", "deviation", "x"])

    white = materialize(spark, distinct.mapInArrow(
        apply, "key binary, weight long, rows long, deviation long, x array<double>"), "whitened-vectors")
    error = None
    if there.any():
        means = _sum_over(spark, white, lambda b: b["weight"].to_numpy() @ _matrix(b["x"], np.float64), "double") / n
        found = _covariance(spark, white, lambda b: _matrix(b["x"], np.float64) - means, n)
        error = float(np.abs(found - np.eye(len(found))).max())

    # Rows of a frequent vector are dealt over copies of it; there are at most HOT_SHARES such vectors.
    copies = F.floor(F.col("rows") * HOT_SHARES / F.lit(white.agg(F.sum("rows")).first()[0])).cast("int") + 1
    spread = white.withColumn("copies", copies)
    hot = F.broadcast(spread.where("copies > 1").select("key", "copies"))
    dealt = rows.select("id", "key", F.monotonically_increasing_id().alias("row")).join(hot, "key", "left").select(
        "id", "key", F.pmod(F.xxhash64("row"), F.coalesce("copies", F.lit(1))).cast("int").alias("copy"))
    copied = spread.select("key", "deviation", "x", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    shares = values / np.trace(covariance) if there.any() else np.zeros(len(values))
    parts = F.explode(F.array(*[F.struct(F.lit(i + 1).alias("component"), F.get("x", F.lit(i)).alias("whitened"),
                                         F.lit(float(share)).alias("explained")) for i, share in enumerate(shares)]))
    return dealt.join(copied, ["key", "copy"]).select("id", "deviation", parts.alias("part")).select(
        F.col("id").alias(id_col), "part.component", F.lit(n).cast("long").alias("n"), "deviation", "part.whitened",
        "part.explained", F.lit(error).cast("double").alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable embeddings along their eight strongest directions."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(is_finite(F.col("embedding")))
    return whiten(spark, embeddings.select("vec_id", whole_numbers(F.col("embedding")).alias("x")))
