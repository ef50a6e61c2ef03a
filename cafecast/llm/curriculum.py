"""Mixing of sources whose weights change in the course of training, each from easy documents to hard ones.

Each source has a weight at the start of training and one at its end, and a straight line between.  The
mean weight decides how many words of the source are taken, and the line decides when: a document stands
where the words that the schedule has asked of its source reach the words of the documents before it.
Those before it are the easier ones; unless told otherwise, short documents count as easy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cafecast.session import materialize

MAX_EPOCHS = 3
RAMP = 0.5
SEED = 17
_BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """Words between white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def length_grade(size: Column) -> Column:
    """Difficulty by length: four grades for each doubling of the words."""
    return F.floor(4 * F.log2(size + 1)).cast("int")


def source_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Share the words of all sources among them by weight, none being asked for over ``max_epochs`` times its own.

    ``sources`` has one row per source with ``source_size`` and ``weight``; adds ``target``.  What a source
    cannot give is shared among the others by weight.  A source of weight 0 gets nothing.  Taken in the order
    in which rising shares reach their limit, a source is at its limit exactly if an equal share of what
    the sources before it leave would be above it, so one pass over the sources settles all targets.
    """
    limit, weight = F.col("source_size") * max_epochs, F.col("weight")
    order = Window.orderBy(F.coalesce(F.try_divide(limit, weight), F.lit(float("inf"))), "source")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    ranked = sources.select("*", F.row_number().over(order).alias("_rank"),
                            F.try_divide(left, F.sum(weight).over(onward)).alias("_level"))
    below = F.col("_level") * weight < limit
    level = F.min(F.when(below, F.struct("_rank", "_level"))).over(Window.partitionBy())["_level"]
    return ranked.withColumn("target", F.coalesce(F.when(below, level * weight).otherwise(limit), F.lit(0)).cast(
        "double")).drop("_rank", "_level")


def _closing_documents(placed: DataFrame) -> DataFrame:
    """Documents whose use once more or less brings their source closer to its target.

    One document of each length can change, so a source needs no more than a short list: from long to short,
    those that fit into what is left of the gap do.  Returns ``source``, ``at`` (the words before the document)
    and ``step`` (1 or -1).
    """
    in_last_pass = F.col("uses") > F.floor(F.try_divide("target", "source_size"))
    lists = placed.where("size > 0 and target > 0").groupBy(
        "source", "target", in_last_pass.alias("last"), length_grade(F.col("size")).alias("length")).agg(
        F.sum(F.col("size") * F.col("uses")).alias("taken"), F.min(F.struct("first", "size")).alias("one")).groupBy(
        "source", "target").agg(F.sum("taken").alias("taken"), F.collect_list(F.struct("last", "one")).alias("some"))
    gap = F.col("target") - F.col("taken")
    fits = F.transform(F.filter("some", lambda x: x["last"] == (gap < 0)), lambda x: F.struct(
        x["one"]["size"].alias("size"), x["one"]["first"].alias("at")))
    chosen = F.aggregate(
        F.sort_array(fits, asc=False), F.struct(F.abs(gap).alias("left"), F.array().cast("array<long>").alias("at")),
        lambda so_far, x: F.when(x["size"] <= so_far["left"], F.struct(
            (so_far["left"] - x["size"]).alias("left"), F.concat(so_far["at"], F.array(x["at"])).alias("at"))).otherwise(so_far))
    return lists.select("source", F.explode(chosen["at"]).alias("at"), F.signum(gap).cast("int").alias("step"))


def mix_sources(docs: DataFrame, schedule: DataFrame, size_col: str, source_col: str = "source",
                max_epochs: int = MAX_EPOCHS, seed: int = SEED, grade_col: str | None = None) -> DataFrame:
    """Decide how often and where in training each document is used.

    ``schedule`` has ``source``, ``start_weight`` and ``end_weight``, not negative, a row per source (null is
    a source like others); sources without a row are not used.  Returns a row per row of ``docs``: ``doc``, a
    struct of its columns; ``size``, ``source_size``, ``target`` (words asked of its source); ``taken``, its
    words times its uses; and ``positions``, for each use the part of training before it, from 0 to 1.

    Documents of a source are used whole, again and again until its target is met; a hash of their columns
    draws those that the last pass still takes, and equal rows stay separate documents.  A few more or less of
    them close most of the gap that whole documents leave to the target of a small source.  Each pass goes from
    easy to hard: by ``grade_col``, a difficulty in at most some hundred whole numbers (null is easiest), or
    by length without it; the hash orders documents of a grade.  Running sums go over hash buckets first, so
    that no task holds a source, and then within a bucket.
    """
    size = F.coalesce(docs[size_col], F.lit(0)).cast("long")
    grade = F.coalesce(docs[grade_col].cast("int"), F.lit(-2**31)) if grade_col else length_grade(size)
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"),
                       docs[source_col].alias("source"), size.alias("size"), grade.alias("grade"),
                       F.xxhash64(F.lit(seed), *(docs[f"`{c}`"] for c in docs.columns)).alias("draw"))
    rows = rows.withColumn("bucket", F.shiftright("draw", 64 - _BUCKET_BITS))
    cells = rows.groupBy("source", "bucket", "grade").agg(F.sum("size").alias("cell_size"))
    easier = Window.partitionBy("source").orderBy("grade").rowsBetween(Window.unboundedPreceding, -1)
    grades = cells.groupBy("source", "grade").agg(F.sum("cell_size").alias("grade_size")).withColumn(
        "easier", F.coalesce(F.sum("grade_size").over(easier), F.lit(0)))
    sources = grades.groupBy("source").agg(F.sum("grade_size").alias("source_size")).alias("s").join(
        schedule.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source"))).select(
        "s.*", "start_weight", "end_weight", ((F.col("start_weight") + F.col("end_weight")) / 2).alias("weight"))
    everywhere = Window.partitionBy()
    targets = source_targets(sources, max_epochs).withColumn("pace", F.try_divide(
        F.sum(F.col("target") * F.try_divide("start_weight", "weight")).over(everywhere),
        F.sum("target").over(everywhere)))
    buckets = cells.alias("c").join(grades.alias("g"), F.col("c.source").eqNullSafe(F.col("g.source"))
                                    & (F.col("c.grade") == F.col("g.grade"))).groupBy("c.source", "bucket").agg(
        F.sum("cell_size").alias("bucket_size"),
        F.map_from_entries(F.collect_list(F.struct("c.grade", F.struct("easier", "grade_size")))).alias("grades"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.withColumn("offset", F.coalesce(F.sum("bucket_size").over(before), F.lit(0))).alias("b").join(
        targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")), "left").select(
        "b.*", "source_size", "target", "start_weight", "end_weight", "pace")

    within = Window.partitionBy("r.source", "r.bucket").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.alias("r").join(offsets.alias("o"), F.col("r.source").eqNullSafe(F.col("o.source"))
                                  & (F.col("r.bucket") == F.col("o.bucket"))).select(
        "r.*", "offset", "source_size", "target", "start_weight", "end_weight", "pace",
        F.col("grades")[F.col("grade")].alias("among")).withColumn(
        "first", F.col("offset") + F.coalesce(F.sum("size").over(within), F.lit(0)))
    uses = F.ceil(F.try_divide(F.col("target") - F.col("first") - F.col("size") / 2, F.col("source_size")))
    placed = placed.withColumn("uses", F.greatest(F.coalesce(uses, F.lit(0)), F.lit(0)).cast("int"))
    changed = F.col("o.source").eqNullSafe(F.col("x.source")) & (F.col("first") == F.col("x.at")) & (F.col("size") > 0)
    placed = placed.alias("o").join(F.broadcast(_closing_documents(placed)).alias("x"), changed, "left").select(
        "o.*", (F.col("uses") + F.coalesce("x.step", F.lit(0))).alias("n_uses"))

    def position(use: Column) -> Column:
        """The part of training that is over when the schedule has asked for the words before this use."""
        start, end, whole = F.col("start_weight"), F.col("end_weight"), F.col("source_size")
        asked = F.least(F.col("target") - use * whole, whole)  # words of this pass
        words = F.col("among.easier") * asked / whole + F.col("among.grade_size") * F.least("first", asked) / whole
        share = F.least((use * whole + words) / F.col("target"), F.lit(1.0))
        root = F.sqrt(start * start + (end * end - start * start) * share)
        time = F.coalesce(F.try_divide((start + end) * share, start + root), F.lit(0.0))
        return F.col("pace") * time + (1 - F.col("pace")) * time * time

    return placed.select(
        "doc", "size", "source_size", "target", (F.col("size") * F.col("n_uses")).alias("taken"),
        F.when(F.col("n_uses") > 0, F.transform(F.sequence(F.lit(0), F.col("n_uses") - 1), position))
        .otherwise(F.array().cast("array<double>")).alias("positions"))


def rising_schedule(docs: DataFrame, source_col: str = "source", ramp: float = RAMP) -> DataFrame:
    """Weights 1, 2, 3 and again for the sources in code-point order, null last.

    Sources of weight 1 fade out by ``ramp`` towards the end of training, and those of weight 3 come in.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = (F.row_number().over(order) - 1) % 3 + 1
    return docs.select(docs[source_col].alias("source")).distinct().select(
        "source", (weight * (1 - (weight - 2) * ramp)).alias("start_weight"),
        (weight * (1 + (weight - 2) * ramp)).alias("end_weight"))


def in_training_order(mixed: DataFrame) -> DataFrame:
    """The documents of ``mix_sources``, once for each use, sorted by position over all partitions."""
    used = mixed.select("doc", F.explode("positions").alias("position"))
    return used.repartitionByRange("position").sortWithinPartitions("position").select("doc.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document the mix of all sources takes, and where in training it stands."""
    docs = materialize(spark, spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "source", word_count(F.col("text")).alias("words")), "document-sizes")
    return mix_sources(docs, rising_schedule(docs), "words").select(
        "doc.doc_id", "size", "source_size", "target", "taken", "positions")
