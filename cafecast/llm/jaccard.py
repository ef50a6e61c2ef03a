"""Near copies by the Jaccard similarity of word n-grams, found through PartEnum signatures.

Two sets that reach the similarity differ in a bounded number of elements.  The hash domain is cut
into groups, enough of them that some groups must hold at most one of the differences, and each group
into parts; a signature stands for the elements of all parts of a group but one.  Whatever the one
difference is, a choice leaves it out, so two sufficiently similar sets always share signatures.
Sizes are dealt into bands first, and a set signs for every band that a larger partner may lie in.
Sets that share a signature are candidates; links are decided on the whole sets.

Signatures of few or no elements are shared by many unrelated sets.  There are more groups than needed,
so that similar sets share at least a known number of signatures, and each set leaves out fewer than that
number of its own, those with the fewest elements.  Of the shared ones some are then left in both sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from cafecast.llm.components import connected_components
from cafecast.llm.text import SPACES, find_words, mix, ragged, slices
from cafecast.session import materialize, scratch_tables

_PARTS = 2
_SPARE = 4  # one group more for this many differences
_STEP = np.uint64(0xD1342543DE82EF95)
_UNSTEP = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))
_SKETCH_BITS = 10
_SKETCH = [f"s{i}" for i in range((1 << _SKETCH_BITS) // 64)]
NEAREST = 3


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text is one n-gram, one without words has none."""
    for part in slices(texts):
        words = find_words(part, SPACES)
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            run = words.hashes[a:b]
            span = min(width, len(run))
            if not span:
                yield run
                continue
            value = np.full(len(run) - span + 1, span, np.uint64)
            for i in range(span):
                value = mix(value + run[i:i + len(value)])
            yield np.unique(value)


def size_bands(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """The bands that hold a set of ``size`` or a larger similar one: their lower edges and greatest distance."""
    low, largest = 1, size * 100 // percent
    while low <= largest:
        high = low * 3 // 2 + 1
        if high > size:
            yield low, (100 - percent) * 2 * (high - 1) // (100 + percent)
        low = high


def _all_but_one(parts: np.ndarray) -> np.ndarray:
    """For each part the sum over the other parts of its group."""
    groups = parts.reshape(-1, _PARTS)
    return (groups.sum(axis=1, dtype=parts.dtype, keepdims=True) - groups).ravel()


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """PartEnum signatures of one set.  Where sets of a band must be equal to be similar there are none."""
    found = [np.zeros(0, np.uint64)]
    for band, distance in size_bands(len(elements), percent):
        if distance:
            groups = (distance + distance // _SPARE) // 2 + 1
            shared = 2 * groups - distance  # a group's first difference leaves one signature, the next one none
            cells = ((elements >> np.uint64(8)) % np.uint64(groups * _PARTS)).astype(np.int64)
            parts = np.zeros(groups * _PARTS, np.uint64)
            np.add.at(parts, cells, elements)
            others = _all_but_one(parts)
            sizes = _all_but_one(np.bincount(cells, minlength=len(parts)))
            place = np.arange(len(parts), dtype=np.uint64)
            signed = mix(others + mix(place + np.uint64(band << 32)))
            found.append(signed[sizes >= np.partition(sizes, shared - 1)[shared - 1]])
    return np.concatenate(found)


def _digests(sets: list[np.ndarray]) -> np.ndarray:
    sums = np.array([x.sum(dtype=np.uint64) for x in sets], np.uint64)
    return mix(sums + np.array([len(x) for x in sets], np.uint64))


def _parities(elements: np.ndarray, bits: int) -> np.ndarray:
    """For each of ``2 ** bits`` hash ranges whether it holds an odd number of elements, as 64-bit words."""
    odd = np.bincount((elements >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _fingerprints(width: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [*shingle_sets(batch["text"], width)]
            sketch = np.array([_parities(x, _SKETCH_BITS) for x in sets], np.int64).reshape(len(sets), len(_SKETCH))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text_key"], pa.array([len(x) for x in sets], pa.int64()),
                 pa.array(_digests(sets).view(np.int64)), *(pa.array(x) for x in sketch.T.copy())],
                names=["id", "text_key", "size", "node", *_SKETCH])
    return work


def _signed(width: int, percent: int):
    """A row per signature; ``rank`` holds the node, in an order that differs from signature to signature."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [*shingle_sets(batch["text"], width)]
            nodes, first = np.unique(_digests(sets), return_index=True)
            signed = [signatures(sets[i], percent) for i in first]
            signature = np.concatenate([*signed, np.zeros(0, np.uint64)])
            rank = (np.repeat(nodes, [len(x) for x in signed]) ^ signature) * _STEP
            yield pa.RecordBatch.from_arrays([pa.array(signature.view(np.int64)), pa.array(rank.view(np.int64))],
                                             names=["signature", "rank"])
    return work


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by signature and rank, each further node of a signature with the signature's first node.

    Only the last row and the first of its signature are carried along, so a signature may have any number of rows.
    """
    signature = rank = leader = np.zeros(0, np.uint64)
    for batch in batches:
        signature = np.concatenate([signature[-1:], batch["signature"].to_numpy().view(np.uint64)])
        rank = np.concatenate([rank[-1:], batch["rank"].to_numpy().view(np.uint64)])
        if not len(rank):
            continue
        opens = np.ones(len(rank), bool)
        opens[1:] = signature[1:] != signature[:-1]
        new = ~opens
        new[1:] &= rank[1:] != rank[:-1]
        lead = np.maximum.accumulate(np.where(opens, np.arange(len(rank)), 0))
        carried, leader = leader[-1:], rank[lead]
        if len(carried):
            leader[lead == 0] = carried
        node, first = ((x[new] * _UNSTEP) ^ signature[new] for x in (rank, leader))
        yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (signature[new], node, first)],
                                         names=["signature", "node", "leader"])


def _whole_sets(width: int):
    """Sets with sketches of two to four bits an element (``fine``) and of half that (``coarse``)."""
    def lists(parts: list[np.ndarray]) -> pa.ListArray:
        return ragged(np.concatenate([*parts, np.zeros(0, np.int64)]), [len(x) for x in parts])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [*shingle_sets(batch["text"], width)]
            bits = [max(7, len(x).bit_length() + 1) for x in sets]
            fine, coarse = ([_parities(x, n - less) for x, n in zip(sets, bits, strict=True)] for less in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch["node"], pa.array([len(x) for x in sets], pa.int64()), lists([x.view(np.int64) for x in sets]),
                 lists(fine), lists(coarse)], names=["node", "size", "elements", "fine", "coarse"])
    return work


def _apart() -> Column:
    """In how many hash ranges the parities of the element counts of ``a`` and ``b`` differ."""
    return sum((F.bit_count(F.col(f"a.{x}").bitwiseXOR(F.col(f"b.{x}"))) for x in _SKETCH), F.lit(0))


def _may_link(percent: int) -> Column:
    """Parities of element counts differ no more than the sets do, so this holds for every linked pair."""
    return (_apart() * (100 + percent) <= (F.col("a.size") + F.col("b.size")) * (100 - percent)) & (
        F.least("a.size", "b.size") * 100 >= F.greatest("a.size", "b.size") * percent)


def _close(percent: int) -> Column:
    """Like ``_may_link``, by sketches that grow with the sets; true where the sketches cannot be compared."""
    more = F.size("left.fine") - F.size("right.fine")
    words = F.zip_with(F.when(more > 0, F.col("left.coarse")).otherwise(F.col("left.fine")),
                       F.when(more < 0, F.col("right.coarse")).otherwise(F.col("right.fine")),
                       lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(words, F.lit(0), lambda total, x: total + x)
    most = (F.col("left.size") + F.col("right.size")) * (100 - percent)
    return F.coalesce(apart * (100 + percent) <= most, F.lit(True))


def _link(spark: SparkSession, pairs: DataFrame, known: DataFrame | None, nodes: DataFrame, rows: DataFrame,
          width: int, percent: int) -> DataFrame:
    """Components of the pairs ``a, b`` of nodes whose whole sets reach the similarity, and of ``known`` links."""
    with scratch_tables(spark, "jaccard-links") as scratch:
        pairs = scratch(pairs, "candidates")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node")
        texts = rows.select("text_key", "text").dropDuplicates(["text_key"])  # before the join, so copies stay apart
        schema = "node long, size long, elements array<long>, fine array<long>, coarse array<long>"
        sets = scratch(texts.join(wanted.select("text_key", "node"), "text_key").select("node", "text").mapInArrow(
            _whole_sets(width), schema), "sets")
        sketches = sets.select("node", F.struct("size", "fine", "coarse"))
        pairs = scratch(pairs.join(sketches.toDF("a", "left"), "a").join(sketches.toDF("b", "right"), "b")
                        .where(_close(percent)).select("a", "b"), "close")  # few pairs then carry their whole sets
        left = sets.select(F.col("node").alias("a"), F.col("elements").alias("left"))
        right = sets.select(F.col("node").alias("b"), F.col("elements").alias("right"))
        common = F.size(F.array_intersect("left", "right"))
        links = (pairs.join(left, "a").join(right, "b")
                 .where(common * (100 + percent) >= (F.size("left") + F.size("right")) * percent).select("a", "b"))
        return connected_components(spark, links if known is None else links.unionByName(known))


def jaccard_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   width: int = 5, percent: int = 80) -> DataFrame:
    """Group texts that are linked by a chain of similar pairs.

    Returns a row per row of ``docs``: ``id_col``, ``n_shingles`` (distinct word n-grams; 0 for null texts
    and texts without words, which are similar to nothing) and ``component_id``, the smallest id of the
    group.  Rows with equal ids or texts stay separate rows; null ids never name a group with other ids.

    Texts with equal sets form one node, so copies cost nothing further.  Each node is first linked with
    the nearest of the first nodes of its signatures, which joins most of a large group; only pairs that
    still lie in different groups are then compared, so a group of copies is never expanded into its pairs
    and no link between groups is lost.  Nodes are 64-bit digests of their sets.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    schema = StructType(rows.select("id", "text_key").schema.fields)
    for name in ("size", "node", *_SKETCH):
        schema = schema.add(name, LongType())
    prints = materialize(spark, rows.mapInArrow(_fingerprints(width), schema), "fingerprints")

    with scratch_tables(spark, "jaccard") as scratch:
        signed = rows.select("text").mapInArrow(_signed(width, percent), "signature long, rank long")
        shared = scratch(signed.repartition("signature").sortWithinPartitions("signature", "rank").mapInArrow(
            _shared, "signature long, node long, leader long"), "shared-signatures")
        members = shared.select("signature", "node").unionByName(
            shared.select("signature", F.col("leader").alias("node")).distinct())
        nodes = scratch(prints.select("node", "size", *_SKETCH, "text_key").join(
            members.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]), "nodes")

        nearest = Window.partitionBy("a.node").orderBy("apart", "b.node")
        first = (shared.select("node", "leader").distinct().alias("p")
                 .join(nodes.alias("a"), F.col("p.node") == F.col("a.node"))
                 .join(nodes.alias("b"), F.col("p.leader") == F.col("b.node")).where(_may_link(percent))
                 .withColumn("apart", _apart())
                 .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= NEAREST)
                 .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))
        groups = _link(spark, first, None, nodes, rows, width, percent)

        placed = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        mixed = placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        placed = scratch(placed.join(mixed.where("low < high").select("signature"), "signature", "left_semi")
                         .join(nodes.drop("text_key"), "node"), "unsettled")
        rest = (placed.alias("a").join(placed.alias("b"), (F.col("a.signature") == F.col("b.signature"))
                                       & (F.col("a.node") < F.col("b.node"))
                                       & (F.col("a.component") != F.col("b.component")) & _may_link(percent))
                .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())
        groups = _link(spark, rest, groups.select(F.col("node").alias("a"), F.col("component").alias("b")),
                       nodes, rows, width, percent)

    named = (prints.where("size > 0").groupBy("node").agg(F.min("id").alias("id")).join(groups, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(least, "component").select("node", "component_id")
    return prints.join(named, "node", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.coalesce("component_id", "id")).otherwise(F.col("id")).alias("component_id"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents of which nine tenths of the distinct three-word shingles agree."""
    return jaccard_groups(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), width=3, percent=90)
