"""The prefix trie of conversations: which first turns they share, and what sharing them saves.

Every distinct sequence of first turns is a node.  Conversations are sorted by their turns over range
partitions, so all members of a node follow each other, and a node lies within one partition unless it is
a prefix of one of the splitters between partitions.  The trie of these splitter paths, the skeleton, is
broadcast: each partition finishes all other nodes by itself and hands over partial sums for the skeleton's,
which are then added up.  Equal conversations are told apart by their ids, so even a group of copies is
spread over partitions.

A task sees digests of turns, 16 bytes each, and never their texts.  A conversation's digests have to fit one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cafecast.session import materialize

DIGEST = 16
SHARD_TURNS = 1 << 19
SAMPLES_PER_SHARD = 32
PIECE_IDS = 1000  # ids of one row, where those of a skeleton node are passed on

_PARTS = ("id long, depth long, parent_id long, n_convs long, n_children long, n_leaves long, saved long, ends string, "
          "node long, parent_node long, size long, shard long, piece long")


def turn_sequences(turns: DataFrame, conversations: DataFrame | None, id_col: str, size: Column) -> DataFrame:
    """Per conversation the digests of its turns, joined in order, and the size of each turn."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat_ws(":", F.octet_length(role), role, text))
    steps = turns.select(F.col(id_col).cast("long").alias("id"), F.struct("turn", digest.alias("digest"), size.alias("size")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select(F.col(id_col).cast("long").alias("id")), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("step")).alias("steps")
    return steps.where("id is not null").groupBy("id").agg(ordered).select(
        "id", F.unhex(F.array_join("steps.digest", "")).alias("path"), F.col("steps.size").alias("sizes"))


def choose_splitters(sequences: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """Conversations that cut the sorted table into about ``shards`` parts with equally many turns."""
    count = max(1, sequences.count())
    sample = sequences.where(F.pmod(F.xxhash64("id"), F.lit(count)) < SAMPLES_PER_SHARD * shards)
    found = sorted((bytes(r["path"]), r["id"]) for r in sample.select("path", "id").collect())
    if not found:
        return []
    weight = np.cumsum([len(path) // DIGEST + 1 for path, _ in found])
    cuts = np.searchsorted(weight, weight[-1] * np.arange(1, shards) / shards)
    return [found[i] for i in np.unique(cuts)]


def build_skeleton(paths: list[bytes]) -> dict[tuple[int, bytes], int]:
    """The trie of some paths, as numbers of the nodes by parent and last turn; the root is 0 and parents come first."""
    nodes: dict[tuple[int, bytes], int] = {}
    for path in paths:
        at = 0
        for i in range(0, len(path), DIGEST):
            at = nodes.setdefault((at, path[i:i + DIGEST]), len(nodes) + 1)
    return nodes


def _number_shards(splitters: Broadcast):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from bisect import bisect_right

        for b in batches:
            keys = zip(b["path"].to_pylist(), b["id"].to_pylist(), strict=True)
            shard = pa.array([bisect_right(splitters.value, key) for key in keys], pa.int64())
            yield pa.RecordBatch.from_arrays([*b.columns, shard], [*b.schema.names, "shard"])
    return work


def _along(skeleton: dict[tuple[int, bytes], int], path: bytes) -> list[int]:
    """Numbers of the skeleton nodes on a path, from the root on."""
    nodes = [0]
    for i in range(0, len(path), DIGEST):
        after = skeleton.get((nodes[-1], path[i:i + DIGEST]))
        if after is None:
            break
        nodes.append(after)
    return nodes


def _shard_nodes(skeleton: Broadcast):
    """All nodes of a shard: finished ones, and partial sums of those in the skeleton.

    An entry is a conversation at one depth, from 0 for the root to its last turn.  In sorted order an
    entry is a new node unless the conversation before shares the whole prefix; so nodes are numbered
    parents first, and those below a node follow it directly.
    """
    def work(table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table, [("path", "ascending"), ("id", "ascending")])).combine_chunks()
        ids, paths = table["id"].to_numpy(), table["path"].combine_chunks()
        spans = pc.binary_length(paths).to_numpy() // DIGEST + 1
        begins = np.cumsum(spans) - spans
        row = np.repeat(np.arange(len(ids)), spans)
        depth = np.arange(len(row)) - begins[row]
        digests, sizes = np.zeros((len(row), 2), np.uint64), np.zeros(len(row), np.int64)
        if (depth > 0).any():
            digests[depth > 0] = np.frombuffer(b"".join(paths.to_pylist()), np.uint64).reshape(-1, 2)
            sizes[depth > 0] = pc.list_flatten(table["sizes"]).to_numpy()

        before = np.maximum(row - 1, 0)
        there = (row > 0) & (depth < spans[before])
        twin = np.where(there, begins[before] + depth, 0)
        differs = np.cumsum(~(there & (digests == digests[twin]).all(axis=1)))
        new = differs > np.where(begins > 0, differs[begins - 1], 0)[row]
        number = np.cumsum(new) - 1

        # By depth, the members of a node follow each other, the one that made it first.
        order = np.argsort(depth, kind="stable")
        first = np.flatnonzero(new[order])
        made = order[first]
        members = np.diff(np.append(first, len(order)))
        node = np.empty(len(row), np.int64)
        node[order] = np.repeat(number[made], members)
        count = int(new.sum())
        n_convs, least, end = (np.empty(count, np.int64) for _ in range(3))
        n_convs[number[made]] = members
        least[number[made]] = np.minimum.reduceat(ids[row[order]], first)
        last = row[order[first + members - 1]]
        made_by = np.flatnonzero(new)
        end[number[made]] = np.cumsum(np.bincount(row[made_by], minlength=len(ids)))[last]

        level, size = depth[made_by], sizes[made_by]
        parent = np.where(level > 0, node[made_by - 1], -1)
        shared = np.full(count, -1)  # number in the skeleton
        for r in (0, len(ids) - 1):
            known = _along(skeleton.value, paths[r].as_py())
            shared[node[begins[r]:begins[r] + len(known)]] = known
        own = shared < 0
        n_children = np.bincount(parent[own & (level > 0)], minlength=count)

        def below(value: np.ndarray) -> np.ndarray:
            """Sums over each node's subtree, without what skeleton nodes add themselves."""
            sums = np.concatenate([[0], np.cumsum(np.where(own, value, 0))])
            return sums[end] - sums[np.arange(count)]

        ends, pieces = np.full(count, hashlib.sha256(b"").hexdigest(), object), []
        closing = node[begins + spans - 1]
        cuts = np.flatnonzero(np.diff(closing, prepend=-1))
        for low, high in zip(cuts, np.append(cuts[1:], len(ids)), strict=True):
            at = closing[low]
            if own[at]:
                ends[at] = hashlib.sha256(",".join(map(str, ids[low:high].tolist())).encode()).hexdigest()
            else:
                pieces += [(int(shared[at]), i, ",".join(map(str, ids[i:min(i + PIECE_IDS, high)].tolist())))
                           for i in range(low, high, PIECE_IDS)]
        ends[~own] = None

        up = np.maximum(parent, 0)
        inner = (parent >= 0) & own[up]
        shard = table["shard"][0].as_py()
        nodes = pa.table({
            "id": least, "depth": level, "parent_id": pa.array(least[up], mask=~inner), "n_convs": n_convs,
            "n_children": n_children, "n_leaves": below(n_children == 0), "saved": below((n_convs - 1) * size),
            "ends": pa.array(ends, pa.string()), "node": pa.array(shared, mask=own),
            "parent_node": pa.array(shared[up], mask=inner | (parent < 0)), "size": size,
            "shard": np.full(count, shard), "piece": pa.nulls(count, pa.int64())})
        numbers, places, texts = zip(*pieces, strict=True) if pieces else ((), (), ())
        handed = {"ends": pa.array(texts, pa.string()), "node": pa.array(numbers, pa.int64()),
                  "shard": pa.array([shard] * len(texts), pa.int64()), "piece": pa.array(places, pa.int64())}
        return pa.concat_tables([nodes, pa.table({
            f.name: handed.get(f.name, pa.nulls(len(texts), f.type)) for f in nodes.schema})])
    return work


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node over its pieces, which arrive in order; memory doesn't depend on their number."""
    rows = ((n, text) for b in batches for n, text in zip(b["node"].to_pylist(), b["ends"].to_pylist(), strict=True))
    for node, pieces in groupby(rows, lambda r: r[0]):
        digest = hashlib.sha256(next(pieces)[1].encode())
        for _, text in pieces:
            digest.update(b"," + text.encode())
        yield pa.record_batch({"node": [node], "ends": [digest.hexdigest()]})


def _finish_skeleton(spark: SparkSession, parts: DataFrame, skeleton: dict[tuple[int, bytes], int]) -> DataFrame:
    """Add up the partial sums of the skeleton's nodes; its size bounds what the driver sees."""
    whole = {r["node"]: r for r in parts.where("node is not null and piece is null").groupBy("node").agg(
        F.min("id").alias("id"), F.max("depth").alias("depth"), F.max("size").alias("size"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]).collect()}
    pieces = parts.where("piece is not null").select("node", "shard", "piece", "ends").repartition("node")
    ends = {r["node"]: r["ends"] for r in pieces.sortWithinPartitions("node", "shard", "piece").select("node", "ends")
            .mapInArrow(_hash_pieces, "node long, ends string").collect()}
    parent = {node: above for (above, _), node in skeleton.items()}
    children = np.bincount(list(parent.values()), minlength=len(parent) + 1)
    leaves, saved = np.zeros(len(children), np.int64), np.zeros(len(children), np.int64)
    rows = []
    for node in sorted(whole, reverse=True):  # children before parents
        r = whole[node]
        n_children = r["n_children"] + int(children[node])
        leaves[node] += n_children == 0
        saved[node] += (r["n_convs"] - 1) * r["size"]
        if node:
            leaves[parent[node]] += leaves[node]
            saved[parent[node]] += saved[node]
        rows.append((node, r["id"], r["depth"], whole[parent[node]]["id"] if node else None, r["n_convs"], n_children,
                     r["n_leaves"] + int(leaves[node]), r["saved"] + int(saved[node]),
                     ends.get(node, hashlib.sha256(b"").hexdigest())))
    return spark.createDataFrame(rows, "node long, id long, depth long, parent_id long, n_convs long, n_children long, "
                                       "n_leaves long, saved long, ends string")


def conversation_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None,
                      id_col: str = "conv_id", size: Column | None = None, shards: int | None = None) -> DataFrame:
    """Every node of the trie of conversations, named by its smallest member and its depth.

    ``turns`` has ``id_col``, ``turn``, ``role`` and ``text``; null roles and texts count as empty.  Turns are
    in order of ``turn``, null first; those with equal numbers in order of their digests, so each is kept.
    Turns without a conversation belong to none.  ``conversations`` may name conversations that can be without
    turns.  ``size`` is what a turn costs (by default its bytes of text).

    Returns ``id_col``, ``depth``, ``parent_<id_col>`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves``
    below it or itself, ``saved`` (what its subtree saves if each shared turn is processed once) and
    ``ends_sha256``, a digest of the ids that end there.  Without any conversation there is no node.
    """
    size = F.octet_length(F.coalesce("text", F.lit(""))) if size is None else size
    sequences = materialize(spark, turn_sequences(turns, conversations, id_col, size.cast("long")), "turn-sequences")
    total = sequences.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    splitters = choose_splitters(sequences, shards or max(spark.sparkContext.defaultParallelism, -(-total // SHARD_TURNS)))
    skeleton = build_skeleton([path for path, _ in splitters])
    send = spark.sparkContext.broadcast
    numbered = sequences.mapInArrow(_number_shards(send(splitters)), "id long, path binary, sizes array<long>, shard long")
    parts = materialize(spark, numbered.groupBy("shard").applyInArrow(_shard_nodes(send(skeleton)), _PARTS), "trie-nodes")
    top = _finish_skeleton(spark, parts, skeleton)
    above = F.broadcast(top.select(F.col("node").alias("parent_node"), F.col("id").alias("above")))
    finished = parts.where("node is null").join(above, "parent_node", "left").withColumn(
        "parent_id", F.coalesce("parent_id", "above"))
    return finished.select(top.columns[1:]).unionByName(top.drop("node")).select(
        F.col("id").alias(id_col), "depth", F.col("parent_id").alias(f"parent_{id_col}"), "n_convs", "n_children",
        "n_leaves", "saved", F.col("ends").alias("ends_sha256"))
