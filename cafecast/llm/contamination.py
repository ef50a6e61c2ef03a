"""Passages of benchmark items in training texts, found with an FM-index for each shard of the texts."""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cafecast.llm import files
from cafecast.llm.phrases import PhraseIndex
from cafecast.llm.text import NOT_ALPHANUMERIC, Words, find_words, ragged, slices
from cafecast.session import run_folder

WINDOW = 13
SHARD_BYTES = 2 << 20
BLOCK_CHARS = 8 << 20


def item_windows(texts: pa.Array, window: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The windows of ``window`` consecutive words of benchmark items; a shorter item is one window.

    Returns the sorted hashes of all words, whose places plus one number the words, and for each length the
    distinct windows as rows of word numbers with (window, item) rows sorted by window.
    """
    found, runs = defaultdict(list), []
    for part in slices(texts):
        words = find_words(part, NOT_ALPHANUMERIC)
        runs += [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    vocabulary = np.unique(np.concatenate([*runs, np.zeros(0, np.uint64)]))
    for item, run in enumerate(runs):
        if len(run):
            rows = np.lib.stride_tricks.sliding_window_view(
                np.searchsorted(vocabulary, run) + 1, min(window, len(run)))
            found[rows.shape[1]].append((rows, np.full(len(rows), item)))
    groups = []
    for parts in found.values():
        rows, which = np.unique(np.concatenate([x for x, _ in parts]), axis=0, return_inverse=True)
        owners = np.stack([which.ravel(), np.concatenate([x for _, x in parts])], axis=1)
        groups.append((rows, np.unique(owners, axis=0)))
    return vocabulary, groups


def _expand(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``first[i], first[i] + 1, ...``, ``counts[i]`` of them, for every i in turn."""
    return np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)


def occurrences(words: Words, text: np.ndarray, vocabulary: np.ndarray, groups: list) -> tuple[np.ndarray, np.ndarray]:
    """Where windows occur in a shard: for each word by how many more windows than the one before it is
    covered, and the distinct (text, item) rows.  ``text`` numbers the text of each word."""
    n = len(words.hashes)
    change, pairs = np.zeros(n + 1, np.int64), [np.zeros((0, 2), np.int64)]
    if not n or not groups:
        return change, pairs[0]
    number = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
    number = np.where(vocabulary[number] == words.hashes, number + 1, 0)
    # A window lies in a run of benchmark words, so the index holds every run that is long enough for one.
    opens = np.ones(n, bool)
    opens[1:] = (text[1:] != text[:-1]) | ((number[1:] == 0) != (number[:-1] == 0))
    starts = np.flatnonzero(opens)
    lengths = np.diff(np.append(starts, n))
    fit = (number[starts] > 0) & (lengths >= min(rows.shape[1] for rows, _ in groups))
    starts, lengths = starts[fit], lengths[fit]
    if not len(starts):
        return change, pairs[0]
    places = _expand(starts, lengths + 1)
    sequence = number[np.minimum(places, n - 1)]
    sequence[np.cumsum(lengths + 1) - 1] = 0
    index = PhraseIndex(sequence, len(vocabulary))
    for rows, owners in groups:
        low, high = index.find(rows)
        which = np.repeat(np.arange(len(rows)), high - low)
        at = places[index.locate(_expand(low, high - low))]
        np.add.at(change, at, 1)
        np.add.at(change, at + rows.shape[1], -1)
        seen = np.unique(np.stack([which, text[at]], axis=1), axis=0)
        first, last = (np.searchsorted(owners[:, 0], seen[:, 0], side) for side in ("left", "right"))
        owned = owners[_expand(first, last - first), 1]
        pairs.append(np.stack([np.repeat(seen[:, 1], last - first), owned], axis=1))
    return change, np.unique(np.concatenate(pairs), axis=0)


def _write_windows(folder: str, window: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches([*batches, pa.record_batch({"item": pa.array([], pa.string()),
                                                                 "text": pa.array([], pa.string())})])
        path = files.attempt_path(folder, "windows", ".pickle")
        with files.create(path) as out:
            out.write(pickle.dumps((rows["item"].to_pylist(), *item_windows(rows["text"].combine_chunks(), window))))
        yield pa.record_batch({"path": [path]})
    return work


def _search(paths: list[str]):
    def load(path: str) -> tuple:
        with files.read(path) as source:
            return pickle.loads(source.read())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        only = load(paths[0]) if len(paths) == 1 else None
        for batch in batches:
            for part in slices(batch["text"], SHARD_BYTES):
                words = find_words(part, NOT_ALPHANUMERIC)
                counts = np.diff(words.first)
                text = np.repeat(np.arange(len(counts)), counts)
                change, items = np.zeros(len(text) + 1, np.int64), [set() for _ in counts]
                for path in paths:
                    names, vocabulary, groups = only or load(path)
                    more, pairs = occurrences(words, text, vocabulary, groups)
                    change += more
                    for row, item in pairs.tolist():
                        items[row].add(names[item])
                hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
                first = np.ones(len(hit), bool)
                first[1:] = (np.diff(hit) > 1) | (text[hit[1:]] != text[hit[:-1]])
                last = np.append(first[1:], True)[:len(hit)]
                begin, end = hit[first], hit[last]
                spans = pa.StructArray.from_arrays([
                    pa.array(words.starts[begin] - part.bounds[text[begin]], pa.int64()),
                    pa.array(words.ends[end] - part.bounds[text[end]], pa.int64())], names=["start", "end"])
                edges = pa.array(np.searchsorted(text[begin], np.arange(len(counts) + 1)), pa.int32())
                named = [np.array(sorted(x - {None}), object) for x in items]
                keys = batch.slice(part.first, part.last - part.first).drop_columns(["text"])
                yield pa.RecordBatch.from_arrays(
                    [*keys.columns, pa.array(counts, pa.int64()),
                     pa.array(np.bincount(text[hit], minlength=len(counts)), pa.int64()),
                     ragged(np.concatenate([*named, np.array([], object)]), [len(x) for x in named]).cast(
                         pa.list_(pa.string())), pa.ListArray.from_arrays(edges, spans)],
                    names=[*keys.schema.names, "n_words", "n_hit", "items", "spans"])
    return work


def benchmark_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                       window: int = WINDOW) -> DataFrame:
    """Find every run of ``window`` words that a text shares with a benchmark item.

    Words are runs of letters and digits without regard to the case of A to Z.  Returns a row per row of
    ``docs``: ``id_col``, ``n_words``, ``n_hit`` (words inside any shared run), ``items`` (ids of the items
    with shared runs, as sorted strings, without null ids) and ``spans``: the merged runs as byte positions
    in the UTF-8 text, for removal.  Null and empty texts have no words; items without words match nothing.

    The windows are written to the shared folder in blocks of bounded size, and tasks read one at a time.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    folder = run_folder(spark, "benchmark-windows")
    paths = [r.path for r in items.repartition(size // BLOCK_CHARS + 1).mapInArrow(
        _write_windows(folder, window), "path string").collect()]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = StructType(rows.select("id").schema.fields).add("n_words", "long").add("n_hit", "long")
    schema = StructType(schema.fields + spark.createDataFrame(
        [], "items array<string>, spans array<struct<start: long, end: long>>").schema.fields)
    return rows.mapInArrow(_search(paths), schema).withColumnRenamed("id", id_col)


def is_contaminated() -> Column:
    """A text is contaminated when at least a twentieth of its words lie in benchmark passages."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items each document repeats, how much of it they cover, and the verdict."""
    found = benchmark_passages(spark, spark.read.parquet(f"{data_dir}/documents.parquet"),
                               spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"), "spans")
