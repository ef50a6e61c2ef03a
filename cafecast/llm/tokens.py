"""Token ids of texts in binary shards: one array of ids and Elias-Fano coded document boundaries.

A shard holds, in this order: the ids of all its documents, little-endian, two bytes each where the
vocabulary allows it and else four; the document ids; the document ends (in ids), Elias-Fano coded; and
a footer of six little-endian 64-bit numbers: bytes per id, documents, documents without an id, smallest
document id, bytes of the document ids, and bytes of the ends.  Document ids in ascending order, those
without one first, are Elias-Fano coded too; in any other order the third number is -1 and they are a
bit for each that is there, then 64-bit numbers.  The token ids are written as they come, so a shard
takes the memory of one batch however large it grows.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cafecast.llm import files
from cafecast.llm.elias_fano import EliasFano
from cafecast.llm.text import Slice, delimiters, slices
from cafecast.session import materialize, run_folder

KNOWN_WORDS = 3 << 18
ENCODE_BYTES = 4 << 20
READ_IDS = 1 << 21
_VISIBLE = ~delimiters((0x00, 0x20), (0x7F, 0xFF))


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece only once.

    Such a tokenizer never merges across a space that follows a character other than white space, so a text
    can be cut before those spaces.  The ids of pieces are kept for later texts, up to ``KNOWN_WORDS``.  As a
    broadcast value an encoder lives as long as the Python worker it was sent to, and so serves all its tasks.
    """

    def __init__(self, definition: str, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        self.definition, self.tokenizer = (definition, special_as_text), Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = special_as_text
        self.forget()

    def __reduce__(self):
        return Encoder, self.definition

    def forget(self) -> None:
        self.known = pa.array([], pa.large_string())  # Arrow holds them in a fraction of a dict's memory
        self.ids, self.ends = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64)

    def encode(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a slice one after another, and how many each text has."""
        data, bounds = part.data, part.bounds
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds) - 1, np.int64)
        # Before the space: a visible ASCII character or a two-byte letter; all white space above U+00A0 is longer.
        visible = _VISIBLE[data]
        visible[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
        cut = data == 0x20
        cut[1:] &= visible[:-1]
        cut[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(cut)
        pieces = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)).dictionary_encode()
        piece = self._places(pieces.dictionary)[pieces.indices.to_numpy()]
        sizes = self.ends[piece + 1] - self.ends[piece]
        ids = self.ids[np.arange(sizes.sum()) + np.repeat(self.ends[piece] - np.cumsum(sizes) + sizes, sizes)]
        return ids, np.diff(np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, bounds)])

    def _places(self, pieces: pa.LargeStringArray) -> np.ndarray:
        """Where the ids of distinct pieces lie among those of the known ones, which the new ones join."""
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        place = pc.fill_null(pc.index_in(pieces, value_set=self.known), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(place < 0)
        place[new] = len(self.known) + np.arange(len(new))
        added = pieces.take(pa.array(new))
        for i in range(0, len(new), 10_000):
            some = added[i:i + 10_000].to_pylist()
            found = self.tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            words = np.array([-1 if x is None else x for x in found.word_ids], np.int64)
            counts = np.bincount(words, minlength=len(some))
            first = len(self.known) + i
            start = self.ends[first]
            while len(self.ends) <= first + len(some):
                self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
            while len(self.ids) < start + len(words):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[start:start + len(words)] = found.ids
            self.ends[first + 1:first + len(some) + 1] = start + np.cumsum(counts)
        self.known = pa.concat_arrays([self.known, added])
        return place


def _write(folder: str, encoder: Broadcast[Encoder], end_id: int, width: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = files.attempt_path(folder, f"shard-{TaskContext.get().partitionId():06d}", ".tokens")
        named, there, lengths = ([np.zeros(0, x)] for x in (np.int64, bool, np.int64))
        with files.create(path) as out:
            for named_ids, part in ((b["id"], x) for b in batches for x in slices(b["text"], ENCODE_BYTES)):
                ids, sizes = encoder.value.encode(part)
                keys = named_ids[part.first:part.last]
                whole = np.full(len(ids) + len(sizes), end_id, f"<u{width}")
                kept = np.ones(len(whole), bool)
                kept[np.cumsum(sizes + 1) - 1] = False
                whole[kept] = ids
                out.write(whole.tobytes())
                named.append(pc.fill_null(keys, 0).to_numpy())
                there.append(pc.is_valid(keys).to_numpy(zero_copy_only=False))
                lengths.append(sizes + 1)
            named, there, lengths = (np.concatenate(x) for x in (named, there, lengths))
            unnamed = len(named) - int(there.sum())
            least = int(named[unnamed]) if unnamed < len(named) else 0
            if there[unnamed:].all() and (named[unnamed + 1:] >= named[unnamed:-1]).all():
                keys = bytes(EliasFano.encode(named[unnamed:] - least))
            else:
                unnamed, keys = -1, np.packbits(there).tobytes() + named.astype("<i8").tobytes()
            ends = bytes(EliasFano.encode(np.cumsum(lengths)))
            out.write(keys + ends + np.array([width, len(lengths), unnamed, least, len(keys), len(ends)], "<i8").tobytes())
        if len(lengths):
            yield pa.record_batch({"shard": [TaskContext.get().partitionId()], "path": [path],
                                   "n_tokens": [int(lengths.sum())]})
    return work


def write_token_shards(spark: SparkSession, docs: DataFrame, tokenizer_file: str, folder: str,
                       id_col: str = "doc_id", text_col: str = "text", end_id: int = 0,
                       order: list[Column] | None = None, special_as_text: bool = False) -> DataFrame:
    """Encode every text, append ``end_id`` to it, and write the ids as shards in ascending ``order``.

    ``id_col`` must hold whole numbers or nulls, and by default orders the documents, nulls first.  Rows
    with equal ids are documents of their own; null texts are empty and have the end id alone.  An empty
    table has no shards.  The name of a special token in a text is that token, unless ``special_as_text``.
    Returns ``shard, path, n_tokens`` and ``start``, the ids in all shards before.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        encoder = Encoder(source.read(), special_as_text)
    width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    order = order or [F.col(id_col)]
    keys = [f"key{i}" for i in range(len(order))]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       *(x.alias(k) for x, k in zip(order, keys, strict=True)))
    shards = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select("id", "text").mapInArrow(
        _write(folder, spark.sparkContext.broadcast(encoder), end_id, width), "shard long, path string, n_tokens long")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return materialize(spark, shards, "token-shards").withColumn(
        "start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _document_ids(data: bytes, count: int, unnamed: int, least: int) -> Callable[[int, int], pa.Array]:
    """A function that returns the ids of the documents from one rank up to another."""
    if unnamed < 0:
        there = np.unpackbits(np.frombuffer(data, np.uint8, (count + 7) // 8), count=count) > 0
        named = np.frombuffer(data, "<i8", count, (count + 7) // 8)
        return lambda first, last: pa.array(named[first:last], mask=~there[first:last])
    coded = EliasFano.from_bytes(data)

    def keys(first: int, last: int) -> pa.Array:
        rank = np.arange(first, last)
        named = coded.select(rank[rank >= unnamed] - unnamed) + least
        return pa.array(np.concatenate([np.zeros(len(rank) - len(named), np.int64), named]), mask=rank < unnamed)
    return keys


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, start in ((r["path"], r["start"]) for batch in batches for r in batch.to_pylist()):
        with files.read(path) as source:
            size = source.size()
            source.seek(size - 48)
            width, count, unnamed, least, named, ends = (int(x) for x in np.frombuffer(source.read(48), "<i8"))
            source.seek(size - 48 - named - ends)
            keys, ends = _document_ids(source.read(named), count, unnamed, least), EliasFano.from_bytes(source.read(ends))
            source.seek(0)
            first = done = 0
            while first < count:
                # As many documents as fit a bounded read, found by bisection over the coded ends.
                low, high = first + 1, count
                while low < high:
                    middle = (low + high + 1) // 2
                    fits = ends.select(np.array([middle - 1]))[0] <= done + READ_IDS
                    low, high = (middle, high) if fits else (low, middle - 1)
                stops = ends.select(np.arange(first, low))
                ids = np.frombuffer(source.read(int(stops[-1] - done) * width), f"<u{width}").astype("<u4")
                edges = np.concatenate([[done], stops])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(edges[:-1] - done, stops - done, strict=True)]
                yield pa.record_batch({"id": keys(first, low), "start": pa.array(start + edges[:-1]),
                                       "n_tokens": pa.array(np.diff(edges)), "ids_crc32": pa.array(sums, pa.int64())})
                first, done = low, int(stops[-1])


def read_token_shards(shards: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Where each document of the shards lies: ``id_col``, ``start`` and ``n_tokens`` in ids, and the CRC-32 of
    its ids as little-endian 32-bit numbers."""
    return shards.select("path", "start").repartition(max(1, shards.count()), "path").mapInArrow(
        _read, "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_col)


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token shards and read their boundaries and checksums back."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return read_token_shards(write_token_shards(spark, docs, tokenizer, run_folder(spark, "tokens")))
