"""Exact token counts of every prefix of a text, for a SentencePiece model of the BPE kind.

The last token of a prefix is the one that the prefix before it can be followed by, so counts are found by
dynamic programming from left to right: count(end) = count(start of the last token) + 1.  A token can
follow another if encoding both together gives just these two.  No token of the vocabulary goes on after
white space that follows other characters, so texts are cut there into words, and each distinct
word is worked through once.

A text's counts are kept as steps, a signed byte per character: how much the count changes with it.  They
answer how many tokens a truncated text has, and where to cut it for a budget, without encoding it again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cafecast.llm.text import slices

KNOWN_WORDS = 1 << 19
KNOWN_PAIRS = 1 << 20
_SPACE = "▁"  # how such models write white space


def load_vocabulary(model_file: str) -> dict[str, Any]:
    """The pieces of a model with their scores, spaces written as such, and what tasks learn with them.

    As a broadcast value it lives as long as the Python worker it was sent to, and so serves all its tasks.
    Only models that leave texts as they are but for a space in front are supported.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    if model.normalize(" ﬁ  １ ") != f"{_SPACE * 2}ﬁ{_SPACE * 2}１{_SPACE}" or not model.is_byte(model.piece_to_id("<0x00>")):
        raise ValueError("the model must keep texts as they are, put a space in front, and fall back to bytes")
    special = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
    scores = {model.id_to_piece(i).replace(_SPACE, " "): model.get_score(i)
              for i in range(model.get_piece_size()) if not any(test(i) for test in special)}
    if max(map(len, scores)) > 127:
        raise ValueError("the model has pieces of more than 127 characters")
    endings: dict[str, set[int]] = {}
    joined = np.zeros((256, 256), bool)
    joined[:, 0x80:0xC0] = True  # within a character
    for piece in scores:
        data = np.frombuffer(piece.encode(), np.uint8)
        joined[data[:-1], data[1:]] = True
        endings.setdefault(piece[-3:], {1, 2}).add(len(piece))
    return {"scores": scores, "endings": {k: sorted(v, reverse=True) for k, v in endings.items()},
            "joined": joined, "words": {}, "pairs": {}}


def _can_follow(scores: dict[str, float], first: str, second: str) -> bool:
    """Whether merging the characters of both pieces, best score first, ends in just these two."""
    parts = list(first + second)
    while len(parts) > 1:
        best = max(range(len(parts) - 1), key=lambda i: scores.get(parts[i] + parts[i + 1], float("-inf")))
        if parts[best] + parts[best + 1] not in scores:
            break
        parts[best:best + 2] = [parts[best] + parts[best + 1]]
    return parts == [first, second]


def learn_words(vocabulary: dict[str, Any], words: list[str]) -> None:
    """Find how the token count of each word changes with each of its characters, as signed bytes.

    In alphabetical order, a word goes on from the prefix that it shares with the one before.
    """
    scores, pairs, endings, known = (vocabulary[k] for k in ("scores", "pairs", "endings", "words"))
    last, counts, steps, previous = [""], [0], [], ""
    for word in sorted(words):
        shared = 0
        for a, b in zip(word, previous):
            if a != b:
                break
            shared += 1
        del last[shared + 1:], counts[shared + 1:], steps[shared:]
        for end in range(shared + 1, len(word) + 1):
            for size in endings.get(word[max(end - 3, 0):end], (2, 1)):
                if size > end:
                    continue
                piece, before = word[end - size:end], last[end - size]
                if size > 1 and piece not in scores:
                    continue
                fits = pairs.get((before, piece)) if before else True
                if fits is None:
                    fits = pairs[before, piece] = _can_follow(scores, before, piece)
                if fits:
                    last.append(piece)
                    counts.append(counts[end - size] + (1 if piece in scores else len(piece.encode())))
                    steps.append((counts[end] - counts[end - 1]) & 0xFF)
                    break
        known[word] = bytes(steps)
        previous = word


def _steps_of_words(vocabulary: dict[str, Any], words: list[str]) -> list[bytes]:
    known = vocabulary["words"]
    if len(known) > KNOWN_WORDS:
        known.clear()
    if len(vocabulary["pairs"]) > KNOWN_PAIRS:
        vocabulary["pairs"].clear()
    learn_words(vocabulary, [word for word in words if word not in known])
    return [known[word] for word in words]


def _count(vocabulary: Broadcast):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                texts = pa.LargeStringArray.from_buffers(len(part.bounds) - 1, pa.py_buffer(part.bounds), pa.py_buffer(part.data))
                # A text's first word gets the space in front, whose step then joins that of the first character.
                space, none = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
                spaced = pc.binary_join_element_wise(space, pc.replace_substring(texts, _SPACE, " "), none)
                data = np.frombuffer(spaced.buffers()[2], np.uint8)
                bounds = np.frombuffer(spaced.buffers()[1], np.int64)[:len(spaced) + 1]
                cut = np.ones(len(data), bool)
                cut[1:] = ~vocabulary.value["joined"][data[:-1], data[1:]]
                cut[bounds[:-1]] = True
                starts = np.flatnonzero(cut)
                words = pa.LargeStringArray.from_buffers(
                    len(starts), pa.py_buffer(np.append(starts, len(data))), spaced.buffers()[2]).dictionary_encode()
                distinct = _steps_of_words(vocabulary.value, words.dictionary.to_pylist())
                sizes = np.fromiter(map(len, distinct), np.int64, len(distinct))
                word = words.indices.to_numpy()
                ends = np.cumsum(sizes[word])
                shift = (np.cumsum(sizes) - sizes)[word] - (ends - sizes[word])
                steps = np.frombuffer(b"".join(distinct), np.int8)[np.arange(ends[-1]) + np.repeat(shift, sizes[word])]
                edges = np.concatenate([[0], ends])[np.searchsorted(starts, bounds)]
                whole = np.diff(edges) > 1
                steps = steps.copy()
                steps[edges[:-1][whole] + 1] += steps[edges[:-1][whole]]
                kept = np.ones(len(steps), bool)
                kept[edges[:-1]] = False
                steps, edges = steps[kept], edges - np.arange(len(edges))
                total = np.concatenate([[0], np.cumsum(steps, dtype=np.int64)])[edges]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][part.first:part.last], pa.array(np.diff(part.bounds)), pa.array(np.diff(total)),
                     pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [
                         None, pa.py_buffer(edges), pa.py_buffer(steps)]).cast(pa.binary())],
                    ["id", "n_bytes", "n_tokens", "steps"])
    return work


def count_tokens(spark: SparkSession, docs: DataFrame, model_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``token_steps`` of every text; null texts count as empty.

    Rows with equal or null ids are rows of their own, and an empty table gives none.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(_count(spark.sparkContext.broadcast(load_vocabulary(model_file))),
                              f"id {kind}, n_bytes long, n_tokens long, steps binary")
    return counted.withColumnsRenamed({"id": id_col, "steps": "token_steps"})


def prefix_counts(steps: bytes) -> np.ndarray:
    """The token count of every prefix of a text, the empty one first."""
    return np.concatenate([[0], np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)])


def _fit(budget: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fits = [int(np.flatnonzero(prefix_counts(s) <= budget)[-1]) for s in b["token_steps"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(fits, pa.int64())], [*b.schema.names[:-1], "n_chars_within"])
    return work


def fit_budget(counted: DataFrame, budget: int) -> DataFrame:
    """Replace ``token_steps`` by ``n_chars_within``: how many characters of a text make at most ``budget`` tokens."""
    kept = counted.select(*[c for c in counted.columns if c != "token_steps"], "token_steps")
    schema = ", ".join(f"`{c}` {t}" for c, t in kept.dtypes[:-1])
    return kept.mapInArrow(_fit(budget), f"{schema}, n_chars_within long")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Token counts of all documents, which exceed ``limit``, and how much of each text lies within it."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = fit_budget(count_tokens(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), model), limit)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "n_chars_within")
