"""The conversation trie, prefix token counts and whitening against plain versions."""

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cafecast.llm.conversation_trie import conversation_trie
from cafecast.llm.token_counts import count_tokens, fit_budget, prefix_counts
from cafecast.llm.whitening import is_finite, whiten, whole_numbers

TURNS = "conv_id long, turn long, role string, text string, id long, steps string, shard int"


def _plain_trie(conversations):
    """Nodes of the trie from every prefix of every conversation: {(smallest member, depth, ...)}."""
    members, children = defaultdict(list), defaultdict(int)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    for path in members:
        if path:
            children[path[:-1]] += 1
    leaves, saved, ends = defaultdict(int), defaultdict(int), defaultdict(list)
    for path, found in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(found) - 1) * len(path[-1][1].encode()) if path else 0
    for c, turns in sorted(conversations.items()):
        ends[turns].append(str(c))
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(ends[p]).encode()).hexdigest()) for p, m in members.items())


def _trie(spark, rows, ids=None, shards=None):
    # Clashing columns of other tables come along and must not matter.
    turns = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], TURNS)
    named = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return sorted(tuple(-1 if v is None else v for v in r) for r in conversation_trie(
        spark, turns, named, shards=shards).collect())


@pytest.mark.parametrize("shards", [1, 7])
def test_trie_of_forks_copies_and_empty_conversations(spark, shards):
    # Made-up chats: few different turns, so that most beginnings are shared, and a third are copies of one chat.
    draw = random.Random(shards)
    chats = {c: tuple((draw.choice(["user", "tool"]), draw.choice(["hi", "né", ""])) for _ in range(draw.randint(0, 5)))
             for c in range(-20, 200)}
    copied = tuple(("user", f"step {i}") for i in range(40))
    chats |= {c: copied for c in range(200, 310)}
    rows = [(c, 10 * i, *turn) for c, turns in chats.items() for i, turn in enumerate(turns)]
    draw.shuffle(rows)
    assert _trie(spark, rows, list(chats), shards) == _plain_trie(chats)


def test_trie_with_nulls_ties_and_no_rows(spark):
    rows = [(1, 2, None, "b"), (1, None, "user", None), (2, None, "user", ""), (None, 1, "user", "x"), (2, 5, "", "b"),
            (3, 1, "user", "same"), (3, 1, "user", "same"), (4, 1, "user:", "x"), (5, 1, "user", ":x")]
    chats = {1: (("user", ""), ("", "b")), 2: (("user", ""), ("", "b")), 3: (("user", "same"),) * 2,
             4: (("user:", "x"),), 5: (("user", ":x"),)}
    assert _trie(spark, rows) == _plain_trie(chats)
    assert _trie(spark, [(1, 1, "a", "x"), (1, 1, "a", "y"), (2, 1, "a", "y"), (2, 1, "a", "x")])[0][3] == 2
    assert _trie(spark, []) == []


def test_token_counts_of_every_prefix(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, draw = SentencePieceProcessor(model_file=path), random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", "ing", "é", "日本", "𠀀", "▁", "aaaa", "12", ".", "<s>", "</s>", "<0x41>", "tion", "\t", "\x00"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(300)] + ["", None, " ", "x" * 5000, "né " * 9000]
    docs = spark.createDataFrame([(i % 250, t, b"s", 1) for i, t in enumerate(texts)], "doc_id int, text string, steps binary, id int")
    counted = count_tokens(spark, docs, path)
    rows = counted.collect()
    assert len(rows) == len(texts)
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in rows) == sorted(
        (i % 250, len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(texts))
    expected = {(i % 250, tuple(len(model.encode(t[:k])) for k in range(len(t) + 1))) for i, t in enumerate(texts[:300])}
    assert expected <= {(r.doc_id, tuple(prefix_counts(r.token_steps).tolist())) for r in rows}
    for r in fit_budget(counted, 5).where("n_bytes < 100").select("doc_id", "n_chars_within").distinct().collect():
        assert any(len(model.encode((texts[i] or "")[:r.n_chars_within])) <= 5 and all(
            len(model.encode(texts[i][:k])) > 5 for k in range(r.n_chars_within + 1, len(texts[i] or "") + 1))
            for i in range(r.doc_id, len(texts), 250))
    assert count_tokens(spark, docs.limit(0), path).isEmpty()


def _plain_whitening(x, weights, k):
    n, x = weights.sum(), x.astype(float)
    mean = weights @ x / n
    values, directions = np.linalg.eigh((x - mean).T @ ((x - mean) * weights[:, None]) / n)
    return (x - mean) @ directions[:, ::-1][:, :k] / np.sqrt(values[::-1][:k]), values[::-1][:k] / values.sum()


@pytest.mark.parametrize("by_count", [True, False])
def test_whitening_equals_that_of_all_rows_at_once(spark, by_count):
    draw = np.random.default_rng(5)
    vectors = np.floor(draw.normal(size=(300, 5)) * [900, 500, 300, 90, 40]).astype(int)
    vectors = np.concatenate([vectors, vectors[:1].repeat(200, axis=0)])
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)] + [(-1, None, "x", 1), (-2, [1, 2], "x", 1)]
    found = whiten(spark, spark.createDataFrame(rows, "vec_id int, x array<long>, key string, n int"), components=3,
                   by_count=by_count).collect()
    assert len(found) == 3 * len(vectors)
    x = vectors if by_count else vectors[:300]
    expected, explained = _plain_whitening(x, np.ones(len(x)), 3)
    got = np.zeros((len(vectors), 3))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.explained == pytest.approx(explained[r.component - 1]) and r.identity_error < 1e-9 and r.n == len(x)
        assert r.deviation == sum(int(v) ** 2 for v in len(x) * vectors[r.vec_id] - x.sum(axis=0))
    assert np.abs(got[:300]) == pytest.approx(np.abs(expected[:300]), abs=1e-9)
    assert (got[300:] == got[0]).all()


def test_whitening_of_odd_tables(spark):
    schema = "vec_id long, x array<double>"
    usable = spark.createDataFrame([(1, [0.5, float("nan")]), (2, [1.0, None]), (3, None), (4, [float("inf")]), (5, [0.0009, -0.0009])],
                                   schema).where(is_finite(F.col("x"))).select("vec_id", whole_numbers(F.col("x")).alias("x"))
    assert [tuple(r) for r in usable.collect()] == [(5, [100000, 99999])]
    alike = whiten(spark, usable.unionByName(usable)).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.identity_error) for r in alike] == [(1, 2, 0, None, None), (2, 2, 0, None, None)] * 2
    assert whiten(spark, usable.limit(0)).isEmpty()
    far = spark.createDataFrame([(1, [4 * 10 ** 9]), (2, [-4 * 10 ** 9])], "vec_id long, x array<long>")
    assert {(r.deviation, abs(r.whitened)) for r in whiten(spark, far).collect()} == {(None, 1.0)}
