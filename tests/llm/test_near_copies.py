"""Near-copy groups against a comparison of all pairs, and graph components."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cafecast.llm.components import connected_components
from cafecast.llm.jaccard import jaccard_groups, signatures


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    span = min(width, len(words))
    return {tuple(words[i:i + span]) for i in range(len(words) - span + 1)} if span else set()


def expected(texts, width, percent):
    sets = [shingles(x, width) for x in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) * 100 >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if x == old else x for x in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_groups_match_all_pairs(spark, width, percent):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "one", "One", "one two", "a b c", "A  b\tc", "é b c", "É b c"]
    for _ in range(6):  # groups of texts with a few words changed, made up for this test
        base = draw.choices(words, k=draw.choice([12, 40, 150, 700]))
        for _ in range(9):
            copy = list(base)
            for _ in range(draw.randrange(5)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    rows = spark.createDataFrame([(i, x, "other") for i, x in enumerate(texts)], "doc_id long, text string, size string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in
           jaccard_groups(spark, rows, width=width, percent=percent).collect()}
    assert got == expected(texts, width, percent)


def test_long_texts_of_different_lengths(spark):
    words = [f"w{i}" for i in range(5200)]  # made up for this test: beginnings of one text, and texts that share a part
    texts = [" ".join(words[:n]) for n in (5200, 4163, 4161, 4155, 3330, 3326, 2600, 2040, 1640)]
    for start, more in ((3000, 300), (3100, 160), (2500, 900)):
        texts.append(" ".join(words[start:start + 2100] + [f"x{start}-{i}" for i in range(more)]))
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(spark, rows).collect()}
    assert got == expected(texts, 5, 80)


def test_repeated_and_missing_ids_stay_rows(spark):
    rows = spark.createDataFrame([(7, "a b c d"), (7, "a b c d"), (None, "a b c d"), (None, "x")],
                                 "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.component_id)) for r in jaccard_groups(spark, rows).collect())
    assert got == [("7", "7"), ("7", "7"), ("None", "7"), ("None", "None")]
    assert jaccard_groups(spark, rows.limit(0)).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.integers(10, 400), st.integers(0, 2**32), st.sampled_from([80, 90]))
def test_similar_sets_share_a_signature(size, seed, percent):
    pool = np.random.default_rng(seed).integers(0, 2**64, 2 * size, np.uint64)
    changed = (100 - percent) * size // (100 + percent)  # the most elements that two sets of this size may each lack
    a, b = pool[:size], pool[changed:size + changed]
    common = size - changed
    assert common * 100 >= percent * (2 * size - common)
    if changed:
        assert set(signatures(np.sort(a), percent)) & set(signatures(np.sort(b), percent))


def test_components(spark):
    edges = [(1, 2), (2, 3), (9, 3), (5, 6), (6, 6), (None, 4), (7, 8), (8, 7)] + [(i, i + 1) for i in range(20, 60)]
    got = {r.node: r.component for r in
           connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 9: 1, 5: 5, 6: 5, 7: 7, 8: 7} | {i: 20 for i in range(20, 61)}
