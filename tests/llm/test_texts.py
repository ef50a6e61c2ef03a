"""Passages, tokens, mixing and learnt scores, each against a plain version or an exact round trip."""

import os
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cafecast.llm.contamination import benchmark_passages
from cafecast.llm.curriculum import in_training_order, mix_sources, rising_schedule
from cafecast.llm.elias_fano import EliasFano
from cafecast.llm.language import identify_language, train_language
from cafecast.llm.phrases import PhraseIndex
from cafecast.llm.quality import THRESHOLD, estimate_prior, fit_quality, score_quality, train_quality
from cafecast.llm.text import SPACES, find_words, slices
from cafecast.llm.tokens import Encoder, read_token_shards, write_token_shards
from cafecast.session import materialize

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@given(st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=12), min_size=1, max_size=8),
       st.lists(st.integers(1, 3), min_size=1, max_size=4))
def test_phrase_index_finds_every_occurrence(passages, phrase):
    text = [x for p in passages for x in [*p, 0]]
    index = PhraseIndex(np.array(text), 3)
    low, high = index.find(np.array([phrase]))
    want = [i for i in range(len(text)) if text[i:i + len(phrase)] == phrase]
    assert sorted(index.locate(np.arange(low[0], high[0])).tolist()) == want


def test_benchmark_passages(spark):
    words = [f"w{i}" for i in range(40)]
    items = [(1, " ".join(words[:20])), (2, "tiny item"), (3, None), (4, ""), (None, "no name"), (5, " ".join(words[5:18]))]
    docs = [(0, None, 1), (1, "", 1), (2, "A Tiny, ITEM here. tiny x item", 1), (3, "é " + "-".join(words[:25]), 1),
            (4, " ".join(words[6:18]), 1), (5, "no name", 1), (6, "x " * 3000 + "tiny item", 1), (6, "tiny item", 1)]
    found = benchmark_passages(spark, spark.createDataFrame(docs, "doc_id long, text string, n_hit int"),
                               spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found) == [
        (0, 0, 0, []), (1, 0, 0, []), (2, 7, 2, ["2"]), (3, 26, 20, ["1", "5"]), (4, 12, 0, []), (5, 2, 2, []),
        (6, 2, 2, ["2"]), (6, 3002, 2, ["2"])]
    text, span = docs[3][1].encode(), next(r.spans[0] for r in found if r.doc_id == 3)
    assert text[span.start:span.end].decode() == "-".join(words[:20])


@given(st.lists(st.integers(0, 2**62), max_size=80))
def test_elias_fano_round_trip(values):
    values = np.sort(np.array(values, np.int64))
    coded = EliasFano.from_bytes(bytes(EliasFano.encode(values)))
    assert coded.select(np.arange(len(values))).tolist() == values.tolist()


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")
def test_token_shards_hold_the_whole_encoding(spark, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = [None, "", "a  b   c", " \n x", "don't  stop\n\n 12", "é\u00a0 z\u3000 q \u2009 r", "<|endoftext|> x<|endoftext|>y", "w " * 9000]
    rows = [(i - 3, x) for i, x in enumerate(texts)] + [(None, "no id"), (2, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(read_token_shards(write_token_shards(spark, docs, TOKENIZER, str(tmp_path))).collect(),
                 key=lambda r: r.start)
    ids = [np.array([*tokenizer.encode(x or "", add_special_tokens=False).ids, 0], "<u4") for _, x in rows]
    want = {(i, len(x), zlib.crc32(x.tobytes())) for (i, _), x in zip(rows, ids, strict=True)}
    assert {(r.doc_id, r.n_tokens, r.ids_crc32) for r in got} == want
    assert [r.doc_id for r in got] == [None, -3, -2, -1, 0, 1, 2, 2, 3, 4]
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got[:-1])]).tolist()
    turned = read_token_shards(write_token_shards(spark, docs, TOKENIZER, str(tmp_path), order=[-F.col("doc_id")]))
    assert {(r.doc_id, r.n_tokens, r.ids_crc32) for r in turned.collect()} == want
    assert read_token_shards(write_token_shards(spark, docs.limit(0), TOKENIZER, str(tmp_path))).count() == 0
    tokenizer.encode_special_tokens = True
    as_text = read_token_shards(write_token_shards(spark, docs.where("doc_id = 3"), TOKENIZER, str(tmp_path), special_as_text=True))
    assert as_text.first().n_tokens == len(tokenizer.encode(texts[6]).ids) + 1


def test_mix_meets_targets_in_schedule_order(spark):
    rows = [(i, s, n, "x") for i, (s, n) in enumerate(
        [("a", 10)] * 300 + [("b", 10)] * 300 + [("c", 10)] * 20 + [(None, 10)] * 300 + [("b", 0), ("b", None)])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long, target string")
    mixed = mix_sources(docs, rising_schedule(docs), "words").cache()
    used = {r.source: (r.target, r.taken) for r in mixed.groupBy("doc.source").agg(
        F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()}
    assert used["c"] == (600, 600)  # three times its size; the rest is shared 1 : 2 : 1
    assert [round(used[s][0]) for s in ("a", "b", None)] == [2150, 4300, 2150]
    assert all(abs(target - taken) <= 10 for target, taken in used.values())
    assert mixed.where("taken > 3 * size").count() == 0
    assert mixed.count() == len(rows)
    order = [r.source for r in in_training_order(mixed).collect()]
    assert order.count("a") == 215
    assert sum(i for i, s in enumerate(order) if s == "a") / 215 < len(order) / 2  # weight 1 fades out
    empty = docs.limit(0)
    assert mix_sources(empty, rising_schedule(empty), "words").count() == 0


def test_mix_goes_from_easy_to_hard_at_scheduled_weights(spark):
    rows = [(s, i, 10 + i * 7 % 400, i % 5) for s in "abc" for i in range(1200)]
    docs = spark.createDataFrame(rows, "source string, doc_id long, words long, level int")
    schedule = spark.createDataFrame([("a", 3.0, 1.0), ("b", 1.0, 1.0), ("c", 0.0, 6.0)],
                                     "source string, start_weight double, end_weight double")
    for grade_col, difficulty in ((None, "words"), ("level", "level")):
        mixed = mix_sources(docs, schedule, "words", grade_col=grade_col)
        uses = mixed.select("doc.*", F.posexplode("positions").alias("use", "position")).toPandas().sort_values("position")
        for _, one in uses.groupby(["source", "use"]):
            assert one[difficulty].rank().corr(one.position.rank()) > 0.95
        done = (uses.words.cumsum() - uses.words) / uses.words.sum()
        assert (done - uses.position).abs().max() < 0.02
        first, last = (x.groupby("source").words.sum() / x.words.sum() for x in (uses[done < 0.1], uses[done > 0.9]))
        assert first["a"] > 0.6 > 0.2 > first.get("c", 0)
        assert last["c"] > 0.65 > 0.2 > last["a"]


def test_mix_meets_targets_of_small_sources(spark):
    rows = [(f"s{i % 12:02}", i, 3000 if i % 7 == 0 else 40 + i * 37 % 500) for i in range(12 * 40)]
    docs = spark.createDataFrame(rows, "source string, doc_id long, words long")
    mixed = mix_sources(docs, rising_schedule(docs), "words")
    assert mixed.where("taken > 3 * size or taken != size * size(positions)").count() == 0
    sums = mixed.groupBy("doc.source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    assert len(sums) == 12
    assert all(abs(r.taken - r.target) < 0.02 * r.target for r in sums)


def test_quality_separates_junk(spark):
    draw = np.random.default_rng(1)
    words = np.array(["river", "stone", "the", "of", "walks", "green", "under", "cloud", "and", "bread"])
    rows = [(i, " ".join(draw.choice(words, 40)) if i % 4 else "BUY!! " * 30, i % 4 > 0) for i in range(400)]
    docs = spark.createDataFrame([(i, x) for i, x, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(good)) for i, _, good in rows if i < 200], "doc_id long, quality int")
    scores = {r.doc.doc_id: r.score for r in score_quality(docs, train_quality(docs, labels)).collect()}
    right = [(scores[i] >= 0.3) == good for i, _, good in rows if i >= 200]
    assert np.mean(right) > 0.97
    assert scores[900] == scores[901]
    assert 0 <= scores[900] <= 1
    assert score_quality(docs, train_quality(docs, labels.limit(0))).where("score = 0.5").count() == len(rows) + 2


def test_language_of_unseen_texts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = train_language(docs.where("doc_id % 2 = 0"))
    odd = spark.createDataFrame([(-1, None, None), (-2, "12 !", None)], docs.schema)
    got = identify_language(docs.where("doc_id % 2 = 1").union(odd), model).join(docs.union(odd), "doc_id").toPandas()
    known = got[got.doc_id >= 0]
    assert (known.lang_pred == known.lang).mean() > 0.9
    assert set(got[got.doc_id < 0].lang_pred) == {"und"}
    assert got.score.between(0, 1).all()


def test_rare_languages_are_learnt(spark):
    # Texts made up for the test, in two languages of which one is rare.
    docs = spark.range(20_000).selectExpr(
        "id doc_id", "if(id % 400 = 7, 'zumo queso ', 'the weather ') || id text", "if(id % 400 = 7, 'es', 'en') lang")
    model = train_language(docs, sample_rows=200)
    got = identify_language(docs.where("doc_id < 1000"), model).join(docs, "doc_id")
    assert model.languages == ["en", "es"]
    assert got.where("lang_pred != lang").isEmpty()
    single = docs.where("lang = 'en'").limit(30).union(docs.where("lang = 'es'").limit(1))
    assert identify_language(docs.where("doc_id = 407"), train_language(single)).first().lang_pred == "es"


def test_words_are_found_by_bytes():
    from cafecast.llm.text import SPACES, find_words, slices

    texts = ["Ab  aB é\tÉ", None, "x", "ab"]
    part = next(slices(pa.array(texts)))
    words = find_words(part, SPACES)
    assert np.diff(words.first).tolist() == [4, 0, 1, 1]
    assert words.hashes[0] == words.hashes[1] == words.hashes[5]
    assert len(set(words.hashes.tolist())) == 4
    assert [part.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends, strict=True)] == re.findall(
        r"\S+", " ".join(x or "" for x in texts))


def test_quality_can_be_learnt_without_bad_labels(spark):
    # Made-up texts, a third of them junk; only good ones are labelled.
    draw = np.random.default_rng(2)
    words = np.array(["river", "stone", "the", "of", "walks", "green", "under", "cloud", "and", "bread"])
    docs = spark.createDataFrame([(i, " ".join(draw.choice(words, 40)) if i % 3 else "BUY!! " * int(draw.integers(5, 50)))
                                  for i in range(900)], "doc_id long, text string")
    labels = docs.where("doc_id % 3 > 0 and doc_id % 2 = 0").selectExpr("doc_id", "1 as quality")
    scored = score_quality(docs, train_quality(docs, labels))
    right = scored.where((F.col("score") >= THRESHOLD) == (F.col("doc.doc_id") % 3 > 0)).count()
    assert right >= 890


def test_the_prior_is_the_share_of_good_texts():
    draw = np.random.default_rng(4)
    good, bad = draw.normal(1, 1, (6000, 5)), draw.normal(-3, 1, (1500, 5))
    assert estimate_prior(good[:2000], np.concatenate([good[2000:], bad])) == pytest.approx(4000 / 5500, abs=0.04)


def test_fitting_holds_one_scaled_copy_of_the_samples():
    draw = np.random.default_rng(6)
    good, mixed = (draw.normal(x, 1, (4000, 500)).astype("<f2") for x in (1, 0))
    tracemalloc.start()
    try:
        fit_quality(good, mixed, 0.5, epochs=2)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 1.25 * 4 * (good.size + mixed.size)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")
def test_the_encoder_keeps_no_python_object_for_each_known_piece():
    with open(TOKENIZER, encoding="utf-8") as source:
        encoder = Encoder(source.read())
    part = next(slices(pa.array([" ".join(f"w{i}" for i in range(60_000))])))
    tracemalloc.start()
    try:
        first = encoder.encode(part)[0]
        kept = tracemalloc.get_traced_memory()[0] - first.nbytes - encoder.ids.nbytes - encoder.ends.nbytes
        assert encoder.encode(part)[0].tolist() == first.tolist()
    finally:
        tracemalloc.stop()
    assert len(encoder.known) == 60_000 and kept < 1_000_000


def test_words_of_very_long_texts_hash_like_short_ones():
    words = ["Ab", "é", "x" * 1_200_000, "ab", "é"]
    part = next(slices(pa.array([" ".join(words * 2)])))
    hashes = find_words(part, SPACES).hashes.tolist()
    assert hashes[:5] == hashes[5:] and hashes[0] == hashes[3] and len(set(hashes)) == 3


def test_pipeline_stages_take_odd_and_empty_tables(spark, tmp_path):
    import corpus_pipeline

    # Made-up documents: nulls in every column, copies, a benchmark passage, and a column of another table.
    passage = " ".join(f"item{i}" for i in range(30))
    texts = [None, "", passage, "a good text about rivers and stones " * 9, "a good text about rivers and stones " * 9, "short one"]
    rows = [(i if i != 5 else None, t, None if i == 3 else "en", None if i == 4 else f"s{i % 2}", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score int")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(3, 1), (None, 1), (5, None)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, materialize(spark, table, "stage-test"), str(tmp_path))
            got = out.collect()
            if name != "token-ID output":
                assert out.columns == docs.columns and {r.score for r in got} <= set(range(6))
            if table is docs:
                kept = sorted(r.score for r in got) if name != "token-ID output" else len(got)
                if name == "n-gram Jaccard join":
                    assert kept == [0, 1, 2, 3, 5]
                elif name == "benchmark decontamination":
                    assert kept == [0, 1, 3, 4, 5]
                elif name == "token-ID output":
                    assert kept == 6
            else:
                assert got == []
