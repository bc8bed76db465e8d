"""Stages of the corpus pipeline on small rows; all texts are made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, _s string, _of_words string"
RNG = random.Random(8)
VOCABULARY = [f"word{i}" for i in range(3000)]


def _text(n):
    return " ".join(RNG.sample(VOCABULARY, n))


P, Q = _text(60), _text(60)


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "r", "s", "w") for i, t, s in rows], SCHEMA)


def _found(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_rules_keep_columns_and_drop_bad_documents(spark):
    docs = _docs(spark, [(1, P, "a"), (2, "too short", "a"), (3, "again and again " * 50, "a"), (4, None, None), (None, Q, "b")])
    kept = pipeline.good_documents(spark, docs, "")
    assert kept.columns == docs.columns
    assert _found(kept) == sorted([(1, P), (None, Q)], key=str)


def test_near_duplicates_leave_by_row(spark):
    near = P + " tail"
    docs = _docs(spark, [(1, P, "a"), (2, Q, "a"), (2, P, "a"), (2, Q, "a"), (3, near, "b"), (None, P, "a"), (None, "only one", "a"),
                         (5, None, "a"), (6, "", "a"), (7, "", "a")])
    kept = pipeline.distinct_documents(spark, docs, "")
    assert kept.columns == docs.columns
    assert _found(kept) == sorted([(1, P), (2, Q), (None, "only one"), (5, None), (6, ""), (7, "")], key=str)


def test_repeated_passages_leave_the_later_document(spark):
    docs = _docs(spark, [(1, P, "a"), (2, "before " + P + " after", "a"), (3, "odd  spacing", None), (4, None, "a")])
    cleaned = pipeline.without_repeated_passages(spark, docs, "")
    assert cleaned.columns == docs.columns
    assert _found(cleaned) == sorted([(1, P), (2, "before after"), (3, "odd  spacing"), (4, None)], key=str)


def test_mix_repeats_documents(spark):
    docs = _docs(spark, [(i, _text(40), "ab"[i % 2]) for i in range(40)] + [(None, _text(40), None)])
    mixed = pipeline.mixed_documents(spark, docs, "")
    assert mixed.columns == docs.columns
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    # 41 documents of one size by weights 5, 2, 1, none more than three times.
    assert sum(counts.values()) == pytest.approx(41, abs=2) and counts["a"] > 2 * counts["b"] and counts[None] == 3


def test_packing_places_every_token(spark):
    rows = pipeline.packed_sequences(spark, _docs(spark, [(1, P, "a"), (2, None, "a"), (3, _text(900), "a")]), "").collect()
    used = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 1024 and {r.doc_id for r in rows} == {1, 2, 3}


def test_no_documents(spark):
    for _, stage in pipeline.STAGES:
        assert stage(spark, _docs(spark, []), "").count() == 0
