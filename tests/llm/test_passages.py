"""Removed passages against a plain search for repeated windows."""

from __future__ import annotations

import random

import pytest

from labelwise.llm import passages


def plainly_kept(docs: list[tuple[int, str | None]], window: int) -> dict[int, str]:
    words = {key: (text or "").split() for key, text in docs}
    first: dict[tuple, int] = {}
    for key in sorted(words):
        for i in range(len(words[key]) - window + 1):
            first.setdefault(tuple(words[key][i : i + window]), key)
    out = {}
    for key, own in words.items():
        gone = {j for i in range(len(own) - window + 1) if first[tuple(own[i : i + window])] < key for j in range(i, i + window)}
        out[key] = " ".join(w for j, w in enumerate(own) if j not in gone)
    return out


@pytest.mark.parametrize("bucket_rows", [passages.BUCKET_ROWS, 3])
def test_removal_equals_plain_search(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(passages, "BUCKET_ROWS", bucket_rows)  # 3: nearly every minimiser counts as frequent
    draw = random.Random(2)
    some = lambda n: " ".join(draw.choices("abcdefgh", k=n))
    shared = [some(n) for n in (49, 50, 51, 120, 400)]
    docs = [(i, "  ".join([some(draw.randint(0, 80)), draw.choice(shared), some(draw.randint(0, 80))])) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "z " * 500), (103, "z " * 300), (104, shared[3]), (105, shared[3])]
    found = passages.remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    expected = plainly_kept(docs, passages.WINDOW)
    assert {r.doc_id: r.kept for r in found} == expected
    assert all(r.n_words - r.n_removed == len(expected[r.doc_id].split()) for r in found)


def test_empty_table_and_null_keys(spark):
    docs = spark.createDataFrame([(None, "a " * 80), (1, "a " * 80)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in passages.remove_repeated_passages(docs).collect()} == {None: 0, 1: 0}
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bucket_rows", [passages.BUCKET_ROWS, 1])
def test_different_texts_under_one_key(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(passages, "BUCKET_ROWS", bucket_rows)
    some = lambda mark, n: " ".join(f"{mark}{i}" for i in range(n))
    rows = [(1, some("a", 90)), (2, some("b", 200) + " " + some("a", 90)), (2, "short text"), (2, some("a", 90)), (2, some("c", 300)), (2, None)]
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.n_words, r.n_removed) for r in found) == [(0, 0), (2, 0), (90, 0), (90, 90), (290, 90), (300, 0)]
