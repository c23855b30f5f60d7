"""Components of near copies against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from labelwise.llm import minhash


def plain_set(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


def plain_components(docs: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {key: plain_set(text) for key, text in docs}
    root = {key: key for key in sets}

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {key: (len(sets[key]), find(key)) for key in sets}


def families(seed: int) -> list[tuple[int, str | None]]:
    """Originals with copies edited more and more, short texts and texts that are equal as sets."""
    draw, vocabulary = random.Random(seed), [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \n", "one", "One", "two", "a b", "A\tb", "a b c d e", "a b c d e f", "a b c d", "b c d a b c d"]
    for _ in range(12):
        original = draw.choices(vocabulary, k=draw.randint(6, 200))
        for _ in range(draw.randint(1, 25)):
            copy = list(original)
            for _ in range(draw.randint(0, 1 + len(copy) // 9)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(" ".join(copy))
    draw.shuffle(texts)
    return [(7 * i + 3, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("partners", [minhash.PARTNERS, 2])
def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch, partners):
    monkeypatch.setattr(minhash, "PARTNERS", partners)  # 2: nearly every node's partners are spread over tasks
    docs = families(partners)
    found = minhash.similar_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_components(docs)


def test_equal_bins_follow_the_similarity_at_any_size():
    draw = np.random.default_rng(1)
    for size in (4, 30, 3000):
        shares = []
        for _ in range(60):
            values = draw.integers(0, 2**63, size=size * 5 // 4, dtype=np.uint64)
            a, b = values[:size], values[size // 4 :]  # three quarters of the union are common
            bins = minhash.sketches(np.concatenate([a, b]), np.repeat([0, 1], [len(a), len(b)]), 2)
            assert (bins != np.uint64(2**64 - 1)).all()
            common = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
            shares.append((bins[0] == bins[1]).mean() - common)
        assert abs(np.mean(shares)) < 0.03


def test_null_keys_repeated_rows_and_empty_tables(spark):
    text = "the same words again and again in one text"
    docs = spark.createDataFrame([(None, text), (None, text), (5, text), (5, text), (9, text + " now"), (4, None)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id) for r in minhash.similar_documents(docs).collect())
    assert found == [(0, None), (0, None), (4, 4), (5, 5), (5, 5), (9, 5)]
    assert minhash.similar_documents(docs.limit(0)).count() == 0
