"""Backoff scores against a plain count of n-grams."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from labelwise.llm.language_model import BACKOFF, UNKNOWN, score_documents

TEXTS = ["a b c d a b c", "a b c x", "b c d", "", None, "q", "a b c d a b c", " a  b\nc d e f", "é a b", "a " * 400]


def plain_scores(texts: list[str | None], order: int) -> list[float]:
    words = [(t or "").split() for t in texts]
    own = [Counter(tuple(w[i : i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1)) for w in words]
    total = sum(own, Counter())
    out = []
    for w, mine in zip(words, own):
        rest, score = sum(map(len, words)) - len(w), 0.0
        count = lambda gram: total[gram] - mine[gram]
        for end in range(1, len(w) + 1):
            discount = 1.0
            for n in range(min(order, end), 0, -1):
                gram = tuple(w[end - n : end])
                if n == 1:
                    score += math.log(discount * max(count(gram), UNKNOWN) / max(rest, 1))
                elif count(gram):
                    score += math.log(discount * count(gram) / count(gram[:-1]))
                    break
                discount *= BACKOFF
        out.append(score)
    return out


@pytest.mark.parametrize("order", [1, 3])
def test_scores_equal_plain_counts(spark, order):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r.doc_id: r for r in score_documents(docs, order=order, block_bytes=64, bucket_bytes=50).collect()}
    for i, expected in enumerate(plain_scores(TEXTS, order)):
        assert found[i].log_score == pytest.approx(expected)
        assert found[i].n_words == len((TEXTS[i] or "").split())
    assert found[3].mean_log_score is None and found[4].mean_log_score is None


def test_empty_table(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
