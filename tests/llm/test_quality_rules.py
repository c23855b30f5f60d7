"""Text counts against plain Python, and the proof behind the cut-offs."""

from __future__ import annotations

import re
from collections import Counter
from math import comb

import numpy as np
import pytest

from labelwise.llm.quality_rules import STEPS, apply_rules, binomial_tail, choose_cutoff, choose_cutoffs

TEXTS = [None, "", " \n ", "a b c", "one two three four five six seven eight nine ten é#$", "x y z u v " * 6, "# a\nline here\nline here\n\nline here", "w" * 50_000 + " |"]


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_and_base_rule(spark):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(4, 1), (5, 0), (5, 1), (None, 1), (77, None)], "doc_id long, quality int")
    for row in apply_rules(docs, labels).collect():
        n_words, *_, n_repeat = expected = plain_counts(TEXTS[row.doc_id])
        assert tuple(row)[1:6] == expected
        assert row.base_failed == (n_words < 10 or 100 * n_repeat > 20 * n_words)
        assert row.kept == (not row.base_failed)  # too few labels to prove a cut-off
    assert apply_rules(docs.limit(0), labels).count() == 0


def test_tail_is_exact():
    for errors, trials, rate in [(0, 50, 0.1), (3, 200, 0.05), (7, 90, 0.2)]:
        exact = sum(comb(trials, i) * rate**i * (1 - rate) ** (trials - i) for i in range(errors + 1))
        assert binomial_tail(errors, trials, rate) == pytest.approx(exact)


def test_cutoff_stops_before_too_many_good_documents_go():
    good, bad = np.zeros(STEPS + 1, dtype=int), np.zeros(STEPS + 1, dtype=int)
    good[5], good[40], bad[60] = 1000, 100, 300
    assert 0.40 <= choose_cutoff(good, bad, 0.02, 0.01) < 0.60
    assert choose_cutoff(good // 100, bad, 0.02, 0.01) is None  # ten good documents prove nothing


def test_rules_share_one_limit():
    steps = np.array([[0, 0, 0], [50, 0, 0], [0, 50, 0], [0, 0, 50], [90, 0, 0], [0, 90, 0], [0, 0, 90], [50, 0, 0], [0, 50, 0], [0, 0, 50]])
    good = np.arange(10) < 7
    count = np.array([9700, 80, 80, 80, 0, 0, 0, 5000, 5000, 5000])
    cutoffs = choose_cutoffs(steps, good, count, 0.02, 0.01)
    rejected = np.zeros(10, dtype=bool)
    for step, cutoff in zip(steps.T, cutoffs):
        if cutoff is not None:
            rejected |= step > cutoff * STEPS
    lost = int(count[good & rejected].sum())
    assert lost == 160 and cutoffs[2] is None  # the third rule would bring the loss to 2.4%
