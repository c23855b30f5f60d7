"""Periodic runs against a search over all periods."""

from __future__ import annotations

import random

from labelwise.llm.periodic import collapse_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every maximal stretch per period, the smallest period of a stretch only."""
    found: dict[tuple[int, int], int] = {}
    n = len(words)
    for period in range(1, n // 3 + 1):
        i = 0
        while i + period < n:
            at = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            length = i - at + period
            if i > at and length >= max(24, 3 * period):
                found.setdefault((at, length), period)
            i += 1
    return sorted((at, length, period) for (at, length), period in found.items())


def plainly_collapsed(words: list[str]) -> str:
    gone = {i for at, length, period in plain_runs(words) for i in range(at + period, at + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def some_texts() -> list[str | None]:
    draw = random.Random(4)
    texts: list[str | None] = [None, "", " \n ", "one", "a " * 23, "a " * 24, "a " * 600, "b a " * 12, " b\ta" * 11 + "\nb"]
    for _ in range(80):
        parts = []
        for _ in range(draw.randint(1, 3)):
            period = draw.choice([1, 2, 3, 5, 8, 9, 16, 17, 31, 33, 40])
            block = draw.choices("abc" if draw.random() < 0.5 else "abcdefghijklmnop", k=period)
            length = max(1, int(period * draw.choice([0.5, 2.9, 3, 3.3, 6.5])) + draw.randint(-1, 1))
            parts += [block[i % period] for i in range(length)]
        texts.append(draw.choice([" ", "\n", " \t"]).join(parts))
    return texts


def test_runs_equal_a_search_over_all_periods(spark):
    texts = some_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in collapse_runs(docs).collect():
        words = (texts[row.doc_id] or "").split()
        assert [tuple(r) for r in row.runs] == plain_runs(words), texts[row.doc_id]
        assert row.collapsed == plainly_collapsed(words)


def test_a_million_equal_words_are_one_run(spark):
    (row,) = collapse_runs(spark.createDataFrame([("x " * 1_000_000,)], "text string")).collect()
    assert [tuple(r) for r in row.runs] == [(0, 1_000_000, 1)] and row.collapsed == "x"


def test_clashing_columns_repeated_rows_and_empty_tables(spark):
    loop = "to be or " * 10
    docs = spark.createDataFrame([(None, loop, 1, "x"), (None, loop, 1, "x")], "doc_id long, text string, runs int, _body string")
    found = collapse_runs(docs)
    assert found.columns == ["doc_id", "text", "_body", "runs", "collapsed"]
    assert [(r.text, r._body, r.collapsed) for r in found.collect()] == [(loop, "x", "to be or")] * 2
    assert collapse_runs(docs.limit(0)).count() == 0
