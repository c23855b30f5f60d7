"""Planted benchmark items are found, clean documents are not."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from labelwise.llm.decontamination import GAP, MATCH, MISMATCH, RARE_ITEMS, Items, _hits, alignment, find_leaks, plain_words, without_leaks


def test_copies_and_edited_copies_are_found(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(4000)]
    some = lambda n: draw.choices(words, k=n)
    items = [some(30) for _ in range(20)]
    edited = [w for i, w in enumerate(items[1]) if i % 9 != 4]
    edited[6:6] = ["added"]
    docs = [
        (0, " ".join(some(300) + items[0] + some(300)).upper().replace(" ", ", ")),
        (1, " ".join(some(50) + edited + some(50))),
        (2, " ".join(some(500))),
        (3, " ".join(some(40) + items[2][:7] + some(40))),  # a short phrase in common
        (4, None), (5, ""), (None, " ".join(items[3])), (2, " ".join(some(20))),
    ]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in find_leaks(table, bench).collect()}
    assert set(found) == {(0, 0), (1, 1), (None, 3)}
    assert found[0, 0] == 1.0 and 0.6 < found[1, 1] < 1.0
    assert {(r.doc_id, r.item_id) for r in find_leaks(table, bench, block_items=4).collect()} == set(found)
    clean = without_leaks(table, bench)
    assert clean.columns == table.columns and sorted(r.doc_id for r in clean.collect()) == [2, 2, 3, 4, 5]
    assert without_leaks(table, bench.limit(0)).count() == len(docs)
    assert find_leaks(table.limit(0), bench).count() == 0


def test_copies_with_many_replaced_words_are_found(spark):
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("abcdefghijklmnop", k=6))
    items = [[word() for _ in range(draw.randint(20, 50))] for _ in range(60)]
    docs = []
    for key, item in enumerate(items):
        every = 4 + key % 3  # every fourth, fifth or sixth word is another one
        copy = [word() if at % every == every - 1 else w for at, w in enumerate(item)]
        docs.append((key, " ".join([word() for _ in range(30)] + copy + [word() for _ in range(30)])))
        docs.append((100 + key, " ".join(item)))  # whole copies elsewhere make no difference
    table = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(table, bench).collect()}
    assert found == {(key + more, key) for key in range(60) for more in (0, 100)}


def test_short_items_need_more_than_an_everyday_phrase(spark):
    items = [(1, "What is the capital of France"), (2, "time"), (3, "two words"), (4, "what is the"), (5, "What is the capital of France?")]
    docs = [(1, "Tell me, what is the time now"), (2, "time"), (3, "these two words"), (4, "So what is the capital of France, then")]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 4), (2, 2), (4, 1), (4, 4), (4, 5)}


def test_hits_do_not_grow_with_the_number_of_items():
    draw = random.Random(8)
    prose = draw.choices("the of a to in is it on we as".split(), k=20_000)
    words = plain_words(pa.array([" ".join(prose)]))
    for count in (200, 2000):  # items cut from everyday prose
        starts = [draw.randrange(19_000) for _ in range(count)]
        items = Items(list(range(count)), [" ".join(prose[s : s + 30]) for s in starts])
        position, place = _hits(words, words.hashes(), items)
        hits = np.searchsorted(items.run, items.run[place], side="right") - place
        assert hits.max() <= RARE_ITEMS and len(items.words) == len(set(starts))
        assert set(range(len(items.words))) == set(items.item.tolist())


@pytest.mark.parametrize("seed", range(5))
def test_alignment_equals_the_plain_recurrence(seed):
    draw = np.random.default_rng(seed)
    item, passage = draw.integers(0, 6, 12).astype(np.uint64), draw.integers(0, 6, 30).astype(np.uint64)
    table = np.zeros((13, 31))
    for i in range(1, 13):
        for j in range(1, 31):
            same = MATCH if item[i - 1] == passage[j - 1] else MISMATCH
            table[i, j] = max(0, table[i - 1, j - 1] + same, table[i - 1, j] + GAP, table[i, j - 1] + GAP)
    assert alignment(item, passage) == pytest.approx(table.max() / 12)
