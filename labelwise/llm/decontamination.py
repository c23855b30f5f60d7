"""Training documents that contain benchmark items, copied, edited or paraphrased.

Rare word runs of the items are the seeds: at every word of an item starts a run of
three words or, if more than ``RARE_ITEMS`` items hold that one, of 6, 12, ... words.
A copy is so met wherever three neighbouring words of it are left unchanged,
and one word of a document starts few hits, however many items there are.  Where
a document shares a seed with an item, Smith-Waterman alignment of the item's
words with the passage around the seed gives a score from 0 to 1: the share of
the item found again, less its edits.  Passages that hold too few of the item's
words to reach the least score are left out before.

The least score rises for short items, so that at least ``LEAST_WORDS`` words
speak for a copy: items with no more words than that must occur whole, and items
with fewer than three words match only texts that consist of them.

Documents are never shuffled; they are read once for every ``BLOCK_ITEMS`` items, so a
benchmark of any size needs bounded memory in a task.  Words are compared without
case or ASCII punctuation.  Null and empty texts and items match nothing; equal
items are all reported.  Repeated documents are judged one by one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.llm.storage import free_name
from labelwise.llm.words import Words, find_words, slices, span_hashes, text_bytes
from labelwise.session import materialise
from labelwise.sources.tables import read_table

SEED_WORDS = 3
RARE_ITEMS = 8  # a run that more items hold is no seed; a longer one from the same word is
MIN_SCORE, LEAST_WORDS = 0.5, 7
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5
BLOCK_ITEMS = 20_000

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32


def plain_words(texts: pa.Array) -> Words:
    """Words without case or ASCII punctuation."""
    data, bounds = text_bytes(pc.utf8_lower(texts))
    return find_words(_PLAIN[data], bounds)


class Items:
    """Distinct benchmark items as word hashes, with the ids of each and all their seeds."""

    def __init__(self, ids: list, texts: list[str | None], rare: int = RARE_ITEMS) -> None:
        words = plain_words(pa.array(texts, pa.string()))
        hashes = words.hashes()
        same: dict[bytes, list] = defaultdict(list)
        for i, own in enumerate(np.split(hashes, words.first[1:-1])):
            if len(own):
                same[own.tobytes()].append(ids[i])
        self.ids = list(same.values())
        self.words = [np.frombuffer(own, dtype=np.uint64) for own in same]
        run, item, at = self._seeds(rare)
        order = np.argsort(run, kind="stable")
        self.run, self.item, self.at = run[order], item[order], at[order]
        self.sizes: list[int] = np.unique(self._size[order]).tolist()

    def _seeds(self, rare: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, item and position of every seed."""
        lengths = np.array([len(w) for w in self.words], dtype=np.int64)
        hashes = np.concatenate([*self.words, np.empty(0, dtype=np.uint64)])
        first = np.cumsum(lengths) - lengths
        whole = lengths <= LEAST_WORDS
        chosen = [(np.flatnonzero(whole), first[whole], lengths[whole])]
        item = np.repeat(np.arange(len(lengths)), lengths)
        start = np.flatnonzero(~whole[item])
        seeded, size = whole.copy(), SEED_WORDS
        while len(start):
            start = start[start + size <= (first + lengths)[item[start]]]
            _, back, holders = np.unique(span_hashes(hashes, start, start + size), return_inverse=True, return_counts=True)
            few = holders[back] <= rare
            chosen.append((item[start[few]], start[few], np.full(few.sum(), size)))
            seeded[item[start[few]]] = True
            start, size = start[~few], 2 * size
        rest = np.flatnonzero(~seeded)  # every run is frequent, but no other item is equal
        chosen.append((rest, first[rest], lengths[rest]))
        of, begin, self._size = (np.concatenate(x) for x in zip(*chosen))
        return span_hashes(hashes, begin, begin + self._size), of, begin - first[of]


def least_score(words: int, min_score: float) -> float:
    """The score that a copy of an item with so many words must reach."""
    return max(min_score, min(1.0, LEAST_WORDS / words))


def _hits(words: Words, hashes: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Word positions in a batch where a seed starts, and the seed's first index in the sorted ``items.run``."""
    positions, found = [], []
    for size in items.sizes:
        at = words.ngram_starts(size)
        own = span_hashes(hashes, at, at + size)
        place = np.minimum(np.searchsorted(items.run, own), len(items.run) - 1)
        same = items.run[place] == own
        positions.append(at[same]), found.append(place[same])
    return np.concatenate(positions), np.concatenate(found)


def alignment(item: np.ndarray, passage: np.ndarray) -> float:
    """Best local alignment of two word sequences, as a share of the item's perfect score."""
    steps = np.arange(len(passage) + 1) * GAP
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        new = np.maximum(row + GAP, 0.0)
        np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH), out=new[1:])
        row = np.maximum.accumulate(new - steps) + steps
        best = max(best, float(row.max()))
    return best / (MATCH * len(item))


def _aligned(words: Words, hashes: np.ndarray, items: Items, min_score: float) -> Iterator[tuple[int, Any, float, int, int]]:
    """Text, item id, score and passage (first and last word) of every item found in a batch."""
    position, place = _hits(words, hashes, items)
    last = np.searchsorted(items.run, items.run[place], side="right")
    count = last - place
    hit = np.repeat(np.arange(len(place)), count)
    entry = np.arange(len(hit)) - np.repeat(np.cumsum(count) - count, count) + place[hit]
    text = np.searchsorted(words.first, position[hit], side="right") - 1
    begins: dict[tuple[int, int], set[int]] = defaultdict(set)
    for t, i, start in zip(text.tolist(), items.item[entry].tolist(), (position[hit] - items.at[entry]).tolist()):
        begins[t, i].add(start)
    for (t, i), starts in begins.items():
        item, low, high = items.words[i], int(words.first[t]), int(words.first[t + 1])
        least = least_score(len(item), min_score)
        if len(item) < SEED_WORDS and high - low != len(item):
            continue
        slack = len(item) // 4 + 2
        passages: list[list[int]] = []
        for start in sorted(starts):
            if not passages or start > passages[-1][0] + slack:
                passages.append([start, start])
            passages[-1][1] = start
        best = (0.0, 0, 0)
        for earliest, latest in passages:
            a, b = max(low, earliest - slack), min(high, latest + len(item) + 2 * slack)
            if np.isin(item, hashes[a:b]).sum() >= least * len(item):  # no score exceeds the share of words found
                best = max(best, (alignment(item, hashes[a:b]), a - low, b - low))
        if best[0] >= least:
            for key in items.ids[i]:
                yield t, key, *best


def find_leaks(
    docs: DataFrame, items: DataFrame, *, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
    item_text: str = "text", min_score: float = MIN_SCORE, block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """One row per document and item found in it: both keys, ``score``, and the passage as word numbers."""
    texts = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
    blocks = max(1, -(-items.count() // block_items))
    numbered = items.select(F.col(item_key).alias("_item"), F.col(item_text).alias("_text"))
    block = F.pmod(F.xxhash64("_item", "_text"), F.lit(blocks))
    id_type, item_type = texts.schema["_id"].dataType.simpleString(), numbered.schema["_item"].dataType.simpleString()
    return reduce(
        DataFrame.union,
        [_leaks_of(texts, numbered.where(block == b), min_score, key, item_key, id_type, item_type) for b in range(blocks)],
    )


def _leaks_of(texts: DataFrame, block: DataFrame, min_score: float, key: str, item_key: str, id_type: str, item_type: str) -> DataFrame:
    rows = block.orderBy("_item").collect()  # at most about BLOCK_ITEMS benchmark items
    items = Items([r["_item"] for r in rows], [r["_text"] for r in rows])
    schema = f"`{key}` {id_type}, `{item_key}` {item_type}, score double, first_word int, end_word int"
    if not len(items.run):
        return texts.sparkSession.createDataFrame([], schema)

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                words = plain_words(part.column(1))
                found = list(_aligned(words, words.hashes(), items, min_score))
                t, i, score, a, b = zip(*found) if found else ((), (), (), (), ())
                yield pa.record_batch(
                    [
                        part.column(0).take(pa.array(t, pa.int64())),
                        pa.array(i, item_arrow),
                        pa.array(score, pa.float64()), pa.array(a, pa.int32()), pa.array(b, pa.int32()),
                    ],
                    names=[key, item_key, "score", "first_word", "end_word"],
                )

    item_arrow = pa.array([r["_item"] for r in rows]).type
    return texts.mapInArrow(aligned, schema)


def without_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents in which no benchmark item was found, with all their columns."""
    name = free_name(docs, "_leaked")
    leaked = materialise(find_leaks(docs, items, key=key, text=text, **options).select(F.col(key).alias(name)).distinct())
    return docs.join(leaked, F.col(key).eqNullSafe(F.col(name)), "left_anti")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
