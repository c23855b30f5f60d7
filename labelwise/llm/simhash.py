"""Near-duplicate documents by SimHash, compared at the anchors of a covering code.

A document's fingerprint has 64 bits; near copies differ in few of them.  To
find all pairs within ``max_bits`` without comparing everything, the bits are cut
into blocks of 23, 23, 15 and 3, the lengths of perfect codes (Golay, Golay,
Hamming, repetition): every block value lies within the code's radius of exactly
one code word.  Four code words, one per block, are an anchor.  Each distinct
fingerprint is filed at its own anchor and copied to every anchor within the
covering radius plus the threshold, so any two fingerprints within the threshold
meet at the anchor of the smaller one, where all 64 bits are compared.  There are
2**36 anchors, so few fingerprints that are not near meet, in large collections
too.  Equal fingerprints are collapsed first, so a text copied a million times is
compared once.

Words are runs of anything but ASCII white space with A-Z lower-cased, shingles
are runs of ``words`` words joined by a space, repeats included; a shorter text
is one shingle.  Null, empty and blank texts have fingerprint zero and are
linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from labelwise.llm.components import connected_components
from labelwise.llm.storage import free_name
from labelwise.session import materialise
from labelwise.sources.tables import read_table

SHINGLE_WORDS, MAX_BITS, SEED = 3, 2, 42


class Code(NamedTuple):
    """A perfect cyclic code: every value of ``length`` bits lies within ``radius`` bits of exactly one code word."""

    length: int
    generator: int  # polynomial over two elements; code words are its multiples
    radius: int

    @property
    def checks(self) -> int:
        return self.generator.bit_length() - 1


GOLAY = Code(23, 0b101011100011, 3)  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
HAMMING = Code(15, 0b10011, 1)  # x^4 + x + 1
REPETITION = Code(3, 0b111, 1)  # x^2 + x + 1
BLOCKS = (GOLAY, GOLAY, HAMMING, REPETITION)  # from the lowest bit on; 64 bits in all


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash: a bit is set if it is set in over half of the shingles' hashes."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    body = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = (ends - [len(w) + 1 for w in found]).tolist()
    ends = (ends - 1).tolist()
    size = min(words, len(found))
    hashes = np.array([xxh64_intdigest(body[a:b], SEED) for a, b in zip(starts, ends[size - 1 :])], dtype=np.uint64)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 255):  # eight byte-wide counters per number hold up to 255 hashes
        some = hashes[at : at + 255]
        for bit in range(8):
            packed = ((some >> np.uint64(bit)) & np.uint64(0x0101010101010101)).sum(dtype=np.uint64)
            counts[bit::8] += np.array([packed], dtype="<u8").view(np.uint8)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * counts > len(hashes)))


def with_fingerprints(docs: DataFrame, text: str, words: int = SHINGLE_WORDS, name: str = "fingerprint") -> DataFrame:
    """Replace the text column by its fingerprint, a signed 64-bit number; other columns stay."""
    kept = [c for c in docs.columns if c != text]

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                prints = np.array([fingerprint(x.as_py(), words) for x in part.column(0)], dtype=np.uint64)
                yield pa.record_batch([*part.columns[1:], pa.array(prints.view(np.int64))], names=[*kept, name])

    rows = docs.select(F.col(f"`{text}`"), *[F.col(f"`{c}`") for c in kept])
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:]]
    return rows.mapInArrow(hashed, ", ".join([*fields, f"`{name}` long"]))


def _remainder(code: Code, values: np.ndarray) -> np.ndarray:
    """What is left of each block value after division by the code's generator; 0 for code words."""
    values = values.copy()
    for bit in range(code.length - 1, code.checks - 1, -1):
        values ^= np.where((values >> bit) & 1, code.generator << (bit - code.checks), 0)
    return values


@cache
def _flips(code: Code, beyond: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bit patterns of weight up to the radius plus ``beyond``, by remainder, light ones first.

    With them: the bits that each has beyond the radius, where each remainder's
    patterns start, and how many of them have at most 0, 1, ... such bits.
    """
    most = min(code.radius + beyond, code.length)
    flips = np.array([sum(1 << b for b in bits) for w in range(most + 1) for bits in combinations(range(code.length), w)])
    excess = np.array([max(0, x.bit_count() - code.radius) for x in flips.tolist()])
    left = _remainder(code, flips)
    order = np.argsort(left, kind="stable")
    within = np.stack([np.bincount(left[excess <= more], minlength=1 << code.checks) for more in range(beyond + 1)])
    return flips[order], excess[order], np.cumsum(within[-1]) - within[-1], within


def anchors(prints: np.ndarray, beyond: int) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint's anchors within the covering radius plus ``beyond`` bits: row and anchor.

    With ``beyond`` = 0 every fingerprint has exactly one, its own.
    """
    row, anchor = np.arange(len(prints)), np.zeros(len(prints), dtype=np.int64)
    spare, low = np.full(len(prints), beyond), 0  # bits that the blocks to come may lie beyond their radius
    for code in BLOCKS:
        flips, excess, first, within = _flips(code, beyond)
        block = (prints >> low) & ((1 << code.length) - 1)
        left = _remainder(code, block)[row]
        count = within[spare, left]
        last = np.repeat(np.arange(len(row)), count)
        at = np.arange(len(last)) + np.repeat(first[left] - np.cumsum(count) + count, count)
        row, spare = row[last], spare[last] - excess[at]
        anchor = anchor[last] | ((block[row] ^ flips[at]) << low)
        low += code.length
    return row, anchor


def _filed(prints: DataFrame, beyond: int, name: str) -> DataFrame:
    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for some in np.array_split(values, len(values) // 2000 + 1):
                row, anchor = anchors(some, beyond)
                yield pa.record_batch([pa.array(anchor), pa.array(some[row])], names=["anchor", name])

    return prints.mapInArrow(spread, f"anchor long, `{name}` long")


def near_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct fingerprints in column ``fingerprint`` that differ in at most ``max_bits``."""
    own, copied = _filed(prints, 0, "a"), _filed(prints, max_bits, "b")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return own.join(copied, "anchor").where(close).select("a", "b")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` and ``component_id``, the smallest key linked to it.

    Rows with a null key take part; a component of such rows only has a null id.
    """
    printed = materialise(with_fingerprints(docs.select(key, text), text, words))
    distinct = materialise(printed.groupBy("fingerprint").agg(F.min(key).alias("_first")))
    groups = connected_components(near_prints(distinct.select("fingerprint"), max_bits))
    member = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "_first", F.coalesce("component", "fingerprint").alias("_group")
    )
    smallest = member.groupBy("_group").agg(F.min("_first").alias("component_id"))
    return printed.join(member.join(smallest, "_group").select("fingerprint", "component_id"), "fingerprint").select(
        key, "fingerprint", "component_id"
    )


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents whose key is the smallest of their group, with all their columns; repeated rows once."""
    found = near_duplicates(docs, key, text)
    first, body = free_name(docs, "_kept"), free_name(docs, "_body")
    firsts = found.where(F.col(key).eqNullSafe(F.col("component_id"))).select(F.col(key).alias(first)).distinct()
    kept = docs.join(firsts, F.col(key).eqNullSafe(F.col(first)), "left_semi")
    return kept.withColumn(body, F.xxhash64(text)).dropDuplicates([key, body]).drop(body)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table: three-word shingles, at most two differing bits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
