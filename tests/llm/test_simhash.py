"""Fingerprints and near pairs against plain definitions."""

from __future__ import annotations

import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from labelwise.llm.simhash import anchors, fingerprint, keep_one_of_each, near_duplicates, near_prints


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_definition():
    long = " ".join(random.Random(1).choices(["ab", "Cd", "É", "e f", "g\x1ch"], k=2000))
    for text in [None, "", " \n", "One", "one two", "A b\tC d", "x y " * 300, long]:
        assert fingerprint(text) == plain_fingerprint(text)


def test_all_near_pairs_are_found_at_the_anchors(spark):
    draw = random.Random(3)
    prints = {draw.getrandbits(64) for _ in range(150)} | {0, 1, 3, 7}
    for value in list(prints):
        near = value
        for bit in draw.sample(range(64), draw.randint(1, 3)):
            near ^= 1 << bit
        prints.add(near)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    expected = {(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= 2}
    found = near_prints(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    assert len(expected) > 50 and sorted((r.a, r.b) for r in found) == sorted(expected)


def test_every_bit_takes_part_in_the_anchors():
    prints = np.random.default_rng(5).integers(-(2**63), 2**63 - 1, 2000)
    row, own = anchors(prints, 0)
    assert row.tolist() == list(range(2000))
    assert max(bin((a ^ b) & (1 << 64) - 1).count("1") for a, b in zip(prints.tolist(), own.tolist())) <= 3 + 3 + 1 + 1
    for bit in range(64):  # each bit alone moves some fingerprints to another anchor
        assert (anchors(prints ^ np.int64(-(2**63) if bit == 63 else 1 << bit), 0)[1] != own).any()
    row, copies = anchors(prints, 2)
    assert len(set(zip(row.tolist(), copies.tolist()))) == len(row) < 200 * len(prints)


def test_groups_and_survivors(spark):
    text = "the quick brown fox jumps over the lazy dog " * 9
    rows = [(5, text), (3, text), (3, text), (9, "something else entirely different"), (8, None), (2, ""), (None, text)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    groups = {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()}
    assert groups == {(5, 3), (3, 3), (None, 3), (9, 9), (8, 2), (2, 2)}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 9]
    assert near_duplicates(docs.limit(0)).count() == 0
