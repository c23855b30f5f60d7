"""Packed sequences give back every document's tokens."""

from __future__ import annotations

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from labelwise.llm.packing import CAPACITY, END, default_ranks_file, exact_complement, pack, plan_patterns, training_sequences

TEXTS = ["", None, "Hello  world\n\n it's 123", "<|endoftext|> spelled out", "żółć 漢字 🙂 x", "word " * 3000, "a" * 5000, "x" + " " * 1_000_000 + "y", "\n" * 30_000, " \n" * 20_000 + "\u3000z", "Hello  world\n\n it's 123"]


def test_round_trip(spark, small_dir):
    real = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").limit(60).collect()]
    texts = dict(enumerate(TEXTS + real))
    packed = pack(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), default_ranks_file(), with_ids=True)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows, documents = packed.collect(), defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert row.start == len(documents[row.doc_id]) and row.ids_crc32 == crc32(row.ids)
        assert row.length == CAPACITY or row.piece == 0
        documents[row.doc_id] += np.frombuffer(row.ids, dtype="<u4").tolist()
    assert documents == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, END] for i, t in texts.items()}
    places = defaultdict(list)
    for row in rows:
        places[row.sequence_id].append((row.offset, row.length))
    for parts in places.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= CAPACITY
    total = sum(r.length for r in rows)
    assert len(places) <= -(-total // CAPACITY) + 1
    assert {r.sequence_id: len(r.ids) // 4 for r in training_sequences(packed).collect()}.keys() == places.keys()


def test_complements_respect_counts():
    counts = np.zeros(11, dtype=np.int64)
    counts[[3, 4]] = 1
    assert exact_complement(counts, 7) == (4, 3)
    assert exact_complement(counts, 6) is None  # there is one 3 only
    counts[2] = 2
    assert exact_complement(counts, 8) == (4, 2, 2)


def test_plan_uses_every_length_once():
    lengths = {10: 3, 7: 5, 6: 4, 3: 2, 1: 9}
    plan = plan_patterns(dict(lengths), 10)
    used = {n: sum(pattern.count(n) * times for pattern, times in plan) for n in lengths}
    assert used == lengths and all(sum(pattern) <= 10 for pattern, _ in plan)
    assert plan_patterns({}, 10) == []


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), default_ranks_file()).count() == 0
