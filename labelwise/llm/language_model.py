"""How likely each document is under an n-gram model of all the others.

A word scores the share of its ``ORDER - 1`` predecessors' occurrences that it
follows; where that sequence occurs nowhere else, the score of the next shorter
context counts, times ``BACKOFF`` ("stupid backoff").  Counts cover all
documents except the one being scored, so no text vouches for itself.

Documents are dealt into blocks.  A block lists its distinct n-grams once, packed
per hash bucket; each bucket adds up the counts of its n-grams over all blocks
and answers every block in the order it was asked, and the block sums the scores
per document.  So a frequent n-gram costs one entry per block, and no bucket or
block grows with the corpus: their number does.

Words are runs of anything but ASCII white space, compared exactly.  Null, empty
and blank texts have no words, a total of 0 and a null mean.  Repeated rows are
documents of their own and vouch for each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.llm.arrays import sums
from labelwise.llm.words import find_words, mix, slices, span_hashes, text_bytes
from labelwise.sources.tables import read_table

ORDER, BACKOFF = 3, 0.4
#: Occurrences that a word counts for which no other document has.
UNKNOWN = 0.5
#: Text per block and per bucket; together they bound the memory of a task.
BLOCK_BYTES, BUCKET_BYTES = 8 << 20, 4 << 20

_LOW_BITS = 40  # of an n-gram's hash, kept beside its bucket


def _word_hashes(texts: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the column ``_text``, and the number of words in each text."""
    hashes, counts = [np.empty(0, dtype=np.uint64)], [np.empty(0, dtype=np.int64)]
    for batch in texts:
        for part in slices(batch, "_text"):
            words = find_words(*text_bytes(part.column("_text")))
            hashes.append(words.hashes())
            counts.append(np.diff(words.first))
    return np.concatenate(hashes), np.concatenate(counts)


def ngram_codes(hashes: np.ndarray, counts: np.ndarray, order: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that end at each word, row n - 1 for length n, as bucket and hash bits; and where they exist."""
    n = len(hashes)
    place = np.arange(n) - np.repeat(np.cumsum(counts) - counts, counts)
    exists = place >= np.arange(order)[:, None]
    codes = np.zeros((order, n), dtype=np.uint64)
    for length in range(1, order + 1):
        ends = np.flatnonzero(exists[length - 1]) + 1
        h = span_hashes(hashes, ends - length, ends)
        bucket = (h >> np.uint64(_LOW_BITS)) % np.uint64(buckets)
        codes[length - 1, ends - 1] = (bucket << np.uint64(_LOW_BITS)) | (h & np.uint64((1 << _LOW_BITS) - 1))
    return codes, exists


def pack_numbers(values: np.ndarray, width: int) -> bytes:
    """The ``width`` low bytes of whole numbers, all lowest bytes first, so that small numbers compress well."""
    return np.ascontiguousarray(values, dtype="<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack_numbers(data: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    out[:, :width] = planes.T
    return out.view("<u8").ravel()


def backoff_scores(counts: np.ndarray, exists: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Natural-log score of each word from its n-grams' counts (row n - 1 for length n) and the words counted in all."""
    score = np.log(np.maximum(counts[0], UNKNOWN) / np.maximum(total, 1))
    for shorter, longer, there in zip(counts, counts[1:], exists[1:]):
        context = np.maximum(np.append(1, shorter[:-1]), 1)  # the same words without the last one
        seen = there & (longer > 0)
        score = np.where(seen, np.log(np.maximum(longer, 1) / context), score + there * np.log(BACKOFF))
    return score


def score_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", order: int = ORDER,
    block_bytes: int = BLOCK_BYTES, bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Per row: ``key``, ``n_words``, ``log_score`` (sum over the words) and ``mean_log_score``."""
    body = F.coalesce(F.col(text), F.lit(""))
    size = docs.select(
        F.sum(F.octet_length(body)).alias("n_bytes"), F.sum(F.regexp_count(body, F.lit(r"[^\x20\x09-\x0D]+"))).alias("n_words")
    ).first()
    blocks, buckets = (int((size["n_bytes"] or 0) // most) + 1 for most in (block_bytes, bucket_bytes))
    corpus_words = size["n_words"] or 0

    dealt = docs.select(
        F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)).cast("int").alias("block"),
        F.col(key).alias("_id"),
        F.col(text).alias("_text"),
    ).repartitionById(blocks, "block")

    def ask(table: pa.Table) -> pa.Table:
        codes, exists = ngram_codes(*_word_hashes(table.to_batches()), order, buckets)
        distinct, n = np.unique(codes[exists], return_counts=True)
        bucket, first = np.unique(distinct >> np.uint64(_LOW_BITS), return_index=True)
        rows = [
            (pack_numbers(np.diff(some & np.uint64((1 << _LOW_BITS) - 1), prepend=np.uint64(0)), 5), pack_numbers(count, 4))
            for some, count in zip(np.split(distinct, first[1:]), np.split(n, first[1:]))
        ][: len(bucket)]
        block = table.column("block")[0].as_py()
        return pa.table({
            "bucket": pa.array(bucket.astype(np.int32)), "block": pa.array([block] * len(bucket), pa.int32()),
            "ngrams": pa.array([r[0] for r in rows], pa.binary()), "counts": pa.array([r[1] for r in rows], pa.binary()),
        })

    def add_up(table: pa.Table) -> pa.Table:
        asked = [np.cumsum(unpack_numbers(x, 5), dtype=np.uint64) for x in table.column("ngrams").to_pylist()]
        counts = np.concatenate([unpack_numbers(x, 4) for x in table.column("counts").to_pylist()])
        _, place = np.unique(np.concatenate(asked), return_inverse=True)
        totals = np.bincount(place, weights=counts).astype(np.uint64)[place]
        answers = np.split(totals, np.cumsum([len(x) for x in asked])[:-1])
        packed = pa.array([pack_numbers(x, 5) for x in answers], pa.binary())
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "totals": packed})

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        hashes, counts = _word_hashes(texts.to_batches())
        codes, exists = ngram_codes(hashes, counts, order, buckets)
        packed = answers.sort_by("bucket").column("totals").to_pylist()
        totals = np.concatenate([np.empty(0, dtype=np.uint64), *(unpack_numbers(x, 5) for x in packed)])
        owner = np.broadcast_to(np.repeat(np.arange(len(counts), dtype=np.uint64), counts), codes.shape)[exists]
        others, used = np.zeros(codes.shape), codes[exists]
        others[exists] = totals[np.unique(used, return_inverse=True)[1]]
        _, same, own = np.unique(mix(used) + owner, return_inverse=True, return_counts=True)
        others[exists] -= own[same]
        each = backoff_scores(others, exists, corpus_words - np.repeat(counts, counts))
        total = sums(each, np.append(0, np.cumsum(counts)))
        mean = pa.array(total / np.maximum(counts, 1), mask=counts == 0)
        return pa.table({key: texts.column("_id"), "n_words": pa.array(counts), "log_score": pa.array(total), "mean_log_score": mean})

    asked = dealt.groupBy("block").applyInArrow(ask, "bucket int, block int, ngrams binary, counts binary")
    answers = asked.groupBy("bucket").applyInArrow(add_up, "block int, bucket int, totals binary")
    key_type = dealt.schema["_id"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(answers.repartitionById(blocks, "block").groupBy("block")).applyInArrow(
        score, f"`{key}` {key_type}, n_words long, log_score double, mean_log_score double"
    )


def document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the documents table under a three-word model of the whole table."""
    return score_documents(read_table(spark, data_dir, "documents"))
