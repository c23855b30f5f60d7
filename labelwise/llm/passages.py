"""Exact removal of long passages that other documents hold already.

Every run of ``WINDOW`` words that also starts in a document with a smaller key
is removed; windows are compared as they stand in the input, and a word goes if
any such window covers it.

A window's minimiser is the smallest hash among its runs of ``RUN`` words, so
equal windows have equal minimisers, and about forty neighbouring windows share
one.  Neighbouring windows with one minimiser travel together, as one packed
string, to the minimiser's bucket, where sorting the windows finds the smallest
key of each.  Two steps keep this small: minimisers that occur in a single
document are left out before any text moves, and minimisers of very many
documents are not gathered in a bucket: strings equal to one of an earlier
document go whole, and the windows of the others are counted one by one, with
partial sums on every task.

Keys are integers.  Null and empty texts have no words; rows with a null key
neither lose words nor cause others to; repeated rows with one key are one
document, and different texts under one key lose nothing to each other.  Words are runs of anything but ASCII white space, compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.llm.arrays import covered
from labelwise.llm.storage import stored
from labelwise.llm.words import Words, find_words, span_hashes, word_batches
from labelwise.sources.tables import read_table

WINDOW = 50
RUN = 12
#: A minimiser in more documents than this is counted window by window.
BUCKET_ROWS = 2000
_BUFFER_BYTES = 4 << 20


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:])


def _shared_runs(words: Words, window: int, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups of neighbouring windows with one minimiser: position of the first window, number of windows, minimiser."""
    hashes = words.hashes()
    at = words.ngram_starts(window)
    if not len(at):
        return (np.empty(0, dtype=np.int64),) * 3
    starts = np.arange(len(hashes) - run + 1)
    least = _sliding_least(span_hashes(hashes, starts, starts + run), window - run + 1)[at]
    begins = np.ones(len(at), dtype=bool)
    begins[1:] = (least[1:] != least[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(begins)
    return at[first], np.diff(np.append(first, len(at))), least[first].view(np.int64)


def _minimisers(docs: DataFrame, window: int, run: int) -> DataFrame:
    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in word_batches(batches, "_text"):
            at, count, least = _shared_runs(words, window, run)
            text = np.searchsorted(words.first, at, side="right") - 1
            yield pa.record_batch(
                [pa.array(least), *(part.column(c).take(pa.array(text)) for c in ("_id", "_version")), pa.array((at - words.first[text]).astype(np.int32)), pa.array(count.astype(np.int32))],
                names=["minimiser", "_id", "_version", "start", "windows"],
            )

    return docs.where("_id is not null").mapInArrow(found, "minimiser long, _id long, _version int, start int, windows int")


def _packed(docs: DataFrame, spans: DataFrame, window: int) -> DataFrame:
    """The text of each group of windows, as it stands in its document."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in word_batches(batches, "_text"):
            spans_of = part.column("spans")
            flat, row = spans_of.flatten(), np.repeat(np.arange(part.num_rows), np.diff(spans_of.offsets.to_numpy()))
            minimiser, start, count, hot = (flat.field(i) for i in range(4))
            at = words.first[row] + start.to_numpy()
            a, b = words.starts[at], words.ends[at + count.to_numpy() + window - 2]
            raw = words.data.tobytes()
            yield pa.record_batch(
                [minimiser, hot, *(part.column(c).take(pa.array(row)) for c in ("_id", "_version")), start, count, pa.array([raw[x:y] for x, y in zip(a.tolist(), b.tolist())], pa.binary())],
                names=["minimiser", "hot", "_id", "_version", "start", "windows", "packed"],
            )

    return docs.join(spans, ["_id", "_version"]).select("_id", "_version", "_text", "spans").mapInArrow(
        cut, "minimiser long, hot boolean, _id long, _version int, start int, windows int, packed binary"
    )


def _unpack(rows: pa.RecordBatch | pa.Table, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, document, version of its text and position of every window in packed rows."""
    packed = rows.column(rows.schema.get_field_index("packed"))
    texts = [packed] if isinstance(packed, pa.Array) else packed.chunks
    lengths = np.concatenate([np.diff(np.frombuffer(t.buffers()[1], dtype=np.int32)[t.offset : t.offset + len(t) + 1]) for t in texts])
    data = b"".join(v for t in texts for v in t.to_pylist())
    words = find_words(np.frombuffer(data, dtype=np.uint8), np.concatenate([[0], np.cumsum(lengths)]))
    at = words.ngram_starts(window)
    row = np.searchsorted(words.first, at, side="right") - 1
    ids, versions, starts = (rows.column(rows.schema.get_field_index(c)).to_numpy() for c in ("_id", "_version", "start"))
    return span_hashes(words.hashes(), at, at + window), ids[row], versions[row], starts[row] + at - words.first[row]


def _ranges(ids: np.ndarray, versions: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Join neighbouring windows of a document into ranges of first windows."""
    order = np.lexsort((at, versions, ids))
    ids, versions, at = ids[order], versions[order], at[order]
    begins = np.ones(len(at), dtype=bool)
    begins[1:] = (ids[1:] != ids[:-1]) | (versions[1:] != versions[:-1]) | (at[1:] > at[:-1] + 1)
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(at))[: len(first)] - 1
    return pa.record_batch(
        [pa.array(ids[first]), pa.array(versions[first]), pa.array(at[first].astype(np.int32)), pa.array(at[last].astype(np.int32))],
        names=["_id", "_version", "first", "last"],
    )


def repeated_windows(docs: DataFrame, window: int = WINDOW, run: int = RUN) -> DataFrame:
    """Ranges ``first`` to ``last`` of window positions per ``_id`` and ``_version`` whose words also start in a document with a smaller key."""
    groups = _minimisers(docs, window, run)
    shared = (
        groups.groupBy("minimiser")
        .agg(F.min("_id").alias("low"), F.max("_id").alias("high"), F.count("*").alias("n"))
        .where("low < high")
        .select("minimiser", (F.col("n") > BUCKET_ROWS).alias("hot"))
    )
    spans = groups.join(shared, "minimiser").groupBy("_id", "_version").agg(
        F.collect_set(F.struct("minimiser", "start", "windows", "hot")).alias("spans")
    )
    packed = _packed(docs, spans, window)

    def sort_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive in order of minimiser; whole buckets are sorted together."""
        held: list[pa.RecordBatch] = []

        def settle(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            hashes, ids, versions, at = _unpack(pa.Table.from_batches(rows), window)
            order = np.lexsort((ids, hashes))
            ranked, owner = hashes[order], ids[order]
            begins = np.ones(len(order), dtype=bool)
            begins[1:] = ranked[1:] != ranked[:-1]
            smallest = owner[np.flatnonzero(begins)][np.cumsum(begins) - 1]
            late = order[owner > smallest]
            return _ranges(ids[late], versions[late], at[late])

        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                keys = part.column(0).to_numpy()
                if sum(x.nbytes for x in held) > _BUFFER_BYTES:
                    end = int(np.searchsorted(keys, held[-1].column(0)[-1].as_py(), side="right"))
                    if end < len(keys):
                        yield settle([*held, part.slice(0, end)])
                        held, part = [], part.slice(end)
                held.append(part)
        if held:
            yield settle(held)

    cold = packed.where("not hot").select("minimiser", "_id", "_version", "start", "packed").repartition("minimiser").sortWithinPartitions("minimiser")
    from_buckets = cold.mapInArrow(sort_buckets, "_id long, _version int, first int, last int")

    def each_window(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                hashes, ids, versions, position = _unpack(batch.slice(at, 2000), window)
                yield pa.record_batch(
                    [pa.array(hashes.view(np.int64)), pa.array(ids), pa.array(versions), pa.array(position.astype(np.int32))],
                    names=["hash", "_id", "_version", "first"],
                )

    frequent = stored(packed.where("hot").select("_id", "_version", "start", "windows", "packed", F.xxhash64("packed").alias("string")), "passages")
    owned = frequent.join(frequent.groupBy("string").agg(F.min("_id").alias("_owner")), "string")
    copies = owned.where("_id > _owner").select("_id", "_version", F.col("start").alias("first"), F.expr("start + windows - 1").alias("last"))
    windows = owned.where("_id = _owner").select("_id", "_version", "start", "packed").mapInArrow(each_window, "hash long, _id long, _version int, first int")
    smallest = windows.groupBy("hash").agg(F.min("_id").alias("_low"), F.max("_id").alias("_high")).where("_low < _high")
    from_counts = windows.join(smallest, "hash").where("_id > _low").select("_id", "_version", "first", F.col("first").alias("last"))
    return from_buckets.union(copies).union(from_counts)


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Per row: ``key``, ``kept`` (the remaining words joined by spaces), ``n_words`` before and ``n_removed``."""
    rows = docs.select(F.col(key).cast("long").alias("_id"), F.col(text).alias("_text"), F.hash(F.col(text)).alias("_version"))
    ranges = repeated_windows(rows, window).groupBy("_id", "_version").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                kept, before, removed = [], [], []
                for body, gone in zip(part.column(1), part.column(2)):
                    words = (body.as_py() or "").encode().split()
                    before.append(len(words))
                    if gone.is_valid:
                        first, last = (gone.values.field(i).to_numpy() for i in range(2))
                        drop = covered(first, last - first + window, len(words))
                        words = [w for w, d in zip(words, drop.tolist()) if not d]
                    removed.append(before[-1] - len(words))
                    kept.append(b" ".join(words).decode())
                yield pa.record_batch([part.column(0), pa.array(kept, pa.string()), pa.array(before, pa.int64()), pa.array(removed, pa.int64())], names=[key, "kept", "n_words", "n_removed"])

    return rows.join(ranges, ["_id", "_version"], "left").select("_id", "_text", "ranges").mapInArrow(
        cut, f"`{key}` long, kept string, n_words long, n_removed long"
    )


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document after removing 50-word passages that earlier documents hold; texts as checksums."""
    left = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
