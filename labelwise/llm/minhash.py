"""Near-duplicate documents by MinHash, with similarities confirmed on whole shingle sets.

A document is the set of its distinct shingles, runs of ``words`` words.  Two
documents are linked when their sets' intersection is at least ``percent`` per
cent of the union, and linked documents form components.

Sets are sketched by fast similarity sketching.  In each round, every shingle
falls into one of ``BINS`` bins by a hash of the round; a bin keeps the smallest
value of the first round that reaches it.  Sets that still have an empty bin after
``BINS`` rounds fill them one by one with all their shingles, so every bin is
filled, and the share of equal bins is as concentrated around the similarity as
with independent hash functions, at the cost of few rounds.  Runs of ``BAND`` bins
are bands: documents that agree in a band are compared.  A pair at a similarity of
0.8 is missed with probability 0.000003, a closer one with less.

Documents with equal sets are one node.  In each band, all nodes are first
compared with its lead, the node that meets most others and so the likely origin
of its copies.  Nodes that stay apart from their lead are then compared with all
its other partners.  Any two nodes that share a band share its lead, so no link
between components is lost, while a large family of copies takes few comparisons.
Texts travel to their lead, once or, for those apart, to each of its tasks; a task
holds about ``PARTNERS`` texts, and only links leave it.  Only texts that share a
band travel, and they are fetched once, by a sorted join whatever their number, so
that small runs show how large ones behave.

Words are runs of anything but ASCII white space with A-Z lower-cased.  A text
with fewer words than a shingle is one shingle; null, empty and blank texts have
none and are linked with nothing.  Rows with a null key are linked with nothing
either; repeated rows with one key are one document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.llm.arrays import repeats, sums
from labelwise.llm.components import connected_components
from labelwise.llm.storage import free_shuffles, stored
from labelwise.llm.words import Words, find_words, mix, slices, span_hashes, text_bytes
from labelwise.sources.tables import read_table

SHINGLE_WORDS, MIN_PERCENT = 2, 80
BINS, BAND = 160, 5
#: Documents of one lead that are held in one task.
PARTNERS = 1000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_EMPTY = np.uint64(2**64 - 1)


def lower_words(texts: pa.Array) -> Words:
    data, bounds = text_bytes(texts)
    return find_words(_LOWER[data], bounds)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a batch and the first of each text, repeats included."""
    counts = np.diff(words.first)
    n = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    first = np.append(0, np.cumsum(n))
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], n)
    ends = np.minimum(at + size, np.repeat(words.first[1:], n))
    return span_hashes(words.hashes(), at, ends), first


def sketches(values: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """The bins of every text's set of hashes, one row per text; texts without hashes have empty bins."""
    out = np.full((texts, BINS), _EMPTY)
    flat = out.ravel()
    for round_ in range(2 * BINS):
        if not len(values):
            break
        h = mix(values ^ mix(np.full(1, round_ + 1, dtype=np.uint64)))
        bins = (h & np.uint64(0xFFFFFF)) % np.uint64(BINS) if round_ < BINS else np.uint64(round_ - BINS)
        np.minimum.at(flat, text * BINS + bins.astype(np.int64), (np.uint64(round_) << np.uint64(40)) | (h >> np.uint64(24)))
        unfilled = (out == _EMPTY).any(axis=1)[text]
        values, text = values[unfilled], text[unfilled]
    return out


def band_hashes(bins: np.ndarray) -> np.ndarray:
    """One hash for every run of ``BAND`` bins, one row per text."""
    bands = np.zeros((len(bins), BINS // BAND), dtype=np.uint64) + np.arange(BINS // BAND, dtype=np.uint64)
    for i in range(BAND):
        bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + bins[:, i::BAND])
    return bands


def _sketched(docs: DataFrame, words: int) -> DataFrame:
    """Per row: ``_id``, ``n_shingles``, the set's identity and its bands."""

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                hashes, first = shingles(lower_words(part.column(1)), words)
                text = np.repeat(np.arange(part.num_rows), np.diff(first))
                _, again = repeats(mix(hashes + text.astype(np.uint64)))
                size = sums(~again, first)
                identity = []
                for salt in (1, 2):
                    total = np.append(np.uint64(0), np.cumsum(np.where(again, np.uint64(0), mix(hashes ^ np.uint64(salt))), dtype=np.uint64))
                    identity.append((total[first[1:]] - total[first[:-1]]).view(np.int64))
                bands = band_hashes(sketches(hashes, text, part.num_rows))
                ends = np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel().view(np.int64)))
                yield pa.record_batch(
                    [part.column(0), pa.array(size), *map(pa.array, identity), lists],
                    names=["_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    id_type = docs.schema["_id"].dataType.simpleString()
    return docs.select("_id", "_text").mapInArrow(found, f"_id {id_type}, n_shingles long, set_a long, set_b long, bands array<long>")


class HeldSets:
    """Shingle sets that others are compared with, by an index from shingle to set."""

    def __init__(self) -> None:
        self.sets: list[np.ndarray] = []
        self.parts: list = []
        self.keys: list = []
        self.index: tuple[np.ndarray, np.ndarray] | None = None

    def add(self, shingle_set: np.ndarray, key, part) -> None:
        self.sets.append(shingle_set), self.keys.append(key), self.parts.append(part)
        self.index = None

    def similar(self, shingle_set: np.ndarray, part, percent: int) -> list:
        """Keys of similar sets, one of each part other than ``part``."""
        if self.index is None:
            shingle, owner = np.concatenate([*self.sets, shingle_set[:0]]), np.repeat(np.arange(len(self.sets)), [len(x) for x in self.sets])
            order = np.argsort(shingle, kind="stable")
            self.index = shingle[order], owner[order]
        shingle, owner = self.index
        low, high = (np.searchsorted(shingle, shingle_set, side=side) for side in ("left", "right"))
        count = high - low
        at = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
        common = np.bincount(owner[at], minlength=len(self.sets))
        union = np.array([len(x) for x in self.sets]) + len(shingle_set) - common
        return list({self.parts[i]: self.keys[i] for i in np.flatnonzero(100 * common >= percent * union) if self.parts[i] != part}.values())


def _links(places: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Similar documents ``a`` and ``b`` among those sent to one ``lead`` and ``task``.

    Each document with ``searches`` is compared with all without; one link is
    enough for each ``part``, the component known so far.
    """
    gathered = docs.hint("merge").join(stored(places, "places"), "_id").select("lead", "task", "searches", "_id", "part", "_text")

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, held = None, HeldSets()
        for batch in batches:
            for rows in slices(batch, "_text"):
                hashes, first = shingles(lower_words(rows.column(5)), words)
                a, b = [], []
                for i, (lead, task, searches, key, part) in enumerate(zip(*(rows.column(c).to_pylist() for c in range(5)))):
                    own = np.unique(hashes[first[i] : first[i + 1]])
                    if (lead, task) != here:
                        here, held = (lead, task), HeldSets()
                    if searches:
                        b += held.similar(own, part, percent)
                        a += [key] * (len(b) - len(a))
                    else:
                        held.add(own, key, part)
                keys = rows.column(3).type
                yield pa.record_batch([pa.array(a, keys), pa.array(b, keys)], names=["a", "b"])

    id_type = docs.schema["_id"].dataType.simpleString()
    in_order = gathered.repartition("lead", "task").sortWithinPartitions("lead", "task", "searches")
    return stored(in_order.mapInArrow(compared, f"a {id_type}, b {id_type}"), "links")


def _task(member: str) -> Column:
    return F.pmod(F.xxhash64(member), F.col("tasks")).cast("int").alias("task")


def node_links(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that join all similar nodes with a common lead; ``pairs`` has every ``lead`` with each ``member``."""
    leads = stored(pairs.groupBy("lead").agg(F.count("*").alias("members")).withColumn("tasks", F.expr(f"cast(1 + members div {PARTNERS} as int)")), "leads")
    every_task = F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task")
    members = pairs.join(leads, "lead").select("lead", _task("member"), F.lit(True).alias("searches"), F.col("member").alias("_id"), F.col("member").alias("part"))
    links = _links(members.union(leads.select("lead", every_task, F.lit(False), "lead", "lead")), docs, words, percent)

    groups = connected_components(links)
    of_lead = leads.join(groups, F.col("lead") == F.col("node"), "left").select("lead", "members", "tasks", F.coalesce("component", "lead").alias("lead_part"))
    placed = pairs.join(groups, F.col("member") == F.col("node"), "left").select("lead", F.col("member").alias("_id"), F.coalesce("component", "member").alias("part"))
    placed = stored(placed.join(of_lead.where("members > 1"), "lead"), "members")
    apart = placed.where("part != lead_part")
    beside = placed.join(apart.select("lead").distinct(), "lead", "left_semi")
    more = beside.select("lead", _task("_id"), F.lit(False).alias("searches"), "_id", "part").union(
        apart.select("lead", every_task, F.lit(True), "_id", "part")
    )
    return links.union(_links(more, docs, words, percent))


def similar_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``, the smallest key linked to it over any number of steps."""
    docs = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
    sketched = stored(_sketched(docs, words), "sketches")
    filled = sketched.where("n_shingles > 0 and _id is not null")
    nodes = stored(
        filled.groupBy("set_a", "set_b").agg(F.min("_id").alias("node"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("bands").alias("bands")),
        "sets",
    )
    # A set of n shingles has no similar but unequal set unless n of n + 1 are enough.
    wide = nodes.where(f"100 * n_shingles >= {percent} * (n_shingles + 1)")
    banded = wide.select("node", F.explode("bands").alias("band"))
    met = stored(banded.join(banded.groupBy("band").count().where("count > 1"), "band"), "bands")
    origin = F.max(F.struct("weight", "node"))["node"].alias("lead")
    leads = met.join(met.groupBy("node").agg(F.sum("count").alias("weight")), "node").groupBy("band").agg(origin)
    pairs = stored(met.join(leads, "band").where("node != lead").select("lead", F.col("node").alias("member")).distinct(), "pairs")
    texts = stored(docs.hint("merge").join(met.select(F.col("node").alias("_id")).distinct(), "_id", "left_semi"), "texts")
    free_shuffles(docs.sparkSession)
    groups = connected_components(node_links(pairs, texts, words, percent))
    known = nodes.join(groups, "node", "left").select(
        F.col("set_a").alias("_a"), F.col("set_b").alias("_b"), F.coalesce("component", "node").alias("component_id")
    )
    same = (F.col("set_a") == F.col("_a")) & (F.col("set_b") == F.col("_b")) & F.col("_id").isNotNull() & (F.col("n_shingles") > 0)
    return sketched.join(known, same, "left").select(
        F.col("_id").alias(key), "n_shingles", F.coalesce("component_id", "_id").alias("component_id")
    )


def document_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families of near copies in the documents table, by two-word shingles; the first document of each is kept."""
    found = similar_documents(read_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
