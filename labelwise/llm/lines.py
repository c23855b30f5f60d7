"""Fuzzy duplicate lines across documents, with DataFrame functions only.

A line is described by its character shingles: the ``SHINGLE`` characters from
each word's start on and, in longer words, from every further character on that
has as many left in the word.  So each character counts, also in addresses and in
scripts that set no spaces.  Its signature is the ``SIGNATURE`` smallest shingle hashes
(MinHash with one permutation), and every pair of them is a band: lines with a
Jaccard similarity of 0.8 share a band with probability 0.97, of 0.9 with 0.996.  Lines that share a
band are verified by the exact Jaccard similarity of their shingle sets, and
verified links are joined into components, of which the first line, by document
key and position, stays.

Identical lines are collapsed first, so a line repeated in a third of all
documents costs one row.  Every line is first compared with two others of each of its
bands, the most frequent one among them: edited copies resemble their common original more
than each other.  Only lines that this leaves in different components are compared with
each other, so a large family of near copies needs few comparisons and no link is
lost.  Blank lines always stay.  Null and empty texts stay as they are, rows that
are repeated keep the same lines, and other columns pass by untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.llm.components import connected_components
from labelwise.llm.storage import free_name, free_shuffles, stored
from labelwise.sources.tables import read_table

SHINGLE, SIGNATURE, MIN_SIMILARITY = 12, 4, 0.8


def shingle_hashes(line: Column) -> Column:
    """Distinct hashes of the line's shingles, in ascending order."""
    # The next shingle starts one character on while a whole one is left in the word, else at the next word.
    starts = F.regexp_extract_all(line, F.lit(rf"(?s)(?=(\S.{{0,{SHINGLE - 1}}}))(?:\S(?=\S{{{SHINGLE}}})|\S++)"), F.lit(1))
    return F.sort_array(F.array_distinct(F.transform(starts, lambda s: F.xxhash64(s))))


def _numbered_lines(docs: DataFrame) -> DataFrame:
    lines = docs.select("_id", "_doc", F.posexplode(F.split("_text", "\n")).alias("no", "line"))
    return lines.withColumn("h", F.when(F.col("line").rlike(r"\S"), F.xxhash64("line")))


def _marks(shingles: str) -> list[Column]:
    """A 256-bit picture of a shingle set: every shingle sets one bit."""
    return [
        F.expr(f"aggregate(filter({shingles}, s -> (s >> 6 & 3) = {word}), 0L, (m, s) -> m | shiftleft(1L, s & 63))").alias(f"marks_{word}")
        for word in range(4)
    ]


def _may_be_similar(a: list[str], b: list[str], sizes: Column) -> Column:
    """False only for sets that differ in too many shingles: each bit that differs stands for one at least."""
    differing = sum((F.bit_count(F.col(x).bitwiseXOR(F.col(y))) for x, y in zip(a, b)), F.lit(0))
    return differing * (1 + MIN_SIMILARITY) <= sizes * (1 - MIN_SIMILARITY) + 1e-6


def _similar(a: str, b: str) -> Column:
    """Whether two shingle sets have a Jaccard similarity of ``MIN_SIMILARITY``; sizes that rule it out decide first."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return (small >= MIN_SIMILARITY * large) & (common >= MIN_SIMILARITY * (small + large - common))


def line_bands(signature: Column) -> Column:
    """Bands of a line: every pair of its signature's hashes.

    A signature that is not full is the whole shingle set.  Sets that small are only similar if they are equal, so it
    is one band.
    """
    pairs = [(i, j) for i in range(SIGNATURE) for j in range(i + 1, SIGNATURE)]
    bands = F.array(*[F.xxhash64(F.get(signature, F.lit(i)), F.get(signature, F.lit(j))) for i, j in pairs])
    return F.when(F.size(signature) == SIGNATURE, F.array_distinct(bands)).otherwise(F.array(F.xxhash64(signature)))


def line_components(distinct: DataFrame, lines: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the distinct lines that have near copies.

    ``distinct`` has each line's hash ``h``, ``signature`` and number of ``copies``, ``lines`` hashes and texts.
    """
    banded = distinct.select("h", "copies", F.explode(line_bands(F.col("signature"))).alias("band")).repartition("band")  # moved once for both uses
    leads = banded.groupBy("band").agg(
        F.max_by("h", "copies").alias("lead"), F.min("h").alias("other"), F.count("*").alias("members")
    )
    met = stored(banded.drop("copies").join(leads.where("members > 1").drop("members"), "band"), "bands")
    free_shuffles(distinct.sparkSession)

    wanted = stored(met.select("h").distinct(), "lines")  # from files Spark knows its size: few hashes spare moving all texts
    texts = lines.select("h", "line").join(wanted, "h", "left_semi").dropDuplicates(["h"])
    short_hashes = F.transform(shingle_hashes(F.col("line")), lambda s: F.shiftright(s, 32).cast("int"))
    sets = stored(texts.select("h", F.array_distinct(short_hashes).alias("shingles")), "shingles")
    free_shuffles(distinct.sparkSession)
    led = met.select(F.explode(F.array("lead", "other")).alias("a"), F.col("h").alias("b")).where("a != b").distinct()
    left, right = (sets.select(F.col("h").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    links = stored(led.join(left, "a").join(right, "b").where(_similar("set_a", "set_b")).select("a", "b"), "links")
    free_shuffles(distinct.sparkSession)

    groups = connected_components(links)
    placed = met.join(groups, met["h"] == groups["node"], "left").select(
        "band", "h", F.coalesce("component", "h").alias("part")
    )
    split = placed.groupBy("band").agg(F.min("part").alias("_low"), F.max("part").alias("_high")).where("_low < _high")
    apart = stored(placed.join(split, "band", "left_semi").join(sets, "h").select("*", *_marks("shingles")), "apart")
    marks = [c for c in apart.columns if c.startswith("marks_")]
    other = apart.select(
        F.col("band").alias("_band"), F.col("part").alias("_part"), F.col("shingles").alias("_set"),
        *[F.col(c).alias(f"_{c}") for c in marks],
    )
    near = _may_be_similar(marks, [f"_{c}" for c in marks], F.size("shingles") + F.size("_set"))
    # Compared where they meet: only links leave the join, not the pairs that it looks at.
    linked = (F.col("band") == F.col("_band")) & (F.col("part") < F.col("_part")) & near & _similar("shingles", "_set")
    more = apart.join(other, linked).select(F.col("part").alias("a"), F.col("_part").alias("b"))
    joined = connected_components(more).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    nodes = groups.union(joined.select("component", "component")).distinct()  # with lines that had no link before
    return nodes.join(joined, "component", "left").select("node", F.coalesce("whole", "component").alias("component"))


def dedup_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", removed_name: str = "lines_removed") -> DataFrame:
    """``docs`` with every line removed that is, nearly or exactly, an earlier one; adds or replaces ``removed_name``, their number."""
    body = F.xxhash64(F.col(key), F.col(text))
    lines = _numbered_lines(docs.select(F.col(key).alias("_id"), body.alias("_doc"), F.col(text).alias("_text")))
    filled = lines.where("h is not null")
    place = F.struct("_id", "_doc", "no")
    distinct = stored(
        filled.select("h", place.alias("place"), F.slice(shingle_hashes(F.col("line")), 1, SIGNATURE).alias("signature"))
        .groupBy("h").agg(F.min("place").alias("place"), F.any_value("signature").alias("signature"), F.count("*").alias("copies")),
        "lines",
    )
    free_shuffles(docs.sparkSession)
    groups = line_components(distinct, filled)
    member = distinct.join(groups, distinct["h"] == groups["node"], "left").select(
        "h", "place", F.coalesce("component", "h").alias("_group")
    )
    first = member.groupBy("_group").agg(F.min("place").alias("first"))
    # Only the line in its component's first place stays, so a line's text decides for all its other places.
    stays = member.join(first, "_group").where("place = first").select("first._doc", "first.no", F.lit(True).alias("stays"))
    keep = (F.col("h").isNull() | F.col("stays").isNotNull()).alias("keep")
    flags = (
        lines.join(stays, ["_doc", "no"], "left")
        .groupBy("_doc").agg(F.sort_array(F.collect_set(F.struct("no", keep))).alias("_flags"))
        .where(F.exists("_flags", lambda flag: ~flag["keep"]))
    )
    place, marks = free_name(docs, "_lines_of"), free_name(docs, "_flags")
    joined = docs.withColumn(place, body).join(flags.select(F.col("_doc").alias(place), F.col("_flags").alias(marks)), place, "left")
    left = F.filter(F.split(F.col(text), "\n"), lambda _, i: F.get(F.col(f"{marks}.keep"), i))
    removed = F.coalesce(F.size(F.filter(marks, lambda flag: ~flag["keep"])), F.lit(0))
    rest = F.when(F.col(marks).isNull(), F.col(text)).otherwise(F.array_join(left, "\n"))
    others = [F.col(f"`{c}`") if c != text else rest.alias(text) for c in docs.columns if c != removed_name]
    return joined.select(*others, removed.alias(removed_name))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table without near-duplicate lines: what is left of each text, and how many lines went."""
    left = dedup_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "text", "lines_removed")
