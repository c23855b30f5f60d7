"""Vectors compressed to one byte per part, with codebooks learned by dual-tree Lloyd rounds.

A vector is scaled to integers and cut into equal parts; each part is replaced by
the number of the nearest entry in its position's codebook.  A Lloyd round assigns
every part to its nearest entry and moves each entry to the mean of its parts.

Vectors are kept in blocks.  Within a block, the parts of each position form a
k-d tree, and so do the codebook's entries.  Both trees are descended together:
bounds on the distance between two nodes rule out entries that cannot be nearest
to any part of a node.  A node with one entry left is assigned as a whole, by the
sum of its parts; at leaves with several left, exact integer distances decide.  So
results equal an exhaustive search, ties going to the lower entry.  Only sums and
counts per entry leave a task, and the codebooks are all that reaches the driver.

Rows are left out if their key or vector is null, if a component is null or not
finite, or if the vector is not as long as most.  Repeated rows count as often as
they occur.  With fewer rows than entries, the codebooks have one entry per row;
an empty table has empty codebooks.  Components must lie below 2**18 in size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.llm.storage import stored
from labelwise.sources.tables import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
BLOCK_ROWS, LEAF_PARTS, LEAF_ENTRIES = 4096, 12, 4
_LIMIT = 1 << 26  # scaled components below this cannot overflow
_PAIRS = 1 << 19  # distances computed at once
_FAR = np.iinfo(np.int64).max


@dataclass
class Trees:
    """One balanced k-d tree per position, over ``size`` points each; ``points`` stand in tree order, tree by tree."""

    points: np.ndarray
    size: int
    depth: int

    @classmethod
    def depth_for(cls, size: int, leaf: int) -> int:
        return max(0, (size // leaf).bit_length() - 1)

    def starts(self, level: int) -> np.ndarray:
        """First point of each node; the children of node i are 2i and 2i + 1 of the next level."""
        trees = len(self.points) // self.size
        return (np.arange(trees)[:, None] * self.size + ((np.arange(1 << level) * self.size) >> level)).ravel()

    def sizes(self, level: int) -> np.ndarray:
        return np.diff(np.append(self.starts(level), len(self.points)))

    def boxes(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        starts = self.starts(level)
        return np.minimum.reduceat(self.points, starts), np.maximum.reduceat(self.points, starts)


def grow(points: np.ndarray, leaf: int) -> tuple[Trees, np.ndarray]:
    """Trees over points of shape (trees, size, width), split at medians of the widest side; also the points' order."""
    size, width = points.shape[1:]
    flat = points.reshape(-1, width)
    order, tree = np.arange(len(flat)), Trees(flat, size, Trees.depth_for(size, leaf))
    for level in range(tree.depth):
        low, high = tree.boxes(level)
        node = np.repeat(np.arange(len(low)), tree.sizes(level))
        side = (high - low).argmax(axis=1)[node]
        offset = tree.points[np.arange(len(flat)), side] - low[node, side]
        move = np.argsort(node * (int((high - low).max()) + 1) + offset, kind="stable")
        order, tree.points = order[move], tree.points[move]
    return tree, order


@dataclass
class Assignment:
    """Nodes of one level that an entry takes whole (level, node, entry), then single points and their entries."""

    whole: list[tuple[int, np.ndarray, np.ndarray]]
    points: np.ndarray
    entries: np.ndarray


def assign(tree: Trees, codebooks: np.ndarray) -> Assignment:
    """The nearest of ``codebooks[position]`` for every point; entries are counted through all codebooks."""
    count = codebooks.shape[1]
    book, number = grow(codebooks, LEAF_ENTRIES)
    # Of equal entries only the first can be nearest.
    _, kind = np.unique(np.column_stack([number // count, book.points]), axis=0, return_inverse=True)
    lowest = np.full(len(number), _FAR)
    np.minimum.at(lowest, kind.ravel(), number)
    useful = lowest[kind.ravel()] == number

    node = entry = np.arange(len(codebooks))
    level = depth = 0
    single, whole = False, []
    while True:
        low, high = tree.boxes(level)
        entry_low, entry_high = (book.points, book.points) if single else book.boxes(depth)
        gap = np.maximum(np.maximum(low[node] - entry_high[entry], entry_low[entry] - high[node]), 0)
        reach = np.maximum(high[node] - entry_low[entry], entry_high[entry] - low[node])
        bound = np.full(len(low), _FAR)
        np.minimum.at(bound, node, (reach**2).sum(axis=1))
        near = (gap**2).sum(axis=1) <= bound[node]
        node, entry = node[near], entry[near]
        if single:
            sure = np.bincount(node, minlength=len(low))[node] == 1
            whole.append((level, node[sure], number[entry[sure]]))
            node, entry = node[~sure], entry[~sure]
            if level == tree.depth or not len(node):
                break
        elif depth < book.depth:
            node, entry, depth = np.tile(node, 2), np.concatenate([2 * entry, 2 * entry + 1]), depth + 1
        else:
            node, entry = _members(book, depth, entry, node)
            node, entry, single = node[useful[entry]], entry[useful[entry]], True
        if level < tree.depth:
            node, entry, level = np.concatenate([2 * node, 2 * node + 1]), np.tile(entry, 2), level + 1

    best = np.full(len(tree.points), _FAR)
    for some in np.array_split(np.arange(len(node)), len(node) * LEAF_PARTS * 2 // _PAIRS + 1):
        of, point = _members(tree, level, node[some], entry[some])
        distance = ((tree.points[point] - book.points[of]) ** 2).sum(axis=1)
        np.minimum.at(best, point, distance * count + number[of] % count)
    left = np.flatnonzero(best < _FAR)
    return Assignment(whole, left, left // tree.size * count + best[left] % count)


def _members(tree: Trees, level: int, nodes: np.ndarray, beside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``beside``, repeated for every point of its node, and those points."""
    sizes = tree.sizes(level)[nodes]
    ends = np.cumsum(sizes)
    return np.repeat(beside, sizes), np.arange(ends[-1] if len(ends) else 0) + np.repeat(tree.starts(level)[nodes] - ends + sizes, sizes)


def entry_sums(tree: Trees, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the parts nearest to each entry."""
    found = assign(tree, codebooks)
    total = np.zeros((codebooks.shape[0] * codebooks.shape[1], codebooks.shape[2]), dtype=np.int64)
    n = np.zeros(len(total), dtype=np.int64)
    for level, node, entry in found.whole:
        np.add.at(total, entry, np.add.reduceat(tree.points, tree.starts(level))[node])
        np.add.at(n, entry, tree.sizes(level)[node])
    np.add.at(total, found.entries, tree.points[found.points])
    np.add.at(n, found.entries, 1)
    return total, n


def entry_codes(tree: Trees, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's entry within its codebook, and the squared distance to it."""
    found = assign(tree, codebooks)
    entry = np.zeros(len(tree.points), dtype=np.int64)
    entry[found.points] = found.entries
    for level, node, taken in found.whole:
        of, point = _members(tree, level, node, taken)
        entry[point] = of
    missed = tree.points - codebooks.reshape(-1, codebooks.shape[2])[entry]
    return entry % codebooks.shape[1], (missed**2).sum(axis=1)


def _usable(rows: DataFrame, key: str, vector: str) -> DataFrame:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity here
    return rows.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite)


def _blocks(rows: DataFrame, vector: str, parts: int) -> DataFrame:
    """Blocks of rows: their other columns, their scaled parts in tree order, and that order."""
    others = [c for c in rows.columns if c != vector]

    def built(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                values = part.column(0).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                scaled = np.floor(values * SCALE)
                if np.abs(scaled).max(initial=0) >= _LIMIT:
                    raise ValueError(f"a component is not below {_LIMIT // SCALE} in size")
                points = scaled.astype(np.int64).reshape(part.num_rows, parts, -1).transpose(1, 0, 2)
                tree, order = grow(np.ascontiguousarray(points), LEAF_PARTS)
                beside = pa.StructArray.from_arrays(part.columns[1:], names=others)
                yield pa.record_batch(
                    [
                        pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), beside),
                        pa.array([tree.points.astype("<i4").tobytes()], pa.binary()),
                        pa.array([(order % part.num_rows).astype("<u2").tobytes()], pa.binary()),
                    ],
                    names=["rows", "points", "order"],
                )

    ordered = rows.select(vector, *[F.col(f"`{c}`") for c in others])
    fields = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in ordered.schema.fields[1:])
    return stored(ordered.mapInArrow(built, f"rows array<struct<{fields}>>, points binary, order binary"), "vectors")


def _trees(batches: Iterable[pa.RecordBatch], parts: int, width: int) -> Iterator[tuple[pa.RecordBatch, Trees]]:
    for batch in batches:
        points = batch.column(batch.schema.get_field_index("points"))
        for at in range(batch.num_rows):
            flat = np.frombuffer(points[at].as_py(), dtype="<i4").astype(np.int64).reshape(-1, width)
            size = len(flat) // parts
            yield batch.slice(at, 1), Trees(flat, size, Trees.depth_for(size, LEAF_PARTS))


def _first_vectors(rows: DataFrame, key: str, vector: str, entries: int) -> list[list[float]]:
    """Vectors of the smallest keys, ascending; at most ``entries``."""
    keys = [r[0] for r in rows.select(key).orderBy(key).limit(entries).collect()]  # keys alone first: they are small
    if not keys:
        return []
    return [r[0] for r in rows.where(F.col(key) <= keys[-1]).orderBy(key, vector).limit(entries).select(vector).collect()]


def _moved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One Lloyd round: every entry becomes the rounded-down mean of its parts; unused ones stay."""
    parts, _, width = codebooks.shape

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [entry_sums(tree, codebooks) for _, tree in _trees(batches, parts, width)]
        if sums:
            total, n = (reduce(np.add, x) for x in zip(*sums))
            columns = [np.arange(len(n)), n, *total.T]
            yield pa.record_batch([pa.array(c) for c in columns], names=["entry", "n", *names])

    names = [f"s{i}" for i in range(width)]
    sums = blocks.select("points").mapInArrow(summed, ", ".join(f"{c} long" for c in ["entry", "n", *names]))
    moved = codebooks.reshape(-1, width).copy()
    for row in sums.groupBy("entry").agg(*[F.sum(c).alias(c) for c in ["n", *names]]).where("n > 0").collect():
        moved[row["entry"]] = [row[c] // row["n"] for c in names]
    return moved.reshape(codebooks.shape)


def compress_vectors(
    rows: DataFrame, key: str, vector: str, *, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """``rows`` with ``codes`` (one byte per part) and ``error`` (squared, in scaled units) in place of the vector.

    Also returns the codebooks, integers of shape (parts, entries, part length);
    divided by ``SCALE`` they give back approximate vectors.  Codebooks start as
    the vectors of the smallest keys.
    """
    if not 0 < entries <= 256:
        raise ValueError("codes of one byte allow 1 to 256 entries")
    rows = _usable(rows.drop(*{"codes", "error"} - {key, vector}), key, vector)
    length = rows.agg(F.mode(F.size(vector), deterministic=True)).first()[0] or 0
    if length % parts:
        raise ValueError(f"vectors of {length} components have no {parts} equal parts")
    rows = rows.where((F.size(vector) == length) & (F.size(vector) > 0))
    first = np.array(_first_vectors(rows, key, vector, entries), dtype=np.float64).reshape(-1, parts, max(1, length // parts))
    codebooks = np.ascontiguousarray(np.floor(first * SCALE).astype(np.int64).transpose(1, 0, 2))
    blocks = _blocks(rows, vector, parts)
    for _ in range(rounds if len(first) else 0):
        codebooks = _moved(blocks, codebooks)
    width = codebooks.shape[2]

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, tree in _trees(batches, parts, width):
            entry, missed = entry_codes(tree, codebooks)
            order = np.frombuffer(block.column(2)[0].as_py(), dtype="<u2").astype(np.int64)
            position = np.repeat(np.arange(parts), tree.size)
            codes, error = np.zeros((tree.size, parts), dtype=np.uint8), np.zeros(tree.size, dtype=np.int64)
            codes[order, position] = entry
            np.add.at(error, order, missed)
            texts = pa.FixedSizeBinaryArray.from_buffers(pa.binary(parts), tree.size, [None, pa.py_buffer(codes.tobytes())])
            beside = block.column(0).flatten()
            yield pa.record_batch([*beside.flatten(), texts.cast(pa.binary()), pa.array(error)], names=[*others, "codes", "error"])

    others = [c for c in rows.columns if c != vector]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name != vector]
    return blocks.mapInArrow(coded, ", ".join([*fields, "codes binary", "error long"])), codebooks


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings table as 16-byte codes, with each vector's error, the errors summed by label and the codebooks' checksum."""
    found, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    coded = stored(found.select("vec_id", "label", "codes", "error"), "codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(map(str, codebooks.ravel().tolist()))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.sha2(F.lit(numbers), 256).alias("codebooks_sha256")
    )
