"""Exact k-nearest-neighbour search and classification.

Comparing every query with every training row grows with the square of the
tables.  The search divides space instead, and skips what is provably too far:

* a sample of the training rows, about ``SAMPLE_PER_BLOCK`` per block, is
  halved along its principal axes until each part stands for
  ``train_block_rows`` rows; every training row goes to the block of its part,
  and blocks report their exact bounding boxes.  Rows that no cut can tell
  apart are dealt to several blocks by a hash of their id;
* every query is searched in the block it falls into.  Its k-th distance
  there is an upper bound, and only blocks whose box is within that bound are
  searched as well;
* a cogrouped Arrow/NumPy kernel searches one block for a slice of queries,
  skipping groups of rows by their boxes in the same way;
* the lists of a query's blocks are merged with a ranking window.

Block sizes and query slices bound task memory; block pairs are numbered and
dealt to partitions by number, so no block or region can hold a large share of
the work.  Distances are summed left to right over the features in double
precision and ties are broken by the smaller training id, so results do not
depend on partitioning and equal those of comparing all pairs.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelwise.functions.hashing import hash_unit
from labelwise.session import default_parallelism, written

# Ship the block kernel to Python workers by value, so executors need numpy
# and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEIGHBOR_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType(), False),
        T.StructField("rank", T.IntegerType(), False),
        T.StructField("neighbor_id", T.LongType(), False),
        T.StructField("distance", T.DoubleType(), False),
        T.StructField("label", T.IntegerType(), True),
    ]
)


#: Most queries that are compared with the boxes of a block at once, and most such comparisons.
TOGETHER = 8_192
BOX_CELLS = 16_000_000

#: Groups that a query looks into before all others, those with the nearest boxes.
NEAREST_FIRST = 12

#: Candidates that are scored together.
CANDIDATES = 100_000

#: Most queries in one matrix product, so that its result stays in the processor's cache.
TILE = 512


def _axes(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and principal axes of the rows; boxes along these axes are tighter than along the features."""
    centre = x.mean(axis=0)
    spread = np.cov((x - centre).T).reshape(x.shape[1], x.shape[1]) if len(x) > 1 else np.eye(x.shape[1])
    return centre, np.linalg.eigh(spread)[1] if np.isfinite(spread).all() else np.eye(x.shape[1])


def _rounding(d: int) -> float:
    """Bound of the relative rounding error of squared distances along turned axes, by |q|^2 + |t|^2."""
    return 32.0 * np.finfo(np.float64).eps * (d + 4)


def _halves(x: np.ndarray, rows: np.ndarray) -> tuple[int, float, np.ndarray, np.ndarray]:
    """Axis and value at which the rows are cut into equal halves, and the halves."""
    values = x[rows]
    axis = int(np.argmax(values.var(axis=0)))
    middle = len(rows) // 2
    ranked = np.argpartition(values[:, axis], middle)
    return axis, float(values[ranked[middle], axis]), rows[ranked[:middle]], rows[ranked[middle:]]


def _axes_cut(cuts) -> list[int]:
    """The axes along which nested cuts part the rows."""
    found, waiting = set(), [cuts]
    while waiting:
        node = waiting.pop()
        if isinstance(node, tuple):
            found.add(node[0])
            waiting += node[2:]
    return sorted(found)


def nearest_in_block(
    train_ids: np.ndarray,
    train_x: np.ndarray,
    query_x: np.ndarray,
    k: int,
    chunk_cells: int = 1_000_000,
    group: int = 512,
    within: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Indices into the training block and squared distances of each query's k nearest rows.

    Returns two (queries, min(k, t)) arrays ordered by (distance, training id).
    With ``within``, a squared distance per query, rows beyond it may be
    missing; their places hold index -1 and an infinite distance.

    The training rows are halved along their principal axes into groups of at
    most ``group`` rows, each with its bounding box.  Every query first looks
    into a few groups with the nearest boxes, which gives a
    k-th distance close to the final one, and then into every other group
    whose box is within it.  In a group, candidates come from the expansion
    |q|^2 + |t|^2 - 2 q.t around the group's middle, one matrix product in
    single precision per chunk of queries.  All comparisons allow for
    rounding, and candidates are scored exactly, summing squared differences
    feature by feature, so the result equals that of comparing all pairs.
    """
    by_id = np.argsort(train_ids, kind="stable")
    tx = np.ascontiguousarray(train_x[by_id], dtype=np.float64)
    qx = np.ascontiguousarray(query_x, dtype=np.float64)
    (t, d), q_total = tx.shape, len(qx)
    kk = min(k, t)
    best = np.full((q_total, kk), np.inf)
    found = np.full((q_total, kk), t, dtype=np.int64)
    if not t or not q_total:
        return found, best
    centre, axes = _axes(tx)
    turned, asked = (tx - centre) @ axes, (qx - centre) @ axes
    scale = np.einsum("ij,ij->i", tx, tx).max() + centre @ centre
    slack = _rounding(d) * (np.einsum("ij,ij->i", qx, qx) + scale) + np.finfo(np.float64).tiny
    limit = (np.full(q_total, np.inf) if within is None else np.asarray(within, dtype=np.float64)) + slack
    eps, tiny = float(np.finfo(np.float32).eps), 4 * (d + 4) * float(np.finfo(np.float32).tiny)
    kind = np.float32 if max(np.abs(turned).max(), np.abs(asked).max()) < 1e15 else np.float64  # squares must not overflow

    groups, boxes = [], []

    def build(rows: np.ndarray):
        """Nested cuts down to the numbers of the groups; a group is (middle, squared reach, rows, matrix for the product)."""
        if len(rows) > group:
            axis, cut, lower, upper = _halves(turned, rows)
            return axis, cut, build(lower), build(upper)
        low, high = turned[rows].min(axis=0), turned[rows].max(axis=0)
        part = turned[rows] - (low + high) / 2
        right = np.full((d + 2, -(-len(rows) // 8) * 8), np.inf, dtype=kind)
        right[:d], right[d + 1] = 0.0, 1.0
        right[:d, : len(rows)], right[d, : len(rows)] = -2.0 * part.T, np.einsum("ij,ij->i", part, part)
        boxes.append((low, high))
        groups.append(((low + high) / 2, np.square(high - low).sum() / 4, rows, right))
        return len(groups) - 1

    def tighten(rows: np.ndarray, queries: np.ndarray) -> None:
        """No k-th distance exceeds the k-th among the rows of any one group."""
        if len(rows) >= kk:
            part, at = turned[rows], asked[queries]
            approx = np.einsum("ij,ij->i", part, part) - 2.0 * at @ part.T
            bound = np.partition(approx, kk - 1, axis=1)[:, kk - 1] + np.einsum("ij,ij->i", at, at) + 2.0 * slack[queries]
            limit[queries] = np.minimum(limit[queries], bound)

    def candidates(number: int, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of queries and rows that may lie within the query's limit."""
        middle, reach, rows, right = groups[number]
        at = asked.take(queries, axis=0)
        at -= middle
        size, most = np.einsum("ij,ij->i", at, at), limit[queries]
        left = np.empty((len(queries), d + 2), dtype=kind)
        left[:, :d], left[:, d] = at, 1.0
        left[:, d + 1] = size - most - (size + reach + most) * (4 * (d + 4) * eps) - tiny
        # Eight answers are looked at together.
        far = (left @ right > 0.0).view(np.uint64)
        row, word = np.divmod(np.flatnonzero(far != 0x0101010101010101), far.shape[1])
        place, bit = np.nonzero(far[row, word].view(np.uint8).reshape(-1, 8) == 0)
        col = word[place] * 8 + bit
        inside = col < len(rows)
        return row[place][inside], col[inside]

    def score(query: np.ndarray, row: np.ndarray) -> None:
        """Puts candidate rows into the lists of their queries."""
        exact = np.zeros(len(query))
        for j in range(d):
            diff = qx[query, j] - tx[row, j]
            exact += diff * diff
        closer = exact <= np.minimum(best[query, -1], limit[query])
        query, row, exact = query[closer], row[closer], exact[closer]
        if not len(query):
            return
        by_query = np.argsort(query, kind="stable")
        query, row, exact = query[by_query], row[by_query], exact[by_query]
        first = np.flatnonzero(np.r_[True, query[1:] != query[:-1]])
        changed = query[first]
        place = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(query)]))
        place = np.concatenate([place, np.repeat(np.arange(len(first)), kk)])
        exact = np.concatenate([exact, best[changed].ravel()])
        row = np.concatenate([row, found[changed].ravel()])
        ranked = np.lexsort((row, exact, place))
        top = ranked[np.searchsorted(place[ranked], np.arange(len(first)))[:, None] + np.arange(kk)]
        best[changed], found[changed] = exact[top], row[top]
        limit[changed] = np.minimum(limit[changed], best[changed, -1] + slack[changed])

    def gaps(at: np.ndarray) -> np.ndarray:
        """Squared distances, rounded down, from every group's box (rows) to the queries (columns)."""
        out = np.zeros((len(groups), len(at)), dtype=kind)
        columns = np.ascontiguousarray(at.T, dtype=kind)
        room = np.empty((8, 2_048), dtype=kind)  # small enough for the processor's cache
        for first in range(0, len(groups), 8):
            for start in range(0, len(at), 2_048):
                total = out[first : first + 8, start : start + 2_048]
                gap = room[: total.shape[0], : total.shape[1]]
                for j in parted:
                    np.subtract(columns[j, start : start + 2_048], middles[first : first + 8, j, None], out=gap)
                    np.abs(gap, out=gap)
                    np.subtract(gap, halves[first : first + 8, j, None], out=gap)
                    np.maximum(gap, 0.0, out=gap)
                    np.multiply(gap, gap, out=gap)
                    total += gap
        out *= kind(1.0 - 2 * (d + 4) * np.finfo(kind).eps)
        return out

    def visit(asking) -> None:
        """Looks into groups, each for some queries; ``asking`` gives both."""
        waiting, size = [], 0
        for number, queries in asking:
            for start in range(0, len(queries), step):
                some = queries[start : start + step]
                at, col = candidates(number, some)
                if len(at) > 8 * kk * len(some):
                    tighten(groups[number][2], some)
                    at, col = candidates(number, some)
                waiting.append((some[at], groups[number][2][col]))
                size += len(at)
                if size > CANDIDATES:
                    score(*map(np.concatenate, zip(*waiting)))
                    waiting, size = [], 0
        if size:
            score(*map(np.concatenate, zip(*waiting)))

    cuts = build(np.arange(t))
    low, high = np.moveaxis(np.array(boxes), 1, 0)
    margin = 4.0 * np.finfo(kind).eps * (np.abs(turned).max(axis=0) + np.abs(asked).max(axis=0))
    middles, halves = ((low + high) / 2).astype(kind), ((high - low) / 2 + margin).astype(kind)
    parted = _axes_cut(cuts)  # along the others all boxes are about as long as the block
    step = max(1, min(TILE, chunk_cells // group))
    own = _part_of(cuts, asked)
    order = np.argsort(own, kind="stable")
    for queries in np.split(order, np.flatnonzero(np.diff(own[order])) + 1):
        for start in range(0, len(queries), step):
            tighten(groups[own[queries[0]]][2], queries[start : start + step])
    together = max(1, min(TOGETHER, BOX_CELLS // len(groups)))
    for start in range(0, q_total, together):
        near = order[start : start + together]
        gap = gaps(asked[near])
        if NEAREST_FIRST < len(groups):
            number = np.argpartition(gap.T, NEAREST_FIRST, axis=1)[:, :NEAREST_FIRST].ravel()
            place = np.repeat(np.arange(len(near)), NEAREST_FIRST)
            reached = gap[number, place] <= limit[near[place]]
            gap[number, place] = np.inf
            by_group = np.argsort(number[reached], kind="stable")
            number, place = number[reached][by_group], place[reached][by_group]
            ends = np.searchsorted(number, np.arange(len(groups) + 1))
            visit((g, near[place[ends[g] : ends[g + 1]]]) for g in range(len(groups)))
        visit((g, near[(gap[g] <= limit[near]) & (gap[g] < np.inf)]) for g in range(len(groups)))
    return np.append(by_id, -1)[found], best


def nearest_in_block_direct(
    train_ids: np.ndarray, train_x: np.ndarray, query_x: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Direct form of ``nearest_in_block``: every distance summed feature by feature, then sorted."""
    order = np.argsort(train_ids, kind="stable")
    tx = train_x[order]
    d2 = np.zeros((query_x.shape[0], tx.shape[0]), dtype=np.float64)
    for j in range(tx.shape[1]):
        diff = query_x[:, j : j + 1] - tx[:, j][None, :]
        d2 += diff * diff
    idx = np.broadcast_to(np.arange(tx.shape[0]), d2.shape)
    ranked = np.lexsort((idx, d2), axis=1)[:, : min(k, tx.shape[0])]
    return order[ranked], np.take_along_axis(d2, ranked, axis=1)


def _block_kernel(k: int, dims: int, chunk_cells: int):
    fcols = [f"f{j}" for j in range(dims)]

    def run(train_pdf: pd.DataFrame, query_pdf: pd.DataFrame) -> pd.DataFrame:
        if train_pdf.empty or query_pdf.empty:
            return pd.DataFrame(
                {
                    "query_id": pd.Series(dtype="int64"),
                    "rank": pd.Series(dtype="int32"),
                    "neighbor_id": pd.Series(dtype="int64"),
                    "distance": pd.Series(dtype="float64"),
                    "label": pd.Series(dtype="Int32"),
                }
            )
        tid = train_pdf["tid"].to_numpy(dtype=np.int64)
        tlab = train_pdf["tlabel"].to_numpy()
        sel, vals = nearest_in_block(
            tid,
            train_pdf[fcols].to_numpy(dtype=np.float64),
            query_pdf[fcols].to_numpy(dtype=np.float64),
            k,
            chunk_cells,
        )
        q, kk = sel.shape
        return pd.DataFrame(
            {
                "query_id": np.repeat(query_pdf["qid"].to_numpy(dtype=np.int64), kk),
                "rank": np.tile(np.arange(1, kk + 1, dtype=np.int32), q),
                "neighbor_id": tid[sel].ravel(),
                "distance": np.sqrt(vals).ravel(),
                "label": pd.array(tlab[sel].ravel(), dtype="Int32"),
            }
        )

    return run


#: Most shuffle partitions per core; each takes an equal number of block pairs, one after the other.
PARTITIONS_PER_CORE = 16

#: Training rows sampled per block to place the cuts between blocks.
SAMPLE_PER_BLOCK = 200


def _cuts(x: np.ndarray, rows: np.ndarray, parts: int, count: list[int]):
    """Nested (axis, cut, below, above) over about ``parts`` parts; a part is its number."""
    if parts <= 1 or len(rows) < 2:
        count[0] += 1
        return count[0] - 1
    axis, cut, lower, upper = _halves(x, rows)
    return axis, cut, _cuts(x, lower, parts // 2, count), _cuts(x, upper, parts - parts // 2, count)


def _part_of(cuts, x: np.ndarray) -> np.ndarray:
    """The number of the part that every row of ``x`` falls into."""
    out = np.zeros(len(x), dtype=np.int64)
    waiting = [(cuts, np.arange(len(x)))]
    while waiting:
        node, rows = waiting.pop()
        if not isinstance(node, tuple):
            out[rows] = node
        elif len(rows):
            below = x[rows, node[0]] < node[1]
            waiting += [(node[2], rows[below]), (node[3], rows[~below])]
    return out


@dataclass
class _Blocks:
    """Where the training blocks lie: cuts along turned axes, and each block's box."""

    centre: np.ndarray
    axes: np.ndarray
    cuts: object
    first: np.ndarray | None = None  # first block of each part
    shares: np.ndarray | None = None  # blocks of each part
    low: np.ndarray | None = None
    high: np.ndarray | None = None
    reach: float = 0.0  # greatest squared length of a training row

    def turned(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre) @ self.axes

    def home(self, ids: np.ndarray, x: np.ndarray) -> np.ndarray:
        """The block of every row; ids deal a part's rows to its blocks."""
        part = _part_of(self.cuts, self.turned(x))
        mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
        return self.first[part] + (mixed % self.shares[part].astype(np.uint64)).astype(np.int64)

    def within(self, x: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """Which blocks (columns) may hold rows within each row's squared distance ``bound``."""
        at = self.turned(x)
        gaps = np.zeros((len(x), len(self.low)))
        for j in range(x.shape[1]):
            gap = np.maximum(self.low[:, j] - at[:, j, None], at[:, j, None] - self.high[:, j])
            gaps += np.maximum(gap, 0.0) ** 2
        size = np.einsum("ij,ij->i", x, x) + self.reach + self.centre @ self.centre
        return gaps <= (bound + _rounding(x.shape[1]) * size)[:, None]


def _fit_blocks(tr: DataFrame, fcols: list[str], n_train: int, block_rows: int) -> _Blocks:
    """Cuts from a sample of the training rows, boxes and sizes from all of them."""
    parts = math.ceil(n_train / block_rows)
    share = min(1.0, SAMPLE_PER_BLOCK * parts / n_train)
    sample = tr.where(hash_unit("tid", 7) < F.lit(share)).select(F.array(*fcols).alias("x")).collect()
    x = np.array([r["x"] for r in sample], dtype=np.float64).reshape(-1, len(fcols))
    if not len(x):
        x = np.zeros((1, len(fcols)))
    centre, axes = _axes(x)
    count = [0]
    blocks = _Blocks(centre, axes, _cuts((x - centre) @ axes, np.arange(len(x)), parts, count))

    def measure(batches):
        for pdf in batches:
            x = pdf[fcols].to_numpy(dtype=np.float64)
            at = blocks.turned(x)
            part = _part_of(blocks.cuts, at)
            reach = np.einsum("ij,ij->i", x, x)
            for p in np.unique(part):
                mine = part == p
                low, high = at[mine].min(axis=0), at[mine].max(axis=0)
                yield pd.DataFrame(
                    {"part": p, "axis": range(len(low)), "low": low, "high": high, "n": mine.sum(), "reach": reach[mine].max()}
                )

    found = tr.select(*fcols).mapInPandas(measure, "part long, axis int, low double, high double, n long, reach double")
    low, high = np.full((count[0], len(fcols)), np.inf), np.full((count[0], len(fcols)), -np.inf)
    sizes = np.zeros(count[0])
    for r in found.groupBy("part", "axis").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n"), F.max("reach").alias("reach")
    ).collect():
        low[r["part"], r["axis"]], high[r["part"], r["axis"]], sizes[r["part"]] = r["low"], r["high"], r["n"]
        blocks.reach = max(blocks.reach, r["reach"])
    # Cuts from a sample miss the wanted size by some way; only parts of twice that size are dealt out.
    blocks.shares = np.where(sizes > 2 * block_rows, np.ceil(sizes / block_rows), 1).astype(np.int64)
    blocks.first = np.cumsum(blocks.shares) - blocks.shares
    blocks.low, blocks.high = np.repeat(low, blocks.shares, axis=0), np.repeat(high, blocks.shares, axis=0)
    return blocks


def _search(tr: DataFrame, queries: DataFrame, asked: dict[int, int], query_block_rows: int, kernel, schema) -> DataFrame:
    """Runs ``kernel`` on every block of ``tr`` with slices of the queries sent to it; ``asked`` counts them by block."""
    spark = tr.sparkSession
    par = default_parallelism(spark)
    most = max(1, min(query_block_rows, math.ceil(sum(asked.values()) / par)))
    numbered, pairs = [], 0
    for block, n in sorted(asked.items()):
        slices = max(1, math.ceil(n / most))
        numbered.append((block, pairs, slices))
        pairs += slices
    parts = max(1, min(pairs, PARTITIONS_PER_CORE * par))
    slices = F.broadcast(spark.createDataFrame(numbered, "block long, first long, slices long"))
    tr = tr.join(slices, "block").withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    qr = queries.join(slices, "block").withColumn("slice", F.pmod(F.xxhash64("qid"), F.col("slices")))
    tr, qr = (
        df.withColumn("pair", F.col("first") + F.col("slice"))
        .drop("first", "slices", "slice")
        .withColumn("part", (F.col("pair") % parts).cast("int"))
        .repartitionById(parts, "part")
        for df in (tr, qr)
    )
    return tr.groupBy("part", "pair").cogroup(qr.groupBy("part", "pair")).applyInPandas(lambda a, b: kernel(a, b), schema)


def _counts(blocks: DataFrame) -> dict[int, int]:
    return {r["block"]: r["count"] for r in blocks.groupBy("block").count().collect()}


def _first_kernel(k: int, fcols: list[str], chunk_cells: int):
    """Each query with its features, block and the nearest rows of that block as arrays."""

    def run(train: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        queries = queries[["qid", "block", *fcols]].reset_index(drop=True)
        if train.empty:  # an empty block bounds nothing
            return queries.assign(ids=[[] for _ in range(len(queries))], squares=[[] for _ in range(len(queries))], labels=[[] for _ in range(len(queries))])
        ids, labels = train["tid"].to_numpy(dtype=np.int64), train["tlabel"].astype("Int32").to_numpy(dtype=object, na_value=None)
        at, squares = nearest_in_block(ids, train[fcols].to_numpy(), queries[fcols].to_numpy(), k, chunk_cells)
        return queries.assign(ids=list(ids[at]), squares=list(squares), labels=list(labels[at]))

    return run


def _further_kernel(k: int, fcols: list[str], chunk_cells: int):
    """The rows of a block within each query's bound, at most k."""

    def run(train: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        ids, labels = train["tid"].to_numpy(dtype=np.int64), train["tlabel"].astype("Int32").array
        at, squares = nearest_in_block(
            ids, train[fcols].to_numpy(), queries[fcols].to_numpy(), k, chunk_cells, within=queries["bound"].to_numpy()
        )
        query, place = np.nonzero(squares <= queries["bound"].to_numpy()[:, None]) if at.size else (np.zeros(0, int),) * 2
        kept = at[query, place]
        query, place, kept = query[kept >= 0], place[kept >= 0], kept[kept >= 0]
        return pd.DataFrame(
            {"query_id": queries["qid"].to_numpy()[query], "neighbor_id": ids[kept], "distance": np.sqrt(squares[query, place]), "label": labels[kept]}
        )

    return run


def search_own_blocks(
    tr: DataFrame, queries: DataFrame, k: int, fcols: list[str], query_block_rows: int = 200_000, chunk_cells: int = 500_000
) -> DataFrame:
    """Every query with its features, its block and, as arrays, the k nearest rows of that block; written once."""
    features = ", ".join(f"{f} double" for f in fcols)
    schema = f"qid long, block long, {features}, ids array<long>, squares array<double>, labels array<int>"
    return written(_search(tr, queries, _counts(queries), query_block_rows, _first_kernel(k, fcols, chunk_cells), schema), "knn-home")


def search_from_home(
    tr: DataFrame,
    home: DataFrame,
    others: Callable[[DataFrame, list[str]], DataFrame],
    k: int,
    fcols: list[str],
    query_block_rows: int = 200_000,
    chunk_cells: int = 500_000,
) -> DataFrame:
    """The k nearest rows of every query in its own block and in those that ``others`` names.

    ``home`` comes from ``search_own_blocks``.  ``others`` takes the queries
    with the squared k-th distance in their own block as ``bound``, and gives
    the asked columns once per further block.  Those blocks return only rows
    within the bound.
    """
    bound = F.when(F.size("squares") < k, F.lit(float("inf"))).otherwise(F.element_at("squares", -1))
    bounded = home.select("qid", "block", *fcols, bound.alias("bound"))
    asked = _counts(others(bounded, ["block"]))
    each = F.explode(F.arrays_zip("ids", "squares", "labels")).alias("n")
    partial = home.select("qid", each).select(
        F.col("qid").alias("query_id"), F.col("n.ids").alias("neighbor_id"), F.sqrt("n.squares").alias("distance"), F.col("n.labels").alias("label")
    )
    if asked:
        sent = others(bounded, ["qid", *fcols, "bound", "block"])
        more = "query_id long, neighbor_id long, distance double, label int"
        partial = partial.union(_search(tr, sent, asked, query_block_rows, _further_kernel(k, fcols, chunk_cells), more))
    order = Window.partitionBy("query_id").orderBy(F.col("distance").asc(), F.col("neighbor_id").asc())
    ranked = partial.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= F.lit(k)).select(*[f.name for f in NEIGHBOR_SCHEMA.fields])


def _search_blocks(
    tr: DataFrame, qr: DataFrame, k: int, fcols: list[str], n_train: int, train_block_rows: int, query_block_rows: int, chunk_cells: int
) -> DataFrame:
    """The search over several training blocks: a query's own block first, then all within its k-th distance there."""
    tr = written(tr, "knn-training")
    blocks = _fit_blocks(tr, fcols, n_train, train_block_rows)

    def at_home(key: str):
        def run(batches):
            for pdf in batches:
                yield pdf.assign(block=blocks.home(pdf[key].to_numpy(dtype=np.int64), pdf[fcols].to_numpy(dtype=np.float64)))

        return run

    features = ", ".join(f"{f} double" for f in fcols)
    tr = tr.mapInPandas(at_home("tid"), f"tid long, tlabel int, {features}, block long")
    qr = written(qr.mapInPandas(at_home("qid"), f"qid long, {features}, block long"), "knn-queries")

    def further(columns: list[str]):
        def run(batches):
            for pdf in batches:
                for start in range(0, len(pdf), 2_000):
                    part = pdf.iloc[start : start + 2_000]
                    near = blocks.within(part[fcols].to_numpy(dtype=np.float64), part["bound"].to_numpy())
                    near[np.arange(len(part)), part["block"].to_numpy()] = False
                    row, block = np.nonzero(near)
                    yield part.iloc[row].assign(block=block)[columns]

        return run

    def others(bounded: DataFrame, columns: list[str]) -> DataFrame:
        kinds = {"qid": "long", "bound": "double", "block": "long"}
        return bounded.mapInPandas(further(columns), ", ".join(f"{c} {kinds.get(c, 'double')}" for c in columns))

    home = search_own_blocks(tr, qr, k, fcols, query_block_rows, chunk_cells)
    return search_from_home(tr, home, others, k, fcols, query_block_rows, chunk_cells)


def knn_join(
    train: DataFrame,
    queries: DataFrame,
    k: int,
    features: Sequence[str],
    id_col: str = "id",
    label_col: str = "label",
    query_features: Sequence[str] | None = None,
    train_rows: int | None = None,
    query_rows: int | None = None,
    train_block_rows: int = 200_000,
    query_block_rows: int = 200_000,
    chunk_cells: int = 500_000,
) -> DataFrame:
    """The k nearest training rows of every query row.

    ``train`` needs ``id_col``, ``label_col`` and the feature columns;
    ``queries`` needs ``id_col`` and the same features (or ``query_features``
    in the same order).  Ids must be unique and features non-null and finite.
    Returns (query_id, rank, neighbor_id, distance, label), rank 1 nearest;
    all training rows when there are fewer than k.

    A task searches one training block for at most about ``query_block_rows``
    queries.  Queries are shuffled once per block within their reach, and
    training rows once per slice of the queries that reach their block.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    features = list(features)
    query_features = list(query_features or features)
    n_train = train_rows if train_rows is not None else train.count()
    if n_train == 0:
        raise ValueError("no training rows")
    fcols = [f"f{j}" for j in range(len(features))]
    tr = train.select(
        F.col(id_col).cast("long").alias("tid"),
        F.col(label_col).cast("int").alias("tlabel"),
        *[F.col(c).cast("double").alias(f) for c, f in zip(features, fcols, strict=True)],
    )
    qr = queries.select(
        F.col(id_col).cast("long").alias("qid"),
        *[F.col(c).cast("double").alias(f) for c, f in zip(query_features, fcols, strict=True)],
    )
    if n_train > train_block_rows:
        return _search_blocks(tr, qr, k, fcols, n_train, train_block_rows, query_block_rows, chunk_cells)
    n_query = query_rows if query_rows is not None else queries.count()
    tr, qr = (df.withColumn("block", F.lit(0).cast("long")) for df in (tr, qr))
    return _search(tr, qr, {0: n_query}, query_block_rows, _block_kernel(k, len(fcols), chunk_cells), NEIGHBOR_SCHEMA)


def majority_vote(neighbors: DataFrame, query_col: str = "query_id", label_col: str = "label") -> DataFrame:
    """(id, prediction): the most frequent neighbour label; equal counts go to the smallest label."""
    voted = neighbors.groupBy(query_col).agg(F.mode(label_col, deterministic=True).alias("prediction"))
    return voted.select(F.col(query_col).alias("id"), "prediction")


def _vote_lists(k_max: int):
    """Pandas function from labels in order of rank to the vote of the first 1, 2, ..., ``k_max`` of them."""

    def votes(lists: pd.Series) -> pd.Series:
        sizes = lists.str.len().to_numpy()
        labels = np.full((len(lists), k_max), np.nan)  # a null label has no vote
        labels[np.arange(k_max) < sizes[:, None]] = np.concatenate([*lists, []]).astype(np.float64)
        counts, out = np.zeros(labels.shape), np.empty(labels.shape)
        for k in range(k_max):
            counts += labels == labels[:, k, None]
            so_far = counts[:, : k + 1]
            top = np.maximum(so_far.max(axis=1, keepdims=True), 1)
            out[:, k] = np.where(so_far == top, labels[:, : k + 1], np.inf).min(axis=1)
        known = np.isfinite(out)
        return pd.Series(list(np.where(known, np.where(known, out, 0).astype(np.int64).astype(object), None)), dtype=object)

    return F.pandas_udf(votes, "array<int>")


def vote_lists(neighbors: DataFrame, k_max: int) -> DataFrame:
    """(id, predictions): the votes for k = 1, 2, ..., ``k_max`` as one array, from one list of k_max neighbours."""
    ranked = F.sort_array(F.collect_list(F.struct("rank", "label")))
    lists = neighbors.groupBy("query_id").agg(ranked.alias("ranked"))
    return lists.select(F.col("query_id").alias("id"), _vote_lists(k_max)(F.col("ranked.label")).alias("predictions"))


def for_each_k(lists: DataFrame) -> DataFrame:
    """One row per k in place of the array ``predictions``: k and prediction, beside the other columns."""
    others = [c for c in lists.columns if c != "predictions"]
    each = lists.select(*others, F.posexplode("predictions").alias("k", "prediction"))
    return each.withColumn("k", F.col("k") + 1)


def votes_for_each_k(neighbors: DataFrame, k_max: int) -> DataFrame:
    """(id, k, prediction) for every k in 1..k_max from one list of k_max neighbours.

    Joins are cheaper on ``vote_lists``, which has one row per query.
    """
    return for_each_k(vote_lists(neighbors, k_max)).select("id", "k", "prediction")


def align_predictions(truth: DataFrame, predictions: DataFrame, id_col: str = "id") -> DataFrame:
    """Join true labels and predictions one-to-one by id; an unmatched id raises an error.

    ``truth`` has (id, label), ``predictions`` has (id, prediction); ids must
    be unique on both sides.
    """
    t = truth.select(F.col(id_col).alias("_tid"), "label")
    p = predictions.select(F.col(id_col).alias("_pid"), "prediction")
    joined = t.join(p, F.col("_tid") == F.col("_pid"), "full")
    checked = F.when(
        F.col("_tid").isNull() | F.col("_pid").isNull(),
        F.raise_error(F.lit("predictions and true labels do not cover the same ids")),
    ).otherwise(F.coalesce("_tid", "_pid"))
    return joined.select(checked.alias(id_col), "label", "prediction")


def standardise(train: DataFrame, others: Sequence[DataFrame], features: Sequence[str]) -> list[DataFrame]:
    """Scale features to zero mean and unit sample deviation using training statistics.

    One aggregation over the training rows gives 2 numbers per feature; they
    are applied as column expressions to the training rows and to every
    DataFrame in ``others``.  A feature with zero deviation is only centred.
    """
    aggs = []
    for j, f in enumerate(features):
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m{j}"), F.stddev_samp(F.col(f).cast("double")).alias(f"s{j}")]
    stats = train.agg(*aggs).first()

    def scaled(df: DataFrame) -> DataFrame:
        out = df
        for j, f in enumerate(features):
            mean = stats[f"m{j}"] or 0.0
            dev = stats[f"s{j}"] or 0.0
            centred = F.col(f).cast("double") - F.lit(float(mean))
            out = out.withColumn(f, centred / F.lit(float(dev)) if dev > 0 else centred)
        return out

    return [scaled(train)] + [scaled(df) for df in others]


def separate_features_labels(
    df: DataFrame, id_col: str, features: Sequence[str], label_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split a labelled test table into queries (id and features) and ground truth (id, label)."""
    queries = df.select(F.col(id_col).alias("id"), *features)
    truth = df.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    return queries, truth


def keep_ordered(predictions: DataFrame, path: str, id_col: str = "id") -> DataFrame:
    """Write predictions to a new folder in ascending id order, from file to file and within each; return them read back."""
    predictions.orderBy(F.col(id_col).asc()).write.parquet(path)
    return predictions.sparkSession.read.schema(predictions.schema).parquet(path)
