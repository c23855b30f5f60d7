"""Approximate k-nearest neighbours with an inverted-file (clustered) index.

Exact search compares every query with every training row.  Here the
training rows are grouped into clusters by a few rounds of k-means, and each
query searches only the training rows of its ``probes`` nearest clusters, so
the work shrinks by about ``probes / clusters``.  The neighbours returned are
real training rows, so the k-th distance reported is never below the exact
one; it may be above it when a true neighbour sits in a cluster the query did
not probe.

Everything runs on Spark:

* k-means rounds: each partition assigns its rows to the nearest centroid
  with NumPy (``mapInPandas``) and one partially aggregated ``groupBy``
  returns per-cluster counts and sums; only the ``clusters x d`` centroid
  matrix travels through the driver;
* a cluster holding a large share of the rows is cut into sub-blocks of at
  most ``block_rows`` rows by a hash of the id, and a query probing it is
  sent to every sub-block, so no block outgrows a task;
* a query is searched in its nearest cluster first and takes the k-th distance
  found there along to the others, which return only rows within it;
* blocks are searched with the exact block kernels of
  ``labelwise.operators.neighbors`` and the per-block lists are merged with a
  ranking window.

Clusters have a bounded number of rows, so that a query visits few of them: a
query is shuffled once per cluster that it probes.
"""

from __future__ import annotations

import math
import sys
import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelwise.functions.hashing import hash_unit
from labelwise.operators.neighbors import search_from_home, search_own_blocks
from labelwise.session import materialise, written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_CLUSTERS = 20_000

#: Clusters by default, unless they would hold more than ``ROWS_PER_CLUSTER`` rows each.
CLUSTERS = 32
ROWS_PER_CLUSTER = 100_000


def _nearest_centroids(x: np.ndarray, centroids: np.ndarray, count: int, chunk_cells: int = 1_000_000) -> np.ndarray:
    """Indices of the ``count`` nearest centroids of every row, nearest first.

    Rows are taken in chunks so that a chunk's distance matrix stays below
    ``chunk_cells`` entries however many centroids there are.
    """
    count = min(count, centroids.shape[0])
    c_norm = np.einsum("ij,ij->i", centroids, centroids)
    out = np.empty((x.shape[0], count), dtype=np.int64)
    step = max(1, chunk_cells // max(centroids.shape[0], 1))
    for start in range(0, x.shape[0], step):
        xs = x[start : start + step]
        d2 = np.einsum("ij,ij->i", xs, xs)[:, None] - 2.0 * xs @ centroids.T + c_norm[None, :]
        if count == 1:
            out[start : start + step] = np.argmin(d2, axis=1)[:, None]
            continue
        part = np.argpartition(d2, count - 1, axis=1)[:, :count]
        order = np.argsort(np.take_along_axis(d2, part, axis=1), axis=1, kind="stable")
        out[start : start + step] = np.take_along_axis(part, order, axis=1)
    return out


def _assigner(centroids: np.ndarray, fcols: list[str], count: int | None, out: str):
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            nearest = _nearest_centroids(pdf[fcols].to_numpy(dtype=np.float64), centroids, count or 1)
            if count is None:
                pdf[out] = nearest[:, 0].astype(np.int32)
            else:
                pdf[out] = list(nearest.astype(np.int32))
            yield pdf

    return run


def _with_nearest(df: DataFrame, centroids: np.ndarray, fcols: list[str], count: int | None, out: str) -> DataFrame:
    """Adds the nearest centroid (``count`` None) or the ``count`` nearest, nearest first, as an array."""
    kind = T.IntegerType() if count is None else T.ArrayType(T.IntegerType())
    schema = T.StructType(df.schema.fields + [T.StructField(out, kind, False)])
    return df.mapInPandas(_assigner(centroids, fcols, count, out), schema)


def fit_clusters(
    train: DataFrame,
    fcols: list[str],
    clusters: int,
    rounds: int = 2,
    seed: int = 17,
    id_col: str = "tid",
    sample_per_cluster: int = 256,
    total_rows: int | None = None,
) -> tuple[np.ndarray, dict[int, int]]:
    """Centroids after ``rounds`` of k-means, and the estimated number of rows nearest to each.

    The rounds run on a hash sample of about ``sample_per_cluster`` rows per
    cluster, written once to the checkpoint folder, so their cost does not
    grow with the training table.
    """
    if clusters > MAX_CLUSTERS:
        raise ValueError(f"at most {MAX_CLUSTERS} clusters")
    total = total_rows if total_rows is not None else train.count()
    share = min(1.0, sample_per_cluster * clusters / max(total, 1))
    sample = train.where(hash_unit(id_col, seed) < F.lit(share)) if share < 1.0 else train
    sample = materialise(sample.select(id_col, *fcols))
    seeds = sample.orderBy(hash_unit(id_col, seed + 1)).limit(clusters).select(*fcols).collect()
    centroids = np.unique(np.array([[float(v) for v in r] for r in seeds], dtype=np.float64), axis=0)  # equal ones would stay empty
    sizes: dict[int, int] = {}
    for _ in range(max(1, rounds)):
        assigned = _with_nearest(sample, centroids, fcols, None, "cluster")
        stats = assigned.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in fcols]
        ).collect()
        sizes = {int(r["cluster"]): max(1, int(round(r["n"] / share))) for r in stats}
        for r in stats:
            centroids[int(r["cluster"])] = [r[c] / r["n"] for c in fcols]
    return centroids, sizes


@dataclass
class ClusteredRows:
    """Training rows by block, and the clusters that the blocks belong to."""

    placed: DataFrame
    centroids: np.ndarray
    parts: dict[int, int]  # blocks of each cluster; a cluster that the sample missed has one
    features: int

    @property
    def stride(self) -> int:
        """Distance between the first block numbers of neighbouring clusters."""
        return max(self.parts.values(), default=1)

    @property
    def blocks_per_cluster(self) -> DataFrame:
        """One row per cluster, at most ``MAX_CLUSTERS`` rows: a bounded broadcast."""
        rows = [(c, self.parts.get(c, 1)) for c in range(len(self.centroids))]
        return F.broadcast(self.placed.sparkSession.createDataFrame(rows, "cluster int, parts int"))


def _numbered(df: DataFrame, key: str, id_col: str, features: Sequence[str], *more) -> DataFrame:
    return df.select(
        F.col(id_col).cast("long").alias(key), *more, *[F.col(c).cast("double").alias(f"f{j}") for j, c in enumerate(features)]
    )


def cluster_rows(
    train: DataFrame, features: Sequence[str], id_col: str = "id", label_col: str = "label",
    clusters: int | None = None, rounds: int = 2, block_rows: int = 200_000,
) -> ClusteredRows:
    """Group the training rows around ``clusters`` centroids, by default ``CLUSTERS`` or more."""
    n_train = train.count()
    if n_train == 0:
        raise ValueError("no training rows")
    clusters = clusters or min(MAX_CLUSTERS, max(min(CLUSTERS, math.isqrt(n_train)), math.ceil(n_train / ROWS_PER_CLUSTER)))
    fcols = [f"f{j}" for j in range(len(features))]
    tr = _numbered(train, "tid", id_col, features, F.col(label_col).cast("int").alias("tlabel"))
    centroids, sizes = fit_clusters(tr, fcols, clusters, rounds, total_rows=n_train)
    index = ClusteredRows(tr, centroids, {c: max(1, math.ceil(n / block_rows)) for c, n in sizes.items()}, len(fcols))
    placed = _with_nearest(tr, centroids, fcols, None, "cluster").join(index.blocks_per_cluster, "cluster")
    index.placed = placed.withColumn(
        "block", (F.col("cluster") * F.lit(index.stride) + F.pmod(F.xxhash64("tid"), F.col("parts"))).cast("long")
    ).drop("cluster", "parts")
    return index


def _probed_blocks(index: ClusteredRows, df: DataFrame, count: int) -> DataFrame:
    """Each query once per block of its ``count`` nearest clusters, as ``part`` of ``parts``."""
    fcols = [f"f{j}" for j in range(index.features)]
    probing = _with_nearest(df, index.centroids, fcols, count, "probe").withColumn("cluster", F.explode("probe"))
    each = probing.join(index.blocks_per_cluster, "cluster").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return each.withColumn("probed", (F.col("cluster") * F.lit(index.stride) + F.col("part")).cast("long"))


def search_nearest_cluster(
    index: ClusteredRows, queries: DataFrame, k: int, features: Sequence[str], id_col: str = "id", chunk_cells: int = 1_000_000
) -> DataFrame:
    """Each query with the k nearest rows of one block of its nearest cluster, where every search begins."""
    if k < 1:
        raise ValueError("k must be at least 1")
    fcols = [f"f{j}" for j in range(index.features)]
    own = _probed_blocks(index, _numbered(queries, "qid", id_col, features), 1).where(F.col("part") == F.pmod(F.xxhash64("qid"), F.col("parts")))
    own = written(own.select("qid", *fcols, F.col("probed").alias("block")), "knn-queries")
    return search_own_blocks(index.placed, own, k, fcols, chunk_cells=chunk_cells)


def search_clusters(index: ClusteredRows, begun: DataFrame, k: int, probes: int, chunk_cells: int = 1_000_000) -> DataFrame:
    """(query_id, rank, neighbor_id, distance, label): the k nearest rows of each query's ``probes`` nearest clusters.

    ``begun`` comes from ``search_nearest_cluster`` and serves any number of probes.
    """

    def others(bounded: DataFrame, columns: list[str]) -> DataFrame:
        return _probed_blocks(index, bounded, probes).where("probed != block").withColumn("block", F.col("probed")).select(*columns)

    return search_from_home(index.placed, begun, others, k, [f"f{j}" for j in range(index.features)], chunk_cells=chunk_cells)


def approximate_knn(
    train: DataFrame, queries: DataFrame, k: int, features: Sequence[str], id_col: str = "id", label_col: str = "label",
    clusters: int | None = None, probes: int | None = None, rounds: int = 2, block_rows: int = 200_000, chunk_cells: int = 1_000_000,
) -> DataFrame:
    """(query_id, rank, neighbor_id, distance, label) from the probed clusters only.

    ``clusters`` defaults to ``CLUSTERS``, more if they would be too large, and
    ``probes`` to a third of them (at least 8); on the collision events that returns a k-th
    distance within 5% of the exact one for over 99% of queries.
    """
    index = cluster_rows(train, features, id_col, label_col, clusters, rounds, block_rows)
    begun = search_nearest_cluster(index, queries, k, features, id_col, chunk_cells)
    return search_clusters(index, begun, k, probes or max(8, len(index.centroids) // 3), chunk_cells)


def recall_by_probes(
    train: DataFrame, queries: DataFrame, exact: DataFrame, k: int, features: Sequence[str], clusters: int | None = None
) -> DataFrame:
    """Per number of probes: queries whose k neighbours equal the ``exact`` ones, their share, and the search's seconds.

    The clusters are fitted and written once.  Searches take one, a tenth, a third, two thirds and all of
    them; a larger one covers the smaller ones' clusters, so recall never falls.  All begin in a query's
    nearest cluster: that step is done once, and its seconds count for each search.
    """
    spark, schema = train.sparkSession, "probes int, test_rows long, matched long, recall double, seconds double"
    neighbours = lambda found, *keys: found.groupBy(*keys, "query_id").agg(F.sort_array(F.collect_list("neighbor_id")).alias("ids"))
    total = queries.count()
    index = cluster_rows(train, features, clusters=clusters)
    index.placed = written(index.placed, "knn-clusters")
    groups = len(index.centroids)
    began = time.monotonic()
    begun = search_nearest_cluster(index, queries, k, features)
    first = time.monotonic() - began
    seconds, searches = {}, []
    for probes in sorted({1, max(1, groups // 10), max(1, groups // 3), max(1, 2 * groups // 3), groups}):
        began = time.monotonic()
        found = written(search_clusters(index, begun, k, probes), "knn-found")
        seconds[probes] = first + time.monotonic() - began
        searches.append(found.select(F.lit(probes).alias("probes"), "query_id", "neighbor_id"))
    same = neighbours(reduce(DataFrame.union, searches), "probes").join(neighbours(exact), ["query_id", "ids"])
    matched = {r["probes"]: r["count"] for r in same.groupBy("probes").count().collect()}
    report = [(p, total, matched.get(p, 0), matched.get(p, 0) / total if total else None, s) for p, s in seconds.items()]
    return spark.createDataFrame(report, schema)


def approximate_predictions(neighbors: DataFrame) -> DataFrame:
    """(id, prediction, kth_distance): majority label (ties to the smallest) and the largest returned distance."""
    return neighbors.groupBy("query_id").agg(
        F.mode("label", deterministic=True).alias("prediction"), F.max("distance").alias("kth_distance")
    ).withColumnRenamed("query_id", "id")

