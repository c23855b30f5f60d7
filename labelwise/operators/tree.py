"""Small decision trees, grown level by level from merged value counts.

Per level, rows are counted once per open node, measure, value and class; running
sums over those counts give both sides of every possible threshold.  So a level
costs one pass over the rows, and no task sorts a node's rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelwise.operators.distributions import long_values
from labelwise.operators.running import running
from labelwise.session import written

LEVELS = 3
ROUNDING = 1e-12  # relative error of a purity in floating point, at most


def purity(counts: Sequence[int]) -> Fraction:
    """Rows less their impurity, which is rows times (1 - sum of squared class shares)."""
    return Fraction(sum(n * n for n in counts), sum(counts))


def _node_of(splits: dict[int, tuple[str, float]]) -> Column:
    """Number of the node in which a row ends after the given splits."""
    node = F.lit(1)
    for at, (feature, threshold) in sorted(splits.items()):
        side = F.when(F.col(feature) <= F.lit(threshold), 2 * at).otherwise(2 * at + 1)
        node = F.when(node == at, side).otherwise(node)
    return node


def _best_splits(
    rows: DataFrame, features: Sequence[str], label: str, classes: Sequence[int], sizes: dict[int, list[int]]
) -> dict[int, tuple[str, float, list[int]]]:
    """Per node of ``sizes``: measure, threshold and class counts up to it that leave the least impurity."""
    upto = [f"upto{i}" for i in range(len(classes))]
    counted = long_values(rows, features, ["_node", label]).groupBy("_node", "measure", "value").agg(
        *[F.count_if(F.col(label) == c).alias(f"n{i}") for i, c in enumerate(classes)]
    )
    summed = running(counted, ["_node", "measure"], ["value"], {u: ("sum", f"n{i}") for i, u in enumerate(upto)})
    by_node = lambda found: F.create_map(*[F.lit(x) for node in found for x in (node, found[node])])[F.col("_node")]
    left = [F.col(u) for u in upto]
    right = [by_node({node: size[i] for node, size in sizes.items()}) - F.col(u) for i, u in enumerate(upto)]
    add = lambda columns: reduce(Column.__add__, columns)
    squares = lambda side: add([c.cast("double") * c.cast("double") for c in side])
    split = summed.where(add(right) > 0).withColumn("purity", squares(left) / add(left) + squares(right) / add(right))

    best = {r["_node"]: r["purity"] for r in split.groupBy("_node").agg(F.max("purity").alias("purity")).collect()}
    if not best:
        return {}
    # Splits that rounding cannot tell from the best one are compared exactly; equal counts are merged first.
    order = F.array_position(F.array(*[F.lit(f) for f in features]), F.col("measure"))
    near = split.where(F.col("purity") >= by_node(best) * (1 - ROUNDING)).groupBy("_node", *upto).agg(
        F.min(F.struct(order.alias("order"), "value")).alias("first")
    )
    chosen: dict[int, tuple] = {}
    for row in near.toLocalIterator():
        below = [row[u] for u in upto]
        above = [n - m for n, m in zip(sizes[row["_node"]], below)]
        rank = (-purity(below) - purity(above), row["first"]["order"], row["first"]["value"])
        if row["_node"] not in chosen or rank < chosen[row["_node"]][0]:
            chosen[row["_node"]] = rank, below
    return {node: (features[rank[1] - 1], rank[2], below) for node, (rank, below) in chosen.items() if -rank[0] > purity(sizes[node])}


def fit_tree(df: DataFrame, features: Sequence[str], label: str, levels: int = LEVELS) -> DataFrame:
    """One row per node of a tree that predicts ``label``, a whole number with few values, from ``features``.

    Node 1 holds all rows; those with ``feature`` <= ``threshold`` go from node n to
    node 2n, the others to 2n + 1.  Each split leaves the least impurity; ties go to
    the earlier feature, then the smaller threshold.  A node that no split makes
    purer has neither feature nor threshold.  ``prediction`` is its most frequent
    label (ties: the smaller) and ``errors`` counts its rows with another one.  Rows
    with a null label or a null or non-finite feature are left out; without rows
    there is no node.
    """
    usable = F.col(label).isNotNull()
    for feature in features:
        usable = usable & F.coalesce(F.abs(feature) < float("inf"), F.lit(False))  # NaN is above infinity here
    rows = written(df.where(usable).select(*[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("int")), "tree")
    labels = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    classes = sorted(labels)
    nodes = {1: [labels[c] for c in classes]} if classes else {}
    splits: dict[int, tuple[str, float]] = {}
    for level in range(levels):
        mixed = {n: size for n, size in nodes.items() if n >= 2**level and max(size) < sum(size)}
        if not mixed:
            break
        placed = rows.withColumn("_node", _node_of(splits)).where(F.col("_node").isin(list(mixed)))
        for node, (feature, threshold, below) in _best_splits(placed, features, label, classes, mixed).items():
            splits[node] = feature, threshold
            nodes[2 * node], nodes[2 * node + 1] = below, [n - m for n, m in zip(nodes[node], below)]
    found = [
        (node, sum(size), classes[size.index(max(size))], sum(size) - max(size), *splits.get(node, (None, None)))
        for node, size in sorted(nodes.items())
    ]
    return df.sparkSession.createDataFrame(
        found, "node int, readings long, prediction int, errors long, feature string, threshold double"
    )
