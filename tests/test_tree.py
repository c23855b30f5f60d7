"""Decision trees against a search over all splits in exact arithmetic."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from labelwise.operators.tree import fit_tree


def plain_tree(rows: list[tuple], features: int, node: int = 1) -> dict[int, tuple]:
    def kept(part):  # rows less their impurity
        labels = [r[-1] for r in part]
        return Fraction(sum(labels.count(c) ** 2 for c in set(labels)), len(labels))

    labels = [r[-1] for r in rows]
    prediction = min(set(labels), key=lambda c: (-labels.count(c), c))
    options = []
    for f in range(features):
        for threshold in {r[f] for r in rows}:
            low, high = [r for r in rows if r[f] <= threshold], [r for r in rows if r[f] > threshold]
            if high:
                options.append((-kept(low) - kept(high), f, threshold, low, high))
    best = min(options, key=lambda o: o[:3], default=None)
    split = node < 8 and best is not None and -best[0] > kept(rows)
    found = {node: (len(rows), prediction, len(rows) - labels.count(prediction), *(("xyz"[best[1]], best[2]) if split else (None, None)))}
    if split:
        found |= plain_tree(best[3], features, 2 * node) | plain_tree(best[4], features, 2 * node + 1)
    return found


@pytest.mark.parametrize("seed", range(3))
def test_tree_equals_exhaustive_search(spark, seed):
    draw = random.Random(seed)
    rows = []
    for _ in range(120):
        x, y = draw.randint(0, 6), draw.randint(-3, 3) / 4
        rows.append((float(x), y, float(x), int(x + 4 * y + draw.gauss(0, 2) > 4) + 5 * (draw.random() < 0.05)))  # z repeats x: ties
    odd = [(None, 1.0, 1.0, 1), (1.0, float("nan"), 1.0, 0), (1.0, 1.0, float("inf"), 0), (1.0, 1.0, 1.0, None)]
    df = spark.createDataFrame(rows + odd, "x double, y double, z double, label int")
    found = {r.node: tuple(r)[1:] for r in fit_tree(df, ["x", "y", "z"], "label").collect()}
    assert found == plain_tree(rows, 3)
    for node in found:
        if found[node][3]:
            assert found[2 * node][0] + found[2 * node + 1][0] == found[node][0]


def test_nodes_that_cannot_be_split(spark):
    schema = "x double, label int"
    assert fit_tree(spark.createDataFrame([], schema), ["x"], "label").count() == 0
    one = fit_tree(spark.createDataFrame([(1.0, 1), (2.0, 1)], schema), ["x"], "label").collect()
    assert [tuple(r) for r in one] == [(1, 2, 1, 0, None, None)]
    even = [(x, c) for x in (1.0, 2.0) for c in (0, 1)]  # no threshold makes either side purer
    assert [tuple(r) for r in fit_tree(spark.createDataFrame(even, schema), ["x"], "label").collect()] == [(1, 4, 0, 2, None, None)]
