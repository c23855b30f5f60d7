"""Codes and codebooks against an exhaustive search."""

from __future__ import annotations

import numpy as np
import pytest

from labelwise.llm import vector_codes
from labelwise.llm.vector_codes import SCALE, compress_vectors


def plainly_coded(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    """Lloyd rounds that compare every part with every entry."""
    keys = sorted(vectors)
    points = np.floor(np.array([vectors[k] for k in keys]) * SCALE).astype(np.int64).reshape(len(keys), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    nearest = lambda: ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
    for _ in range(rounds):
        codes = nearest().argmin(axis=2)
        for p in range(parts):
            for e in range(books.shape[1]):
                own = points[codes[:, p] == e, p]
                if len(own):
                    books[p, e] = [sum(c) // len(own) for c in own.T.tolist()]
    distance = nearest()
    codes = distance.argmin(axis=2)
    return {k: (bytes(c), int(d)) for k, c, d in zip(keys, codes.astype(np.uint8), distance.min(axis=2).sum(axis=1))}, books


@pytest.mark.parametrize("rows, grid", [(3000, 50), (700, 2), (10, 50), (1, 50)])
def test_codes_equal_exhaustive_search(spark, monkeypatch, rows, grid):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 1000)
    draw = np.random.default_rng(rows)
    values = np.round(draw.normal(size=(rows, 8)) * grid) / grid  # a coarse grid gives ties and equal entries
    vectors = {int(k): v for k, v in zip(draw.permutation(rows) * 3 - 50, values.tolist())}
    table = spark.createDataFrame([(k, v, str(k)) for k, v in vectors.items()], "vec_id long, v array<double>, name string")
    found, books = compress_vectors(table, "vec_id", "v", parts=2, entries=40)
    expected, expected_books = plainly_coded(vectors, 2, 40, 2)
    assert (books == expected_books).all()
    assert {r.vec_id: (bytes(r.codes), r.error) for r in found.collect()} == expected
    assert all(r.name == str(r.vec_id) for r in found.collect())


def test_odd_rows_are_left_out_and_repeated_ones_kept(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 1.0]), (2, None), (3, [None, 1.0]), (4, [nan, 1.0]), (5, [1.0, -inf]), (6, [1.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame([(*r, 7) for r in [*rows, (1, [0.5, 1.0])]], "vec_id long, v array<float>, error int")
    found, books = compress_vectors(table, "vec_id", "v", parts=1)
    assert [(r.vec_id, r.error) for r in found.collect()] == [(1, 0), (1, 0)] and found.columns == ["vec_id", "codes", "error"]
    assert books.tolist() == [[[128, 256], [128, 256]]]
    nothing, books = compress_vectors(table.limit(0), "vec_id", "v", parts=1)
    assert nothing.count() == 0 and books.size == 0


def test_vectors_that_cannot_be_cut_or_counted_are_refused(spark):
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [1.0, 2.0, 3.0])], "vec_id long, v array<double>"), "vec_id", "v", parts=2)
