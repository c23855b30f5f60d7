"""Builders of DuckDB SQL text that state, independently of Spark, what the jobs compute.

The plan modules keep one SQL constant per job, built from these pieces;
the tests run each constant in DuckDB over the same tables and compare.
Every builder works on two named inputs:

* ``train``: ``mkey`` (model key), ``label`` and the feature columns;
* ``test``: ``mkey``, ``rid`` (row key), ``label`` and the same features.

They are definitions written for clarity, not plans for large data: the
nearest-neighbour statement compares every test row with every training row,
which the Spark jobs never do.
"""

from __future__ import annotations

from collections.abc import Sequence


def hash_unit(key: str, seed: str = "'42'") -> str:
    """DuckDB text of the seeded md5 hash unit of ``key``; ``seed`` is SQL text."""
    return f"(('0x' || substr(md5({seed} || ':' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"


def finite(columns: Sequence[str]) -> str:
    """SQL condition: every column non-null and finite."""
    return " AND ".join(f"({c} IS NOT NULL AND isfinite({c}))" for c in columns)


def not_null(columns: Sequence[str]) -> str:
    """SQL condition: every column non-null."""
    return " AND ".join(f"{c} IS NOT NULL" for c in columns)


def gaussian_ctes(features: Sequence[str]) -> str:
    """CTEs g_* and ``scores`` (mkey, rid, label, log_score) and ``pred`` (mkey, rid, label, prediction)."""
    train_long = " UNION ALL ".join(
        f"SELECT mkey, label, {j} AS j, CAST({f} AS DOUBLE) AS x FROM train" for j, f in enumerate(features)
    )
    test_long = " UNION ALL ".join(
        f"SELECT mkey, rid, {j} AS j, CAST({f} AS DOUBLE) AS x FROM test" for j, f in enumerate(features)
    )
    return f"""
g_long AS ({train_long}),
g_stats AS (
  SELECT mkey, label, j, count(*) AS n, avg(x) AS m, coalesce(stddev_samp(x), 0) AS s, min(x) AS lo, max(x) AS hi
  FROM g_long GROUP BY mkey, label, j),
g_kept AS (SELECT mkey, j FROM g_stats GROUP BY mkey, j HAVING min(lo) < max(hi)),
g_floor AS (
  SELECT k.mkey, 1e-9 * coalesce(nullif(max(st.s * st.s), 0), 1) AS v
  FROM g_stats st JOIN g_kept k ON st.mkey IS NOT DISTINCT FROM k.mkey AND st.j = k.j GROUP BY k.mkey),
g_params AS (
  SELECT st.mkey, st.label, st.j, st.m, CASE WHEN st.s > 0 THEN st.s * st.s ELSE f.v END AS var
  FROM g_stats st
  JOIN g_kept k ON st.mkey IS NOT DISTINCT FROM k.mkey AND st.j = k.j
  JOIN g_floor f ON st.mkey IS NOT DISTINCT FROM f.mkey),
g_classes AS (SELECT mkey, label, count(*) AS n FROM train GROUP BY mkey, label),
g_tlong AS ({test_long}),
g_terms AS (
  SELECT t.mkey, t.rid, p.label,
         sum(-0.5 * ln(p.var) - 0.5 * ln(2 * pi()) - (t.x - p.m) * (t.x - p.m) / (2 * p.var)) AS s
  FROM g_tlong t JOIN g_params p ON t.mkey IS NOT DISTINCT FROM p.mkey AND t.j = p.j
  GROUP BY t.mkey, t.rid, p.label),
scores AS (
  SELECT q.mkey, q.rid, c.label, ln(c.n) + coalesce(gt.s, 0) AS log_score
  FROM test q JOIN g_classes c ON q.mkey IS NOT DISTINCT FROM c.mkey
  LEFT JOIN g_terms gt ON gt.mkey IS NOT DISTINCT FROM q.mkey AND gt.rid = q.rid AND gt.label = c.label),
g_best AS (
  SELECT mkey, rid, label AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY mkey, rid ORDER BY log_score DESC, label) AS r FROM scores)
  WHERE r = 1),
pred AS (
  SELECT t.mkey, t.rid, t.label, b.prediction
  FROM test t JOIN g_best b ON t.mkey IS NOT DISTINCT FROM b.mkey AND t.rid = b.rid)"""


def categorical_ctes(features: Sequence[str]) -> str:
    """CTEs c_* and ``scores`` (mkey, rid, label, log_score) and ``pred`` (mkey, rid, label, prediction)."""
    train_long = " UNION ALL ".join(
        f"SELECT mkey, label, '{f}' AS feature, CAST({f} AS VARCHAR) AS value FROM train" for f in features
    )
    test_long = " UNION ALL ".join(
        f"SELECT mkey, rid, '{f}' AS feature, CAST({f} AS VARCHAR) AS value FROM test" for f in features
    )
    return f"""
c_long AS ({train_long}),
c_counts AS (SELECT mkey, label, feature, value, count(*) AS n FROM c_long GROUP BY mkey, label, feature, value),
c_classes AS (SELECT mkey, label, count(*) AS class_n FROM train GROUP BY mkey, label),
c_tlong AS ({test_long}),
c_terms AS (
  SELECT t.mkey, t.rid, c.label, c.class_n,
         sum(CASE WHEN coalesce(k.n, 0) > 0 THEN ln(k.n / c.class_n) ELSE CAST('-inf' AS DOUBLE) END) AS s
  FROM c_tlong t JOIN c_classes c ON t.mkey IS NOT DISTINCT FROM c.mkey
  LEFT JOIN c_counts k ON k.mkey IS NOT DISTINCT FROM t.mkey AND k.label = c.label AND k.feature = t.feature
                      AND k.value IS NOT DISTINCT FROM t.value
  GROUP BY t.mkey, t.rid, c.label, c.class_n),
scores AS (SELECT mkey, rid, label, ln(class_n) + s AS log_score FROM c_terms),
c_best AS (
  SELECT mkey, rid, label AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY mkey, rid ORDER BY round(log_score, 9) DESC, label) AS r FROM scores)
  WHERE r = 1),
pred AS (
  SELECT t.mkey, t.rid, t.label, b.prediction
  FROM test t JOIN c_best b ON t.mkey IS NOT DISTINCT FROM b.mkey AND t.rid = b.rid)"""


def knn_ctes(features: Sequence[str], k: int) -> str:
    """CTEs ``neighbors`` (query_id, rank, neighbor_id, distance, label) and ``votes`` (id, prediction).

    ``train`` and ``test`` here carry ``id``, ``label`` and the features.
    """
    squares = " + ".join(f"(q.{f} - t.{f}) * (q.{f} - t.{f})" for f in features)
    return f"""
k_pairs AS (
  SELECT q.id AS query_id, t.id AS neighbor_id, t.label, sqrt({squares}) AS distance
  FROM test q CROSS JOIN train t),
neighbors AS (
  SELECT query_id, rank, neighbor_id, distance, label FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id) AS rank FROM k_pairs)
  WHERE rank <= {k}),
k_counts AS (SELECT query_id, label, count(*) AS c FROM neighbors GROUP BY query_id, label),
votes AS (
  SELECT query_id AS id, label AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY c DESC, label) AS r FROM k_counts)
  WHERE r = 1)"""


def confusion(pred: str = "pred") -> str:
    """Confusion counts (label, prediction, correct, n) of a (label, prediction) relation."""
    return (
        f"SELECT label, prediction, label = prediction AS correct, count(*) AS n FROM {pred} "
        "GROUP BY label, prediction"
    )


def accuracy(pred: str = "pred", by: str | None = None) -> str:
    """test_rows, correct and accuracy (NULL without rows) of a (label, prediction) relation."""
    keys = f"{by}, " if by else ""
    group = f" GROUP BY {by}" if by else ""
    return (
        f"SELECT {keys}count(*) AS test_rows, count(*) FILTER (WHERE label = prediction) AS correct, "
        f"CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE label = prediction)) / count(*) END "
        f"AS accuracy FROM {pred}{group}"
    )
