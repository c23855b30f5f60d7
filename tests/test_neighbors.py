"""Exact k-nearest neighbours: worked examples, brute force, block layouts and votes."""

from __future__ import annotations

import math

import numpy as np
import pytest

from labelwise.operators.neighbors import (
    align_predictions,
    knn_join,
    majority_vote,
    nearest_in_block,
    nearest_in_block_direct,
    votes_for_each_k,
)

TRAIN = [(1, 0.0, 0.0, 0), (2, 1.0, 0.0, 0), (3, 0.0, 1.0, 0), (4, 3.0, 4.0, 1), (5, 4.0, 4.0, 1), (6, 4.0, 3.0, 1)]
CASES = [
    ((0.0, 0.0), 3, [1, 2, 3], 0),
    ((4.0, 4.0), 3, [5, 4, 6], 1),
    ((2.0, 2.0), 3, [2, 3, 4], 0),
    ((2.0, 2.0), 4, [2, 3, 4, 6], 0),
    ((4.0, 4.0), 10, [5, 4, 6, 2, 3, 1], 0),
]


@pytest.fixture()
def train_df(spark):
    return spark.createDataFrame(TRAIN, "id long, a double, b double, label int")


@pytest.mark.parametrize("query,k,expected,vote", CASES)
def test_worked_examples(spark, train_df, query, k, expected, vote):
    queries = spark.createDataFrame([(100, *query)], "id long, a double, b double")
    found = knn_join(train_df, queries, k, ["a", "b"]).orderBy("rank").collect()
    assert [r.neighbor_id for r in found] == expected
    assert [r.rank for r in found] == list(range(1, len(expected) + 1))
    assert majority_vote(knn_join(train_df, queries, k, ["a", "b"])).first().prediction == vote


def _brute_force(train, queries, k):
    out = {}
    for qid, qx in queries:
        dists = []
        for tid, tx, label in train:
            total = 0.0
            for a, b in zip(qx, tx):
                total += (a - b) * (a - b)
            dists.append((math.sqrt(total), tid, label))
        out[qid] = sorted(dists)[:k]
    return out


def _random_sets(seed, n_train, n_query, dims):
    rng = np.random.default_rng(seed)
    # Made-up vectors on a coarse grid, so that many distances tie exactly.
    train_x = rng.integers(0, 4, size=(n_train, dims)).astype(float)
    train_x[5] = train_x[3]
    query_x = rng.integers(0, 4, size=(n_query, dims)).astype(float)
    ids = rng.permutation(np.arange(1000, 1000 + n_train))
    train = [(int(ids[i]), tuple(float(v) for v in train_x[i]), int(i % 3)) for i in range(n_train)]
    queries = [(int(50_000 + j), tuple(float(v) for v in query_x[j])) for j in range(n_query)]
    return train, queries


@pytest.mark.parametrize("train_block_rows", [1_000_000, 37])
def test_blocked_search_equals_brute_force(spark, train_block_rows):
    train, queries = _random_sets(7, 150, 40, 3)
    tdf = spark.createDataFrame([(i, *x, lab) for i, x, lab in train], "id long, a double, b double, c double, label int")
    qdf = spark.createDataFrame([(i, *x) for i, x in queries], "id long, a double, b double, c double")
    got = knn_join(tdf, qdf, 5, ["a", "b", "c"], train_block_rows=train_block_rows, query_block_rows=9).collect()
    expected = _brute_force(train, queries, 5)
    by_query = {}
    for r in got:
        by_query.setdefault(r.query_id, []).append(r)
    assert set(by_query) == set(expected)
    for qid, rows in by_query.items():
        rows.sort(key=lambda r: r.rank)
        assert [(r.distance, r.neighbor_id, r.label) for r in rows] == expected[qid]


def test_kernel_chunks_do_not_change_results():
    train, queries = _random_sets(11, 300, 50, 4)
    ids = np.array([t[0] for t in train])
    tx = np.array([t[1] for t in train])
    qx = np.array([q[1] for q in queries])
    whole = nearest_in_block(ids, tx, qx, 7, chunk_cells=10**9)
    pieces = nearest_in_block(ids, tx, qx, 7, chunk_cells=600)
    assert np.array_equal(whole[0], pieces[0]) and np.array_equal(whole[1], pieces[1])


@pytest.mark.parametrize("scale", [1e-6, 1.0, 1e6])
def test_expanded_candidates_equal_direct_distances(scale):
    rng = np.random.default_rng(5)
    # Made-up clustered vectors with near-ties, exact copies and a large offset.
    tx = (rng.normal(size=(2000, 6)) * [1, 1e-3, 50, 1, 1, 300] + [20, 0.004, 600, 0, 0, 0]) * scale
    tx[10:20] = tx[0]
    qx = np.vstack([tx[:40] + rng.normal(size=(40, 6)) * 1e-9 * scale, tx[0:1]])
    ids = rng.permutation(2000) + 7
    fast = nearest_in_block(ids, tx, qx, 12, chunk_cells=5000)
    direct = nearest_in_block_direct(ids, tx, qx, 12)
    assert np.array_equal(fast[0], direct[0]) and np.array_equal(fast[1], direct[1])


def test_votes_for_each_k_match_single_votes(spark):
    train, queries = _random_sets(3, 80, 20, 2)
    tdf = spark.createDataFrame([(i, *x, lab) for i, x, lab in train], "id long, a double, b double, label int")
    qdf = spark.createDataFrame([(i, *x) for i, x in queries], "id long, a double, b double")
    swept = {(r.id, r.k): r.prediction for r in votes_for_each_k(knn_join(tdf, qdf, 6, ["a", "b"]), 6).collect()}
    for k in (1, 4, 6):
        single = {r.id: r.prediction for r in majority_vote(knn_join(tdf, qdf, k, ["a", "b"])).collect()}
        assert single == {i: swept[(i, k)] for i in single}


def test_k_below_one_and_empty_training_raise(spark, train_df):
    queries = spark.createDataFrame([(1, 0.0, 0.0)], "id long, a double, b double")
    with pytest.raises(ValueError):
        knn_join(train_df, queries, 0, ["a", "b"])
    with pytest.raises(ValueError):
        knn_join(train_df.limit(0), queries, 3, ["a", "b"])


def test_alignment_rejects_unmatched_ids(spark):
    truth = spark.createDataFrame([(1, 0), (2, 1)], "id long, label int")
    predictions = spark.createDataFrame([(1, 0), (3, 1)], "id long, prediction int")
    with pytest.raises(Exception, match="same ids"):
        align_predictions(truth, predictions).collect()


def test_approximate_search_stays_within_its_error_bounds(spark, medium_dir):
    from labelwise.plans import collision

    approx = {r.id: r for r in collision.knn_approx(spark, medium_dir).collect()}
    exact = {r.query_id: r.distance for r in collision.neighbors(spark, medium_dir).where("rank = 5").collect()}
    votes = {r.id: r.prediction for r in collision.knn_predictions(spark, medium_dir).collect()}
    assert set(approx) == set(exact)
    assert all(approx[i].kth_distance >= exact[i] for i in exact)
    close = sum(approx[i].kth_distance <= 1.05 * exact[i] for i in exact)
    agree = sum(approx[i].prediction == votes[i] for i in votes)
    assert close >= 0.95 * len(exact) and agree >= 0.95 * len(votes)


def test_approximate_search_with_one_probe_per_cluster_is_still_real_rows(spark):
    from labelwise.operators.approximate import approximate_knn

    train, queries = _random_sets(13, 400, 30, 3)
    tdf = spark.createDataFrame([(i, *x, lab) for i, x, lab in train], "id long, a double, b double, c double, label int")
    qdf = spark.createDataFrame([(i, *x) for i, x in queries], "id long, a double, b double, c double")
    found = approximate_knn(tdf, qdf, 4, ["a", "b", "c"], clusters=12, probes=1, block_rows=10).collect()
    rows = {i: (x, lab) for i, x, lab in train}
    qx = dict(queries)
    for r in found:
        x, lab = rows[r.neighbor_id]
        assert r.label == lab
        assert r.distance == pytest.approx(math.dist(qx[r.query_id], x))
    exact = _brute_force(train, queries, 4)
    kth = {}
    for r in found:
        kth[r.query_id] = max(kth.get(r.query_id, 0.0), r.distance)
    assert all(kth[q] >= exact[q][-1][0] for q in kth)


def test_holdout_job_needs_both_inputs_and_unique_ids(spark):
    import tempfile

    from labelwise.plans.collision import knn_holdout_job

    with pytest.raises(ValueError, match="usage"):
        knn_holdout_job(spark, None, "somewhere")
    folder = tempfile.mkdtemp(prefix="run-")
    rows = [(1, 0.0, 0.0, 0), (2, 1.0, 1.0, 1), (2, 1.0, 1.0, 1)]
    df = spark.createDataFrame(rows, "id long, a double, b double, label int")
    df.write.parquet(f"{folder}/train")
    df.limit(1).write.parquet(f"{folder}/test")
    with pytest.raises(ValueError, match="more than once"):
        knn_holdout_job(spark, f"{folder}/train", f"{folder}/test")
    df.dropDuplicates(["id"]).write.parquet(f"{folder}/train_unique")
    (row,) = knn_holdout_job(spark, f"{folder}/train_unique", f"{folder}/test", k=1).collect()
    assert (row.train_rows, row.test_rows, row.correct, row.accuracy) == (2, 1, 1, 1.0)


def test_more_block_pairs_than_partitions(spark, monkeypatch):
    from labelwise.operators import neighbors

    monkeypatch.setattr(neighbors, "default_parallelism", lambda _: 1)
    monkeypatch.setattr(neighbors, "PARTITIONS_PER_CORE", 3)
    rows = [(i, i % 2, float(i * 7919 % 101), float(i * 31 % 17)) for i in range(120)]
    table = spark.createDataFrame(rows, "id long, label int, a double, b double")
    joined = neighbors.knn_join(table, table, 4, ["a", "b"], train_block_rows=20, query_block_rows=25)
    assert "passthrough(direct_shuffle_partition_id(part" in joined._jdf.queryExecution().toString()
    found = {(r.query_id, r["rank"]): r.neighbor_id for r in joined.collect()}
    for key, _, a, b in rows:
        nearest = sorted((math.hypot(a - c, b - d), other) for other, _, c, d in rows)[:4]
        assert [found[key, rank] for rank in (1, 2, 3, 4)] == [other for _, other in nearest]


def test_standardise_uses_training_statistics(spark):
    from labelwise.operators.neighbors import standardise

    train = spark.createDataFrame([(1, 1.0, 5.0), (2, 3.0, 5.0)], "id long, a double, b double")
    test = spark.createDataFrame([(3, 5.0, 7.0)], "id long, a double, b double")
    scaled_train, scaled_test = standardise(train, [test], ["a", "b"])
    assert sorted((r.a, r.b) for r in scaled_train.collect()) == [(-1 / math.sqrt(2), 0.0), (1 / math.sqrt(2), 0.0)]
    (row,) = scaled_test.collect()
    assert row.a == pytest.approx(3 / math.sqrt(2)) and row.b == 2.0


def test_recall_grows_with_probes_and_ends_at_one(spark):
    from labelwise.operators.approximate import recall_by_probes
    from labelwise.operators.neighbors import knn_join

    rows = [(i, i % 2, float(i * 7919 % 997), float(i * 31 % 613)) for i in range(900)] + [(i, 0, 5.0, 5.0) for i in range(900, 960)]
    train = spark.createDataFrame(rows, "id long, label int, a double, b double")
    test = train.where("id % 9 = 0")
    found = sorted(recall_by_probes(train, test, knn_join(train, test, 5, ["a", "b"]), 5, ["a", "b"], clusters=30).collect())
    recalls = [r.recall for r in found]
    assert len(found) >= 3 and recalls == sorted(recalls) and recalls[0] < recalls[-1] == 1.0
    assert all(r.test_rows == test.count() and r.recall == r.matched / r.test_rows and r.seconds > 0 for r in found)
    none = recall_by_probes(train, test.limit(0), knn_join(train, test.limit(0), 5, ["a", "b"]), 5, ["a", "b"], clusters=3)
    assert {(r.test_rows, r.matched, r.recall) for r in none.collect()} == {(0, 0, None)}


def test_search_skips_blocks_beyond_a_query_s_reach(spark, monkeypatch):
    from labelwise.operators import neighbors

    rng = np.random.default_rng(3)
    rows = [(i, i % 2, float(a), float(b)) for i, (a, b) in enumerate(rng.normal(size=(4000, 2)))]
    rows += [(i, 1, 9.0, 9.0) for i in range(4000, 4900)]  # equal rows that no cut can part
    train = spark.createDataFrame(rows, "id long, label int, a double, b double")
    asked = []
    search = neighbors._search
    monkeypatch.setattr(neighbors, "_search", lambda tr, qr, n, *more: asked.append(n) or search(tr, qr, n, *more))
    found = knn_join(train, train.where("id < 1000"), 3, ["a", "b"], train_block_rows=200).collect()
    at, squares = nearest_in_block_direct(np.arange(4900), np.array([r[2:] for r in rows]), np.array([r[2:] for r in rows[:1000]]), 3)
    assert [r.neighbor_id for r in sorted(found)] == at.ravel().tolist()
    home, further = asked
    assert sum(home.values()) == 1000 and sum(further.values()) < 2000


def test_products_in_single_precision_lose_no_neighbour():
    rng = np.random.default_rng(11)
    ids = rng.permutation(3000)
    for size, shift in ((1.0, 1e6), (1e-25, 0.0), (1e25, 0.0), (1e-3, 5e3)):
        tx, qx = (rng.normal(size=(n, 4)) * size + shift for n in (3000, 200))
        direct = nearest_in_block_direct(ids, tx, qx, 6)
        for within in (None, direct[1][:, -1]):
            fast = nearest_in_block(ids, tx, qx, 6, group=64, within=within)
            assert np.array_equal(fast[0], direct[0]) and np.array_equal(fast[1], direct[1])


def test_a_query_visits_no_more_clusters_as_the_table_grows(spark, monkeypatch):
    from labelwise.operators import approximate

    train = spark.range(5000).selectExpr("id", "0 as label", "cast(id * 7919 % 997 as double) as a", "cast(id * 31 % 613 as double) as b")
    assert len(approximate.cluster_rows(train, ["a", "b"]).centroids) <= approximate.CLUSTERS
    monkeypatch.setattr(approximate, "ROWS_PER_CLUSTER", 100)
    assert len(approximate.cluster_rows(train, ["a", "b"]).centroids) == 50


def test_recall_searches_few_clusters_by_default(spark):
    from labelwise.operators.approximate import CLUSTERS, recall_by_probes

    train = spark.range(3000).selectExpr("id", "0 as label", "cast(id * 7919 % 997 as double) as a", "cast(id * 31 % 613 as double) as b")
    test = train.where("id % 50 = 0")
    found = sorted(recall_by_probes(train, test, knn_join(train, test, 5, ["a", "b"]), 5, ["a", "b"]).collect())
    assert len(found) >= 3 and found[-1].probes <= CLUSTERS and found[-1].matched == test.count()


def test_small_groups_and_steps_lose_no_neighbour(monkeypatch):
    from labelwise.operators import neighbors

    for name, value in (("NEAREST_FIRST", 3), ("CANDIDATES", 40), ("BOX_CELLS", 2_000), ("TOGETHER", 64)):
        monkeypatch.setattr(neighbors, name, value)
    rng = np.random.default_rng(19)
    tx, qx = (rng.normal(size=(n, 5)) * [9, 4, 1, 1, 0.1] + [500, 0, 0, 0, 0] for n in (2000, 300))
    tx[:90] = tx[0]  # more equal rows than a group holds
    qx[:5], ids = tx[0], rng.permutation(2000)
    direct = nearest_in_block_direct(ids, tx, qx, 7)
    for within in (None, direct[1][:, -1]):
        fast = nearest_in_block(ids, tx, qx, 7, group=32, within=within)
        assert np.array_equal(fast[0], direct[0]) and np.array_equal(fast[1], direct[1])


def test_votes_for_every_k_are_one_row_per_query(spark):
    from labelwise.operators.neighbors import vote_lists

    labels = {1: [2, 1, 1, 2], 2: [None, 3], 3: [None], 4: [-5, 7, -5, 7]}
    rows = [(q, rank, label) for q, found in labels.items() for rank, label in enumerate(found, 1)]
    neighbours = spark.createDataFrame(rows, "query_id long, rank int, label int").repartition(3)
    found = {r.id: r.predictions for r in vote_lists(neighbours, 5).collect()}
    assert found == {1: [2, 1, 1, 1, 1], 2: [None, 3, 3, 3, 3], 3: [None] * 5, 4: [-5, -5, -5, -5, -5]}
    assert vote_lists(neighbours.limit(0), 5).count() == 0


def test_recall_searches_the_nearest_cluster_once_for_all_probe_counts(spark, monkeypatch):
    from labelwise.operators import approximate, neighbors

    train = spark.range(3000).selectExpr("id", "0 as label", "cast(id * 7919 % 997 as double) as a", "cast(id * 31 % 613 as double) as b")
    test = train.where("id % 50 = 0")
    exact = knn_join(train, test, 5, ["a", "b"])
    searches, search = [], neighbors._search
    monkeypatch.setattr(neighbors, "_search", lambda tr, qr, n, *more: searches.append(n) or search(tr, qr, n, *more))
    found = approximate.recall_by_probes(train, test, exact, 5, ["a", "b"], clusters=20).collect()
    assert len(found) == 5 and found[-1].recall == 1.0
    assert len(searches) == len(found)  # the shared step, and one search for each count above one
