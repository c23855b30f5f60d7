"""Properties: kernel agreement on generated inputs, partition independence, plan shape."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labelwise.operators.gaussian import fit_gaussian
from labelwise.operators.metrics import confusion_counts
from labelwise.operators.neighbors import nearest_in_block, nearest_in_block_direct
from labelwise.plans import collision, occupancy, weather, wine


@settings(max_examples=60, deadline=None)
@given(
    seed=st.integers(0, 10_000),
    t=st.integers(1, 60),
    q=st.integers(1, 20),
    d=st.integers(1, 6),
    k=st.integers(1, 8),
    grid=st.sampled_from([2, 5, 1000]),
    scale=st.sampled_from([1e-3, 1.0, 1e4]),
)
def test_kernel_equals_direct_search(seed, t, q, d, k, grid, scale):
    rng = np.random.default_rng(seed)
    # Made-up vectors on a coarse grid so that exact ties are common.
    tx = rng.integers(0, grid, size=(t, d)).astype(float) * scale
    qx = rng.integers(0, grid, size=(q, d)).astype(float) * scale
    ids = rng.permutation(t) * 3 + 11
    fast = nearest_in_block(ids, tx, qx, k, chunk_cells=37)
    direct = nearest_in_block_direct(ids, tx, qx, k)
    assert np.array_equal(fast[0], direct[0]) and np.array_equal(fast[1], direct[1])


def test_gaussian_model_does_not_depend_on_partitioning(spark, small_dir):
    df = occupancy.eligible(occupancy.readings(spark, small_dir))
    one = fit_gaussian(df.coalesce(1), occupancy.FEATURES, occupancy.LABEL)
    many = fit_gaussian(df.repartition(11), occupancy.FEATURES, occupancy.LABEL)
    for a, b in zip(one.models[None], many.models[None], strict=True):
        assert a.label == b.label and a.n == b.n
        assert np.allclose(a.means, b.means, rtol=1e-12) and np.allclose(a.stddevs, b.stddevs, rtol=1e-12)


def test_confusion_counts_add_up_to_the_test_rows(spark, small_dir):
    predicted = collision.gaussian_predictions(spark, small_dir)
    cells = confusion_counts(predicted).collect()
    assert sum(c.n for c in cells) == predicted.count()
    assert all(c.correct == (c.label == c.prediction) for c in cells)


@pytest.mark.parametrize(
    "job",
    [
        occupancy.gaussian_holdout,
        occupancy.kfold,
        collision.gaussian_predictions,
        collision.knn_predictions,
        weather.holdout,
        wine.gnb_holdout,
        wine.quarantine,
    ],
)
def test_no_row_at_a_time_python(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
