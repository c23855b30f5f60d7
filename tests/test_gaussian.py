"""Gaussian naive Bayes: worked examples, edge cases and the shape of the scoring plan."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from labelwise.operators.gaussian import (
    class_feature_stats,
    fit_gaussian,
    load_gaussian,
    save_gaussian,
    saved_gaussian,
    unpivot_features,
)
from labelwise.operators.metrics import accuracy_summary, confusion_counts
from labelwise.plans import occupancy as occupancy_plans

TRAIN = [(1.0, 10.0, 0), (2.0, 20.0, 0), (3.0, 30.0, 0), (6.0, 10.0, 1), (8.0, 15.0, 1), (10.0, 20.0, 1)]
TEST = [
    (1, 2.0, 20.0, 0, -3.041850, -8.041850, 0),
    (2, 8.0, 15.0, 1, -21.166850, -3.041850, 1),
    (3, 4.0, 15.0, 0, -5.166850, -5.041850, 1),
    (4, 5.0, 20.0, 1, -7.541850, -4.666850, 1),
    (5, 1000.0, 15.0, 1, -498005.166850, -123011.041850, 1),
]


@pytest.fixture()
def model_and_test(spark):
    train = spark.createDataFrame(TRAIN, "x1 double, x2 double, label int")
    test = spark.createDataFrame([t[:4] for t in TEST], "id long, x1 double, x2 double, label int")
    return fit_gaussian(train, ["x1", "x2"], "label"), test


def test_model_table_holds_sample_deviations(spark, model_and_test):
    model, _ = model_and_test
    rows = {(r.label, r.feature): (r.n, r.mean, r.stddev) for r in model.table(spark).collect()}
    assert rows[(0, "x1")] == (3, 2.0, 1.0)
    assert rows[(0, "x2")] == (3, 20.0, 10.0)
    assert rows[(1, "x1")] == (3, 8.0, 2.0)
    assert rows[(1, "x2")] == (3, 15.0, 5.0)


def test_log_scores_and_predictions(model_and_test):
    model, test = model_and_test
    scores = {(r.id, r.label): r.log_score for r in model.scores(test, "id").collect()}
    predicted = {r.id: r.prediction for r in model.predict(test).collect()}
    for rid, _, _, _, s0, s1, pred in TEST:
        assert scores[(rid, 0)] == pytest.approx(s0, abs=1e-6)
        assert scores[(rid, 1)] == pytest.approx(s1, abs=1e-6)
        assert predicted[rid] == pred


def test_confusion_and_accuracy(model_and_test):
    model, test = model_and_test
    predicted = model.predict(test)
    cells = {(r.label, r.prediction, r.correct, r.n) for r in confusion_counts(predicted).collect()}
    assert cells == {(0, 0, True, 1), (0, 1, False, 1), (1, 1, True, 3)}
    (acc,) = accuracy_summary(predicted).collect()
    assert (acc.test_rows, acc.correct, acc.accuracy) == (5, 4, 0.8)


def test_no_test_rows_gives_null_accuracy(spark, model_and_test):
    model, test = model_and_test
    (acc,) = accuracy_summary(model.predict(test.limit(0))).collect()
    assert (acc.test_rows, acc.correct, acc.accuracy) == (0, 0, None)


def test_single_row_class_and_constant_feature_give_finite_scores(spark):
    train = spark.createDataFrame(
        [(1.0, 5.0, 0), (2.0, 5.0, 0), (7.0, 5.0, 1)], "x1 double, const double, label int"
    )
    model = fit_gaussian(train, ["x1", "const"], "label")
    table = {(r.label, r.feature): r.stddev for r in model.table(spark).collect()}
    assert table[(1, "x1")] == 0.0
    assert model.skipped(None) == frozenset({1})
    test = spark.createDataFrame([(1, 1.5, 5.0), (2, 7.0, 9.0), (3, 6.5, 5.0)], "id long, x1 double, const double")
    scores = model.scores(test, "id").collect()
    assert all(math.isfinite(r.log_score) for r in scores)
    predicted = {r.id: r.prediction for r in model.predict(test).collect()}
    assert predicted[2] == 1 and predicted[1] == 0


def test_exact_ties_go_to_the_smallest_class(spark):
    train = spark.createDataFrame([(0.0, 5), (2.0, 5), (0.0, 3), (2.0, 3)], "x double, label int")
    model = fit_gaussian(train, ["x"], "label")
    test = spark.createDataFrame([(1, 1.0)], "id long, x double")
    assert model.predict(test).first().prediction == 3


def test_several_models_at_once_equal_separate_fits(spark):
    rows = [(m, float(i), float(i * i % 7), i % 2) for m in (0, 1) for i in range(m, 20 + m)]
    df = spark.createDataFrame(rows, "model int, a double, b double, label int")
    both = fit_gaussian(df, ["a", "b"], "label", model_col="model")
    for m in (0, 1):
        alone = fit_gaussian(df.where(f"model = {m}"), ["a", "b"], "label")
        assert both.models[m] == alone.models[None]


def test_prediction_plan_neither_shuffles_nor_calls_python(model_and_test):
    model, test = model_and_test
    plan = model.predict(test)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_class_feature_stats_skip_nulls_per_column(spark):
    df = spark.createDataFrame(
        [(1, 1.0, None), (1, 3.0, None), (2, 4.0, 8.0), (None, 9.0, 9.0)], "grade int, a double, b double"
    )
    rows = {(r.label, r.feature): (r.n, r.mean, r.stddev) for r in class_feature_stats(df, ["a", "b"], "grade").collect()}
    assert rows[(1, "a")] == (2, 2.0, pytest.approx(math.sqrt(2.0)))
    assert rows[(1, "b")] == (0, None, None)
    assert rows[(2, "b")] == (1, 8.0, 0.0)
    assert None not in {k[0] for k in rows}


def test_unpivot_keeps_nulls_and_repeats(spark):
    df = spark.createDataFrame([(1, 1.0, None, 5), (1, 1.0, None, 5)], "sid long, a double, b double, q int")
    out = unpivot_features(df, "sid", ["a", "b"], "q").collect()
    assert len(out) == 4
    assert sorted((r.feature, r.value) for r in out) == [("a", 1.0), ("a", 1.0), ("b", None), ("b", None)]


def test_accuracy_estimate_is_close_to_the_exact_holdout(spark, medium_dir):
    from labelwise.plans import occupancy

    cells = occupancy.gaussian_holdout(spark, medium_dir).collect()
    exact = sum(c.n for c in cells if c.correct) / sum(c.n for c in cells)
    (whole,) = occupancy.accuracy_estimate(spark, medium_dir).collect()
    assert whole.rows_used == sum(c.n for c in cells) and whole.accuracy == pytest.approx(exact)
    (sampled,) = occupancy.accuracy_estimate(spark, medium_dir, margin=0.05).collect()
    assert sampled.rows_used < whole.rows_used
    assert abs(sampled.accuracy - exact) <= 0.05


def test_many_models_score_the_same_through_joined_parameters(spark, small_dir, monkeypatch):
    from labelwise.operators import gaussian
    from labelwise.plans import occupancy

    df = occupancy.eligible(occupancy.readings(spark, small_dir)).withColumn("model", F.col("id") % 7)
    # A made-up constant column, so that one feature is skipped in every model.
    df = df.withColumn("const", F.lit(1.0))
    features = [*occupancy.FEATURES, "const"]
    model = fit_gaussian(df, features, occupancy.LABEL, model_col="model")
    in_row_scores = sorted(model.scores(df, "id").collect())
    in_row_predictions = sorted(model.predict(df).select("id", "model", "prediction").collect())
    monkeypatch.setattr(gaussian, "IN_ROW_PAIRS", 0)
    as_table = fit_gaussian(df, features, occupancy.LABEL, model_col="model")
    joined = as_table.predict(df)
    assert joined.columns == [*df.columns, "prediction"]
    assert sorted(joined.select("id", "model", "prediction").collect()) == in_row_predictions
    joined_scores = sorted(as_table.scores(df, "id").collect())
    assert [r[:3] for r in joined_scores] == [r[:3] for r in in_row_scores]
    assert [r[3] for r in joined_scores] == pytest.approx([r[3] for r in in_row_scores], rel=1e-12)


@pytest.mark.parametrize("model_col", ["m", None])
def test_five_thousand_classes_are_fitted_saved_and_scored(spark, tmp_path, model_col):
    # Made-up classes: class c lies around 10 c, and each model has its own 50 classes.
    df = spark.range(15_000).selectExpr(
        "cast(id div 150 as int) as m", "cast(id div 3 as int) as label", "10.0 * (id div 3) + id % 3 as x", "id"
    )
    model = fit_gaussian(df, ["x"], "label", model_col=model_col)
    save_gaussian(spark, model, str(tmp_path / "model"))
    again = load_gaussian(spark, str(tmp_path / "model"))
    some = df.where("id % 100 = 0")
    assert model.predict(some).where("prediction = label").count() == some.count() == 150
    assert sorted(again.predict(some).collect()) == sorted(model.predict(some).collect())
    assert again.table(spark).count() == 5000
    assert again.scores(some.limit(2), "id").count() == (100 if model_col else 10_000)


def test_a_saved_model_scores_alike_and_is_not_replaced(spark, small_dir, tmp_path):
    model, path = occupancy_plans.fitted_model(spark, small_dir), str(tmp_path / "model")
    rows = occupancy_plans.eligible(occupancy_plans.readings(spark, small_dir))
    assert saved_gaussian(spark, path) is None
    save_gaussian(spark, model, path)
    assert load_gaussian(spark, path) == model
    assert sorted(load_gaussian(spark, path).scores(rows, "id").collect()) == sorted(model.scores(rows, "id").collect())
    with pytest.raises(FileExistsError):
        save_gaussian(spark, model, path)
