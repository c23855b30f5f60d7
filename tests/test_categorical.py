"""Categorical naive Bayes: worked example, unseen values, ties and exact value matching."""

from __future__ import annotations

import math

import pytest

from labelwise.operators.categorical import category_counts, fit_categorical

TRAIN = [
    ("sun", "weak", "yes"),
    ("sun", "strong", "yes"),
    ("cloud", "weak", "yes"),
    ("rain", "weak", "yes"),
    ("rain", "strong", "no"),
    ("sun", "strong", "no"),
]
# (id, sky, wind, score for 'no', score for 'yes', prediction)
TEST = [
    (1, "sun", "weak", 0.0, 1.5, "yes"),
    (2, "rain", "strong", 1.0, 0.25, "no"),
    (3, "sun", "strong", 1.0, 0.5, "no"),
    (4, "fog", "weak", 0.0, 0.0, "no"),
]


@pytest.fixture()
def model_and_test(spark):
    train = spark.createDataFrame(TRAIN, "sky string, wind string, label string")
    test = spark.createDataFrame([t[:3] for t in TEST], "id long, sky string, wind string")
    return fit_categorical(train, ["sky", "wind"], "label"), test


def test_model_counts(model_and_test):
    model, _ = model_and_test
    rows = {(r.label, r.feature, r.value): (r.n, r.class_n) for r in model.table().collect()}
    assert rows[("yes", "sky", "sun")] == (2, 4)
    assert rows[("no", "wind", "strong")] == (2, 2)
    assert ("no", "sky", "cloud") not in rows


def test_scores_with_unseen_values(model_and_test):
    model, test = model_and_test
    scores = {(r.id, r.label): r.log_score for r in model.scores(test, "id").collect()}
    for rid, _, _, s_no, s_yes, _ in TEST:
        for label, expected in (("no", s_no), ("yes", s_yes)):
            got = scores[(rid, label)]
            if expected == 0.0:
                assert got == -math.inf
            else:
                assert math.exp(got) == pytest.approx(expected)


def test_predictions_break_ties_to_smallest_label(model_and_test):
    model, test = model_and_test
    predicted = {r.id: r.prediction for r in model.predict(test).collect()}
    assert predicted == {t[0]: t[5] for t in TEST}


def test_values_compare_exactly_and_null_is_a_value(spark):
    train = spark.createDataFrame(
        [("Sun", "a"), ("sun", "b"), (None, "b"), ("sun ", "a")], "sky string, label string"
    )
    model = fit_categorical(train, ["sky"], "label")
    test = spark.createDataFrame([(1, None), (2, "Sun"), (3, "SUN")], "id long, sky string")
    predicted = {r.id: r.prediction for r in model.predict(test).collect()}
    assert predicted == {1: "b", 2: "a", 3: "a"}
    scores = {(r.id, r.label): r.log_score for r in model.scores(test, "id").collect()}
    assert scores[(3, "a")] == -math.inf and scores[(3, "b")] == -math.inf


def test_separate_columns_keep_hyphenated_keys_apart(spark):
    df = spark.createDataFrame([("a-b", "c"), ("a", "b-c")], "v string, label string")
    rows = {(r.feature, r.value, r.label, r.n) for r in category_counts(df, ["v"], "label").collect()}
    assert rows == {("v", "a-b", "c", 1), ("v", "a", "b-c", 1)}


def test_several_models_at_once_equal_separate_fits(spark):
    rows = [(m, ["x", "y", "z"][(i * (m + 2)) % 3], ["p", "q"][i % 2]) for m in (0, 1) for i in range(12)]
    df = spark.createDataFrame(rows, "model int, v string, label string")
    test = spark.createDataFrame([(m, i, v) for m in (0, 1) for i, v in enumerate("xyzw")], "model int, id int, v string")
    both = fit_categorical(df, ["v"], "label", model_col="model")
    together = {(r.model, r.id): r.prediction for r in both.predict(test).collect()}
    for m in (0, 1):
        alone = fit_categorical(df.where(f"model = {m}"), ["v"], "label")
        single = {r.id: r.prediction for r in alone.predict(test.where(f"model = {m}").drop("model")).collect()}
        assert single == {i: together[(m, i)] for i in single}


def test_folding_stray_spellings(spark):
    from labelwise.functions.text import fold_category

    # Made-up spellings of one value: case, edge spaces, a no-break space and full-width letters.
    values = ["sun", " Sun", "SUN ", "sun\u00a0", "\uff53\uff55\uff4e", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r.f for r in df.select(fold_category("v").alias("f")).collect()] == ["sun"] * 5 + [None]


def test_many_models_score_the_same_through_joined_class_lists(spark, small_dir, monkeypatch):
    from pyspark.sql import functions as F

    from labelwise.operators import categorical
    from labelwise.plans import weather

    df = weather.labelled_days(spark, small_dir).withColumn("model", F.col("obs_id") % 5)
    model = categorical.fit_categorical(df, weather.FEATURES, "play", model_col="model")
    in_row_scores = sorted(model.scores(df, "obs_id").collect())
    in_row = sorted(model.predict(df).select("obs_id", "model", "prediction").collect())
    monkeypatch.setattr(categorical, "IN_ROW_PAIRS", 0)
    model = categorical.fit_categorical(df, weather.FEATURES, "play", model_col="model")
    joined = model.predict(df)
    assert joined.columns == [*df.columns, "prediction"]
    assert sorted(joined.select("obs_id", "model", "prediction").collect()) == in_row
    scores = sorted(model.scores(df, "obs_id").collect())
    assert [r[:3] for r in scores] == [r[:3] for r in in_row_scores]
    assert [r[3] for r in scores] == pytest.approx([r[3] for r in in_row_scores], rel=1e-12)


def test_five_thousand_classes_are_fitted_and_scored(spark):
    from labelwise.operators.categorical import fit_categorical

    # Made-up classes, each with two values of its own.
    df = spark.range(15_000).selectExpr("id", "cast(id div 3 as int) as label", "concat('v', id div 3, '-', id % 2) as v")
    some = df.where("id % 100 = 0")
    found = fit_categorical(df, ["v"], "label").predict(some)
    assert found.where("prediction = label").count() == some.count() == 150
