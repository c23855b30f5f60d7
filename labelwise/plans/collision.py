"""Signal/background classification of simulated collision events.

Training and test events come as two tables laid out id first, label last,
with the 18 kinematic features between.  Events with a null or non-finite
feature are left out before any model sees them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.functions.vectors import feature_array
from labelwise.operators.approximate import approximate_knn, approximate_predictions, recall_by_probes
from labelwise.operators.distributions import long_values, separation
from labelwise.operators.gaussian import fit_gaussian
from labelwise.functions.hashing import hash_fold
from labelwise.operators.metrics import accuracy_for_each, accuracy_summary, confusion_counts
from labelwise.operators.neighbors import (
    align_predictions,
    for_each_k,
    keep_ordered,
    knn_join,
    majority_vote,
    separate_features_labels,
    standardise,
    vote_lists,
)
from labelwise.operators.split import first_rows, hash_sample, sequential_holdout
from labelwise.operators.validation import assert_unique, problem_rows, usable_rows
from labelwise.plans import duckdb_sql as S
from labelwise.session import run_folder
from labelwise.sources.csv import read_csv
from labelwise.sources.tables import COLLISION_FEATURES, read_table, table_path

FEATURES = list(COLLISION_FEATURES)
TRAIN_SAMPLE_SEED = 301
TEST_SAMPLE_SEED = 302


def collision_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Usable training and test events."""
    train = usable_rows(read_table(spark, data_dir, "collision_train"), FEATURES)
    test = usable_rows(read_table(spark, data_dir, "collision_test"), FEATURES)
    return train, test


# ------------------------------------------------------------- preparation
def keyed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training event as (id, features ARRAY<DOUBLE> in column order, label)."""
    df = read_table(spark, data_dir, "collision_train")
    return df.select("id", feature_array(FEATURES).alias("features"), "label")


def input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training or test event that cannot be used, with the first reason that applies."""
    parts = [
        problem_rows(read_table(spark, data_dir, name), "id", FEATURES, "label", source)
        for source, name in (("train", "collision_train"), ("test", "collision_test"))
    ]
    return parts[0].unionByName(parts[1])


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 30% of training and 25% of test events, each kept independently by a seeded hash."""
    train = read_table(spark, data_dir, "collision_train")
    test = read_table(spark, data_dir, "collision_test")
    kept_train = hash_sample(train, "id", 0.3, TRAIN_SAMPLE_SEED).select(F.lit("train").alias("source"), "id", "label")
    kept_test = hash_sample(test, "id", 0.25, TEST_SAMPLE_SEED).select(F.lit("test").alias("source"), "id", "label")
    return kept_train.unionByName(kept_test)


def limit_rows(spark: SparkSession, data_dir: str, n: int = 30000) -> DataFrame:
    """The n training events with the smallest ids, all columns."""
    return first_rows(read_table(spark, data_dir, "collision_train"), "id", n)


def sequential_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """First n events by id train, the next n/4 test (n = min(30000, 80%))."""
    kept = sequential_holdout(read_table(spark, data_dir, "collision_train"), "id")
    return kept.select("id", "label", "split")


# --------------------------------------------------------- Gaussian model
def _gaussian(spark: SparkSession, data_dir: str):
    train, test = collision_tables(spark, data_dir)
    model = fit_gaussian(train, FEATURES, "label")
    return model, test


def gaussian_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log score of every usable test event against each class."""
    model, test = _gaussian(spark, data_dir)
    return model.scores(test, "id")


def gaussian_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, label, prediction) for every usable test event."""
    model, test = _gaussian(spark, data_dir)
    return model.predict(test).select("id", "label", "prediction")


def gaussian_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the Gaussian model on the usable test events."""
    return confusion_counts(gaussian_predictions(spark, data_dir))


def signal_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each feature, and the Gaussian model over all of them, ranks signal above background among the test events."""
    model, test = _gaussian(spark, data_dir)
    measures = [*FEATURES, "gaussian_nb"]
    found = separation(long_values(test.withColumn("gaussian_nb", model.log_odds(1, 0)), measures, ["label"]), "label")
    listed = spark.createDataFrame([(m,) for m in measures], "measure string")
    return listed.join(found, "measure", "left")


def gaussian_kfold(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Five-fold cross-validation of the Gaussian model on the usable training events, one accuracy per fold.

    Folds hash the event id; every fold model comes from one aggregation in
    which each event counts for the folds it does not belong to.
    """
    train, _ = collision_tables(spark, data_dir)
    df = train.withColumn("fold", hash_fold("id", folds, 42))
    fit_rows = df.withColumn(
        "model", F.explode(F.array_remove(F.sequence(F.lit(0), F.lit(folds - 1)), F.col("fold")))
    )
    model = fit_gaussian(fit_rows, FEATURES, "label", model_col="model")
    scored = model.predict(df.withColumn("model", F.col("fold")))
    summary = accuracy_summary(scored, by=["fold"])
    keys = spark.range(folds).select(F.col("id").cast("int").alias("fold"))
    return accuracy_for_each(summary, keys, "fold")


# ------------------------------------------------------ nearest neighbours
def neighbors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k nearest training events of every usable test event."""
    train, test = collision_tables(spark, data_dir)
    return knn_join(train, test, k, FEATURES)


def knn_predictions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """(id, label, prediction) by unweighted vote of the k nearest training events."""
    train, test = collision_tables(spark, data_dir)
    votes = majority_vote(knn_join(train, test, k, FEATURES))
    return align_predictions(test.select("id", "label"), votes)


def knn_holdout_tables(
    spark: SparkSession, train_all: DataFrame, test_all: DataFrame, k: int = 5, predictions_path: str | None = None
) -> DataFrame:
    """kNN hold-out over two id-first, label-last tables.

    Leaves out rows with null or non-finite features, fails on a repeated id
    in either input, keeps the predictions in id order at ``predictions_path``
    (a folder under the checkpoint folder by default), and reports both sizes and
    the accuracy of predictions aligned with the true labels by id.
    """
    features = train_all.columns[1:-1]
    id_col, label_col = train_all.columns[0], train_all.columns[-1]
    assert_unique(train_all, id_col, "training input")
    assert_unique(test_all, id_col, "test input")
    train = usable_rows(train_all, features).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), *features
    )
    test = usable_rows(test_all, features).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), *features
    )
    n_train, n_test = train.count(), test.count()
    queries, truth = separate_features_labels(test, "id", features, "label")
    votes = majority_vote(knn_join(train, queries, k, features, train_rows=n_train, query_rows=n_test))
    predictions = keep_ordered(votes, predictions_path or run_folder(spark, "knn-predictions"))
    aligned = align_predictions(truth, predictions)
    summary = accuracy_summary(aligned)
    return summary.select(F.lit(n_train).cast("bigint").alias("train_rows"), "test_rows", "correct", "accuracy")


def knn_holdout_job(
    spark: SparkSession, train_path: str | None, test_path: str | None, k: int = 5, fmt: str = "parquet"
) -> DataFrame:
    """kNN hold-out over two inputs, parquet or CSV with a header; a ``date`` column is dropped."""
    if not train_path or not test_path:
        raise ValueError("usage: knn_holdout_job(spark, train_path, test_path[, k])")
    if fmt == "csv":
        train_all = read_csv(spark, train_path, infer=True).drop("date")
        test_all = read_csv(spark, test_path, infer=True).drop("date")
    else:
        train_all = spark.read.parquet(train_path).drop("date")
        test_all = spark.read.parquet(test_path).drop("date")
    return knn_holdout_tables(spark, train_all, test_all, k)


def knn_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and 5-NN accuracy of the collision hold-out."""
    return knn_holdout_job(
        spark, table_path(data_dir, "collision_train"), table_path(data_dir, "collision_test"), 5
    )


def knn_k_sweep(spark: SparkSession, data_dir: str, k_max: int = 15) -> DataFrame:
    """Hold-out accuracy for every k in 1..k_max from one search for k_max neighbours."""
    train, test = collision_tables(spark, data_dir)
    votes = vote_lists(knn_join(train, test, k_max, FEATURES), k_max)
    truth = test.select("id", "label")
    scored = for_each_k(votes.join(truth, "id"))
    summary = accuracy_summary(scored, by=["k"])
    ks = spark.range(1, k_max + 1).select(F.col("id").cast("int").alias("k"))
    out = ks.join(summary, "k", "left")
    n_test = F.coalesce("test_rows", F.lit(0)).cast("bigint")
    return out.select("k", n_test.alias("test_rows"), F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"), "accuracy")


def knn_sampled_holdout(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """5-NN hold-out on about 30% of training and 25% of test events."""
    train, test = collision_tables(spark, data_dir)
    train = hash_sample(train, "id", 0.3, TRAIN_SAMPLE_SEED)
    test = hash_sample(test, "id", 0.25, TEST_SAMPLE_SEED)
    n_train, n_test = train.count(), test.count()
    votes = majority_vote(knn_join(train, test, k, FEATURES, train_rows=n_train, query_rows=n_test))
    summary = accuracy_summary(align_predictions(test.select("id", "label"), votes))
    return summary.select(
        F.lit(n_train).cast("bigint").alias("train_rows"),
        F.lit(n_test).cast("bigint").alias("test_rows"),
        "correct",
        "accuracy",
    )


def scaled_knn_holdout(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """5-NN hold-out on features standardised with the training means and sample deviations."""
    train, test = collision_tables(spark, data_dir)
    train, test = standardise(train, [test], FEATURES)
    n_train, n_test = train.count(), test.count()
    votes = majority_vote(knn_join(train, test, k, FEATURES, train_rows=n_train, query_rows=n_test))
    summary = accuracy_summary(align_predictions(test.select("id", "label"), votes))
    return summary.select(F.lit(n_train).cast("bigint").alias("train_rows"), "test_rows", "correct", "accuracy")


def knn_approx(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """(id, prediction, kth_distance) for every usable test event from a clustered, approximate search."""
    train, test = collision_tables(spark, data_dir)
    return approximate_predictions(approximate_knn(train, test, k, FEATURES))


def knn_approx_recall(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """How often the clustered search finds the exact neighbours of a test event, and its time, by number of probes."""
    train, test = collision_tables(spark, data_dir)
    return recall_by_probes(train, test, knn_join(train, test, k, FEATURES), k, FEATURES)


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the Gaussian model and of 5-NN on the same usable test events."""
    train, test = collision_tables(spark, data_dir)
    gnb = fit_gaussian(train, FEATURES, "label").predict(test).select("id", "label", "prediction")
    knn = align_predictions(test.select("id", "label"), majority_vote(knn_join(train, test, 5, FEATURES)))
    rows = accuracy_summary(gnb).select(F.lit("gaussian_nb").alias("model"), "*").unionByName(
        accuracy_summary(knn).select(F.lit("knn_5").alias("model"), "*")
    )
    return rows.select("model", "test_rows", "correct", "accuracy")


# ------------------------------------------------- DuckDB statements of the results
_X = ", ".join(FEATURES)
_FINITE = S.finite(FEATURES)
_GAUSSIAN_INPUTS = f"""
train AS (SELECT 0 AS mkey, label, {_X} FROM collision_train WHERE {_FINITE}),
test AS (SELECT 0 AS mkey, id AS rid, label, {_X} FROM collision_test WHERE {_FINITE}),
{S.gaussian_ctes(FEATURES)}"""
_KNN_INPUTS = f"""
train AS (SELECT id, label, {_X} FROM collision_train WHERE {_FINITE}),
test AS (SELECT id, label, {_X} FROM collision_test WHERE {_FINITE})"""

GAUSSIAN_SCORES_SQL = f"WITH {_GAUSSIAN_INPUTS}\nSELECT rid AS id, label, log_score FROM scores"
GAUSSIAN_PREDICT_SQL = f"WITH {_GAUSSIAN_INPUTS}\nSELECT rid AS id, label, prediction FROM pred"
GAUSSIAN_HOLDOUT_SQL = f"WITH {_GAUSSIAN_INPUTS}\n{S.confusion()}"

KNN_JOIN_SQL = f"WITH {_KNN_INPUTS},\n{S.knn_ctes(FEATURES, 5)}\nSELECT * FROM neighbors"
KNN_PREDICT_SQL = f"""WITH {_KNN_INPUTS},
{S.knn_ctes(FEATURES, 5)}
SELECT t.id, t.label, v.prediction FROM test t JOIN votes v USING (id)"""
KNN_HOLDOUT_SQL = f"""WITH {_KNN_INPUTS},
{S.knn_ctes(FEATURES, 5)},
pred AS (SELECT t.id, t.label, v.prediction FROM test t JOIN votes v USING (id)),
acc AS ({S.accuracy()})
SELECT (SELECT count(*) FROM train) AS train_rows, test_rows, correct, accuracy FROM acc"""

KNN_K_SWEEP_SQL = f"""WITH {_KNN_INPUTS},
{S.knn_ctes(FEATURES, 15)},
ks AS (SELECT CAST(range AS INTEGER) AS k FROM range(1, 16)),
kc AS (SELECT n.query_id, ks.k, n.label, count(*) AS c FROM neighbors n JOIN ks ON n.rank <= ks.k
       GROUP BY n.query_id, ks.k, n.label),
kv AS (SELECT query_id, k, label AS prediction FROM (
         SELECT *, row_number() OVER (PARTITION BY query_id, k ORDER BY c DESC, label) AS r FROM kc) WHERE r = 1),
pred AS (SELECT kv.k, t.label, kv.prediction FROM kv JOIN test t ON t.id = kv.query_id),
acc AS ({S.accuracy(by="k")})
SELECT ks.k, coalesce(a.test_rows, 0) AS test_rows, coalesce(a.correct, 0) AS correct, a.accuracy
FROM ks LEFT JOIN acc a USING (k)"""

CLASSIFIER_COMPARISON_SQL = f"""
SELECT 'gaussian_nb' AS model, * FROM (WITH {_GAUSSIAN_INPUTS}
{S.accuracy()})
UNION ALL
SELECT 'knn_5' AS model, * FROM (WITH {_KNN_INPUTS},
{S.knn_ctes(FEATURES, 5)},
pred AS (SELECT t.id, t.label, v.prediction FROM test t JOIN votes v USING (id))
{S.accuracy()})"""

_NULL_ANY = " OR ".join(f"{f} IS NULL" for f in FEATURES)
_NON_FINITE_ANY = " OR ".join(f"NOT isfinite({f})" for f in FEATURES)
INPUT_VALIDATION_SQL = f"""
WITH r AS (
  SELECT 'train' AS source, * FROM collision_train UNION ALL BY NAME SELECT 'test' AS source, * FROM collision_test),
per AS (
  SELECT source, id, count(*) AS copies,
         min(CASE WHEN {_NULL_ANY} THEN 0 WHEN {_NON_FINITE_ANY} THEN 1 WHEN label IS NULL THEN 2 END) AS first
  FROM r GROUP BY source, id),
named AS (
  SELECT source, id, CASE WHEN copies > 1 THEN 'repeated_id' WHEN first = 0 THEN 'null_feature'
                          WHEN first = 1 THEN 'non_finite' WHEN first = 2 THEN 'null_label' END AS reason FROM per)
SELECT * FROM named WHERE reason IS NOT NULL"""

KEYED_VECTORS_SQL = f"SELECT id, CAST([{_X}] AS DOUBLE[]) AS features, label FROM collision_train"
LIMIT_ROWS_SQL = "SELECT * FROM collision_train ORDER BY id LIMIT 30000"
SEQUENTIAL_HOLDOUT_SQL = """
WITH n AS (SELECT least(30000, CAST(floor(0.8 * count(*)) AS BIGINT)) AS n FROM collision_train),
o AS (SELECT id, label, row_number() OVER (ORDER BY id) AS pos FROM collision_train)
SELECT id, label, CASE WHEN pos <= n THEN 'train' ELSE 'test' END AS split FROM o, n WHERE pos <= n + n // 4"""

SAMPLE_FRACTION_SQL = f"""
SELECT 'train' AS source, id, label FROM collision_train WHERE {S.hash_unit("id", f"'{TRAIN_SAMPLE_SEED}'")} < 0.3
UNION ALL
SELECT 'test' AS source, id, label FROM collision_test WHERE {S.hash_unit("id", f"'{TEST_SAMPLE_SEED}'")} < 0.25"""

KNN_SAMPLED_HOLDOUT_SQL = f"""WITH
train AS (SELECT id, label, {_X} FROM collision_train
          WHERE {_FINITE} AND {S.hash_unit("id", f"'{TRAIN_SAMPLE_SEED}'")} < 0.3),
test AS (SELECT id, label, {_X} FROM collision_test
         WHERE {_FINITE} AND {S.hash_unit("id", f"'{TEST_SAMPLE_SEED}'")} < 0.25),
{S.knn_ctes(FEATURES, 5)},
pred AS (SELECT t.id, t.label, v.prediction FROM test t JOIN votes v USING (id)),
acc AS ({S.accuracy()})
SELECT (SELECT count(*) FROM train) AS train_rows, test_rows, correct, accuracy FROM acc"""

_SCALE = ", ".join(f"avg({f}) AS avg__{f}, stddev_samp({f}) AS dev__{f}" for f in FEATURES)
_SCALED = ", ".join(
    f"CASE WHEN dev__{f} > 0 THEN ({f} - avg__{f}) / dev__{f} ELSE {f} - avg__{f} END AS {f}" for f in FEATURES
)
SCALED_KNN_HOLDOUT_SQL = f"""WITH
raw_train AS (SELECT id, label, {_X} FROM collision_train WHERE {_FINITE}),
raw_test AS (SELECT id, label, {_X} FROM collision_test WHERE {_FINITE}),
scale AS (SELECT {_SCALE} FROM raw_train),
train AS (SELECT id, label, {_SCALED} FROM raw_train, scale),
test AS (SELECT id, label, {_SCALED} FROM raw_test, scale),
{S.knn_ctes(FEATURES, 5)},
pred AS (SELECT t.id, t.label, v.prediction FROM test t JOIN votes v USING (id)),
acc AS ({S.accuracy()})
SELECT (SELECT count(*) FROM train) AS train_rows, test_rows, correct, accuracy FROM acc"""

GAUSSIAN_KFOLD_SQL = f"""
WITH e AS (SELECT *, CAST(floor(5 * {S.hash_unit("id")}) AS INTEGER) AS fold FROM collision_train WHERE {_FINITE}),
folds AS (SELECT CAST(range AS INTEGER) AS fold FROM range(5)),
train AS (SELECT f.fold AS mkey, e.label, {", ".join("e." + c for c in FEATURES)} FROM e JOIN folds f ON e.fold <> f.fold),
test AS (SELECT fold AS mkey, id AS rid, label, {_X} FROM e),
{S.gaussian_ctes(FEATURES)},
acc AS ({S.accuracy(by="mkey")})
SELECT f.fold, coalesce(a.test_rows, 0) AS test_rows, coalesce(a.correct, 0) AS correct, a.accuracy
FROM folds f LEFT JOIN acc a ON a.mkey = f.fold"""


_SEPARATED = " UNION ALL ".join(
    [f"SELECT '{f}' AS measure, label, {f} AS x FROM test" for f in FEATURES]
    + ["SELECT 'gaussian_nb', t.label, a.log_score - b.log_score FROM test t JOIN scores a ON a.rid = t.rid AND a.label = 1 "
       "JOIN scores b ON b.rid = t.rid AND b.label = 0"]
)
SIGNAL_SEPARATION_SQL = f"""
WITH {_GAUSSIAN_INPUTS},
v AS ({_SEPARATED}),
r AS (SELECT measure, label, rank() OVER w + (count(*) OVER (PARTITION BY measure, x) - 1) / 2.0 AS place
      FROM v WINDOW w AS (PARTITION BY measure ORDER BY x)),
c AS (SELECT measure, sum(place) FILTER (WHERE label = 1) AS places,
             count(*) FILTER (WHERE label = 1) AS ones, count(*) FILTER (WHERE label = 0) AS zeros FROM r GROUP BY measure)
SELECT measure, (places - ones * (ones + 1) / 2.0) / (ones * zeros) AS auc FROM c"""
