"""Whether outdoor play went ahead, from categorical weather observations.

Attribute text is used exactly as stored (stray case, spaces and full-width
letters make distinct values) and a missing attribute is a value of its own.
Days with no play label are left out.  The split hashes ``obs_id``, so copies
of an observation share a side; copies all count when fitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.functions.hashing import hash_fold, hash_unit
from labelwise.functions.text import EDGE_SPACE, FULL_WIDTH, HALF_WIDTH, fold_category
from labelwise.operators.categorical import category_counts, fit_categorical
from labelwise.operators.metrics import accuracy_for_each, accuracy_summary, confusion_counts
from labelwise.plans import duckdb_sql as S
from labelwise.sources.tables import WEATHER_ATTRIBUTES, read_table

FEATURES = list(WEATHER_ATTRIBUTES)
LABEL = "play"
SPLIT_SEED = 42


def labelled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather days with a play label; copies included."""
    return read_table(spark, data_dir, "weather_days").where(F.col(LABEL).isNotNull())


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    df = labelled_days(spark, data_dir).withColumn("_u", hash_unit("obs_id", SPLIT_SEED))
    return df.where(F.col("_u") < F.lit(0.7)), df.where(F.col("_u") >= F.lit(0.7))


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct non-null play labels."""
    return labelled_days(spark, data_dir).select(F.col(LABEL).alias("label")).distinct()


def attribute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled days per (attribute, value, play label), copies included."""
    counts = category_counts(labelled_days(spark, data_dir), FEATURES, LABEL)
    return counts.select("feature", "value", "label", "n")


def _model(spark: SparkSession, data_dir: str):
    train, test = _sides(spark, data_dir)
    return fit_categorical(train, FEATURES, LABEL), test


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The categorical model fitted on the training days."""
    model, _ = _model(spark, data_dir)
    return model.table()


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log score of every test observation against each class; copies give one result."""
    model, test = _model(spark, data_dir)
    return model.scores(test.dropDuplicates(["obs_id"]), "obs_id")


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(obs_id, label, prediction) per test observation."""
    model, test = _model(spark, data_dir)
    predicted = model.predict(test.dropDuplicates(["obs_id"]))
    return predicted.select("obs_id", F.col(LABEL).alias("label"), "prediction")


def outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (obs_id, label, prediction, correct) record per test row, copies included."""
    model, test = _model(spark, data_dir)
    predicted = model.predict(test)
    return predicted.select(
        "obs_id",
        F.col(LABEL).alias("label"),
        "prediction",
        (F.col(LABEL) == F.col("prediction")).alias("correct"),
    )


def holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the categorical model on the test days."""
    model, test = _model(spark, data_dir)
    return confusion_counts(model.predict(test), LABEL, "prediction")


def normalised_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the categorical model after folding stray spellings of each attribute.

    Case, spaces and no-break spaces at the ends and full-width letters are
    folded, so 'Sun', ' sun' and the full-width spelling all count as 'sun';
    null stays a value of its own.  Compared with ``holdout`` it shows what
    the stray spellings cost the exact-match model.
    """
    train, test = _sides(spark, data_dir)
    folded = [fold_category(f).alias(f) for f in FEATURES]
    train = train.select(LABEL, *folded)
    test = test.select(LABEL, *folded)
    model = fit_categorical(train, FEATURES, LABEL)
    return confusion_counts(model.predict(test), LABEL, "prediction")


def station_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the categorical model with the station as a fifth attribute.

    Stations are many and skewed (one holds about an eighth of the days), so
    the count table grows with them; its lookups are broadcast only while
    small enough and are otherwise joined with a shuffle.
    """
    train, test = _sides(spark, data_dir)
    attributes = [*FEATURES, "station"]
    model = fit_categorical(train, attributes, LABEL)
    return confusion_counts(model.predict(test), LABEL, "prediction")


def kfold(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Accuracy per held-out fold; all fold models come from one count."""
    df = labelled_days(spark, data_dir).withColumn("fold", hash_fold("obs_id", folds, SPLIT_SEED))
    train = df.withColumn("model", F.explode(F.array_remove(F.sequence(F.lit(0), F.lit(folds - 1)), F.col("fold"))))
    model = fit_categorical(train, FEATURES, LABEL, model_col="model")
    predicted = model.predict(df.withColumn("model", F.col("fold")))
    summary = accuracy_summary(predicted, LABEL, "prediction", by=["fold"])
    keys = spark.range(folds).select(F.col("id").cast("int").alias("fold"))
    return accuracy_for_each(summary, keys, "fold")


# ------------------------------------------------- DuckDB statements of the results
_U = S.hash_unit("obs_id")
_A = ", ".join(FEATURES)
_LABELLED = "SELECT * FROM weather_days WHERE play IS NOT NULL"

DISTINCT_LABELS_SQL = "SELECT DISTINCT play AS label FROM weather_days WHERE play IS NOT NULL"

ATTRIBUTE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {f} AS value, play AS label, count(*) AS n "
    f"FROM weather_days WHERE play IS NOT NULL GROUP BY {f}, play"
    for f in FEATURES
)

_COUNT_TABLE = " UNION ALL ".join(
    f"SELECT play AS label, '{f}' AS feature, {f} AS value FROM tr" for f in FEATURES
)
MODEL_TABLE_SQL = f"""
WITH tr AS (SELECT * FROM weather_days WHERE play IS NOT NULL AND {_U} < 0.7),
cls AS (SELECT play AS label, count(*) AS class_n FROM tr GROUP BY play),
cnt AS (SELECT label, feature, value, count(*) AS n FROM ({_COUNT_TABLE}) GROUP BY label, feature, value)
SELECT cnt.label, feature, value, n, class_n FROM cnt JOIN cls USING (label)"""

_SPLIT = f"""
e AS (SELECT *, {_U} AS u FROM ({_LABELLED})),
train AS (SELECT 0 AS mkey, play AS label, {_A} FROM e WHERE u < 0.7)"""
_DISTINCT_TEST = f"""{_SPLIT},
test AS (SELECT DISTINCT 0 AS mkey, obs_id AS rid, play AS label, {_A} FROM e WHERE u >= 0.7),
{S.categorical_ctes(FEATURES)}"""
_ALL_TEST = f"""{_SPLIT},
test AS (SELECT 0 AS mkey, row_number() OVER () AS rid, obs_id, play AS label, {_A} FROM e WHERE u >= 0.7),
{S.categorical_ctes(FEATURES)}"""

SCORES_SQL = f"WITH {_DISTINCT_TEST}\nSELECT rid AS obs_id, label, log_score FROM scores"
PREDICTIONS_SQL = f"WITH {_DISTINCT_TEST}\nSELECT rid AS obs_id, label, prediction FROM pred"
OUTCOMES_SQL = f"""WITH {_ALL_TEST}
SELECT t.obs_id, p.label, p.prediction, p.label = p.prediction AS correct FROM pred p JOIN test t USING (rid)"""
HOLDOUT_SQL = f"WITH {_ALL_TEST}\n{S.confusion()}"

KFOLD_SQL = f"""
WITH e AS (SELECT *, CAST(floor(5 * {_U}) AS INTEGER) AS fold FROM ({_LABELLED})),
folds AS (SELECT CAST(range AS INTEGER) AS fold FROM range(5)),
train AS (SELECT f.fold AS mkey, e.play AS label, {", ".join("e." + a for a in FEATURES)}
          FROM e JOIN folds f ON e.fold <> f.fold),
test AS (SELECT fold AS mkey, row_number() OVER () AS rid, play AS label, {_A} FROM e),
{S.categorical_ctes(FEATURES)},
acc AS ({S.accuracy(by="mkey")})
SELECT f.fold, coalesce(a.test_rows, 0) AS test_rows, coalesce(a.correct, 0) AS correct, a.accuracy
FROM folds f LEFT JOIN acc a ON a.mkey = f.fold"""




def _fold_sql(column: str) -> str:
    return f"lower(regexp_replace(translate({column}, '{FULL_WIDTH}', '{HALF_WIDTH.replace("'", "''")}'), '{EDGE_SPACE}', '', 'g'))"


_FOLDED = ", ".join(f"{_fold_sql(a)} AS {a}" for a in FEATURES)
NORMALISED_HOLDOUT_SQL = f"""
WITH e AS (SELECT play, {_FOLDED}, {_U} AS u FROM ({_LABELLED})),
train AS (SELECT 0 AS mkey, play AS label, {_A} FROM e WHERE u < 0.7),
test AS (SELECT 0 AS mkey, row_number() OVER () AS rid, play AS label, {_A} FROM e WHERE u >= 0.7),
{S.categorical_ctes(FEATURES)}
{S.confusion()}"""

_STATION_ATTRIBUTES = [*FEATURES, "station"]
STATION_HOLDOUT_SQL = f"""
WITH e AS (SELECT *, {_U} AS u FROM ({_LABELLED})),
train AS (SELECT 0 AS mkey, play AS label, {", ".join(_STATION_ATTRIBUTES)} FROM e WHERE u < 0.7),
test AS (SELECT 0 AS mkey, row_number() OVER () AS rid, play AS label, {", ".join(_STATION_ATTRIBUTES)}
         FROM e WHERE u >= 0.7),
{S.categorical_ctes(_STATION_ATTRIBUTES)}
{S.confusion()}"""
