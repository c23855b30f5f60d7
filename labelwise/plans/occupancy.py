"""Room occupancy from building sensor readings.

Readings are delivered by loggers: some twice (identical rows, same id), some
late, some with measurement dropouts.  The hold-out split hashes the reading
id, so copies of a reading always share a side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.functions.hashing import hash_fold, hash_unit, split_side
from labelwise.operators.gaussian import fit_gaussian
from labelwise.operators.metrics import accuracy_for_each, accuracy_summary, confusion_counts
from labelwise.operators.mixed import predict_mixed
from labelwise.operators.neighbors import align_predictions, for_each_k, knn_join, majority_vote, vote_lists
from labelwise.operators.distributions import drift, long_values
from labelwise.operators.readings import (
    arrival_lags,
    drop_repeated,
    fill_gaps,
    late_readings,
    most_at_once_by_day,
    periods_in_use,
    spells,
)
from labelwise.operators.split import add_split, hash_sample, split_sizes
from labelwise.operators.tree import fit_tree
from labelwise.plans import duckdb_sql as S
from labelwise.sources.tables import OCCUPANCY_FEATURES, read_table

FEATURES = list(OCCUPANCY_FEATURES)
LABEL = "occupancy"
SPLIT_SEED = 42
ESTIMATE_SEED = 4242
#: Models in service are trained on readings measured before this time.
MODEL_CUTOFF = "2026-05-01 00:00:00"


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The room readings as delivered, copies and gaps included."""
    return read_table(spark, data_dir, "room_readings")


def eligible(df: DataFrame) -> DataFrame:
    """Readings with an occupancy label and all five measurements."""
    cond = F.col(LABEL).isNotNull()
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull()
    return df.where(cond)


# ------------------------------------------------------------------ splits
def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its hold-out side ('train' about 70%, 'test' the rest)."""
    return add_split(readings(spark, data_dir), "id", SPLIT_SEED)


def split_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings on each side of the split, both sides always listed."""
    return split_sizes(train_test_split(spark, data_dir))


def class_balance_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per (side, occupancy label); a null label is its own group."""
    df = train_test_split(spark, data_dir)
    return df.groupBy("split", F.col(LABEL).alias("label")).agg(F.count(F.lit(1)).alias("n"))


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = eligible(readings(spark, data_dir))
    return df.where(hash_unit("id", SPLIT_SEED) < F.lit(0.7))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training readings per occupancy class: the prior of the Gaussian model."""
    return _training_rows(spark, data_dir).groupBy(F.col(LABEL).alias("label")).agg(F.count(F.lit(1)).alias("n"))


# --------------------------------------------------------- Gaussian model
def fitted_model(spark: SparkSession, data_dir: str):
    """The Gaussian occupancy model of the training readings."""
    return fit_gaussian(_training_rows(spark, data_dir).select(*FEATURES, LABEL), FEATURES, LABEL)


def gaussian_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Gaussian occupancy model as (label, feature, n, mean, stddev)."""
    return fitted_model(spark, data_dir).table(spark)


def gaussian_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the Gaussian occupancy model on the 30% hold-out."""
    df = add_split(eligible(readings(spark, data_dir)), "id", SPLIT_SEED)
    features_only = df.drop("id", "date")
    model = fit_gaussian(features_only.where(F.col("split") == "train"), FEATURES, LABEL)
    predicted = model.predict(features_only.where(F.col("split") == "test"))
    return confusion_counts(predicted, LABEL, "prediction")


def mixed_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of a model that joins room, weekday and hour with the five measurements, on the 30% hold-out."""
    df = add_split(eligible(readings(spark, data_dir)), "id", SPLIT_SEED)
    df = df.select(*FEATURES, LABEL, "split", "room", F.weekday("date").alias("weekday"), F.hour("date").alias("hour"))
    train, test = df.where(F.col("split") == "train"), df.where(F.col("split") == "test")
    return confusion_counts(predict_mixed(train, test, FEATURES, ["room", "weekday", "hour"], LABEL), LABEL, "prediction")


def gaussian_by_room_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts per room of one Gaussian occupancy model per room, on the 30% hold-out.

    All room models come from one aggregation keyed by (room, class); a test
    reading is scored by its room's model, and readings of a room with no
    training readings get no prediction and are left out.
    """
    df = add_split(eligible(readings(spark, data_dir)), "id", SPLIT_SEED)
    model = fit_gaussian(df.where(F.col("split") == "train"), FEATURES, LABEL, model_col="room")
    predicted = model.predict(df.where(F.col("split") == "test")).where(F.col("prediction").isNotNull())
    return confusion_counts(predicted, LABEL, "prediction", by=["room"])


def accuracy_estimate(spark: SparkSession, data_dir: str, margin: float = 0.01) -> DataFrame:
    """Hold-out accuracy estimated from a hash sample of the test readings.

    The sample is sized so that a 95% interval of the estimate is within
    ``margin``: n >= 1.96^2 * 0.25 / margin^2 rows (about 9,600 for 0.01),
    doubled to allow for copies of a reading sharing the sample.  With fewer
    test rows than that, every test row is scored.
    """
    df = add_split(eligible(readings(spark, data_dir)), "id", SPLIT_SEED)
    model = fit_gaussian(df.where(F.col("split") == "train"), FEATURES, LABEL)
    test = df.where(F.col("split") == "test")
    needed = 2 * int(1.96**2 * 0.25 / margin**2) + 1
    total = test.count()
    if total > needed:
        test = hash_sample(test, "id", needed / total, ESTIMATE_SEED)
    summary = accuracy_summary(model.predict(test), LABEL, "prediction")
    return summary.select(F.col("test_rows").alias("rows_used"), "accuracy")


def kfold(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Accuracy on each held-out fold, every model fitted on the other folds.

    All fold models come from one aggregation: each row is counted in the
    models of the folds it does not belong to.
    """
    df = eligible(readings(spark, data_dir)).withColumn("fold", hash_fold("id", folds, SPLIT_SEED))
    train = df.withColumn("model", F.explode(F.array_remove(F.sequence(F.lit(0), F.lit(folds - 1)), F.col("fold"))))
    model = fit_gaussian(train, FEATURES, LABEL, model_col="model")
    scored = model.predict(df.withColumn("model", F.col("fold")))
    summary = accuracy_summary(scored, LABEL, "prediction", by=["fold"])
    keys = spark.range(folds).select(F.col("id").cast("int").alias("fold"))
    return accuracy_for_each(summary, keys, "fold")


def repeated_holdout(spark: SparkSession, data_dir: str, seeds: int = 10) -> DataFrame:
    """Hold-out accuracy under split seeds 1..seeds, all models from one aggregation."""
    df = eligible(readings(spark, data_dir))
    per_seed = df.withColumn("seed", F.explode(F.sequence(F.lit(1), F.lit(seeds)))).withColumn(
        "side", split_side("id", F.col("seed"))
    )
    model = fit_gaussian(per_seed.where(F.col("side") == "train"), FEATURES, LABEL, model_col="seed")
    scored = model.predict(per_seed.where(F.col("side") == "test"))
    summary = accuracy_summary(scored, LABEL, "prediction", by=["seed"])
    keys = spark.range(1, seeds + 1).select(F.col("id").cast("int").alias("seed"))
    return accuracy_for_each(summary, keys, "seed")


def learning_curve(spark: SparkSession, data_dir: str, steps: int = 10) -> DataFrame:
    """Test accuracy when training on u < 0.7 * f for f = 0.1, 0.2, ..., 1.0.

    A training row with hash unit u belongs to every model whose share
    exceeds it, so the ten models come from one aggregation.
    """
    df = eligible(readings(spark, data_dir)).withColumn("u", hash_unit("id", SPLIT_SEED))
    share = F.lit(0.7) * (F.col("step") / F.lit(float(steps)))
    train = (
        df.where(F.col("u") < F.lit(0.7))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps))))
        .where(F.col("u") < share)
    )
    model = fit_gaussian(train, FEATURES, LABEL, model_col="step")
    test = df.where(F.col("u") >= F.lit(0.7)).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(steps)))
    )
    summary = accuracy_summary(model.predict(test), LABEL, "prediction", by=["step"])
    sizes = spark.createDataFrame(
        [(int(step), sum(c.n for c in classes)) for step, classes in model.models.items()],
        "step int, train_rows bigint",
    )
    keys = spark.range(1, steps + 1).select(F.col("id").cast("int").alias("step"))
    out = keys.join(sizes, "step", "left").join(summary, "step", "left")
    return out.select(
        F.round(F.col("step") / F.lit(float(steps)), 1).alias("fraction"),
        F.coalesce("train_rows", F.lit(0)).cast("bigint").alias("train_rows"),
        F.coalesce("test_rows", F.lit(0)).cast("bigint").alias("test_rows"),
        F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"),
        "accuracy",
    )


# ------------------------------------------------------ nearest neighbours
def _side_sizes(df: DataFrame) -> tuple[int, int]:
    """(training rows, test rows) of a frame with a ``split`` column, from one aggregation."""
    sizes = {r["split"]: r["n"] for r in df.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    return sizes.get("train", 0), sizes.get("test", 0)


def knn_holdout(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Sizes and accuracy of 5-NN occupancy over the five measurements, one row per reading id."""
    df = drop_repeated(eligible(readings(spark, data_dir)), "id")
    df = add_split(df, "id", SPLIT_SEED).select("id", "split", F.col(LABEL).alias("label"), *FEATURES)
    train = df.where(F.col("split") == "train")
    test = df.where(F.col("split") == "test")
    n_train, n_test = _side_sizes(df)
    if n_test == 0:
        return spark.createDataFrame(
            [(n_train, 0, 0, None)], "train_rows bigint, test_rows bigint, correct bigint, accuracy double"
        )
    votes = majority_vote(knn_join(train, test, k, FEATURES, train_rows=n_train, query_rows=n_test))
    summary = accuracy_summary(align_predictions(test.select("id", "label"), votes))
    return summary.select(F.lit(n_train).cast("bigint").alias("train_rows"), "test_rows", "correct", "accuracy")


def knn_k_sweep(spark: SparkSession, data_dir: str, k_max: int = 15) -> DataFrame:
    """Hold-out accuracy of occupancy kNN for every k in 1..k_max, from one search for k_max neighbours."""
    df = drop_repeated(eligible(readings(spark, data_dir)), "id")
    df = add_split(df, "id", SPLIT_SEED).select("id", "split", F.col(LABEL).alias("label"), *FEATURES)
    train = df.where(F.col("split") == "train")
    test = df.where(F.col("split") == "test")
    n_train, n_test = _side_sizes(df)
    votes = vote_lists(knn_join(train, test, k_max, FEATURES, train_rows=n_train, query_rows=n_test), k_max)
    summary = accuracy_summary(for_each_k(votes.join(test.select("id", "label"), "id")), by=["k"])
    keys = spark.range(1, k_max + 1).select(F.col("id").cast("int").alias("k"))
    return accuracy_for_each(summary, keys, "k")


# ------------------------------------------------------------- clean-up
def dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reading id."""
    return drop_repeated(readings(spark, data_dir), "id")


def late_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings measured over 15 minutes before an earlier-arrived reading of the same room."""
    return late_readings(readings(spark, data_dir))


def late_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room and measurement day: distinct readings, late ones and their share, to watch delivery health."""
    lags = arrival_lags(readings(spark, data_dir))
    per_day = lags.groupBy("room", F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if("late").alias("late")
    )
    return per_day.withColumn("late_share", F.col("late") / F.col("readings"))


# ------------------------------------------------------- readings over time
def gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct reading, measurements lost in dropouts replaced by the room's last known values."""
    return fill_gaps(readings(spark, data_dir), FEATURES)


def occupancy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken period in which a room was occupied, with its start, end and number of readings."""
    return spells(readings(spark, data_dir), LABEL)


def rooms_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the greatest number of rooms in use at once, when, and the rooms' time in use."""
    found = most_at_once_by_day(periods_in_use(readings(spark, data_dir), LABEL))
    return found.select("day", F.col("peak").alias("peak_rooms"), "peak_at", F.col("seconds").alias("room_seconds"))


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tree of up to seven splits that tells from the measurements whether a room is occupied."""
    return fit_tree(drop_repeated(readings(spark, data_dir), "id"), FEATURES, LABEL)


def measurement_drift(spark: SparkSession, data_dir: str, trained_until: str = MODEL_CUTOFF) -> DataFrame:
    """Per day from ``trained_until`` on and measurement, how far its values are from those before."""
    day = F.when(F.col("date") >= F.lit(trained_until).cast("timestamp_ntz"), F.to_date("date")).alias("day")
    values = long_values(drop_repeated(readings(spark, data_dir), "id").select(day, *FEATURES), FEATURES, ["day"])
    return drift(values, "day").select("day", F.col("measure").alias("feature"), "n", "drift")


# ------------------------------------------------- DuckDB statements of the results
_U = S.hash_unit("id")
_ELIGIBLE = S.not_null([LABEL, *FEATURES])
_X = ", ".join(FEATURES)

TRAIN_TEST_SPLIT_SQL = f"""
SELECT *, CASE WHEN {_U} < 0.7 THEN 'train' ELSE 'test' END AS split FROM room_readings"""

SPLIT_SIZES_SQL = f"""
WITH s AS (SELECT CASE WHEN {_U} < 0.7 THEN 'train' ELSE 'test' END AS split FROM room_readings)
SELECT sides.split, (SELECT count(*) FROM s WHERE s.split = sides.split) AS n
FROM (VALUES ('train'), ('test')) sides(split)"""

CLASS_BALANCE_BY_SPLIT_SQL = f"""
SELECT CASE WHEN {_U} < 0.7 THEN 'train' ELSE 'test' END AS split, occupancy AS label, count(*) AS n
FROM room_readings GROUP BY 1, 2"""

CLASS_COUNTS_SQL = f"""
SELECT occupancy AS label, count(*) AS n FROM room_readings
WHERE {_ELIGIBLE} AND {_U} < 0.7 GROUP BY occupancy"""

GAUSSIAN_FIT_SQL = " UNION ALL ".join(
    f"""
SELECT occupancy AS label, '{f}' AS feature, count(*) AS n, avg({f}) AS mean,
       coalesce(stddev_samp({f}), 0) AS stddev
FROM room_readings WHERE {_ELIGIBLE} AND {_U} < 0.7 GROUP BY occupancy"""
    for f in FEATURES
)

GAUSSIAN_HOLDOUT_SQL = f"""
WITH e AS (SELECT *, {_U} AS u FROM room_readings WHERE {_ELIGIBLE}),
train AS (SELECT 0 AS mkey, occupancy AS label, {_X} FROM e WHERE u < 0.7),
test AS (SELECT 0 AS mkey, row_number() OVER () AS rid, occupancy AS label, {_X} FROM e WHERE u >= 0.7),
{S.gaussian_ctes(FEATURES)}
{S.confusion()}"""

KFOLD_SQL = f"""
WITH e AS (SELECT *, CAST(floor(5 * {_U}) AS INTEGER) AS fold FROM room_readings WHERE {_ELIGIBLE}),
folds AS (SELECT CAST(range AS INTEGER) AS fold FROM range(5)),
train AS (SELECT f.fold AS mkey, e.occupancy AS label, {", ".join("e." + c for c in FEATURES)}
          FROM e JOIN folds f ON e.fold <> f.fold),
test AS (SELECT fold AS mkey, row_number() OVER () AS rid, occupancy AS label, {_X} FROM e),
{S.gaussian_ctes(FEATURES)},
acc AS ({S.accuracy(by="mkey")})
SELECT f.fold, coalesce(a.test_rows, 0) AS test_rows, coalesce(a.correct, 0) AS correct, a.accuracy
FROM folds f LEFT JOIN acc a ON a.mkey = f.fold"""

REPEATED_HOLDOUT_SQL = f"""
WITH e AS (SELECT * FROM room_readings WHERE {_ELIGIBLE}),
seeds AS (SELECT CAST(range AS INTEGER) AS seed FROM range(1, 11)),
es AS (SELECT e.*, s.seed, {S.hash_unit("e.id", "CAST(s.seed AS VARCHAR)")} AS u FROM e CROSS JOIN seeds s),
train AS (SELECT seed AS mkey, occupancy AS label, {_X} FROM es WHERE u < 0.7),
test AS (SELECT seed AS mkey, row_number() OVER () AS rid, occupancy AS label, {_X} FROM es WHERE u >= 0.7),
{S.gaussian_ctes(FEATURES)},
acc AS ({S.accuracy(by="mkey")})
SELECT s.seed, coalesce(a.test_rows, 0) AS test_rows, coalesce(a.correct, 0) AS correct, a.accuracy
FROM seeds s LEFT JOIN acc a ON a.mkey = s.seed"""

LEARNING_CURVE_SQL = f"""
WITH e AS (SELECT *, {_U} AS u FROM room_readings WHERE {_ELIGIBLE}),
steps AS (SELECT CAST(range AS INTEGER) AS step FROM range(1, 11)),
train AS (SELECT s.step AS mkey, e.occupancy AS label, {", ".join("e." + c for c in FEATURES)}
          FROM e JOIN steps s ON e.u < 0.7 AND e.u < 0.7 * (s.step / 10.0)),
test AS (SELECT s.step AS mkey, row_number() OVER () AS rid, e.occupancy AS label,
                {", ".join("e." + c for c in FEATURES)} FROM e CROSS JOIN steps s WHERE e.u >= 0.7),
{S.gaussian_ctes(FEATURES)},
acc AS ({S.accuracy(by="mkey")}),
sizes AS (SELECT mkey, count(*) AS train_rows FROM train GROUP BY mkey)
SELECT round(s.step / 10.0, 1) AS fraction, coalesce(z.train_rows, 0) AS train_rows,
       coalesce(a.test_rows, 0) AS test_rows, coalesce(a.correct, 0) AS correct, a.accuracy
FROM steps s LEFT JOIN acc a ON a.mkey = s.step LEFT JOIN sizes z ON z.mkey = s.step"""

KNN_HOLDOUT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM room_readings WHERE {_ELIGIBLE}),
e AS (SELECT *, {_U} AS u FROM d),
train AS (SELECT id, occupancy AS label, {_X} FROM e WHERE u < 0.7),
test AS (SELECT id, occupancy AS label, {_X} FROM e WHERE u >= 0.7),
{S.knn_ctes(FEATURES, 5)},
pred AS (SELECT t.id, t.label, v.prediction FROM test t JOIN votes v USING (id)),
acc AS ({S.accuracy()})
SELECT (SELECT count(*) FROM train) AS train_rows, test_rows, correct, accuracy FROM acc"""

DEDUP_SQL = "SELECT DISTINCT * FROM room_readings"

LATE_READINGS_SQL = """
WITH r AS (SELECT DISTINCT id, room, date FROM room_readings),
w AS (SELECT *, max(date) OVER (PARTITION BY room ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS later_max FROM r)
SELECT id, room, date, (epoch_us(later_max) - epoch_us(date)) // 1000000 AS lag_seconds
FROM w WHERE later_max > date + INTERVAL 15 MINUTE"""

KNN_K_SWEEP_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM room_readings WHERE {_ELIGIBLE}),
e AS (SELECT *, {_U} AS u FROM d),
train AS (SELECT id, occupancy AS label, {_X} FROM e WHERE u < 0.7),
test AS (SELECT id, occupancy AS label, {_X} FROM e WHERE u >= 0.7),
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

LATE_SHARE_BY_DAY_SQL = """
WITH r AS (SELECT DISTINCT id, room, date FROM room_readings),
w AS (SELECT *, max(date) OVER (PARTITION BY room ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS later_max FROM r),
f AS (SELECT room, CAST(date AS DATE) AS day, coalesce(later_max > date + INTERVAL 15 MINUTE, false) AS late FROM w)
SELECT room, day, count(*) AS readings, count(*) FILTER (WHERE late) AS late,
       (count(*) FILTER (WHERE late)) / count(*) AS late_share
FROM f GROUP BY room, day"""

GAUSSIAN_BY_ROOM_HOLDOUT_SQL = f"""
WITH e AS (SELECT *, {_U} AS u FROM room_readings WHERE {_ELIGIBLE}),
train AS (SELECT room AS mkey, occupancy AS label, {_X} FROM e WHERE u < 0.7),
test AS (SELECT room AS mkey, row_number() OVER () AS rid, occupancy AS label, {_X} FROM e WHERE u >= 0.7),
{S.gaussian_ctes(FEATURES)}
SELECT mkey AS room, label, prediction, label = prediction AS correct, count(*) AS n
FROM pred GROUP BY mkey, label, prediction"""


_LATEST = ", ".join(
    f"last_value({f} IGNORE NULLS) OVER (PARTITION BY room ORDER BY date, id ROWS UNBOUNDED PRECEDING) AS {f}" for f in FEATURES
)
GAP_FILL_SQL = f"SELECT id, date, room, {_LATEST}, occupancy FROM (SELECT DISTINCT * FROM room_readings)"

SPELLS_SQL = """
WITH r AS (SELECT DISTINCT id, room, date, occupancy FROM room_readings WHERE occupancy IS NOT NULL),
b AS (SELECT *, row_number() OVER (PARTITION BY room ORDER BY date, id)
             - row_number() OVER (PARTITION BY room, occupancy ORDER BY date, id) AS island FROM r)
SELECT room, arg_min(id, (date, id)) AS first_id, min(date) AS started, max(date) AS ended, count(*) AS readings
FROM b WHERE occupancy = 1 GROUP BY room, island"""

ROOMS_IN_USE_SQL = """
WITH r AS (SELECT DISTINCT id, room, date, occupancy FROM room_readings WHERE occupancy IS NOT NULL),
f AS (SELECT *, lead(date) OVER (PARTITION BY room ORDER BY date, id) AS next FROM r),
u AS (SELECT date AS a, least(next, date + INTERVAL 1 HOUR) AS b FROM f WHERE occupancy = 1),
p AS (SELECT a, least(b, date_trunc('day', a) + INTERVAL 1 DAY) AS b FROM u WHERE a < b
      UNION ALL SELECT date_trunc('day', b)::TIMESTAMP, b FROM u WHERE date_trunc('day', b) > a AND date_trunc('day', b) < b),
e AS (SELECT a::DATE AS day, a AS t, 1 AS change FROM p UNION ALL SELECT a::DATE, b, -1 FROM p),
l AS (SELECT day, t, sum(sum(change)) OVER (PARTITION BY day ORDER BY t) AS level FROM e GROUP BY day, t),
s AS (SELECT a::DATE AS day, sum(epoch_us(b) - epoch_us(a)) / 1e6 AS room_seconds FROM p GROUP BY 1)
SELECT day, max(level) AS peak_rooms, arg_min(t, (-level, t)) AS peak_at, any_value(room_seconds) AS room_seconds
FROM l JOIN s USING (day) GROUP BY day"""

_LONG_READINGS = " UNION ALL ".join(
    f"SELECT CAST(date AS DATE) AS day, date < TIMESTAMP '{MODEL_CUTOFF}' AS base, '{f}' AS feature, {f} AS x "
    f"FROM r WHERE {f} IS NOT NULL AND isfinite({f})"
    for f in FEATURES
)
DRIFT_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM room_readings), v AS ({_LONG_READINGS}),
b AS (SELECT feature, x, sum(count(*)) OVER (PARTITION BY feature ORDER BY x) / sum(count(*)) OVER (PARTITION BY feature) AS share
      FROM v WHERE base GROUP BY feature, x),
d AS (SELECT day, feature, x, sum(count(*)) OVER (PARTITION BY day, feature ORDER BY x)
             / sum(count(*)) OVER (PARTITION BY day, feature) AS share
      FROM v WHERE NOT base GROUP BY day, feature, x),
days AS (SELECT day, feature, count(*) AS n FROM v WHERE NOT base GROUP BY day, feature),
points AS (SELECT days.day, days.feature, p.x FROM days JOIN (SELECT feature, x FROM b UNION SELECT feature, x FROM d) p USING (feature)),
shares AS (SELECT points.*, coalesce(b.share, 0) AS base_share, coalesce(d.share, 0) AS day_share
           FROM points ASOF LEFT JOIN b ON points.feature = b.feature AND points.x >= b.x
           ASOF LEFT JOIN d ON points.feature = d.feature AND points.day = d.day AND points.x >= d.x)
SELECT s.day, s.feature, any_value(days.n) AS n,
       CASE WHEN s.feature IN (SELECT feature FROM b) THEN max(abs(base_share - day_share)) END AS drift
FROM shares s JOIN days USING (day, feature) GROUP BY s.day, s.feature"""

_CATEGORIES = {"room": "room", "weekday": "isodow(date)", "hour": "hour(date)"}
_SHARES = " + ".join(
    f"coalesce(ln((SELECT k.n FROM counts k WHERE k.label = c.label AND k.kind = '{kind}' AND k.value = CAST(t.{kind} AS VARCHAR)) / c.n), '-inf'::DOUBLE)"
    for kind in _CATEGORIES
)
_KINDS_SQL = " UNION ALL ".join(
    f"SELECT label, '{kind}' AS kind, CAST({kind} AS VARCHAR) AS value, count(*) AS n FROM train GROUP BY label, {kind}" for kind in _CATEGORIES
)
MIXED_HOLDOUT_SQL = f"""
WITH e AS (SELECT {", ".join(f"{sql} AS {kind}" for kind, sql in _CATEGORIES.items())}, occupancy AS label, {_X}, {_U} AS u
           FROM room_readings WHERE {_ELIGIBLE}),
train AS (SELECT 0 AS mkey, * FROM e WHERE u < 0.7),
test AS (SELECT 0 AS mkey, row_number() OVER () AS rid, * FROM e WHERE u >= 0.7),
{S.gaussian_ctes(FEATURES)},
counts AS ({_KINDS_SQL}),
joined AS (SELECT t.rid, t.label, c.label AS class, s.log_score + {_SHARES} AS score
           FROM test t JOIN scores s ON s.rid = t.rid JOIN g_classes c ON c.label = s.label),
best AS (SELECT label, class AS prediction, row_number() OVER (PARTITION BY rid ORDER BY score DESC, class) AS r FROM joined)
{S.confusion("(SELECT * FROM best WHERE r = 1)")}"""
