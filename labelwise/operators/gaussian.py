"""Gaussian naive Bayes over numeric feature columns.

Fitting is one aggregation with map-side partial aggregation: per class (and
per model, when several models are fitted at once) it keeps a count, a mean,
a sample deviation and the range of every feature.  Its output has one row
per class; a small one is collected and the model is applied as
plain column expressions: scoring never shuffles the scored rows and stays
inside whole-stage code generation.  With many models or classes the fitted
model stays a table, one row per model, and is joined by model key; there is no
limit on either.  ``save_gaussian`` keeps a fitted model for other sessions.

Scores are natural logarithms of the unnormalised class score
``n_c * prod_j N(x_j; mean_cj, stddev_cj)``:

    log_score = ln n_c + sum_j (-ln s_cj - 0.5 ln 2pi - (x_j - m_cj)^2 / (2 s_cj^2))

Sums of logs do not underflow where the plain product would.  Features that
are constant over all training rows of a model are skipped.  A zero deviation
is scored as a variance of 1e-9 times the largest variance in the model (1e-9
when every variance is 0), which keeps every score finite.  The class with the
highest score wins; exact ties go to the smallest class.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelwise.session import materialise, written

HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)
VARIANCE_FLOOR_SHARE = 1e-9
# Up to this many (model, class) pairs the model is written into the plan as
# literals; beyond it, the fitted table is joined by model key.
IN_ROW_PAIRS = 256


@dataclass(frozen=True)
class GaussianClass:
    """One class of a fitted model: its size and, per feature, mean, sample deviation and range."""

    label: object
    n: int
    means: tuple
    stddevs: tuple
    lows: tuple
    highs: tuple


@dataclass(frozen=True)
class GaussianModel:
    """A fitted model: per model key, the classes with their feature moments."""

    features: tuple
    label_type: T.DataType
    models: dict  # model key -> tuple[GaussianClass, ...] ordered by label
    model_col: str | None = None
    model_type: T.DataType | None = None

    # ----------------------------------------------------------------- model
    def skipped(self, key) -> frozenset:
        """Positions of features constant over all training rows of the model."""
        classes = self.models[key]
        out = set()
        for j in range(len(self.features)):
            lows = [c.lows[j] for c in classes if c.lows[j] is not None]
            highs = [c.highs[j] for c in classes if c.highs[j] is not None]
            if lows and highs and min(lows) == max(highs):
                out.add(j)
        return frozenset(out)

    def variance_floor(self, key) -> float:
        skipped = self.skipped(key)
        variances = [
            c.stddevs[j] ** 2
            for c in self.models[key]
            for j in range(len(self.features))
            if j not in skipped and c.stddevs[j] is not None
        ]
        largest = max(variances, default=0.0)
        return VARIANCE_FLOOR_SHARE * (largest if largest > 0 else 1.0)

    def table(self, spark: SparkSession) -> DataFrame:
        """The model as rows of (label, feature, n, mean, stddev)."""
        return _readable(self.moments(spark), self.features, self.model_col)

    def moments(self, spark: SparkSession) -> DataFrame:
        """One row per class, as the fit aggregated it."""
        rows = [
            tuple(([key] if self.model_col else []) + [c.label, c.n, *(x for four in zip(c.means, c.stddevs, c.lows, c.highs) for x in four)])
            for key, classes in self.models.items()
            for c in classes
        ]
        keys = [T.StructField(self.model_col, self.model_type, True)] if self.model_col else []
        values = [T.StructField(f"{kind}{j}", T.DoubleType(), True) for j in range(len(self.features)) for kind in _KINDS]
        return spark.createDataFrame(rows, T.StructType([*keys, T.StructField("label", self.label_type, True), T.StructField("n", T.LongType(), False), *values]))

    def only(self, features: Sequence[str]) -> GaussianModel:
        """The model that a fit on these features alone would give: features are fitted independently."""
        places = [self.features.index(f) for f in features]
        pick = lambda values: tuple(values[j] for j in places)
        models = {
            key: tuple(GaussianClass(c.label, c.n, pick(c.means), pick(c.stddevs), pick(c.lows), pick(c.highs)) for c in classes)
            for key, classes in self.models.items()
        }
        return GaussianModel(tuple(features), self.label_type, models, self.model_col, self.model_type)

    def best_class(self) -> Column:
        """The most probable class of the current row; exact ties go to the smallest."""
        return self._per_model(self._best)

    # --------------------------------------------------------------- scoring
    def _label_lit(self, value) -> Column:
        return F.lit(value).cast(self.label_type)

    def terms(self, key, cls: GaussianClass) -> list[tuple[str, float, float, float]]:
        """Per feature that counts: name, constant, mean and twice the variance of its log density in a class."""
        skipped, floor, out = self.skipped(key), self.variance_floor(key), []
        for j, f in enumerate(self.features):
            if j in skipped:
                continue
            s = cls.stddevs[j]
            if s is not None and s > 0:
                variance, log_s = s * s, math.log(s)
            else:
                variance, log_s = floor, 0.5 * math.log(floor)
            out.append((f, -log_s - HALF_LOG_2PI, float(cls.means[j]), 2.0 * variance))
        return out

    def class_score(self, key, cls: GaussianClass) -> Column:
        """Log score of the current row for one class of one model."""
        total = F.lit(math.log(cls.n))
        for f, constant, mean, spread in self.terms(key, cls):
            diff = F.col(f).cast("double") - F.lit(mean)
            total = total + (F.lit(constant) - diff * diff / F.lit(spread))
        return total

    def _per_model(self, build) -> Column:
        """Evaluate ``build(key)`` for the model named by each row's model column."""
        if not self.model_col:
            (key,) = self.models.keys()
            return build(key)
        expr = None
        for key in self.models:
            cond = F.col(self.model_col) == F.lit(key).cast(self.model_type)
            expr = F.when(cond, build(key)) if expr is None else expr.when(cond, build(key))
        return expr

    def _score_structs(self, key) -> Column:
        return F.array(
            *[
                F.struct(self._label_lit(c.label).alias("label"), self.class_score(key, c).alias("log_score"))
                for c in self.models[key]
            ]
        )

    def _best(self, key) -> Column:
        ranked = F.array(
            *[
                F.struct((-self.class_score(key, c)).alias("neg_score"), self._label_lit(c.label).alias("label"))
                for c in self.models[key]
            ]
        )
        return F.array_min(ranked)["label"]

    def log_odds(self, label, other) -> Column:
        """Log score of one class minus that of another for the current row; null if either is not in the model."""
        scores = {c.label: self.class_score(None, c) for c in self.models[None]}
        return scores[label] - scores[other] if label in scores and other in scores else F.lit(None).cast("double")

    def scores(self, df: DataFrame, id_col: str) -> DataFrame:
        """One row per input row and class: (id, [model], label, log_score)."""
        keep = [id_col] + ([self.model_col] if self.model_col else [])
        exploded = df.select(*keep, F.explode(self._per_model(self._score_structs)).alias("s"))
        return exploded.select(*keep, F.col("s.label").alias("label"), F.col("s.log_score").alias("log_score"))

    def predict(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """The input rows with the most probable class added as ``out``."""
        return df.withColumn(out, self.best_class())


@dataclass(frozen=True)
class GaussianTable:
    """A fitted model of any number of models and classes, kept as a table that scored rows are joined with.

    ``classes`` has one row per class, as the fit aggregated it.  Spark broadcasts
    the joined parameters when they are small and shuffles both sides otherwise.
    """

    features: tuple
    classes: DataFrame
    model_col: str | None = None

    def table(self, spark: SparkSession) -> DataFrame:
        """The model as rows of ([model], label, feature, n, mean, stddev)."""
        return _readable(self.classes, self.features, self.model_col)

    def moments(self, spark: SparkSession) -> DataFrame:
        return self.classes

    def _parameters(self) -> DataFrame:
        """One row per model: its classes with ln n, means, 2 * variances and constant terms.

        A feature that is constant over the whole model gets an infinite variance
        and a zero constant, so it adds nothing to any score.
        """
        places = range(len(self.features))
        varies = [F.min(f"lo{j}") < F.max(f"hi{j}") for j in places]
        largest = F.greatest(F.lit(0.0), *[F.coalesce(F.when(v, F.max(F.pow(f"s{j}", 2))), F.lit(0.0)) for j, v in enumerate(varies)])
        moments = F.struct(
            "label", F.log("n").alias("base"), F.array(*[f"m{j}" for j in places]).alias("means"), F.array(*[f"s{j}" for j in places]).alias("devs")
        )
        per_model = self.classes.groupBy(F.col(self.model_col) if self.model_col else F.lit(0).alias("_one")).agg(
            F.collect_list(moments).alias("_moments"), F.array(*varies).alias("_varies"),
            (VARIANCE_FLOOR_SHARE * F.when(largest > 0, largest).otherwise(1.0)).alias("_floor"),
        )

        def parameters(c: Column) -> Column:
            variance = F.transform(c["devs"], lambda s: F.when(s > 0, s * s).otherwise(F.col("_floor")))
            return F.struct(
                c["label"].alias("label"), c["base"].alias("base"), c["means"].alias("means"),
                F.zip_with(variance, "_varies", lambda v, on: F.when(on, 2 * v).otherwise(float("inf"))).alias("two_var"),
                F.zip_with(variance, "_varies", lambda v, on: F.when(on, -0.5 * F.log(v) - HALF_LOG_2PI).otherwise(0.0)).alias("consts"),
            )

        key = F.col(self.model_col).alias("_model") if self.model_col else F.col("_one").alias("_model")
        return written(per_model.select(key, F.transform("_moments", parameters).alias("_classes")), "model-parameters")

    def _joined(self, df: DataFrame) -> DataFrame:
        of_row = F.col(self.model_col) if self.model_col else F.lit(0)
        x = F.array(*[F.col(f).cast("double") for f in self.features])
        return df.join(self._parameters(), of_row == F.col("_model"), "left").select(*df.columns, "_classes", x.alias("_x"))

    def _score(self, c: Column) -> Column:
        """The same sum as ``GaussianModel.class_score``, in the same order, over parameter arrays."""

        def term(j: Column) -> Column:
            diff = F.get(F.col("_x"), j) - F.get(c["means"], j)
            return F.get(c["consts"], j) - diff * diff / F.get(c["two_var"], j)

        return F.aggregate(F.sequence(F.lit(0), F.lit(len(self.features) - 1)), c["base"], lambda total, j: total + term(j))

    def scores(self, df: DataFrame, id_col: str) -> DataFrame:
        """One row per input row and class of its model: (id, [model], label, log_score)."""
        keep = [id_col] + ([self.model_col] if self.model_col else [])
        scored = F.transform("_classes", lambda c: F.struct(c["label"].alias("label"), self._score(c).alias("log_score")))
        return self._joined(df).select(*keep, F.explode(scored).alias("s")).select(*keep, "s.label", "s.log_score")

    def predict(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """The input rows with the most probable class of their model added as ``out``; null without a model."""
        ranked = F.transform("_classes", lambda c: F.struct((-self._score(c)).alias("neg_score"), c["label"].alias("label")))
        return self._joined(df).withColumn(out, F.array_min(ranked)["label"]).drop("_classes", "_x")


# What the fit keeps of each feature: mean, sample deviation, lowest and highest value.
_KINDS = ("m", "s", "lo", "hi")
_SAVED = {"m": "mean", "s": "stddev", "lo": "low", "hi": "high"}


def _long(classes: DataFrame, features: tuple, model_col: str | None) -> DataFrame:
    entries = F.explode(F.array(*[
        F.struct(F.lit(j).alias("position"), F.lit(f).alias("feature"), *[F.col(f"{k}{j}").alias(_SAVED[k]) for k in _KINDS])
        for j, f in enumerate(features)
    ]))
    keys = [model_col] if model_col else []
    return classes.select(*keys, "label", "n", entries.alias("e")).select(*keys, "label", "n", "e.*")


def _readable(classes: DataFrame, features: tuple, model_col: str | None) -> DataFrame:
    return _long(classes, features, model_col).select(*([model_col] if model_col else []), "label", "feature", "n", "mean", "stddev")


def save_gaussian(spark: SparkSession, model: GaussianModel | GaussianTable, path: str) -> None:
    """Write a fitted model as a Parquet table with one row per (model, class, feature); fails if ``path`` has a model."""
    if saved_gaussian(spark, path) is not None:
        raise FileExistsError(f"{path} already holds a model")
    # A folder without a model is what an interrupted save leaves; appending completes it.
    _long(model.moments(spark), model.features, model.model_col).write.mode("append").parquet(path)


def saved_gaussian(spark: SparkSession, path: str) -> GaussianModel | GaussianTable | None:
    """The model saved at ``path``, or None if there is none."""
    try:
        return load_gaussian(spark, path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def load_gaussian(spark: SparkSession, path: str) -> GaussianModel | GaussianTable:
    """A model written by ``save_gaussian``; it scores exactly as the one that was saved."""
    saved = spark.read.parquet(path)
    features = tuple(r["feature"] for r in saved.select("position", "feature").distinct().orderBy("position").collect())
    own = {"label", "n", "position", "feature", *_SAVED.values()}
    model_col = next((c for c in saved.columns if c not in own), None)
    values = [
        F.max(F.when(F.col("position") == j, F.col(_SAVED[k]))).alias(f"{k}{j}") for j in range(len(features)) for k in _KINDS
    ]
    return _fitted(saved.groupBy(*([model_col] if model_col else []), "label").agg(F.max("n").alias("n"), *values), features, model_col)


def fit_gaussian(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    model_col: str | None = None,
) -> GaussianModel | GaussianTable:
    """Fit one model, or one per value of ``model_col``, on the rows of ``df``.

    Rows must already be free of null labels and null or non-finite features.
    """
    features = tuple(features)
    keys = ([F.col(model_col)] if model_col else []) + [F.col(label).alias("label")]
    aggs = [F.count(F.lit(1)).alias("n")]
    for j, f in enumerate(features):
        x = F.col(f).cast("double")
        aggs += [
            F.avg(x).alias(f"m{j}"),
            F.coalesce(F.stddev_samp(x), F.lit(0.0)).alias(f"s{j}"),
            F.min(x).alias(f"lo{j}"),
            F.max(x).alias(f"hi{j}"),
        ]
    return _fitted(df.groupBy(*keys).agg(*aggs), features, model_col)


def _fitted(wide: DataFrame, features: tuple, model_col: str | None) -> GaussianModel | GaussianTable:
    """The model of one aggregated row per class, on the driver if it is small."""
    if model_col:
        wide = materialise(wide)  # likely to be many rows, which are then read again
    rows = wide.limit(IN_ROW_PAIRS + 1).collect()
    if not rows:
        raise ValueError("no training rows")
    if len(rows) > IN_ROW_PAIRS:
        return GaussianTable(features, wide if model_col else materialise(wide), model_col)
    schema = wide.schema
    label_type = schema["label"].dataType
    model_type = schema[model_col].dataType if model_col else None
    models: dict = {}
    for r in rows:
        key = r[model_col] if model_col else None
        d = len(features)
        models.setdefault(key, []).append(
            GaussianClass(
                label=r["label"],
                n=int(r["n"]),
                means=tuple(r[f"m{j}"] for j in range(d)),
                stddevs=tuple(r[f"s{j}"] for j in range(d)),
                lows=tuple(r[f"lo{j}"] for j in range(d)),
                highs=tuple(r[f"hi{j}"] for j in range(d)),
            )
        )
    ordered = {
        k: tuple(sorted(v, key=lambda c: c.label))
        for k, v in sorted(models.items(), key=lambda kv: (kv[0] is None, kv[0]))
    }
    return GaussianModel(features, label_type, ordered, model_col, model_type)


def class_feature_stats(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Per class and feature: non-null count, mean and sample deviation.

    Nulls are skipped per column; a single value has deviation 0, no value
    gives a null mean and deviation.  Rows with a null label are left out.
    """
    aggs = []
    for j, f in enumerate(features):
        x = F.col(f).cast("double")
        aggs += [
            F.count(x).alias(f"n{j}"),
            F.avg(x).alias(f"m{j}"),
            F.stddev_samp(x).alias(f"s{j}"),
        ]
    wide = df.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("label")).agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("feature"),
                    F.col(f"n{j}").alias("n"),
                    F.col(f"m{j}").alias("mean"),
                    F.when(F.col(f"n{j}") == 1, F.lit(0.0)).otherwise(F.col(f"s{j}")).alias("stddev"),
                )
                for j, f in enumerate(features)
            ]
        )
    )
    return wide.select("label", stacked.alias("s")).select("label", "s.feature", "s.n", "s.mean", "s.stddev")


def unpivot_features(df: DataFrame, id_col: str, features: Sequence[str], label: str) -> DataFrame:
    """One record per row and feature: (id, feature, value, label); nulls kept."""
    return df.unpivot(
        [id_col, label], list(features), "feature", "value"
    ).select(id_col, "feature", F.col("value").cast("double").alias("value"), F.col(label).alias("label"))
