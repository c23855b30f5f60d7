"""Categorical naive Bayes over string attributes.

The model is a count table (label, feature, value, n, class_n): how many
training rows of each class carry each value.  Values compare exactly as
stored and null is a value of its own.  There is no smoothing, so a value
never seen with a class gives that class a score of minus infinity.

    log_score(c) = ln class_n(c) + sum_f ln(n(f, value_f, c) / class_n(c))

Fitting is one partially aggregated count.  The count table grows with the
number of distinct values, so it is written to the checkpoint folder once
and scoring joins each attribute's slice of it to the scored rows: Spark
broadcasts a slice whose files are small and shuffles otherwise, where adaptive
execution splits hot values.  A short class list is written into the plan; a
long one stays a table too, so there is no limit on classes or models.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelwise.session import written

# Up to this many (model, class) pairs class sizes are written into the plan
# as literals; beyond it, each model's class list is joined by model key.
IN_ROW_PAIRS = 256
NEG_INF = float("-inf")


@dataclass(frozen=True)
class CategoricalModel:
    """A fitted count table and its classes: per model key on the driver, or as a table when there are many."""

    counts: DataFrame  # [model], label, feature, value, n, class_n
    features: tuple
    classes: dict  # model key -> tuple[(label, class_n), ...] ordered by label
    label_type: T.DataType
    model_col: str | None = None
    model_type: T.DataType | None = None
    class_lists: DataFrame | None = None  # [model], _classes: used instead of ``classes``

    def table(self) -> DataFrame:
        keys = [self.model_col] if self.model_col else []
        return self.counts.select(*keys, "label", "feature", "value", "n", "class_n")

    def _lookup(self, feature: str) -> DataFrame:
        keys = [self.model_col] if self.model_col else []
        per_value = (
            self.counts.where(F.col("feature") == feature)
            .groupBy(*keys, "value")
            .agg(F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias(f"_m_{feature}"))
            .withColumnRenamed("value", f"_v_{feature}")
        )
        if self.model_col:
            per_value = per_value.withColumnRenamed(self.model_col, f"_k_{feature}")
        return per_value

    def _attach_counts(self, df: DataFrame) -> DataFrame:
        out = df
        for f in self.features:
            lookup = self._lookup(f)
            cond = F.col(f).cast("string").eqNullSafe(F.col(f"_v_{f}"))
            if self.model_col:
                cond = cond & (F.col(self.model_col) == F.col(f"_k_{f}"))
            out = out.join(lookup, cond, "left").drop(f"_v_{f}", *([f"_k_{f}"] if self.model_col else []))
        return out

    def with_counts(self, df: DataFrame) -> DataFrame:
        """``df`` with the counts that ``value_evidence`` reads."""
        return self._attach_counts(df)

    def value_evidence(self, label, class_n: int) -> Column:
        """The log score of one class without its prior, for rows of ``with_counts``."""
        return self._score_of(F.lit(label).cast(self.label_type), F.lit(float(class_n)), F.lit(0.0))

    def _class_score(self, label, class_n: int) -> Column:
        return self._score_of(F.lit(label).cast(self.label_type), F.lit(float(class_n)), F.lit(math.log(class_n)))

    def _score_of(self, label: Column, class_n: Column, log_class_n: Column) -> Column:
        total = log_class_n
        for f in self.features:
            n = F.try_element_at(F.col(f"_m_{f}"), label)
            term = F.when(F.coalesce(n, F.lit(0)) > 0, F.log(n / class_n)).otherwise(F.lit(NEG_INF))
            total = total + term
        return total

    def _with_class_lists(self, df: DataFrame) -> DataFrame:
        """Each row with its model's classes as (label, class_n, ln class_n)."""
        lists = self.class_lists.withColumnRenamed(self.model_col or "_one", "_model")
        of_row = F.col(self.model_col) if self.model_col else F.lit(0)
        return df.join(lists, of_row == F.col("_model"), "left").select(*df.columns, "_classes")

    def _array_score(self, c: Column) -> Column:
        return self._score_of(c["label"], c["class_n"], c["log_class_n"])

    def _per_model(self, build) -> Column:
        if not self.model_col:
            (key,) = self.classes.keys()
            return build(key)
        expr = None
        for key in self.classes:
            cond = F.col(self.model_col) == F.lit(key).cast(self.model_type)
            expr = F.when(cond, build(key)) if expr is None else expr.when(cond, build(key))
        return expr

    def scores(self, df: DataFrame, id_col: str) -> DataFrame:
        """(id, [model], label, log_score) for every row and class of its model."""
        keep = [id_col] + ([self.model_col] if self.model_col else [])
        attached = self._attach_counts(df)
        if self.class_lists is not None:
            listed = self._with_class_lists(attached)
            structs_all = F.transform(
                "_classes", lambda c: F.struct(c["label"].alias("label"), self._array_score(c).alias("log_score"))
            )
            exploded = listed.select(*keep, F.explode(structs_all).alias("s"))
            return exploded.select(*keep, "s.label", "s.log_score")

        def structs(key):
            return F.array(
                *[
                    F.struct(F.lit(lab).cast(self.label_type).alias("label"), self._class_score(lab, n).alias("log_score"))
                    for lab, n in self.classes[key]
                ]
            )

        exploded = attached.select(*keep, F.explode(self._per_model(structs)).alias("s"))
        return exploded.select(*keep, "s.label", "s.log_score")

    def predict(self, df: DataFrame, out: str = "prediction", digits: int = 9) -> DataFrame:
        """Input rows plus the class with the highest log score rounded to ``digits``; ties to the smallest label."""
        attached = self._attach_counts(df)
        extra = [c for c in attached.columns if c.startswith("_m_")]
        if self.class_lists is not None:
            listed = self._with_class_lists(attached)
            ranked_all = F.transform(
                "_classes",
                lambda c: F.struct((-F.round(self._array_score(c), digits)).alias("neg_score"), c["label"].alias("label")),
            )
            return listed.withColumn(out, F.array_min(ranked_all)["label"]).drop(*extra, "_classes")

        def best(key):
            ranked = F.array(
                *[
                    F.struct(
                        (-F.round(self._class_score(lab, n), digits)).alias("neg_score"),
                        F.lit(lab).cast(self.label_type).alias("label"),
                    )
                    for lab, n in self.classes[key]
                ]
            )
            return F.array_min(ranked)["label"]

        return attached.withColumn(out, self._per_model(best)).drop(*extra)


def category_counts(df: DataFrame, features: Sequence[str], label: str, keys: Sequence[str] = ()) -> DataFrame:
    """([keys], label, feature, value, n): rows per class, attribute and value, null values included."""
    kv = F.explode(
        F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features])
    )
    long = df.select(*keys, F.col(label).alias("label"), kv.alias("kv")).select(*keys, "label", "kv.feature", "kv.value")
    return long.groupBy(*keys, "label", "feature", "value").agg(F.count(F.lit(1)).alias("n"))


def fit_categorical(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    model_col: str | None = None,
) -> CategoricalModel:
    """Count table of one model, or one per ``model_col`` value; rows must have a label."""
    features = tuple(features)
    keys = [model_col] if model_col else []
    counts = written(category_counts(df, features, label, keys), "category-counts")
    # Every row carries exactly one value of each attribute, so a class's
    # size is the sum of its counts over any one attribute.
    sizes = counts.where(F.col("feature") == features[0]).groupBy(*keys, "label").agg(F.sum("n").alias("class_n"))
    rows = sizes.limit(IN_ROW_PAIRS + 1).collect()
    if not rows:
        raise ValueError("no training rows")
    with_sizes = counts.join(sizes, [*keys, "label"], "inner")
    label_type = counts.schema["label"].dataType
    model_type = counts.schema[model_col].dataType if model_col else None
    if len(rows) > IN_ROW_PAIRS:
        entry = F.struct("label", F.col("class_n").cast("double").alias("class_n"), F.log("class_n").alias("log_class_n"))
        lists = sizes.groupBy(F.col(model_col) if model_col else F.lit(0).alias("_one")).agg(F.sort_array(F.collect_list(entry)).alias("_classes"))
        return CategoricalModel(with_sizes, features, {}, label_type, model_col, model_type, written(lists, "class-lists"))
    classes: dict = {}
    for r in rows:
        classes.setdefault(r[model_col] if model_col else None, []).append((r["label"], int(r["class_n"])))
    classes = {k: tuple(sorted(v, key=lambda x: x[0])) for k, v in classes.items()}
    return CategoricalModel(with_sizes, features, classes, label_type, model_col, model_type)
