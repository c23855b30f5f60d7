"""Naive Bayes over measurements and categories together.

Given the class, the Gaussian densities and the category frequencies are
independent, so the log score of a class is its Gaussian score plus the evidence
of its categories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelwise.operators.categorical import fit_categorical
from labelwise.operators.gaussian import GaussianTable, fit_gaussian


def predict_mixed(train: DataFrame, rows: DataFrame, measurements: Sequence[str], categories: Sequence[str], label: str) -> DataFrame:
    """``rows`` with the most probable class as ``prediction``, by a model fitted on ``train``.

    A category value never seen with a class gives that class a score of minus
    infinity; ties, also between such classes, go to the smallest.
    """
    numeric, nominal = fit_gaussian(train, measurements, label), fit_categorical(train, categories, label)
    if isinstance(numeric, GaussianTable):
        raise ValueError("mixed models are meant for few classes")
    ranked = F.array(*[
        F.struct((-(numeric.class_score(None, c) + nominal.value_evidence(c.label, c.n))).alias("neg_score"), F.lit(c.label).alias("label"))
        for c in numeric.models[None]
    ])
    return nominal.with_counts(rows).withColumn("prediction", F.array_min(ranked)["label"]).select(*rows.columns, "prediction")
