"""Greedy choice of features for a Gaussian naive Bayes model."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelwise.operators.gaussian import GaussianModel, fit_gaussian
from labelwise.session import materialise

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _class_terms(model: GaussianModel) -> list[tuple[object, float, list[tuple[str, float, float, float]]]]:
    """Label, log count and feature terms of each class, in order of label."""
    ((key, classes),) = model.models.items()
    return [(c.label, math.log(c.n), model.terms(key, c)) for c in sorted(classes, key=lambda c: c.label)]


def count_correct(rows: DataFrame, candidates: dict[str, GaussianModel], label: str) -> dict[str, int]:
    """How many rows each candidate model predicts correctly, in one pass over the rows."""
    models = {name: _class_terms(model) for name, model in candidates.items()}

    def counted(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            actual = batch[label].to_numpy()
            right = []
            for classes in models.values():
                best, guess = np.full(len(batch), -np.inf), np.full(len(batch), classes[0][0])
                for value, prior, terms in classes:
                    score = np.full(len(batch), prior)
                    for feature, constant, mean, spread in terms:
                        score += constant - (batch[feature].to_numpy(dtype=np.float64) - mean) ** 2 / spread
                    better = score > best  # exact ties stay with the smaller label
                    best[better], guess[better] = score[better], value
                right.append(int((guess == actual).sum()))
            yield pd.DataFrame({"name": list(models), "correct": right})

    counts = rows.mapInPandas(counted, "name string, correct long").groupBy("name").agg(F.sum("correct").alias("correct"))
    return dict.fromkeys(models, 0) | {r["name"]: r["correct"] for r in counts.collect()}


def select_features(train: DataFrame, validation: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """One row per round: the feature that, added to those chosen before, predicts most validation rows correctly.

    Features are independent in the model, so one fit on all of them serves every
    subset, and all candidates of a round are judged in one pass over the
    validation rows.  Ties go to the feature listed first; all features get a round.
    """
    model = fit_gaussian(train, features, label)
    rows = materialise(validation.select(*features, label))
    total = rows.count()
    chosen: list[str] = []
    report = []
    while len(chosen) < len(features):
        left = [f for f in features if f not in chosen]
        right = count_correct(rows, {f: model.only([*chosen, f]) for f in left}, label)
        best = max(left, key=lambda f: right[f])
        chosen.append(best)
        report.append((len(chosen), best, total, right[best], right[best] / total if total else None))
    return train.sparkSession.createDataFrame(report, "round int, feature string, validation_rows long, correct long, accuracy double")
