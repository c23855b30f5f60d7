"""Quality rules whose cut-offs provably reject few good documents.

A rule rejects a document when a measure of its text exceeds a cut-off.  Labelled
documents choose the cut-offs, separately for each stratum (say, language).  In
one stratum, rule after rule is added, its cut-offs from the loosest to the strictest:
the hypothesis "this cut-off and those of the rules before it together reject more than
``max_false_rejection`` of good documents" must be refused by an exact binomial
test before the next one is tried.  The error level is divided by the number of strata and rules, so with
probability ``1 - error`` no stratum loses more good documents than its limit to all rules together.  Among the
proven cut-offs the one with the best balance of rejected bad and kept good
documents is used; a stratum with too few labels gets no cut-off and keeps all.

Null and empty texts have no words and fail the base rule.  Rows of any number
and repetition are judged one by one; a null stratum is a stratum of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.llm.arrays import covered, repeats, sums
from labelwise.llm.labelled import one_label_each
from labelwise.llm.words import mix, span_hashes, word_batches
from labelwise.session import materialise
from labelwise.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Cut-offs tried: multiples of 1 / STEPS from 1 down to 0.
STEPS = 100

_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_CONTINUES = (np.arange(256) & 0xC0) == 0x80
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, words in word_batches(batches, "_text"):
        data, bounds, n = words.data, words.bounds, len(words.starts)
        text_of_word = words.text_of_word()
        in_words = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum(~_CONTINUES[data], out=in_words[1:])
        chars = sums(in_words[words.ends] - in_words[words.starts], words.first)

        line_starts, line_ends, line_first = words.lines()
        text_of_line = np.repeat(np.arange(part.num_rows), np.diff(line_first))
        lines = span_hashes(data.astype(np.uint64) + np.uint64(1), line_starts, line_ends)
        _, again = repeats(mix(lines + text_of_line.astype(np.uint64)))

        at = words.ngram_starts(WINDOW)
        windows = span_hashes(words.hashes(), at, at + WINDOW)
        often, _ = repeats(mix(windows + text_of_word[at].astype(np.uint64)))
        repeated = covered(at[often], WINDOW, n)

        counts = {
            "n_words": np.diff(words.first),
            "word_chars": chars,
            "n_symbols": sums(_SYMBOL[data], bounds),
            "n_dup_lines": sums(again, line_first),
            "n_repeat_words": sums(repeated, words.first),
            "n_lines": np.diff(line_first),
        }
        kept = [part.column(c) for c in ("_id", "_stratum")]
        yield pa.record_batch(
            [*kept, *(pa.array(counts[c], type=pa.int64()) for c in _COUNTS)], names=["_id", "_stratum", *_COUNTS]
        )


def text_counts(docs: DataFrame, key: str, text: str, stratum: str) -> DataFrame:
    """Per row: ``_id``, ``_stratum`` (as text) and the counts the rules use."""
    rows = docs.select(
        F.col(key).alias("_id"), F.col(stratum).cast("string").alias("_stratum"), F.col(text).alias("_text")
    )
    id_type = rows.schema["_id"].dataType.simpleString()
    return rows.mapInArrow(_measure, f"_id {id_type}, _stratum string, " + ", ".join(f"{c} long" for c in _COUNTS))


def measures() -> dict[str, Column]:
    """What the rules look at; each lies between 0 and 1 and is high in bad text."""
    share = lambda part, whole: F.least(F.lit(1.0), F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0)))
    return {
        "symbols": share("n_symbols", "n_words"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
    }


def binomial_tail(errors: int, trials: int, rate: float) -> float:
    """P(at most ``errors`` errors in ``trials``) at an error ``rate``, exactly; 1 when errors reach the mean."""
    if errors >= trials * rate:
        return 1.0
    log_term = (
        math.lgamma(trials + 1) - math.lgamma(errors + 1) - math.lgamma(trials - errors + 1)
        + errors * math.log(rate) + (trials - errors) * math.log1p(-rate)
    )
    term = total = 1.0
    for i in range(errors, 0, -1):  # terms fall at least geometrically below the mean
        term *= i * (1 - rate) / ((trials - i + 1) * rate)
        total += term
        if term < total * 1e-16:
            break
    return math.exp(log_term) * total


def choose_cutoff(
    good: np.ndarray, bad: np.ndarray, max_false_rejection: float, level: float, lost: int = 0
) -> float | None:
    """The cut-off for one rule from counts of good and bad documents per step of its measure.

    ``good[i]`` counts good documents whose measure lies above ``(i - 1) / STEPS``
    and at most at ``i / STEPS``; ``lost`` more good documents are rejected by
    other rules.  Returns None when no cut-off is proven.
    """
    trials, best, chosen = int(good.sum()) + lost, 0, None
    for step in range(STEPS - 1, -1, -1):
        false, true = int(good[step + 1 :].sum()), int(bad[step + 1 :].sum())
        if trials == 0 or binomial_tail(lost + false, trials, max_false_rejection) > level:
            break
        if true - 10 * false > best:  # a lost good document weighs as much as ten kept bad ones
            best, chosen = true - 10 * false, step / STEPS
    return chosen


def choose_cutoffs(
    steps: np.ndarray, good: np.ndarray, count: np.ndarray, max_false_rejection: float, level: float
) -> list[float | None]:
    """One cut-off per rule from counted documents: the step of each rule's measure (by column) and whether they are good."""
    kept, lost, chosen = np.ones(len(steps), dtype=bool), 0, []
    for step in steps.T:
        sides = (np.bincount(step[kept & side], weights=count[kept & side], minlength=STEPS + 1) for side in (good, ~good))
        cutoff = choose_cutoff(*sides, max_false_rejection, level, lost)
        chosen.append(cutoff)
        if cutoff is not None:
            kept &= step <= round(cutoff * STEPS)
            lost = int(count[good & ~kept].sum())
    return chosen


def fit_cutoffs(counted: DataFrame, labels: DataFrame, key: str, label: str, max_false_rejection: float, error: float) -> DataFrame:
    """Cut-offs per stratum, one column per rule, from all labelled documents.

    A stratum's documents arrive counted by their steps, so their number is bounded by the steps' combinations.
    """
    names = list(measures())
    known = one_label_each(labels, key, label).select(F.col(key).alias("_id"), F.col(label).alias("_good"))
    histogram = materialise(
        counted.join(known, "_id")
        .groupBy("_stratum", (F.col("_good") == 1).alias("_good"), *[F.ceil(m * STEPS).cast("int").alias(n) for n, m in measures().items()])
        .count()
    )
    strata = histogram.select("_stratum").distinct().count()
    level = error / max(1, strata * len(names))

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        chosen = choose_cutoffs(
            group[names].to_numpy(), group["_good"].to_numpy(dtype=bool), group["count"].to_numpy(), max_false_rejection, level
        )
        cutoffs = pd.DataFrame([chosen], columns=names, dtype="float64")
        return cutoffs.assign(_stratum=group["_stratum"].iloc[0])

    return histogram.groupBy("_stratum").applyInPandas(choose, ", ".join(f"{n} double" for n in names) + ", _stratum string")


def apply_rules(
    docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", stratum: str = "lang",
    label: str = "quality", max_false_rejection: float = 0.02, error: float = 0.05,
) -> DataFrame:
    """One verdict per row of ``docs``: its counts, ``base_failed`` and ``kept``.

    The base rule refuses texts with fewer than ten words or with over a fifth
    of their words in repeated five-word windows.
    """
    counted = materialise(text_counts(docs, key, text, stratum))
    cutoffs = fit_cutoffs(counted, labels, key, label, max_false_rejection, error)
    cutoffs = cutoffs.withColumnRenamed("_stratum", "_of")
    judged = counted.join(cutoffs, F.col("_stratum").eqNullSafe(F.col("_of")), "left")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    rejected = F.lit(False)
    for name, measure in measures().items():
        rejected = rejected | F.coalesce(F.ceil(measure * STEPS) / STEPS > F.col(name), F.lit(False))
    return judged.select(
        F.col("_id").alias(key), *_COUNTS[:5], base_failed.alias("base_failed"), (~base_failed & ~rejected).alias("kept")
    )


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the documents table with cut-offs proven per language on the labelled documents."""
    return apply_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
