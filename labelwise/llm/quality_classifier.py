"""Document quality from a linear-chain conditional random field over lines.

The chain labels every line of a text good or bad.  A line is described by its
own measures (length, symbols, digits, capitals, repetition, punctuation) and
those of the lines before and after it, and neighbouring labels influence each
other.  Forward-backward gives each line's probability of being bad; their mean,
weighted by line length, is mapped to the document's score.

Lines of a labelled document inherit its label for the fit.  The fit sees at
most ``SAMPLE`` documents of either label; their line measures are all that
reaches the driver.  Only the text is used, whole.  Null, empty and blank texts
have no line and count as wholly bad; other columns pass by untouched.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.llm.arrays import covered, repeats, sums
from labelwise.llm.labelled import bounded_sample, key_fold, one_label_each
from labelwise.llm.words import Words, find_words, mix, span_hashes, text_bytes, word_batches
from labelwise.sources.tables import read_table

#: Most documents of each label that the fit sees.
SAMPLE = 2500
FOLDS, HELD_OUT = 3, 1

_BYTES = np.arange(256)
_KINDS = {
    "symbols": np.isin(_BYTES, list(b"#*$%&<>@^~=+_{}[]\\/")),
    "bars": _BYTES == ord("|"),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "capitals": (_BYTES >= 65) & (_BYTES <= 90),
    "stops": np.isin(_BYTES, list(b".,;:!?")),
}
_ENDS = np.isin(_BYTES, list(b".!?"))


def line_measures(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of each line with its neighbours', line lengths in bytes, and each text's first line."""
    starts, ends, first = words.lines()
    n = len(starts)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    a, b = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    n_words, n_bytes = (b - a).astype(np.float64), (ends - starts).astype(np.float64)
    within = lambda flags: _between(flags, starts, ends)
    by_word = lambda flags: _between(flags, a, b)
    hashes = words.hashes()
    text_of_word = words.text_of_word()
    adjacent = np.zeros(len(hashes), dtype=bool)
    adjacent[1:] = (hashes[1:] == hashes[:-1]) & (text_of_word[1:] == text_of_word[:-1])
    at = words.ngram_starts(5)
    often, _ = repeats(mix(span_hashes(hashes, at, at + 5) + text_of_word[at].astype(np.uint64)))
    looped = covered(at[often], 5, len(hashes))
    whole = span_hashes(hashes, a, b)
    copies, _ = repeats(mix(whole + text.astype(np.uint64)))
    own = np.column_stack(
        [np.minimum(within(kind[words.data]) / n_words, 2.0) for kind in _KINDS.values()]
        + [
            np.log1p(n_words) / 5,
            n_words < 4,
            n_words < 10,
            np.minimum(n_bytes / n_words / 10, 3.0),
            by_word(adjacent) / n_words,
            by_word(looped) / n_words,
            copies,
            _ENDS[words.data[words.ends[b - 1] - 1]] if n else np.empty(0),
            np.ones(n),
        ]
    ).astype(np.float64)
    before, after = np.zeros_like(own), np.zeros_like(own)
    follows = text[1:] == text[:-1]
    before[1:][follows], after[:-1][follows] = own[:-1][follows], own[1:][follows]
    return np.hstack([own, before, after]).astype(np.float32), n_bytes, first


def _between(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return (total[ends] - total[starts]).astype(np.float64)


@dataclass
class LineChain:
    """Weights of the chain: ``emit`` for a bad line, ``move[i, j]`` from label i to j (0 good, 1 bad); then the document scale."""

    emit: np.ndarray
    move: np.ndarray
    scale: tuple[float, float] = (0.0, 1.0)

    def marginals(self, measures: np.ndarray, first: np.ndarray, with_pairs: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being bad and, if asked for, of each pair of labels ending there (zero at first lines)."""
        n, counts = len(measures), np.diff(first)
        bad = 1 / (1 + np.exp(-np.clip(measures @ self.emit, -30, 30)))
        node = np.column_stack([1 - bad, bad]) + 1e-12
        step = np.exp(self.move)
        ahead, behind, pairs = node.copy(), np.ones((n, 2)), np.zeros((n if with_pairs else 0, 2, 2))
        order = np.argsort(-counts, kind="stable")
        starts, longest = first[:-1][order], counts[order]
        # Line t of every text that has one, for t = 1, 2, ...: all texts advance together.
        at = [starts[: np.searchsorted(-longest, -t)] + t for t in range(1, longest[0] if len(longest) else 0)]
        for here in at:
            value = (ahead[here - 1] @ step) * node[here]
            ahead[here] = value / value.sum(axis=1, keepdims=True)
        for here in reversed(at):
            value = (behind[here] * node[here]) @ step.T
            behind[here - 1] = value / value.sum(axis=1, keepdims=True)
        if with_pairs and at:
            here = np.concatenate(at)
            joint = ahead[here - 1][:, :, None] * step * (node[here] * behind[here])[:, None, :]
            pairs[here] = joint / joint.sum(axis=(1, 2), keepdims=True)
        both = ahead * behind
        return both[:, 1] / both.sum(axis=1), pairs

    def bad_share(self, measures: np.ndarray, n_bytes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Length-weighted mean of the line probabilities of each text; 1 for a text without lines."""
        bad, _ = self.marginals(measures, first)
        length = sums(n_bytes, first)
        return np.where(length > 0, sums(bad * n_bytes, first) / np.maximum(length, 1), 1.0)

    def score(self, share: np.ndarray) -> np.ndarray:
        """Probability that a document is good."""
        return 1 / (1 + np.exp(-np.clip(self.scale[0] - self.scale[1] * share, -30, 30)))


def _descend(gradient, values: np.ndarray, rounds: int, rate: float = 0.1) -> np.ndarray:
    """Minimise by gradient steps with per-coordinate adaptive rates."""
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for t in range(1, rounds + 1):
        g = gradient(values)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        values = values - rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return values


def fit_chain(measures: np.ndarray, n_bytes: np.ndarray, first: np.ndarray, good: np.ndarray, rounds: int = 150) -> LineChain:
    """Fit the chain to texts whose lines carry their document's label, then the document scale."""
    width, counts = measures.shape[1], np.diff(first)
    bad = np.repeat(1.0 - good, counts)
    weight = 1 / np.repeat(np.maximum(counts, 1), counts)  # every document counts alike
    total = max(1, len(good))
    inner = np.ones(len(measures), dtype=bool)
    inner[first[:-1][counts > 0]] = False

    def gradient(w: np.ndarray) -> np.ndarray:
        chance, pairs = LineChain(w[:width], w[width:].reshape(2, 2)).marginals(measures, first, with_pairs=True)
        emit = measures.T @ ((chance - bad) * weight)
        move = (pairs * weight[:, None, None]).sum(axis=0)
        move[0, 0] -= ((1 - bad) * weight)[inner].sum()
        move[1, 1] -= (bad * weight)[inner].sum()
        return np.concatenate([emit, move.ravel()]) / total + 1e-4 * w

    w = _descend(gradient, np.zeros(width + 4), rounds)
    chain = LineChain(w[:width], w[width:].reshape(2, 2))
    share = chain.bad_share(measures, n_bytes, first)

    def slope(v: np.ndarray) -> np.ndarray:
        miss = 1 / (1 + np.exp(-np.clip(v[0] - v[1] * share, -30, 30))) - good
        return np.array([miss.mean(), -(miss * share).mean()]) + 1e-4 * v

    chain.scale = tuple(_descend(slope, np.array([3.0, 6.0]), 400))
    return chain


def _sampled_measures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, words in word_batches(batches, "_text"):
        measures, n_bytes, first = line_measures(words)
        packed = [(measures[a:b].tobytes(), n_bytes[a:b].tobytes()) for a, b in zip(first, first[1:])]
        yield pa.record_batch(
            [part.column("_good"), pa.array([m for m, _ in packed], pa.binary()), pa.array([n for _, n in packed], pa.binary())],
            names=["_good", "measures", "n_bytes"],
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, sample: int = SAMPLE, needs_labels: bool = True
) -> LineChain:
    """Fit on a bounded sample of the documents that ``labels`` names.

    Without any, raise an error or, if ``needs_labels`` is false, score every text 0.5.
    """
    chosen = bounded_sample(one_label_each(labels, key, label), key, label, sample)
    known = docs.join(chosen, key).select(F.col(label).cast("int").alias("_good"), F.col(text).alias("_text"))
    rows = known.mapInArrow(_sampled_measures, "_good int, measures binary, n_bytes binary").collect()
    if not rows:
        if needs_labels:
            raise ValueError("no labelled documents to learn from")
        width = line_measures(find_words(*text_bytes(pa.array([], pa.string()))))[0].shape[1]
        return LineChain(np.zeros(width), np.zeros((2, 2)), (0.0, 0.0))
    n_bytes = [np.frombuffer(r["n_bytes"], dtype=np.float64) for r in rows]
    first = np.concatenate([[0], np.cumsum([len(n) for n in n_bytes])])
    measures = np.frombuffer(b"".join(r["measures"] for r in rows), dtype=np.float32)
    return fit_chain(
        measures.reshape(first[-1], -1), np.concatenate(n_bytes), first, np.array([r["_good"] for r in rows], dtype=np.float64)
    )


def score_quality(docs: DataFrame, chain: LineChain, text: str = "text", name: str = "score") -> DataFrame:
    """Add each document's probability of being good to all its columns; a column called ``name`` is replaced."""
    docs = docs.drop(name)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in word_batches(batches, text):
            score = chain.score(chain.bad_share(*line_measures(words)))
            yield pa.record_batch([*part.columns, pa.array(score, pa.float64())], names=[*part.schema.names, name])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(scored, f"{fields}, `{name}` double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the documents table; a third of the labels is held out for testing."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    chain = fit_quality(docs, labels.where(key_fold("doc_id", FOLDS) != HELD_OUT), "doc_id", "text", "quality", needs_labels=False)
    return score_quality(docs.select("doc_id", "text"), chain).select(
        "doc_id",
        (key_fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
