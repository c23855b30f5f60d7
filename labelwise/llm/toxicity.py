"""Toxicity scores from a subsequence string kernel.

Two words are similar when they share letters in the same order, close
together: every common subsequence of ``ORDER`` letters counts, discounted by
``DECAY`` for each letter it spans, so "idiot", "i.d.i.o.t" and "idxiot" stay
alike.  A word's length has no say: the kernel is divided by the word's own norm.  A
support vector machine on it separates insults from other words; frequent
insults are also learned in the disguises that people give them.  Its kernel is approximated by the Nystroem method: a word is described
by its similarity to a few landmark words.  Since the kernel is a sum over
subsequences, the fitted machine collapses into one weight per subsequence, and
scoring costs the same for any number of landmarks.

A document's score follows from its worst word and from the share of its words
that the machine takes for insults: some insults are never harmless, others are
only toxic when they pile up.  Labelled documents teach this.  Words of clean
documents are harmless; a word of a toxic document is an insult if it has a run of
letters that is far more frequent in toxic documents than in clean ones, and common
there or beyond chance.  Words are judged one by one, so toxic phrases made of harmless words are
not found.  Copies of a document count once there.  The fit sees at most ``SAMPLE``
documents of either label.

Letters are compared without case or accents, other characters only widen the
gap between letters, and single letters set apart by spaces form one word.
Letters of other scripts are mapped to a-z, those of scripts with thousands of
characters to two letters each.  Words count from three letters on.
Whole texts are scored.  Null, empty and letterless texts score as a text of
harmless words; other columns pass by untouched.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations
from random import Random
from sys import intern, maxunicode
from unicodedata import category, combining
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.llm.labelled import bounded_sample, key_fold, one_label_each
from labelwise.llm.words import find_words, slices, span_hashes, text_bytes
from labelwise.sources.tables import read_table

SAMPLE = 2500  # most documents of each label that the fit sees
LANDMARKS = 240
ORDER, REACH, DECAY = 4, 7, 0.8  # letters of a subsequence, most characters it may span, discount per character
FOLDS, HELD_OUT, FLAGGED = 4, 2, 0.3
PIECE = 32  # longer words are read in overlapping pieces
RUN, EXCESS = 5, 10  # letters of a run that tells insults, the word's start included; how much more frequent it must be

SHORTEST = ORDER - 1  # letters of a word that, with the mark at its start, has a subsequence
LEAST, COMMON = 6, 0.02  # toxic documents that a telling run is in at least, and the share of them that is enough
CHANCE = 1e-6  # a rarer run tells if mere chance is no more likely than this
DISGUISED = 1000  # most frequent insults that are also learned in disguise
_WIDE = 0x2E80  # from here on, scripts have thousands of characters

_START = 27  # stands before a word's first character, so that the kernel sees where words begin
_SIZE = (_START + 1) ** ORDER
_GAPS = [(0, *rest) for rest in combinations(range(1, REACH), ORDER - 1)]
_LETTER = np.zeros(256, dtype=np.int32)
_LETTER[65:91] = _LETTER[97:123] = np.arange(1, 27)


@cache
def _other_scripts() -> np.ndarray:
    """Two bytes for every character: letters for a letter, a full stop for a sign, 0 for nothing."""
    out = np.zeros((maxunicode + 1, 2), dtype=np.uint8)
    out[:, 0] = ord(".")
    for code in range(128, maxunicode + 1):
        kind = category(chr(code))[0]
        if combining(chr(code)):
            out[code] = 0
        elif kind in "LM":  # vowel signs are marks
            out[code] = 97 + code % 26, 97 + code // 26 % 26 if code >= _WIDE else 0
    return out


def latin_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts in ASCII, without capitals or accents, as bytes and each text's offset."""
    data, bounds = text_bytes(pc.utf8_normalize(pc.utf8_lower(pc.fill_null(texts, "")), form="NFKD"))
    at = np.flatnonzero(data >= 0xC0)  # first bytes of all characters outside ASCII
    if not len(at):
        return data, bounds
    code, size = data[at].astype(np.int64), 2 + (data[at] >= 0xE0) + (data[at] >= 0xF0)
    code &= 0x7F >> size
    for more in range(1, 4):
        longer = size > more
        code[longer] = code[longer] << 6 | data[at[longer] + more] & 0x3F
    out, letters = np.where(data < 128, data, 0), _other_scripts()[code]
    out[at], out[at + 1] = letters[:, 0], letters[:, 1]
    kept = (out > 0) | (data == 0)
    return out[kept], np.append(0, np.cumsum(kept))[bounds]


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts in plain letters, start and end of every word and piece, and the text each belongs to."""
    words = find_words(*latin_letters(texts))
    starts, ends, text = words.starts, words.ends, words.text_of_word()
    single = (ends - starts == 1) & (_LETTER[words.data[starts]] > 0)
    run_starts = np.flatnonzero(single & ~np.append(False, single[:-1] & (text[1:] == text[:-1]))[: len(single)])
    run_ends = np.flatnonzero(single & ~np.append(single[1:] & (text[1:] == text[:-1]), False)[: len(single)])
    spelled = run_ends - run_starts >= SHORTEST - 1
    starts = np.concatenate([starts, starts[run_starts[spelled]]])
    ends = np.concatenate([ends, ends[run_ends[spelled]]])
    text = np.concatenate([text, text[run_starts[spelled]]])
    pieces = np.maximum(1, -(-(ends - starts - REACH) // (PIECE - REACH)))
    first = np.repeat(starts, pieces) + (PIECE - REACH) * (
        np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    )
    return words.data, first, np.minimum(first + PIECE, np.repeat(ends, pieces)), np.repeat(text, pieces)


def subsequences(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For words of about equal length: rows of word indices, subsequence codes (0: none) and their common discount."""
    width = int((ends - starts).max(initial=0)) + 1
    at = starts[:, None] + np.arange(-1, width + REACH - 1)
    letters = np.where(at < ends[:, None], _LETTER[data[np.clip(at, 0, len(data) - 1)]], 0)
    letters[:, 0] = _START
    for gaps in _GAPS:
        code, whole = np.zeros((len(starts), width), dtype=np.int32), np.ones((len(starts), width), dtype=bool)
        for gap in gaps:
            part = letters[:, gap : gap + width]
            code = code * (_START + 1) + part
            whole &= part > 0
        yield code, whole, DECAY ** (gaps[-1] + 1)


@dataclass
class InsultModel:
    """One weight per letter subsequence, an offset, and what makes a document toxic."""

    weights: np.ndarray
    offset: float
    scale: tuple[float, ...] = (-1.0, 1.0, 0.0)

    def margins(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Signed distance of each word from the boundary; positive for insults."""
        out, length = np.full(len(starts), self.offset), ends - starts
        for low, high in ((SHORTEST, 6), (7, 10), (11, 16), (17, PIECE)):
            chosen = np.flatnonzero((length >= low) & (length <= high))
            for some in np.array_split(chosen, len(chosen) // 20_000 + 1):
                total, square = np.zeros(len(some)), np.full(len(some), 1e-9)
                for code, whole, discount in subsequences(data, starts[some], ends[some]):
                    total += discount * (self.weights[code] * whole).sum(axis=1)
                    square += discount**2 * whole.sum(axis=1)
                out[some] += total / np.sqrt(square)
        return out

    def probability(self, margins: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
        """Probability that each of ``texts`` documents is toxic, from its words' margins."""
        return 1 / (1 + np.exp(-np.clip(evidence(margins, text, texts) @ np.array(self.scale), -30, 30)))


class _Remembered:
    """Margins of words met before, by word hash: each slot keeps the latest word."""

    def __init__(self, model: InsultModel, bits: int = 20) -> None:
        self.model, self.mask = model, np.uint64((1 << bits) - 1)
        self.keys, self.values = np.zeros(1 << bits, dtype=np.uint64), np.zeros(1 << bits, dtype=np.float32)

    def margins(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        keys = span_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends)
        slot = keys & self.mask
        out, known = self.values[slot], self.keys[slot] == keys
        new = np.flatnonzero(~known)
        _, once, back = np.unique(keys[new], return_index=True, return_inverse=True)
        fresh = self.model.margins(data, starts[new[once]], ends[new[once]]).astype(np.float32)
        out[new] = fresh[back]
        self.keys[slot[new]], self.values[slot[new]] = keys[new], out[new]
        return out


def evidence(margins: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Per document: 1, the largest margin of its words (-1 without words) and the share of insults among them."""
    top = np.full(texts, -2.0)
    np.maximum.at(top, text, margins)
    insults = np.bincount(text, weights=np.clip(margins, 0, 1), minlength=texts)  # doubtful words count in part
    words = np.bincount(text, minlength=texts)
    return np.column_stack([np.ones(texts), np.where(words > 0, np.clip(top, -2, 2), -1), np.log1p(100 * insults / (words + 10))])


def _joined(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, bounds = text_bytes(pa.array(words, pa.string()))
    return data, bounds[:-1], bounds[1:]


def _landmark_similarity(words: list[str], table: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Kernel of each word with each landmark; ``table`` has the landmarks' subsequence weights by ``column``."""
    data, starts, ends = _joined(words)
    out = np.zeros((len(words), table.shape[1]), dtype=np.float32)
    order = np.argsort(ends - starts, kind="stable")
    for some in np.array_split(order, len(order) // 1000 + 1):
        square = np.full(len(some), 1e-9)
        for code, whole, discount in subsequences(data, starts[some], ends[some]):
            out[some] += discount * table[np.where(whole, column[code], 0)].sum(axis=1)
            square += discount**2 * whole.sum(axis=1)
        out[some] /= np.sqrt(square)[:, None]
    return out


def _squared_hinge(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; the last weight is the offset."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge, w = np.eye(x.shape[1]) * penalty, np.zeros(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(20):
        active = y * (x @ w) < 1
        xa = x[active] * weight[active][:, None]
        new = np.linalg.solve(xa.T @ x[active] + ridge, xa.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def without_copies(documents: list[list[str]]) -> list[list[str]]:
    """Leave out copies: documents that share most of their smallest word hashes with one document kept before."""
    holders: dict[int, list[int]] = {}
    kept: list[list[str]] = []
    for words in documents:
        smallest = sorted({crc32(w.encode()) for w in words})[:8]
        shared = Counter(at for h in smallest for at in holders.get(h, ()))
        if max(shared.values(), default=0) <= len(smallest) // 2:
            for h in smallest:
                holders.setdefault(h, []).append(len(kept))
            kept.append(words)
    return kept


def _per_document(words: Iterable[Iterable[str]], documents: int) -> dict[str, float]:
    return {w: n / max(1, documents) for w, n in Counter(w for some in words for w in some).items()}


def telling_runs(toxic: list[list[str]], clean: list[list[str]]) -> set[str]:
    """Runs of ``RUN`` letters that recur in toxic documents, ``EXCESS`` times as often as in clean ones."""
    bad, good = (_per_document((_runs(w) for words in side for w in words), len(side)) for side in (toxic, clean))
    spread, clean_spread = (Counter(run for words in side for run in {r for w in words for r in _runs(w)}) for side in (toxic, clean))
    share = len(toxic) / max(1, len(toxic) + len(clean))
    return {
        run for run, rate in bad.items()
        if spread[run] >= LEAST and rate >= EXCESS * good.get(run, 0.0)
        and (spread[run] >= COMMON * len(toxic) or _chance(spread[run], clean_spread[run], share) <= CHANCE)
    }


def _chance(toxic: int, clean: int, share: float) -> float:
    """Upper bound (Chernoff) of the probability that so many of a run's documents are toxic, as ``share`` of all are."""
    part = toxic / (toxic + clean)
    if part <= share:
        return 1.0
    return (share / part) ** toxic * ((1 - share) / (1 - part)) ** clean if clean else share**toxic


def _runs(word: str) -> list[str]:
    letters = "^" + "".join(c for c in word if "a" <= c <= "z")
    if len(letters) == RUN - 1:
        letters += "$"  # a short word is a run as a whole
    return [letters[i : i + RUN] for i in range(len(letters) - RUN + 1)]


def disguised(words: list[str]) -> list[str]:
    """Each word as people hide it: a letter added, doubled, left out or starred, and all letters set apart."""
    draw = Random(11)
    out = []
    for word in words:
        at = draw.randrange(1, len(word))
        head, tail, other = word[:at], word[at:], draw.choice("abcdefghijklmnopqrstuvwxyz")
        out += [head + other + tail, head + tail[0] + tail, head + "*" + tail[1:], ".".join(word)]
        if len(word) > SHORTEST + 1:
            out.append(head + tail[1:])
    return out


def fit_insults(toxic: list[list[str]], clean: list[list[str]], landmarks: int = LANDMARKS, rounds: int = 4) -> InsultModel:
    """Fit to the distinct words of toxic and of clean documents."""
    telling = telling_runs(without_copies(toxic), without_copies(clean))
    bad, good = _per_document(toxic, len(toxic)), _per_document(clean, len(clean))
    insulting = {w for w, rate in bad.items() if rate >= EXCESS * good.get(w, 0.0) and not telling.isdisjoint(_runs(w))}
    harmless = Counter(w for words in clean for w in words if w not in insulting)
    insults = Counter(w for words in toxic for w in words if w in insulting)
    if not insults or not harmless:
        return InsultModel(np.zeros(_SIZE, dtype=np.float32), -1.0)  # nothing tells the labels apart
    common = [w for w, _ in sorted(harmless.items(), key=lambda x: (-x[1], x[0]))]
    typical = [w for w, _ in sorted(insults.items(), key=lambda x: (-x[1], x[0]))]
    marks = typical[: landmarks * 2 // 3] + common[: landmarks // 3]

    # The landmarks' own subsequences, as columns 1, 2, ... of a table; column 0 stands for all others.
    data, starts, ends = _joined(marks)
    codes: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for code, whole, discount in subsequences(data, starts, ends):
        row, place = np.nonzero(whole)
        codes.append((row, code[row, place], np.full(len(row), discount)))
    rows, used, values = (np.concatenate(x) for x in zip(*codes))
    kinds, place = np.unique(used, return_inverse=True)
    column = np.zeros(_SIZE, dtype=np.int32)
    column[kinds] = np.arange(1, len(kinds) + 1)
    table = np.zeros((len(kinds) + 1, len(marks)), dtype=np.float32)
    np.add.at(table, (place + 1, rows), values)
    table /= np.sqrt((table**2).sum(axis=0)) + 1e-9

    # Nystroem map: kernel with the landmarks times the inverse root of the landmarks' own kernel.
    values, vectors = np.linalg.eigh((table.T @ table).astype(np.float64))
    strong = values > 1e-4 * values[-1]
    root = vectors[:, strong] / np.sqrt(values[strong])

    rng = np.random.default_rng(7)
    against = list(dict.fromkeys([*common[:4000], *(common[i] for i in rng.integers(0, len(common), 8000))]))
    chosen = typical[:6000]
    often = np.sqrt([insults[w] for w in chosen])
    everything = _joined(common)
    hidden = [w for w in dict.fromkeys(disguised([w for w in chosen[:DISGUISED] if w.isalpha()])) if w not in harmless]
    positive = _landmark_similarity([*chosen, *hidden], table, column) @ root
    strength = np.concatenate([often / often.sum(), np.full(len(hidden), 1 / max(1, len(hidden)))])
    for _ in range(rounds):
        negative = _landmark_similarity(against, table, column) @ root
        w = _squared_hinge(
            np.vstack([positive, negative]),
            np.repeat([1.0, -1.0], [len(positive), len(against)]),
            np.concatenate([strength * len(against) / 4, np.ones(len(against))]),
            penalty=1.0,
        )
        weights = np.zeros(_SIZE, dtype=np.float32)
        weights[kinds] = table[1:] @ (root @ w[:-1])
        model = InsultModel(weights, float(w[-1]))
        harm = model.margins(*everything)
        against = list(dict.fromkeys([*against, *(common[i] for i in np.argsort(-harm)[:4000] if harm[i] > -1)]))  # near misses
    margin_of = dict(zip(common, harm))
    others = sorted({w for words in [*toxic, *clean] for w in words} - margin_of.keys())
    margin_of.update(zip(others, model.margins(*_joined(others))))
    both = [*toxic, *clean]
    margins = np.array([margin_of[w] for words in both for w in words])
    seen = evidence(margins, np.repeat(np.arange(len(both)), [len(words) for words in both]), len(both))
    model.scale = _document_scale(seen, np.repeat([1.0, 0.0], [len(toxic), len(clean)]))
    return model


def _document_scale(x: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic regression of the label on the evidence, with targets softened by the number of examples."""
    n = toxic.sum()
    target = np.where(toxic > 0, (n + 1) / (n + 2), 1 / (len(toxic) - n + 2))
    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)), x.T @ (p - target) + 0.01 * w)
        w = w - step * min(1.0, 2 / (np.abs(step).max() + 1e-9))
    return tuple(w.tolist())


def _long_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "_text"):
            data, starts, ends, text = word_spans(part.column("_text"))
            raw = data.tobytes()
            found: list[list[str]] = [[] for _ in range(part.num_rows)]
            for t, a, b in zip(text.tolist(), starts.tolist(), ends.tolist()):
                if b - a >= SHORTEST:
                    found[t].append(raw[a:b].decode("ascii"))
            yield pa.record_batch([part.column("_label"), pa.array(found, pa.list_(pa.string()))], names=["_label", "words"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, sample: int = SAMPLE) -> InsultModel:
    """Fit on a bounded sample of the documents that ``labels`` names."""
    chosen = bounded_sample(one_label_each(labels, key, label), key, label, sample)
    known = docs.join(chosen, key).select(F.col(label).cast("int").alias("_label"), F.col(text).alias("_text"))
    words = {1: [], 0: []}
    for row in known.mapInArrow(_long_words, "_label int, words array<string>").toLocalIterator():  # one partition at a time
        words[row["_label"]].append([intern(w) for w in row["words"]])  # documents share most words
    return fit_insults(words[1], words[0])


def score_toxicity(docs: DataFrame, model: InsultModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add each document's probability of being toxic to all its columns; a column called ``name`` is replaced."""
    docs = docs.drop(name)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _Remembered(model)
        for batch in batches:
            for part in slices(batch, text):
                data, starts, ends, of = word_spans(part.column(part.schema.get_field_index(text)))
                long = ends - starts >= SHORTEST
                score = model.probability(memory.margins(data, starts[long], ends[long]), of[long], part.num_rows)
                yield pa.record_batch([*part.columns, pa.array(score, pa.float64())], names=[*part.schema.names, name])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(scored, f"{fields}, `{name}` double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of the documents table; a quarter of the labels is held out for testing."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.where(key_fold("doc_id", FOLDS) != HELD_OUT), "doc_id", "text", "toxic")
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (key_fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= FLAGGED).cast("int").alias("predicted"),
    )
