"""Words that repeat with a fixed period, such as a phrase pasted over and over.

A run is a stretch of words with smallest period q: words q apart are equal, the
stretch has at least ``LEAST_REPEATS`` periods and ``LEAST_WORDS`` words, and no
neighbouring word would extend it.

Runs are found by an online dynamic programme over sparse diagonals.  Going
through a text, each word meets its earlier occurrence, and the lag between the
two either lengthens the active match at that lag or starts a new one.  A match
that ends with sufficient length is a run.  A frequent word has very many earlier
occurrences, so occurrences are told apart by their context, the next ``span``
words: at a period of more than half a span and at most a span, a run's words
meet their latest earlier occurrence in the same context exactly one period back,
and every other lag is void.  Spans double until they exceed the text, and texts
in which no context recurs are done at once.  So a text of n words takes about
n log n steps, also when it is one word a million times.

Words are runs of anything but ASCII white space, compared exactly.  Null, empty
and blank texts have no runs.  Rows are judged one by one, whatever their key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelwise.llm.words import Words, mix, span_hashes, word_batches

LEAST_WORDS, LEAST_REPEATS = 24, 3
#: Words of the shortest context: at a period p, a run has max(24, 3p) - p >= 16 words that occur one period earlier.
FIRST_SPAN = 16


def _latest_lags(hashes: np.ndarray, starts: np.ndarray, text: np.ndarray, span: int) -> np.ndarray:
    """How far back each start's next ``span`` words occurred last in the same text; 0 if they did not."""
    keys = mix(span_hashes(hashes, starts, starts + span) + text.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    again = keys[order[1:]] == keys[order[:-1]]
    lags = np.zeros(len(starts), dtype=np.int64)
    lags[order[1:][again]] = starts[order[1:][again]] - starts[order[:-1][again]]
    return lags


def periodic_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of a batch by text, start and period: text, start (word number in the text), length, period."""
    hashes, text_of_word, span = words.hashes(), words.text_of_word(), FIRST_SPAN
    found: list[tuple[np.ndarray, ...]] = []
    starts = words.ngram_starts(span)
    while len(starts):
        text = text_of_word[starts]
        lags = _latest_lags(hashes, starts, text, span)
        # The active lag of each start continues the match of the start before, or begins a new one.
        fits = (lags <= span) & (lags > (span // 2 if span > FIRST_SPAN else 0))
        begins = fits.copy()
        begins[1:] &= ~(fits[:-1] & (lags[1:] == lags[:-1]) & (starts[1:] == starts[:-1] + 1))
        first = np.flatnonzero(begins)
        match = np.add.reduceat(fits, first) if len(first) else first  # starts matched at one lag, without a break
        period, begin = lags[first], starts[first] - lags[first]
        length = match + span - 1 + period
        long = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
        found.append((text[first][long], begin[long], length[long], period[long]))
        # Longer contexts only recur where shorter ones do.
        open_texts = np.zeros(len(words.first) - 1, dtype=bool)
        open_texts[text[lags > 0]] = True
        span *= 2
        room = words.first[text + 1] - starts >= span
        starts = starts[open_texts[text] & room]
    if not found:
        return (np.empty(0, dtype=np.int64),) * 4
    text, begin, length, period = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((period, begin))  # starts count through the batch, so texts stay in order
    return text[order], (begin - words.first[text])[order], length[order], period[order]


def _later_periods(words: Words, text: np.ndarray, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Which words lie in a run, but not in its first period."""
    begin = words.first[text] + start
    size = len(words.starts) + 1
    change = np.bincount(begin + period, minlength=size) - np.bincount(begin + length, minlength=size)
    return np.cumsum(change)[:-1] > 0


def collapse_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with two more columns; columns of these names are replaced.

    ``runs`` lists each text's runs by start and period (word number ``start``,
    ``length`` and ``period`` in words); ``collapsed`` is the text with only the
    first period of every run left, its words joined by single spaces.
    """
    docs = docs.drop(*{runs, collapsed} - {text})
    kept = [c for c in docs.columns if c not in (runs, collapsed)]
    body = "_body"
    while body in kept:
        body += "_"
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias(body))
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in word_batches(batches, body):
            of, *run = periodic_runs(words)
            drop = _later_periods(words, of, *run)
            bounds = np.searchsorted(of, np.arange(part.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(
                pa.array(bounds), pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in run], fields=list(run_type))
            )
            raw, texts = words.data.tobytes(), []
            for i in range(part.num_rows):
                a, b = int(words.first[i]), int(words.first[i + 1])
                if bounds[i] == bounds[i + 1]:  # no run: all words stay
                    texts.append(b" ".join(raw[words.bounds[i] : words.bounds[i + 1]].split()))
                else:
                    left = np.flatnonzero(~drop[a:b]) + a
                    texts.append(b" ".join([raw[x:y] for x, y in zip(words.starts[left].tolist(), words.ends[left].tolist())]))
            yield pa.record_batch(
                [*part.columns[: len(kept)], lists, pa.array(texts, pa.binary()).cast(pa.string())], names=[*kept, runs, collapsed]
            )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]]
    schema = ", ".join([*fields, f"`{runs}` array<struct<start: long, length: long, period: long>>", f"`{collapsed}` string"])
    return rows.mapInArrow(found, schema)
