"""Best-fit packing of tokenised documents into training sequences.

Documents are cut only when longer than a sequence.  The plan is made from the
number of pieces of each length alone, at most ``capacity`` counters, so it is
small whatever the corpus: for every length, from the longest down, one, two or
three shorter lengths that exactly fill the rest of the sequence are looked up
among the lengths still available, and as many sequences as the counts allow
take that pattern.  Lengths left without an exact complement go, longest first,
into the open sequence with the smallest room that holds them.  Pieces are then
numbered within their length, and the number decides sequence and offset.

A null text counts as empty and still yields its end mark.  Repeated rows are
packed as often as they occur.  Nothing but lengths and checksums is shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.llm.numbering import number_within
from labelwise.sources.tables import read_table

CAPACITY = 1024
END = 2
RANKS = "byte_bpe_50k.tiktoken"
END_OF_TEXT = {"<|endoftext|>": 50256}  # the vocabulary's one special token, recognised where a text spells it out
#: How the byte-pair vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from a file of base64 tokens and their ids."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)


#: Runs of white space that the splitting pattern cannot take in one go, by Unicode's list of such characters.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{20000,}")


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a text.  Very long white space, all but its last character, is a piece of its own, as the pattern has it."""
    ids, at = [], 0
    for run in _LONG_SPACE.finditer(text) if len(text) >= 20000 else ():
        end = run.end() - (run.end() < len(text))  # the last character goes with the word after it
        ids += encoding.encode(text[at : run.start()], allowed_special="all")
        ids += encoding._encode_single_piece(text[run.start() : end])
        at = end
    return ids + encoding.encode(text[at:], allowed_special="all")


def token_pieces(docs: DataFrame, ranks_file: str, key: str, text: str, capacity: int, with_ids: bool) -> DataFrame:
    """Pieces of at most ``capacity`` tokens; only the first piece of a document may be shorter than a full one.

    ``ranks_file`` must exist on every worker.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows, numbers, starts, lengths, sums, ids = [], [], [], [], [], []
                for row, body in enumerate(part.column(1).to_pylist()):
                    tokens = np.array([*token_ids(encoding, body or ""), END], dtype="<u4")
                    edges = [0, *range(len(tokens) % capacity or capacity, len(tokens) + 1, capacity)]
                    for number, (start, stop) in enumerate(zip(edges, edges[1:])):
                        piece = tokens[start:stop].tobytes()
                        rows.append(row), numbers.append(number), starts.append(start), lengths.append(stop - start)
                        sums.append(crc32(piece)), ids.append(piece if with_ids else None)
                yield pa.record_batch(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32())]
                    + [pa.array(x, pa.int64()) for x in (starts, lengths, sums)]
                    + [pa.array(ids, pa.binary())],
                    names=[key, "piece", "start", "length", "ids_crc32", "ids"],
                )

    rows = docs.select(F.col(key), F.col(text))
    key_type = rows.schema[0].dataType.simpleString()
    pieces = rows.mapInArrow(cut, f"`{key}` {key_type}, piece int, start long, length long, ids_crc32 long, ids binary")
    return pieces if with_ids else pieces.drop("ids")


def exact_complement(counts: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap``, the longest first; None if there are none."""
    if gap < 1:
        return None
    if counts[gap]:
        return (gap,)

    def pair(total: int, below: int) -> tuple[int, int] | None:
        high = np.arange(min(total - 1, below), (total - 1) // 2, -1)
        fits = high[(counts[high] > 0) & (counts[total - high] > 0) & ((2 * high != total) | (counts[high] > 1))]
        return (int(fits[0]), total - int(fits[0])) if len(fits) else None

    if found := pair(gap, gap):
        return found
    for first in np.flatnonzero(counts[: gap - 1])[::-1]:
        if 3 * first < gap:
            break
        counts[first] -= 1
        rest = pair(gap - int(first), int(first))
        counts[first] += 1
        if rest:
            return (int(first), *rest)
    return None


def plan_patterns(lengths: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequence patterns, as lengths in order of offset, and how many sequences take each."""
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in lengths.items():
        counts[length] = count
    plan: list[tuple[tuple[int, ...], int]] = [((capacity,), int(counts[capacity]))] if counts[capacity] else []
    left: list[tuple[int, int]] = []
    counts[capacity] = 0
    for length in range(capacity - 1, 0, -1):
        while counts[length]:
            counts[length] -= 1
            others = exact_complement(counts, capacity - length)
            counts[length] += 1
            if others is None:
                left.append((length, int(counts[length])))
                counts[length] = 0
                break
            pattern = (length, *others)
            need = {size: pattern.count(size) for size in pattern}
            times = min(int(counts[size]) // n for size, n in need.items())
            for size, n in need.items():
                counts[size] -= times * n
            plan.append((pattern, times))
    return plan + _best_fit(left, capacity)


def _best_fit(left: list[tuple[int, int]], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    rooms: dict[int, list[tuple[tuple[int, ...], int]]] = {capacity: []}
    for length, count in left:  # longest first
        while count:
            room = min((r for r, open_ in rooms.items() if r >= length and open_), default=capacity)
            pattern, available = rooms[room].pop() if rooms[room] else ((), count)
            taken = min(count, available)
            if room == capacity and not pattern:  # new sequences take as many of this length as fit
                each = min(capacity // length, count)
                taken, pattern = count // each, (length,) * (each - 1)
                count -= taken * (each - 1)
                available, room = taken, capacity - length * (each - 1)
            if available > taken:
                rooms[room].append((pattern, available - taken))
            rooms.setdefault(room - length, []).append(((*pattern, length), taken))
            count -= taken
    return [x for open_ in rooms.values() for x in open_]


@dataclass
class Placement:
    """For each length, runs of piece numbers with the sequence of the first and their common offset."""

    keys: np.ndarray  # length and first piece number of a run, sorted
    sequences: np.ndarray
    offsets: np.ndarray

    SHIFT = 50

    @classmethod
    def of(cls, plan: list[tuple[tuple[int, ...], int]]) -> Placement:
        used: dict[int, int] = {}
        runs, sequence = [], 0
        for pattern, times in plan:
            offset = 0
            for length in pattern:
                number = used.get(length, 0)
                runs.append(((length << cls.SHIFT) + number, sequence, offset))
                used[length] = number + times
                offset += length
            sequence += times
        keys, sequences, offsets = zip(*sorted(runs)) if runs else ((), (), ())
        return cls(*(np.array(x, dtype=np.int64) for x in (keys, sequences, offsets)))

    def place(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (lengths << self.SHIFT) + numbers
        run = np.searchsorted(self.keys, key, side="right") - 1
        return self.sequences[run] + key - self.keys[run], self.offsets[run]


def pack(
    docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, with_ids: bool = False
) -> DataFrame:
    """One row per piece with its sequence and offset; ``with_ids`` adds the token ids (little-endian, 4 bytes each)."""
    pieces = number_within(token_pieces(docs, ranks_file, key, text, capacity, with_ids), "length", "_number")
    lengths = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    placement = Placement.of(plan_patterns(lengths, capacity))

    def put(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index
            sequence, offset = placement.place(batch.column(at("length")).to_numpy(), batch.column(at("_number")).to_numpy())
            kept = [i for i in range(batch.num_columns) if i != at("_number")]
            yield pa.record_batch(
                [*(batch.column(i) for i in kept), pa.array(sequence), pa.array(offset)],
                names=[*(batch.schema.names[i] for i in kept), "sequence_id", "offset"],
            )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields if f.name != "_number"]
    return pieces.mapInArrow(put, ", ".join([*fields, "sequence_id long", "offset long"]))


def training_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves, from pieces packed ``with_ids``: ``sequence_id`` and its token ids in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids")
    )


def default_ranks_file() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table packed into sequences of 1,024 tokens."""
    return pack(read_table(spark, data_dir, "documents"), default_ranks_file())
