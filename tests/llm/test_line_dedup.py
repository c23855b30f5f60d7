"""Near-duplicate lines against a comparison of all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from labelwise.llm.lines import MIN_SIMILARITY, SHINGLE, SIGNATURE, dedup_lines, line_bands, shingle_hashes


def shingles(line: str) -> set[str]:
    starts = [i for i in range(len(line)) if line[i] != " " and (i == 0 or line[i - 1] == " ")]
    inside = [i for i in range(len(line) - SHINGLE + 1) if " " not in line[i : i + SHINGLE]]
    return {line[i : i + SHINGLE] for i in starts + inside}


def lines_left(docs: list[tuple[int, str]]) -> dict[int, list[str]]:
    """Join all pairs of similar lines; the first line of each component stays."""
    places = [(key, no, line) for key, text in docs for no, line in enumerate(text.split("\n"))]
    parent = {line: line for _, _, line in places}

    def root(line: str) -> str:
        while parent[line] != line:
            line = parent[line]
        return line

    distinct = sorted(parent)
    sets = {line: shingles(line) for line in distinct}
    for i, a in enumerate(distinct):
        for b in distinct[:i]:
            if len(sets[a] & sets[b]) >= MIN_SIMILARITY * len(sets[a] | sets[b]) > 0:
                parent[root(a)] = root(b)
    seen, left = set(), {key: [] for key, _ in docs}
    for key, _, line in sorted(places):
        if not line.strip() or root(line) not in seen:
            left[key].append(line)
        seen.add(root(line))
    return left


def test_lines_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(3, 9))) for _ in range(300)]
    base = [draw.choices(words, k=60) for _ in range(12)]
    docs = []
    for key in range(40):
        text = []
        for _ in range(5):
            line = list(draw.choice(base))
            if draw.random() < 0.5:
                line[draw.randrange(60)] = draw.choice(words)
            text.append(" ".join(line))
        docs.append((key, "\n".join([*text, "", draw.choice(words)])))
    expected = lines_left(docs)
    found = dedup_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    same = sum(r.text.split("\n") == expected[r.doc_id] for r in found)
    assert len(found) == 40 and same >= 38  # bands miss a few per cent of the pairs at the threshold
    assert sum(r.lines_removed for r in found) >= 180


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "\n\n", "c"), (4, "same\nsame", "d"), (4, "same\nsame", "d"), (None, "same", "e"), (6, "é\r\n" + "x" * 100_000, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines_removed string")
    found = {(r.doc_id, r.text): r.lines_removed for r in dedup_lines(docs).collect()}
    assert found[1, None] == 0 and found[2, ""] == 0 and found[3, "\n\n"] == 0
    assert found[None, "same"] == 0 and found[4, ""] == 2  # a null key sorts first
    assert found[6, "é\r\n" + "x" * 100_000] == 0
    assert dedup_lines(docs.limit(0)).count() == 0


def test_long_words_count_to_their_end(spark):
    draw = random.Random(8)
    chinese = lambda n: "".join(chr(draw.randrange(0x4E00, 0x9FA5)) for _ in range(n))
    start = chinese(14)
    different = [start + chinese(30) for _ in range(10)]  # made-up lines without spaces
    different += ["https://www." + "".join(draw.choices("abcdefghij", k=20)) + ".example" for _ in range(10)]
    different += ["Donaudampfschiff" + "".join(draw.choices("abcdefghij", k=25)) + " legt ab" for _ in range(10)]
    docs = [(key, line) for key, line in enumerate(different)] + [(100, different[0][:-1] + "\u4e00"), (101, different[10])]
    found = dedup_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.lines_removed} == {100, 101}


def test_different_short_lines_share_no_band(spark):
    lines = [(" ".join(f"w{key}x{no}" for no in range(words)),) for key in range(50) for words in (1, 2, 3)]
    signature = F.slice(shingle_hashes(F.col("line")), 1, SIGNATURE)
    bands = spark.createDataFrame(lines, "line string").select("line", F.explode(line_bands(signature)).alias("band"))
    assert bands.select("line").distinct().count() == 150
    assert bands.groupBy("band").agg(F.count_distinct("line").alias("lines")).where("lines > 1").count() == 0
