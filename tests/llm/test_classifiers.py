"""Both text classifiers on labels they did not learn from, and on odd rows."""

from __future__ import annotations

import random

import pytest

from labelwise.llm.labelled import key_fold
from labelwise.llm.quality_classifier import document_quality, fit_quality, score_quality
from labelwise.llm.toxicity import document_toxicity, fit_toxicity, score_toxicity, telling_runs, without_copies


@pytest.mark.parametrize("job, label, least", [(document_quality, "quality", 0.85), (document_toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").dropDuplicates(["doc_id"])
    scored = job(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", label, "score").collect()
    assert len(scored) > 100 and all(0 <= r.score <= 1 for r in scored)
    assert sum(r["predicted"] == r[label] for r in scored) / len(scored) > least


@pytest.mark.parametrize(
    "fit, score, label", [(fit_quality, score_quality, "quality"), (fit_toxicity, score_toxicity, "toxic")]
)
def test_odd_rows_and_clashing_names(spark, medium_dir, fit, score, label):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = fit(docs, labels.where(key_fold("doc_id", 4) != 2), "doc_id", "text", label)
    rows = [(None, None, "kept", "old"), (1, "", None, "old"), (1, "", None, "old"), (2, "...\n\n", "é", None), (3, "z" * 200_000, "", "")]
    odd = spark.createDataFrame(rows, "doc_id long, text string, _text string, score string")
    found = score(odd, model).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert {r["_text"] for r in found} == {"kept", None, "é", ""}
    assert score(odd.limit(0), model).count() == 0


def test_quality_needs_labels(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    with pytest.raises(ValueError):
        fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"), "doc_id", "text", "quality")


@pytest.mark.parametrize(
    "letters, insult",
    [("abcdefghijklmnoprstu", "zqx"), ("абвгдежзийклмнопрсту", "щъыэюя"), ("αβγδεζηθικλμνοπρστυ", "χψωφχψ"), ("ابتثجحخدذرزسشصضطظ", "غقكلمن")],
)
def test_insults_of_any_script_and_of_three_letters_are_learned(spark, letters, insult):
    draw = random.Random(9)
    vocabulary = ["".join(draw.choices(letters, k=draw.randint(3, 9))) for _ in range(400)]
    docs = []
    for key in range(400):  # made-up words; every fourth document holds the made-up insult
        words = draw.choices(vocabulary, k=40)
        if key % 4 == 0:
            words[5] = words[25] = insult
        docs.append((key, " ".join(words), int(key % 4 == 0)))
    table = spark.createDataFrame(docs, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.drop("toxic"), table.where("doc_id < 300").select("doc_id", "toxic"), "doc_id", "text", "toxic")
    found = score_toxicity(table.where("doc_id >= 300"), model).collect()
    assert sum((r.score >= 0.3) == r.toxic for r in found) >= 97


def test_rare_insults_are_told_from_chance():
    toxic, clean = ([["harmless", "words"] for _ in range(2500)] for _ in range(2))
    for at in range(25):
        toxic[at].append("zqxjkv")  # a made-up insult in one toxic document of a hundred
    for at in range(8):
        toxic[100 + at].append("seldom")
    assert telling_runs(toxic, clean) == {"^zqxj", "zqxjk", "qxjkv"}


def test_most_toxic_documents_held_out_are_found(spark, data_root):
    folder = f"{data_root}/sf0.1"
    toxic = spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1")
    found = [r.predicted for r in document_toxicity(spark, folder).where("held_out").join(toxic, "doc_id").collect()]
    assert sum(found) >= 0.85 * len(found)


def test_only_copies_of_one_document_are_left_out():
    draw = random.Random(3)
    vocabulary = [f"word{i}" for i in range(300)]
    documents = [draw.choices(vocabulary, k=40) for _ in range(200)]
    assert without_copies([*documents, *documents[:50]]) == without_copies(documents)
    assert len(without_copies(documents)) >= 190
