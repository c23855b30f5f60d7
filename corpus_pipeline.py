"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the previous stage kept and the
folder of tables; its result is written as Parquet and read again by the next.
All stages but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.llm.decontamination import without_leaks
from labelwise.llm.labelled import key_fold
from labelwise.llm.lines import dedup_lines
from labelwise.llm.packing import default_ranks_file, pack
from labelwise.llm.quality_classifier import FOLDS, HELD_OUT, fit_quality, score_quality
from labelwise.llm.simhash import keep_one_of_each
from labelwise.llm.storage import free_name
from labelwise.session import run_folder
from labelwise.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line classifier finds more likely good than bad."""
    labels = read_table(spark, sf_dir, "labels").where(key_fold("doc_id", FOLDS) != HELD_OUT)
    chain = fit_quality(docs, labels, "doc_id", "text", "quality", needs_labels=False)
    score = free_name(docs, "_quality")
    return score_quality(docs, chain, name=score).where(F.col(score) >= 0.5).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each near-duplicate line only in the first place it occurs; ``n_chars`` follows the text."""
    left = dedup_lines(docs, removed_name=free_name(docs, "_removed"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their training sequence and offset."""
    return pack(docs, default_ranks_file())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; results of stages go to the session's shared folder."""
    folder, docs = run_folder(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
