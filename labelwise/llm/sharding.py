"""Weighted rendezvous sharding of records by a stable key.

Every shard draws a number from the record's key; the weighted best draw wins.
A record's shard depends on its key, the number of shards and their weights
only, so another run, order or partitioning gives the same shards, and adding a
shard moves records into the new shard and nowhere else.

Null keys and repeated keys are allowed: equal keys share a shard.  A null text
counts as no bytes.  Only keys, sizes and checksums are shuffled, never texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.llm.numbering import number_within
from labelwise.sources.tables import read_table

SHARDS = 8


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, of a key; expected shares follow the weights."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    draws = []
    for shard, weight in enumerate(weights):
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        draws.append(F.struct((-F.log(unit) / F.lit(float(weight))).alias("wait"), F.lit(shard).alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(docs: DataFrame, key: str, weights: Sequence[float], name: str = "shard") -> DataFrame:
    """Add each record's shard to all its columns."""
    return docs.withColumn(name, rendezvous_shard(F.col(key), weights))


def write_shards(docs: DataFrame, key: str, weights: Sequence[float], path: str) -> None:
    """Write the records as Parquet, one folder ``shard=<n>`` per shard, to a folder that must not exist yet."""
    assign_shards(docs, key, weights).write.partitionBy("shard").parquet(path)


def shard_manifest(docs: DataFrame, key: str, text: str, weights: Sequence[float], new_weight: float = 1.0) -> DataFrame:
    """Where each record goes: its key, size in bytes, text checksum, shard, slot and shard after growth.

    ``slot`` numbers the records of a shard without gaps from 0; ``grown_shard``
    is the record's shard once another shard of weight ``new_weight`` is added.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(key),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col(key), weights).alias("shard"),
        rendezvous_shard(F.col(key), [*weights, new_weight]).alias("grown_shard"),
    )
    return number_within(rows, "shard", "slot").select(key, "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight equal shards of the documents table, with slots and the shards after adding a ninth."""
    return shard_manifest(read_table(spark, data_dir, "documents"), "doc_id", "text", [1.0] * SHARDS)
