"""From raw documents to shuffled training shards, in five stages.

Toxic documents go; of each group of near duplicates one document stays;
documents that contain a benchmark item go; the sources are mixed to their
target weights; and the rest is dealt to shards that each keep this mix from
their first document on, shuffled within short stretches.  Every
stage is written as Parquet before the next one reads it, so a failure costs
one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from regiocusto.llm import decontamination, mixing, sharding, simhash, toxicity
from regiocusto.session import scratch_dir
from regiocusto.tables import load


# Carries the mix from one stage to the next.
PLACE = "mix_position"


def without_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled documents finds toxic."""
    return toxicity.drop_toxic(docs, load(spark, data_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    return simhash.keep_one_of_each_group(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, load(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Interleave all sources by their target weights; every document stays."""
    return mixing.mixed_documents(docs, position=PLACE)


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's shard and its slot there, in the order of the mix."""
    return sharding.shard_documents(docs, order=PLACE).drop(PLACE)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_items),
    ("source_mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the sharded corpus.

    The stages' tables lie in a new folder under the cluster's checkpoint folder.
    """
    folder = scratch_dir(spark, f"corpus-{uuid.uuid4().hex}")
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
