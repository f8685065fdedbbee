"""Append-only stores for jobs that rebuild only what a delivery touches.

Each micro-batch is one ``lote`` folder, and a replayed batch writes the same
folder again.  A small index says which keys came with which batch, so that a
late or repeated delivery reads only the batches that hold earlier rows of its
keys, and a new key reads nothing old.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lote(rows: DataFrame, folder: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{folder}/lote={batch_id}")


def deliver(spark: SparkSession, batch: DataFrame, batch_id: int, work_dir: str, key: str) -> DataFrame:
    """Store a batch and return every row received so far of the keys in it, with their ``lote``."""
    store, index = f"{work_dir}/store", f"{work_dir}/index"
    write_lote(batch.hint("rebalance"), store, batch_id)
    own = spark.read.parquet(f"{store}/lote={batch_id}").select(key).distinct()
    write_lote(own, index, batch_id)
    keys = spark.read.parquet(f"{index}/lote={batch_id}")
    known = spark.read.parquet(index).where(F.col("lote") <= batch_id)
    lotes = [r.lote for r in known.join(keys, key, "semi").select("lote").distinct().collect()]
    return spark.read.parquet(store).where(F.col("lote").isin(lotes)).join(keys, key, "semi")
