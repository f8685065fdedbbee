"""Partitioned writes, report bundles, run logs, and reading outputs back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiocusto.sources.landing import path_key


def write_by_category(df: DataFrame, path: str, category: str, mode: str = "errorifexists") -> str:
    """One dataset per non-null category value, in one pass (``partitionBy``).

    Rows are first gathered by category, so each task writes few folders; a
    category too large for one task is split over several.  Rows with a null
    category are not written.
    """
    (df.where(F.col(category).isNotNull()).hint("rebalance", F.col(category))
     .write.mode(mode).partitionBy(category).parquet(path))
    return path


def write_report_bundle(tables: dict[str, DataFrame], out_dir: str, mode: str = "errorifexists") -> dict:
    """Write a named set of result tables, one folder per name (a sheet per table)."""
    paths = {}
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode(mode).parquet(path)
        paths[name] = path
    return paths


def write_run_log(log: DataFrame, path: str, key: str = "run_id", mode: str = "errorifexists") -> str:
    """One JSON log per run: a folder per ``key`` value holding that run's record."""
    log.hint("rebalance", F.col(key)).write.mode(mode).partitionBy(key).json(path)
    return path


def parquet_inventory(spark: SparkSession, outputs: dict[str, str]) -> DataFrame:
    """Rows and bytes per written Parquet file and in total.

    ``outputs`` maps an output name to its folder.  The files are listed with
    their sizes, without reading them, and their rows counted through the
    scan's ``_metadata`` column; a file without rows is listed with 0.
    Subtotals per output and a grand total come from one ``rollup``.
    """
    def files(name: str, path: str) -> DataFrame:
        listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
                  .load(path).select(F.col("path").alias("arquivo"), F.col("length").alias("bytes"), path_key("path").alias("k")))
        rows = spark.read.parquet(path).groupBy(path_key("_metadata.file_path").alias("k")).agg(F.count(F.lit(1)).alias("linhas"))
        return listed.join(rows, "k", "left").select(F.lit(name).alias("saida"), "arquivo", "bytes",
                                                     F.coalesce("linhas", F.lit(0)).alias("linhas"))

    per_file = reduce(DataFrame.unionByName, [files(name, path) for name, path in outputs.items()])
    return per_file.rollup("saida", "arquivo").agg(
        F.sum("linhas").alias("linhas"), F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("arquivos"))
