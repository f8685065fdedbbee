"""Incremental load of the weekly summary survey as workbook grids arrive.

Grid rows stream in from a folder of Parquet files (rows of one file may
arrive in any order and in several batches).  Each micro-batch is stored, the
survey rows of exactly the files it names are rebuilt from everything received
of them (a cell row delivered again replaces the earlier one), and written
together with the list of these files.  The survey table is the latest rebuild
of every file; a rebuild that leaves a file without rows counts as well.

The stream's checkpoint records which batches are committed; after a stop,
the job restarts from it and neither loses nor duplicates rows.  The table
depends only on the set of rows received, never on batch sizes or order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiocusto.sources.grids import survey_table
from regiocusto.streaming.deliveries import deliver, write_lote

GRID_SCHEMA = "file string, sheet string, row_idx int, cells array<string>"


def latest_rows(store: DataFrame) -> DataFrame:
    """The latest delivery of each (file, row_idx) in the grid store."""
    return (store.groupBy("file", "row_idx").agg(F.max_by(F.struct("sheet", "cells"), "lote").alias("r"))
            .select("file", "r.sheet", "row_idx", "r.cells", F.col("file").alias("origem")))


def upsert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, work_dir: str, kind: str = "resumo") -> None:
    received = deliver(spark, batch, batch_id, work_dir, "file")
    write_lote(survey_table(latest_rows(received), kind, carry=("origem",)), f"{work_dir}/target", batch_id)
    write_lote(spark.read.parquet(f"{work_dir}/index/lote={batch_id}"), f"{work_dir}/rebuilt", batch_id)


def start_survey_load(spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger: int | None = None,
                      glob: str | None = None, available_now: bool = True, kind: str = "resumo"):
    """Start the incremental load; returns the running query.

    ``work_dir`` belongs to the job, which replaces only batch folders it wrote
    there itself.  Reuse the folder to resume after a stop; give each load its
    own folder.  ``kind`` picks the survey kind ('resumo' or 'revendas').
    """
    reader = spark.readStream.schema(GRID_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    writer = (reader.parquet(source_dir).writeStream
              .foreachBatch(lambda df, bid: upsert_batch(spark, df, bid, work_dir, kind))
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_target(spark: SparkSession, work_dir: str) -> DataFrame:
    """The survey table: every file's rows from the last batch that rebuilt it."""
    latest = spark.read.parquet(f"{work_dir}/rebuilt").groupBy(F.col("file").alias("origem")).agg(F.max("lote").alias("lote"))
    return spark.read.parquet(f"{work_dir}/target").join(latest, ["origem", "lote"], "semi").drop("origem", "lote")
