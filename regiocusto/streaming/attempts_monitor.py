"""Streaming monitor of collection attempts: hourly counts and success rate per run.

Attempt rows stream in from Parquet files; rows may be repeated and may
arrive late.  Verbatim repeats are dropped by a streaming de-duplication
whose state lives in the checkpoint, so a redelivered row is never counted
twice, even across restarts.  No watermark is set because a late row must
still count in its own hour however late it is; the de-duplication state
therefore grows with the distinct rows seen, which the RocksDB state store
keeps on disk.  The aggregate is emitted in complete mode and each trigger
rewrites the result table, so the output is always the whole current view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiocusto.functions.text import strip_edges

ATTEMPTS_SCHEMA = ("run_id string, seq int, period string, status string, file string, bytes bigint, "
                   "rows bigint, error string, ts timestamp_ntz")


def hourly_status(attempts: DataFrame, event_time=None) -> DataFrame:
    """Per run and hour window of ``ts``: attempts (skips excluded), successes, failures, rate.

    ``event_time`` is the (watermarked) timestamp column to window on; by
    default ``ts`` cast to a timestamp.
    """
    st = F.lower(strip_edges(F.col("status")))
    w = F.window(F.col("ts").cast("timestamp") if event_time is None else event_time, "1 hour")
    agg = attempts.withColumn("st", st).groupBy("run_id", w.alias("w")).agg(
        F.count_if(F.col("st") != "existente").alias("tentativas"),
        F.count_if(F.col("st") == "sucesso").alias("sucessos"),
        F.count_if(F.col("st") == "falha").alias("falhas"))
    rate = F.coalesce(F.try_divide(F.col("sucessos") * 100.0, F.col("tentativas")), F.lit(0.0))
    return agg.select("run_id", F.col("w.start").cast("timestamp_ntz").alias("janela_inicio"),
                      "tentativas", "sucessos", "falhas", rate.alias("taxa_sucesso"))


def start_attempts_monitor(spark: SparkSession, source_dir: str, work_dir: str, glob: str | None = None,
                           max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the monitor; returns the running query.

    ``work_dir`` belongs to the job: it holds ``checkpoint/`` and the
    ``result/`` table, which each trigger rewrites with the whole current view.
    """
    reader = spark.readStream.schema(ATTEMPTS_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    view = hourly_status(reader.parquet(source_dir).dropDuplicates())
    result = f"{work_dir}/result"
    writer = (view.writeStream.outputMode("complete")
              .foreachBatch(lambda df, bid: df.write.mode("overwrite").parquet(result))
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_result(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.parquet(f"{work_dir}/result")


def start_bounded_attempts_monitor(spark: SparkSession, source_dir: str, work_dir: str, late_limit: str = "2 hours",
                                   glob: str | None = None, max_files_per_trigger: int | None = None,
                                   available_now: bool = True):
    """A monitor with bounded state: rows later than ``late_limit`` behind the newest row are dropped.

    A watermark on ``ts`` lets the de-duplication
    (``dropDuplicatesWithinWatermark``) and the hourly windows forget old
    state; each hour is appended to ``result/`` once, when the watermark
    passes its end, through the exactly-once Parquet file sink.  Use it when
    a bounded delay is acceptable; ``start_attempts_monitor`` counts every
    late row instead.
    """
    reader = spark.readStream.schema(ATTEMPTS_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = (reader.parquet(source_dir).withColumn("event_time", F.col("ts").cast("timestamp"))
            .withWatermark("event_time", late_limit).dropDuplicatesWithinWatermark())
    view = hourly_status(rows, F.col("event_time"))
    writer = (view.writeStream.outputMode("append").format("parquet")
              .option("path", f"{work_dir}/result").option("checkpointLocation", f"{work_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
