"""Sliding 30-day repayment metrics maintained from a stream of repayment rows.

Repayment rows stream in from Parquet files, possibly repeated and in any
order.  Each micro-batch is stored, and for exactly the loans in it the totals
per due date are worked out twice: from all rows received, and from those
received before the batch.  Their difference is written as the batch's change.
The changes of all batches add up to the daily totals, which hold one row per
due date, and the sliding metrics follow from these.

The result equals the batch job over every row received, whatever the batch
sizes, order or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiocusto.operators import credit
from regiocusto.streaming.deliveries import deliver, write_lote

REPAYMENT_SCHEMA = ("payment_id bigint, loan_id bigint, instalment_no int, due_date date, paid_at timestamp_ntz, "
                    "amount_due double, amount_paid double")
TOTALS = ("n", "on_time", "unpaid", "due", "paid", "payments")


def daily_totals(repayments: DataFrame) -> DataFrame:
    """Totals per due date; ``payments`` counts the paid amounts, so that a sum over none can be told from 0."""
    return credit.clean_repayments(repayments).groupBy("due_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("estado") == "em_dia").alias("on_time"),
        F.count_if(F.col("estado") == "nao_pago").alias("unpaid"), F.sum("amount_due").alias("due"),
        F.coalesce(F.sum("amount_paid"), F.lit(0.0)).alias("paid"), F.count("amount_paid").alias("payments"))


def upsert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, work_dir: str) -> None:
    received = deliver(spark, batch, batch_id, work_dir, "loan_id")
    before = daily_totals(received.where(F.col("lote") < batch_id).drop("lote"))
    change = daily_totals(received.drop("lote")).unionByName(before.withColumns({c: -F.col(c) for c in TOTALS}))
    write_lote(change.groupBy("due_date").agg(*[F.sum(c).alias(c) for c in TOTALS]), f"{work_dir}/daily", batch_id)


def start_repayment_metrics(spark: SparkSession, source_dir: str, work_dir: str, glob: str | None = None,
                            max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream; ``work_dir`` belongs to the job (checkpoint, store and daily changes)."""
    reader = spark.readStream.schema(REPAYMENT_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source_dir).writeStream
              .foreachBatch(lambda df, bid: upsert_batch(spark, df, bid, work_dir))
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_metrics(spark: SparkSession, work_dir: str, days: int = 30) -> DataFrame:
    """The sliding metrics from the sum of all changes."""
    totals = spark.read.parquet(f"{work_dir}/daily").groupBy("due_date").agg(*[F.sum(c).alias(c) for c in TOTALS]).where("n > 0")
    paid = F.when(F.col("payments") > 0, F.col("paid"))
    return credit.sliding_from_daily_totals(totals.withColumn("paid", paid).drop("payments"), days)
