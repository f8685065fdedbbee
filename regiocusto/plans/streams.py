"""Streaming jobs run to completion over a data folder's tables.

Each run takes a fresh work folder under the session's checkpoint folder,
streams the table's Parquet files with an available-now trigger, and returns
the resulting table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from regiocusto.session import scratch_dir
from regiocusto.streaming import attempts_monitor, survey_load
from regiocusto.tables import stream_path


def survey_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary survey table built by the incremental streaming load."""
    work = scratch_dir(spark, f"survey-load-{uuid.uuid4().hex}")
    q = survey_load.start_survey_load(spark, stream_path(data_dir, "survey_cells"), work)
    q.awaitTermination()
    return survey_load.read_target(spark, work)


def attempts_stream_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly attempt counts and success rate per run from the streaming monitor."""
    work = scratch_dir(spark, f"attempts-monitor-{uuid.uuid4().hex}")
    q = attempts_monitor.start_attempts_monitor(spark, stream_path(data_dir, "attempts"), work)
    q.awaitTermination()
    return attempts_monitor.read_result(spark, work)


ATTEMPTS_MONITOR_SQL = """
WITH a AS (SELECT DISTINCT * FROM attempts),
s AS (SELECT run_id, time_bucket(INTERVAL 1 HOUR, ts) AS janela_inicio,
             lower(regexp_replace(status, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS st FROM a)
SELECT run_id, janela_inicio, count(*) FILTER (WHERE st <> 'existente') AS tentativas,
       count(*) FILTER (WHERE st = 'sucesso') AS sucessos, count(*) FILTER (WHERE st = 'falha') AS falhas,
       CASE WHEN count(*) FILTER (WHERE st <> 'existente') = 0 THEN 0.0
            ELSE 100.0 * count(*) FILTER (WHERE st = 'sucesso') / count(*) FILTER (WHERE st <> 'existente') END AS taxa_sucesso
FROM s GROUP BY run_id, janela_inicio
"""


def sliding_30d_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-day sliding repayment metrics maintained by the repayments stream."""
    from regiocusto.streaming import repayment_metrics
    work = scratch_dir(spark, f"repayment-metrics-{uuid.uuid4().hex}")
    q = repayment_metrics.start_repayment_metrics(spark, stream_path(data_dir, "repayments"), work)
    q.awaitTermination()
    return repayment_metrics.read_metrics(spark, work)
