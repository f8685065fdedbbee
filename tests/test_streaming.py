"""Streaming jobs: deliveries in pieces and out of order, a stop and
restart from saved progress, and redelivered rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from regiocusto.plans import fuel, streams
from regiocusto.streaming import attempts_monitor, survey_load
from tests.compare import assert_same, spark_rows


def _deliver(df, folder, name):
    """Land one Parquet file in the watched folder, as an upstream writer would."""
    import os

    import pyarrow.parquet as pq
    os.makedirs(folder, exist_ok=True)
    pq.write_table(df.toArrow(), f"{folder}/{name}.parquet")


def test_survey_load_survives_restart_and_redelivery(spark, sf_dir, tmp_path):
    grid = spark.read.parquet(f"{sf_dir}/survey_cells.parquet")
    files = sorted(r.file for r in grid.select("file").distinct().collect())
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    # First delivery: the second half of every file's rows, then half the files' first halves.
    _deliver(grid.where(F.col("row_idx") % 2 == 1), src, "part-a")
    _deliver(grid.where((F.col("row_idx") % 2 == 0) & F.col("file").isin(files[::2])), src, "part-b")
    survey_load.start_survey_load(spark, src, work, max_files_per_trigger=1).awaitTermination()
    # Restart from saved progress with the rest, plus one file delivered again.
    _deliver(grid.where((F.col("row_idx") % 2 == 0) & ~F.col("file").isin(files[::2])), src, "part-c")
    _deliver(grid.where(F.col("file") == files[0]), src, "part-d")
    survey_load.start_survey_load(spark, src, work, max_files_per_trigger=1).awaitTermination()
    got = survey_load.read_target(spark, work)
    expected = fuel.survey_summary_ingest(spark, sf_dir)
    assert got.columns == expected.columns
    assert Counter(spark_rows(got)) == Counter(spark_rows(expected))


def test_late_header_empties_a_file(spark, tmp_path):
    """Title and subtitle come first and pass for data; the header that follows leaves no data rows."""
    file, src, work = "x/resumo_2020-01-05_2020-01-11.xlsx", str(tmp_path / "src"), str(tmp_path / "work")
    schema = survey_load.GRID_SCHEMA
    other = "x/resumo_2020-01-12_2020-01-18.xlsx"
    first = [(file, "s", 0, ["Title"]), (file, "s", 1, ["Subtitle"]), (other, "s", 0, ["ESTADO"]), (other, "s", 1, ["ACRE"])]
    _deliver(spark.createDataFrame(first, schema), src, "a")
    survey_load.start_survey_load(spark, src, work).awaitTermination()
    assert survey_load.read_target(spark, work).count() == 2
    _deliver(spark.createDataFrame([(file, "s", 2, ["ESTADO", "PRODUTO"])], schema), src, "b")
    survey_load.start_survey_load(spark, src, work).awaitTermination()
    assert [r.estado for r in survey_load.read_target(spark, work).collect()] == ["ACRE"]


def test_batch_reads_only_earlier_batches_of_its_keys(spark, tmp_path):
    from regiocusto.streaming.deliveries import deliver
    rows = [[("a", 1), ("b", 1)], [("c", 1)], [("a", 2)]]
    for i, batch in enumerate(rows):
        got = deliver(spark, spark.createDataFrame(batch, "k string, v int"), i, str(tmp_path), "k")
    assert sorted((r.k, r.v, r.lote) for r in got.collect()) == [("a", 1, 0), ("a", 2, 2)]


def test_attempts_monitor_counts_late_and_repeated_rows_once(spark, sf_dir, duck, tmp_path):
    attempts = spark.read.parquet(f"{sf_dir}/attempts.parquet")
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    late_first = attempts.orderBy(F.desc("ts"))
    _deliver(late_first.where(F.col("seq") % 3 == 0), src, "a")
    _deliver(attempts.where(F.col("seq") % 3 == 1), src, "b")
    attempts_monitor.start_attempts_monitor(spark, src, work, max_files_per_trigger=1).awaitTermination()
    _deliver(attempts.where(F.col("seq") % 3 != 1), src, "c")
    _deliver(attempts.where(F.col("seq") % 5 == 0), src, "d")
    attempts_monitor.start_attempts_monitor(spark, src, work, max_files_per_trigger=1).awaitTermination()
    got = attempts_monitor.read_result(spark, work)
    assert_same(got, duck, streams.ATTEMPTS_MONITOR_SQL)


def test_sliding_metrics_from_stream_equal_batch(spark, sf_dir, duck, tmp_path):
    from regiocusto.plans import credit as credit_jobs
    from regiocusto.streaming import repayment_metrics
    rep = spark.read.parquet(f"{sf_dir}/repayments.parquet")
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    _deliver(rep.where(F.col("instalment_no") % 2 == 0).orderBy(F.desc("due_date")), src, "a")
    repayment_metrics.start_repayment_metrics(spark, src, work).awaitTermination()
    _deliver(rep.where(F.col("instalment_no") % 2 == 1), src, "b")
    _deliver(rep.where(F.col("loan_id") % 7 == 0), src, "c")
    repayment_metrics.start_repayment_metrics(spark, src, work, max_files_per_trigger=1).awaitTermination()
    got = repayment_metrics.read_metrics(spark, work)
    assert_same(got, duck, credit_jobs.SLIDING_30D_SQL)


def test_station_kind_loads_too(spark, sf_dir, tmp_path):
    grid = spark.read.parquet(f"{sf_dir}/survey_cells.parquet")
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    _deliver(grid, src, "all")
    survey_load.start_survey_load(spark, src, work, kind="revendas").awaitTermination()
    got = survey_load.read_target(spark, work)
    assert Counter(spark_rows(got)) == Counter(spark_rows(fuel.survey_station_ingest(spark, sf_dir)))


def test_bounded_monitor_emits_final_hours(spark, sf_dir, duck, tmp_path):
    from tests.compare import duck_rows
    attempts = spark.read.parquet(f"{sf_dir}/attempts.parquet")
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    _deliver(attempts.orderBy("ts"), src, "a")
    attempts_monitor.start_bounded_attempts_monitor(spark, src, work, late_limit="1 hour").awaitTermination()
    # Redelivered rows are repeats: dropped as duplicates or as late, never counted twice.
    _deliver(attempts.where(F.col("seq") % 4 == 0), src, "b")
    attempts_monitor.start_bounded_attempts_monitor(spark, src, work, late_limit="1 hour").awaitTermination()
    emitted = spark_rows(attempts_monitor.read_result(spark, work))
    _, expected = duck_rows(duck, streams.ATTEMPTS_MONITOR_SQL)
    # The first delivery is in time order, so no row is late; every emitted hour is final and exact.
    assert emitted and set(emitted) <= set(expected)
    assert len(emitted) == len(set(emitted))


@pytest.mark.parametrize("job,table", [
    (streams.attempts_stream_monitor, "attempts"),
    (streams.sliding_30d_metrics_stream, "repayments"),
    (streams.survey_incremental_load, "survey_cells"),
], ids=lambda x: x if isinstance(x, str) else "")
def test_streams_read_tables_of_several_files(spark, small_dir, tmp_path, job, table):
    spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    got = spark_rows(job(spark, str(tmp_path)))
    assert got and Counter(got) == Counter(spark_rows(job(spark, small_dir)))
