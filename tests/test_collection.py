"""Landed-file inventories, payload checks and attempts-log statistics."""

from __future__ import annotations

import datetime as dt

import pytest

from regiocusto.operators import collection as ops
from regiocusto.plans import collection
from tests.compare import assert_same

CASES = [
    (collection.file_inventory, collection.FILE_INVENTORY_SQL),
    (collection.files_by_year, collection.FILES_BY_YEAR_SQL),
    (collection.missing_years, collection.MISSING_YEARS_SQL),
    (collection.first_n_files, collection.FIRST_N_FILES_SQL),
    (collection.payload_validation, collection.PAYLOAD_VALIDATION_SQL),
    (collection.payload_routing, collection.PAYLOAD_ROUTING_SQL),
    (collection.run_stats, collection.RUN_STATS_SQL),
    (collection.running_progress, collection.RUNNING_PROGRESS_SQL),
    (collection.dedup_rows, collection.DEDUP_ROWS_SQL),
    (collection.collection_run_log, collection.COLLECTION_RUN_LOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_sample_is_repeatable_across_partitionings(spark, sf_dir):
    payloads = spark.read.parquet(f"{sf_dir}/payloads.parquet")
    a = {r.path for r in ops.sample_files(payloads, 3, seed=7).collect()}
    b = {r.path for r in ops.sample_files(payloads.repartition(5), 3, seed=7).collect()}
    assert a == b
    n_basket = ops.basket_files(payloads).count()
    assert len(a) == min(3, n_basket)


def test_running_totals_cross_blocks(spark):
    from regiocusto.operators.windows import running_totals
    rows = [("r", i, i % 3) for i in range(1, 40)] + [("s", 5, 1)]
    df = spark.createDataFrame(rows, "k string, seq int, v int")
    got = {(r.k, r.seq): (r.n, r.tot) for r in running_totals(df, ["k"], "seq", {"tot": "v"}, block=4).collect()}
    acc = 0
    for i in range(1, 40):
        acc += i % 3
        assert got[("r", i)] == (i, acc)
    assert got[("s", 5)] == (1, 1)


def test_plan_periods_rules(spark):
    def plan(as_of, mode="anual", first=2023):
        return sorted(r.periodo for r in ops.plan_periods(spark, as_of, first, mode).collect())
    assert plan(dt.date(2025, 1, 15)) == ["012023_122023", "012024_122024"]
    assert plan(dt.date(2025, 7, 1)) == ["012023_122023", "012024_122024", "012025_062025"]
    assert plan(dt.date(2024, 12, 3), first=2024) == ["012024_122024"]
    assert plan(dt.date(2024, 3, 3), mode="mensal", first=2024) == ["012024_012024", "022024_022024"]
    assert plan(dt.date(2024, 3, 3), first=2026) == []


def test_pending_marks_landed_files(spark):
    payloads = spark.createDataFrame(
        [("a/cesta_basica_dieese_2023_012023_122023.xls", 10, b"x", 200),
         ("a/cesta_basica_dieese_2023_012023_122023 (2).xls", 0, b"", None),
         ("a/outro_012024_122024.xls", 10, b"x", 200)],
        "path string, length long, content binary, status int")
    planned = ops.plan_periods(spark, dt.date(2025, 1, 10), 2023)
    got = {r.periodo: (r.status, r.arquivo) for r in ops.pending_periods(planned, payloads).collect()}
    assert got == {"012023_122023": ("existente", "cesta_basica_dieese_2023_012023_122023 (2).xls"),
                   "012024_122024": ("pendente", None)}


def test_validation_reasons(spark):
    # Made-up payloads: signatures followed by filler, an error page under a
    # workbook name, and a short note.
    rows = [("p/resumo_2020-01-01_2020-01-07.xlsx", 2000, bytes.fromhex("504B0304") + b"0" * 10, 200),
            ("p/resumo_2020-01-08_2020-01-14.xlsx", 2000, bytes.fromhex("504B0304"), 404),
            ("p/resumo_2020-01-15_2020-01-21.xlsx", 1000, bytes.fromhex("504B0304"), 200),
            ("p/resumo_2020-01-22_2020-01-28.xlsx", 0, b"", 200),
            ("p/cesta_basica_dieese_2020_012020_122020.xls", 50, b"<!DOCTYPE html><p>erro</p>", 200),
            ("p/cesta_basica_dieese_2021_012021_122021.xls", 50, bytes.fromhex("D0CF11E0A1B11AE1"), None),
            ("p/nota.txt", 5, b"a < b", 200)]
    df = spark.createDataFrame(rows, "path string, length long, content binary, status int")
    got = {r.path.split("/")[-1]: (r.kind, r.format, r.valid, r.reason)
           for r in ops.validate_payloads(df).collect()}
    assert got["resumo_2020-01-01_2020-01-07.xlsx"] == ("resumo", "xlsx", True, None)
    assert got["resumo_2020-01-08_2020-01-14.xlsx"][3] == "status"
    assert got["resumo_2020-01-15_2020-01-21.xlsx"][3] == "too_small"
    assert got["resumo_2020-01-22_2020-01-28.xlsx"][3:] == ("empty",)
    assert got["cesta_basica_dieese_2020_012020_122020.xls"] == ("cesta", "html", False, "format")
    assert got["cesta_basica_dieese_2021_012021_122021.xls"] == ("cesta", "xls", True, None)
    assert got["nota.txt"] == ("desconhecido", "unknown", False, "format")


def test_glob_translation():
    import re
    rx = re.compile(ops.glob_to_regex("*.xls*").replace("(?s)", ""), re.S)
    assert rx.match("a.xlsx") and rx.match("b.xls") and not rx.match("c.XLSX")


def test_resumed_collection_requests_only_pending(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq
    # Made-up landed basket files for two of three planned years.
    folder = tmp_path / "data"
    folder.mkdir()
    rows = {"path": ["x/cesta_basica_dieese_2022_012022_122022.xls", "x/cesta_basica_dieese_2023_012023_122023.xls"],
            "length": [10, 10], "content": [b"a", b"b"], "status": [200, 200]}
    pq.write_table(pa.table(rows), str(folder / "payloads.parquet"))
    todo = collection.periods_to_request(spark, str(folder), dt.date(2025, 1, 20), first_year=2022)
    assert sorted(r.periodo for r in todo.collect()) == ["012024_122024"]


def test_writers_refuse_to_replace_outputs(spark, sf_dir, tmp_path):
    path = collection.write_run_logs(spark, sf_dir, str(tmp_path))
    with pytest.raises(Exception):
        collection.write_run_logs(spark, sf_dir, str(tmp_path))
    assert collection.write_run_logs(spark, sf_dir, str(tmp_path), mode="overwrite") == path
