"""Loan-book profiling against DuckDB statements and hand-checked cases."""

from __future__ import annotations

import math

import pytest

from regiocusto.operators import profile as ops
from regiocusto.plans import profile
from tests.compare import assert_same

CASES = [
    (profile.missing_report, profile.MISSING_REPORT_SQL, True),
    (profile.fill_rate, profile.FILL_RATE_SQL, False),
    (profile.duplicate_stats, profile.DUPLICATE_STATS_SQL, False),
    (profile.duplicate_rows, profile.DUPLICATE_ROWS_SQL, False),
    (profile.top_values, profile.TOP_VALUES_SQL, False),
    (profile.example_values, profile.EXAMPLE_VALUES_SQL, False),
    (profile.value_counts, profile.VALUE_COUNTS_SQL, True),
    (profile.dataset_summary, profile.DATASET_SUMMARY_SQL, False),
    (profile.loan_book_profile, profile.LOAN_BOOK_PROFILE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_dir, duck, job, sql, ordered):
    assert_same(job(spark, sf_dir), duck, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, duck_odd, job, sql, ordered):
    assert_same(job(spark, odd_dir), duck_odd, sql, ordered=ordered)


def _table(spark):
    # Small made-up table: NaN, nulls, three identical rows, tied frequencies,
    # and a null among the first five distinct values.
    rows = [(1, 10.0, "a"), (2, float("nan"), None), (3, 10.0, "a"), (4, 10.0, "a"),
            (5, None, "b"), (6, 2.0, "c"), (7, 3.0, "d"), (8, 4.0, "e"), (9, 5.0, "b")]
    return spark.createDataFrame(rows, "row_id long, amount double, city string")


def test_profile_small_table(spark):
    df = _table(spark)
    fields = ops.profiled_columns(df)
    prof = {r.coluna: r for r in ops.column_profile(df, fields).collect()}
    amount, city = prof["amount"], prof["city"]
    assert amount.valores_faltantes == 2 and amount.valores_unicos == 5
    assert amount.mediana == 5.0 and amount.exemplos is None
    assert city.exemplos == "a, b, c, d" and city.valores_unicos == 5
    dup = ops.duplicate_stats(df, fields).collect()[0]
    assert dup.duplicadas == 2
    rows = ops.duplicate_rows(df, fields).collect()
    assert sorted(r.row_id for r in rows) == [1, 3, 4] and {r.grupo for r in rows} == {1}
    top = ops.top_values(df, [f for f in fields if f.name == "city"]).orderBy("posicao").collect()
    assert [(r.valor, r.contagem) for r in top] == [("a", 3), ("b", 2), ("c", 1)]
    assert math.isclose(top[0].pct, 100 * 3 / 9)


def test_profile_empty_table(spark):
    df = _table(spark).where("row_id < 0")
    fields = ops.profiled_columns(df)
    dup = ops.duplicate_stats(df, fields).collect()[0]
    assert (dup.duplicadas, dup.pct_duplicadas) == (0, 0.0)
    summary = ops.dataset_summary(df, fields).collect()[0]
    assert summary.linhas == 0 and summary.celulas == 0


def test_type_classes(spark, sf_dir):
    got = {r.tipo: (r.classe, r.colunas, list(r.nomes))
           for r in profile.classify_column_types(spark, sf_dir).collect()}
    assert got["string"] == ("texto", 3, ["city", "empty", "uf"])
    assert got["double"] == ("numerica", 1, ["amount"])
    assert got["timestamp"][0] == "datahora"


def test_loan_book_profile_numbers(spark, sf_dir, duck):
    got = {r.coluna: r for r in profile.loan_book_profile(spark, sf_dir).collect()}
    amount = duck.execute("SELECT min(amount), max(amount), round(avg(amount), 2), round(median(amount), 2), "
                          "count(DISTINCT amount) FROM loan_book WHERE NOT isnan(amount)").fetchone()
    a = got["amount"]
    assert (a.minimo, a.maximo, a.media, a.mediana, a.valores_unicos) == pytest.approx(amount)
    assert got["city"].exemplos and got["amount"].exemplos is None


def test_approximate_profile_is_close(spark, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/loan_book.parquet")
    fields = ops.profiled_columns(df)
    exact = {r.coluna: r for r in ops.column_stats(df, fields).collect()}
    approx = {r.coluna: r for r in ops.column_stats(df, fields, approx=True).collect()}
    for c, e in exact.items():
        a = approx[c]
        assert a.preenchidos == e.preenchidos
        assert abs(a.valores_unicos - e.valores_unicos) <= max(1, 0.05 * e.valores_unicos)
        if e.mediana is not None:
            assert e.minimo <= a.mediana <= e.maximo
