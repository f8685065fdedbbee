"""Survey ingest and fuel price indices against DuckDB statements."""

from __future__ import annotations

import pytest

from regiocusto.plans import fuel
from regiocusto.sources import grids
from tests.compare import assert_same

CASES = [
    (fuel.survey_summary_ingest, fuel.SUMMARY_SURVEY_SQL),
    (fuel.survey_station_ingest, fuel.STATION_SURVEY_SQL),
    (fuel.fuel_monthly_index, fuel.MONTHLY_PRICE_INDEX_SQL),
    (fuel.regional_price_index, fuel.REGIONAL_PRICE_INDEX_SQL),
    (fuel.coverage_summary, fuel.COVERAGE_SUMMARY_SQL),
    (fuel.fuel_price_yoy, fuel.FUEL_PRICE_YOY_SQL),
    (fuel.station_price_dispersion, fuel.STATION_PRICE_DISPERSION_SQL),
    (fuel.fuel_family, fuel.FUEL_FAMILY_SQL),
    (fuel.promote_header, fuel.PROMOTE_HEADER_SQL),
    (fuel.clean_column_names, fuel.CLEAN_COLUMN_NAMES_SQL),
    (fuel.detect_column_roles, fuel.DETECT_COLUMN_ROLES_SQL),
    (fuel.file_structure, fuel.FILE_STRUCTURE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_approximate_distinct_cities(spark, sf_dir):
    from pyspark.sql import functions as F
    stations = fuel.survey_station_ingest(spark, sf_dir).where(F.col("estado").isNotNull())
    exact = {r.estado: r for r in stations.groupBy("estado").agg(
        F.count_distinct("municipio").alias("m"), F.count_distinct("cnpj").alias("p"),
        F.count(F.lit(1)).alias("n")).collect()}
    for r in fuel.approx_distinct_cities(spark, sf_dir).collect():
        e = exact[r.estado]
        assert r.registros == e.n
        for got, want in ((r.municipios, e.m), (r.postos, e.p)):
            assert got == want if want <= 100 else abs(got - want) <= 0.05 * want


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_one_pass_tables_equal_per_kind_tables(spark, request, folder):
    from collections import Counter

    from regiocusto.sources import grids
    from tests.compare import spark_rows
    d = request.getfixturevalue(folder)
    grid = spark.read.parquet(f"{d}/survey_cells.parquet")
    rows, skipped = grids.survey_tables(grid)
    for kind in ("resumo", "revendas"):
        assert Counter(spark_rows(grids.select_kind(rows, kind))) == Counter(spark_rows(grids.survey_table(grid, kind)))
    expected = {r.file for k in ("resumo", "revendas") for r in grids.skipped_survey_files(grid, k).collect()}
    assert {r.file for r in skipped.collect()} == expected


@pytest.mark.parametrize("job", [
    fuel.approx_monthly_index,
    fuel.coverage_summary,
    fuel.fuel_monthly_index,
    fuel.fuel_price_yoy,
    fuel.regional_price_index,
    fuel.survey_summary_ingest,
], ids=lambda job: job.__name__)
def test_rows_are_not_gathered_by_file(spark, small_dir, job):
    """One workbook may hold much of the grid, and would fill one task."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "hashpartitioning(file" not in plan


def test_more_files_than_a_broadcast_holds(spark):
    rows = spark.createDataFrame([(f, i) for f in "ab" for i in range(4)], "file string, row_idx int")
    heads = spark.createDataFrame([("a", 1), ("b", 2)], "file string, header_row_idx int")
    found = [sorted((r.file, r.row_idx) for r in grids.with_positions(rows, heads, most).collect()) for most in (0, 2)]
    assert found[0] == found[1] == [("a", 2), ("a", 3), ("b", 3)]
