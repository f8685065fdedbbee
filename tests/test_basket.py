"""Basket reshaping and report tables against DuckDB statements."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regiocusto.operators import basket as ops
from regiocusto.plans import basket
from tests.compare import assert_same

CASES = [
    (basket.find_dense_row, basket.FIND_DENSE_ROW_SQL),
    (basket.yearly_stats, basket.YEARLY_STATS_SQL),
    (basket.year_over_year, basket.YEAR_OVER_YEAR_SQL),
    (basket.top_bottom_cities, basket.TOP_BOTTOM_CITIES_SQL),
    (basket.distinct_values, basket.DISTINCT_VALUES_SQL),
    (basket.unpivot_first_row, basket.UNPIVOT_FIRST_ROW_SQL),
    (basket.unpivot_first_non_null, basket.UNPIVOT_FIRST_NON_NULL_SQL),
    (basket.unpivot_positional, basket.UNPIVOT_POSITIONAL_SQL),
    (basket.probe_cell_types, basket.PROBE_CELL_TYPES_SQL),
    (basket.basket_monthly_values, basket.BASKET_MONTHLY_VALUES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_long_table_and_ranking(spark, sf_dir, duck):
    assert_same(basket.basket_report(spark, sf_dir).drop("data_consolidacao"), duck, basket.BASKET_LONG_SQL)
    assert_same(basket.city_ranking(spark, sf_dir), duck, basket.CITY_RANKING_SQL, ordered=True)


def _grid(spark, rows):
    return spark.createDataFrame(rows, "file string, sheet string, row_idx int, cells array<string>")


def test_dense_row_needs_ten_plausible_values(spark):
    header = ["Gasto"] + [f"C{i}" for i in range(1, 13)]
    nine = ["01-2020"] + ["100.5"] * 9 + ["0", "10000", "612,50"]
    ten = ["02-2020"] + ["200.25"] * 10 + ["-", None]
    grid = _grid(spark, [("x/cesta_basica_dieese_2020_012020_122020.xls", "S", 0, header),
                         ("x/cesta_basica_dieese_2020_012020_122020.xls", "S", 1, nine),
                         ("x/cesta_basica_dieese_2020_012020_122020.xls", "S", 2, ten),
                         ("x/cesta_basica_dieese_ano_012020_122020.xls", "S", 1, ten)])
    rows = ops.find_dense_row(grid).collect()
    assert [(r.ano, r.row_idx, r.plausible) for r in rows] == [(2020, 2, 10)]
    labels = spark.createDataFrame([(i, f"City{i}", "XX") for i in range(1, 28)], "position int, city string, uf string")
    long = ops.long_table(grid, labels, dt.datetime(2025, 1, 2, 3, 4, 5))
    got = long.orderBy("cidade").collect()
    assert len(got) == 10 and {r.valor_cesta_basica for r in got} == {200.25}
    assert got[0].linha_origem == 1 and got[0].periodo == "Jan-Dez 2020"
    assert got[0].data_consolidacao == "2025-01-02T03:04:05"


def test_pivot_fails_when_one_file_repeats_a_city(spark):
    long = spark.createDataFrame([(2020, "f", "A", 1.0), (2020, "f", "A", 2.0), (2020, "g", "A", 4.0), (2021, "h", "B", 3.0)],
                                 "ano int, arquivo_origem string, cidade string, valor_cesta_basica double")
    with pytest.raises(Exception):
        ops.pivot_year_city(long, ["A", "B"]).collect()
    ok = ops.pivot_year_city(long.where(F.col("valor_cesta_basica") > 1.5), ["B", "A"])
    assert ok.columns == ["ano", "arquivo_origem", "A", "B"]
    assert [tuple(r) for r in ok.collect()] == [(2020, "f", 2.0, None), (2020, "g", 4.0, None), (2021, "h", None, 3.0)]


def test_files_of_one_name_have_a_row_each(spark, tmp_path):
    """Made-up workbooks of the same name in two folders."""
    name = "cesta_basica_dieese_2020_012020_122020.xls"
    _grid(spark, [(f"{d}/{name}", "S", 1, ["01-2020"] + [str(v)] * 12) for d, v in (("a", 100), ("b", 200))]).write.parquet(
        str(tmp_path / "basket_cells.parquet"))
    spark.createDataFrame([(1, "Natal", "RN"), (2, "Belém", "PA")], "position int, city string, uf string").write.parquet(
        str(tmp_path / "basket_labels.parquet"))
    rows = basket.pivot_year_city(spark, str(tmp_path))
    assert rows.columns == ["ano", "arquivo_origem", "Belém", "Natal"]
    assert [tuple(r) for r in rows.collect()] == [(2020, name, 100.0, 100.0), (2020, name, 200.0, 200.0)]
    written = basket.write_basket_report(spark, str(tmp_path), str(tmp_path / "out"))
    assert spark.read.parquet(written["pivot"]).count() == 2
