"""Food-basket jobs: reshape every basket workbook grid and build the report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiocusto import tables
from regiocusto.operators import basket
from regiocusto.plans import sqlbits as q
from regiocusto.session import materialize
from regiocusto.sinks.outputs import write_report_bundle


def _grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "basket_cells")


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "basket_labels")


def basket_long(spark: SparkSession, data_dir: str, run_time: dt.datetime | None = None, paths: bool = False) -> DataFrame:
    """One value per year and city from each file's first dense row; with ``paths`` also the file's path."""
    return basket.long_table(_grid(spark, data_dir), _labels(spark, data_dir), run_time, paths=paths)


def basket_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long basket table: one value per year and labelled city from each workbook's first dense row."""
    return basket_long(spark, data_dir)


def basket_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean basket value per state and year, as (uf, ano, cesta_media)."""
    labels = _labels(spark, data_dir).select(F.col("city").alias("cidade"), "uf")
    return (basket_report(spark, data_dir).join(labels, "cidade").groupBy("uf", "ano")
            .agg(F.avg("valor_cesta_basica").alias("cesta_media")))


def basket_monthly_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month of every basket workbook: one value per month and labelled city."""
    return basket.monthly_values(_grid(spark, data_dir), _labels(spark, data_dir))


def find_dense_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per basket workbook, the first data row with at least ten plausible values, and its count."""
    return basket.find_dense_row(_grid(spark, data_dir))


def unpivot_first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet row 1 of each basket workbook, cities named by the file's own header row."""
    return basket.unpivot_first_row(_grid(spark, data_dir))


def unpivot_first_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first non-null value of each named city column of each basket workbook."""
    return basket.unpivot_first_non_null(_grid(spark, data_dir))


def unpivot_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet row 1 of each basket workbook, cities named by column position from the label table."""
    return basket.unpivot_positional(_grid(spark, data_dir), _labels(spark, data_dir))


def probe_cell_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per basket workbook, how many columns are numeric, text or empty by their first non-null cell."""
    return basket.probe_cell_types(_grid(spark, data_dir))


def pivot_year_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix of basket values per year and source file; the columns are the label table's cities, sorted."""
    cities = [r[0] for r in _labels(spark, data_dir).select("city").distinct().collect()]
    return basket.pivot_year_city(basket_long(spark, data_dir, paths=True), cities)


def yearly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: mean, minimum, maximum, sample deviation and count of basket values, rounded half to even."""
    return basket.yearly_stats(basket_long(spark, data_dir))


def city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: historical mean, minimum, maximum and count of basket values, dearest first."""
    return basket.city_ranking(basket_long(spark, data_dir))


def basket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the long basket table, stamped with the run time."""
    return basket.basket_summary(basket_long(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean basket value and its percent change from the previous calendar year."""
    return basket.year_over_year(basket_long(spark, data_dir))


def top_bottom_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five dearest and the five cheapest cities by mean basket value."""
    return basket.top_bottom_cities(basket_long(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct cities and years of the long basket table."""
    return basket.distinct_values(basket_long(spark, data_dir))


def basket_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reported basket value with the city of the label table beside those the workbooks' headers name."""
    return basket.label_audit(_grid(spark, data_dir), _labels(spark, data_dir))


def write_basket_report(spark: SparkSession, data_dir: str, out_dir: str,
                        run_time: dt.datetime | None = None, mode: str = "errorifexists") -> dict:
    """Write the report bundle: long table, pivot, yearly statistics, ranking, summary.

    The report tables are computed from one copy of the long table, so the
    grids are reshaped a single time.
    """
    long_path = f"{out_dir}/dados"
    long = materialize(basket_long(spark, data_dir, run_time, paths=True))
    long.drop("caminho").write.mode(mode).parquet(long_path)
    cities = [r[0] for r in _labels(spark, data_dir).select("city").distinct().collect()]
    sheets = {
        "pivot": basket.pivot_year_city(long, cities),
        "estatisticas_anuais": basket.yearly_stats(long),
        "ranking_cidades": basket.city_ranking(long),
        "resumo": basket.basket_summary(long, run_time),
    }
    paths = {"dados": long_path}
    paths.update(write_report_bundle({name: df.coalesce(1) for name, df in sheets.items()}, out_dir, mode))
    return paths


# ---------------------------------------------------------------------------
# DuckDB statements over the raw tables registered under their own names.

_GRID = f"""SELECT file, row_idx, cells, {q.base('file')} AS base, {q.year_from_name('file')} AS ano
            FROM basket_cells"""

_PLAUS = f"len(list_filter(cells[2:28], lambda x: {q.num('x')} > 0 AND {q.num('x')} < 10000))"

FIND_DENSE_ROW_SQL = f"""
WITH g AS ({_GRID}), r AS (
  SELECT file, ano, row_idx, CAST({_PLAUS} AS INTEGER) AS plausible FROM g WHERE ano IS NOT NULL AND row_idx >= 1
)
SELECT file, ano, CAST(min(row_idx) AS INTEGER) AS row_idx, CAST(arg_min(plausible, row_idx) AS INTEGER) AS plausible
FROM r WHERE plausible >= 10 GROUP BY file, ano
"""

_LONG = f"""
WITH g AS ({_GRID}), r AS (
  SELECT file, base, ano, row_idx, cells, {_PLAUS} AS plausible FROM g WHERE ano IS NOT NULL AND row_idx >= 1
), d AS (
  SELECT file, base, ano, min(row_idx) AS row_idx FROM r WHERE plausible >= 10 GROUP BY file, base, ano
), c AS (
  SELECT d.base, d.ano, d.row_idx, l.city AS cidade, {q.num('g.cells[l.position + 1]')} AS v
  FROM d JOIN g ON g.file = d.file AND g.row_idx = d.row_idx JOIN basket_labels l ON l.position < len(g.cells)
)
SELECT CAST(ano AS INTEGER) AS ano, cidade, {q.round_even('v')} AS valor_cesta_basica,
       CASE WHEN ano < 2025 THEN 'Jan-Dez ' ELSE 'Jan-Jul ' END || CAST(ano AS VARCHAR) AS periodo,
       base AS arquivo_origem, CAST(row_idx - 1 AS INTEGER) AS linha_origem
FROM c WHERE v > 0 AND v < 10000
"""

BASKET_LONG_SQL = _LONG


def _folded(x: str) -> str:
    return f"regexp_replace(strip_accents(lower({q.strip(x)})), '{q.WS}+', ' ', 'g')"


BASKET_LABEL_AUDIT_SQL = f"""
WITH g AS ({_GRID}), r AS (
  SELECT file, row_idx, {_PLAUS} AS plausible FROM g WHERE ano IS NOT NULL AND row_idx >= 1
), d AS (SELECT file, min(row_idx) AS row_idx FROM r WHERE plausible >= 10 GROUP BY file),
h AS (SELECT file, list_transform(cells, lambda x: nullif({q.strip('x')}, '')) AS header FROM g WHERE row_idx = 0),
ref AS (SELECT header FROM h ORDER BY len(list_filter(header[2:], lambda x: x IS NOT NULL)) DESC, file LIMIT 1)
SELECT d.file AS arquivo, CAST(l.position AS INTEGER) AS coluna, {q.round_even(q.num('g.cells[l.position + 1]'))} AS valor,
       l.city AS cidade_tabela, h.header[l.position + 1] AS cidade_arquivo, ref.header[l.position + 1] AS cidade_referencia,
       {_folded('h.header[l.position + 1]')} <> {_folded('l.city')} AS divergente
FROM d JOIN g ON g.file = d.file AND g.row_idx = d.row_idx JOIN basket_labels l ON l.position BETWEEN 1 AND len(g.cells) - 1
LEFT JOIN h ON h.file = d.file LEFT JOIN ref ON true
WHERE {q.num('g.cells[l.position + 1]')} > 0 AND {q.num('g.cells[l.position + 1]')} < 10000
"""

YEARLY_STATS_SQL = f"""
SELECT ano, {q.round_even('avg(valor_cesta_basica)')} AS Media, {q.round_even('min(valor_cesta_basica)')} AS Minimo,
       {q.round_even('max(valor_cesta_basica)')} AS Maximo, {q.round_even('stddev_samp(valor_cesta_basica)')} AS Desvio_Padrao,
       count(*) AS Cidades
FROM ({_LONG}) GROUP BY ano
"""

CITY_RANKING_SQL = f"""
SELECT cidade, {q.round_even('avg(valor_cesta_basica)')} AS Media_Historica, {q.round_even('min(valor_cesta_basica)')} AS Valor_Min,
       {q.round_even('max(valor_cesta_basica)')} AS Valor_Max, count(*) AS Anos_Dados
FROM ({_LONG}) GROUP BY cidade ORDER BY Media_Historica DESC, cidade ASC
"""

YEAR_OVER_YEAR_SQL = f"""
WITH y AS (SELECT ano, avg(valor_cesta_basica) AS media FROM ({_LONG}) GROUP BY ano)
SELECT a.ano, a.media, CASE WHEN b.media <> 0 THEN (a.media - b.media) / b.media * 100 END AS variacao_pct
FROM y a LEFT JOIN y b ON b.ano = a.ano - 1
"""

TOP_BOTTOM_CITIES_SQL = f"""
WITH m AS (SELECT cidade, avg(valor_cesta_basica) AS media FROM ({_LONG}) GROUP BY cidade),
r AS (SELECT cidade, media, row_number() OVER (ORDER BY media DESC, cidade) AS t,
             row_number() OVER (ORDER BY media ASC, cidade) AS b FROM m)
SELECT 'mais_caras' AS grupo, CAST(t AS INTEGER) AS posicao, cidade, media FROM r WHERE t <= 5
UNION ALL
SELECT 'mais_baratas', CAST(b AS INTEGER), cidade, media FROM r WHERE b <= 5
"""

DISTINCT_VALUES_SQL = f"""
SELECT DISTINCT 'cidade' AS campo, cidade AS valor FROM ({_LONG}) WHERE cidade IS NOT NULL
UNION
SELECT DISTINCT 'ano', CAST(ano AS VARCHAR) FROM ({_LONG})
"""

_NAME = f"CASE WHEN h.cells[j + 1] IS NULL THEN 'Unnamed: ' || CAST(j AS VARCHAR) ELSE {q.strip('h.cells[j + 1]')} END"

UNPIVOT_FIRST_ROW_SQL = f"""
WITH g AS ({_GRID} ), h AS (SELECT * FROM g WHERE row_idx = 0 AND ano IS NOT NULL),
r AS (SELECT * FROM g WHERE row_idx = 1 AND ano IS NOT NULL),
c AS (SELECT r.ano, r.base, {_NAME} AS cidade, r.cells[j + 1] AS cell
      FROM r LEFT JOIN h ON h.file = r.file, range(1, len(r.cells)) t(j) WHERE r.cells[j + 1] IS NOT NULL)
SELECT CAST(ano AS INTEGER) AS ano, 1 AS mes_inicial, CASE WHEN ano < 2025 THEN 12 ELSE 7 END AS mes_final,
       CAST(ano AS VARCHAR) AS periodo, cidade, {q.num('cell')} AS valor_cesta_basica, cell AS valor_original,
       base AS arquivo_origem
FROM c WHERE NOT starts_with(cidade, 'Unnamed') AND cidade <> 'nan' AND length(cidade) >= 2
"""

UNPIVOT_FIRST_NON_NULL_SQL = f"""
WITH g AS ({_GRID}), h AS (SELECT * FROM g WHERE row_idx = 0 AND ano IS NOT NULL),
e AS (SELECT g.file, g.base, g.ano, g.row_idx, j, g.cells[j + 1] AS cell
      FROM g, range(1, len(g.cells)) t(j) WHERE g.ano IS NOT NULL AND g.row_idx >= 1 AND g.cells[j + 1] IS NOT NULL),
f AS (SELECT file, base, ano, j, arg_min(cell, row_idx) AS valor_texto FROM e GROUP BY file, base, ano, j),
n AS (SELECT f.*, {_NAME} AS cidade FROM f LEFT JOIN h ON h.file = f.file)
SELECT CAST(ano AS INTEGER) AS ano, cidade, {q.num('valor_texto')} AS valor_cesta_basica, valor_texto, base AS arquivo
FROM n WHERE NOT contains(cidade, 'Unnamed') AND length(cidade) >= 3
"""

UNPIVOT_POSITIONAL_SQL = f"""
WITH g AS ({_GRID}),
c AS (SELECT g.ano, g.base, l.city AS cidade, {q.num('g.cells[l.position + 1]')} AS v
      FROM g JOIN basket_labels l ON l.position < len(g.cells) WHERE g.row_idx = 1 AND g.ano IS NOT NULL)
SELECT CAST(ano AS INTEGER) AS ano, cidade, v AS valor_cesta_basica, base AS arquivo_origem FROM c WHERE v > 0
"""

PROBE_CELL_TYPES_SQL = f"""
WITH w AS (SELECT file, max(len(cells)) AS n FROM basket_cells GROUP BY file),
p AS (SELECT file, j FROM w, range(0, n) t(j)),
e AS (SELECT file, row_idx, j, cells[j + 1] AS cell FROM basket_cells, range(0, len(cells)) t(j)
      WHERE row_idx >= 1 AND cells[j + 1] IS NOT NULL),
f AS (SELECT file, j, arg_min(cell, row_idx) AS first FROM e GROUP BY file, j),
c AS (SELECT p.file, CASE WHEN f.first IS NULL THEN 'nulo'
                          WHEN regexp_full_match(f.first, '{q.PLAIN}') THEN 'numerico' ELSE 'texto' END AS classe
      FROM p LEFT JOIN f ON f.file = p.file AND f.j = p.j)
SELECT file, classe, count(*) AS colunas FROM c GROUP BY file, classe
"""


BASKET_MONTHLY_VALUES_SQL = f"""
WITH g AS ({_GRID}),
r AS (SELECT *, {q.strip('cells[1]')} AS lab FROM g WHERE ano IS NOT NULL AND row_idx >= 1),
m AS (SELECT *, CAST(substr(lab, 1, 2) AS INTEGER) AS mes, CAST(substr(lab, 4, 4) AS INTEGER) AS ano_mes
      FROM r WHERE regexp_full_match(lab, '[0-9]{{2}}-[0-9]{{4}}')),
c AS (SELECT m.ano_mes, m.mes, m.base, m.row_idx, l.city AS cidade, {q.num('m.cells[l.position + 1]')} AS v
      FROM m JOIN basket_labels l ON l.position < len(m.cells) WHERE m.mes BETWEEN 1 AND 12)
SELECT ano_mes AS ano, mes, cidade, {q.round_even('v')} AS valor_cesta_basica, base AS arquivo_origem,
       CAST(row_idx - 1 AS INTEGER) AS linha_origem
FROM c WHERE v > 0 AND v < 10000
"""
