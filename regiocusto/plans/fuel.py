"""Weekly fuel survey jobs: typed survey tables and monthly price indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiocusto import tables
from regiocusto.operators import fuel
from regiocusto.plans import sqlbits
from regiocusto.sinks.outputs import parquet_inventory, write_by_category
from regiocusto.sources import grids


def _grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "survey_cells")


def survey_summary_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weekly city-summary workbook grid as one typed survey table."""
    return grids.summary_survey(_grid(spark, data_dir))


def survey_station_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weekly per-station workbook grid as one typed station price table."""
    return grids.station_survey(_grid(spark, data_dir))


def fuel_monthly_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price statistics per fuel category and state."""
    return fuel.monthly_price_index(survey_summary_ingest(spark, data_dir))


def approx_monthly_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly index with an approximate median and city count."""
    return fuel.monthly_price_index(survey_summary_ingest(spark, data_dir), approx=True)


def regional_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statistics of each price column per state and per region, products pooled."""
    return fuel.regional_price_index(survey_summary_ingest(spark, data_dir))


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of the summary survey per category and overall."""
    return fuel.coverage_summary(survey_summary_ingest(spark, data_dir))


def fuel_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel family of every distinct product name of both survey kinds."""
    rows, _ = grids.survey_tables(_grid(spark, data_dir))
    return fuel.product_families(rows.select("produto"))


def station_price_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly spread of station prices per city and category."""
    return fuel.station_price_dispersion(survey_station_ingest(spark, data_dir))


def fuel_price_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean price per category and state with the change from the year before."""
    return fuel.yearly_price_change(survey_summary_ingest(spark, data_dir))


def approx_distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct cities and stations per state from the station survey."""
    return fuel.distinct_cities_by_state(survey_station_ingest(spark, data_dir))


def promote_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """The header row of every survey workbook."""
    return grids.promoted_headers(_grid(spark, data_dir))


def clean_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned header names of every survey workbook."""
    return grids.header_names(_grid(spark, data_dir))


def write_survey_tables(spark: SparkSession, data_dir: str, out_dir: str, mode: str = "errorifexists") -> dict:
    """Write both typed survey tables as Parquet, and the files skipped for having no period.

    Every survey row is written once, into the table of its kind.  Writers fail
    on an existing output unless ``mode='overwrite'`` is given.
    """
    grid = _grid(spark, data_dir)
    skipped = [grids.skipped_survey_files(grid, kind).withColumn("tipo_dados", F.lit(kind)) for kind in grids.SURVEY_KINDS]
    written = {"survey_summary": grids.survey_table(grid, "resumo"), "survey_station": grids.survey_table(grid, "revendas"),
               "survey_skipped": skipped[0].unionByName(skipped[1])}
    for name, df in written.items():
        df.write.mode(mode).parquet(f"{out_dir}/{name}")
    return {name: f"{out_dir}/{name}" for name in written}


def write_fuel_indices(spark: SparkSession, data_dir: str, out_dir: str, survey: DataFrame | None = None,
                       mode: str = "errorifexists") -> dict:
    """Write survey rows and the monthly index, each partitioned by category.

    Survey rows carry ``combustivel_principal`` and are written in one pass
    with ``partitionBy``; the index is partitioned by ``combustivel``.
    ``survey`` may be an already written survey table, so the grids are not
    promoted again.
    """
    survey = survey_summary_ingest(spark, data_dir) if survey is None else survey
    rows_path = write_by_category(fuel.survey_by_category(survey), f"{out_dir}/survey_by_category",
                                  "combustivel_principal", mode)
    index_path = write_by_category(fuel.monthly_price_index(survey), f"{out_dir}/monthly_index", "combustivel", mode)
    return {"survey_by_category": rows_path, "monthly_index": index_path}


def write_regional_index(spark: SparkSession, data_dir: str, out_dir: str, survey: DataFrame | None = None,
                         mode: str = "errorifexists") -> str:
    """Write the regional price index table."""
    path = f"{out_dir}/regional_index"
    survey = survey_summary_ingest(spark, data_dir) if survey is None else survey
    fuel.regional_price_index(survey).write.mode(mode).parquet(path)
    return path


def survey_output_readback(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows and bytes per written output file and in total.

    Reads the written survey and index outputs back through the scan's
    ``_metadata`` column; the total is a ``rollup`` row with null file.
    When ``out_dir`` is not given the outputs are written first under the
    session's checkpoint folder.
    """
    from regiocusto.session import scratch_dir
    import uuid
    if out_dir is None:
        out_dir = scratch_dir(spark, f"survey-outputs-{uuid.uuid4().hex}")
        written = write_survey_tables(spark, data_dir, out_dir)
        survey = spark.read.parquet(written["survey_summary"])
        write_fuel_indices(spark, data_dir, out_dir, survey)
        write_regional_index(spark, data_dir, out_dir, survey)
    names = ("survey_summary", "survey_station", "survey_by_category", "monthly_index", "regional_index")
    return parquet_inventory(spark, {name: f"{out_dir}/{name}" for name in names})


# ---------------------------------------------------------------------------
# DuckDB statements stating what the survey jobs return, over the raw tables
# registered as views under their own names.  Tests compare the jobs with them.

_WS = sqlbits.WS
_price_sql = sqlbits.price


def _clean_sql(x: str) -> str:
    collapsed = f"regexp_replace(coalesce({x}, ''), '{_WS}+', ' ', 'g')"
    return f"regexp_replace({collapsed}, '^[^A-Za-z0-9]+|[^A-Za-z0-9]+$', '', 'g')"


def _norm_sql(x: str) -> str:
    return f"replace(strip_accents(lower({_clean_sql(x)})), ' ', '_')"


_CATEGORY_SQL = """CASE produto
    WHEN 'GASOLINA COMUM' THEN 'gasolina' WHEN 'GASOLINA ADITIVADA' THEN 'gasolina_aditivada'
    WHEN 'ETANOL' THEN 'etanol' WHEN 'ETANOL HIDRATADO' THEN 'etanol'
    WHEN 'ÓLEO DIESEL' THEN 'diesel' WHEN 'DIESEL' THEN 'diesel'
    WHEN 'ÓLEO DIESEL S10' THEN 'diesel_s10' WHEN 'DIESEL S10' THEN 'diesel_s10'
    WHEN 'GNV' THEN 'gnv' WHEN 'GLP' THEN 'glp'
    ELSE replace(lower(produto), ' ', '_') END"""


def _survey_sql(kind: str) -> str:
    markers, columns = grids.SURVEY_KINDS[kind]
    marker_list = ", ".join(f"'{m}'" for m in markers)
    picks = ",\n    ".join(f"d.cells[list_position(h.names, '{c}')] AS {c}" for c in columns)
    pair = r"(\d{4}-\d{2}-\d{2})_(\d{4}-\d{2}-\d{2})"
    return f"""
WITH g AS (
  SELECT file, row_idx, cells, regexp_extract(file, '[^/]+$') AS base FROM survey_cells
  WHERE contains(regexp_extract(file, '[^/]+$'), '{kind}')
), hi AS (
  SELECT file, coalesce(min(row_idx) FILTER (WHERE list_bool_or(list_transform(cells, lambda x: lower(x) IN ({marker_list})))), 0) AS hdr
  FROM g GROUP BY file
), h AS (
  SELECT g.file, hi.hdr, list_transform(g.cells, lambda x: {_norm_sql('x')}) AS names,
         CAST(try_strptime(nullif(regexp_extract(g.base, '{pair}', 1), ''), '%Y-%m-%d') AS DATE) AS s,
         CAST(try_strptime(nullif(regexp_extract(g.base, '{pair}', 2), ''), '%Y-%m-%d') AS DATE) AS e
  FROM g JOIN hi ON g.file = hi.file AND g.row_idx = hi.hdr
)
SELECT {picks},
    h.s AS data_inicio, h.e AS data_fim, CAST(year(h.s) AS INTEGER) AS ano, CAST(month(h.s) AS INTEGER) AS mes,
    CAST(weekofyear(h.s) AS INTEGER) AS semana_ano,
    strftime(h.s, '%Y-%m-%d') || ' a ' || strftime(h.e, '%Y-%m-%d') AS periodo_string,
    '{kind}' AS tipo_dados, d.base AS arquivo_origem
FROM g d JOIN h ON d.file = h.file
WHERE d.row_idx > h.hdr AND h.s IS NOT NULL AND h.e IS NOT NULL
  AND list_bool_or(list_transform(d.cells, lambda x: x IS NOT NULL))
"""


SUMMARY_SURVEY_SQL = _survey_sql("resumo")
STATION_SURVEY_SQL = _survey_sql("revendas")

MONTHLY_PRICE_INDEX_SQL = f"""
WITH s AS ({SUMMARY_SURVEY_SQL}),
p AS (SELECT {_CATEGORY_SQL} AS combustivel, ano, mes, estado, municipio,
             {_price_sql('preco_medio_revenda')} AS preco
      FROM s WHERE produto IS NOT NULL AND estado IS NOT NULL)
SELECT combustivel, ano, mes, estado, avg(preco) AS preco_medio, median(preco) AS preco_mediano,
       min(preco) AS preco_min, max(preco) AS preco_max, stddev_samp(preco) AS preco_std,
       count(DISTINCT municipio) AS num_municipios, count(*) AS num_registros
FROM p GROUP BY combustivel, ano, mes, estado HAVING count(preco) > 0
"""


def _regional_sql() -> str:
    stats = []
    for c in fuel.REGIONAL_PRICE_COLUMNS:
        stats += [f"avg({c}) AS {c}_media", f"median({c}) AS {c}_mediana", f"min({c}) AS {c}_min",
                  f"max({c}) AS {c}_max", f"stddev_samp({c}) AS {c}_std"]
    prices = ", ".join(f"{_price_sql(c)} AS {c}" for c in fuel.REGIONAL_PRICE_COLUMNS)
    return f"""
WITH s AS ({SUMMARY_SURVEY_SQL}),
p AS (SELECT ano, mes, 'estado' AS tipo_regiao, estado AS regiao, {prices} FROM s
      UNION ALL
      SELECT ano, mes, 'regiao' AS tipo_regiao, regiao AS regiao, {prices} FROM s)
SELECT ano, mes, tipo_regiao, regiao, count(*) AS registros_base, {", ".join(stats)}
FROM p WHERE regiao IS NOT NULL GROUP BY ano, mes, tipo_regiao, regiao
"""


REGIONAL_PRICE_INDEX_SQL = _regional_sql()

COVERAGE_SUMMARY_SQL = f"""
WITH s AS ({SUMMARY_SURVEY_SQL}),
c AS (SELECT {_CATEGORY_SQL} AS combustivel, * EXCLUDE (produto) FROM s)
SELECT combustivel, count(*) AS registros, min(data_inicio) AS data_inicial, max(data_fim) AS data_final,
       list_sort(list_distinct(list(ano))) AS anos, count(DISTINCT estado) AS estados,
       count(DISTINCT municipio) AS municipios
FROM c WHERE combustivel IS NOT NULL GROUP BY combustivel
UNION ALL
SELECT NULL, count(*), min(data_inicio), max(data_fim), list_sort(list_distinct(list(ano))),
       count(DISTINCT estado), count(DISTINCT municipio) FROM c
"""

FUEL_PRICE_YOY_SQL = f"""
WITH s AS ({SUMMARY_SURVEY_SQL}),
p AS (SELECT {_CATEGORY_SQL} AS combustivel, estado, ano, {_price_sql('preco_medio_revenda')} AS preco FROM s),
y AS (SELECT combustivel, estado, ano, avg(preco) AS preco_medio, count(*) AS registros FROM p
      WHERE combustivel IS NOT NULL AND estado IS NOT NULL AND preco IS NOT NULL
      GROUP BY combustivel, estado, ano)
SELECT a.combustivel, a.estado, a.ano, a.preco_medio, a.registros,
       100 * (a.preco_medio / b.preco_medio - 1) AS variacao_pct
FROM y a LEFT JOIN y b ON a.combustivel = b.combustivel AND a.estado = b.estado AND b.ano = a.ano - 1
"""

STATION_PRICE_DISPERSION_SQL = f"""
WITH s AS ({STATION_SURVEY_SQL}),
p AS (SELECT data_inicio, estado, municipio, cnpj, {_CATEGORY_SQL} AS combustivel,
             {_price_sql('preco_de_revenda')} AS preco FROM s)
SELECT data_inicio, estado, municipio, combustivel, count(DISTINCT cnpj) AS postos, count(*) AS registros,
       avg(preco) AS preco_medio, min(preco) AS preco_min, max(preco) AS preco_max,
       stddev_samp(preco) AS preco_std, stddev_samp(preco) / avg(preco) AS coef_var
FROM p WHERE combustivel IS NOT NULL AND estado IS NOT NULL AND municipio IS NOT NULL AND preco IS NOT NULL
GROUP BY data_inicio, estado, municipio, combustivel
"""

FUEL_FAMILY_SQL = f"""
WITH s AS (SELECT produto FROM ({SUMMARY_SURVEY_SQL}) UNION ALL SELECT produto FROM ({STATION_SURVEY_SQL})),
c AS (SELECT produto, count(*) AS linhas FROM s WHERE produto IS NOT NULL GROUP BY produto)
SELECT produto, CASE
    WHEN contains(lower(produto), 'gasolin') THEN 'gasolina'
    WHEN contains(lower(produto), 'etanol') OR contains(lower(produto), 'alcool') OR contains(lower(produto), 'álcool') THEN 'etanol'
    WHEN contains(lower(produto), 'diesel') THEN 'diesel'
    WHEN contains(lower(produto), 'gnv') OR contains(lower(produto), 'gás natural') THEN 'gnv'
    ELSE 'outro' END AS familia, linhas FROM c
"""


def _header_sql() -> str:
    sm = ", ".join(f"'{m}'" for m in grids.SUMMARY_MARKERS)
    st = ", ".join(f"'{m}'" for m in grids.STATION_MARKERS)
    return f"""
WITH g AS (
  SELECT file, row_idx, cells,
         CASE WHEN contains(regexp_extract(file, '[^/]+$'), 'resumo') THEN 'resumo'
              WHEN contains(regexp_extract(file, '[^/]+$'), 'revendas') THEN 'revendas' END AS tipo
  FROM survey_cells
), m AS (
  SELECT file, tipo, min(row_idx) FILTER (WHERE
           (tipo = 'resumo' AND list_bool_or(list_transform(cells, lambda x: lower(x) IN ({sm}))))
           OR (tipo = 'revendas' AND list_bool_or(list_transform(cells, lambda x: lower(x) IN ({st}))))) AS mi
  FROM g WHERE tipo IS NOT NULL GROUP BY file, tipo
)
SELECT m.file, m.tipo, CAST(coalesce(m.mi, 0) AS INTEGER) AS header_row_idx, m.mi IS NOT NULL AS marcador,
       CAST(coalesce(len(g.cells), 0) AS INTEGER) AS colunas, g.cells AS header
FROM m LEFT JOIN g ON g.file = m.file AND g.row_idx = coalesce(m.mi, 0)
"""


HEADER_ROWS_SQL = _header_sql()
PROMOTE_HEADER_SQL = f"SELECT file, tipo, header_row_idx, marcador, colunas FROM ({HEADER_ROWS_SQL})"
CLEAN_COLUMN_NAMES_SQL = f"""
SELECT file, CAST(i - 1 AS INTEGER) AS posicao, header[i] AS original, {_clean_sql('header[i]')} AS limpo
FROM ({HEADER_ROWS_SQL}) h, range(1, len(h.header) + 1) r(i)
"""


def detect_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roles of every distinct cleaned survey column name, by keyword."""
    return grids.column_roles(_grid(spark, data_dir))


def file_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structure of every survey workbook as read with row 0 as header."""
    return grids.file_structure(_grid(spark, data_dir))


def _roles_sql() -> str:
    def any_of(words):
        return " OR ".join(f"contains(lower(nome), '{w}')" for w in words)
    roles = ", ".join(f"({any_of(w)}) AS {r}" for r, w in grids.ROLE_KEYWORDS.items())
    return f"""
WITH n AS (SELECT file, limpo AS nome FROM ({CLEAN_COLUMN_NAMES_SQL}) WHERE limpo <> '')
SELECT nome, {roles}, count(DISTINCT file) AS arquivos FROM n GROUP BY nome
"""


DETECT_COLUMN_ROLES_SQL = _roles_sql()


def _structure_sql() -> str:
    geo = " OR ".join(f"contains(lower(x), '{w}')" for w in grids.STRUCTURE_GEO)
    price = " OR ".join(f"contains(lower(x), '{w}')" for w in grids.STRUCTURE_PRICE)
    return f"""
WITH s AS (SELECT file, CAST(max(len(cells)) AS INTEGER) AS colunas, count(*) FILTER (WHERE row_idx > 0) AS linhas
           FROM survey_cells GROUP BY file),
h AS (SELECT file, cells AS header FROM survey_cells WHERE row_idx = 0),
f AS (SELECT file, list(cells ORDER BY row_idx) AS primeiras FROM (
        SELECT *, row_number() OVER (PARTITION BY file ORDER BY row_idx) AS k FROM survey_cells WHERE row_idx > 0)
      WHERE k <= 3 GROUP BY file),
p AS (SELECT s.file, j FROM s, range(0, s.colunas) t(j)),
nn AS (SELECT p.file, p.j, count(c.cells[p.j + 1]) AS n FROM p LEFT JOIN survey_cells c ON c.file = p.file AND c.row_idx > 0
       GROUP BY p.file, p.j),
agg AS (SELECT nn.file, list(coalesce(h.header[nn.j + 1], 'Unnamed: ' || CAST(nn.j AS VARCHAR)) ORDER BY nn.j) AS nomes,
               list(s.linhas - nn.n ORDER BY nn.j) AS nulos
        FROM nn JOIN s ON s.file = nn.file LEFT JOIN h ON h.file = nn.file GROUP BY nn.file)
SELECT s.file, s.linhas, s.colunas, coalesce(agg.nomes, []) AS nomes, CAST(coalesce(agg.nulos, []) AS BIGINT[]) AS nulos,
       coalesce(f.primeiras, []) AS primeiras,
       list_filter(coalesce(agg.nomes, []), lambda x: {geo}) AS geograficas,
       list_filter(coalesce(agg.nomes, []), lambda x: {price}) AS precos
FROM s LEFT JOIN agg ON agg.file = s.file LEFT JOIN f ON f.file = s.file
"""


FILE_STRUCTURE_SQL = _structure_sql()
