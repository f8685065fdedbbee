"""Collection jobs over landed payloads and the attempts log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from regiocusto import tables
from regiocusto.operators import collection as ops
from regiocusto.plans import sqlbits as q
from regiocusto.sources.grids import NUMBER, STATION_MARKERS, SUMMARY_MARKERS, workbook_contents


def _payloads(spark, data_dir):
    return tables.load(spark, data_dir, "payloads")


def _attempts(spark, data_dir):
    return tables.load(spark, data_dir, "attempts")


def file_inventory(spark: SparkSession, data_dir: str, pattern: str = "*.xls*") -> DataFrame:
    """Name and size of every landed file whose base name matches a glob (default '*.xls*')."""
    return ops.file_inventory(_payloads(spark, data_dir), pattern)


def files_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket files per year with total and mean size in KB, and a grand-total row."""
    return ops.files_by_year(_payloads(spark, data_dir))


def missing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years between the first and last basket file year that have no file."""
    return ops.missing_years(_payloads(spark, data_dir))


def first_n_files(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n landed files in path order."""
    return ops.first_n_files(_payloads(spark, data_dir), n)


def sample_files(spark: SparkSession, data_dir: str, n: int = 3, seed: int = 42) -> DataFrame:
    """A repeatable pseudo-random pick of up to n basket files for a spot check."""
    return ops.sample_files(_payloads(spark, data_dir), n, seed)


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file with its kind, sniffed format, validity and the first rule it fails."""
    return ops.validate_payloads(_payloads(spark, data_dir))


def landed_workbook_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file with its error, or its rows, columns, column types and nulls."""
    grid = tables.load(spark, data_dir, "survey_cells").unionByName(tables.load(spark, data_dir, "basket_cells"))
    return ops.workbook_report(_payloads(spark, data_dir), workbook_contents(grid))


def payload_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes and valid files per kind of landed file, unknown kinds kept apart."""
    return ops.route_payloads(_payloads(spark, data_dir))


def write_routed_payloads(spark: SparkSession, data_dir: str, out_dir: str, mode: str = "errorifexists") -> str:
    """Write the payload table partitioned by kind; the landed sources stay in place."""
    from regiocusto.functions.classify import file_kind
    from pyspark.sql import functions as F
    path = f"{out_dir}/payloads_by_kind"
    (_payloads(spark, data_dir).withColumn("kind", file_kind(F.col("path")))
     .hint("rebalance", F.col("kind")).write.mode(mode).partitionBy("kind").parquet(path))
    return path


def basket_pending_periods(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
                           first_year: int = 2018, mode: str = "anual") -> DataFrame:
    """Planned basket periods as of a date, marked existing or pending."""
    planned = ops.plan_periods(spark, as_of or dt.date.today(), first_year, mode)
    return ops.pending_periods(planned, _payloads(spark, data_dir))


def periods_to_request(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
                       first_year: int = 2018, mode: str = "anual") -> DataFrame:
    """Only the pending periods: a resumed collection requests these and never
    overwrites a landed file."""
    from pyspark.sql import functions as F
    return basket_pending_periods(spark, data_dir, as_of, first_year, mode).where(F.col("status") == "pendente")


def run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection run: attempts, successes, failures, skips, success rate, bytes and rows."""
    return ops.run_stats(_attempts(spark, data_dir))


def collection_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One log record per collection run: counts, collected files, errors, period range, start and end."""
    return ops.run_log(_attempts(spark, data_dir))


def write_run_logs(spark: SparkSession, data_dir: str, out_dir: str, mode: str = "errorifexists") -> str:
    """Write one JSON log per run (a folder per run_id)."""
    from regiocusto.sinks.outputs import write_run_log
    return write_run_log(collection_run_log(spark, data_dir), f"{out_dir}/run_logs", "run_id", mode)


def running_progress(spark: SparkSession, data_dir: str, step: int = 5) -> DataFrame:
    """Cumulative successes, success rate and rows at every fifth attempt of each run."""
    return ops.running_progress(_attempts(spark, data_dir), step)


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attempts log without verbatim repeated rows."""
    return ops.dedup_rows(_attempts(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB statements over the raw tables registered under their own names.

FILE_INVENTORY_SQL = f"""
SELECT path, {q.base('path')} AS nome, length AS bytes, round(length / 1024, 2) AS tamanho_kb
FROM payloads WHERE {q.base('path')} GLOB '*.xls*'
"""

FILES_BY_YEAR_SQL = f"""
WITH f AS (SELECT {q.year_from_name('path')} AS ano, length FROM payloads
           WHERE starts_with({q.base('path')}, 'cesta_basica_dieese_'))
SELECT ano, count(*) AS arquivos, round(sum(length) / 1024, 2) AS total_kb, round(avg(length) / 1024, 2) AS media_kb
FROM f WHERE ano IS NOT NULL GROUP BY ROLLUP (ano)
"""

MISSING_YEARS_SQL = f"""
WITH y AS (SELECT DISTINCT {q.year_from_name('path')} AS ano FROM payloads
           WHERE starts_with({q.base('path')}, 'cesta_basica_dieese_')),
y2 AS (SELECT ano FROM y WHERE ano IS NOT NULL),
b AS (SELECT min(ano) AS lo, max(ano) AS hi FROM y2)
SELECT CAST(r.ano AS INTEGER) AS ano FROM b, range(b.lo + 1, b.hi) r(ano)
WHERE b.hi - b.lo >= 2 AND r.ano NOT IN (SELECT ano FROM y2)
"""

FIRST_N_FILES_SQL = "SELECT path, length FROM payloads ORDER BY path LIMIT 20"

def _latin1_sql() -> str:
    byte = "CAST('0x' || hex(content[i:i]) AS INTEGER)"
    return ("array_to_string(list_transform(range(1, least(octet_length(content), 500) + 1), "
            f"lambda i: chr({byte})), '')")


PAYLOAD_VALIDATION_SQL = f"""
WITH p AS (
  SELECT path, length, status, ends_with({q.base('path')}, '.xlsx') AS xlsx, {_latin1_sql()} AS head, content,
         CASE WHEN contains(lower({q.base('path')}), 'resumo') THEN 'resumo'
              WHEN contains(lower({q.base('path')}), 'revenda') THEN 'revenda'
              WHEN contains(lower({q.base('path')}), 'cesta') THEN 'cesta' ELSE 'desconhecido' END AS kind
  FROM payloads
), f AS (
  SELECT *, CASE WHEN octet_length(content) >= 4 AND hex(content[1:4]) = '504B0304' THEN 'xlsx'
                 WHEN octet_length(content) >= 8 AND hex(content[1:8]) = 'D0CF11E0A1B11AE1' THEN 'xls'
                 WHEN contains(lower(head), '<html') OR contains(lower(head), '<!doctype') THEN 'html'
                 WHEN contains(head, '<') AND contains(head, '>') THEN 'markup' ELSE 'unknown' END AS format
  FROM p
), r AS (
  SELECT *, CASE WHEN xlsx AND coalesce(status, -1) <> 200 THEN 'status'
                 WHEN length <= 0 THEN 'empty'
                 WHEN xlsx AND length <= 1000 THEN 'too_small'
                 WHEN xlsx AND format <> 'xlsx' THEN 'format'
                 WHEN NOT xlsx AND format NOT IN ('xls', 'xlsx') THEN 'format' END AS reason
  FROM f
)
SELECT path, kind, format, length, status, reason IS NULL AS valid, reason FROM r
"""

def _marked_sql(markers) -> str:
    return f"len(list_filter(cells, lambda x: lower(x) IN ({', '.join(repr(m) for m in markers)}))) > 0"


LANDED_WORKBOOK_REPORT_SQL = f"""
WITH g AS (SELECT file, row_idx, cells FROM survey_cells UNION ALL SELECT file, row_idx, cells FROM basket_cells),
i AS (SELECT file, coalesce(min(row_idx) FILTER (WHERE CASE WHEN contains({q.base('file')}, 'resumo') THEN {_marked_sql(SUMMARY_MARKERS)}
               WHEN contains({q.base('file')}, 'revendas') THEN {_marked_sql(STATION_MARKERS)} END), 0) AS cabecalho,
             max(len(cells)) AS colunas FROM g GROUP BY file),
h AS (SELECT i.file, cabecalho, colunas, cells AS header FROM i LEFT JOIN g ON g.file = i.file AND g.row_idx = cabecalho),
n AS (SELECT h.file, count(*) FILTER (WHERE g.row_idx > cabecalho) AS linhas FROM h JOIN g ON g.file = h.file GROUP BY h.file),
c AS (SELECT h.file, j AS pos, count(g.cells[j]) AS filled,
             count(*) FILTER (WHERE regexp_full_match({q.strip('g.cells[j]')}, '{NUMBER}')) AS numbers
      FROM h JOIN g ON g.file = h.file AND g.row_idx > cabecalho, range(1, colunas + 1) t(j) GROUP BY h.file, j),
k AS (SELECT h.file, coalesce(list(header[j] ORDER BY j), []) AS nomes,
             list(CASE WHEN coalesce(filled, 0) = 0 THEN 'vazio' WHEN numbers = filled THEN 'numero' WHEN numbers = 0 THEN 'texto'
                       ELSE 'misto' END ORDER BY j) AS tipos,
             list(n.linhas - coalesce(filled, 0) ORDER BY j) AS nulos
      FROM h JOIN n ON n.file = h.file, range(1, colunas + 1) t(j) LEFT JOIN c ON c.file = h.file AND c.pos = j GROUP BY h.file),
p AS (SELECT path, coalesce(reason, CASE WHEN h.file IS NULL THEN 'leitura' END) AS erro, h.*
      FROM ({PAYLOAD_VALIDATION_SQL}) LEFT JOIN h ON h.file = path)
SELECT path, erro, CAST(cabecalho AS INTEGER) AS cabecalho, linhas, CAST(colunas AS INTEGER) AS colunas, nomes, tipos, nulos
FROM (SELECT p.path, p.erro, CASE WHEN erro IS NULL THEN cabecalho END AS cabecalho, CASE WHEN erro IS NULL THEN linhas END AS linhas,
             CASE WHEN erro IS NULL THEN colunas END AS colunas, CASE WHEN erro IS NULL THEN nomes END AS nomes,
             CASE WHEN erro IS NULL THEN tipos END AS tipos, CASE WHEN erro IS NULL THEN nulos END AS nulos
      FROM p LEFT JOIN n ON n.file = p.path LEFT JOIN k ON k.file = p.path)
"""

PAYLOAD_ROUTING_SQL = f"""
SELECT kind, count(*) AS files, sum(length) AS total_bytes, count(*) FILTER (WHERE valid) AS valid_files
FROM ({PAYLOAD_VALIDATION_SQL}) GROUP BY kind
"""

_CLEAN_ATTEMPTS = f"SELECT *, lower({q.strip('status')}) AS st FROM (SELECT DISTINCT * FROM attempts)"

RUN_STATS_SQL = f"""
WITH a AS ({_CLEAN_ATTEMPTS}),
g AS (SELECT run_id, count(*) FILTER (WHERE st <> 'existente') AS tentativas,
             count(*) FILTER (WHERE st = 'sucesso') AS sucessos, count(*) FILTER (WHERE st = 'falha') AS falhas,
             count(*) FILTER (WHERE st = 'existente') AS existentes,
             coalesce(sum(bytes) FILTER (WHERE st = 'sucesso'), 0) AS bytes_total,
             coalesce(sum(rows) FILTER (WHERE st = 'sucesso'), 0) AS linhas_total
      FROM a GROUP BY run_id)
SELECT run_id, tentativas, sucessos, falhas, existentes,
       CASE WHEN tentativas = 0 THEN 0.0 ELSE 100.0 * sucessos / tentativas END AS taxa_sucesso,
       CAST(bytes_total AS BIGINT) AS bytes_total, CAST(linhas_total AS BIGINT) AS linhas_total
FROM g
"""

RUNNING_PROGRESS_SQL = f"""
WITH a AS ({_CLEAN_ATTEMPTS}),
w AS (SELECT run_id, file, CAST(row_number() OVER (PARTITION BY run_id ORDER BY seq) AS INTEGER) AS n,
             sum(CASE WHEN st = 'sucesso' THEN 1 ELSE 0 END) OVER (PARTITION BY run_id ORDER BY seq) AS s,
             coalesce(sum(CASE WHEN st = 'sucesso' THEN rows END) OVER (PARTITION BY run_id ORDER BY seq), 0) AS l
      FROM a)
SELECT run_id, n, CAST(s AS BIGINT) AS sucessos, 100.0 * s / n AS taxa, CAST(l AS BIGINT) AS linhas, file AS ultimo_arquivo
FROM w WHERE n % 5 = 0
"""

DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM attempts"

COLLECTION_RUN_LOG_SQL = f"""
WITH a AS ({_CLEAN_ATTEMPTS})
SELECT run_id, count(*) AS total_periodos, count(*) FILTER (WHERE st = 'sucesso') AS sucessos,
       count(*) FILTER (WHERE st = 'falha') AS falhas,
       coalesce(list({{'arquivo': file,
              'ano': CASE WHEN regexp_full_match(period, '[0-9]{{6}}_[0-9]{{6}}') THEN TRY_CAST(substr(period, 3, 4) AS INTEGER)
                          ELSE TRY_CAST(substr(period, 1, 4) AS INTEGER) END,
              'periodo': period, 'tamanho_kb': round(bytes / 1024, 2),
              'timestamp': strftime(ts, '%Y-%m-%dT%H:%M:%S')}} ORDER BY seq) FILTER (WHERE st = 'sucesso'), []) AS arquivos_coletados,
       coalesce(list(error ORDER BY seq) FILTER (WHERE st = 'falha' AND error IS NOT NULL), []) AS erros,
       arg_min(period, seq) AS periodo_inicial, arg_max(period, seq) AS periodo_final,
       strftime(min(ts), '%Y-%m-%dT%H:%M:%S') AS inicio_coleta, strftime(max(ts), '%Y-%m-%dT%H:%M:%S') AS fim_coleta
FROM a GROUP BY run_id
"""


def read_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every landed workbook into cell-grid rows; unreadable files give an error row."""
    from regiocusto.sources import workbooks
    return workbooks.read_sheets(_payloads(spark, data_dir))
