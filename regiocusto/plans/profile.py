"""Profiling jobs over the internal loan book.

``row_id`` is the sheet's row order: it orders "first appearance" and is
excluded from every comparison and count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regiocusto import tables
from regiocusto.operators import profile as ops

ORDER = "row_id"


def _book(spark, data_dir):
    return tables.load(spark, data_dir, "loan_book")


def _fields(df):
    return ops.profiled_columns(df, exclude=(ORDER,))


def _text_fields(df):
    return [f for f in _fields(df) if not isinstance(f.dataType, ops.NUMERIC)]


def loan_book_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of the loan book: type, distinct values, nulls, statistics or example values."""
    df = _book(spark, data_dir)
    return ops.column_profile(df, _fields(df), ORDER)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row overview of the loan book: rows, columns, cells, nulls, duplicates, type classes, logical bytes."""
    df = _book(spark, data_dir)
    return ops.dataset_summary(df, _fields(df))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percent of each loan-book column that has nulls, highest first."""
    df = _book(spark, data_dir)
    return ops.missing_report(ops.null_counts(df, _fields(df)))


def fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null count and percent per loan-book column, and the number of entirely empty columns."""
    df = _book(spark, data_dir)
    return ops.fill_rate(ops.null_counts(df, _fields(df)))


def duplicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of loan-book rows that repeat an earlier row in every profiled column."""
    df = _book(spark, data_dir)
    return ops.duplicate_stats(df, _fields(df), ORDER)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loan-book row that belongs to a group of identical rows, with the group's first row id and size."""
    df = _book(spark, data_dir)
    return ops.duplicate_rows(df, _fields(df), ORDER)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent values of each non-numeric loan-book column with their share of all rows."""
    df = _book(spark, data_dir)
    return ops.top_values(df, _text_fields(df))


def example_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five distinct values of each non-numeric loan-book column in row order."""
    df = _book(spark, data_dir)
    return ops.example_values(df, _text_fields(df), ORDER)


def value_counts(spark: SparkSession, data_dir: str, column: str = "uf") -> DataFrame:
    """Count and share of each non-null value of one loan-book column (default uf)."""
    return ops.value_counts(_book(spark, data_dir), column)


def classify_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan-book columns per Spark type, with their class and sorted names."""
    return ops.classify_column_types(_book(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB statements over the raw tables registered under their own names.

_CLEAN = """SELECT row_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, instalments, city, uf,
                   signed_at, empty, defaulted FROM loan_book"""
_COLS = ["amount", "instalments", "city", "uf", "signed_at", "empty", "defaulted"]
_TEXT = ["city", "uf", "signed_at", "empty"]


def _txt(c: str) -> str:
    return f"strftime({c}, '%Y-%m-%d %H:%M:%S')" if c == "signed_at" else f"CAST({c} AS VARCHAR)"


_LONG = " UNION ALL ".join(f"SELECT row_id, '{c}' AS coluna, {_txt(c)} AS valor FROM b" for c in _TEXT)

MISSING_REPORT_SQL = "WITH b AS (" + _CLEAN + ") " + " UNION ALL ".join(
    f"SELECT '{c}' AS coluna, count(*) - count({c}) AS valores_faltantes, "
    f"100.0 * (count(*) - count({c})) / count(*) AS percentual FROM b HAVING count(*) - count({c}) > 0"
    for c in _COLS) + " ORDER BY percentual DESC, coluna"

FILL_RATE_SQL = "WITH b AS (" + _CLEAN + "), s AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS coluna, count({c}) AS preenchidos, round(100.0 * count({c}) / count(*), 2) AS pct_preenchido FROM b"
    for c in _COLS) + ") SELECT coluna, preenchidos, pct_preenchido, " \
    "CAST((SELECT count(*) FROM s WHERE preenchidos = 0) AS INTEGER) AS colunas_vazias FROM s"

DUPLICATE_STATS_SQL = f"""
WITH b AS ({_CLEAN}), g AS (SELECT count(*) AS n FROM b GROUP BY ALL_COLS)
SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicadas,
       coalesce(100.0 * sum(n - 1) / nullif(sum(n), 0), 0.0) AS pct_duplicadas FROM g
""".replace("ALL_COLS", ", ".join(_COLS))

DUPLICATE_ROWS_SQL = f"""
WITH b AS ({_CLEAN}), g AS (SELECT {", ".join(_COLS)}, min(row_id) AS grupo, count(*) AS tamanho FROM b
                            GROUP BY {", ".join(_COLS)} HAVING count(*) > 1)
SELECT l.row_id, g.grupo, g.tamanho, l.amount, l.instalments, l.city, l.uf, l.signed_at, l.empty, l.defaulted
FROM loan_book l JOIN g ON {" AND ".join(f"(CASE WHEN isnan(l.amount) THEN NULL ELSE l.amount END) IS NOT DISTINCT FROM g.amount" if c == "amount" else f"l.{c} IS NOT DISTINCT FROM g.{c}" for c in _COLS)}
"""

TOP_VALUES_SQL = f"""
WITH b AS ({_CLEAN}), l AS ({_LONG}),
c AS (SELECT coluna, valor, count(*) AS contagem FROM l WHERE valor IS NOT NULL GROUP BY coluna, valor),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY coluna ORDER BY contagem DESC, valor ASC) AS INTEGER) AS posicao FROM c)
SELECT coluna, posicao, valor, contagem, 100.0 * contagem / (SELECT count(*) FROM loan_book) AS pct FROM r WHERE posicao <= 3
"""

_EXAMPLES_BODY = f"""
l AS ({_LONG}),
f AS (SELECT coluna, valor, min(row_id) AS first FROM l GROUP BY coluna, valor),
r AS (SELECT *, row_number() OVER (PARTITION BY coluna ORDER BY first) AS k FROM f),
e AS (SELECT coluna, coalesce(string_agg(valor, ', ' ORDER BY first) FILTER (WHERE valor IS NOT NULL), '') AS exemplos
      FROM r WHERE k <= 5 GROUP BY coluna)
SELECT coluna, exemplos FROM e
"""
EXAMPLE_VALUES_SQL = f"WITH b AS ({_CLEAN}), {_EXAMPLES_BODY}"

VALUE_COUNTS_SQL = """
SELECT uf AS valor, count(*) AS contagem, 100.0 * count(*) / (SELECT count(uf) FROM loan_book) AS pct
FROM loan_book WHERE uf IS NOT NULL GROUP BY uf ORDER BY contagem DESC, valor ASC
"""

DATASET_SUMMARY_SQL = f"""
WITH b AS ({_CLEAN})
SELECT count(*) AS linhas, 7 AS colunas, 7 * count(*) AS celulas,
       CAST(sum({" + ".join(f"CASE WHEN {c} IS NULL THEN 1 ELSE 0 END" for c in _COLS)}) AS BIGINT) AS celulas_nulas,
       (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM b GROUP BY {", ".join(_COLS)})) AS duplicadas,
       3 AS numericas, 3 AS texto, 1 AS datahora,
       CAST(coalesce(sum(coalesce(strlen(city), 0) + coalesce(strlen(uf), 0) + coalesce(strlen(empty), 0)
           + CASE WHEN amount IS NULL THEN 0 ELSE 8 END + CASE WHEN instalments IS NULL THEN 0 ELSE 8 END
           + CASE WHEN signed_at IS NULL THEN 0 ELSE 8 END + CASE WHEN defaulted IS NULL THEN 0 ELSE 4 END), 0) AS BIGINT) AS bytes_logicos
FROM b
"""

_TYPES = {"amount": "double", "instalments": "bigint", "city": "string", "uf": "string",
          "signed_at": "timestamp", "empty": "string", "defaulted": "int"}


def _profile_sql() -> str:
    parts = []
    for c, t in _TYPES.items():
        common = (f"'{c}' AS coluna, '{t}' AS tipo, count(DISTINCT {c}) AS valores_unicos, "
                  f"count(*) - count({c}) AS valores_faltantes, "
                  f"round(100.0 * (count(*) - count({c})) / count(*), 2) AS pct_faltantes")
        if c in _TEXT:
            parts.append(f"SELECT {common}, NULL::DOUBLE AS minimo, NULL::DOUBLE AS maximo, NULL::DOUBLE AS media, "
                         f"NULL::DOUBLE AS mediana, (SELECT exemplos FROM ex WHERE ex.coluna = '{c}') AS exemplos FROM b")
        else:
            parts.append(f"SELECT {common}, CAST(min({c}) AS DOUBLE) AS minimo, CAST(max({c}) AS DOUBLE) AS maximo, "
                         f"round(avg({c}), 2) AS media, round(CAST(median({c}) AS DOUBLE), 2) AS mediana, "
                         "NULL::VARCHAR AS exemplos FROM b")
    examples = f"WITH {_EXAMPLES_BODY}"
    return f"WITH b AS ({_CLEAN}), ex AS ({examples}) " + " UNION ALL ".join(parts)


LOAN_BOOK_PROFILE_SQL = _profile_sql()
