"""Jobs over statistics API payloads and across sources: inflation series,
state tax table, dataset status, deflated fuel prices, the cost-of-living
panel and price forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiocusto import tables
from regiocusto.functions.classify import product_category
from regiocusto.operators import macro
from regiocusto.plans import basket, fuel, web
from regiocusto.plans import sqlbits as q
from regiocusto.sinks.snapshots import write_snapshot
from regiocusto.sources import series_json


def _api(spark, data_dir, source):
    return (tables.load(spark, data_dir, "api_payloads")
            .where((F.col("source") == source) & (F.col("status") == 200)))


def inflation_series_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly inflation series payloads flattened to one row per period, ordered by date."""
    return series_json.flatten_series_json(_api(spark, data_dir, "inflacao")).orderBy("data", "payload_id", "periodo")


def write_inflation_snapshot(spark: SparkSession, data_dir: str, out_dir: str,
                             run_time: dt.datetime | None = None) -> str:
    """Write the flattened inflation series as a stamped CSV snapshot with a header."""
    return write_snapshot(inflation_series_snapshot(spark, data_dir), out_dir, "ipca", run_time)


def state_tax_table(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Baseline-times-factor projections unioned with reported tax rows, identical rows removed."""
    projected = macro.project_baselines(tables.load(spark, data_dir, "tax_baselines"),
                                        tables.load(spark, data_dir, "tax_factors"))
    reported = series_json.flatten_positional_json(_api(spark, data_dir, "arrecadacao"), year)
    return macro.state_tax_table(projected, reported)


def write_state_tax_snapshot(spark: SparkSession, data_dir: str, out_dir: str,
                             run_time: dt.datetime | None = None) -> str:
    """Write the state tax table as a stamped CSV snapshot with a header."""
    return write_snapshot(state_tax_table(spark, data_dir), out_dir, "icms_estados", run_time)


def collection_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, rows and columns of each produced dataset, and the share present."""
    datasets = {
        "inflacao": inflation_series_snapshot(spark, data_dir),
        "arrecadacao": state_tax_table(spark, data_dir),
        "idh": web.development_index_table(spark, data_dir),
        "combustiveis": fuel.survey_summary_ingest(spark, data_dir),
        "cesta": basket.basket_report(spark, data_dir),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("linhas")).select(
        F.lit(name).alias("dataset"), "linhas", F.lit(len(df.columns)).alias("colunas"))
        for name, df in datasets.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    present = F.sum(F.when(F.col("linhas") > 0, 1).otherwise(0)).over(Window.partitionBy())
    return out.select("dataset", F.when(F.col("linhas") > 0, F.lit("sucesso")).otherwise(F.lit("falha")).alias("status"),
                      "linhas", "colunas", (present * 100.0 / len(datasets)).alias("pct_presentes"))


def _inflation(spark, data_dir):
    series = series_json.flatten_series_json(_api(spark, data_dir, "inflacao"))
    return series, tables.load(spark, data_dir, "api_payloads").select("payload_id", "fetched_at")


def real_fuel_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly fuel index deflated by the cumulative national inflation index."""
    return macro.real_prices(fuel.fuel_monthly_index(spark, data_dir), macro.national_deflator(*_inflation(spark, data_dir)))


def yearly_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """National inflation over each month and the eleven before it, as (m, inflacao)."""
    return macro.yearly_inflation(macro.national_rates(*_inflation(spark, data_dir)))


def regional_cost_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly panel per state: gasoline station price, basket value and development score."""
    stations = fuel.survey_station_ingest(spark, data_dir).withColumn(
        "combustivel", product_category(F.col("produto")))
    return macro.cost_panel(stations, basket.basket_report(spark, data_dir),
                            tables.load(spark, data_dir, "basket_labels"),
                            web.development_index_table(spark, data_dir))


def price_ar2_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """AR(2) fit per fuel category and state on the monthly mean price, and next month's forecast."""
    return macro.ar2_forecast(fuel.fuel_monthly_index(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB statements over the raw tables registered under their own names.

_SERIES_TYPE = ('[{"variavel":"VARCHAR","unidade":"VARCHAR","resultados":[{"classificacoes":'
                '[{"categoria":{"nome":"VARCHAR"}}],"series":[{"serie":"MAP(VARCHAR, VARCHAR)"}]}]}]')

INFLATION_SERIES_SQL = f"""
WITH p AS (SELECT payload_id, unnest(from_json(body, '{_SERIES_TYPE}')) AS it
           FROM api_payloads WHERE source = 'inflacao' AND status = 200),
r AS (SELECT payload_id, coalesce(it.variavel, 'IPCA') AS variavel, coalesce(it.unidade, '%') AS unidade,
             unnest(it.resultados) AS res FROM p),
s AS (SELECT payload_id, variavel, unidade, coalesce(res.classificacoes[1].categoria.nome, 'Brasil') AS localidade,
             unnest(map_entries(res.series[1].serie)) AS kv FROM r),
v AS (SELECT payload_id, kv.key AS periodo, kv.value AS val, localidade, variavel, unidade,
             TRY_CAST(CASE WHEN regexp_full_match(substr(kv.key, 1, 4), '[+-]?[0-9]+') THEN substr(kv.key, 1, 4) END AS INTEGER) AS ano,
             TRY_CAST(CASE WHEN regexp_full_match(substr(kv.key, 5), '[+-]?[0-9]+') THEN substr(kv.key, 5) END AS INTEGER) AS mes
      FROM s WHERE kv.value IS NOT NULL AND kv.value NOT IN ('', '...', '-'))
SELECT payload_id, periodo, make_date(ano, mes, 1) AS data, ano, mes, localidade, variavel, unidade,
       {q.comma_num('val')} AS valor
FROM v WHERE ano IS NOT NULL AND mes BETWEEN 1 AND 12 AND {q.comma_num('val')} IS NOT NULL
ORDER BY data, payload_id, periodo
"""

STATE_TAX_SQL = """
WITH proj AS (SELECT CAST(f.ano AS INTEGER) AS ano, b.uf, round(b.base * f.factor, 2) AS valor_milhoes,
                     'Portal da Transparência - Parsing simulado' AS fonte, 'Arrecadação ICMS Estimada' AS tipo_dado,
                     'Web scraping com dados baseados em fontes oficiais' AS metodo,
                     NULL::VARCHAR AS territorio, NULL::VARCHAR AS valor_sidra, NULL::VARCHAR AS periodo
              FROM tax_baselines b, tax_factors f),
a AS (SELECT unnest(from_json(body, '["VARCHAR[]"]')) AS arr, generate_subscripts(from_json(body, '["VARCHAR[]"]'), 1) AS i
      FROM api_payloads WHERE source = 'arrecadacao' AND status = 200),
rep AS (SELECT 2022 AS ano, NULL::VARCHAR AS uf, NULL::DOUBLE AS valor_milhoes, 'IBGE/SIDRA' AS fonte,
               'Receita Estadual' AS tipo_dado, NULL::VARCHAR AS metodo, arr[3] AS territorio, arr[5] AS valor_sidra,
               arr[6] AS periodo
        FROM a WHERE i >= 2 AND len(arr) >= 6 AND arr[5] IS NOT NULL AND arr[5] NOT IN ('', '...'))
SELECT DISTINCT * FROM (SELECT * FROM proj UNION ALL SELECT * FROM rep)
"""


REAL_FUEL_PRICE_SQL = f"""
WITH s AS ({INFLATION_SERIES_SQL.replace("ORDER BY data, payload_id, periodo", "")}),
f AS (SELECT s.*, a.fetched_at FROM s JOIN api_payloads a ON a.payload_id = s.payload_id
      WHERE s.localidade = 'Brasil' AND starts_with(s.variavel, 'IPCA')),
l AS (SELECT ano * 12 + mes - 1 AS m, arg_max(valor, (fetched_at, payload_id)) AS valor FROM f GROUP BY ano, mes),
months AS (SELECT unnest(range(2018 * 12, (SELECT max(m) FROM l) + 1)) AS m),
full_months AS (SELECT months.m, l.valor FROM months LEFT JOIN l ON l.m = months.m),
d AS (SELECT m, CASE WHEN sum(CASE WHEN valor IS NULL THEN 1 ELSE 0 END) OVER w = 0
                     THEN product(1 + coalesce(valor, 0) / 100) OVER w END AS deflator
      FROM full_months WINDOW w AS (ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
i AS ({fuel.MONTHLY_PRICE_INDEX_SQL})
SELECT i.combustivel, i.ano, i.mes, i.estado, i.preco_medio, d.deflator, i.preco_medio / d.deflator AS preco_real
FROM i LEFT JOIN d ON d.m = i.ano * 12 + i.mes - 1
"""
