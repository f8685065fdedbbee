"""Credit jobs over the loan book and its repayments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiocusto import tables
from regiocusto.operators import credit, credit_model
from regiocusto.plans import basket
from regiocusto.plans import macro as macro_jobs
from regiocusto.session import checkpoint_dir, materialize


def _clean(spark, data_dir):
    return credit.clean_repayments(tables.load(spark, data_dir, "repayments"))


def payment_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empirical probabilities of moving between instalment payment states from one instalment to the next."""
    return credit.transition_matrix(_clean(spark, data_dir))


def migration_forecast(spark: SparkSession, data_dir: str, steps: int = 12) -> DataFrame:
    """The portfolio's spread over payment states for each of the next twelve instalments."""
    checkpoint_dir(spark)
    clean = _clean(spark, data_dir)
    return credit.migration_forecast(clean, credit.transition_matrix(clean), steps)


def borrower_payment_features(spark: SparkSession, data_dir: str, last_n: int = 6) -> DataFrame:
    """Per-loan payment behaviour: volatility, lateness trend, partial-payment share and mean gap between payments."""
    return credit.payment_features(_clean(spark, data_dir), last_n)


def sliding_30d_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, on-time and unpaid shares and amounts of the instalments due in the trailing 30 days."""
    return credit.sliding_30d(_clean(spark, data_dir))


def portfolio_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly population stability of new loan amounts against the first year, with a drift flag."""
    return credit.portfolio_drift(tables.load(spark, data_dir, "loan_book"))


def default_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default probability for every loan from a model trained on all labelled loans."""
    feats = credit_model.loan_features(tables.load(spark, data_dir, "loan_book"), _clean(spark, data_dir))
    return credit_model.train_and_score(feats)


def default_classifier_holdout(spark: SparkSession, data_dir: str, split: str = "2024-01-01") -> DataFrame:
    """Scores from a model trained only on labelled loans signed before ``split``."""
    feats = credit_model.loan_features(tables.load(spark, data_dir, "loan_book"), _clean(spark, data_dir))
    return credit_model.train_and_score(feats, F.col("signed_at") < F.lit(split).cast("timestamp_ntz"))


# ---------------------------------------------------------------------------
# DuckDB statements over the raw tables registered under their own names.

_CLEAN = """
WITH d AS (SELECT DISTINCT * FROM repayments),
l AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY loan_id, instalment_no ORDER BY payment_id DESC) = 1),
c AS (SELECT *, date_diff('day', due_date, CAST(paid_at AS DATE)) AS days_late FROM l),
s AS (SELECT *, CASE WHEN paid_at IS NULL THEN 'nao_pago' WHEN days_late <= 5 THEN 'em_dia'
                     WHEN days_late <= 30 THEN 'atraso' ELSE 'atraso_longo' END AS estado FROM c)
"""

TRANSITION_MATRIX_SQL = _CLEAN + """
, t AS (SELECT a.estado AS de, b.estado AS para FROM s a JOIN s b ON a.loan_id = b.loan_id AND b.instalment_no = a.instalment_no + 1),
g AS (SELECT de, para, count(*) AS transicoes FROM t GROUP BY de, para)
SELECT de, para, transicoes, transicoes / sum(transicoes) OVER (PARTITION BY de) AS probabilidade FROM g
"""

PAYMENT_FEATURES_SQL = _CLEAN + """
, r AS (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY instalment_no DESC) AS k FROM s WHERE paid_at IS NOT NULL),
t AS (SELECT loan_id, CASE WHEN count(*) >= 2 THEN regr_slope(days_late, instalment_no) END AS tendencia_atraso
      FROM r WHERE k <= 6 GROUP BY loan_id),
b AS (SELECT loan_id, count(*) AS parcelas, count(paid_at) AS pagas,
             stddev_samp(amount_paid) FILTER (WHERE paid_at IS NOT NULL) AS volatilidade,
             avg(CASE WHEN amount_paid < amount_due THEN 1.0 ELSE 0.0 END) FILTER (WHERE paid_at IS NOT NULL) AS freq_parcial,
             CASE WHEN count(paid_at) >= 2 THEN (epoch(max(paid_at)) - epoch(min(paid_at))) / 86400.0 / (count(paid_at) - 1) END AS intervalo_medio_dias
      FROM s GROUP BY loan_id)
SELECT b.loan_id, parcelas, pagas, volatilidade, t.tendencia_atraso, freq_parcial, intervalo_medio_dias
FROM b LEFT JOIN t ON b.loan_id = t.loan_id
"""

SLIDING_30D_SQL = _CLEAN + """
, days AS (SELECT CAST(unnest(generate_series(min(due_date), max(due_date), INTERVAL 1 DAY)) AS DATE) AS dia FROM s),
w AS (SELECT d.dia, count(s.due_date) AS parcelas,
             count(*) FILTER (WHERE s.estado = 'em_dia') AS on_time, count(*) FILTER (WHERE s.estado = 'nao_pago') AS unpaid,
             sum(s.amount_due) AS valor_devido, coalesce(sum(s.amount_paid), 0.0) AS valor_pago
      FROM days d LEFT JOIN s ON s.due_date BETWEEN d.dia - INTERVAL 29 DAY AND d.dia GROUP BY d.dia)
SELECT dia, parcelas, CASE WHEN parcelas > 0 THEN 100.0 * on_time / parcelas END AS pct_em_dia,
       CASE WHEN parcelas > 0 THEN 100.0 * unpaid / parcelas END AS pct_nao_pago, valor_devido, valor_pago
FROM w
"""

PORTFOLIO_DRIFT_SQL = """
WITH a AS (SELECT CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, signed_at FROM loan_book),
v AS (SELECT * FROM a WHERE amount IS NOT NULL AND signed_at IS NOT NULL),
ref AS (SELECT amount FROM v WHERE year(signed_at) = 2018),
n AS (SELECT count(*) AS n FROM ref),
ranked AS (SELECT amount, row_number() OVER (ORDER BY amount) AS r FROM ref),
cuts AS (SELECT list(amount ORDER BY q) AS c FROM (
           SELECT q, (SELECT amount FROM ranked WHERE r = CAST(ceil(q * n.n / 10.0) AS BIGINT)) AS amount
           FROM range(1, 10) t(q), n)),
b AS (SELECT v.*, len(list_filter(cuts.c, lambda x: v.amount > x)) AS bin FROM v, cuts),
e AS (SELECT bin, count(*) / sum(count(*)) OVER () AS e FROM b WHERE year(signed_at) = 2018 GROUP BY bin),
m AS (SELECT year(signed_at) AS ano, month(signed_at) AS mes, bin FROM b
      WHERE year(signed_at) * 12 + month(signed_at) >= 2019 * 12 + 1),
tot AS (SELECT ano, mes, count(*) AS contratos FROM m GROUP BY ano, mes),
cnt AS (SELECT ano, mes, bin, count(*) AS c FROM m GROUP BY ano, mes, bin),
grid AS (SELECT tot.*, g.bin FROM tot, range(0, 10) g(bin)),
sh AS (SELECT grid.ano, grid.mes, grid.contratos, coalesce(cnt.c, 0) / grid.contratos AS a, coalesce(e.e, 0.0) AS e
       FROM grid LEFT JOIN cnt ON cnt.ano = grid.ano AND cnt.mes = grid.mes AND cnt.bin = grid.bin
       LEFT JOIN e ON e.bin = grid.bin),
f AS (SELECT ano, mes, contratos, CASE WHEN a = 0 THEN 0.0001 ELSE a END AS a, CASE WHEN e = 0 THEN 0.0001 ELSE e END AS e FROM sh)
SELECT CAST(ano AS INTEGER) AS ano, CAST(mes AS INTEGER) AS mes, contratos, sum((a - e) * ln(a / e)) AS psi,
       sum((a - e) * ln(a / e)) > 0.15 AS deriva
FROM f GROUP BY ano, mes, contratos
"""


def payment_state_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One of five payment profiles per loan, from punctual payer to total default."""
    return credit.payment_profiles(_clean(spark, data_dir))


def _recovery(spark, data_dir, clean):
    return credit.recovery_rates(clean, tables.load(spark, data_dir, "loan_book"), tables.load(spark, data_dir, "collection_actions"))


def recovery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovery rate of defaulted loans: later payments and collected debt over the amount owed at default."""
    return _recovery(spark, data_dir, _clean(spark, data_dir))


def lgd_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted recovery rate and loss given default of defaulted loans, from what was known before they defaulted."""
    clean, book = _clean(spark, data_dir), tables.load(spark, data_dir, "loan_book")
    income = credit.income_at_signing(book, tables.load(spark, data_dir, "borrower_income"))
    rates = materialize(_recovery(spark, data_dir, clean))
    return credit_model.recovery_regression(materialize(credit_model.recovery_features(book, clean, rates, income)))


def feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default classifier's features, filtered by variance, collinearity, importance and recursive elimination."""
    return credit_model.select_features(
        credit_model.loan_features(tables.load(spark, data_dir, "loan_book"), _clean(spark, data_dir)))


def loan_cost_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debt over income less regional cost of living, per loan: at signing and for what is still owed."""
    return credit.cost_stress(tables.load(spark, data_dir, "loan_book"), tables.load(spark, data_dir, "borrower_income"),
                              basket.basket_by_state(spark, data_dir), _clean(spark, data_dir))


def inflation_regime_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transition probabilities between payment states in months of high and of low inflation."""
    return credit.migration_by_regime(_clean(spark, data_dir), macro_jobs.yearly_inflation(spark, data_dir))


PAYMENT_STATE_LABELS_SQL = _CLEAN + """
, g AS (SELECT loan_id, count(*) AS parcelas, count(paid_at) AS pagas,
               count(*) FILTER (WHERE estado = 'atraso') AS late,
               max(instalment_no) FILTER (WHERE paid_at IS NOT NULL) AS last_paid,
               min(instalment_no) FILTER (WHERE paid_at IS NULL) AS first_unpaid,
               min(instalment_no) AS first_no, sum(amount_due) AS valor_devido,
               coalesce(sum(amount_paid), 0.0) AS valor_pago
        FROM s GROUP BY loan_id),
p AS (SELECT *, CASE WHEN valor_devido = 0 THEN NULL ELSE valor_pago / valor_devido END AS taxa,
             CASE WHEN pagas = parcelas THEN (CASE WHEN late > 0.7 * pagas THEN 'adimplente_lucrativo' ELSE 'adimplente_pontual' END)
                  WHEN pagas BETWEEN 1 AND 3 AND last_paid - first_no + 1 = pagas AND first_unpaid = last_paid + 1 THEN 'abandono_precoce'
                  WHEN coalesce(CASE WHEN valor_devido = 0 THEN NULL ELSE valor_pago / valor_devido END, 0.0) >= 0.3 THEN 'inadimplente_parcial'
                  ELSE 'inadimplente_total' END AS perfil
      FROM g)
SELECT loan_id, perfil,
       CASE perfil WHEN 'adimplente_pontual' THEN 1 WHEN 'adimplente_lucrativo' THEN 2 WHEN 'abandono_precoce' THEN 3
                   WHEN 'inadimplente_parcial' THEN 4 ELSE 5 END AS regiao,
       parcelas, pagas, valor_devido, valor_pago, taxa AS taxa_pagamento
FROM p
"""

RECOVERY_RATE_SQL = _CLEAN + """
, dft AS (SELECT row_id AS loan_id FROM loan_book WHERE defaulted = 1),
dc AS (SELECT s.* FROM s JOIN dft ON dft.loan_id = s.loan_id),
st AS (SELECT loan_id, min(instalment_no) FILTER (WHERE estado IN ('nao_pago', 'atraso_longo')) AS inicio FROM dc GROUP BY loan_id),
a AS (SELECT dc.loan_id, st.inicio, sum(amount_due) AS devido, coalesce(sum(amount_paid), 0.0) AS recuperado
      FROM dc JOIN st ON st.loan_id = dc.loan_id WHERE dc.instalment_no >= st.inicio GROUP BY dc.loan_id, st.inicio)
SELECT dft.loan_id, CAST(a.inicio AS INTEGER) AS inicio_default, a.devido AS valor_devido, a.recuperado + coalesce(k.cobrado, 0) AS valor_recuperado,
       CASE WHEN valor_devido IS NULL OR valor_devido = 0 THEN NULL ELSE least(1.0, greatest(0.0, valor_recuperado / valor_devido)) END AS taxa_recuperacao
FROM dft LEFT JOIN a ON a.loan_id = dft.loan_id
     LEFT JOIN (SELECT loan_id, sum(amount_recovered) AS cobrado FROM collection_actions GROUP BY loan_id) k ON k.loan_id = dft.loan_id
"""


LOAN_COST_STRESS_SQL = _CLEAN + f"""
, debt AS (SELECT loan_id, sum(amount_due) - coalesce(sum(amount_paid), 0.0) AS divida_total FROM s GROUP BY loan_id),
cost AS (SELECT lb.uf, b.ano, avg(b.valor_cesta_basica) AS cesta
         FROM ({basket.BASKET_LONG_SQL}) b JOIN basket_labels lb ON lb.city = b.cidade GROUP BY lb.uf, b.ano),
loans AS (SELECT row_id AS loan_id, uf, CAST(year(signed_at) AS INTEGER) AS ano, CAST(signed_at AS DATE) AS dia,
                 CASE WHEN isnan(amount) THEN NULL ELSE amount END AS valor FROM loan_book),
matched AS (SELECT loans.loan_id, arg_max(cost.cesta, cost.ano) AS custo_vida
            FROM loans JOIN cost ON cost.uf = loans.uf AND cost.ano <= loans.ano GROUP BY loans.loan_id),
inc AS (SELECT i.loan_id, arg_max(i.monthly_income, (i.declared_on, i.income_id)) AS renda
        FROM borrower_income i JOIN loans ON loans.loan_id = i.loan_id
        WHERE i.monthly_income > 0 AND NOT isnan(i.monthly_income) AND i.declared_on <= loans.dia GROUP BY i.loan_id),
j AS (SELECT loans.loan_id, uf, ano, valor, renda, custo_vida, divida_total,
             CASE WHEN renda > custo_vida THEN renda - custo_vida END AS margem
      FROM loans LEFT JOIN matched USING (loan_id) LEFT JOIN inc USING (loan_id) LEFT JOIN debt USING (loan_id))
SELECT loan_id, uf, ano, valor, renda, custo_vida, valor / margem AS estresse_financeiro, divida_total, divida_total / margem AS estresse_atual
FROM j
"""
