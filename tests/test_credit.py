"""Credit analytics over repayments and the loan book."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from regiocusto.operators import credit
from regiocusto.plans import credit as jobs
from tests.compare import assert_same

CASES = [
    (jobs.payment_transition_matrix, jobs.TRANSITION_MATRIX_SQL),
    (jobs.borrower_payment_features, jobs.PAYMENT_FEATURES_SQL),
    (jobs.sliding_30d_metrics, jobs.SLIDING_30D_SQL),
    (jobs.portfolio_drift, jobs.PORTFOLIO_DRIFT_SQL),
    (jobs.payment_state_labels, jobs.PAYMENT_STATE_LABELS_SQL),
    (jobs.recovery_rate, jobs.RECOVERY_RATE_SQL),
    (jobs.loan_cost_stress, jobs.LOAN_COST_STRESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_transition_rows_sum_to_one(spark, sf_dir):
    m = jobs.payment_transition_matrix(spark, sf_dir).groupBy("de").agg(F.sum("probabilidade").alias("s"))
    assert all(abs(r.s - 1) < 1e-9 for r in m.collect())


def test_migration_forecast_matches_matrix_power(spark, sf_dir):
    clean = credit.clean_repayments(spark.read.parquet(f"{sf_dir}/repayments.parquet")).toPandas()
    start = clean.sort_values("instalment_no").groupby("loan_id").tail(1)["estado"].value_counts(normalize=True)
    m = jobs.payment_transition_matrix(spark, sf_dir).toPandas()
    states = sorted(set(start.index) | set(m.de) | set(m.para))
    ix = {s: i for i, s in enumerate(states)}
    P = np.zeros((len(states), len(states)))
    for r in m.itertuples():
        P[ix[r.de], ix[r.para]] = r.probabilidade
    for s in states:
        if P[ix[s]].sum() == 0:
            P[ix[s], ix[s]] = 1.0
    v = np.array([start.get(s, 0.0) for s in states])
    got = {(r.passo, r.estado): r.probabilidade for r in jobs.migration_forecast(spark, sf_dir).collect()}
    for k in range(1, 13):
        v = v @ P
        for s in states:
            if v[ix[s]] > 0:
                assert got[(k, s)] == pytest.approx(v[ix[s]], rel=1e-9, abs=1e-12)
        assert sum(p for (kk, _), p in got.items() if kk == k) == pytest.approx(1.0)


def test_clean_keeps_greatest_payment(spark):
    # Made-up repayments: a verbatim repeat and a later payment id for the same instalment.
    rows = [(1, 10, 1, dt.date(2020, 1, 10), dt.datetime(2020, 1, 12), 100.0, 100.0),
            (1, 10, 1, dt.date(2020, 1, 10), dt.datetime(2020, 1, 12), 100.0, 100.0),
            (2, 10, 1, dt.date(2020, 1, 10), dt.datetime(2020, 2, 12), 100.0, 50.0),
            (3, 10, 2, dt.date(2020, 2, 10), None, 100.0, None)]
    df = spark.createDataFrame(rows, "payment_id long, loan_id long, instalment_no int, due_date date, "
                                     "paid_at timestamp_ntz, amount_due double, amount_paid double")
    got = {r.instalment_no: (r.payment_id, r.days_late, r.estado) for r in credit.clean_repayments(df).collect()}
    assert got == {1: (2, 33, "atraso_longo"), 2: (3, None, "nao_pago")}


def test_default_classifier_holdout_auc(spark, sf_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    scores = jobs.default_classifier_holdout(spark, sf_dir)
    book = spark.read.parquet(f"{sf_dir}/loan_book.parquet")
    test = (book.where(F.col("defaulted").isNotNull() & (F.col("signed_at") >= F.lit("2024-01-01").cast("timestamp_ntz")))
            .join(scores, "row_id").select(F.col("defaulted").cast("double").alias("label"), "prob_default"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="prob_default", labelCol="label").evaluate(test)
    assert auc >= 0.75, auc
    all_scores = jobs.default_classifier(spark, sf_dir)
    assert all_scores.count() == book.count()
    assert all_scores.where(F.col("prob_default").isNull() | (F.col("prob_default") < 0)
                            | (F.col("prob_default") > 1)).count() == 0


def _clean_rows(spark, rows):
    df = spark.createDataFrame(rows, "payment_id long, loan_id long, instalment_no int, due_date date, "
                                     "paid_at timestamp_ntz, amount_due double, amount_paid double")
    return credit.clean_repayments(df)


def _inst(pid, loan, k, late, due=100.0, paid=None):
    d = dt.date(2020, 1, 1) + dt.timedelta(days=30 * k)
    at = None if late is None else dt.datetime.combine(d, dt.time(12)) + dt.timedelta(days=late)
    return (pid, loan, k, d, at, due, (due if paid is None else paid) if late is not None else None)


def test_payment_profiles_rules(spark):
    # Made-up instalment histories, one per profile.
    rows = []
    pid = 0
    plans = {1: [0, 2, 5, 1], 2: [10, 12, 20, 3], 3: [0, 1, None, None, None], 4: [0, None, 3, None],
             5: [None, None, None, 0]}
    for loan, lates in plans.items():
        for k, late in enumerate(lates, start=1):
            pid += 1
            rows.append(_inst(pid, loan, k, late))
    got = {r.loan_id: r.perfil for r in credit.payment_profiles(_clean_rows(spark, rows)).collect()}
    assert got == {1: "adimplente_pontual", 2: "adimplente_lucrativo", 3: "abandono_precoce",
                   4: "inadimplente_parcial", 5: "inadimplente_total"}


def test_recovery_rate_from_default_point(spark):
    rows = [_inst(1, 7, 1, 0), _inst(2, 7, 2, 45, paid=40.0), _inst(3, 7, 3, None), _inst(4, 7, 4, 2, paid=60.0),
            _inst(5, 8, 1, 0)]
    book = spark.createDataFrame([(7, 1), (8, 1), (9, 0)], "row_id long, defaulted int")
    got = {r.loan_id: (r.inicio_default, r.valor_devido, r.valor_recuperado, r.taxa_recuperacao)
           for r in credit.recovery_rates(_clean_rows(spark, rows), book).collect()}
    assert got[7] == (2, 300.0, 100.0, pytest.approx(1 / 3))
    assert got[8] == (None, None, None, None)
    assert 9 not in got


def test_collected_debt_counts_as_recovered(spark):
    rows = [_inst(1, 7, 1, 0), _inst(2, 7, 2, None), _inst(3, 7, 3, None)]
    book = spark.createDataFrame([(7, 1)], "row_id long, defaulted int")
    actions = spark.createDataFrame([(7, 30.0), (7, None), (7, 20.0), (5, 99.0)], "loan_id long, amount_recovered double")
    row = credit.recovery_rates(_clean_rows(spark, rows), book, actions).first()
    assert (row.valor_devido, row.valor_recuperado, row.taxa_recuperacao) == (200.0, 50.0, 0.25)


def test_recovery_model_beats_the_mean_on_held_out_loans(spark):
    """Made-up loans whose recovery follows the income and the instalments paid before default."""
    import random

    from regiocusto.operators import credit_model
    rng = random.Random(3)
    rows, book, income, rates, pid = [], [], [], [], 0
    for loan in range(300):
        paid, pay = rng.randint(1, 8), rng.choice([900.0, 2000.0, 6000.0])
        rate = min(1.0, max(0.0, 0.08 * paid + 0.04 * (pay / 1000) + rng.uniform(-0.05, 0.05)))
        for k in range(1, 10):
            pid += 1
            rows.append(_inst(pid, loan, k, 0 if k <= paid else None))
        book.append((loan, dt.datetime(2020 + loan % 4, 1, 1), 1000.0, 9))
        income.append((loan, pay))
        rates.append((loan, paid + 1, rate))
    features = credit_model.recovery_features(
        spark.createDataFrame(book, "row_id long, signed_at timestamp_ntz, amount double, instalments long"), _clean_rows(spark, rows),
        spark.createDataFrame(rates, "loan_id long, inicio_default int, taxa_recuperacao double"),
        spark.createDataFrame(income, "loan_id long, renda double"))
    out = credit_model.recovery_regression(features, F.year("signed_at") < 2023).join(features.select("loan_id", "signed_at"), "loan_id")
    held = [r for r in out.collect() if r.signed_at.year == 2023]
    mean = sum(r.taxa_recuperacao for r in held) / len(held)
    error = sum((r.taxa_prevista - r.taxa_recuperacao) ** 2 for r in held)
    assert len(held) == 75 and error < 0.3 * sum((mean - r.taxa_recuperacao) ** 2 for r in held)


def test_recovery_predictions_vary_on_data(spark, sf_dir):
    rows = jobs.lgd_regressor(spark, sf_dir).collect()
    assert all(0.0 <= r.taxa_prevista <= 1.0 and r.lgd_prevista == pytest.approx(1 - r.taxa_prevista) for r in rows)
    assert len({round(r.taxa_prevista, 3) for r in rows}) > 10


def test_feature_selection(spark, sf_dir):
    rows = {r.feature: r for r in jobs.feature_selection(spark, sf_dir).collect()}
    from regiocusto.operators.credit_model import FEATURES
    assert set(rows) == set(FEATURES)
    chosen = [r for r in rows.values() if r.selecionada]
    assert len(chosen) >= 4 and all(r.etapa_removida is None for r in chosen)
    assert all(r.vif is None or r.vif <= 10.0 for r in chosen)
    assert chosen[0].auc_validacao >= 0.75


def test_cost_stress(spark):
    # Made-up loans, instalments, basket costs and incomes.
    rows = [_inst(1, 1, 1, 0), _inst(2, 1, 2, None), _inst(3, 2, 1, None)]
    book = spark.createDataFrame([(1, "BA", dt.datetime(2021, 5, 1), 500.0), (2, "SP", dt.datetime(2020, 1, 1), 100.0),
                                  (3, "BA", dt.datetime(2023, 1, 1), float("nan"))],
                                 "row_id long, uf string, signed_at timestamp_ntz, amount double")
    cost = spark.createDataFrame([("BA", 2019, 400.0), ("BA", 2020, 450.0), ("BA", 2022, 500.0)],
                                 "uf string, ano int, cesta_media double")
    income = spark.createDataFrame([(1, 1, dt.date(2020, 1, 1), 900.0), (2, 1, dt.date(2021, 5, 1), 1450.0), (3, 1, dt.date(2022, 1, 1), 9.0),
                                    (4, 2, dt.date(2019, 1, 1), 0.0), (5, 3, dt.date(2019, 1, 1), 480.0)],
                                   "income_id long, loan_id long, declared_on date, monthly_income double")
    got = {r.loan_id: r for r in credit.cost_stress(book, income, cost, _clean_rows(spark, rows)).collect()}
    assert (got[1].renda, got[1].custo_vida, got[1].divida_total) == (1450.0, 450.0, 100.0)
    assert got[1].estresse_financeiro == pytest.approx(0.5) and got[1].estresse_atual == pytest.approx(0.1)
    assert got[2].custo_vida is None and got[2].renda is None and got[2].estresse_financeiro is None
    assert got[3].custo_vida == 500.0 and got[3].valor is None and got[3].estresse_financeiro is None

