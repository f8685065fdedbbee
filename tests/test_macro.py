"""API payloads, cross-source panels and forecasts."""

from __future__ import annotations

import math

import numpy as np
import pytest

from regiocusto.plans import fuel, macro
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_inflation_and_tax_match_duckdb(spark, request, folder):
    from tests.conftest import duck_for
    d = request.getfixturevalue(folder)
    con = duck_for(d)
    assert_same(macro.inflation_series_snapshot(spark, d), con, macro.INFLATION_SERIES_SQL)
    assert_same(macro.state_tax_table(spark, d), con, macro.STATE_TAX_SQL)
    assert_same(macro.real_fuel_price(spark, d), con, macro.REAL_FUEL_PRICE_SQL)


def test_ar2_matches_least_squares(spark, sf_dir):
    idx = fuel.fuel_monthly_index(spark, sf_dir).toPandas()
    got = {(r.combustivel, r.estado): r for r in macro.price_ar2_forecast(spark, sf_dir).collect()}
    expected = {}
    for key, g in idx.groupby(["combustivel", "estado"]):
        s = {int(a) * 12 + int(m) - 1: v for a, m, v in zip(g.ano, g.mes, g.preco_medio)}
        pts = [(s[t], s[t - 1], s[t - 2]) for t in s if t - 1 in s and t - 2 in s]
        if len(pts) < 6:
            continue
        X = np.array([[1, b, c] for _, b, c in pts])
        y = np.array([a for a, _, _ in pts])
        if np.linalg.matrix_rank(X) < 3:
            continue
        coef = np.linalg.lstsq(X, y, rcond=None)[0]
        last = max(s)
        expected[key] = (coef, last)
    assert set(got) == set(expected)
    for key, (coef, last) in expected.items():
        r = got[key]
        assert (r.ano, r.mes) == ((last + 1) // 12, (last + 1) % 12 + 1)
        assert np.allclose([r.a, r.b1, r.b2], coef, rtol=1e-6, atol=1e-6)
        series = {int(a) * 12 + int(m) - 1: v for a, m, v in
                  zip(*[idx[(idx.combustivel == key[0]) & (idx.estado == key[1])][c] for c in ("ano", "mes", "preco_medio")])}
        if last - 1 in series:
            want = coef[0] + coef[1] * series[last] + coef[2] * series[last - 1]
            assert r.previsao == pytest.approx(want, rel=1e-6, abs=1e-6)
        else:
            assert r.previsao is None


def test_real_price_deflator(spark, sf_dir):
    rows = macro.real_fuel_price(spark, sf_dir).collect()
    assert rows
    for r in rows:
        if r.deflator is not None:
            assert math.isclose(r.preco_real, r.preco_medio / r.deflator)


def test_collection_status_and_panel_run(spark, sf_dir):
    status = {r.dataset: r for r in macro.collection_status(spark, sf_dir).collect()}
    assert set(status) == {"inflacao", "arrecadacao", "idh", "combustiveis", "cesta"}
    assert all(r.pct_presentes == status["cesta"].pct_presentes for r in status.values())
    panel = macro.regional_cost_panel(spark, sf_dir)
    assert panel.columns == ["uf", "ano", "preco_gasolina", "cesta_media", "idhm_medio"]
    assert panel.count() > 0


def test_every_baseline_meets_every_factor(spark):
    from regiocusto.operators.macro import project_baselines
    baselines = spark.createDataFrame([("BA", 100.0), ("SP", 10.0)], "uf string, base double")
    factors = spark.createDataFrame([(y, y / 1000) for y in range(1001)], "ano int, factor double")
    rows = project_baselines(baselines, factors).collect()
    assert len(rows) == 2002 and {(r.uf, r.ano): r.valor_milhoes for r in rows}["BA", 1000] == 100.0
