"""Report queries against brute-force pandas rebuilds from their inputs."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from regiocusto.plans import basket, collection, fuel, macro, web
from regiocusto.functions.classify import PRODUCT_CATEGORIES


@pytest.fixture(scope="module")
def index_pd(spark, sf_dir):
    return web.development_index_table(spark, sf_dir).toPandas()


def test_index_reports(spark, sf_dir, index_pd):
    df = index_pd
    over = web.index_overview(spark, sf_dir).collect()[0]
    assert over.municipios == len(df) and over.idhm_medio == pytest.approx(df.idhm_2010.mean())
    best = df.sort_values(["idhm_2010", "ranking_nacional", "municipio", "uf"], ascending=[False, True, True, True],
                          na_position="first").iloc[0]
    worst = df.sort_values(["idhm_2010", "ranking_nacional", "municipio", "uf"], na_position="first").iloc[0]
    assert (over.maior_municipio, over.maior_idhm) == (best.municipio, best.idhm_2010)
    assert (over.menor_municipio, over.menor_idhm) == (worst.municipio, worst.idhm_2010)

    with_uf = df[df.uf.notna()]
    counts = with_uf.groupby("uf").agg(municipios=("municipio", "size"), idhm_medio=("idhm_2010", "mean")).reset_index()
    top10 = counts.sort_values(["municipios", "uf"], ascending=[False, True]).head(10)
    got = [(r.uf, r.municipios) for r in web.state_index_summary(spark, sf_dir).collect()]
    assert sorted(got) == sorted(zip(top10.uf, top10.municipios))

    bests = {r.uf: (r.municipio, r.ranking_nacional) for r in web.best_per_group(spark, sf_dir).collect()}
    for uf, g in with_uf.groupby("uf"):
        b = g.sort_values(["idhm_2010", "ranking_nacional", "municipio"], ascending=[False, True, True]).iloc[0]
        assert bests[uf] == (b.municipio, b.ranking_nacional)

    top = [(r.ranking_nacional, r.municipio, r.uf) for r in web.top_ranked_cities(spark, sf_dir).collect()]
    want = df.sort_values(["ranking_nacional", "municipio", "uf"], na_position="last").head(20)
    assert top == list(zip(want.ranking_nacional, want.municipio, [None if pd.isna(u) else u for u in want.uf]))


def test_basket_summary(spark, sf_dir):
    long = basket.basket_long(spark, sf_dir).toPandas()
    r = basket.basket_summary(spark, sf_dir).collect()[0]
    v = long.valor_cesta_basica
    assert (r.Total_Registros, r.Periodo_Inicial, r.Periodo_Final) == (len(long), long.ano.min(), long.ano.max())
    assert (r.Total_Anos, r.Total_Cidades) == (long.ano.nunique(), long.cidade.nunique())
    assert r.Valor_Mediano == pytest.approx(v.median()) and r.Desvio_Padrao == pytest.approx(v.std())
    assert (r.Valor_Minimo_Historico, r.Valor_Maximo_Historico) == (v.min(), v.max())
    assert r.Valor_Medio_Geral == pytest.approx(round(v.mean(), 2), abs=0.0051)


def test_real_price_deflator(spark, sf_dir):
    series = macro.inflation_series_snapshot(spark, sf_dir).toPandas()
    fetched = spark.read.parquet(f"{sf_dir}/api_payloads.parquet").select("payload_id", "fetched_at").toPandas()
    s = series[(series.localidade == "Brasil") & series.variavel.str.startswith("IPCA")].merge(fetched, on="payload_id")
    s = s.sort_values(["fetched_at", "payload_id"]).groupby(["ano", "mes"]).tail(1)
    rate = {(int(a) * 12 + int(m) - 1): v for a, m, v in zip(s.ano, s.mes, s.valor)}
    got = macro.real_fuel_price(spark, sf_dir).toPandas()
    for r in got.itertuples():
        m = int(r.ano) * 12 + int(r.mes) - 1
        months = range(2018 * 12, m + 1)
        if m < 2018 * 12 or any(k not in rate for k in months):
            assert r.deflator is None or math.isnan(r.deflator)
        else:
            want = math.prod(1 + rate[k] / 100 for k in months)
            assert r.deflator == pytest.approx(want, rel=1e-9)
            assert r.preco_real == pytest.approx(r.preco_medio / want, rel=1e-9)


def test_cost_panel(spark, sf_dir, index_pd):
    st = fuel.survey_station_ingest(spark, sf_dir).toPandas()
    st["cat"] = [None if p is None else PRODUCT_CATEGORIES.get(p, p.lower().replace(" ", "_")) for p in st.produto]
    from tests.test_properties import py_price
    st["preco"] = [py_price(p) for p in st.preco_de_revenda]
    gas = st[(st.cat == "gasolina") & st.estado.notna()].groupby(["estado", "ano"]).preco.mean()
    long = basket.basket_long(spark, sf_dir).toPandas()
    labels = spark.read.parquet(f"{sf_dir}/basket_labels.parquet").toPandas()
    cesta = long.merge(labels.rename(columns={"city": "cidade"}), on="cidade").groupby(["uf", "ano"]).valor_cesta_basica.mean()
    idh = index_pd[index_pd.uf.notna()].groupby("uf").idhm_2010.mean()
    got = {(r.uf, r.ano): r for r in macro.regional_cost_panel(spark, sf_dir).collect()}
    keys = set(gas.index) | set(cesta.index)
    assert set(got) == keys
    for k in keys:
        r = got[k]
        want_gas = gas.get(k)
        assert (r.preco_gasolina is None) == (want_gas is None or pd.isna(want_gas))
        if r.preco_gasolina is not None:
            assert r.preco_gasolina == pytest.approx(want_gas)
        if k in cesta.index:
            assert r.cesta_media == pytest.approx(cesta[k])
        if k[0] in idh.index:
            assert r.idhm_medio == pytest.approx(idh[k[0]])


def test_collection_status_counts(spark, sf_dir):
    got = {r.dataset: (r.status, r.linhas, r.colunas) for r in macro.collection_status(spark, sf_dir).collect()}
    sizes = {"inflacao": macro.inflation_series_snapshot(spark, sf_dir), "arrecadacao": macro.state_tax_table(spark, sf_dir),
             "combustiveis": fuel.survey_summary_ingest(spark, sf_dir), "cesta": basket.basket_report(spark, sf_dir)}
    for name, df in sizes.items():
        n = df.count()
        assert got[name] == ("sucesso" if n else "falha", n, len(df.columns))


def test_links_by_kind(spark, sf_dir):
    cat = web.survey_link_catalog(spark, sf_dir).toPandas()
    got = {r.tipo: (r.arquivos, r.anos) for r in web.links_by_kind(spark, sf_dir).collect()}
    want = {t: (len(g), g.ano.nunique()) for t, g in cat.groupby("tipo", dropna=False)}
    assert got == {(None if pd.isna(k) else k): v for k, v in want.items()}
    assert collection.first_n_files(spark, sf_dir, 3).count() <= 3
