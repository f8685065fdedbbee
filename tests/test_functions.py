"""Column expressions on small hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import regiocusto.functions as fx


def _eval(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_price(spark):
    values = ["5,49", "5.49", "R$ 5,49", "R$ 5,49", "-", " ", None, "1.234,56", "nan", "inf", "5d", "12", ".5"]
    assert _eval(spark, values, fx.parse_price) == [5.49, 5.49, 5.49, 5.49, None, None, None, None, None,
                                                    None, None, 12.0, 0.5]


def test_to_number_and_comma(spark):
    assert _eval(spark, ["612.50", "612,50", "-", "0", "1e3", "+3."], fx.to_number) == [612.5, None, None, 0.0, None, 3.0]
    assert _eval(spark, ["0,812", "0.812", "x"], fx.parse_decimal_comma) == [0.812, 0.812, None]


def test_clean_and_normalise_header(spark):
    values = ["  PREÇO   MÉDIO\tREVENDA ", "ÓLEO", "PREÇO (R$)", None, "NÚMERO DE POSTOS PESQUISADOS"]
    assert _eval(spark, values, fx.clean_header) == ["PREÇO MÉDIO\tREVENDA".replace("\t", " "), "LEO", "PREÇO (R",
                                                     "", "NÚMERO DE POSTOS PESQUISADOS"]
    assert _eval(spark, ["PREÇO MÉDIO REVENDA", "REGIÃO", "MUNICÍPIO"], fx.normalise_name) == [
        "preco_medio_revenda", "regiao", "municipio"]


def test_title_case(spark):
    values = ["olho d'água", "EMBU-GUAÇU", "são  paulo", "3rd", None]
    assert _eval(spark, values, fx.title_case) == [v.title() if v else None for v in values]


def test_period_from_name(spark):
    names = ["resumo_2023-01-01_2023-01-07.xlsx", "x/revendas_2019-03-24_2019-03-30 (2).xlsx",
             "resumo_semanal.xlsx", "resumo_2023-02-30_2023-03-05.xlsx"]
    got = _eval(spark, names, fx.period_from_name)
    assert (got[0].ano, got[0].mes, got[0].semana_ano, got[0].periodo_string) == (2023, 1, 52, "2023-01-01 a 2023-01-07")
    assert got[1].data_inicio == dt.date(2019, 3, 24)
    assert got[2] is None and got[3] is None


def test_year_and_kinds(spark):
    assert _eval(spark, ["a/cesta_basica_dieese_2019_012019_122019.xls", "cesta_basica_dieese_ano_1_2.xls",
                         "cesta_basica_dieese_2020.xls", "cesta_basica.xls"], fx.year_from_name) == [2019, None, 2020, None]
    assert _eval(spark, ["x/RESUMO_1.xlsx", "revendas.xlsx", "cesta.xls", "nota.txt"], fx.file_kind) == [
        "resumo", "revenda", "cesta", "desconhecido"]
    assert _eval(spark, ["GASOLINA COMUM", "ÓLEO DIESEL", "OLEO DIESEL", "Etanol hidratado ", "QUEROSENE", None],
                 fx.product_category) == ["gasolina", "diesel", "oleo_diesel", "etanol_hidratado_", "querosene", None]
    assert _eval(spark, ["Gasolina C", "ÁLCOOL", "GÁS NATURAL", "GLP", None], fx.fuel_family) == [
        "gasolina", "etanol", "gnv", "outro", None]


def test_index_band_edges(spark):
    assert _eval(spark, [0.599, 0.6, 0.7, 0.8, 1.001, None], fx.index_band, "double") == [
        "Baixo", "Médio", "Alto", "Muito Alto", "Muito Alto", None]


def test_rounding(spark):
    import numpy as np
    values = [0.125, 2.675, 1.015, 0.135, -0.125]
    assert _eval(spark, values, fx.round_half_even, "double") == [float(np.rint(v * 100) / 100) for v in values]
