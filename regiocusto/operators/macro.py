"""Macro tables: state tax projections, deflated fuel prices, the yearly
cost-of-living panel and autoregressive price forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiocusto.functions.text import parse_price

PROJECTION_SOURCE = "Portal da Transparência - Parsing simulado"
PROJECTION_KIND = "Arrecadação ICMS Estimada"
PROJECTION_METHOD = "Web scraping com dados baseados em fontes oficiais"
REPORTED_SOURCE = "IBGE/SIDRA"
REPORTED_KIND = "Receita Estadual"


def project_baselines(baselines: DataFrame, factors: DataFrame) -> DataFrame:
    """Every state baseline times every yearly factor, rounded to 2 places (half away from zero).

    Every row of one table meets every row of the other, however many there are.
    """
    pairs = baselines.select("uf", "base").crossJoin(factors.select("ano", "factor"))
    return pairs.select(
        F.col("ano").cast("int"), "uf", F.round(F.col("base") * F.col("factor"), 2).alias("valor_milhoes"),
        F.lit(PROJECTION_SOURCE).alias("fonte"), F.lit(PROJECTION_KIND).alias("tipo_dado"),
        F.lit(PROJECTION_METHOD).alias("metodo"))


def state_tax_table(projected: DataFrame, reported: DataFrame) -> DataFrame:
    """Projected and reported rows unioned by name, identical rows removed."""
    rep = reported.withColumn("fonte", F.lit(REPORTED_SOURCE)).withColumn("tipo_dado", F.lit(REPORTED_KIND))
    both = projected.unionByName(rep, allowMissingColumns=True)
    return both.select("ano", "uf", "valor_milhoes", "fonte", "tipo_dado", "metodo", "territorio",
                       "valor_sidra", "periodo").dropDuplicates()


def month_index(ano, mes):
    return F.col(ano) * 12 + F.col(mes) - 1 if isinstance(ano, str) else ano * 12 + mes - 1


def national_rates(series: DataFrame, fetched: DataFrame) -> DataFrame:
    """Monthly national inflation in percent, as (m, valor) with the month index ``m``.

    For a month given by several payloads the one fetched last wins (ties to
    the greater payload id).
    """
    ipca = (series.where((F.col("localidade") == "Brasil") & F.col("variavel").startswith("IPCA"))
            .join(fetched, "payload_id"))
    latest = ipca.groupBy("ano", "mes").agg(F.max_by("valor", F.struct("fetched_at", "payload_id")).alias("valor"))
    return latest.select(month_index("ano", "mes").alias("m"), "valor")


def yearly_inflation(rates: DataFrame, months: int = 12) -> DataFrame:
    """Inflation over each month and the eleven before it, as a fraction (m, inflacao).

    Months without a full year of rates are left out.  There is one row per
    month, so the window stays small.
    """
    w = Window.orderBy("m").rangeBetween(-(months - 1), 0)
    grown = F.product(F.lit(1.0) + F.col("valor") / 100.0).over(w) - 1
    return rates.select("m", grown.alias("inflacao"), F.count("valor").over(w).alias("_n")).where(
        F.col("_n") == months).drop("_n")


def national_deflator(series: DataFrame, fetched: DataFrame, start_year: int = 2018) -> DataFrame:
    """Cumulative price index per month from ``start_year``-01: product of (1 + rate/100).

    A month missing anywhere in the range makes the deflator null from there
    on.  The monthly table is small (one row per month), so the running
    product is a window over it.
    """
    latest = national_rates(series, fetched)
    bounds = latest.agg(F.max("m").alias("hi")).where(F.col("hi") >= start_year * 12)
    months = bounds.select(F.explode(F.sequence(F.lit(start_year * 12), F.col("hi"))).alias("m"))
    full = months.join(latest.select("m", "valor"), "m", "left")
    w = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    full = full.select(
        "m",
        F.product(F.lit(1.0) + F.coalesce(F.col("valor"), F.lit(0.0)) / 100.0).over(w).alias("p"),
        F.sum(F.when(F.col("valor").isNull(), 1).otherwise(0)).over(w).alias("gaps"))
    return full.select("m", F.when(F.col("gaps") == 0, F.col("p")).alias("deflator"))


def real_prices(index: DataFrame, deflator: DataFrame) -> DataFrame:
    df = index.withColumn("m", month_index("ano", "mes")).join(deflator, "m", "left")
    return df.select("combustivel", "ano", "mes", "estado", "preco_medio", "deflator",
                     F.try_divide(F.col("preco_medio"), F.col("deflator")).alias("preco_real"))


def cost_panel(stations: DataFrame, basket_long: DataFrame, labels: DataFrame, index: DataFrame) -> DataFrame:
    """Yearly panel per state: station gasoline price, basket value and development score."""
    gas = (stations.where(F.col("combustivel") == "gasolina")
           .withColumn("preco", parse_price(F.col("preco_de_revenda")))
           .where(F.col("estado").isNotNull())
           .groupBy(F.col("estado").alias("uf"), "ano").agg(F.avg("preco").alias("preco_gasolina")))
    lab = labels.select(F.col("city").alias("cidade"), "uf")
    basket = (basket_long.join(lab, "cidade").groupBy("uf", "ano")
              .agg(F.avg("valor_cesta_basica").alias("cesta_media")))
    idh = index.where(F.col("uf").isNotNull()).groupBy("uf").agg(F.avg("idhm_2010").alias("idhm_medio"))
    panel = gas.join(basket, ["uf", "ano"], "full").join(idh, "uf", "left")
    return panel.select("uf", F.col("ano").cast("int"), "preco_gasolina", "cesta_media", "idhm_medio")


def ar2_forecast(index: DataFrame, keys=("combustivel", "estado"), min_points: int = 6) -> DataFrame:
    """Second-order autoregression per series and a one-month-ahead forecast.

    y_t = a + b1 y_(t-1) + b2 y_(t-2) by least squares over months where all
    three values exist.  Lagged values come from windows partitioned by
    series over the monthly index (one row per series and month), checked
    against the calendar so a gap never pairs non-adjacent months.  The fit
    uses centred co-moments and Cramer's rule on the 2x2 system; series
    with fewer than ``min_points`` months or a singular system are left out.
    """
    keys = list(keys)
    y = index.select(*keys, month_index("ano", "mes").alias("m"), F.col("preco_medio").alias("y"))
    w = Window.partitionBy(*keys).orderBy("m")
    m1, m2 = F.lag("m", 1).over(w), F.lag("m", 2).over(w)
    v1, v2 = F.lag("y", 1).over(w), F.lag("y", 2).over(w)
    series = Window.partitionBy(*keys)
    lagged = y.select(
        *keys, "m", "y",
        F.when(m1 == F.col("m") - 1, v1).alias("y1"),
        F.when(m1 == F.col("m") - 2, v1).when(m2 == F.col("m") - 2, v2).alias("y2"))
    # The last month's value and its predecessor ride along on every row of
    # the series, so the fit and the forecast come from one pass.
    lagged = lagged.select(
        "*", F.max("m").over(series).alias("last"),
        F.max_by("y", "m").over(series).alias("y_last"),
        F.max_by("y1", "m").over(series).alias("y_prev"))
    pts = lagged.where(F.col("y1").isNotNull() & F.col("y2").isNotNull())
    s = series
    c = pts.select(*keys, "y", "y1", "y2", "last", "y_last", "y_prev",
                   F.count(F.lit(1)).over(s).alias("n"), F.avg("y").over(s).alias("my"),
                   F.avg("y1").over(s).alias("m1"), F.avg("y2").over(s).alias("m2"))
    d1, d2, dy = F.col("y1") - F.col("m1"), F.col("y2") - F.col("m2"), F.col("y") - F.col("my")
    mom = c.groupBy(*keys, "n", "my", "m1", "m2", "last", "y_last", "y_prev").agg(
        F.sum(d1 * d1).alias("s11"), F.sum(d2 * d2).alias("s22"), F.sum(d1 * d2).alias("s12"),
        F.sum(d1 * dy).alias("s1y"), F.sum(d2 * dy).alias("s2y"))
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    scale = F.col("s11") * F.col("s22")
    fit = mom.where((F.col("n") >= min_points) & (scale > 0) & (F.abs(det) > F.lit(1e-12) * scale))
    fit = fit.withColumn("b1", (F.col("s1y") * F.col("s22") - F.col("s2y") * F.col("s12")) / det) \
        .withColumn("b2", (F.col("s2y") * F.col("s11") - F.col("s1y") * F.col("s12")) / det) \
        .withColumn("a", F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2"))
    out = fit
    nxt = F.col("last") + 1
    return out.select(
        *keys, F.floor(nxt / 12).cast("int").alias("ano"), (nxt % 12 + 1).cast("int").alias("mes"),
        "a", "b1", "b2",
        (F.col("a") + F.col("b1") * F.col("y_last") + F.col("b2") * F.col("y_prev")).alias("previsao"))
