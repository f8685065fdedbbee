"""Credit analytics over the loan book and its repayments: payment states,
transition matrix and its forecast, behaviour features, sliding metrics,
population drift and a default classifier.

Repayments are cleaned once: of all rows of one (loan_id, instalment_no)
the one with the greatest payment_id stays (a ``max_by`` aggregation, which
combines map-side and removes verbatim repeats as well).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiocusto.operators.stats import values_at_ranks
from regiocusto.session import materialize

STATES = ("em_dia", "atraso", "atraso_longo", "nao_pago")
ON_TIME_DAYS = 5
LATE_DAYS = 30
# Population stability above this value flags drift.
PSI_THRESHOLD = 0.15
PSI_FLOOR = 0.0001


def clean_repayments(repayments: DataFrame) -> DataFrame:
    """One row per (loan_id, instalment_no) with ``days_late`` and ``estado``."""
    cols = [c for c in repayments.columns if c not in ("loan_id", "instalment_no")]
    latest = (repayments
              .groupBy("loan_id", "instalment_no")
              .agg(F.max_by(F.struct(*cols), "payment_id").alias("r"))
              .select("loan_id", "instalment_no", "r.*"))
    days = F.datediff(F.to_date("paid_at"), F.col("due_date"))
    state = (F.when(F.col("paid_at").isNull(), F.lit("nao_pago"))
             .when(F.col("days_late") <= ON_TIME_DAYS, F.lit("em_dia"))
             .when(F.col("days_late") <= LATE_DAYS, F.lit("atraso"))
             .otherwise(F.lit("atraso_longo")))
    return latest.withColumn("days_late", days).withColumn("estado", state)


def transition_counts(clean: DataFrame) -> DataFrame:
    """Observed (de, para) pairs between instalments k and k + 1 of a loan."""
    a = clean.select("loan_id", "instalment_no", F.col("estado").alias("de"))
    b = clean.select("loan_id", (F.col("instalment_no") - 1).alias("instalment_no"), F.col("estado").alias("para"))
    return a.join(b, ["loan_id", "instalment_no"]).groupBy("de", "para").agg(F.count(F.lit(1)).alias("transicoes"))


def transition_matrix(clean: DataFrame) -> DataFrame:
    """Empirical transition probabilities; each state's outgoing row sums to 1.

    The normalising window runs over the aggregated pairs (at most 16 rows).
    """
    counts = transition_counts(clean)
    total = F.sum("transicoes").over(Window.partitionBy("de"))
    return counts.withColumn("probabilidade", F.col("transicoes") / total)


def migration_forecast(clean: DataFrame, matrix: DataFrame, steps: int = 12) -> DataFrame:
    """Spread over payment states after each of the next ``steps`` instalments.

    Start: share of loans in each state at their highest instalment.  A
    state without outgoing transitions keeps its mass.  The matrix and the
    start vector are tiny aggregates; they are checkpointed once so the
    repeated vector-matrix products do not recompute the repayments.
    """
    start = (clean.groupBy("loan_id").agg(F.max_by("estado", "instalment_no").alias("estado"))
             .groupBy("estado").agg(F.count(F.lit(1)).alias("n")))
    start = start.select("estado", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("p"))
    p = matrix.select("de", "para", F.col("probabilidade").alias("w"))
    states = (start.select(F.col("estado").alias("s")).union(p.select(F.col("de").alias("s")))
              .union(p.select(F.col("para").alias("s"))).distinct())
    absorbing = states.join(p.select(F.col("de").alias("s")).distinct(), "s", "left_anti").select(
        F.col("s").alias("de"), F.col("s").alias("para"), F.lit(1.0).alias("w"))
    full = p.unionByName(absorbing).checkpoint(eager=True)
    vec = start.checkpoint(eager=True)
    out = None
    for k in range(1, steps + 1):
        vec = (vec.join(full, vec["estado"] == full["de"])
               .groupBy(F.col("para").alias("estado")).agg(F.sum(F.col("p") * F.col("w")).alias("p")))
        step = vec.select(F.lit(k).alias("passo"), "estado", F.col("p").alias("probabilidade"))
        out = step if out is None else out.unionByName(step)
        if k % 4 == 0:
            vec = vec.checkpoint(eager=True)
    return out.where(F.col("probabilidade") > 0)


def payment_features(clean: DataFrame, last_n: int = 6) -> DataFrame:
    """Per loan: instalments, paid, payment volatility, lateness trend, partial share, mean gap.

    The trend is the least-squares slope of days late on instalment number
    over the ``last_n`` most recent paid instalments (``row_number() <=
    last_n`` is planned as a per-loan limit before the shuffle).  The mean
    gap between consecutive payments telescopes to (last - first) / (paid - 1).
    """
    paid = clean.where(F.col("paid_at").isNotNull())
    recent = paid.withColumn(
        "_r", F.row_number().over(Window.partitionBy("loan_id").orderBy(F.desc("instalment_no")))
    ).where(F.col("_r") <= last_n)
    trend = recent.groupBy("loan_id").agg(
        F.when(F.count(F.lit(1)) >= 2, F.regr_slope("days_late", "instalment_no")).alias("tendencia_atraso"))
    secs = F.unix_micros(F.col("paid_at").cast("timestamp")) / 1e6
    base = clean.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("parcelas"),
        F.count("paid_at").alias("pagas"),
        F.stddev_samp(F.when(F.col("paid_at").isNotNull(), F.col("amount_paid"))).alias("volatilidade"),
        F.avg(F.when(F.col("paid_at").isNotNull(),
                     F.when(F.col("amount_paid") < F.col("amount_due"), 1.0).otherwise(0.0))).alias("freq_parcial"),
        F.max(F.when(F.col("paid_at").isNotNull(), secs)).alias("_last"),
        F.min(F.when(F.col("paid_at").isNotNull(), secs)).alias("_first"))
    gap = F.when(F.col("pagas") >= 2, (F.col("_last") - F.col("_first")) / 86400.0 / (F.col("pagas") - 1))
    return base.join(trend, "loan_id", "left").select(
        "loan_id", "parcelas", "pagas", "volatilidade", "tendencia_atraso", "freq_parcial",
        gap.alias("intervalo_medio_dias"))


def sliding_30d(clean: DataFrame, days: int = 30) -> DataFrame:
    """Per calendar day, metrics of the instalments due in the trailing ``days`` days.

    Instalments are first aggregated per due date, so the range window runs
    over one row per calendar day (a few thousand rows), not over the facts.
    """
    daily = clean.groupBy("due_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("estado") == "em_dia").alias("on_time"),
        F.count_if(F.col("estado") == "nao_pago").alias("unpaid"),
        F.sum("amount_due").alias("due"),
        F.sum("amount_paid").alias("paid"))
    return sliding_from_daily_totals(daily, days)


def sliding_from_daily_totals(daily: DataFrame, days: int = 30) -> DataFrame:
    """Sliding metrics from per-due-date totals (``due_date, n, on_time, unpaid, due, paid``)."""
    span = daily.agg(F.min("due_date").alias("lo"), F.max("due_date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("dia"))
    full = calendar.join(daily.withColumnRenamed("due_date", "dia"), "dia", "left")
    full = full.withColumn("_d", F.unix_date("dia"))
    w = Window.orderBy("_d").rangeBetween(-(days - 1), 0)
    n = F.coalesce(F.sum("n").over(w), F.lit(0))
    out = full.select(
        "dia", n.alias("parcelas"),
        F.sum("on_time").over(w).alias("_on"), F.sum("unpaid").over(w).alias("_un"),
        F.sum("due").over(w).alias("valor_devido"), F.sum("paid").over(w).alias("_paid"))
    return out.select(
        "dia", F.col("parcelas").cast("long"),
        F.when(F.col("parcelas") > 0, F.col("_on") * 100.0 / F.col("parcelas")).alias("pct_em_dia"),
        F.when(F.col("parcelas") > 0, F.col("_un") * 100.0 / F.col("parcelas")).alias("pct_nao_pago"),
        "valor_devido", F.coalesce("_paid", F.lit(0.0)).alias("valor_pago"))


def portfolio_drift(book: DataFrame, reference_year: int = 2018, first_month=(2019, 1),
                    threshold: float = PSI_THRESHOLD) -> DataFrame:
    """Monthly population stability index of new loan amounts against a reference year.

    Cut points are the reference's exact nearest-rank deciles; they reach every row as one scalar-subquery array,
    and each amount's bin is the number of cut points below it.
    """
    amounts = book.select(F.nanvl("amount", F.lit(None).cast("double")).alias("amount"), "signed_at").where(
        F.col("amount").isNotNull() & F.col("signed_at").isNotNull())
    ref = amounts.where(F.year("signed_at") == reference_year)
    ranks = {f"c{k}": lambda n, k=k: F.ceil(n * k / 10) for k in range(1, 10)}
    points = values_at_ranks(ref.withColumn("_k", F.lit(0)), ["_k"], "amount", ranks)
    cuts = materialize(points).select(F.array(*ranks)).scalar()
    # The cut points enter the plan once, as a column, and each bin test reads that column.
    with_cuts = amounts.withColumn("_cuts", cuts)
    above = [F.when(F.col("amount") > F.get(F.col("_cuts"), k), 1).otherwise(0) for k in range(9)]
    binned = with_cuts.withColumn("bin", sum(above[1:], above[0])).drop("_cuts")
    # One count table per (year, month, bin) feeds the reference shares, the
    # monthly shares and the monthly totals.
    counts = materialize(binned.groupBy(F.year("signed_at").alias("ano"), F.month("signed_at").alias("mes"), "bin")
                         .agg(F.count(F.lit(1)).alias("c")))
    expected = counts.where(F.col("ano") == reference_year).groupBy("bin").agg(F.sum("c").alias("c"))
    ref_total = F.sum("c").over(Window.partitionBy())
    expected = expected.select("bin", (F.col("c") / ref_total).alias("e"))
    y0, m0 = first_month
    counts = counts.where((F.col("ano") * 12 + F.col("mes")) >= (y0 * 12 + m0))
    totals = counts.groupBy("ano", "mes").agg(F.sum("c").alias("contratos"))
    bins = totals.select("ano", "mes", "contratos", F.explode(F.sequence(F.lit(0), F.lit(9))).alias("bin"))
    shares = (bins.join(counts, ["ano", "mes", "bin"], "left").join(expected, "bin", "left")
              .select("ano", "mes", "contratos",
                      (F.coalesce(F.col("c"), F.lit(0)) / F.col("contratos")).alias("a"),
                      F.coalesce(F.col("e"), F.lit(0.0)).alias("e")))
    # Only a zero share is replaced by the floor.
    shares = shares.withColumns({s: F.when(F.col(s) == 0, F.lit(PSI_FLOOR)).otherwise(F.col(s)) for s in ("a", "e")})
    psi = shares.groupBy("ano", "mes", "contratos").agg(
        F.sum((F.col("a") - F.col("e")) * F.log(F.col("a") / F.col("e"))).alias("psi"))
    return psi.select(F.col("ano").cast("int"), F.col("mes").cast("int"), "contratos", "psi",
                      (F.col("psi") > threshold).alias("deriva"))


# Five payment profiles, from punctual payer to total default, with the
# spectrum region each occupies.
PROFILES = (
    (1, "adimplente_pontual"),
    (2, "adimplente_lucrativo"),
    (3, "abandono_precoce"),
    (4, "inadimplente_parcial"),
    (5, "inadimplente_total"),
)
# A loan is a profitable payer when more than this share of its paid
# instalments were paid 6-30 days late.
LATE_PAYER_SHARE = 0.7
# Early abandonment: the first 1..EARLY_STOP instalments paid, none after.
EARLY_STOP = 3
# Partial default recovers at least this share of the amount due.
PARTIAL_RECOVERY = 0.3


def payment_profiles(clean: DataFrame) -> DataFrame:
    """Label each loan with one of five payment profiles.

    Rules, in order: every instalment paid -> 'adimplente_lucrativo' when
    more than 70% of them were paid 6-30 days late, else
    'adimplente_pontual'; otherwise, when exactly the first 1-3 instalments
    were paid and none after -> 'abandono_precoce'; otherwise by the share of
    the amount due that was paid: at least 30% -> 'inadimplente_parcial',
    below -> 'inadimplente_total'.  One aggregation per loan.
    """
    paid = F.col("paid_at").isNotNull()
    g = clean.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("parcelas"),
        F.count_if(paid).alias("pagas"),
        F.count_if(F.col("estado") == "atraso").alias("_late"),
        F.max(F.when(paid, F.col("instalment_no"))).alias("_last_paid"),
        F.min(F.when(~paid, F.col("instalment_no"))).alias("_first_unpaid"),
        F.min("instalment_no").alias("_first"),
        F.sum("amount_due").alias("valor_devido"),
        F.coalesce(F.sum("amount_paid"), F.lit(0.0)).alias("valor_pago"))
    recovery = F.try_divide(F.col("valor_pago"), F.col("valor_devido"))
    early = ((F.col("pagas") >= 1) & (F.col("pagas") <= EARLY_STOP)
             & (F.col("_last_paid") - F.col("_first") + 1 == F.col("pagas"))
             & (F.col("_first_unpaid") == F.col("_last_paid") + 1))
    profile = (F.when(F.col("pagas") == F.col("parcelas"),
                      F.when(F.col("_late") > LATE_PAYER_SHARE * F.col("pagas"), F.lit("adimplente_lucrativo"))
                      .otherwise(F.lit("adimplente_pontual")))
               .when(early, F.lit("abandono_precoce"))
               .when(F.coalesce(recovery, F.lit(0.0)) >= PARTIAL_RECOVERY, F.lit("inadimplente_parcial"))
               .otherwise(F.lit("inadimplente_total")))
    region = F.create_map(*[F.lit(x) for r, name in PROFILES for x in (name, r)])
    out = g.withColumn("perfil", profile)
    return out.select("loan_id", "perfil", F.element_at(region, F.col("perfil")).alias("regiao"),
                      "parcelas", "pagas", "valor_devido", "valor_pago", recovery.alias("taxa_pagamento"))


def recovery_rates(clean: DataFrame, book: DataFrame, actions: DataFrame | None = None) -> DataFrame:
    """Recovery rate of defaulted loans: amount recovered over the amount owed at default.

    The default point is a loan's first instalment that was not paid or was
    paid more than 30 days late.  Owed is what was due from there on; recovered
    is what was paid on those instalments and, with ``actions``, what debt
    collection brought in.  Defaulted loans without such an instalment get a
    null rate.
    """
    defaulted = book.where(F.col("defaulted") == 1).select(F.col("row_id").alias("loan_id"))
    c = clean.join(defaulted, "loan_id", "left_semi")
    bad = F.col("estado").isin("nao_pago", "atraso_longo")
    # The default point comes from a window over the loan's own instalments
    # (bounded per loan), so the instalments are read once.
    start = F.min(F.when(bad, F.col("instalment_no"))).over(Window.partitionBy("loan_id"))
    after = c.withColumn("inicio_default", start).where(F.col("instalment_no") >= F.col("inicio_default"))
    agg = after.groupBy("loan_id", "inicio_default").agg(
        F.sum("amount_due").alias("valor_devido"), F.coalesce(F.sum("amount_paid"), F.lit(0.0)).alias("_pago"))
    out = defaulted.join(agg, "loan_id", "left")
    if actions is None:
        out = out.withColumn("_cobrado", F.lit(0.0))
    else:
        out = out.join(actions.groupBy("loan_id").agg(F.sum("amount_recovered").alias("_cobrado")), "loan_id", "left")
    got = F.col("_pago") + F.coalesce("_cobrado", F.lit(0.0))  # null without a default point
    raw = F.try_divide(got, F.col("valor_devido"))
    rate = F.when(raw.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(0.0), raw)))
    return out.select("loan_id", F.col("inicio_default").cast("int"), "valor_devido", got.alias("valor_recuperado"),
                      rate.alias("taxa_recuperacao"))


def income_at_signing(book: DataFrame, incomes: DataFrame) -> DataFrame:
    """The last valid monthly income declared up to the signing date, as (loan_id, renda).

    Null, not-a-number and non-positive incomes are not valid.
    """
    valid = incomes.where((F.col("monthly_income") > 0) & ~F.isnan("monthly_income"))
    known = valid.join(book.select(F.col("row_id").alias("loan_id"), F.to_date("signed_at").alias("_dia")), "loan_id")
    return known.where(F.col("declared_on") <= F.col("_dia")).groupBy("loan_id").agg(
        F.max_by("monthly_income", F.struct("declared_on", "income_id")).alias("renda"))


def cost_by_year(basket_by_state: DataFrame, until: int = 2100) -> DataFrame:
    """The state's basket cost that was known in each year, as (uf, ano, custo_vida): its latest up to then."""
    w = Window.partitionBy("uf").orderBy("ano")
    return basket_by_state.withColumn("_next", F.coalesce(F.lead("ano").over(w), F.lit(until))).select(
        "uf", F.explode(F.sequence("ano", F.col("_next") - 1)).alias("ano"), F.col("cesta_media").alias("custo_vida"))


def cost_stress(book: DataFrame, incomes: DataFrame, basket_by_state: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """Financial stress per loan: debt over (monthly income - regional cost of living).

    ``estresse_financeiro`` is the stress at signing: the contract's amount over
    the income declared up to then, less the mean basket cost of the borrower's
    state in the signing year (else the latest year before).  With ``clean``,
    ``divida_total`` is what is still owed on the instalments and
    ``estresse_atual`` the same ratio for it.  A ratio is null when one of its
    parts is, or when the income does not exceed the cost of living.
    """
    loans = book.select(F.col("row_id").alias("loan_id"), "uf", F.year("signed_at").alias("ano"),
                        F.nanvl("amount", F.lit(None).cast("double")).alias("valor"))
    out = loans.join(income_at_signing(book, incomes), "loan_id", "left").join(cost_by_year(basket_by_state), ["uf", "ano"], "left")
    margin = F.when(F.col("renda") > F.col("custo_vida"), F.col("renda") - F.col("custo_vida"))
    columns = ["loan_id", "uf", "ano", "valor", "renda", "custo_vida", (F.col("valor") / margin).alias("estresse_financeiro")]
    if clean is not None:
        debt = clean.groupBy("loan_id").agg(
            (F.sum("amount_due") - F.coalesce(F.sum("amount_paid"), F.lit(0.0))).alias("divida_total"))
        out = out.join(debt, "loan_id", "left")
        columns += ["divida_total", (F.col("divida_total") / margin).alias("estresse_atual")]
    return out.select(*columns)


def migration_by_regime(clean: DataFrame, inflation: DataFrame) -> DataFrame:
    """Transition probabilities between payment states in months of high and of low inflation.

    A transition belongs to the month in which the later instalment is due.
    ``inflation`` has (m, inflacao) per month; months above the median of those
    that have transitions are 'alta', the others 'baixa'.
    """
    a = clean.select("loan_id", "instalment_no", F.col("estado").alias("de"))
    b = clean.select("loan_id", (F.col("instalment_no") - 1).alias("instalment_no"), F.col("estado").alias("para"),
                     (F.year("due_date") * 12 + F.month("due_date") - 1).alias("m"))
    monthly = materialize(a.join(b, ["loan_id", "instalment_no"]).groupBy("m", "de", "para").agg(F.count(F.lit(1)).alias("n"))
                          .join(inflation, "m"))
    median = monthly.select("m", "inflacao").distinct().select(F.median("inflacao")).scalar()
    regime = F.when(F.col("inflacao") > median, "alta").otherwise("baixa")
    counts = monthly.groupBy(regime.alias("regime"), "de", "para").agg(F.sum("n").alias("transicoes"))
    leaving = F.sum("transicoes").over(Window.partitionBy("regime", "de"))
    return counts.withColumn("probabilidade", F.col("transicoes") / leaving)
