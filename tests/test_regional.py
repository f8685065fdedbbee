"""Regional loan features, rank statistics and model measures against plain computations."""

from __future__ import annotations

import datetime as dt
import math
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from regiocusto.operators import credit
from regiocusto.operators.macro import yearly_inflation
from regiocusto.operators.stats import area_under_curve, values_at_ranks


def test_exact_ranks(spark):
    rng = random.Random(1)
    rows = [(k, float(rng.choice([1, 2, 3, rng.randint(1, 10**6)]))) for k in "ab" for _ in range(777)]
    got = values_at_ranks(spark.createDataFrame(rows, "k string, x double"), ["k"], "x", {
        "lo": lambda n: F.floor((n + 1) / 2), "hi": lambda n: F.ceil((n + 1) / 2), "top": lambda n: n})
    for r in got.collect():
        own = [x for k, x in rows if k == r.k]
        assert (r.lo + r.hi) / 2 == median(own) and r.top == max(own)


def plain_auc(pairs):
    pos, neg = [p for p, y in pairs if y], [p for p, y in pairs if not y]
    return sum((a > b) + (a == b) / 2 for a in pos for b in neg) / len(pos) / len(neg) if pos and neg else None


def test_area_under_curve(spark):
    rng = random.Random(2)
    rows = [(k, round(rng.random(), 1 if k == "ties" else 9), rng.randint(0, 1)) for k in ("ties", "fine") for _ in range(200)]
    rows += [("one kind", 0.5, 1)]
    got = {r.k: r.auc for r in area_under_curve(spark.createDataFrame(rows, "k string, p double, y int"), ["k"], "p", "y").collect()}
    for k, auc in got.items():
        expected = plain_auc([(p, y) for q, p, y in rows if q == k])
        assert auc == (expected if expected is None else pytest.approx(expected))


def test_inflation_needs_a_full_year(spark):
    rates = spark.createDataFrame([(m, 1.0) for m in range(100, 113)] + [(m, 1.0) for m in range(114, 120)], "m int, valor double")
    got = {r.m: r.inflacao for r in yearly_inflation(rates).collect()}
    assert set(got) == {111, 112} and got[111] == pytest.approx(1.01**12 - 1)


def test_migration_is_split_by_inflation(spark):
    rows = [(loan, k, "em_dia" if k < 3 else "atraso", dt.date(2020, k, 1)) for loan in range(4) for k in (1, 2, 3)]
    clean = spark.createDataFrame(rows, "loan_id long, instalment_no int, estado string, due_date date")
    inflation = spark.createDataFrame([(2020 * 12 + 1, 0.02), (2020 * 12 + 2, 0.09), (0, 5.0)], "m int, inflacao double")
    got = {(r.regime, r.de, r.para): (r.transicoes, r.probabilidade) for r in credit.migration_by_regime(clean, inflation).collect()}
    assert got == {("baixa", "em_dia", "em_dia"): (4, 1.0), ("alta", "em_dia", "atraso"): (4, 1.0)}
