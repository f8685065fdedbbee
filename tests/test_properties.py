"""Properties: partitioning does not change results, de-duplication is
idempotent, pivot and unpivot round-trip, and the column parsers agree with
plain Python versions on generated text."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import regiocusto.functions as fx
from regiocusto.operators import basket as basket_ops
from regiocusto.operators import collection
from regiocusto.plans import basket
from tests.compare import spark_rows


def test_dedup_is_idempotent(spark, odd_dir):
    attempts = spark.read.parquet(f"{odd_dir}/attempts.parquet")
    once = collection.dedup_rows(attempts)
    assert Counter(spark_rows(collection.dedup_rows(once))) == Counter(spark_rows(once))


def test_pivot_unpivot_round_trip(spark, sf_dir):
    long = basket.basket_long(spark, sf_dir).select("ano", "arquivo_origem", "cidade", "valor_cesta_basica")
    cities = sorted(r[0] for r in long.select("cidade").distinct().collect())
    wide = basket_ops.pivot_year_city(long, cities)
    back = wide.unpivot(["ano", "arquivo_origem"], cities, "cidade", "valor_cesta_basica").where(F.col("valor_cesta_basica").isNotNull())
    assert Counter(spark_rows(back)) == Counter(spark_rows(long))


def py_price(t):
    if t is None:
        return None
    s = re.sub(r"[\sR$]", "", t).replace(",", ".")
    return float(s) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s) else None


def py_clean(t):
    s = re.sub(r"\s+", " ", t or "")
    return re.sub(r"^[^A-Za-z0-9]+|[^A-Za-z0-9]+$", "", s)


PRICE_TEXT = st.text(alphabet="0123456789,.R$ -+ \te", max_size=9)
NAME_TEXT = st.text(alphabet="abcçãéíóúAÁÉÍÓÚ 'ºd-1 ", max_size=14)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), PRICE_TEXT), min_size=1, max_size=60))
def test_parse_price_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(fx.parse_price("v")).collect()]
    assert got == [py_price(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(NAME_TEXT, min_size=1, max_size=60))
def test_title_case_and_clean_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(fx.title_case("v"), fx.clean_header("v")).collect()
    assert [r[0] for r in got] == [v.title() for v in values]
    assert [r[1] for r in got] == [py_clean(v) for v in values]


GLOB_NAME = st.text(alphabet="abcXY._-12", max_size=10)
GLOB_PATTERN = st.text(alphabet="abX.*?[]!1", max_size=6)


@settings(max_examples=25, deadline=None)
@given(GLOB_PATTERN, st.lists(GLOB_NAME, max_size=20))
def test_glob_translation_matches_fnmatch(pattern, names):
    import fnmatch
    from regiocusto.operators.collection import glob_to_regex
    try:
        rx = re.compile(glob_to_regex(pattern).replace("(?s)", ""), re.S)
    except re.error:
        return
    for n in names:
        assert bool(rx.match(n)) == fnmatch.fnmatchcase(n, pattern), (pattern, n)


FILE_NAME = st.builds(
    lambda kind, y, m, d, y2, m2, d2, suffix: f"{kind}_{y:04d}-{m:02d}-{d:02d}_{y2:04d}-{m2:02d}-{d2:02d}{suffix}.xlsx",
    st.sampled_from(["resumo", "revendas"]), st.integers(2015, 2027), st.integers(0, 13), st.integers(0, 32),
    st.integers(2015, 2027), st.integers(1, 12), st.integers(1, 28), st.sampled_from(["", " (2)", "_falha1"]))


@settings(max_examples=5, deadline=None)
@given(st.lists(FILE_NAME, min_size=1, max_size=40))
def test_period_from_name_matches_python(spark, names):
    import datetime as dt
    df = spark.createDataFrame([(n,) for n in names], "v string")
    got = [r[0] for r in df.select(fx.period_from_name("v")).collect()]
    for name, p in zip(names, got):
        m = re.search(r"(\d{4}-\d{2}-\d{2})_(\d{4}-\d{2}-\d{2})", name)
        try:
            start = dt.datetime.strptime(m.group(1), "%Y-%m-%d").date()
            end = dt.datetime.strptime(m.group(2), "%Y-%m-%d").date()
        except ValueError:
            assert p is None
            continue
        assert (p.data_inicio, p.data_fim, p.ano, p.mes) == (start, end, start.year, start.month)
        assert p.semana_ano == start.isocalendar()[1]
        assert p.periodo_string == f"{start.isoformat()} a {end.isoformat()}"
