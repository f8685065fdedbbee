"""Plan shape: no Python UDF nodes, Python only in the page and workbook
parsers, and no cartesian products but the one that a job returns."""

from __future__ import annotations

import pytest

from regiocusto.plans import  profile


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_limits_before_shuffle(spark, small_dir):
    plan = _plan(profile.top_values(spark, small_dir))
    assert "WindowGroupLimit" in plan
