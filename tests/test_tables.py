"""General operators and options on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import regiocusto.functions as fx
from regiocusto.operators import collection, tables


def test_union_by_name_casts_conflicts_to_text(spark):
    a = spark.createDataFrame([(1, 5.5)], "k int, v double")
    b = spark.createDataFrame([("5,49", "x")], "v string, extra string")
    out = tables.union_by_name([a, b])
    assert dict(out.dtypes)["v"] == "string"
    assert sorted(((r.k, r.v, r.extra) for r in out.collect()), key=str) == [(1, "5.5", None), (None, "5,49", "x")]


def test_order_head_tail_and_counts(spark):
    df = spark.createDataFrame([(2, "b"), (None, "a"), (1, "c"), (2, "a")], "r int, n string")
    assert [tuple(x) for x in tables.order_rows(df, ["r"]).collect()] == [(1, "c"), (2, "a"), (2, "b"), (None, "a")]
    assert [x.n for x in tables.head_tail(df, ["r"], 2, tail=True).collect()] == ["a", "b"]
    vc = tables.value_counts(df, "n").collect()
    assert [(x.valor, x.contagem) for x in vc] == [("a", 2), ("b", 1), ("c", 1)] and vc[0].pct == 50.0


def test_scalar_helpers(spark):
    df = spark.createDataFrame([("1.234,56",), ("5.49",), ("7 º",), ("vila d'oeste (SP) (RJ)",), ("ÓLEO",)], "v string")
    got = df.select(fx.parse_price_thousands("v"), fx.parse_rank("v"), fx.split_name_state("v"),
                    fx.clean_header_keep_accents("v")).collect()
    assert [g[0] for g in got[:2]] == [1234.56, 5.49]
    assert got[2][1] == 7 and got[0][1] == 1
    assert tuple(got[3][2]) == ("vila d'oeste", "SP")
    assert got[4][3] == "ÓLEO"
    names = spark.createDataFrame([(2024, "012024", "122024", "relatorio")], "a int, f string, t string, n string")
    row = names.select(fx.basket_file_name("a", "f", "t"), fx.with_excel_suffix("n")).collect()[0]
    assert tuple(row) == ("cesta_basica_dieese_2024_012024_122024.xls", "relatorio.xlsx")


def test_running_progress_reports_last_attempt(spark):
    rows = [("r", i, "p", "sucesso" if i % 2 else "falha", f"f{i}", 1, 10, None) for i in range(1, 8)]
    df = spark.createDataFrame(rows, "run_id string, seq int, period string, status string, file string, "
                                     "bytes long, rows long, error string").withColumn("ts", F.lit(None).cast("timestamp_ntz"))
    got = [(r.n, r.sucessos, r.ultimo_arquivo) for r in
           collection.running_progress(df, step=5, include_last=True).orderBy("n").collect()]
    assert got == [(5, 3, "f5"), (7, 4, "f7")]
