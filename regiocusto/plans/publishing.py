"""Publishes the report bundle, the run logs and the indicator snapshots, and checks what was written.

Every table is fingerprinted by the job that writes it, and again when it is
read back.  A fingerprint is the number of rows and two sums of row hashes, so
it depends neither on the order of the rows nor on how they are spread over
files, and no table is computed twice or compared row by row.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from regiocusto import tables
from regiocusto.operators import basket as basket_ops
from regiocusto.plans import basket, collection, macro, web
from regiocusto.session import materialize, scratch_dir
from regiocusto.sinks.outputs import write_report_bundle, write_run_log
from regiocusto.sinks.snapshots import read_snapshot, write_snapshot


def fingerprint(columns: list[str]) -> list[Column]:
    """Row count and two sums of row hashes, as (n, a, b)."""
    return [F.count(F.lit(1)).alias("n"), *[
        F.coalesce(F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(20,0)")), F.lit(0)).alias(seed) for seed in "ab"]]


def publish(bundle: str, name: str, table: DataFrame, write: Callable[[DataFrame], str],
            read: Callable[[str], DataFrame]) -> DataFrame:
    """Write one table, read it back and report (conjunto, tabela, linhas, colunas, bytes, identica)."""
    seen = Observation(name)
    path = write(table.observe(seen, *fingerprint(table.columns)))
    back = read(path)
    expected = seen.get
    same = reduce(Column.__and__, [F.col(k) == F.lit(expected[k]) for k in "nab"])
    read_back = back.agg(*fingerprint(table.columns)).select(F.col("n").alias("linhas"), same.alias("identica"), F.lit(None).cast("long").alias("bytes"))
    files = back.sparkSession.read.format("binaryFile").option("recursiveFileLookup", True).load(path).agg(
        F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"))
    both = read_back.unionByName(files, allowMissingColumns=True).agg(F.max("linhas").alias("linhas"), F.max("bytes").alias("bytes"), F.max("identica").alias("identica"))
    return both.select(F.lit(bundle).alias("conjunto"), F.lit(name).alias("tabela"), "linhas", F.lit(len(back.columns)).alias("colunas"),
                       "bytes", "identica")


def publish_outputs(spark: SparkSession, data_dir: str, out_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Write all published tables under ``out_dir`` and report each as it reads back.

    The long basket table is computed once, and all tables of its report come
    from that copy.
    """
    run_time = run_time or dt.datetime.now()

    def sheet(name: str, table: DataFrame) -> DataFrame:
        return publish("cesta", name, table, lambda df: write_report_bundle({name: df}, f"{out_dir}/cesta")[name], spark.read.parquet)

    def snapshot(name: str, table: DataFrame) -> DataFrame:
        return publish("indicadores", name, table, lambda df: write_snapshot(df, f"{out_dir}/indicadores", name, run_time),
                       lambda path: read_snapshot(spark, path, table.schema))

    long = materialize(basket.basket_long(spark, data_dir, run_time, paths=True))
    report = [sheet("dados_historicos", long.drop("caminho"))]
    cities = [r[0] for r in tables.load(spark, data_dir, "basket_labels").select("city").distinct().collect()]
    report += [sheet("tabela_dinamica", basket_ops.pivot_year_city(long, cities)),
               sheet("estatisticas_por_ano", basket_ops.yearly_stats(long)),
               sheet("ranking_cidades", basket_ops.city_ranking(long)),
               sheet("resumo_geral", basket_ops.basket_summary(long, run_time))]
    logs = collection.collection_run_log(spark, data_dir)
    report.append(publish("execucoes", "registro_coletas", logs, lambda df: write_run_log(df, f"{out_dir}/execucoes"),
                          lambda path: spark.read.schema(logs.schema).json(path)))
    report += [snapshot("inflacao", macro.inflation_series_snapshot(spark, data_dir)),
               snapshot("arrecadacao", macro.state_tax_table(spark, data_dir)),
               snapshot("idh", web.development_index_table(spark, data_dir))]
    return reduce(DataFrame.union, report)


def published_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish everything to a new folder under the checkpoint folder and report what each table holds."""
    return publish_outputs(spark, data_dir, scratch_dir(spark, f"published-{uuid.uuid4().hex}"))
