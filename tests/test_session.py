"""Session helpers and plain table writes."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from regiocusto.session import checkpoint_dir, materialize, scratch_dir
from regiocusto.sinks.snapshots import write_table


def test_checkpoint_folder_comes_from_the_session(spark):
    folder = checkpoint_dir(spark)
    assert folder == spark.conf.get("spark.checkpoint.dir")
    assert scratch_dir(spark, "x").startswith(folder)


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(0, 1000).selectExpr("id", "id % 7 AS k").groupBy("k").count()
    kept = materialize(df)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, df.collect()))
    assert "Aggregate" not in kept._jdf.queryExecution().optimizedPlan().toString()


def test_write_table_as_csv(spark, tmp_path):
    df = spark.createDataFrame([(1, "a,b"), (2, None)], "k int, v string")
    path = write_table(df, str(tmp_path / "t"), fmt="csv")
    back = spark.read.option("header", True).csv(path).orderBy("k").collect()
    assert [(r.k, r.v) for r in back] == [("1", "a,b"), ("2", None)]


def test_a_cluster_needs_a_shared_checkpoint_folder():
    """Only the two settings that decide are needed, so a small stand-in takes the session's place."""
    cluster = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=SimpleNamespace(master="spark://host:7077"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(cluster)
