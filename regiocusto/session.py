"""Spark session settings used by the jobs.

The settings matter at scale: adaptive execution re-plans joins at run time
(turning a join against a small per-file table into a broadcast only once its
real size is known) and splits skewed shuffle partitions, and UTC keeps date
arithmetic independent of the machine's zone.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Adaptive broadcast threshold: a join side is broadcast only when its
# materialised shuffle output is below this size; otherwise the join stays a
# sort-merge join with skew splitting.
BROADCAST_LIMIT = "64MB"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": BROADCAST_LIMIT,
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Pages and workbooks reach the Python parsers in Arrow batches; a page
    # can be hundreds of KB, so a batch holds at most 1000 of them.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpointed intermediates are removed by Spark once nothing refers to
    # them any more, so repeated jobs do not fill the shared checkpoint folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (the attempts de-duplication) lives on local disk in
    # RocksDB rather than on the executor heap, and is backed up to the checkpoint.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, shuffle_partitions: int = 8,
                  app_name: str = "regiocusto", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's settings.

    ``master`` is left to the launcher (``spark-submit``) when None; pass
    ``"local[*]"`` to run on one machine.  On a cluster, set
    ``shuffle_partitions`` high (adaptive execution coalesces small
    partitions at run time) and size partitions through ``extra``, for
    example ``spark.sql.files.maxPartitionBytes`` and
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` of 256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system folder that the cluster
    configures.  Without the setting a local session gets a fresh temporary
    folder, and a cluster raises an error: its executors do not share such a
    folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not (spark.sparkContext.master + "[").startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    local = tempfile.mkdtemp(prefix="regiocusto-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A sub-folder of the checkpoint folder for intermediate tables."""
    return os.path.join(checkpoint_dir(spark), name)


def materialize(df):
    """Write a derived table once to the checkpoint folder and read it back.

    Used where one expensive intermediate (a typed survey table, the parsed
    index pages) feeds several branches of a job, so it is computed once
    instead of once per branch; the lineage is cut, so a lost executor
    re-reads the written copy instead of recomputing it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark context).

    The page and workbook parsers run Python inside tasks, so the workers
    need the package.  It is zipped into a fresh folder on the driver and
    added with ``addPyFile``, which copies it to every executor.  Launching
    with ``--py-files`` does the same ahead of time.
    """
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="regiocusto-pyfiles-")
    path = os.path.join(folder, "regiocusto.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(path)
    _SHIPPED.add(key)
