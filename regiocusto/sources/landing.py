"""Landed files read straight from a folder.

``binaryFile`` lists and reads files in parallel; selecting only ``path``
and ``length`` prunes the content column, so an inventory never reads file
bodies.  The source emits no row for a zero-byte file, so such files are
added back from the scan's input file list with length 0, where the
validation rules reject them as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _scan(spark: SparkSession, folder: str, pattern: str | None):
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(folder)


def path_key(c):
    """Path without its scheme and leading slashes, so 'file:///a' and 'file:/a' compare equal."""
    return F.regexp_replace(c, r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "/")


def _zero_byte(spark: SparkSession, scan: DataFrame, listed: DataFrame) -> DataFrame:
    """Paths the scan was given but produced no row for (zero-byte files), in the scan's path style."""
    every = spark.createDataFrame([(p,) for p in scan.inputFiles()], "path string")
    seen = listed.select(path_key(F.col("path")).alias("k"))
    missing = every.join(seen, path_key(every["path"]) == seen["k"], "left_anti")
    return missing.select(F.regexp_replace("path", r"^([A-Za-z][A-Za-z0-9+.-]*):///", "$1:/").alias("path"))


def list_landed_files(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    """``path, length, modificationTime`` of every file under ``folder`` matching the glob."""
    scan = _scan(spark, folder, pattern)
    listed = scan.select("path", "length", "modificationTime")
    empty = _zero_byte(spark, scan, listed).select(
        "path", F.lit(0).cast("long").alias("length"), F.lit(None).cast("timestamp").alias("modificationTime"))
    return listed.unionByName(empty)


def read_landed_payloads(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    """Landed files as payload rows (``path, length, content, status``) for validation and decoding.

    Files on disk carry no HTTP status, so ``status`` is null.
    """
    scan = _scan(spark, folder, pattern)
    rows = scan.select("path", "length", "content")
    empty = _zero_byte(spark, scan, rows).select(
        "path", F.lit(0).cast("long").alias("length"), F.lit(b"").cast("binary").alias("content"))
    return rows.unionByName(empty).withColumn("status", F.lit(None).cast("int"))
