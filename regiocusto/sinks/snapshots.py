"""Stamped snapshots and plain table writes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# Quotes are doubled, and edges, line breaks and microseconds stay as they are.
CSV = {"header": True, "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
       "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def stamp(run_time: dt.datetime | None = None) -> str:
    return (run_time or dt.datetime.now()).strftime("%Y%m%d_%H%M%S")


def write_snapshot(df: DataFrame, out_dir: str, name: str, run_time: dt.datetime | None = None,
                   single_file: bool = False) -> str:
    """Write UTF-8 CSV with a header into ``{out_dir}/{name}_{YYYYmmdd_HHMMSS}``.

    The run time is a parameter so a re-run can reproduce a snapshot name.
    ``single_file`` coalesces to one part file for small reference tables.
    """
    path = f"{out_dir.rstrip('/')}/{name}_{stamp(run_time)}"
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV).csv(path)
    return path


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a snapshot back with the columns it was written with.

    Nothing between two commas is a null, a pair of quotes an empty text; the
    reader tells them apart when nulls have another mark than the empty text.
    """
    return spark.read.schema(schema).options(**CSV, multiLine=True, nullValue="\0").csv(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet",
                mode: str = "errorifexists") -> str:
    """Write a table as Parquet (or CSV with a header when asked).

    By default an existing path is an error; pass ``mode='overwrite'`` to
    replace an earlier run's output deliberately.
    """
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.option("header", True).csv(path)
    else:
        w.parquet(path)
    return path
