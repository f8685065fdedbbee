"""Gapless row numbers over a distributed table."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, name: str, order: list[Column], within: list[Column] | None = None,
                group: Column | None = None) -> DataFrame:
    """Add the column ``name``: row numbers from 0, gapless over all rows or within each key.

    The numbers follow from the values of ``order`` alone, not from how the
    table is partitioned; rows equal in all of them are interchangeable.  Rows
    are dealt to groups by a hash of ``order`` and numbered there, after the
    rows of the groups before.  There are about as many groups as rows in a
    group, so neither a group nor the list of groups is ever large, and a key
    that holds most of the table is numbered by many tasks.  The columns of ``rows`` may have
    any names but ``name``.

    With ``group``, a whole number, rows are dealt to groups by it and numbered
    in the order of the groups, then by ``order``.
    """
    if group is None:
        group = F.pmod(F.xxhash64(*order), F.lit(max(1, isqrt(rows.count()))))
    keys = [F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit("")) for c in within or []]
    dealt = rows.select(F.struct("*").alias("row"), F.struct(*order).alias("by"),
                        F.struct(F.lit(0), *keys).alias("key"),
                        group.alias("group"))
    sizes = dealt.groupBy("key", "group").count()
    before = sizes.select("key", "group", F.coalesce(F.sum("count").over(
        Window.partitionBy("key").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("key", "group").orderBy("by")) - 1
    numbered = dealt.withColumn("place", place).join(before, ["key", "group"])
    return numbered.select("row.*", (F.col("before") + F.col("place")).alias(name))
