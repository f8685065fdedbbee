"""Joins against a side that is usually small but has no proven bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that one broadcast may hold: some 50 MB of ids and hashes.
BROADCAST_ROWS = 2_000_000
SALTS = 32


def small_side(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """The written rows, marked for a broadcast join unless there are more than ``most``."""
    return F.broadcast(rows) if rows.count() <= most else rows


def spread_join(rows: DataFrame, few: DataFrame, key: str, how: str, most: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``rows`` to the written table ``few``, whose ``key`` is unique, without gathering the rows of a hot key.

    A small table goes to every task.  A larger one is repeated for each of a
    few salts, and the rows of one key are dealt over them by their place in
    the input.
    """
    if few.count() <= most:
        return rows.join(F.broadcast(few), key, how)
    salted = rows.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)))
    copies = few.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    return salted.join(copies, [key, "_salt"], how).drop("_salt")
