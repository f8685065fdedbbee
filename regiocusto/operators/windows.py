"""Running totals that stay parallel when one partition key is huge.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task.  Here the order column is cut into fixed-width blocks: each block
is a bounded window partition, block totals are prefix-summed over the small
per-block aggregate, and each row adds its block's offset.  The result is
the exact running total of a single window, with work spread over blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096


def running_totals(df: DataFrame, keys: list[str], order: str, sums: dict[str, object],
                   count_name: str = "n", block: int = BLOCK) -> DataFrame:
    """Add a running row number and running sums per ``keys`` in ``order``.

    ``order`` must be an integer column, unique within a key.  ``sums`` maps
    output names to columns (nulls count as 0).  ``count_name`` receives the
    1-based row number.
    """
    cols = {name: F.coalesce(c if not isinstance(c, str) else F.col(c), F.lit(0)) for name, c in sums.items()}
    base = df.withColumn("_blk", F.floor(F.col(order) / block)).withColumns({f"_v_{k}": v for k, v in cols.items()})
    per_block = base.groupBy(*keys, "_blk").agg(
        F.count(F.lit(1)).alias("_c"), *[F.sum(f"_v_{k}").alias(f"_s_{k}") for k in cols])
    wb = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        *keys, "_blk",
        F.coalesce(F.sum("_c").over(wb), F.lit(0)).alias("_oc"),
        *[F.coalesce(F.sum(f"_s_{k}").over(wb), F.lit(0)).alias(f"_os_{k}") for k in cols])
    wl = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = base.withColumn("_lc", F.count(F.lit(1)).over(wl)).withColumns(
        {f"_ls_{k}": F.sum(f"_v_{k}").over(wl) for k in cols})
    out = local.join(offsets, [*keys, "_blk"])
    out = out.withColumn(count_name, (F.col("_oc") + F.col("_lc")).cast("int")).withColumns(
        {k: F.col(f"_os_{k}") + F.col(f"_ls_{k}") for k in cols})
    return out.drop("_blk", "_oc", "_lc", *[f"_{p}_{k}" for k in cols for p in ("v", "os", "ls")])
