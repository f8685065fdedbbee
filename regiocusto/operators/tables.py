"""General table operators: ordering with explicit tie-breaks, head and
tail, and union by column name across differing schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def order_rows(df: DataFrame, keys: list[str], descending: bool | list[bool] = False) -> DataFrame:
    """Sort by ``keys`` with nulls last, then by every other column ascending as a tie-break,
    so the order is total and repeatable."""
    desc = descending if isinstance(descending, list) else [descending] * len(keys)
    cols = [F.col(k).desc_nulls_last() if d else F.col(k).asc_nulls_last() for k, d in zip(keys, desc)]
    rest = [F.col(c).asc_nulls_last() for c, t in df.dtypes
            if c not in keys and not t.startswith(("array", "map", "struct", "binary"))]
    return df.orderBy(*cols, *rest)


def head_tail(df: DataFrame, keys: list[str], n: int, tail: bool = False) -> DataFrame:
    """The first (or last) ``n`` rows in key order, as a bounded top-n sort."""
    return order_rows(df, keys, descending=tail).limit(n)


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Union-all aligned on column names; absent columns are null.

    A column whose type differs between frames is cast to string in every
    frame first, so text such as '5,49' is never forced through a numeric
    cast.
    """
    types: dict[str, set] = {}
    for df in frames:
        for f in df.schema.fields:
            types.setdefault(f.name, set()).add(f.dataType.simpleString())
    conflicted = {c for c, ts in types.items() if len(ts) > 1}
    fixed = [df.withColumns({c: F.col(c).cast(T.StringType()) for c in conflicted if c in df.columns})
             for df in frames]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), fixed)


def percent_of_total(df: DataFrame, value: str, name: str = "pct", places: int | None = 2) -> DataFrame:
    """Add ``value`` as a percent of its column total (a scalar subquery), rounded when asked."""
    total = df.select(F.sum(value)).scalar()
    pct = F.try_divide(F.col(value) * 100.0, total)
    return df.withColumn(name, F.round(pct, places) if places is not None else pct)


def value_counts(df: DataFrame, column: str, by_key: bool = False) -> DataFrame:
    """Count and share of each non-null value of any column, by count (ties by value) or by value."""
    counts = (df.select(F.col(column).alias("valor")).where(F.col("valor").isNotNull())
              .groupBy("valor").agg(F.count(F.lit(1)).alias("contagem")))
    out = percent_of_total(counts, "contagem", places=None)
    return out.orderBy("valor") if by_key else out.orderBy(F.desc("contagem"), F.asc("valor"))


def dedup_by_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep the first row per key in an explicit order (nulls in keys compare equal).

    A ``min(struct(order..., row))`` aggregation picks the row, so a key
    repeated many times is combined map-side instead of sorted in one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    first = df.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("_r"))
    return first.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in order + rest]).select(*df.columns)
