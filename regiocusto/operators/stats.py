"""Shared aggregate building blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def price_stats(value: Column, prefix: str = "preco_", names=("medio", "mediano", "min", "max", "std"),
                approx: bool = False, accuracy: int = 10000) -> list[Column]:
    """Mean, median, min, max and sample standard deviation of ``value``.

    The median is exact (middle pair averaged) unless ``approx`` is set, in
    which case a rank-bounded approximate percentile is used.  Nulls are
    skipped; the sample deviation is null for a single value.
    """
    median = (F.percentile_approx(value, 0.5, accuracy) if approx else F.median(value))
    exprs = [F.avg(value), median.cast("double"), F.min(value), F.max(value), F.stddev_samp(value)]
    return [e.alias(prefix + n) for e, n in zip(exprs, names)]


def approx_distinct(value: Column, lg_nom_entries: int = 14) -> Column:
    """Distinct non-null count from a Theta sketch.

    Exact while the count stays below 2^lg_nom_entries, then an estimate
    with relative standard error about 1/sqrt(2^lg_nom_entries).  Sketches
    have a fixed size and merge map-side, so a huge group costs no memory.
    """
    return F.theta_sketch_estimate(F.theta_sketch_agg(value, lg_nom_entries))


def running_sums(rows: DataFrame, keys: list[str], order: str, sums: list[str], cuts: int = 64) -> DataFrame:
    """Add ``{name}_ate`` for each of ``sums``: its total over all rows of the key up to this one.

    ``rows`` has each value of ``order`` once for a key; keys are not null.  Each key's values are
    cut into ranges of about equal size; a range is summed within its own task
    and starts from the total of the ranges before, so one key that holds all
    rows is still spread over many tasks.
    """
    every = [F.lit(i / cuts) for i in range(1, cuts)]
    bounds = rows.groupBy(*keys).agg(F.percentile_approx(order, F.array(*every), 1000).alias("_cuts"))
    binned = rows.join(bounds, keys).withColumn(
        "_bin", F.size(F.filter("_cuts", lambda c: c < F.col(order)))).drop("_cuts")
    totals = binned.groupBy(*keys, "_bin").agg(*[F.sum(s).alias(f"_t_{s}") for s in sums])
    before = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bin", *[F.coalesce(F.sum(f"_t_{s}").over(before), F.lit(0)).alias(f"_t_{s}") for s in sums])
    upto = Window.partitionBy(*keys, "_bin").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    within = binned.withColumns({f"{s}_ate": F.sum(s).over(upto) for s in sums})
    out = within.join(offsets, [*keys, "_bin"])
    return out.withColumns({f"{s}_ate": F.col(f"{s}_ate") + F.col(f"_t_{s}") for s in sums}).drop("_bin", *[f"_t_{s}" for s in sums])


def values_at_ranks(values: DataFrame, keys: list[str], value: str, ranks: dict[str, Column]) -> DataFrame:
    """Exact order statistics of each key, one column for each rank.

    A rank is a whole number from 1, given by the number of values ``n``.
    Equal values are counted first, so only distinct values are ordered.
    """
    counted = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    sizes = counted.groupBy(*keys).agg(F.sum("n").alias("_total"))
    placed = running_sums(counted, keys, value, ["n"]).join(sizes, keys)
    hit = {name: F.min(F.when(F.col("n_ate") >= rank(F.col("_total")), F.col(value))) for name, rank in ranks.items()}
    return placed.groupBy(*keys).agg(*[c.alias(name) for name, c in hit.items()])


def area_under_curve(scores: DataFrame, keys: list[str], score: str, label: str) -> DataFrame:
    """The chance that a row labelled 1 scores above one labelled 0, equal scores counting half.

    Null where a key has only one kind.
    """
    counted = scores.groupBy(*keys, score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("pos"), F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("neg"))
    placed = running_sums(counted, keys, score, ["neg"])
    won = F.sum(F.col("pos") * (F.col("neg_ate") - F.col("neg") / 2))
    return placed.groupBy(*keys).agg(F.try_divide(won, F.sum("pos") * F.sum("neg").cast("double")).alias("auc"))
