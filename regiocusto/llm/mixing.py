"""Mixing sources to target weights by fair scheduling.

Each source is cut into blocks.  A source that should fill the share w of the
mix may start its block i no earlier than turn i / w, rounded down, and must
have had it by turn (i + 1) / w, rounded up.  Giving each turn to the block
with the earliest deadline among those released meets every deadline, so at
any point of the mix each source is less than one block away from its share.

Each source has a whole number of turns in a period, and a period's schedule
repeats; the schedule is therefore worked out once for one period, whatever
the size of the tables.  What rounding to whole turns adds to a source's share
or takes from it is made up by the size of its blocks, so that every period
holds the exact weights and nothing adds up over the periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiocusto.llm.numbering import number_rows
from regiocusto.tables import load

BLOCK = 16
PERIOD = 1000
# Weights grow with this power of a source's size; 1 keeps the natural shares.
POWER = 0.7


def turns_of(weights: dict[str | None, float], period: int = PERIOD) -> dict[str | None, int]:
    """Turns of each source in a period of about ``period`` turns, one at least."""
    total = sum(weights.values())
    return {s: max(1, round(w / total * period)) for s, w in sorted(weights.items(), key=lambda x: (x[0] is None, x[0] or ""))}


def schedule(spark: SparkSession, turns: dict[str | None, int]) -> DataFrame:
    """One period of the mix, as (source, nth, turn, release, deadline).

    ``nth`` counts the source's blocks within the period from 0.
    """
    period = sum(turns.values())
    share = F.array(*[F.lit(k) for k in turns.values()])
    done = F.array(*[F.lit(0) for _ in turns])
    start = F.struct(done.alias("done"), F.array().cast("array<int>").alias("order"))

    def take_turn(state, turn):
        waiting = F.transform(F.arrays_zip(state["done"].alias("done"), share.alias("share")), lambda s, i: F.when(
            (s["done"] < s["share"]) & (F.floor(s["done"] * period / s["share"]) <= turn),
            F.struct(F.ceil((s["done"] + 1) * period / s["share"]).alias("deadline"), i.alias("source"))))
        chosen = F.array_min(waiting)["source"]
        return F.struct(F.transform(state["done"], lambda n, i: n + F.when(i == chosen, 1).otherwise(0)).alias("done"),
                        F.array_append(state["order"], chosen).alias("order"))

    order = F.aggregate(F.sequence(F.lit(0), F.lit(period - 1)), start, take_turn, lambda s: s["order"])
    names = F.array(*[F.lit(s).cast("string") for s in turns])
    taken = spark.range(1).select(F.posexplode(order).alias("turn", "index"))
    firsts = taken.groupBy("index").agg(F.array_sort(F.collect_list("turn")).alias("own"))
    blocks = firsts.select("index", F.posexplode("own").alias("nth", "turn"))
    size = share[F.col("index")]
    return blocks.select(names[F.col("index")].alias("source"), "nth", "turn",
                         F.floor(F.col("nth") * period / size).alias("release"),
                         F.ceil((F.col("nth") + 1) * period / size).alias("deadline"))


def tempered_weights(sizes: dict[str | None, int], power: float = POWER) -> dict[str | None, float]:
    """Weights in proportion to a power of the sources' sizes.

    A power below 1 moves a mix from the large sources towards the small ones.
    """
    total = sum(n**power for n in sizes.values())
    return {s: n**power / total for s, n in sizes.items()}


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, block: int = BLOCK,
                period: int = PERIOD) -> DataFrame:
    """Add each document's place in the mix: a struct ``mix`` beside a struct ``doc`` of all columns.

    ``mix`` holds the source's ``weight``, the document's ``block`` within its
    source (from 0; ``block`` documents at most), the block's ``release``, ``deadline`` and ``turn``, the
    ``position`` that orders the mix, and ``in_mix``.  The last is true up to
    where the first source runs out: so far the mix has the target weights
    without repeating a document.  From there on the remaining sources follow
    the same schedule and keep their proportions to each other.  No document is
    left out of the result, and a null source is a source of its own.  Sources
    without a weight are not in the mix and have no turn.

    By default the weights are ``tempered_weights``.  Within a source documents
    are taken in an order that depends on a hash of their ids.
    """
    spark = docs.sparkSession
    sizes = {r.source: r["count"] for r in docs.groupBy("source").count().collect()}
    weights = {s: w for s, w in (weights or tempered_weights(sizes)).items() if s in sizes and w > 0}
    packed = docs.select(F.struct("*").alias("doc"))
    order = [F.xxhash64("doc.doc_id", F.lit("mix")), F.col("doc.doc_id"), F.xxhash64("doc.text")]
    numbered = number_rows(packed, "number", order, [F.col("doc.source")])
    if not weights:
        return numbered.select("doc", F.struct(
            F.lit(None).cast("double").alias("weight"), *[F.lit(None).cast("long").alias(c) for c in
                                                          ("block", "release", "deadline", "turn", "position")],
            F.lit(False).alias("in_mix")).alias("mix"))
    total = sum(weights.values())
    turns = turns_of(weights, period)
    length = sum(turns.values())
    largest = min(sizes[s] * total / w for s, w in weights.items())
    per_turn = {s: w / total * length / turns[s] for s, w in weights.items()}
    fullest = max(per_turn.values())
    plan = spark.createDataFrame(
        [(s, w / total, turns[s], block * per_turn[s] / fullest, int(largest * w / total + 1e-6)) for s, w in weights.items()],
        "source string, weight double, turns int, room double, quota long")
    once = schedule(spark, turns).withColumnRenamed("source", "of").join(plan, F.col("of").eqNullSafe(F.col("source")))
    number = F.col("number")
    numbered = numbered.join(plan.select("source", F.col("turns").alias("every"), F.col("room").alias("holds")),
                             F.col("doc.source").eqNullSafe(F.col("source")), "left")
    numbered = numbered.withColumn("own", F.coalesce(F.floor(number / F.col("holds")), F.floor(number / block)))
    numbered = numbered.withColumn("at", F.col("own") % F.col("every")).drop("source")
    placed = numbered.join(once, F.col("doc.source").eqNullSafe(F.col("source")) & (F.col("at") == F.col("nth")), "left")
    cycle = F.floor(F.col("own") / F.col("every")) * length
    return placed.select("doc", F.struct(
        "weight", F.col("own").alias("block"), (cycle + F.col("release")).alias("release"),
        (cycle + F.col("deadline")).alias("deadline"), (cycle + F.col("turn")).alias("turn"),
        ((cycle + F.col("turn")) * (block + 1) + number % (block + 1)).alias("position"),
        F.coalesce(number < F.col("quota"), F.lit(False)).alias("in_mix")).alias("mix"))


def mixed_documents(docs: DataFrame, weights: dict[str | None, float] | None = None, position: str | None = None) -> DataFrame:
    """All documents, all columns kept, sorted by their position in the mix; those without a weight come last.

    Each partition, and so each written file, is one stretch of the schedule.
    ``position`` names a column for the position, so that later steps can keep
    the mix; an existing column of that name is replaced.
    """
    docs = docs.drop(position) if position else docs
    place = F.col("mix.position").asc_nulls_last()
    return mix_sources(docs, weights).repartitionByRange(place).sortWithinPartitions(place).select(
        "doc.*", *([F.col("mix.position").alias(position)] if position else []))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in a mix that gives small sources more than their natural share."""
    docs = load(spark, data_dir, "documents").select("doc_id", "source", F.xxhash64("text").alias("text"))
    return mix_sources(docs).select("doc.doc_id", "doc.source", "mix.*")
