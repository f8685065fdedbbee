"""Fixity audit of web archives (WARC) with Merkle trees.

An archive is a table of records with the file they lie in, their byte offset
there and their bytes.  Records are hashed, stretches of offsets are hashed
over their records in order, and groups of neighbouring stretches over their
parts, up to one root for each file.  Two replicas with equal roots are equal.
Where roots differ, only the branches that differ are followed down to the
records that were changed, lost or added.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiocusto.session import materialize

STRETCH = 1 << 16
FANOUT = 16


def record_hashes(records: DataFrame) -> DataFrame:
    """The SHA-256 of each record, as (file, offset, length, digest, copies).

    A null record counts as empty.  Records repeated at one place are one row
    with their number in ``copies``.
    """
    data = F.coalesce(F.col("record"), F.lit(b""))
    return records.select("file", "offset", F.octet_length(data).alias("length"), F.sha2(data, 256).alias("digest")).groupBy(
        "file", "offset", "length", "digest").agg(F.count(F.lit(1)).alias("copies"))


def hash_tree(leaves: DataFrame, levels: int, stretch: int = STRETCH, fanout: int = FANOUT) -> DataFrame:
    """All nodes above the records, as (level, file, part, digest).

    At level 0 a part covers ``stretch`` bytes of offsets, at each further level
    ``fanout`` parts of the level below.  A digest covers the parts' numbers
    and digests in order, so records cannot swap places unnoticed.  Each group
    is bounded: by the records that start in a stretch, or by the fan-out.
    """
    def joined(rows: DataFrame, part, order: str, *content: str) -> DataFrame:
        children = F.array_sort(F.collect_list(F.struct(order, F.concat_ws(":", order, *content).alias("text"))))
        return rows.groupBy("file", part.alias("part")).agg(F.sha2(F.array_join(children["text"], "\n"), 256).alias("digest"))

    level = joined(leaves, F.floor(F.col("offset") / stretch), "offset", "length", "digest", "copies")
    found = [level]
    for _ in range(1, levels):
        level = joined(level, F.floor(F.col("part") / fanout), "part", "digest")
        found.append(level)
    return reduce(DataFrame.union, [n.select(F.lit(i).alias("level"), "file", "part", "digest") for i, n in enumerate(found)])


def levels_for(leaves: DataFrame, stretch: int = STRETCH, fanout: int = FANOUT) -> int:
    """Levels needed for the last offset of any file to come under one root."""
    parts, levels = (leaves.agg(F.max("offset")).first()[0] or 0) // stretch, 1
    while parts:
        parts, levels = parts // fanout, levels + 1
    return levels


def audit(original: DataFrame, replica: DataFrame, stretch: int = STRETCH, fanout: int = FANOUT) -> DataFrame:
    """The records in which a replica differs, as (file, offset, problem, expected, found).

    Both tables have ``file``, ``offset`` and ``record``.  ``problem`` is
    ``changed``, ``missing`` (in the replica) or ``added``; ``expected`` and
    ``found`` are the records' hashes.  A record repeated in place is ``changed``
    when the numbers of copies differ.  Equal replicas, empty ones included,
    give no rows.  Offsets and files are not null.
    """
    sides = [materialize(record_hashes(r)) for r in (original, replica)]
    levels = max(levels_for(s, stretch, fanout) for s in sides)
    trees = [materialize(hash_tree(s, levels, stretch, fanout)) for s in sides]

    def differing(nodes: list[DataFrame], keys: list[str]) -> DataFrame:
        left, right = (n.withColumnRenamed("digest", name) for n, name in zip(nodes, ("expected", "found"), strict=True))
        return left.join(right, keys, "full").where(~F.col("expected").eqNullSafe(F.col("found")))

    follow = None
    for level in reversed(range(levels)):
        nodes = [t.where(F.col("level") == level).select("file", "part", "digest") for t in trees]
        if follow is not None:
            nodes = [n.withColumn("above", F.floor(F.col("part") / fanout)).join(follow, ["file", "above"], "semi").drop("above")
                     for n in nodes]
        bad = materialize(differing(nodes, ["file", "part"]).select("file", "part"))
        follow = bad.withColumnRenamed("part", "above")
    places = [s.withColumn("above", F.floor(F.col("offset") / stretch)).join(follow, ["file", "above"], "semi").groupBy("file", "offset").agg(
        F.array_join(F.array_sort(F.collect_list(F.concat_ws("*", "digest", F.when(F.col("copies") > 1, F.col("copies"))))), " ").alias("digest"))
        for s in sides]
    problem = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "added").otherwise("changed")
    return differing(places, ["file", "offset"]).select("file", "offset", problem.alias("problem"), "expected", "found")
