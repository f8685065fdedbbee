"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiocusto.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach, as (node, root).

    ``links`` has two columns of the same ordered type, ``a`` and ``b``; their
    direction, repeats and self-links do not matter.  Nodes without a link to
    another node are not returned.

    Rounds of large and small stars hang every node under the smallest
    neighbour it knows, first for its larger neighbours, then for its smaller
    ones, until nothing moves.  A round only takes minima per node and joins
    them back, so no neighbourhood is gathered in one place; the number of
    rounds grows with the logarithm of the longest chain.  Each round is
    written to the checkpoint folder, so a lost executor costs one round.
    Both sides of every join grow with the links, so the joins merge sorted
    partitions; a broadcast would pass one side whole through the driver.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                        .distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges
        before = state
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        large = both.join(least.hint("merge"), "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        below = large.join(least.hint("merge"), "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = materialize(below.union(least).distinct())
