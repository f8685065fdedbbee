"""Mines hard negatives: rows of another class that score nearly as high as an anchor's positives.

Every row has a class and a vector; a row's score for an anchor is their inner
product.  Scores have to be known only where they can matter, that is, where
they reach the best found so far or fall into the window below a positive's
score.  Anchors are therefore joined to spanning trees along their shortest
distances.  From the scores for a parent follow bounds for its children: they
differ by the length of the edge times the row's norm at most.  Only rows
whose bounds overlap what is wanted are scored again.  Where an anchor lies no
nearer to any other than its own length, a parent would tell nothing, and it
becomes a root; the roots of a tree are scored together as one matrix product.

Anchors go through the table in rounds of bounded size, so neither the driver
nor a task ever holds more than one round of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiocusto.session import materialize, ship_package

SCALE = 256
# Anchors in a tree, trees in a round, and rows that are scored at once.
ANCHORS = 1024
TREES = 32
ROWS = 4096


class Tree(NamedTuple):
    """Anchors with their parents, which come before them and are -1 for roots, and the edges' lengths."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray
    edges: np.ndarray


def span(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    """Join anchors along a minimum spanning tree, cut where an edge is no shorter than the child itself."""
    products = vectors @ vectors.T
    squares = np.diagonal(products)
    apart = np.maximum(squares[:, None] + squares[None, :] - 2 * products, 0)
    nearest, parent = np.full(len(ids), np.inf), np.full(len(ids), -1)
    order, place = [], np.empty(len(ids), np.int64)
    waiting = np.ones(len(ids), bool)
    for n in range(len(ids)):
        node = int(np.where(waiting, nearest, np.inf).argmin()) if n else 0
        waiting[node], place[node] = False, n
        order.append(node)
        closer = waiting & (apart[node] < nearest)
        nearest[closer], parent[closer] = apart[node][closer], node
    order = np.array(order, np.int64)
    linked = (parent >= 0) & (nearest < squares)
    parents = np.where(linked, place[parent], -1)
    return Tree(ids[order], labels[order], vectors[order], parents[order], np.sqrt(np.where(linked, nearest, 0))[order])


def scores_between(tree: Tree, rows: np.ndarray, norms: np.ndarray, low: np.ndarray, high: np.ndarray,
                   ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor the rows that score from ``low`` to ``high``, and their scores."""
    roots = np.flatnonzero(tree.parents < 0)
    exact = dict(zip(roots.tolist(), tree.vectors[roots] @ rows.T, strict=True))
    has_children = set(tree.parents.tolist())
    known: dict[int, tuple[np.ndarray, np.ndarray | float]] = {}
    for node, parent in enumerate(tree.parents.tolist()):
        if parent < 0:
            scores, doubt = exact.pop(node), 0.0
            near, own = slice(None), scores
        else:
            scores, doubt = known[parent]
            # One more than the bound makes up for rounding.
            doubt = doubt + tree.edges[node] * norms + 1
            near = np.flatnonzero((scores + doubt >= low[node]) & (scores - doubt <= high[node]))
            own = rows[near] @ tree.vectors[node]
            if node in has_children:
                scores = scores.copy()
                scores[near], doubt[near] = own, 0
        if node in has_children:
            known[node] = scores, doubt
        inside = np.flatnonzero((own >= low[node]) & (own <= high[node]))
        yield node, inside if parent < 0 else near[inside], own[inside]


def best(ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores, of equals those with the smallest ids."""
    if len(ids) > 4 * most:
        reached = scores >= np.partition(scores, len(scores) - most)[len(scores) - most]
        ids, scores = ids[reached], scores[reached]
    order = np.lexsort((ids, -scores))[:most]
    return ids[order], scores[order]


class Finds:
    """The best rows so far in windows below given scores, for each anchor of a tree."""

    def __init__(self, tree: Tree, low: np.ndarray, high: np.ndarray, most: int, same: bool):
        """``low`` and ``high`` have a row for each anchor and a column for each window."""
        self.tree, self.low, self.high, self.most, self.same = tree, low.copy(), high, most, same
        self.least, self.highest = low.min(axis=1), high.max(axis=1)
        self.found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def add(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, norms: np.ndarray) -> None:
        for node, at, scores in scores_between(self.tree, rows, norms, self.least, self.highest):
            fits = (labels[at] == self.tree.labels[node]) == self.same
            fits &= ids[at] != self.tree.ids[node]
            own, scores = ids[at[fits]], scores[fits]
            for w, (low, high) in enumerate(zip(self.low[node].tolist(), self.high[node].tolist(), strict=True)):
                inside = (scores >= low) & (scores <= high)
                if inside.any():
                    before = self.found.get((node, w), (own[:0], scores[:0]))
                    top = best(np.append(before[0], own[inside]), np.append(before[1], scores[inside]), self.most)
                    self.found[node, w] = top
                    if len(top[0]) == self.most:
                        self.low[node, w] = top[1][-1]
            self.least[node] = self.low[node].min()

    def rows(self) -> Iterator[tuple[int, int, int, int]]:
        for (node, w), (ids, scores) in self.found.items():
            for i, s in zip(ids.tolist(), scores.tolist(), strict=True):
                yield int(self.tree.ids[node]), w, i, int(s)


def matrix(vectors: pa.Array) -> np.ndarray:
    """Arrays of numbers as rows of a matrix; shorter ones are filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def widened(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, max(0, width - vectors.shape[1]))))


def blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of at most ``most`` rows at a time."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= most:
            yield from _cut(held, most)
            held, n = [], 0
    if n:
        yield from _cut(held, most)


def _cut(held: list[pa.RecordBatch], most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    table = pa.Table.from_batches(held).combine_chunks()
    for part in (table.slice(i, most) for i in range(0, len(table), most)):
        ids, labels, vectors = (c.combine_chunks() for c in part.columns)
        yield ids.to_numpy(), labels.to_numpy(), matrix(vectors)


def usable_rows(rows: DataFrame, vector: str, scale: int = SCALE) -> DataFrame:
    """The rows that take part, as (vec_id, label, vector) with whole numbers in the vector.

    Each component is multiplied by ``scale`` and rounded down.  Rows with a
    null id, label or vector or with a component that is null or not finite
    take no part.  Rows that share an id count once, as the least of them.
    """
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    known = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col(vector).isNotNull() & ~bad)
    return known.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), numbers.alias("vector")).alias(
        "row")).groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector")


def plant_trees(anchors: DataFrame) -> DataFrame:
    """Trees of near anchors, as (ids, labels, vectors, width) with the numbers packed as bytes."""

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, vectors in blocks(batches, ANCHORS):
            packed = [[ids.astype(np.int64).tobytes()], [labels.astype(np.int64).tobytes()], [vectors.tobytes()], [vectors.shape[1]]]
            yield pa.RecordBatch.from_arrays([*(pa.array(p, pa.binary()) for p in packed[:3]), pa.array(packed[3], pa.int32())],
                                             ["ids", "labels", "vectors", "width"])

    groups = anchors.count() // ANCHORS + 1
    sorted_ = anchors.repartitionByRange(groups, "vector", "vec_id").sortWithinPartitions("vector", "vec_id")
    return sorted_.mapInArrow(plant, "ids binary, labels binary, vectors binary, width int")


def unpack_tree(row) -> Tree:
    ids, labels = np.frombuffer(row.ids, np.int64), np.frombuffer(row.labels, np.int64)
    return span(ids, labels, np.frombuffer(row.vectors, np.float64).reshape(len(ids), row.width))


def search(rows: DataFrame, finds: Callable[[], list[Finds]]) -> DataFrame:
    """Run one round of anchors over all rows: the best of each task, as (anchor_id, window, vec_id, score)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = None
        for ids, labels, vectors in blocks(batches, ROWS):
            trees = trees if trees is not None else finds()
            norms = np.sqrt((vectors * vectors).sum(axis=1))
            for own in trees:
                width = own.tree.vectors.shape[1]
                own.add(ids, labels, widened(vectors, width)[:, :width], norms)
        for own in trees or []:
            found = list(own.rows())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)],
                                                 ["anchor_id", "window", "vec_id", "score"])

    return rows.mapInArrow(run, "anchor_id long, window long, vec_id long, score long")


def first_of_each(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    """The ``most`` highest scores of each key with their ``rank`` from 1; of equals the smallest id comes first."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, is_anchor: Column, vector: str = "embedding", positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within a window below the positive.

    ``rows`` has ``vec_id``, ``label`` and the vectors; see ``usable_rows`` for
    rows that take no part.  An anchor's positives are the ``positives`` other
    rows of its label with the highest scores.  A negative scores from ``low``
    to ``high`` percent of the positive's score; the first ``negatives`` are
    returned as (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score).  Of equal scores the smaller id comes first.  A positive
    with a negative score has an empty window.  Missing components of shorter
    vectors count as zero.  Scores are exact below 2^53.
    """
    ship_package(rows.sparkSession)
    usable = materialize(usable_rows(rows, vector))
    trees = materialize(plant_trees(usable.where(is_anchor)))
    found = []
    for group in batched(trees.toLocalIterator(), TREES):
        nearest = materialize(first_of_each(search(usable, lambda group=group: [
            Finds(t, np.full((len(t.ids), 1), -np.inf), np.full((len(t.ids), 1), np.inf), positives, same=True)
            for t in map(unpack_tree, group)]), ["anchor_id"], positives))
        aims = nearest.select("anchor_id", "rank", "score").toArrow().to_pandas()

        def windows(group=group, aims=aims) -> list[Finds]:
            score = aims.pivot(index="anchor_id", columns="rank", values="score") if len(aims) else None
            out = []
            for tree in map(unpack_tree, group):
                own = np.full((len(tree.ids), 1), np.nan) if score is None else score.reindex(tree.ids).to_numpy(np.float64)
                # Without a positive nothing lies in the window.
                none = np.isnan(own)
                out.append(Finds(tree, np.where(none, np.inf, -(-own * low // 100)), np.where(none, -np.inf, own * high // 100),
                                 negatives, same=False))
            return out

        below = first_of_each(search(usable, windows), ["anchor_id", "window"], negatives)
        aimed = nearest.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"),
                               F.col("score").alias("positive_score"))
        found.append(below.join(aimed, ["anchor_id", "window"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    if found:
        return reduce(DataFrame.union, found)
    return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
