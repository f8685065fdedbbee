"""What the text classifiers share: the split into learned and held-out rows,
bounded training samples, and the online learner.

Training data never passes through the driver.  A bounded, repeatable sample
of the labelled rows goes to one task, which returns only the fitted weights;
scoring then runs over all rows in parallel.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiocusto.session import ship_package

FOLDS = 5
# Rows that one task learns from.
SAMPLE = 20_000


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no classifier learns from.

    The fold is the CRC-32 of the id's decimal text modulo five.  A null id is
    held out.
    """
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(True))


def bounded_sample(rows: DataFrame, label: str, per_label: int, most: int = SAMPLE) -> DataFrame:
    """About ``per_label`` rows of each label and ``most`` in all at most, the same ones every time.

    ``rows`` has ``doc_id`` and the label column.  Labels with fewer rows are
    taken whole.  The choice is by a hash of the id, so it does not
    depend on partitioning.  All 64 bits of the hash count, so a label keeps
    its sample however many rows it has.
    """
    sizes = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not sizes:
        return rows
    per_label = min(per_label, max(1, most // len(sizes)))
    last = {k: min(1 << 64, (per_label << 64) // n) - (1 << 63) - 1 for k, n in sizes.items()}
    limit = F.create_map(*[x for k, most in last.items() for x in (F.lit(k), F.lit(most).cast("long"))])
    return rows.where(F.xxhash64("doc_id", F.lit("sample")) <= limit[F.col(label)])


def fit_in_task(sample: DataFrame, fit: Callable[[Iterator[pd.DataFrame]], dict]) -> dict[str, np.ndarray]:
    """Run ``fit`` over a bounded sample in one task and return its arrays.

    ``fit`` gets the rows in a fixed order, in batches, and returns named
    arrays.  Without rows it gets no batches.
    """
    ship_package(sample.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = io.BytesIO()
        np.savez(out, **fit(batches))
        yield pd.DataFrame({"model": [out.getvalue()]})

    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text"))
    found = ordered.mapInPandas(run, "model binary").collect()
    if found:
        with np.load(io.BytesIO(found[0].model)) as arrays:
            return dict(arrays)
    return {k: np.asarray(v) for k, v in fit(iter(())).items()}


class FollowTheLeader:
    """Follow-the-regularised-leader learner over hashed features.

    Each weight has its own learning rate, and the absolute penalty keeps the
    weights of uninformative features at exactly zero.  With a ``size`` of two
    numbers it learns several tasks side by side, one for each column.
    """

    def __init__(self, size: int | tuple[int, int], rate: float, l1: float, l2: float = 1.0):
        self.z, self.n = np.zeros(size), np.zeros(size)
        self.rate, self.l1, self.l2 = rate, l1, l2

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((1 + np.sqrt(n)) / self.rate + self.l2)

    def update(self, at: np.ndarray, gradient: np.ndarray) -> None:
        """Take one step; ``at`` holds each feature once."""
        n, squared = self.n[at], gradient * gradient
        self.z[at] += gradient - (np.sqrt(n + squared) - np.sqrt(n)) / self.rate * self.weights(at)
        self.n[at] = n + squared


class Memo(dict):
    """A cache of a function of words that forgets everything when it is full."""

    def __init__(self, of: Callable, room: int = 300_000):
        super().__init__()
        self.of, self.room = of, room

    def __missing__(self, word):
        if len(self) >= self.room:
            self.clear()
        self[word] = value = self.of(word)
        return value
