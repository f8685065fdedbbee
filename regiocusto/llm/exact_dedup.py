"""Exact duplicates through counting quotient filters.

Every partition counts its texts' fingerprints in a few filters, one for each
stretch of the fingerprint range.  Filters of the same stretch merge without
loss, because each holds its remainders in order and the counts of equal ones
add up.  Filters of a large table merge in a tree: each step merges the filters
of a bundle of partitions and cuts the result into finer stretches.  Only fingerprints counted more than once lead to texts that are then
compared byte by byte; all other texts are known to be unique.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiocusto.llm.joins import spread_join
from regiocusto.session import materialize, ship_package
from regiocusto.tables import load

# Fingerprints that a merged filter holds, about: 2 MB.
MERGED = 1 << 18
# A filter is cut into at most two to this power of finer stretches at a time.
FAN_BITS = 8
# Fingerprints that a task holds before it writes its filters: 32 MB.
HELD = 1 << 22
FILTER = "stretch long, bundle long, slots int, marks binary, remainders binary, repeated binary, counts binary"


def remainder_type(width: int) -> type:
    return np.uint16 if width <= 16 else np.uint32 if width <= 32 else np.uint64


def build_filter(keys: np.ndarray, counts: np.ndarray, bits: int = 32) -> dict:
    """Pack sorted, distinct fingerprints of ``bits`` bits and their counts into a quotient filter.

    A fingerprint's leading bits, its quotient, name a slot and are not stored.
    ``marks`` has a one for every fingerprint and a zero at the end of every
    slot; ``remainders`` holds the other bits in order, in as few bytes as fit.
    Counts are stored for repeated fingerprints only.
    """
    slots = min(24, bits, max(4, len(keys).bit_length()))
    width = bits - slots
    quotients = (keys >> np.uint64(width)).astype(np.int64)
    marks = np.zeros(len(keys) + (1 << slots), np.uint8)
    marks[quotients + np.arange(len(keys))] = 1
    remainders = (keys & np.uint64((1 << width) - 1)).astype(remainder_type(width))
    return {"slots": slots, "marks": np.packbits(marks).tobytes(), "remainders": remainders.tobytes(),
            "repeated": np.packbits(counts > 1).tobytes(), "counts": counts[counts > 1].astype(np.int64).tobytes()}


def filter_items(packed, bits: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints of a filter and their counts."""
    width = bits - int(packed["slots"])
    remainders = np.frombuffer(packed["remainders"], remainder_type(width)).astype(np.uint64)
    places = np.flatnonzero(np.unpackbits(np.frombuffer(packed["marks"], np.uint8)))
    keys = (places - np.arange(len(places))).astype(np.uint64) << np.uint64(width) | remainders
    counts = np.ones(len(keys), np.int64)
    counts[np.unpackbits(np.frombuffer(packed["repeated"], np.uint8), count=len(keys)) == 1] = np.frombuffer(packed["counts"], np.int64)
    return keys, counts


def cut(keys: np.ndarray, counts: np.ndarray, bits: int, named: int, bundle: int) -> pd.DataFrame:
    """Filters of sorted fingerprints, one for each stretch that their first ``named`` bits name."""
    left = bits - named
    stretch = keys >> np.uint64(left)
    starts = np.flatnonzero(np.concatenate(([True], stretch[1:] != stretch[:-1])))
    return pd.DataFrame([{"stretch": int(stretch[a]), "bundle": bundle,
                          **build_filter(keys[a:b] & np.uint64((1 << left) - 1), counts[a:b], left)}
                         for a, b in zip(starts, [*starts[1:], len(keys)], strict=True)])


def merge_items(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted fingerprints; counts of equal ones add up."""
    keys, counts = np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first)


def partition_filters(prints: DataFrame, bits: int, named: int, bundles: int) -> DataFrame:
    """The fingerprints of every partition, counted in filters; partitions are dealt to ``bundles``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle, held = TaskContext.get().partitionId() % bundles, []

        def pack() -> pd.DataFrame:
            return cut(*np.unique(np.concatenate(held), return_counts=True), bits, named, bundle)

        for batch in batches:
            if len(batch):
                held.append(batch["print"].to_numpy().astype(np.uint64))
            if sum(map(len, held)) >= HELD:
                yield pack()
                held.clear()
        if held:
            yield pack()

    return prints.select("print").mapInPandas(count, FILTER)


def repeated_fingerprints(prints: DataFrame, bits: int, rows: int) -> DataFrame:
    """The values of the column ``print`` that occur more than once, each one time.

    ``print`` holds hashes of ``bits`` bits.  ``rows``, about the number of
    rows, decides into how many stretches the filters are cut in the end; a
    partition writes 256 at most whatever it is.  A value that fills half of
    the table is one count in every partition's filter.
    """
    ship_package(prints.sparkSession)
    last = min(bits - 1, (rows // MERGED).bit_length())
    named = min(FAN_BITS, last)
    filters = partition_filters(prints, bits, named, 1 << (last - named))

    def merged(group: pd.DataFrame, named: int) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = merge_items([filter_items(f, bits - named) for f in group.to_dict("records")])
        return keys | np.uint64(int(group.stretch.iloc[0]) << (bits - named)), counts

    def refine(named: int, finer: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
        def step(group: pd.DataFrame) -> pd.DataFrame:
            return cut(*merged(group, named), bits, finer, int(group.bundle.iloc[0]) >> (finer - named))
        return step

    while named < last:
        finer = min(named + FAN_BITS, last)
        filters, named = filters.groupBy("stretch", "bundle").applyInPandas(refine(named, finer), FILTER), finer

    def repeated(group: pd.DataFrame) -> pd.DataFrame:
        keys, counts = merged(group, last)
        return pd.DataFrame({"print": keys[counts > 1].astype(np.int64)})

    return filters.groupBy("stretch").applyInPandas(repeated, "print long")


def print_bits(rows: int) -> int:
    """Bits of a fingerprint: so many that few different texts share one."""
    return 32 + min(31, (rows >> 16).bit_length())


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Each document's group of equal texts, as (doc_id, keep_id, group_size, kept, text_sha256).

    Texts are equal when all their bytes are; a null counts as empty.  The row
    with the largest ``doc_id`` stays, ``keep_id`` names it.  Rows repeated with
    the same id are all marked as kept or all as dropped.
    """
    rows = docs.count()
    bits = print_bits(rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    printed = texts.withColumn("print", F.shiftrightunsigned(F.xxhash64("text", F.lit("text")), 64 - bits))
    repeated = materialize(repeated_fingerprints(printed, bits, rows))
    suspects = spread_join(printed, repeated, "print", "semi")
    # Equal texts are counted within each task before they meet.
    groups = suspects.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = materialize(groups.where("group_size > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    found = spread_join(texts.select("doc_id", F.sha2("text", 256).alias("text_sha256")), groups, "text_sha256", "left")
    alone = F.col("group_size").isNull()
    return found.select("doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                        (alone | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all documents with equal texts and say which one of each group stays."""
    return exact_duplicates(load(spark, data_dir, "documents"))


# What the job returns, stated over the table ``documents``.
EXACT_DUPLICATES_SQL = """
WITH t AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size, doc_id = max(doc_id) OVER w AS kept,
       sha256(text) AS text_sha256
FROM t WINDOW w AS (PARTITION BY text)
"""
