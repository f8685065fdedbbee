"""Near-duplicate texts by SimHash fingerprints and covering hashing.

A fingerprint is the bitwise majority vote over the hashes of a text's word
shingles; two texts are linked when their fingerprints differ in at most a few
bits.  Candidate pairs come from a covering family of bit masks: whichever
bits two fingerprints within the radius differ in, at least one mask leaves
all of them out, so the pair meets in that mask's table.  No linked pair can
be missed.

Every table of fingerprints grows with the corpus.  They are joined by merging
sorted partitions, since a broadcast would pass one whole through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiocusto.llm.components import connected_components
from regiocusto.session import materialize, ship_package
from regiocusto.tables import load

SHINGLE = 4
MAX_BITS = 4
SEED = 42
CROWD = 2000
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
BYTE_PLACES = (np.arange(8) * 256).astype(np.int64)


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit fingerprint of a text, as a signed number.

    Letters A to Z are lowered, words end at ASCII white space, and repeated
    shingles vote as often as they occur.  A text with fewer words than a
    shingle votes once, as a whole; one without words gets 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle, len(words)) - 1:].tolist()
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first, last, strict=True)], np.uint64)
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + BYTE_PLACES).ravel(), minlength=2048)
    votes = (seen.reshape(8, 256) @ BITS_OF_BYTE).ravel()
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint of each text; null and empty texts get 0."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, shingle) for t in batch], dtype="int64")

    return of(text)


def covering_masks(radius: int, bits: int = 64) -> list[int]:
    """Bit masks of which at least one avoids any given ``radius`` bits.

    Each bit gets a non-zero vector of ``radius + 1`` binary digits, and each
    mask, one for every non-zero vector, holds the bits whose vectors are not
    orthogonal to its own.  Any ``radius`` vectors leave a non-zero vector
    orthogonal to them all, and its mask avoids their bits.
    """
    vectors = (1 << (radius + 1)) - 1
    return [sum(1 << i for i in range(bits) if (v & (1 + i % vectors)).bit_count() % 2) for v in range(1, vectors + 1)]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_links(marks: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``marks`` has the distinct fingerprints in ``mark``; ``max_bits`` is even.
    Not every close pair gets a link of its own, and a link may skip members
    between its ends, but the links connect exactly what close pairs connect.  Two fingerprints that meet in a bucket are compared directly;
    up to ``crowd`` are compared within their bucket, which returns a spanning
    forest.  Fuller buckets would cost the square of their size, so their
    fingerprints go to every value within half the radius instead: two of them
    share such a value exactly when they lie within the radius.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    tables = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("mark").bitwiseAND(F.lit(signed(m))).alias("key"))
                       for i, m in enumerate(covering_masks(max_bits))])
    keyed = marks.select("mark", F.inline(tables))
    buckets = materialize(keyed.groupBy("mask", "key").agg(
        F.count(F.lit(1)).alias("n"), F.min("mark").alias("a"), F.max("mark").alias("b")).where("n > 1"))
    pairs = buckets.where("n = 2").where(close).select("a", "b")

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def spanning_forest(groups: pd.Series) -> pd.Series:
        out = []
        for group in groups:
            members = np.unique(group)
            bits = members.view(np.uint64)
            near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= max_bits
            root, moved = members, True
            while moved:
                lower = np.where(near, root[None, :], np.iinfo(np.int64).max).min(axis=1)
                root, moved = lower, (lower != root).any()
            out.append([{"a": int(r), "b": int(m)} for r, m in zip(root, members, strict=True) if r != m])
        return pd.Series(out)

    shared = keyed.join(buckets.where("n > 2").select("mask", "key", "n").hint("merge"), ["mask", "key"])
    grouped = shared.where(F.col("n") <= crowd).groupBy("mask", "key").agg(F.collect_list("mark").alias("members"))
    forests = grouped.select(F.inline(spanning_forest("members")))

    half = [signed(sum(1 << i for i in c)) for k in range(max_bits // 2 + 1) for c in combinations(range(64), k)]
    around = shared.where(F.col("n") > crowd).select("mark").distinct().select(
        "mark", F.explode(F.transform(F.array(*map(F.lit, half)), lambda m: F.col("mark").bitwiseXOR(m))).alias("centre"))
    lowest = around.groupBy("centre").agg(F.min("mark").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    balls = around.join(lowest.hint("merge"), "centre").where("a <> mark").select("a", F.col("mark").alias("b"))
    return pairs.union(forests).union(balls).distinct()


def near_duplicate_groups(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Map every fingerprint in ``mark`` to the root of its group, as (mark, root)."""
    distinct = marks.select("mark").distinct()
    roots = connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "mark")
    return distinct.join(roots.hint("merge"), "mark", "left").select("mark", F.coalesce("root", "mark").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint and group, as (doc_id, fingerprint, component_id).

    ``component_id`` is the smallest ``doc_id`` that is reachable over links.
    Equal fingerprints are linked, those of texts without words included.
    Repeated rows stay repeated.
    """
    ship_package(docs.sparkSession)
    marks = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("mark")))
    first = marks.groupBy("mark").agg(F.min("doc_id").alias("doc_id"))
    groups = materialize(near_duplicate_groups(first, max_bits).join(first.hint("merge"), "mark"))
    lowest = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(lowest.hint("merge"), "root").select("mark", "component_id")
    return marks.join(named.hint("merge"), "mark").select(
        "doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest ``doc_id`` of every near-duplicate group, all columns kept.

    Between rows that share that ``doc_id`` the text's hash decides, and of
    fully repeated rows one stays.
    """
    ship_package(docs.sparkSession)
    row = [F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"), F.xxhash64("text").alias("key")]
    marks = materialize(docs.select(*row, fingerprint(F.col("text"), shingle).alias("mark")))
    first = marks.groupBy("mark").agg(F.min(F.struct("id", "key")).alias("first"))
    stay = near_duplicate_groups(first, max_bits).join(first.hint("merge"), "mark").groupBy("root").agg(F.min("first").alias("first"))
    kept = docs.select(F.struct("*").alias("doc"), *row).join(stay.select("first.id", "first.key").hint("merge"), ["id", "key"], "semi")
    return kept.dropDuplicates(["id", "key"]).select("doc.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose fingerprints of four-word shingles differ in at most four bits."""
    return near_duplicates(load(spark, data_dir, "documents"))
