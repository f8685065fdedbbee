"""Shuffled sharding by a permutation that can be computed for any row.

A Feistel network permutes the row numbers; numbers that it puts past the last
row go through it again until they fall inside, which keeps the whole a
permutation of exactly the rows there are.  The permuted number, dealt round
robin, gives a row's shard and its slot there, and the inverse network tells
which row lies in a given slot, without a look at the data.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiocusto.llm.numbering import number_rows
from regiocusto.tables import load

SHARDS = 24
ROUNDS = 4
WALKS = 96
# A given order is shuffled within stretches of so many slots of every shard.
STRETCH = 16


def _network(number: Column, rows: int, seed: int, inverse: bool) -> Column:
    """One pass of the network over the smallest power of two that holds all rows, four at least."""
    bits = max(2, (rows - 1).bit_length())
    low = bits // 2
    low_mask, high_mask = (1 << low) - 1, (1 << (bits - low)) - 1

    def turn_high(x: Column, key: Column) -> Column:
        mixed = F.xxhash64(x.bitwiseAND(F.lit(low_mask)), key, F.lit("high"))
        return x.bitwiseXOR(F.shiftleft(mixed.bitwiseAND(F.lit(high_mask)), low))

    def turn_low(x: Column, key: Column) -> Column:
        mixed = F.xxhash64(F.shiftright(x, low), key, F.lit("low"))
        return x.bitwiseXOR(mixed.bitwiseAND(F.lit(low_mask)))

    keys = [seed * ROUNDS + i for i in range(ROUNDS)]
    if inverse:
        return F.aggregate(F.array(*map(F.lit, keys[::-1])), number, lambda x, k: turn_high(turn_low(x, k), k))
    return F.aggregate(F.array(*map(F.lit, keys)), number, lambda x, k: turn_low(turn_high(x, k), k))


def permuted(number: Column, rows: int, seed: int = 0, inverse: bool = False) -> Column:
    """The place of each row number 0 to ``rows`` - 1 in the shuffled order, or the inverse of that.

    At least half of the network's range holds rows (a quarter for fewer than
    three), so ``WALKS`` passes leave a row outside with a probability below
    one in 10^12 for such tiny tables and 10^28 for others; that would raise an
    error, not lose the row.
    """
    start = _network(number.cast("long"), rows, seed, inverse)
    inside = F.aggregate(F.sequence(F.lit(1), F.lit(WALKS)), start,
                         lambda x, _: F.when(x < rows, x).otherwise(_network(x, rows, seed, inverse)))
    return F.when(inside < rows, inside).otherwise(F.raise_error(F.lit("cycle walk did not end; use another seed")))


def shard_and_slot(number: Column, rows: int, shards: int = SHARDS, seed: int = 0) -> Column:
    """A struct of the row's ``shard`` (int) and ``slot`` (long)."""
    return _dealt(permuted(number, rows, seed), shards)


def _dealt(place: Column, shards: int) -> Column:
    return F.transform(F.array(place), lambda p: F.struct(
        (p % shards).cast("int").alias("shard"), F.floor(p / shards).alias("slot")))[0]


def row_at(shard: Column, slot: Column, rows: int, shards: int = SHARDS, seed: int = 0) -> Column:
    """The number of the row that lies in a slot: the inverse of ``shard_and_slot``."""
    return permuted(slot * shards + shard, rows, seed, inverse=True)


def shuffled_within(number: Column, rows: int, stretch: int, seed: int = 0) -> Column:
    """The place of each row number when every ``stretch`` rows are shuffled among themselves, as is the rest at the end."""
    inside, rest = number % stretch, rows % stretch
    place = permuted(inside, stretch, seed)
    if rest:
        place = F.when(number >= rows - rest, permuted(F.least(inside, F.lit(rest - 1)), rest, seed)).otherwise(place)
    return number - inside + place


def shard_documents(docs: DataFrame, shards: int = SHARDS, seed: int = 0, order: str | None = None) -> DataFrame:
    """Add ``shard`` and ``slot`` to the documents; existing columns of these names are replaced.

    Shards differ in size by one row at most, and slots run from 0 without a
    gap.  Rows are numbered by id and text, so the result does not depend on
    how the table is stored; fully repeated rows each get a slot.

    ``order`` names a column of distinct whole numbers from 0, such as the
    position in a mix.  The shards then follow that order and are shuffled only
    within short stretches of it, so that each has the same mix at any point.
    Rows without a number come last.
    """
    plain = docs.drop("shard", "slot")
    rows = plain.count()
    packed, by, number = plain.select(F.struct("*").alias("doc")), [F.col("doc.doc_id"), F.xxhash64("doc.text")], F.col("number")
    if order is None:
        return number_rows(packed, "number", by).select("doc.*", F.inline(F.array(shard_and_slot(number, rows, shards, seed))))
    # Ranges of about as many numbers as there are ranges.
    width = isqrt(plain.agg(F.max(order)).first()[0] or 0) + 1
    place = F.col("doc").getField(order)
    ranges = F.coalesce(F.floor(place / width), width + 1 + F.pmod(F.xxhash64(*by), F.lit(width)))
    numbered = number_rows(packed, "number", [place, *by], group=ranges)
    return numbered.select("doc.*", F.inline(F.array(_dealt(shuffled_within(number, rows, shards * STRETCH, seed), shards))))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to 24 shards whose row counts differ by one at most.

    ``size`` is the length of the text in UTF-8 bytes plus 8; a null text counts as empty.
    Equal texts are separate rows and may lie in different shards.
    """
    docs = load(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    rows = docs.count()
    numbered = number_rows(docs, "number", [F.col("doc_id"), F.col("text_crc32")])
    placed = numbered.withColumn("at", shard_and_slot(F.col("number"), rows))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "at.shard", "at.slot",
                         F.lit(None).cast("int").alias("grown_shard"))
