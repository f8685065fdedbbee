"""Benchmark decontamination: short test items inside long documents.

Both sides become sets of five-word shingles; an item of fewer words is one
shingle as a whole.  A document's own signature would drown a short item, so
only the items are sketched: a few of an item's shingles form its sketch, and a
document is a candidate when it holds any of them.  Items are partitioned by
size, and each partition's sketches are long enough that an item contained to
the required degree cannot miss: it lacks fewer shingles than its sketch has.
A sketch takes the shingles that the fewest items share, then those with the
smallest hashes, so a phrase common to all items makes no candidates.
Candidates are then verified by counting the item's shingles in the document
word by word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiocusto.llm.joins import BROADCAST_ROWS, small_side
from regiocusto.session import materialize
from regiocusto.tables import load

SHINGLE = 5
CONTAINMENT = 0.8


def words(text: Column) -> Column:
    """Lower-case words: runs of letters and digits.  Marks at the edges of the text leave an empty word there."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def shingle_rows(rows: DataFrame, keys: list[str], lengths: list[int], value: Callable[..., Column]) -> DataFrame:
    """One row for each shingle of the column ``words``, as the keys, its ``length`` and ``value`` of its words in ``gram``."""
    most = max(lengths)
    n = F.size("words")
    tails = [F.slice("words", i + 1, F.greatest(n - i, F.lit(0))).alias(f"w{i}") for i in range(most)]
    placed = rows.select(*keys, F.inline(F.arrays_zip(*tails)))

    def gram(length: int) -> Column:
        return value(*[F.col(f"w{i}") for i in range(length)])

    if len(lengths) == 1:
        return placed.where(F.col(f"w{most - 1}").isNotNull()).select(*keys, F.lit(most).alias("length"), gram(most).alias("gram"))
    every = F.array(*[F.when(F.col(f"w{k - 1}").isNotNull(), F.struct(F.lit(k).alias("length"), gram(k).alias("gram"))) for k in lengths])
    return placed.select(*keys, F.inline(F.filter(every, lambda g: g.isNotNull())))


def joined(*parts: Column) -> Column:
    return F.concat_ws(" ", *parts)


def item_shingles(items: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """The distinct shingles of every different item, as (item, length, gram, hash, size).

    ``item`` is a hash of the item's words, ``size`` the number of its shingles.
    """
    own = F.least(F.size("words"), F.lit(shingle))
    different = items.select("words").distinct().select(F.xxhash64("words").alias("item"), own.alias("own"), "words")
    both = shingle_rows(different, ["item", "own"], list(range(1, shingle + 1)),
                        lambda *w: F.struct(joined(*w).alias("gram"), F.xxhash64(*w).alias("hash")))
    found = both.where("length = own").select("item", "length", "gram.gram", "gram.hash").distinct()
    sizes = found.groupBy("item").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, "item")


def sketches(shingles: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The shingles that stand for every item, as (item, length, hash).

    Items of 2^k to 2^(k+1) - 1 shingles form a partition.  The largest item of
    a partition may lack its size times (1 - containment) shingles; its sketches
    hold one more than that.
    """
    largest = F.pow(F.lit(2), F.floor(F.log2("size")) + 1) - 1
    entries = (F.floor(largest * (1 - containment) + 1e-9) + 1).cast("int")
    common = shingles.groupBy("hash").agg(F.count(F.lit(1)).alias("items"))
    ranked = shingles.join(common, "hash").groupBy("item", "length", entries.alias("entries")).agg(
        F.array_sort(F.collect_set(F.struct("items", "hash"))).alias("hashes"))
    return ranked.select("item", "length", F.explode(F.slice("hashes", F.lit(1), F.col("entries"))).alias("entry")).select(
        "item", "length", "entry.hash")


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, shingle: int = SHINGLE,
                    broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Every item that a document contains, as (doc_id, text_key, item_id, shared, size, containment).

    ``containment`` is the share of the item's distinct shingles that occur
    anywhere in the document.  Null texts and texts without words contain
    nothing and are contained nowhere.  ``text_key`` is a hash of the text and
    tells documents with the same id, or without one, apart.  Items are told
    apart by their words: different items under one id, or without an id, are
    each looked for, and repeated items are found once for each id.  Documents
    are cut into shingles once; up to ``broadcast_rows`` sketch entries go to
    every task, more are joined by a shuffle.
    """
    named = items.select("item_id", F.filter(words(F.col("text")), lambda w: w != "").alias("words")).where(F.size("words") > 0)
    shingles = materialize(item_shingles(named, shingle))
    sketch = materialize(sketches(shingles, containment))
    lengths = sorted(r.length for r in sketch.select("length").distinct().collect()) or [shingle]
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("words"))
    key = ["doc_id", "text_key"]
    hashes = shingle_rows(keyed, key, lengths, F.xxhash64).withColumnRenamed("gram", "hash")
    candidates = materialize(hashes.join(small_side(sketch, broadcast_rows), ["length", "hash"]).select(*key, "item").distinct())
    places = candidates.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "item")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    suspects = keyed.join(small_side(materialize(places.select("id", "key").distinct()), broadcast_rows), same, "semi")
    own = shingle_rows(suspects, key, lengths, joined).distinct()
    wanted = places.join(shingles, "item").withColumnsRenamed({"length": "own", "gram": "own_gram"})
    shared = wanted.join(own, same & (F.col("own") == F.col("length")) & (F.col("own_gram") == F.col("gram")))
    share = F.col("shared") / F.col("size")
    counted = shared.groupBy(*key, "item", "size").agg(F.count(F.lit(1)).alias("shared")).where(share >= containment - 1e-9)
    ids = named.select("item_id", F.xxhash64("words").alias("item")).distinct()
    return counted.join(ids, "item").select(*key, "item_id", "shared", "size", share.alias("containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """The documents that contain no item, all columns kept."""
    found = materialize(contained_items(docs, items, containment, broadcast_rows=broadcast_rows).select("doc_id", "text_key").distinct())
    keyed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    leaked = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key"))
    return keyed.join(small_side(found, broadcast_rows), leaked, "anti").select("doc.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of a document and a benchmark item that it contains to at least 0.8."""
    found = contained_items(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", "shared", "size", "containment")
