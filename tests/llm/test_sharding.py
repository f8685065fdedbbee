"""The permutation is exact, and every row's place can be computed back."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from regiocusto.llm.mixing import mixed_documents
from regiocusto.llm.numbering import number_rows
from regiocusto.llm.sharding import permuted, row_at, shard_and_slot, shard_documents
from tests.llm.rows import documents, prose


@pytest.mark.parametrize("rows", [1, 2, 3, 5, 64, 65, 1000])
def test_permutation_and_its_inverse(spark, rows):
    n = spark.range(rows)
    got = n.select("id", permuted(F.col("id"), rows, 3).alias("p")).withColumn("back", permuted(F.col("p"), rows, 3, inverse=True))
    found = got.collect()
    assert sorted(r.p for r in found) == list(range(rows))
    assert all(r.back == r.id for r in found)
    places = n.select("id", F.inline(F.array(shard_and_slot(F.col("id"), rows, 7)))).withColumn(
        "back", row_at(F.col("shard"), F.col("slot"), rows, 7)).collect()
    assert all(r.back == r.id for r in places)


def test_order_is_shuffled(spark):
    rows = [r.p for r in spark.range(2000).select(permuted(F.col("id"), 2000).alias("p")).collect()]
    assert sum(abs(a - b) < 20 for a, b in zip(rows, rows[1:], strict=False)) < 100


def test_shards_are_even_and_gapless(spark):
    texts = [prose(i, 5) for i in range(100)] + [None, "", "same", "same"]
    docs = documents(spark, texts).selectExpr("*", "'old' as shard", "9 as number", "0 as place")
    rows = shard_documents(docs.union(docs), shards=24).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == 208 and set(sizes) == set(range(24)) and set(sizes.values()) == {8, 9}
    for s, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(n))
    again = shard_documents(docs.union(docs).repartition(7), shards=24).collect()
    assert sorted((r.doc_id, r.shard, r.slot) for r in rows) == sorted((r.doc_id, r.shard, r.slot) for r in again)
    assert shard_documents(docs.limit(0)).count() == 0


def test_shards_keep_the_mix(spark):
    """The small source fills a quarter of the mix, and is used up after two thirds of it."""
    texts = [prose(i, 5) for i in range(360)]
    docs = documents(spark, texts[:300], source="a").union(documents(spark, texts[300:], source="b", first=301))
    rows = shard_documents(mixed_documents(docs, position="place"), shards=2, order="place").collect()
    places = {r.slot * 2 + r.shard: r for r in rows}
    assert sorted(places) == list(range(360)) and {r.doc_id for r in rows} == set(range(1, 361))
    for shard in (0, 1):
        first = [r.source for r in sorted(rows, key=lambda r: r.slot) if r.shard == shard][:112]
        assert 18 <= first.count("b") <= 38
    assert max(n for n, r in places.items() if r.source == "b") < 300
    assert [r.doc_id for _, r in sorted(places.items())] != [r.doc_id for r in sorted(rows, key=lambda r: r.place)]


def test_rows_without_an_order_come_last(spark):
    docs = documents(spark, [prose(i, 5) for i in range(100)]).selectExpr("*", "case when doc_id <= 70 then doc_id * 9 end as n")
    rows = shard_documents(docs, shards=1, order="n").collect()
    assert sorted(r.slot for r in rows) == list(range(100))
    assert min(r.slot for r in rows if r.n is None) >= 64


def test_numbers_have_no_gaps_within_keys(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, "hot").alias("key"))
    found = number_rows(rows, "n", [F.col("id")], [F.col("key")]).collect()
    for key, size in (("hot", 2000), (None, 1000)):
        assert sorted(r.n for r in found if r.key == key) == list(range(size))
