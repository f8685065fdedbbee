"""Exact duplicates against a plain grouping, and the filters' round trip."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from regiocusto.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL, FAN_BITS, build_filter, exact_duplicate_documents, exact_duplicates, filter_items, merge_items,
    partition_filters, print_bits, repeated_fingerprints,
)
from regiocusto.llm.joins import spread_join
from regiocusto.tables import table_path
from tests.compare import assert_same
from tests.llm.rows import documents, prose


@pytest.mark.parametrize("bits", [3, 20, 32, 45, 63])
@pytest.mark.parametrize("size", [0, 1, 300, 70_000])
def test_filter_keeps_every_fingerprint_and_count(size, bits):
    rng = np.random.default_rng(size)
    keys = np.unique(rng.integers(0, 1 << bits, size, dtype=np.uint64))
    counts = rng.integers(1, 4, len(keys)) ** 9
    again, numbers = filter_items(build_filter(keys, counts, bits), bits)
    assert (again == keys).all() and (numbers == counts).all()


def test_merged_filters_equal_one_of_all():
    rng = np.random.default_rng(2)
    parts = [np.unique(rng.integers(0, 500, 300, dtype=np.uint64), return_counts=True) for _ in range(5)]
    keys, counts = merge_items([filter_items(build_filter(k, c)) for k, c in parts])
    total = defaultdict(int)
    for k, c in parts:
        for x, n in zip(k, c, strict=True):
            total[x] += n
    assert dict(zip(keys, counts, strict=True)) == total


@pytest.mark.parametrize("rows", [8, 10**8, 10**10, 5 * 10**12])
def test_only_repeated_fingerprints_return(spark, rows):
    """However many rows are assumed, and so however deep the tree is."""
    bits = print_bits(rows)
    rng = np.random.default_rng(1)
    values = [*rng.integers(0, 1 << bits, 3000).tolist(), 5, 5, 7, 7, 7, 0, (1 << bits) - 1, (1 << bits) - 1, 1 << (bits - 1)]
    prints = spark.createDataFrame([(v,) for v in values], "print long").repartition(4)
    found = repeated_fingerprints(prints, bits, rows)
    assert sorted(r["print"] for r in found.collect()) == [5, 7, (1 << bits) - 1]


def test_partitions_write_few_filters(spark):
    bits = print_bits(50 * 10**9)
    prints = spark.range(20_000, numPartitions=4).selectExpr(f"shiftrightunsigned(xxhash64(id), {64 - bits}) as print")
    assert partition_filters(prints, bits, FAN_BITS, 1024).count() <= 4 * 256


@pytest.mark.parametrize("most", [10**6, 0])
@pytest.mark.parametrize("how", ["left", "semi"])
def test_spread_join_is_a_join(spark, how, most):
    rows = spark.range(300).selectExpr("id", "if(id % 3 = 0, 1, id) as k")
    few = spark.createDataFrame([(1, "a"), (5, "b"), (999, "c")], "k long, v string")
    assert sorted(map(str, spread_join(rows, few, "k", how, most).collect())) == sorted(map(str, rows.join(few, "k", how).collect()))


def test_groups_match_a_plain_grouping(spark):
    texts = ["a", "a ", "A", None, "", "a", prose(1, 40_000), prose(1, 40_000), *[f"t{i}" for i in range(50)], *["hot"] * 300]
    docs = documents(spark, texts).selectExpr("*", "1 as print", "'x' as keep_id").repartition(5)
    groups = defaultdict(list)
    for i, t in enumerate(texts, 1):
        groups[t or ""].append(i)
    expected = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    rows = exact_duplicates(docs).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == expected
    assert exact_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_groups_match_sql_on_data(spark, request, folder):
    folder = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{table_path(folder, 'documents')}')")
    assert_same(exact_duplicate_documents(spark, folder), con, EXACT_DUPLICATES_SQL)
