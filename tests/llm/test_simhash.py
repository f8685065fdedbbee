"""SimHash fingerprints, links and groups against brute force."""

from __future__ import annotations

import itertools
import random

import pytest
import xxhash

from regiocusto.llm.components import connected_components
from regiocusto.llm.simhash import covering_masks, keep_one_of_each_group, near_duplicates, near_links, signed, simhash
from tests.llm.rows import documents, prose


def plain_fingerprint(text):
    words = [w for w in (text or "").translate({i: i + 32 for i in range(65, 91)}).replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, close):
    """Smallest reachable node of each node, by repeated comparison of all pairs."""
    root = {n: n for n in nodes}
    moved = True
    while moved:
        moved = False
        for a, b in itertools.permutations(nodes, 2):
            if close(a, b) and root[b] > root[a]:
                root[b], moved = root[a], True
    return root


@pytest.mark.parametrize("text", [None, "", " \n\t ", "One", "a b c", "A b\tC  d", "É à ß x y z", "to to to to to to", prose(1, 700)])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert simhash(text) == signed(plain_fingerprint(text))


@pytest.mark.parametrize("radius", [2, 3, 4])
def test_some_mask_avoids_any_few_bits(radius):
    masks = covering_masks(radius)
    rng = random.Random(radius)
    for _ in range(5000):
        bits = sum(1 << i for i in rng.sample(range(64), radius))
        assert any(m & bits == 0 for m in masks)


@pytest.mark.parametrize("crowd", [2000, 3])
def test_links_connect_every_close_pair(spark, crowd):
    rng = random.Random(5)
    marks = set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 8])):
            marks.add(signed(centre ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 5)))))
    expected = groups(sorted(marks), lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 4)
    links = near_links(spark.createDataFrame([(m,) for m in marks], "mark long"), crowd=crowd)
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert {m: found.get(m, m) for m in marks} == expected


def test_components_follow_long_chains(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (200, 200)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert {n: found.get(n, n) for n in (*range(41), 100, 101, 200)} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 200: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def odd_texts():
    base = prose(3, 300)
    return [base, base.upper(), base + " end", None, "", prose(4, 50), prose(4, 50), "one", prose(9, 30_000)]


def test_documents_are_grouped_by_fingerprint_distance(spark):
    texts = odd_texts()
    marks = {i: plain_fingerprint(t) for i, t in enumerate(texts, 1)}
    expected = groups(sorted(marks), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 4)
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{marks[i]:016x}", expected[i]) for i in marks}


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, odd_texts())
    twice = docs.union(docs).selectExpr("*", "'kept' as mark", "1 as id")
    kept = keep_one_of_each_group(twice)
    assert kept.columns == twice.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 6, 8, 9]
    assert keep_one_of_each_group(docs.limit(0)).count() == 0


def test_no_table_passes_through_the_driver(spark):
    """Also where every table is small enough for a broadcast."""
    rng = random.Random(3)
    marks = [rng.getrandbits(63) for _ in range(40)]
    links = near_links(spark.createDataFrame([(m ^ (1 << i % 3),) for m in marks for i in range(3)], "mark long"), crowd=2)
    for table in (links, keep_one_of_each_group(documents(spark, [prose(i % 30, 20) for i in range(40)]))):
        assert table.collect()
        assert "Broadcast" not in table._jdf.queryExecution().executedPlan().toString()
