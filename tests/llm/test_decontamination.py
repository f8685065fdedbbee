"""Contained benchmark items against a brute-force count."""

from __future__ import annotations

import random
import re

from regiocusto.llm.decontamination import contained_items, drop_contaminated, item_shingles, sketches
from tests.llm.rows import documents, prose


def shingles(text):
    words = [w for w in re.split(r"[^a-z0-9]+", (text or "").lower()) if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def cases():
    rng = random.Random(1)
    items = [prose(100 + i, rng.choice([5, 6, 9, 20, 37, 80])) for i in range(30)] + [None, "", "four words are few", prose(100, 40)]
    texts = [None, "", "short"]
    for i in range(60):
        item = (items[i % 30]).split()
        for _ in range(rng.randint(0, 4)):  # some words altered, so that containment varies
            item[rng.randrange(len(item))] = "altered"
        body = prose(i, rng.choice([0, 30, 3000])).split()
        at = rng.randint(0, len(body))
        texts.append(", ".join([" ".join(body[:at]), " ".join(item).title(), " ".join(body[at:])]))
    return texts, items


def test_every_contained_item_is_found(spark):
    texts, items = cases()
    expected = {(d, i) for d, t in enumerate(texts, 1) for i, x in enumerate(items)
                if shingles(x) and len(shingles(x) & shingles(t)) >= 0.8 * len(shingles(x))}
    assert 10 < len(expected) < 60
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, texts)
    for limit in (2_000_000, 40):  # by a broadcast and by a shuffle
        found = contained_items(docs, benchmark, broadcast_rows=limit).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == sorted(expected)
    clean = drop_contaminated(docs.selectExpr("*", "1 as item_id", "'x' as key"), benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == sorted(set(range(1, len(texts) + 1)) - {d for d, _ in expected})
    assert clean.columns == [*docs.columns, "item_id", "key"]


def test_empty_tables(spark):
    docs, benchmark = documents(spark, ["a b c d e f"]), spark.createDataFrame([], "item_id long, text string")
    assert drop_contaminated(docs, benchmark).count() == 1
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0


def test_document_without_an_id(spark):
    item = prose(1, 20)
    docs = documents(spark, [f"{prose(2, 30)} {item}", prose(3, 50), item]).selectExpr("if(doc_id < 3, null, doc_id) as doc_id", "text")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = contained_items(docs, benchmark).collect()
    assert sorted((r.doc_id or 0, r.item_id) for r in found) == [(0, 7), (3, 7)]
    assert [r.text for r in drop_contaminated(docs, benchmark).collect()] == [prose(3, 50)]


def test_items_are_told_apart_by_their_words(spark):
    one, two, three, phrase = prose(1, 20), prose(2, 20), "Zebra, quartz", "which of the following is"
    similar = [f"{phrase} {prose(50 + i, 12)}" for i in range(40)]
    benchmark = spark.createDataFrame(
        [(7, one), (7, two), (None, prose(3, 9)), (None, prose(4, 9)), (8, three), (9, one), (9, one), *[(100 + i, t) for i, t in enumerate(similar)]],
        "item_id long, text string")
    docs = documents(spark, [f"{prose(600, 30)} {x} {prose(601, 30)}" for x in (one, two, prose(3, 9), prose(4, 9), "zebra QUARTZ", "quartz zebra",
                                                                             phrase, similar[5])])
    found = contained_items(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id or 0) for r in found) == [(1, 7), (1, 9), (2, 7), (3, 0), (4, 0), (5, 8), (8, 105)]
    assert sorted(r.doc_id for r in drop_contaminated(docs, benchmark).collect()) == [6, 7]


def test_a_common_phrase_makes_no_candidates(spark):
    phrase = "which of the following is"
    items = spark.createDataFrame([(i, f"{phrase} {prose(i, 12)}") for i in range(30)], "item_id long, text string")
    shingles = item_shingles(items.selectExpr("split(text, ' ') as words"))
    common = shingles.where(f"gram = '{phrase}'").select("hash")
    assert common.count() == 30 and sketches(shingles).join(common, "hash").count() == 0
