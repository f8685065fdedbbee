"""Language, quality and toxicity: held-out accuracy on invented texts, and odd rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from regiocusto.llm import language_id, quality, toxicity
from regiocusto.llm.learning import bounded_sample, is_held_out
from tests.llm.rows import documents

# Syllables of made-up languages.
SOUNDS = {"aa": "lo mi ra te vu", "bb": "sch krk tzu ong pf", "cc": "é çã ñi õe là", "dd": "wha ing ough th ly"}


def text(rng, lang="aa", words=60):
    sounds = SOUNDS[lang].split()
    return " ".join("".join(rng.choice(sounds) for _ in range(rng.randint(1, 4))) + rng.choice(["", "", "", ".", ","]) for _ in range(words))


def held(i):
    return zlib.crc32(str(i).encode()) % 5 == 0


def test_held_out_fifth(spark):
    rows = spark.createDataFrame([(i,) for i in range(200)] + [(None,)], "doc_id long").select("doc_id", is_held_out(F.col("doc_id")).alias("h")).collect()
    assert all(r.h == (r.doc_id is None or held(r.doc_id)) for r in rows)


def test_sample_is_bounded_and_repeatable(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), (F.col("id") % 10 == 0).cast("int").alias("y"))
    one, again = (bounded_sample(r, "y", 1000).groupBy("y").count().collect() for r in (rows, rows.repartition(5)))
    assert sorted(one) == sorted(again) and all(850 < r["count"] < 1150 for r in one)


def test_huge_label_keeps_its_sample(spark):
    rows = spark.range(21_000_000).select(F.col("id").alias("doc_id"), F.lit("a").alias("y"))
    assert 5 < bounded_sample(rows, "y", 20).count() < 40


@pytest.mark.parametrize("languages", [2, 4, 6, 30])
def test_codewords_differ(languages):
    code = language_id.codewords(languages)
    assert code.shape[0] == languages
    distance = [(code[a] != code[b]).sum() for a in range(languages) for b in range(a)]
    assert min(distance) >= max(1, code.shape[1] // 5)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, lang, rng.choice([5, 60, 400])), lang) for i in range(400) for lang in [rng.choice(list(SOUNDS))]]
    odd = [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 !? 34", "aa"), (1003, text(rng, "cc", 50_000), None), (1004, "Lomira tevu", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").selectExpr("*", "1 as score")
    model = language_id.fit_languages(docs)
    found = {r.doc_id: r.f for r in docs.select("doc_id", language_id.language(F.col("text"), model).alias("f")).collect()}
    wrong = [i for i, _, lang in rows if held(i) and found[i].lang != lang]
    assert len(wrong) <= 1
    assert [(found[i].lang, found[i].score) for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert (found[1003].lang, found[1004].lang) == ("cc", "aa")
    assert all(0 <= f.score <= 1 for f in found.values())


def test_mixed_text_is_ambiguous():
    model = {"code": language_id.codewords(2), "trust": np.ones((2, 1))}
    assert abs(np.diff(language_id.decode(np.zeros(1), model))[0]) < 0.2 < abs(np.diff(language_id.decode(np.ones(1), model))[0])


def labelled(spark, make, label):
    """Half the documents get label 1; ``make`` builds the text from a generator and the label.

    Odd texts follow, the last one clean and very long.
    """
    rng = random.Random(7)
    rows = [(i, make(rng, i % 2), i % 2) for i in range(500)]
    odd = [None, "", "!!! ???", "word", ". ".join(text(rng, words=8).replace(".", "") for _ in range(8000))]
    docs = documents(spark, [r[1] for r in rows] + odd, first=0).selectExpr("*", "'x' as predicted")
    return docs, spark.createDataFrame([(i, y) for i, _, y in rows] + [(0, None), (9999, 1)], f"doc_id long, {label} int"), rows


def test_quality_of_held_out_texts(spark):
    def make(rng, good):
        words = text(rng).split()
        return " ".join(words if good else rng.choice([[w.upper() + "!!" for w in words], [w for w in words[:10] for _ in range(6)]]))

    docs, labels, rows = labelled(spark, make, "quality")
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality.quality_score(F.col("text"), quality.fit_quality(docs, labels)).alias("s")).collect()}
    assert len(scores) == 505 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) != y for i, _, y in rows if held(i)) <= 2


def test_toxic_sentences_are_located(spark):
    def make(rng, toxic):
        sentences = [text(rng, words=8).replace(".", "") for _ in range(rng.randint(1, 12))]
        if toxic:  # made-up insults
            sentences.insert(rng.randint(0, len(sentences)), "you are a " + rng.choice(["nitwit", "nitwitted fool", "blockhead"]))
        return ". ".join(sentences) + "."

    docs, labels, rows = labelled(spark, make, "toxic")
    weights = toxicity.fit_toxicity(docs, labels)
    found = {r.doc_id: r for r in docs.select("doc_id", "text", toxicity.toxicity(F.col("text"), weights).alias("f")).selectExpr(
        "doc_id", "text", "f.score as s", "f.sentences as where").collect()}
    assert sum((found[i].s >= 0.5) != y for i, _, y in rows if held(i)) <= 2
    located = [w for i, _, y in rows if y and held(i) for w in found[i]["where"]]
    assert located and all("nitwit" in w.sentence or "blockhead" in w.sentence for w in located)
    assert all(found[i].text[w.start:w.end].strip() == w.sentence for i, _, _ in rows for w in found[i]["where"])
    assert found[500].s == found[501].s == 0 and found[504].s < 0.5
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.s < 0.5}


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["some text", None])
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r[0] for r in docs.select(quality.quality_score(F.col("text"), quality.fit_quality(docs, none))).collect()] == [0.5, 0.5]
    assert toxicity.drop_toxic(docs.limit(0), none).count() == 0
    model = language_id.fit_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert [r[0].lang for r in docs.select(language_id.language(F.col("text"), model)).collect()] == ["und", "und"]
