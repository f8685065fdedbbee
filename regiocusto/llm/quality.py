"""Quality classifier: logistic regression over hashed word n-grams.

A text becomes counts of hashed word pairs and single words, and of the
patterns of up to three neighbouring word forms (capitals, trailing marks, a
repeat of the word before), each divided by the text's length.  The weights
come from follow-the-regularised-leader steps over labelled texts; a score is
the sparse dot product of counts and weights.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiocusto.llm.learning import FollowTheLeader, Memo, bounded_sample, fit_in_task, is_held_out
from regiocusto.session import ship_package
from regiocusto.tables import load

BUCKETS = 1 << 18
SCALE = 8.0
REPEAT = 77_003
MARKS = b".,;:!?\"'()[]|#$%&*-=_~<>/+@"


def word_code(word: bytes) -> int:
    """The hash of a word without case and marks, and of its form, in one number.

    The form is the letter case and the marks at the word's end.
    """
    bare = word.rstrip(MARKS)
    case = b"A" if bare.isupper() and len(bare) > 1 else b"a" if bare.islower() else b"Aa" if bare else b""
    return zlib.crc32(bare.lower()) << 31 | zlib.crc32(case + word[len(bare):][:3]) >> 1


def ngram_buckets(text: str | None, codes: Memo) -> tuple[np.ndarray, int]:
    """Buckets of every n-gram of the text, repeats included, and the number of words."""
    words = (text or "").encode("utf-8", "replace").split()
    n = len(words)
    code = np.fromiter(map(codes.__getitem__, words), np.int64, n)
    word, form = code >> 31, code & 0x7FFFFFFF
    form = np.where(np.concatenate(([False], word[1:] == word[:-1])), REPEAT, form) if n else form
    pair = form[:-1] * 31 + form[1:] * 17
    grams = (word, word[:-1] * 3 + word[1:] * 5, form * 7, pair * 11, pair[:-1] * 13 + form[2:] * 19)
    mixed = np.concatenate(grams) * -7046029254386353131
    return (mixed >> 46) & (BUCKETS - 1), n


def fit_weights(batches: Iterator[pd.DataFrame], epochs: int = 4) -> dict:
    codes, rows = Memo(word_code), []
    for batch in batches:
        for text, label in zip(batch.text, batch.quality, strict=True):
            buckets, n = ngram_buckets(text, codes)
            at, counts = np.unique(buckets, return_counts=True)
            rows.append((np.append(at, BUCKETS), np.append(counts * (SCALE / max(n, 1)), 1.0).astype(np.float32), label))
    learner = FollowTheLeader(BUCKETS + 1, rate=0.3, l1=0.02)
    for _ in range(epochs):
        for at, x, label in rows:
            p = 1 / (1 + np.exp(-np.clip(learner.weights(at) @ x, -30, 30)))
            learner.update(at, (p - label) * x)
    return {"weights": learner.weights().astype(np.float32)}


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 5000) -> np.ndarray:
    """Weights learned from a bounded sample of the labelled documents.

    At most about ``per_label`` documents of each label are used, none of them
    held out.  The classes keep their natural proportion through a correction
    of the intercept.  Without labelled rows all weights are zero and every
    text scores one half.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~is_held_out(F.col("doc_id"))).select("doc_id", "quality")
    sizes = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    sample = docs.select("doc_id", "text").join(F.broadcast(bounded_sample(known, "quality", per_label)), "doc_id")
    weights = fit_in_task(sample, fit_weights)["weights"]
    if len(sizes) == 2:
        taken = {k: min(n, per_label) for k, n in sizes.items()}
        weights[BUCKETS] += np.log(sizes[1] / taken[1]) - np.log(sizes[0] / taken[0])
    return weights


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Probability that a text is of good quality; a null or empty text gets the intercept's."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codes = Memo(word_code)
        for batch in texts:
            logits = np.full(len(batch), float(weights[BUCKETS]))
            for i, value in enumerate(batch):
                buckets, n = ngram_buckets(value, codes)
                if n:
                    logits[i] += weights[buckets].sum(dtype=np.float64) * SCALE / n
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -30, 30))))

    return score(text)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; ``predicted`` is 1 from a score of 0.3 on."""
    ship_package(spark)
    docs = load(spark, data_dir, "documents")
    weights = fit_quality(docs, load(spark, data_dir, "labels"))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
