"""Toxicity by multiple-instance learning.

Only whole documents are labelled, but toxicity sits in single sentences.
Each sentence gets its own probability from hashed words and word beginnings;
the noisy-or of its sentences, one minus the product of their complements, is
the document's.  Training pushes the document's error back to the sentences
that cause it, so the same weights later point at the offending sentences.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiocusto.llm.learning import FollowTheLeader, Memo, bounded_sample, fit_in_task, is_held_out
from regiocusto.session import ship_package
from regiocusto.tables import load

BITS = 18
BUCKETS = 1 << BITS
# The logit of a sentence without any telling word.  It is not learned: ten thousand such sentences have to stay clean.
START = -16.0
# Learning begins at this logit: blame then spreads over all sentences of a toxic text before it settles on the right ones.
GENTLE = -9.0
# A feature counts only when this many toxic training documents have it.
SUPPORT = 3
RATE = 2.0
L1 = 1.0
SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
# Marks that end a sentence become a full stop, other marks a space.
MARKS = bytes.maketrans(b"!?\n,;:\"'()[]*", b"...          ")


def word_features(word: bytes) -> int:
    """Buckets of a word and of its first four and five bytes, packed in one number."""
    return (zlib.crc32(word + b"=") % BUCKETS << 2 * BITS | zlib.crc32(word[:4]) % BUCKETS << BITS
            | zlib.crc32(word[:5] + b"+") % BUCKETS)


def unpack(codes: np.ndarray) -> np.ndarray:
    return np.stack([codes & (BUCKETS - 1), codes >> BITS & (BUCKETS - 1), codes >> 2 * BITS])


def plain(text: str | None) -> bytes:
    """The text in lower case, with full stops as its only marks."""
    return (text or "").lower().encode("utf-8", "replace").translate(MARKS)


def sentence_words(text: bytes) -> list[set[bytes]]:
    """The distinct words of each distinct sentence: repeats are no new evidence."""
    return [words for s in dict.fromkeys(text.split(b".")) if (words := set(s.split()))]


def fit_weights(batches: Iterator[pd.DataFrame], epochs: int = 4, steps: int = 20_000) -> dict:
    """Learn in ``epochs`` passes over the sample, or in more until there were ``steps`` of them."""
    codes, rows = Memo(word_features), []
    for batch in batches:
        for text, label in zip(batch.text, batch.toxic, strict=True):
            sentences = sentence_words(plain(text))
            if sentences:
                code = np.fromiter((codes[w] for s in sentences for w in s), np.int64)
                at, slot = np.unique(unpack(code), return_inverse=True)
                owner = np.repeat(np.arange(len(sentences)), [len(s) for s in sentences])
                rows.append((at.astype(np.int32), slot.reshape(3, -1).astype(np.int32), owner.astype(np.int32), label))
    support = np.zeros(BUCKETS, np.int32)
    for at, _, _, label in rows:
        support[at] += label
    counts = support >= SUPPORT
    learner = FollowTheLeader(BUCKETS, rate=RATE, l1=L1)
    for start in np.linspace(GENTLE, START, max(epochs, steps // max(len(rows), 1))):
        for at, slot, owner, label in rows:
            word = (np.maximum(learner.weights(at), 0) * counts[at])[slot].sum(axis=0)
            z = np.clip(start + np.bincount(owner, word), -30, 30)
            single = 1 / (1 + np.exp(-z))
            clean = np.exp(-np.logaddexp(0, z).sum())
            push = single if label == 0 else -single * clean / max(1 - clean, 1e-9)
            learner.update(at, np.bincount(slot.ravel(), np.tile(push[owner], 3), minlength=len(at)))
    return {"weights": (np.maximum(learner.weights(), 0) * counts).astype(np.float32)}


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 5000) -> np.ndarray:
    """Sentence weights learned from a bounded sample of the labelled documents.

    At most about ``per_label`` documents of each label are used, none of them
    held out.  Without labelled rows every weight is zero.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~is_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    sample = docs.select("doc_id", "text").join(F.broadcast(bounded_sample(known, "toxic", per_label)), "doc_id")
    return fit_in_task(sample, fit_weights)["weights"]


def word_weights(weights: np.ndarray) -> Memo:
    """A cache of each word's share in its sentence's logit."""
    known = {int(i): float(weights[i]) for i in np.flatnonzero(weights)}

    def weight(word: bytes) -> float:
        packed = word_features(word)
        return sum(known.get(packed >> shift & (BUCKETS - 1), 0.0) for shift in (0, BITS, 2 * BITS))

    return Memo(weight)


def sentence_logits(text: str | None, words: Memo) -> np.ndarray:
    """The logit of every distinct sentence of the text."""
    data = plain(text)
    telling = {w for w in set(data.replace(b".", b" ").split()) if words[w]}
    sentences = [s for s in dict.fromkeys(data.split(b".")) if not s.isspace() and s]
    if not telling:
        return np.full(len(sentences), START)
    return np.array([START + sum(map(words.__getitem__, telling.intersection(s.split()))) for s in sentences])


def noisy_or(logits: np.ndarray) -> float:
    """Probability that at least one sentence is toxic."""
    return float(-np.expm1(-np.logaddexp(0, logits).sum()))


def located(text: str, words: Memo, threshold: float) -> list[dict]:
    """The sentences whose own probability reaches the threshold, with their place in characters."""
    found = []
    for m in SENTENCE.finditer(text):
        logits = sentence_logits(m[0], words)
        p = float(1 / (1 + np.exp(-logits.max()))) if len(logits) else 0.0
        if p >= threshold:
            found.append({"start": m.start(), "end": m.end(), "sentence": m[0].strip(), "score": p})
    return found


def toxicity(text: Column, weights: np.ndarray, threshold: float = 0.5) -> Column:
    """The text's ``score`` and its offending ``sentences``, as one struct.

    The score is the noisy-or of all sentences' probabilities; 0 for a text
    without words or a null.  ``sentences`` are those whose own probability
    reaches the threshold, as (start, end, sentence, score) with offsets in
    characters; it is empty where there are none.
    """

    @F.pandas_udf("score double, sentences array<struct<start:int,end:int,sentence:string,score:double>>")
    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words, least = word_weights(weights), np.log(threshold / (1 - threshold))
        for batch in texts:
            out = []
            for text in batch:
                logits = sentence_logits(text, words)
                out.append((noisy_or(logits), located(text, words, threshold) if logits.max(initial=-np.inf) >= least else []))
            yield pd.DataFrame(out, columns=["score", "sentences"])

    return judge(text)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and name its offending sentences; ``predicted`` is 1 from a score of 0.5 on."""
    ship_package(spark)
    docs = load(spark, data_dir, "documents")
    weights = fit_toxicity(docs, load(spark, data_dir, "labels"))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                         toxicity(F.col("text"), weights).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.sentences")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose toxicity stays below the threshold, all columns kept."""
    ship_package(docs.sparkSession)
    weights = fit_toxicity(docs, labels)
    return docs.where(toxicity(F.col("text"), weights)["score"] < threshold)
