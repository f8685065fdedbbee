"""Language identification by error-correcting output codes.

Every language has a codeword; each bit splits the languages into two camps,
and one binary classifier over hashed byte n-grams learns each split.  A text
is decoded to the language whose codeword loses least against the predicted
bits.  The losses are weighted by how well each classifier did on that
language, so a bit that is unreliable for a language counts little for it.  A
text whose two nearest codewords lie close together is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiocusto.llm.learning import FollowTheLeader, bounded_sample, fit_in_task, is_held_out
from regiocusto.session import ship_package
from regiocusto.tables import load

BITS = 16
READ = 1 << 20
# Everything in ASCII that is not a letter separates words.
LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
UNKNOWN = "und"


def codewords(languages: int) -> np.ndarray:
    """A matrix of +1 and -1, one row for each language.

    Up to six languages get the exhaustive code, every split there is; more
    get random balanced splits, enough that any two rows differ in about half
    of at least 15 bits.
    """
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 6:
        splits = np.arange(1, 1 << (languages - 1))
        return np.array([1 - 2 * (splits >> k & 1) for k in range(languages)])
    rng = np.random.default_rng(languages)
    half = np.arange(languages) % 2 * 2 - 1
    return np.stack([rng.permutation(half) for _ in range(max(15, 5 * int(np.ceil(np.log2(languages)))))], axis=1)


def ngram_buckets(data: bytes) -> np.ndarray:
    """Hashed buckets of every group of two, three and four neighbouring bytes."""
    b = np.frombuffer(b" " + data + b"  ", np.uint8).astype(np.uint32)
    two = b[:-1] << 8 | b[1:]
    three = two[:-1] << 8 | b[2:]
    four = three[:-1] << 8 | b[3:]
    mixed = np.concatenate((two * np.uint32(0x9E3779B1), three * np.uint32(0x85EBCA77), four * np.uint32(0xC2B2AE3D)))
    return mixed >> np.uint32(32 - BITS)


def plain(text: str | None) -> bytes:
    return b" ".join((text or "").lower().encode("utf-8", "replace").translate(LETTERS).split())


def ngrams_in_pieces(data: bytes) -> Iterator[np.ndarray]:
    """The buckets of a whole text, some at a time to bound memory."""
    return (ngram_buckets(data[start:start + READ]) for start in range(0, max(len(data), 1), READ))


def bit_margins(text: str, weights: np.ndarray) -> np.ndarray:
    """Mean margin of each bit over the whole text."""
    total, n = 0.0, 0
    for at in ngrams_in_pieces(plain(text)):
        total, n = total + weights.take(at, axis=0).sum(axis=0, dtype=np.float64), n + len(at)
    return total * (10 / n)


def fit_codes(batches: Iterator[pd.DataFrame], epochs: int = 1) -> dict:
    """Learn the bit classifiers on four fifths of the sample, their weights in decoding on the rest."""
    rows = []
    for batch in batches:
        for text, lang in zip(batch.text, batch.lang, strict=True):
            counts = sum(np.bincount(at, minlength=1 << BITS) for at in ngrams_in_pieces(plain(text)))
            at = np.flatnonzero(counts)
            rows.append((at.astype(np.uint16), (counts[at] * (10 / counts.sum())).astype(np.float32), lang))
    names = sorted({r[2] for r in rows})
    code = codewords(len(names))
    learner = FollowTheLeader((1 << BITS, code.shape[1]), rate=0.5, l1=0.0)
    place = {name: k for k, name in enumerate(names)}
    for _ in range(epochs):
        for i, (at, x, lang) in enumerate(rows):
            if i % 5:
                signs = code[place[lang]]
                margins = np.clip(signs * (x @ learner.weights(at)), -30, 30)
                learner.update(at, x[:, None] * (-signs / (1 + np.exp(margins))))
    weights = learner.weights() if rows else np.zeros((1 << BITS, 1))
    right, seen = np.ones(code.shape), np.ones((len(names), 1))
    for at, x, lang in rows[::5]:
        k = place[lang]
        right[k] += code[k] * (x @ weights[at]) > 0
        seen[k] += 1
    trust = right / seen
    return {"weights": weights.astype(np.float32), "code": code, "names": np.array(names, dtype=str),
            "trust": trust / trust.sum(axis=1, keepdims=True) if len(names) else trust}


def fit_languages(docs: DataFrame, per_language: int = 2000) -> dict[str, np.ndarray]:
    """Learn from ``doc_id``, ``text`` and ``lang`` of documents that are not held out.

    At most about ``per_language`` documents of each language are used, with their whole texts.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~is_held_out(F.col("doc_id")))
    return fit_in_task(bounded_sample(known.select("doc_id", "text", "lang"), "lang", per_language), fit_codes)


def decode(bits: np.ndarray, model: dict[str, np.ndarray]) -> np.ndarray:
    """Share of each language: a soft minimum of the weighted logistic losses."""
    loss = (np.logaddexp(0, -model["code"] * bits) * model["trust"]).sum(axis=1)
    share = np.exp((loss.min() - loss) * 4)
    return share / share.sum()


def language(text: Column, model: dict[str, np.ndarray], margin: float = 0.2) -> Column:
    """The text's language as (lang, score, second, ambiguous).

    ``score`` is the share of the nearest codeword, 0 to 1; ``ambiguous`` says
    that the runner-up ``second`` comes within ``margin`` of it.  A null text,
    a text without any letter, and every text when nothing was learned, is
    ``und`` with score 0.
    """
    names = [str(x) for x in model["names"]]
    weights = model["weights"]

    @F.pandas_udf("lang string, score double, second string, ambiguous boolean")
    def identify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            out = []
            for text in batch:
                if not names or not text or next(filter(str.isalpha, text), None) is None:
                    out.append((UNKNOWN, 0.0, None, True))
                    continue
                share = decode(bit_margins(text, weights), model)
                order = np.argsort(-share, kind="stable")
                best, other = share[order[0]], share[order[1]] if len(names) > 1 else 0.0
                out.append((names[order[0]], float(best), names[order[1]] if len(names) > 1 else None,
                            bool(best - other < margin)))
            yield pd.DataFrame(out, columns=["lang", "score", "second", "ambiguous"])

    return identify(text)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document from its text alone."""
    ship_package(spark)
    docs = load(spark, data_dir, "documents")
    found = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                        language(F.col("text"), fit_languages(docs)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                        F.col("found.second").alias("second_lang"), "found.ambiguous")
