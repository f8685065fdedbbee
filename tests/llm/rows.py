"""Small document tables for the tests; all texts are invented."""

from __future__ import annotations

import random

DOC = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Invented words, different for every seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("bdklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4)))
                    for _ in range(words))


def documents(spark, texts, lang="en", source="web", first=1):
    """One document for each text, with ids from ``first`` on."""
    rows = [(i, t, lang, source, None if t is None else len(t)) for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, DOC)
