"""The trie's counts, probabilities and scores against plain dictionaries."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from regiocusto.llm import language_model as lm
from tests.llm.rows import documents, prose

TEXTS = ["the cat saw the dog", "The cat saw\tthe dog\n", "a dog", None, "", "É é the cat", "x " * 300] + [prose(i % 7, 60) for i in range(20)]


def tokens(text):
    lowered = (text or "").translate({i: i + 32 for i in range(65, 91)})
    return [*lowered.replace("\t", " ").replace("\n", " ").split(), None]


def plain_scores(training, texts):
    single, pairs, triples = Counter(), Counter(), Counter()
    for t in map(tokens, training):
        single.update(t)
        pairs.update(zip(t, t[1:], strict=False))
        triples.update(zip(t, t[1:], t[2:], strict=False))
    total, words = sum(single.values()), len(single)
    alone = lambda w: (single[w] + 1) / (total + words + 1)
    rest = {a: 1 - sum(n - lm.DISCOUNT for (x, _), n in pairs.items() if x == a) / single[a] for a in single}

    def after(a, b):
        if (a, b) in pairs:
            return (pairs[a, b] - lm.DISCOUNT) / single[a] + rest[a] * alone(b)
        return rest.get(a, 1) * alone(b)

    successors = defaultdict(Counter)
    for (a, b, c), n in triples.items():
        successors[a, b][c] = n

    def after_two(a, b, c):
        if (a, b) not in successors:
            return after(b, c)
        seen = successors[a, b]
        rest = lm.TRIPLE_DISCOUNT * len(seen) / seen.total()
        return max(seen[c] - lm.TRIPLE_DISCOUNT, 0) / seen.total() + rest * after(b, c)

    for a in list(single)[:5]:
        assert sum(after(a, b) for b in single) + after(a, "unknown word") == pytest.approx(1)
    for a, b in list(successors)[:5]:
        assert sum(after_two(a, b, c) for c in single) + after_two(a, b, "unknown word") == pytest.approx(1)
    out = []
    for t in map(tokens, texts):
        chain = [alone(t[0])] + [after(a, b) for a, b in zip(t, t[1:2], strict=False)]
        chain += [after_two(*x) for x in zip(t, t[1:], t[2:], strict=False)]
        out.append((len(t), sum(w in single for w in t), sum(math.log10(alone(w)) for w in t), sum(map(math.log10, chain))))
    return total, out


@pytest.mark.parametrize(("rows_of_shard", "files"), [(1 << 14, 64), (4, 64), (4, 2)])
def test_scores_match_dictionaries(spark, tmp_path, monkeypatch, rows_of_shard, files):
    monkeypatch.setattr(lm, "ROWS_OF_SHARD", rows_of_shard)
    monkeypatch.setattr(lm, "MAPPED_FILES", files)
    texts = [*TEXTS, "never seen words", "the cat saw a dog"]
    trie = lm.build_trie(documents(spark, TEXTS).repartition(3), str(tmp_path / "model"))
    total, expected = plain_scores(TEXTS, texts)
    assert trie.total == total
    rows = documents(spark, texts).select("doc_id", lm.text_score(F.col("text"), trie).alias("s")).select("doc_id", "s.*").collect()
    for r in rows:
        n, known, base, score = expected[r.doc_id - 1]
        assert (r.n_tokens, r.n_known) == (n, known)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(score, rel=1e-4)


def test_nothing_to_learn_from(spark, tmp_path):
    trie = lm.build_trie(documents(spark, []), str(tmp_path / "model"))
    row = documents(spark, ["some words"]).select(lm.text_score(F.col("text"), trie).alias("s")).first().s
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, 0.0)


def test_packed_keys_and_quantised_values():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 2**64 - 1, 5000, dtype=np.uint64))
    assert (lm.unpack_keys(lm.pack_keys(keys)) == keys).all()
    values = rng.normal(size=20_000)
    codes, book = lm.quantise(values)
    assert np.abs(book[codes] - values).mean() < 0.02


@pytest.mark.parametrize("marker_at", [0, 1, 2])
def test_pairs_count_wherever_the_empty_part_lies(tmp_path, marker_at):
    words = np.array([10, 20, 30], np.uint64)
    (tmp_path / "words").mkdir()
    (tmp_path / "pairs").mkdir()
    lm.save_arrays(str(tmp_path / "words" / "0"), lm.encode(words, "hash") | {"counts": np.array([4, 4, 4])})
    trie = lm.Trie(str(tmp_path), [3], 12)
    parts = [(0, lm.pack_keys(np.array([k], np.uint64)), np.array([2], np.uint32).tobytes()) for k in (1, 5)]
    parts.insert(marker_at, (0, b"", b""))
    lm.write_pairs(pd.DataFrame(parts, columns=["shard", "keys", "counts"]), trie)
    first, second = np.array([0, 1]), np.array([1, 2])
    alone = trie.single(trie.counts(second))
    rest = 1 - (2 - lm.DISCOUNT) / 4
    assert trie.following(first, second, alone) == pytest.approx(np.log10((2 - lm.DISCOUNT) / 4 + rest * alone))


def test_open_files_are_bounded(tmp_path):
    shards, words = 300, 4
    for level in ("words", "pairs"):
        (tmp_path / level).mkdir()
    starts = lm.shard_starts(shards)
    for s in range(shards):
        lm.save_arrays(str(tmp_path / "words" / str(s)), lm.encode(starts[s] + np.arange(words, dtype=np.uint64), "hash") | {
            "counts": np.full(words, s + 1)})
    trie = lm.Trie(str(tmp_path), [words] * shards, shards * words)
    before = len(os.listdir("/proc/self/fd"))
    for _ in range(2):
        found = trie.look_up(np.concatenate([starts, starts + np.uint64(3), starts + np.uint64(9)]))
        assert found.tolist() == [*range(0, shards * words, words), *range(3, shards * words, words), *[-1] * shards]
        assert trie.counts(found[:shards]).tolist() == list(range(1, shards + 1))
        assert len(os.listdir("/proc/self/fd")) <= before + lm.MAPPED_FILES + 1


def test_registered_scores(spark, tmp_path):
    documents(spark, [*TEXTS, *TEXTS]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in lm.language_model_scores(spark, str(tmp_path)).collect()}
    held = {i for i in rows if zlib.crc32(str(i).encode()) % 7 == 2}
    texts = [*TEXTS, *TEXTS]
    total, expected = plain_scores([t for i, t in enumerate(texts, 1) if i not in held], texts)
    assert held and len(rows) == len(texts)
    for i, r in rows.items():
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in held, *expected[i - 1][:2], total)
        assert (r.base_score, r.score) == (pytest.approx(expected[i - 1][2]), pytest.approx(expected[i - 1][3], rel=1e-4))


def test_words_end_at_ascii_white_space():
    rng = random.Random(3)
    texts = [None, "", " ", *("".join(rng.choices(" \t\n\r\x0b\x0c\x1c\x85\u3000aÉBz", k=rng.randint(1, 30))) for _ in range(500)), "Long " * 400]
    numbers, at = {}, 0
    for tokens, lengths, hashes in lm.token_batches(texts, 700):
        for part in np.split(hashes[tokens], np.cumsum(lengths)[:-1]):
            words = [*(texts[at] or "").encode().lower().split(), lm.END]
            assert len(part) == len(words)
            assert all(numbers.setdefault(w, h) == h for w, h in zip(words, part.tolist(), strict=True))
            at += 1
    assert at == len(texts) and len(set(numbers.values())) == len(numbers)
