"""Scores texts with a language model of up to three words held in an Elias-Fano trie.

The trie has three levels: the words of the corpus, sorted by hash, under each
word the words seen after it, and under each pair of words those seen after
both.  Monotone pointers lead from a word to its successors, whose numbers are
stored relative to that word, so one sorted sequence serves the whole level.
The third level stores last words relative to the place of their pair in a
sorted sequence, scattered so that no frequent word fills one shard.  Probabilities are
discounted, interpolated with those of the level above and quantised to one
byte.

Words, pairs and triples are counted over all training texts.  Each shard of the trie
is built by its own task and written as plain arrays into a shared folder;
scoring tasks map these files into memory and touch only the pages they need.
Neither the counts nor the model pass through the driver.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiocusto.llm.elias_fano import Ascending, encode, map_arrays, save_arrays
from regiocusto.session import scratch_dir, ship_package
from regiocusto.tables import load

# Taken off each count of a pair or triple: the share of those seen once among all seen once or twice, the latter counted double.
DISCOUNT = 0.75
TRIPLE_DISCOUNT = 0.8
# Bytes of text that a task handles at once: some 400,000 words.
TEXT_BYTES = 3_000_000
ROWS_OF_SHARD = 1 << 13
# Shards of triples for each shard of words and pairs, as there are more triples.
TRIPLE_SHARDS = 2
# Files that a task keeps mapped; the least recently used one is let go.
MAPPED_FILES = 64
# White space ends words, so no word is equal to the end mark.
END = b" "


def token_batches(texts, most: int = TEXT_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts as (token, length, hash): numbered tokens of consecutive texts, tokens in each text, hash of each number.

    Letters A to Z are lowered, words end at ASCII white space, and each text
    ends with an end token, whose number is 0.  A null text has the end token
    only.
    """
    texts = pc.fill_null(pa.array(texts, pa.large_string(), from_pandas=True), "")
    block = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False) + 1) // most
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:], strict=False):
        if end == start:
            continue
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts[start:end]))
        # White space at either end of a text leaves an empty word, numbered 0 here and left out below.
        numbered = pa.concat_arrays([pa.array([""], pa.large_string()), split.flatten()]).dictionary_encode()
        tokens = numbered.indices.to_numpy()[1:].astype(np.int64)
        text = np.repeat(np.arange(end - start), pc.list_value_length(split).to_numpy(zero_copy_only=False))
        lengths = np.bincount(text[tokens > 0], minlength=end - start) + 1
        ended = np.zeros(lengths.sum(), np.int64)
        inner = np.ones(len(ended), bool)
        inner[np.cumsum(lengths) - 1] = False
        ended[inner] = tokens[tokens > 0]
        words = [END, *numbered.dictionary.cast(pa.large_binary()).to_pylist()[1:]]
        yield ended, lengths, np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers with their first bytes side by side, then the second ones: the shuffle compresses that well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys, packed as differences."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def counted(level: str, keys: np.ndarray, counts: np.ndarray, starts: np.ndarray, after: np.ndarray | None = None) -> pd.DataFrame:
    """Sorted keys and counts cut into shards that begin at the given keys.

    ``after`` has the last word of each triple, whose key is its first two.
    """
    cuts = [*np.searchsorted(keys, starts).tolist(), len(keys)]
    return pd.DataFrame([(level, s, pack_keys(keys[a:b]), b"" if after is None else pack(after[a:b]),
                          counts[a:b].astype(np.uint32).tobytes())
                         for s, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a],
                        columns=["level", "shard", "keys", "after", "counts"])


def summed(parts: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of equal keys over the parts of a shard, whose order does not matter.

    Empty parts only mark the shard and count for nothing.
    """
    parts = parts[parts["keys"].map(len) > 0]
    if parts.empty:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    keys = np.concatenate([unpack_keys(k) for k in parts["keys"]])
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in parts["counts"]])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first, dtype=np.int64)


def quantise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One byte for each value and the 256 values they stand for, all about equally frequent."""
    distinct = np.unique(values)
    if len(distinct) <= 256:
        book = np.resize(distinct, 256) if len(distinct) else np.zeros(256)
        return np.searchsorted(distinct, values).astype(np.uint8), book.astype(np.float32)
    edges = np.quantile(values, np.linspace(0, 1, 257)[1:-1])
    codes = np.searchsorted(edges, values)
    sums = np.bincount(codes, values, 256) / np.maximum(np.bincount(codes, minlength=256), 1)
    return codes.astype(np.uint8), sums.astype(np.float32)


class Trie:
    """The mapped files of a model; ``sizes`` has the number of words in each shard."""

    def __init__(self, folder: str, sizes: list[int], total: int):
        self.folder, self.total = folder, total
        self.base = np.concatenate(([0], np.cumsum(sizes)))
        self.words = int(self.base[-1])
        self.shards: dict[tuple[str, int], dict] = {}

    def shard(self, level: str, s: int) -> dict:
        """A shard's arrays; however many shards there are, only ``MAPPED_FILES`` are open at a time."""
        found = self.shards.pop((level, s), None)
        if found is None:
            while len(self.shards) >= MAPPED_FILES:
                del self.shards[next(iter(self.shards))]
            arrays = map_arrays(os.path.join(self.folder, level, str(s)))
            orders = {"words": ("hash",), "pairs": ("pointer", "word"), "triples": ("pair", "word")}[level]
            found = arrays | {o: Ascending(arrays, o) for o in orders}
        self.shards[level, s] = found
        return found

    def _by_shard(self, sorted_keys: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, slice]]:
        cuts = [*np.searchsorted(sorted_keys, starts).tolist(), len(sorted_keys)]
        return ((s, slice(a, b)) for s, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in the corpus, -1 for unknown words."""
        order, found = np.argsort(hashes), np.full(len(hashes), -1, np.int64)
        for s, part in self._by_shard(hashes[order], shard_starts(len(self.base) - 1)):
            if self.base[s + 1] > self.base[s]:
                at = self.shard("words", s)["hash"].find(hashes[order[part]])
                found[order[part]] = np.where(at >= 0, at + self.base[s], -1)
        return found

    def counts(self, words: np.ndarray) -> np.ndarray:
        """How often each word occurs in the corpus, 0 for -1."""
        order, found = np.argsort(words), np.zeros(len(words), np.int64)
        order = order[np.searchsorted(words[order], 0):]
        for s, part in self._by_shard(words[order], self.base[:-1]):
            found[order[part]] = self.shard("words", s)["counts"][words[order[part]] - self.base[s]]
        return found

    def single(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words by their counts; one share is left for all unknown words."""
        return (counts + 1) / (self.total + self.words + 1)

    def following(self, first: np.ndarray, second: np.ndarray, single: np.ndarray) -> np.ndarray:
        """Log10 probability of ``second`` after ``first``, given its probability alone."""
        order, found = np.argsort(first, kind="stable"), np.log10(single)
        order = order[np.searchsorted(first[order], 0):]
        for s, part in self._by_shard(first[order], self.base[:-1]):
            at = order[part]
            level, own = self.shard("pairs", s), first[at] - self.base[s]
            rest = level["rest_book"][level["rest"][own]]
            ask = np.flatnonzero((second[at] >= 0) & (rest < 0))
            own, at_ask = own[ask], at[ask]
            begin, end = level["pointer"][own], level["pointer"][own + 1]
            some = np.flatnonzero(end > begin)
            place = np.full(len(ask), -1, np.int64)
            place[some] = level["word"].find((own[some] * self.words + second[at_ask[some]]).astype(np.uint64))
            found[at] += rest
            hit = place >= 0
            found[at_ask[hit]] = level["book"][level["probability"][place[hit]]]
        return found


    def after_pairs(self, first: np.ndarray, second: np.ndarray, third: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Log10 probability of ``third`` after two words, given ``shorter``, that after the second word alone."""
        found, at = shorter.copy(), np.flatnonzero((first >= 0) & (second >= 0))
        pairs = scattered(first[at], second[at], self.words)
        order = np.argsort(pairs)
        at, pairs = at[order], pairs[order]
        new = np.diff(pairs, prepend=pairs[:1] + np.uint64(1)) != 0
        for s, part in self._by_shard(pairs, triple_starts(len(self.base) - 1, self.words)):
            level = self.shard("triples", s)
            own = level["pair"].find(pairs[part][new[part]])[np.cumsum(new[part]) - 1]
            here, own = at[part][own >= 0], own[own >= 0]
            p = 10 ** (shorter[here] + level["rest_book"][level["rest"][own]])
            ask = np.flatnonzero(third[here] >= 0)
            place = level["word"].find((own[ask] * self.words + third[here[ask]]).astype(np.uint64))
            p[ask[place >= 0]] += 10 ** level["book"][level["share"][place[place >= 0]]].astype(float)
            found[here] = np.log10(p)
        return found


def scattered(first: np.ndarray, second: np.ndarray, words: int) -> np.ndarray:
    """A number for each word pair, below the square of ``words``.

    Neither the pairs of one first word nor those of one second word lie together.
    """
    return ((first + second) % max(words, 1) * words + second).astype(np.uint64)


def triple_starts(shards: int, words: int) -> np.ndarray:
    """First pair of each shard of triples."""
    return (np.arange(shards * TRIPLE_SHARDS) * words // (shards * TRIPLE_SHARDS) * words).astype(np.uint64)


def shard_starts(shards: int) -> np.ndarray:
    return (np.arange(shards, dtype=np.uint64) * np.uint64((1 << 64) // shards if shards > 1 else 0)).astype(np.uint64)


def write_pairs(parts: pd.DataFrame, trie: Trie) -> pd.DataFrame:
    """Write the pairs of one shard, counted in parts, beside the words of ``trie``."""
    s = int(parts.shard.iloc[0])
    keys, counts = summed(parts)
    own = (keys // np.uint64(max(trie.words, 1))).astype(np.int64) - trie.base[s]
    second = (keys % np.uint64(max(trie.words, 1))).astype(np.int64)
    seen = trie.shard("words", s)["counts"]
    rest = 1 - np.bincount(own, counts - DISCOUNT, len(seen)) / seen
    p = (counts - DISCOUNT) / seen[own] + rest[own] * trie.single(trie.counts(second))
    codes, book = quantise(np.log10(p))
    rest_codes, rest_book = quantise(np.log10(rest))
    pointers = np.concatenate(([0], np.cumsum(np.bincount(own, minlength=len(seen))))).astype(np.uint64)
    relative = (own * trie.words + second).astype(np.uint64)
    save_arrays(os.path.join(trie.folder, "pairs", str(s)), encode(pointers, "pointer") | encode(relative, "word") | {
        "probability": codes, "book": book, "rest": rest_codes, "rest_book": rest_book})
    return pd.DataFrame({"shard": [s]})


def write_triples(parts: pd.DataFrame, trie: Trie) -> pd.DataFrame:
    """Write one shard of the triples, counted in parts: the share of each last word and what is left to shorter contexts."""
    s, words = int(parts.shard.iloc[0]), np.uint64(max(trie.words, 1))
    pairs, keys = np.unique(np.concatenate([unpack_keys(k) for k in parts["keys"]]), return_inverse=True)
    keys = keys.astype(np.uint64)
    keys *= words
    keys += np.concatenate([unpack(a) for a in parts["after"]])
    order = np.argsort(keys)
    keys, counts = keys[order], np.concatenate([np.frombuffer(c, np.uint32) for c in parts["counts"]])[order]
    del order
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)))
    keys = keys[first]
    counts = np.add.reduceat(counts, first, dtype=np.int64) if len(first) else np.empty(0, np.int64)
    own = (keys // words).astype(np.int64)
    seen = np.bincount(own, counts, len(pairs))
    codes, book = quantise(np.log10((counts - TRIPLE_DISCOUNT) / seen[own]))
    following = np.bincount(own, minlength=len(pairs))
    rest_codes, rest_book = quantise(np.log10(TRIPLE_DISCOUNT * following / seen))
    save_arrays(os.path.join(trie.folder, "triples", str(s)), encode(pairs, "pair") | encode(keys, "word") | {
        "share": codes, "book": book, "rest": rest_codes, "rest_book": rest_book})
    return pd.DataFrame({"shard": [s]})


def build_trie(texts: DataFrame, folder: str) -> Trie:
    """Count the words, pairs and triples of the column ``text`` and write their trie.

    ``folder`` is a new folder that all machines see under the same path, such
    as a mounted network or object store.  The number of shards grows with the
    table, so that each fits in one task.
    """
    ship_package(texts.sparkSession)
    shards = 1 + texts.count() // ROWS_OF_SHARD
    schema = "level string, shard int, keys binary, after binary, counts binary"

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tokens, _, hashes in token_batches(batch.text):
                order = np.argsort(hashes)
                yield counted("words", hashes[order], np.bincount(tokens, minlength=len(hashes))[order], shard_starts(shards))

    def write_words(parts: pd.DataFrame) -> pd.DataFrame:
        keys, counts = summed(parts)
        save_arrays(os.path.join(folder, "words", str(parts.shard.iloc[0])), encode(keys, "hash") | {"counts": counts})
        return pd.DataFrame({"shard": parts.shard[:1], "words": len(keys), "total": counts.sum()})

    for level in ("words", "pairs", "triples"):
        os.makedirs(os.path.join(folder, level), exist_ok=True)
    only = texts.select("text")
    done = {r.shard: r for r in only.mapInPandas(count_words, schema).groupBy("shard").applyInPandas(
        write_words, "shard int, words long, total long").collect()}
    sizes = [done[s].words if s in done else 0 for s in range(shards)]
    total = sum(r.total for r in done.values())

    def count_chains(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = Trie(folder, sizes, total)
        for batch in batches:
            for tokens, lengths, hashes in token_batches(batch.text):
                words = trie.look_up(hashes)[tokens]
                inner = np.ones(len(words), bool)
                inner[np.cumsum(lengths) - 1] = False
                first = np.flatnonzero(inner)
                pairs, own, counts = np.unique((words[first] * trie.words + words[first + 1]).astype(np.uint64),
                                               return_inverse=True, return_counts=True)
                if not len(pairs):
                    continue
                yield counted("pairs", pairs, counts, (trie.base[:-1] * trie.words).astype(np.uint64))
                longer = inner[first + 1]
                if longer.any():
                    triples, counts = np.unique(own[longer] * trie.words + words[first[longer] + 2], return_counts=True)
                    pair = pairs.astype(np.int64)[triples // trie.words]
                    keys = scattered(pair // trie.words, pair % trie.words, trie.words)
                    order = np.argsort(keys)
                    yield counted("triples", keys[order], counts[order], triple_starts(shards, trie.words), (triples % trie.words)[order])

    def write_shard(parts: pd.DataFrame) -> pd.DataFrame:
        write = {"pairs": write_pairs, "triples": write_triples}[parts.level.iloc[0]]
        return write(parts, Trie(folder, sizes, total))

    # A shard without any pair or triple still gets its level: an empty part for each.
    empty = only.sparkSession.createDataFrame([("pairs", s, b"", b"", b"") for s, n in enumerate(sizes) if n]
                                              + [("triples", s, b"", b"", b"") for s in range(TRIPLE_SHARDS * shards)], schema)
    only.mapInPandas(count_chains, schema).union(empty).groupBy("level", "shard").applyInPandas(write_shard, "shard int").collect()
    return Trie(folder, sizes, total)


def text_score(text: Column, trie: Trie) -> Column:
    """Token counts and log10 probabilities of each text.

    A struct of ``n_tokens``, ``n_known`` (tokens that occur in the corpus),
    ``base_score`` (single words only) and ``score`` (the model's).  A null or
    empty text is its end token.
    """
    folder, sizes, total = trie.folder, np.diff(trie.base).tolist(), trie.total

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = Trie(folder, sizes, total)
        for batch in texts:
            out = [np.empty((4, 0))]
            for tokens, lengths, hashes in token_batches(batch):
                known = model.look_up(hashes)
                counts = model.counts(known)
                single, words = model.single(counts), known[tokens]
                starts = np.cumsum(lengths) - lengths
                before = np.concatenate(([-1], words[:-1]))
                before[starts] = -1
                earlier = np.concatenate(([-1], before[:-1]))
                earlier[starts] = -1
                # Many pairs repeat within a batch: each is searched once, by any of its places.
                pairs, same = np.unique((before + 1) * (model.words + 1) + words + 1, return_inverse=True)
                place = np.empty(len(pairs), np.int64)
                place[same] = np.arange(len(same))
                shorter = model.following(before[place], words[place], single[tokens[place]])[same]
                full = model.after_pairs(earlier, before, words, shorter)
                out.append(np.stack([lengths, np.add.reduceat((counts > 0)[tokens], starts, dtype=np.int64),
                                     np.add.reduceat(np.log10(single)[tokens], starts), np.add.reduceat(full, starts)]))
            n, hit, base, own = np.concatenate(out, axis=1)
            yield pd.DataFrame({"n_tokens": n.astype(np.int64), "n_known": hit.astype(np.int64), "base_score": base, "score": own})

    return score(text)


def shared_folder(spark: SparkSession) -> str:
    """A new folder for a model under the cluster's checkpoint folder.

    Memory mapping needs a path of the file system: a checkpoint folder in a
    store that is not mounted raises an error.
    """
    place = urlparse(scratch_dir(spark, f"language-model-{uuid.uuid4().hex}"))
    if place.scheme not in ("", "file"):
        raise ValueError(f"the model's files are memory-mapped; pass a mounted folder, not {place.geturl()}")
    return place.path


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a model of the six sevenths that are not held out."""
    docs = load(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    trie = build_trie(docs.where(~held_out), shared_folder(spark))
    scored = docs.select("doc_id", held_out.alias("held_out"), text_score(F.col("text"), trie).alias("found"))
    return scored.select("doc_id", "held_out", "found.n_tokens", "found.n_known", F.lit(trie.total).cast("long").alias("train_tokens"),
                         "found.base_score", "found.score")
