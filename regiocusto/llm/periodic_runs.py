"""Finds stretches of text that repeat themselves over and over.

A run is a stretch of consecutive words in which every word equals the one a
fixed number of words before, the period, and which cannot be made longer.
Two places of a text that share a stretch of words, but neither the word
before it nor the word after it, are a maximal pair.  When such a pair lies
closer together than a fraction of what it shares, it spans exactly one run,
from the first place to the end of what the second one shares; nothing has to
be extended.

Suffixes that begin with the same words are neighbours in sorted order, and
the lengths of what neighbours share form a tree of intervals.  The tree is
walked from the deepest interval up.  Each interval keeps its places in order
with the class of the word left of each, and when two intervals are joined
only places within reach of each other and of different classes are paired.

Texts are sorted many at a time, with the words of each text numbered apart,
so that no two texts share anything.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiocusto.session import ship_package

LEAST_WORDS = 6
LEAST_TIMES = 4
# Words that are sorted at once: some 100 MB with all intermediate arrays.
WORDS = 500_000


def word_batches(texts, most: int = WORDS) -> Iterator[tuple[list[list[bytes]], np.ndarray]]:
    """The words of consecutive texts, and all their numbers one after another.

    Words end at ASCII white space.  Each text has numbers of its own, and the
    last number of a batch stands for no word.
    """
    split, numbers, held, fresh = [], [], 0, count()
    for text in texts:
        words = (text or "").encode("utf-8", "replace").split()
        split.append(words)
        numbers.append(np.fromiter(map(defaultdict(fresh.__next__).__getitem__, words), np.int64, len(words)))
        held += len(words)
        if held >= most:
            yield split, np.concatenate([*numbers, [next(fresh)]])
            split, numbers, held, fresh = [], [], 0, count()
    if split:
        yield split, np.concatenate([*numbers, [next(fresh)]])


def starts_of_equal(values: np.ndarray) -> np.ndarray:
    """For each of the sorted values, where its equals begin."""
    new = np.concatenate(([True], values[1:] != values[:-1]))
    return np.flatnonzero(new)[np.cumsum(new) - 1]


def repeated_suffixes(numbers: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next words occur elsewhere too, sorted by these words, and what neighbours share.

    The second array has, for each place but the last, how many words it
    shares with the next one; it is 0 where that is below ``least``.  Suffixes
    are ranked by their first word, then by two, four, eight words and so on;
    each time only those that still have equals are sorted again.  The ranks of
    all steps together give the shared length without a look at the words.
    """
    often = np.bincount(numbers)
    rank = (np.cumsum(often) - often)[numbers]
    ranks, open_, length, wanted = [rank], np.flatnonzero(often[numbers] > 1), 1, None
    while len(open_):
        key = rank[open_] * len(numbers) + rank[open_ + length]
        order = np.argsort(key)
        open_, key = open_[order], key[order]
        before, same = rank[open_], starts_of_equal(key)
        rank = rank.copy()
        rank[open_] = before + same - starts_of_equal(before)
        ranks.append(rank)
        open_ = open_[np.bincount(same, minlength=len(same))[same] > 1]
        length *= 2
        if length <= least:
            wanted = open_
    if wanted is None or len(wanted) < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    places = wanted[np.argsort(rank[wanted])]
    shared = np.zeros(len(places) - 1, np.int64)
    for step in reversed(range(len(ranks))):
        shared += (ranks[step][places[:-1] + shared] == ranks[step][places[1:] + shared]).astype(np.int64) << step
    return places, np.where(shared >= least, shared, 0)


def close_pairs(places: list[int], shared: list[int], left: dict[int, int], times: int) -> Iterator[tuple[int, int, int]]:
    """Maximal pairs of one interval, as (first place, distance, words shared), at most shared / (times - 1) apart.

    Of several pairs that span the same run the one with the least distance is
    always among them.  Places that share that much and lie that close are the
    steps of one run, and only the run's first place has another word left of
    it.  So within reach of a place the nearest one after it and the farthest
    one before it tell all.
    """
    stack: list[list[int]] = []
    depths: list[int] = []
    for place, depth in zip(places, [*shared, 0], strict=True):
        stack.append([place])
        while depths and depths[-1] >= depth:
            own = depths.pop()
            few, many = sorted((stack.pop(), stack.pop()), key=len)
            reach = own // (times - 1)
            for x in few:
                at = bisect_left(many, x)
                if at < len(many) and many[at] - x <= reach and left[many[at]] != left[x]:
                    yield x, many[at] - x, own
                first = bisect_left(many, x - reach, 0, at)
                if first < at and left[many[first]] != left[x]:
                    yield many[first], x - many[first], own
            for x in few:
                insort(many, x)
            stack.append(many)
        depths.append(depth)


def find_runs(numbers: np.ndarray, firsts: np.ndarray, least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> np.ndarray:
    """All runs as rows of (start, length, period), by start and then period.

    ``firsts`` are the places where texts begin.  Intervals that cannot hold a
    run are passed over: all their places follow the same word, or no two lie
    close enough.
    """
    shortest = min(max(least - q, (times - 1) * q) for q in range(1, least + 1))
    places, shared = repeated_suffixes(numbers, shortest)
    if not len(places):
        return np.empty((0, 3), np.int64)
    left = np.concatenate(([-1], numbers[:-1]))
    left[firsts] = -1
    group = np.concatenate(([0], np.cumsum(shared == 0)))
    begin = np.flatnonzero(np.diff(group, prepend=-1))
    deepest = np.maximum.reduceat(np.append(shared, 0), begin)
    own = left[places]
    several = np.minimum.reduceat(own, begin) != np.maximum.reduceat(own, begin)
    ordered = np.lexsort((places, group))
    gaps = np.where(np.diff(group[ordered]) == 0, np.diff(places[ordered]), len(numbers))
    nearest = np.minimum.reduceat(np.append(gaps, len(numbers)), begin)
    found: dict[tuple[int, int], int] = {}
    ends = np.append(begin[1:], len(places))
    for g in np.flatnonzero(several & (nearest * (times - 1) <= deepest)):
        inside = slice(begin[g], ends[g])
        members = places[inside].tolist()
        for start, period, common in close_pairs(members, shared[begin[g]:ends[g] - 1].tolist(),
                                                 dict(zip(members, own[inside].tolist(), strict=True)), times):
            if common + period >= least:
                run = start, common + period
                found[run] = min(period, found.get(run, period))
    runs = sorted((start, period, length) for (start, length), period in found.items())
    return np.array(runs, np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def runs_of_texts(texts, least: int = LEAST_WORDS, times: int = LEAST_TIMES, most: int = WORDS):
    """For each text its runs and its words without the repeats, joined by single spaces."""
    for split, numbers in word_batches(texts, most):
        sizes = np.array([len(words) for words in split])
        firsts = np.cumsum(sizes) - sizes
        runs = find_runs(numbers, firsts, least, times)
        cuts = np.searchsorted(runs[:, 0], np.append(firsts, len(numbers))).tolist()
        for words, first, a, b in zip(split, firsts.tolist(), cuts, cuts[1:], strict=False):
            own = runs[a:b] - [first, 0, 0]
            if len(own):
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, own[:, 0] + own[:, 2], 1)
                np.add.at(edges, own[:, 0] + own[:, 1], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
            yield own, b" ".join(words).decode()


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> DataFrame:
    """The runs of each document's text and the text without their repeats.

    Returns ``doc_id``, the arrays ``start``, ``length`` and ``period`` with one
    element for each run by start and then period, and ``collapsed``.  Places
    and lengths count words, which end at ASCII white space.  A run has the
    smallest period that fits, at least ``least`` words and at least ``times``
    periods; ``times`` is 3 or more.  Of each run ``collapsed`` keeps the first
    period; its words are joined by single spaces.  A null or empty text has no
    runs and collapses to an empty one.  Repeated rows stay repeated.
    """
    if times < 3:
        raise ValueError("times must be 3 or more")
    ship_package(docs.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(runs_of_texts(batch.column(1).to_pylist(), least, times))
            if found:
                ends = np.cumsum([0, *(len(runs) for runs, _ in found)])
                columns = [pa.ListArray.from_arrays(ends.astype(np.int32), c) for c in np.concatenate([r for r, _ in found]).T.copy()]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns, pa.array([c for _, c in found], pa.string())],
                                                 ["doc_id", "start", "length", "period", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, start array<long>, length array<long>, period array<long>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """One row for each document: the number of its runs, the longest one, and digests of all of them and of the rest.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (1000 times the
    length over the period) belong to the longest run, of equals the first,
    and are null without a run.  ``runs_sha256`` covers a line
    ``start,length,period`` for each run, ``collapsed_sha256`` the words that
    stay when repeats are dropped.
    """
    found = periodic_runs(docs).withColumn("runs", F.arrays_zip("start", "length", "period"))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    report = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("top"),
                          F.sha2(F.concat_ws("", F.transform(lines, lambda x: F.concat(x, F.lit("\n")))), 256).alias("runs_sha256"),
                          F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length = -F.col("top.shorter")
    return report.select("doc_id", "n_runs", "top.start", length.alias("length"), "top.period",
                         F.floor(1000 * length / F.col("top.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
