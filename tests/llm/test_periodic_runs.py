"""Runs of repeated words against a search over every period."""

from __future__ import annotations

import random

import pytest

from regiocusto.llm.periodic_runs import periodic_runs, run_report, runs_of_texts
from tests.llm.rows import documents, prose


def plain_runs(words, least=6, times=4):
    found = {}
    for q in range(1, len(words)):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            if i > start and length >= max(least, times * q):
                found.setdefault((start, length), q)
            i += i == start
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def without_repeats(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


def random_words(rng):
    words = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randrange(45))]
    if words and rng.random() < 0.5:
        first, period = rng.randrange(len(words)), rng.randint(1, 6)
        words = [w if i < first else words[first + (i - first) % period] if first + (i - first) % period < len(words) else w
                 for i, w in enumerate(words)]
    return words


@pytest.mark.parametrize("times", [3, 4])
@pytest.mark.parametrize("most", [20, 500_000])
def test_all_runs_are_found(times, most):
    rng = random.Random(times)
    texts = [random_words(rng) for _ in range(1500)]
    found = list(runs_of_texts([" ".join(t) for t in texts], 6, times, most))
    assert len(found) == len(texts)
    for words, (runs, rest) in zip(texts, found, strict=True):
        expected = plain_runs(words, 6, times)
        assert [tuple(r) for r in runs.tolist()] == expected
        assert rest == without_repeats(words, expected)


def test_long_texts():
    alike, turning = "word " * 100_000, "one two three " * 30_000 + "end"
    (one, rest), (three, other) = runs_of_texts([alike, turning])
    assert one.tolist() == [[0, 100_000, 1]] and rest == "word"
    assert three.tolist() == [[0, 90_000, 3]] and other == "one two three end"


def test_odd_rows_and_repeats(spark):
    texts = [None, "", " \n ", "a b", "a\ta a  a\na a", "Été été " * 5, prose(3, 400), "x " * 6]
    rows = documents(spark, texts).selectExpr("*", "1 as start", "'x' as runs")
    found = {r.doc_id: r for r in periodic_runs(rows.union(rows.where("doc_id = 8"))).collect()}
    assert [list(zip(found[i].start, found[i].length, found[i].period, strict=True)) for i in range(1, 9)] == [
        [], [], [], [], [(0, 6, 1)], [(0, 10, 2)], [], [(0, 6, 1)]]
    assert [found[i].collapsed for i in (1, 3, 4, 5, 6)] == ["", "", "a b", "a", "Été été"]
    assert run_report(documents(spark, [])).count() == 0


def test_report_names_the_longest_run(spark):
    rows = documents(spark, ["a a a a a a b " + "c d " * 4 + "e e e e e e e e", "nothing here"])
    first, second = run_report(rows).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 7, 8, 2, 4000)
    assert (second.n_runs, second.start, second.length, second.period, second.exponent_milli) == (0, None, None, None, None)


def test_few_periods_are_refused(spark):
    with pytest.raises(ValueError):
        periodic_runs(documents(spark, []), times=2)
