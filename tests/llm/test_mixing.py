"""The schedule keeps every source within one block of its share."""

from __future__ import annotations

import pytest

from regiocusto.llm.mixing import mix_sources, mixed_documents, schedule, source_mix, tempered_weights, turns_of
from tests.llm.rows import DOC


def corpus(spark, sizes):
    rows = [(i, f"text {i}", "en", s, 6) for s, n in sizes.items() for i in range(1000 * len(str(s)), 1000 * len(str(s)) + n)]
    return spark.createDataFrame(rows, DOC)


@pytest.mark.parametrize("weights", [{"a": 1.0}, {"a": 0.5, "b": 0.3, None: 0.2}, {"a": 0.97, "b": 0.01, "c": 0.02},
                                     {str(i): 1.0 + i % 3 for i in range(9)}])
def test_no_source_strays_a_block_from_its_share(spark, weights):
    turns = turns_of(weights, 100)
    period = sum(turns.values())
    plan = sorted(schedule(spark, turns).collect(), key=lambda r: r.turn)
    assert [r.turn for r in plan] == list(range(period))
    assert all(r.release <= r.turn < r.deadline for r in plan)
    done = dict.fromkeys(turns, 0)
    for t, r in enumerate(plan, 1):
        done[r.source] += 1
        assert all(abs(n - t * turns[s] / period) < 1 for s, n in done.items())


def test_mix_has_target_weights_and_keeps_every_row(spark):
    docs = corpus(spark, {"a": 300, "bb": 90, None: 60, "ccc": 5}).selectExpr("*", "0 as turn", "'x' as weight")
    rows = mix_sources(docs, {"a": 0.5, "bb": 0.3, None: 0.2, "absent": 1.0}, block=4, period=10).collect()
    assert len(rows) == 455 and len({r.doc.doc_id for r in rows}) == 455
    taken = [r for r in rows if r.mix.in_mix]
    assert {s: sum(r.doc.source == s for r in taken) for s in ("a", "bb", None, "ccc")} == {"a": 150, "bb": 90, None: 60, "ccc": 0}
    assert len({r.mix.position for r in rows if r.mix.turn is not None}) == 450
    for upto in range(20, 280, 20):
        part = sorted(taken, key=lambda r: r.mix.position)[:upto]
        assert abs(sum(r.doc.source == "a" for r in part) - upto * 0.5) <= 4


def test_weights_follow_one_rule_for_all_sizes():
    for sizes in ({"a": 900, None: 1}, {"a": 10**12, "b": 10**6, "c": 1}, {str(i): 7 for i in range(50)}):
        weights = tempered_weights(sizes)
        assert sum(weights.values()) == pytest.approx(1)
        assert all(weights[s] / weights[t] == pytest.approx((sizes[s] / sizes[t])**0.7) for s in sizes for t in sizes)


@pytest.mark.parametrize("sizes", [{"a": 300, "bb": 100, "ccc": 100, "dddd": 100}, {"a": 900, "bb": 100}, {"a": 400, "bb": 400, None: 5}])
def test_no_document_is_lost(spark, sizes):
    docs = corpus(spark, sizes)
    mixed = mixed_documents(docs)
    rows = mixed.collect()
    assert mixed.columns == docs.columns and sorted(rows) == sorted(docs.collect())
    assert mixed_documents(docs.limit(0)).count() == 0
    # The order of the files is that of the schedule.
    place = {r.doc.doc_id: r.mix.position for r in mix_sources(docs).collect()}
    assert [place[r.doc_id] for r in rows] == sorted(place.values())


@pytest.mark.parametrize("sizes", [{"a": 600, "bb": 350, "ccc": 350, "dddd": 350, None: 350}, {"a": 1180, "bb": 800, None: 20}])
def test_shares_hold_over_many_periods(spark, sizes):
    total, block = sum(sizes.values()), 4
    rows = mix_sources(corpus(spark, sizes), {s: n / total for s, n in sizes.items()}, block=block, period=10).collect()
    assert all(r.mix.in_mix for r in rows) and len({r.mix.position for r in rows}) == total
    done = dict.fromkeys(sizes, 0)
    for upto, r in enumerate(sorted(rows, key=lambda r: r.mix.position), 1):
        done[r.doc.source] += 1
        assert all(abs(n - upto * sizes[s] / total) <= block + 1 for s, n in done.items())


def test_registered_mix(spark, tmp_path):
    corpus(spark, {"a": 80, "bb": 40, None: 10}).write.parquet(str(tmp_path / "documents.parquet"))
    rows = source_mix(spark, str(tmp_path)).collect()
    assert len({r.doc_id for r in rows}) == len({r.position for r in rows}) == 130
    assert {r.source: round(r.weight, 3) for r in rows} == {s: round(w, 3) for s, w in tempered_weights({"a": 80, "bb": 40, None: 10}).items()}
    assert all(r.release <= r.turn < r.deadline for r in rows)
