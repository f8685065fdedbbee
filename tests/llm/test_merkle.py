"""The audit finds exactly the records that were damaged on purpose."""

from __future__ import annotations

from regiocusto.llm.merkle import audit, hash_tree, levels_for, record_hashes

SCHEMA = "file string, offset long, record binary, note string"


def archive(spark, rows):
    return spark.createDataFrame([(f, o, r, "x") for (f, o), r in sorted(rows.items())], SCHEMA)


def test_damaged_records_are_located(spark):
    rows = {(f"f{f}", o): bytes([f, i % 256]) * 50 for f in range(3) for i, o in enumerate(range(0, 200_000, 700))}
    rows["f0", 700] = None
    damaged = dict(rows)  # damage made up for the test
    damaged["f0", 1400] = b"flipped"
    del damaged["f0", 199_500]
    damaged["f1", 10**9] = b"far behind the end"
    damaged["f2", 0], damaged["f2", 700] = damaged["f2", 700], damaged["f2", 0]
    damaged["new", 0] = b""
    found = audit(archive(spark, rows), archive(spark, damaged), stretch=4096, fanout=4)
    assert {(r.file, r.offset, r.problem) for r in found.collect()} == {
        ("f0", 1400, "changed"), ("f0", 199_500, "missing"), ("f1", 10**9, "added"), ("f2", 0, "changed"),
        ("f2", 700, "changed"), ("new", 0, "added")}


def test_equal_replicas_have_equal_roots(spark):
    rows = archive(spark, {("a", i * 500): b"r%d" % i for i in range(400)})
    leaves = record_hashes(rows)
    levels = levels_for(leaves, 1024, 4)
    roots = [hash_tree(x, levels, 1024, 4).where(f"level = {levels - 1}").collect() for x in (leaves, record_hashes(rows.repartition(7)))]
    assert len(roots[0]) == 1 and roots[0] == roots[1]
    assert audit(rows, rows.repartition(3)).count() == 0
    assert audit(rows.limit(0), rows.limit(0)).count() == 0


def test_repeated_record_is_a_change(spark):
    rows = archive(spark, {("a", 0): b"one", ("a", 9): b"two"})
    found = audit(rows, rows.union(rows.where("offset = 9"))).collect()
    assert [(r.offset, r.problem) for r in found] == [(9, "changed")]
