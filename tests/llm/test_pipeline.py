"""The stages work on each other's output, and clean documents come through."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import documents, prose


def test_planted_cases_go_and_clean_documents_stay(spark, tmp_path):
    item = prose(900, 30)
    clean = [prose(i, 80) for i in range(150)]
    insults = ["A quiet day. " + prose(2000 + i, 40) + ". You utter nitwit" for i in range(60)]  # made up for the test
    copies = [clean[0], clean[1] + " more"]
    leaks = [prose(5000, 400) + " " + item + " " + prose(5001, 400)]
    docs = documents(spark, [*clean, *insults, *copies, *leaks]).selectExpr(
        "doc_id", "text", "lang", "concat('s', doc_id % 4) as source", "n_chars", "'extra' as mix")
    labels = [(i, 1, int(i > 150)) for i in range(1, 211)]
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path))
    assert rows.columns == [*docs.columns, "shard", "slot"]
    kept = [r.doc_id for r in rows.collect()]
    assert len(kept) == len(set(kept)) and set(kept) <= set(range(1, 151))
    assert len(kept) >= 145


def test_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
