"""Stages of the corpus pipeline on small invented rows."""

from __future__ import annotations

import corpus_pipeline


def test_one_row_of_each_group_stays(spark):
    one, two, three = ("one two three four five six", "red green blue black white grey", "a lone text of seven short words")
    # Invented rows: a batch loaded twice, copies without a doc_id, and a doc_id of two texts.
    rows = [(7, one), (7, one), (None, one), (5, one), (None, two), (None, two), (7, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert {(row.doc_id, row.text) for row in kept.collect()} == {(5, one), (None, two), (7, three)} and kept.count() == 3


def test_without_labels_every_document_stays(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    for name, rows in (("none", []), ("others", [(9, 1)])):
        spark.createDataFrame(rows, "doc_id long, quality int").write.parquet(str(tmp_path / name / "labels.parquet"))
        assert corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path / name)).count() == 2
