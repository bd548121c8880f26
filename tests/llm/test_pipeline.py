"""Stages of the corpus pipeline on rows whose ids repeat or are missing."""

import corpus_pipeline


def test_one_row_of_each_group_is_kept_whatever_its_id(spark):
    first, second, third = (" ".join(f"{w}{i}" for i in range(60)) for w in ("river", "stone", "light"))
    rows = [(5, first), (5, first), (3, first), (None, first), (None, second), (None, second), (7, third), (7, "quite another text of its own")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.distinct_documents(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, first), (None, second), *rows[6:]], key=str)
