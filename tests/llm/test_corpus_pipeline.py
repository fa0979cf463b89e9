"""The pipeline's stages on odd rows, made up for the test."""

from __future__ import annotations

import corpus_pipeline

COLUMNS = "doc_id int, text string, lang string, source string, n_chars int, score int, row string"


def test_stages_keep_columns_and_take_odd_rows(spark, small):
    rows = [
        (1, None, None, None, None, None, None),
        (2, "", "en", "s", 0, 1, "r"),
        (3, "copy of a short text", "en", "s", 20, 1, "r"),
        (4, "copy of a short text", "en", "s", 20, 1, "r"),
        (5, "mail me at a.b@example.com please", "en", "s", 33, 1, "r"),
        (5, "mail me at a.b@example.com please", "en", "s", 33, 1, "r"),
        (None, "no id here", "en", "s", 10, 1, "r"),
    ]
    for table in (rows, []):
        docs = spark.createDataFrame(table, COLUMNS)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, docs, small)
            assert found.columns == docs.columns
            docs = spark.createDataFrame(found.collect(), COLUMNS)
        kept = {r["doc_id"]: r["text"] for r in docs.collect()}
        if table:
            assert kept == {1: None, 2: "", 3: "copy of a short text", 5: "mail me at <EMAIL> please", None: "no id here"} and docs.count() == 5
        assert corpus_pipeline.STAGES[-1][1](spark, docs, small).count() == len(kept)


def test_a_text_stays_where_another_under_its_id_is_a_copy(spark, small):
    one, two, three = (" ".join(f"{word}{k}" for k in range(40)) for word in ("one", "two", "three"))
    docs = spark.createDataFrame([(1, one), (2, one), (2, two), (3, three), (4, three), (4, two)], "doc_id int, text string")
    kept = [r["text"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, small).collect()]
    assert sorted(kept) == sorted([one, two, three])


def test_run_over_a_folder(spark, small):
    result = corpus_pipeline.run(spark, small)
    n = spark.read.parquet(f"{small}/documents.parquet").count()
    assert 0.5 * n < result.count() < n and result.where("size(ids) <> n_tokens").isEmpty()
