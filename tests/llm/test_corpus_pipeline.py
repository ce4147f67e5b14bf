"""The corpus pipeline on small tables that the tests make up."""

import pytest

pytest.importorskip("numpy")

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def test_unlabelled_documents_with_letters_stay_in_the_corpus(spark):
    texts = [None, "", " \n", "a", "É", "!!!", "some words"]
    docs = spark.createDataFrame([(i, t, None, "web") for i, t in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.keep_languages(spark, docs, "").select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == [i for i, t in enumerate(texts) if any(c.isalpha() for c in t or "")]


def test_repeated_rows_and_rows_without_an_id_enter_the_corpus_once(spark, tmp_path):
    texts = [" ".join(f"word{i}-{k}" for k in range(20)) for i in range(30)]
    rows = [(None if i % 3 == 0 else i, t, "en", "web", 0.25, 7) for i, t in enumerate(texts)]
    # The last two columns are named like some that the stages work with.
    schema = f"{SCHEMA}, score double, copy int"
    spark.createDataFrame(rows * 2 + [(99, texts[1], "en", "web", 0.25, 7)], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    corpus = corpus_pipeline.run(spark, str(tmp_path))
    assert corpus.columns == ["doc_id", "text", "lang", "source", "score", "copy", "corpus_copy"]
    assert sorted(map(tuple, corpus.collect()), key=lambda r: r[1]) == sorted(((*r, 1) for r in rows), key=lambda r: r[1])
