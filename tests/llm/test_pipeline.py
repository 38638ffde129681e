"""The corpus pipeline on the smallest and the odd tables."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_the_columns_of_documents(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    docs = given = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir)
        assert docs.columns == given.columns
        assert 0 < docs.count()
    final = corpus_pipeline.token_ids(spark, docs, data_dir)
    assert final.filter("n_tokens > 0").count() == docs.count()


def test_one_of_two_copies_with_a_rewritten_passage_stays(spark):
    words = [f"w{i}" for i in range(500)]
    copy = words[:200] + [f"x{i}" for i in range(45)] + words[245:]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy)), (3, "another text")], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()) == [1, 3]
