"""The whole pipeline over the smallest tables."""

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        sizes.append(docs.count())
    assert sizes[0] >= sizes[1] > sizes[2] > sizes[3] == sizes[4]
    assert docs.where("text like '%AKIA%'").count() == 0
    assert corpus_pipeline.run(spark, folder).count() == sizes[5]
