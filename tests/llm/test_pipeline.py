"""The corpus pipeline on the smallest tables."""

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, sf0001):
    docs = first = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf0001).cache()
        assert left.schema.simpleString() == first.schema.simpleString(), name
        assert 0 < left.count() <= docs.count()
        docs = left
    packed = corpus_pipeline.run(spark, sf0001)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
