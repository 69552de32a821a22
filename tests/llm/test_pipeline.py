"""The corpus pipeline and each of its stages."""

import corpus_pipeline


def test_whole_run(spark, data_dir):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "near duplicates", "personal data", "mixing", "token ids"]
    found = corpus_pipeline.run(spark, f"{data_dir}/odd")
    assert found.columns == ["doc_id", "source", "n_tokens", "ids"]
    rows = found.collect()
    assert rows and all(r.n_tokens * 4 == len(r.ids) for r in rows)


def test_stages_on_an_empty_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, f"{data_dir}/odd")
        assert found.count() == 0
        if name != "token ids":
            assert found.columns == docs.columns
