"""Quality scores on held-out documents and odd tables."""

import numpy as np

from learnlog.llm import quality
from learnlog.llm.samples import fold
from tests.llm.conftest import table


def test_held_out_accuracy(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit(docs, labels.where(fold("doc_id", 3) != 1))
    held = quality.score(docs.join(labels.where(fold("doc_id", 3) == 1), "doc_id"), model).select("quality", "quality_score").collect()
    assert len(held) > 50 and np.mean([(r.quality_score >= 0.5) == r.quality for r in held]) > 0.9


def test_long_words_count_whole():
    start = "漢字" * 40
    first, second = (quality.features(np.frombuffer(quality.describe(start + end), np.uint64).reshape(-1, 2)) for end in ("漢字", "12!?"))
    assert not np.array_equal(first, second)


def test_odd_texts_and_labels(spark):
    texts = ["good words here"] * 12 + ["BAD!!! $$$ 99"] * 12 + [None, "", " ", "x" * 300_000]
    docs = table(spark, texts, quality_score=["clash"] * len(texts))
    label = lambda rows: spark.createDataFrame(rows, "doc_id long, quality int")
    both = label([(i, int(i < 12)) for i in range(24)] + [(24, None), (99, 1)])
    found = {r.doc_id: r.quality_score for r in quality.score(docs, quality.fit(docs, both)).collect()}
    assert len(found) == len(texts) and all(0 <= s <= 1 for s in found.values()) and found[0] > 0.5 > found[12]
    one = quality.score(docs, quality.fit(docs, label([(1, 1), (2, 1)]))).collect()
    none = quality.score(docs, quality.fit(docs, label([]))).collect()
    assert all(r.quality_score > 0.5 for r in one) and all(r.quality_score == 0.5 for r in none)
    assert quality.score(docs.limit(0), quality.fit(docs.limit(0), both)).count() == 0
