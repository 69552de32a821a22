import pytest

from tests.conftest import data_dir, scratch_dir, spark


@pytest.fixture(scope="session")
def corpus(spark, data_dir):
    """The small document table with odd rows: nulls, repeated rows, repeated texts."""
    return spark.read.parquet(f"{data_dir}/odd/documents.parquet")


def table(spark, texts, **more):
    """Made-up documents with the given texts, numbered from 0."""
    rows = [(i, t, *[v[i] for v in more.values()]) for i, t in enumerate(texts)]
    kinds = "".join(f", {k} string" for k in more)
    return spark.createDataFrame(rows, f"doc_id long, text string{kinds}")
