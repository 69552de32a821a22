"""Exact duplicates against a lasting index."""

import hashlib

from learnlog.llm.exact_dedup import deduplicate, new_documents, open_index
from tests.llm.conftest import table


def rows(found):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found.collect()}


def test_longest_then_smallest_id_stays(spark, scratch_dir):
    texts = ["a b", "ab", " a b ", "\ta\x0b b", None, "", " \n", "a b", "Ab", "x" * 300_000, "x " * 300_000]
    index = open_index(spark, f"{scratch_dir}/index", 4)
    found = deduplicate(table(spark, texts).withColumnRenamed("text", "body"), index, text="body")
    assert rows(found) == {
        0: (2, 4, False), 1: (2, 4, False), 2: (2, 4, True), 3: (2, 4, False),
        4: (6, 3, False), 5: (6, 3, False), 6: (6, 3, True), 7: (7, 1, True), 8: (8, 1, True), 9: (10, 2, False), 10: (10, 2, True)}
    digests = {r.doc_id: bytes(r.digest) for r in found.collect()}
    assert digests[0] == hashlib.sha256(b"ab").digest() and digests[4] == hashlib.sha256(b"").digest()


def test_later_batches_are_compared_with_the_index(spark, scratch_dir):
    index = open_index(spark, f"{scratch_dir}/index", 4)
    first = table(spark, ["one", "two", "two"])
    before = rows(deduplicate(first, index))
    later = spark.createDataFrame([(7, "t w o", "kept as it is"), (8, "three", None), (9, "three", None)], "doc_id long, text string, digest string")
    assert rows(deduplicate(later, index)) == {7: (1, 1, False), 8: (8, 2, True), 9: (8, 2, False)}
    # A batch that runs again finds its own documents in the index.
    assert rows(deduplicate(first, index)) == before
    again = new_documents(later, index).collect()
    assert [tuple(r) for r in again] == [(8, "three", None)]
    assert spark.table(index).count() == 3


def test_one_text_in_most_rows_and_repeated_rows(spark, scratch_dir):
    docs = table(spark, ["same"] * 500 + [f"text {i}" for i in range(300)])
    found = rows(deduplicate(docs.union(docs.where("doc_id = 0")), open_index(spark, f"{scratch_dir}/index", 4)))
    assert all(found[i] == (0, 501, i == 0) for i in range(500)) and all(found[i] == (i, 1, True) for i in range(500, 800))


def test_empty_table(spark, scratch_dir):
    assert rows(deduplicate(table(spark, []), open_index(spark, f"{scratch_dir}/index", 4))) == {}
