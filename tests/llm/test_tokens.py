"""Token counts, token files and byte-level ids against the tokenizer libraries."""

import os

import numpy as np
import pytest

from learnlog.llm import byte_bpe, token_counts, token_files
from learnlog.llm.piece_cache import PieceCache, read_bytes, worker_cache
from tests.llm.conftest import table

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " ", "   ", "a  b ", "\n\n x\t\t y", "▁a ▁", "x" * 3000, "<s> </s> <|endoftext|>", "It's 12 o'clock...", "naïve café 漢字 한국 😀 ́",
       "a\x00b \x1c", "　wide 　 space", "tree. Tree, tree.", "word " * 4000, "tree. Tree, tree."]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    """Odd texts, then the documents of the corpus under further ids."""
    return table(spark, ODD).union(corpus.selectExpr("doc_id + 1000", "text")).repartition(5)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_counts_equal_the_library(docs):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    texts = by_id(docs)
    for key, row in by_id(token_counts.count_tokens(docs, f"{FOLDER}/piece_bpe_32k.model")).items():
        text = texts[key].text or ""
        assert (row.n_tokens, row.n_bytes) == (len(model.encode(text)), len(text.encode())), text[:80]


def test_cache_stays_bounded_and_right():
    seen = []
    cache = PieceCache(lambda pieces: [seen.append(p) or len(p) for p in pieces], {"the": 3}, max_bytes=20_000)
    for i in range(300):
        words = ["the", "often", f"once {i}", "x" * 200]
        assert [list(n) for n in cache.encode([words])] == [[len(w) for w in words]]
        assert len(cache._known) + len(cache._before) < 140
    assert "the" not in seen and seen.count("often") == 1 and seen.count("x" * 200) == 300


def test_a_worker_keeps_the_cache_of_one_job():
    first = worker_cache("a", lambda: PieceCache(list))
    assert worker_cache("a", lambda: PieceCache(list)) is first
    worker_cache("b", lambda: PieceCache(list))
    assert worker_cache("a", lambda: PieceCache(list)) is not first


def test_files_hold_the_library_ids_in_order(spark, docs, scratch_dir):
    tokenizer = token_files._load(read_bytes(f"{FOLDER}/word_bpe_49k.json"))
    token_files.write_token_files(docs, f"{scratch_dir}/files", f"{FOLDER}/word_bpe_49k.json", 2)
    texts, found = by_id(docs), by_id(token_files.read_token_files(spark, f"{scratch_dir}/files"))
    assert sorted(found) == sorted(texts)
    start = 0
    for key in sorted(found):
        want = tokenizer.encode(texts[key].text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(found[key].ids, "<u4").tolist() == want
        assert (found[key].start, found[key].n_tokens) == (start, len(want))
        start += len(want)


@pytest.mark.parametrize("bits", [1, 5, 16, 17, 24, 31])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (token_files.unpack(packed, bits, 0, 1001) == ids).all()
    assert (token_files.unpack(packed, bits, 333, 778) == ids[333:778]).all()


def test_byte_ids_equal_the_library_and_decode_to_the_text(docs):
    import tiktoken

    path = f"{FOLDER}/byte_bpe_multi_50k.tiktoken"
    ranks = byte_bpe.read_ranks(read_bytes(path))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.decode(byte_bpe.encode(docs, path), path).collect():
        text = row.text or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text), text[:80]
        assert bytes(row.decoded) == text.encode()
        assert row.n_tokens == len(row.ids) // 4


def test_token_starts_of_split_characters():
    ranks = {bytes([b]): b for b in range(256)}
    assert byte_bpe.token_starts(np.array(list("aé😀".encode()), "<u4").tobytes(), ranks) == [0, 1, 1, 2, 2, 2, 2]


def test_offsets_and_ids_cut_inside_a_character(spark, docs):
    path = f"{FOLDER}/byte_bpe_multi_50k.tiktoken"
    ranks = byte_bpe.read_ranks(read_bytes(path))
    for row in byte_bpe.encode(docs.where("doc_id < 1100"), path, offsets=True).collect():
        assert row.starts == byte_bpe.token_starts(row.ids, ranks)
    # The first three of four bytes of a character, one id each.
    cut = np.array([ranks[bytes([b])] for b in b"a" + "😀".encode()[:3]], "<u4").tobytes()
    decoded = byte_bpe.decode(spark.createDataFrame([(bytearray(cut),)], "ids binary"), path)
    assert decoded.select(byte_bpe.decoded_text()).first()[0] == "a\ufffd"


def test_empty_tables(spark, docs, scratch_dir):
    none = docs.limit(0)
    assert token_counts.count_tokens(none, f"{FOLDER}/piece_bpe_32k.model").count() == 0
    token_files.write_token_files(none, f"{scratch_dir}/none", f"{FOLDER}/word_bpe_49k.json", 2)
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0
    assert byte_bpe.encode(none, f"{FOLDER}/byte_bpe_multi_50k.tiktoken").count() == 0
