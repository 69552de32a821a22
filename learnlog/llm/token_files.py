"""Token ids of a corpus as bit-packed files in document order.

Every id takes the fewest bits that hold the largest id of the vocabulary. A
file is a sequence of blocks of whole documents; a block stores its documents'
ids and offsets, so one document is unpacked from its own bits without reading
those before it. Blocks are rows of Parquet files: Spark's writer commits them
on any store, and the key range of a block lets a reader skip the others.
"""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlog.llm.piece_cache import PieceCache, read_bytes, slices, worker_cache

# A block closes with the document that fills it.
BLOCK_IDS = 262_144

BLOCKS = ("shard int, shard_start long, first_doc long, last_doc long, n_ids long, bits int, "
          "doc_ids binary, doc_ends binary, packed binary")
# What a worker remembers of words: a corpus has far more of them than other pieces.
WORD_BYTES = 160_000_000


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Store each id in `bits` bits, lowest bit first, without gaps."""
    if bits % 8 == 0:
        return np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, : bits // 8]).tobytes()
    planes = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(planes.astype(np.uint8), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """The ids numbered start to end - 1, reading only the bytes that hold them."""
    first = start * bits // 8
    data = np.frombuffer(packed, np.uint8)[first: -(-end * bits // 8)]
    if bits % 8 == 0:
        wide = np.zeros((end - start, 4), np.uint8)
        wide[:, : bits // 8] = data.reshape(-1, bits // 8)
        return wide.view("<u4").ravel()
    skip = start * bits - first * 8
    planes = np.unpackbits(data, bitorder="little")[skip: skip + (end - start) * bits].reshape(-1, bits)
    return planes.astype(np.uint32) @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


def plain(text: str) -> str:
    """The text with spaces for ends of lines.

    The tokenizer lower-cases texts, so Latin ones are lower-cased first: fewer words
    differ then. Other letters are left to the tokenizer, which has its own rules for them.
    """
    try:
        text.encode("latin-1")
        text = text.lower()
    except UnicodeEncodeError:
        pass
    return text.replace("\n", " ")


def encode_words(texts: list[str], cache: PieceCache) -> list[np.ndarray]:
    """The ids of each text, put together from those of its words.

    Arrow finds the distinct words, so only these are looked up one by one."""
    words = pc.split_pattern(pa.array(map(plain, texts), pa.large_string()), " ")
    numbered = words.flatten().dictionary_encode()
    (known,) = map(list, cache.encode([numbered.dictionary.to_pylist()]))
    ids = np.frombuffer(b"".join(known), "<u4")
    sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
    at = numbered.indices.to_numpy()
    counts, firsts = sizes[at], (np.cumsum(sizes) - sizes)[at]
    ends = np.cumsum(counts)
    # The places in `ids` of every word of the texts, one after another.
    joined = ids[np.repeat(firsts - ends + counts, counts) + np.arange(counts.sum())]
    last = np.concatenate([[0], ends])[np.cumsum(pc.list_value_length(words).to_numpy())]
    return np.split(joined, last[:-1])


def word_cache(tokenizer) -> PieceCache:
    return PieceCache(lambda words: [
        np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)], max_bytes=WORD_BYTES)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      text: str = "text", key: str = "doc_id") -> None:
    """Encode every text, append `end_id`, and write the ids in ascending key order.

    The tokenizer must drop white space, as its words are encoded one by one. A
    null text counts as an empty one and gives the end id alone. The key is an
    integer and not null; rows with the same key stay together in any order.
    """
    definition = read_bytes(tokenizer_path)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    version = hash(definition)
    bits = max(_load(definition).get_vocab_size(True) - 1, end_id).bit_length()
    end = np.uint32(end_id).tobytes()

    def encode(batches):
        cache = worker_cache(("token files", version), lambda: word_cache(_load(shared.value)))
        shard, shard_start = TaskContext.get().partitionId(), 0
        keys, parts, held = [], [], 0

        def block():
            ids = np.frombuffer(b"".join(parts), "<u4")
            ends = np.cumsum([len(p) // 4 for p in parts], dtype="<i8")
            row = (shard, shard_start, keys[0], keys[-1], len(ids), bits, np.array(keys, "<i8").tobytes(), ends.tobytes(), pack(ids, bits))
            return pa.RecordBatch.from_pydict({f.name: pa.array([v], f.type) for f, v in zip(BLOCK_SCHEMA, row)}, BLOCK_SCHEMA)

        for batch in batches:
            for part, texts in slices(batch, text):
                for doc, found in zip(part.column(key).to_pylist(), encode_words(texts, cache)):
                    keys.append(doc)
                    parts.append(found.tobytes() + end)
                    held += len(parts[-1]) // 4
                    if held >= BLOCK_IDS:
                        yield block()
                        shard_start += held
                        keys, parts, held = [], [], 0
        if keys:
            yield block()

    (docs.select(F.col(key).cast("long").alias(key), text).repartitionByRange(key).sortWithinPartitions(key)
     .mapInArrow(encode, BLOCKS).write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each stored document: doc_id, start (ids of all documents
    before it), n_tokens and ids (little-endian unsigned 32-bit integers)."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row for each writing task, so the running sum and the broadcast stay small.
    shards = (blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
              .select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before")))
    placed = (blocks.join(F.broadcast(shards), "shard")
              .select((F.col("before") + F.col("shard_start")).alias("start"), "bits", "doc_ids", "doc_ends", "packed"))

    def documents(batches):
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                ends = np.frombuffer(row["doc_ends"], "<i8")
                starts = np.concatenate([[0], ends[:-1]])
                ids = unpack(row["packed"], row["bits"], 0, int(ends[-1])).astype("<u4", copy=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(row["doc_ids"], "<i8")), pa.array(starts + row["start"]), pa.array(ends - starts),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


BLOCK_SCHEMA = pa.schema([("shard", pa.int32()), ("shard_start", pa.int64()), ("first_doc", pa.int64()), ("last_doc", pa.int64()),
                          ("n_ids", pa.int64()), ("bits", pa.int32()), ("doc_ids", pa.binary()), ("doc_ends", pa.binary()),
                          ("packed", pa.binary())])


def _load(definition: bytes):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_buffer(definition)
