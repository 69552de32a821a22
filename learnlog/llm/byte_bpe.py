"""Byte-level BPE: encoding texts to ids, and ids back to bytes.

The tokenizers library runs the merges; it works on characters, so every byte
stands for one printable character on the way in and is mapped back on the way
out. Vocabularies come as rank files: a token and its rank on each line.
"""

import base64
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.llm.piece_cache import PieceCache, read_bytes, slices, worker_cache

# Contractions, words, numbers and signs with the space before them, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode white space. No match of the pattern goes on from another character to
# white space, so a text may be cut there.
WHITE = "\t-\r \x85\xa0  -     　"
CHUNK = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+$")
_tables: dict[int, list[bytes]] = {}


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it is
    printable Latin-1, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(free)) for b in range(256)]


def read_ranks(data: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


def build_tokenizer(ranks: dict[bytes, int]):
    """A tokenizer that merges the pair with the lowest joint rank first, however
    the pair is cut, and takes a match that is itself a token whole."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    letters = byte_characters()
    spelled = {token: "".join(letters[b] for b in token) for token in ranks}
    merges = [(spelled[token[:i]], spelled[token[i:]])
              for token in sorted(ranks, key=ranks.get) for i in range(len(token) - 1, 0, -1)
              if token[:i] in ranks and token[i:] in ranks]
    tokenizer = Tokenizer(models.BPE({spelled[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


def token_table(version: int, data: bytes) -> list[bytes]:
    """The bytes of every id."""
    if version not in _tables:
        ranks = read_ranks(data)
        table = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            table[rank] = token
        _tables[version] = table
    return _tables[version]


def encode(docs: DataFrame, ranks_path: str, text: str = "text", offsets: bool = False) -> DataFrame:
    """`docs` with the columns n_tokens and ids (little-endian unsigned 32-bit
    integers) of each whole text, replacing columns of these names.

    A null text counts as an empty one: no tokens and empty ids. Names of special
    tokens inside a text are ordinary text. With `offsets`, the column starts says at
    which character of the text each token starts.
    """
    data = read_bytes(ranks_path)
    shared = docs.sparkSession.sparkContext.broadcast(data)
    version = hash(data)

    def encoder():
        tokenizer = build_tokenizer(read_ranks(shared.value))
        return PieceCache(lambda chunks: [
            np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)])

    def run(batches):
        cache = worker_cache(("byte-level ids", version), encoder)
        for batch in batches:
            for part, texts in slices(batch, text):
                ids = [b"".join(found) for found in cache.encode([CHUNK.findall(t) for t in texts])]
                more = [pa.array([_starts(x, token_table(version, shared.value)) for x in ids], pa.list_(pa.int32()))] if offsets else []
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), *more],
                    [*part.schema.names, "n_tokens", "ids", *["starts"][:len(more)]])

    kept = docs.drop("n_tokens", "ids", *["starts"][:offsets])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{fields}, n_tokens long, ids binary{', starts array<int>' if offsets else ''}")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """`encoded` with the column `decoded`, the bytes that its ids stand for.

    A character may be split over several ids, so bytes are joined before anyone
    reads them as text; `decoded_text` does that, with U+FFFD for characters that
    a cut has left incomplete. Null ids give null.
    """
    data = read_bytes(ranks_path)
    shared = encoded.sparkSession.sparkContext.broadcast(data)
    version = hash(data)

    def run(batches):
        of = token_table(version, shared.value).__getitem__
        for batch in batches:
            ids = batch.column("ids").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([None if x is None else b"".join(map(of, np.frombuffer(x, "<u4").tolist())) for x in ids], pa.binary())],
                [*batch.schema.names, "decoded"])

    kept = encoded.drop("decoded")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{fields}, decoded binary")


def decoded_text(decoded="decoded"):
    """The decoded bytes as text."""
    return F.make_valid_utf8(F.col(decoded).cast("string"))


def token_starts(ids: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Where each token of a text starts, in characters. A token that continues a
    character split over several tokens starts at that character."""
    return _starts(ids, {rank: token for token, rank in ranks.items()})


def _starts(ids: bytes, names: dict[int, bytes] | list[bytes]) -> list[int]:
    tokens = [names[i] for i in np.frombuffer(ids, "<u4").tolist()]
    leads = (np.frombuffer(b"".join(tokens), np.uint8) & 0xC0) != 0x80
    begins = np.cumsum([0, *map(len, tokens)])[:-1]
    return (np.cumsum(leads)[begins] - 1).tolist() if tokens else []
