"""Encoding texts piece by piece through a bounded cache.

A tokenizer that never merges across white space gives a text the same tokens
as its pieces one after another. Natural text repeats its pieces, so a worker
that remembers what it has encoded calls the tokenizer for new pieces only.
"""

from collections.abc import Callable, Iterable
from itertools import chain
from sys import getsizeof

# Longer pieces are encoded each time they occur, so an entry stays small.
LONGEST_KEPT = 128
# What a worker's cache may take up, and what an entry takes besides its piece and value.
MAX_BYTES = 96_000_000
ENTRY_BYTES = 100
_held: dict = {}


def worker_cache(key, make: Callable[[], "PieceCache"]) -> "PieceCache":
    """This worker's cache for `key`. A worker runs tasks of many jobs; it drops the
    cache of the job before when another job needs one."""
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


class PieceCache:
    """Maps a piece to what `encode_many` returns for it.

    `frequent` entries are always kept. The others take up `max_bytes` at most: when
    half of that is full, only entries that are used again before it fills up once
    more stay, so common pieces do.
    """

    def __init__(self, encode_many: Callable[[list[str]], Iterable], frequent: dict | None = None,
                 max_bytes: int = MAX_BYTES):
        self._encode_many = encode_many
        self._frequent = frequent or {}
        self._known, self._before = dict(self._frequent), {}
        self._size, self._half = 0, max_bytes // 2

    def encode(self, texts: list[list[str]]) -> Iterable[Iterable]:
        """The encoded pieces of each text, given as its list of pieces."""
        if self._size > self._half:
            self._known, self._before, self._size = dict(self._frequent), self._known, 0
        missing = list(set(chain.from_iterable(texts)).difference(self._known))
        if self._before:
            again = {p: self._before[p] for p in missing if p in self._before}
            self._add(again)
            missing = [p for p in missing if p not in again]
        self._add(dict(zip(missing, self._encode_many(missing))))
        for pieces in texts:
            yield map(self._known.__getitem__, pieces)
        for piece in missing:
            if len(piece) > LONGEST_KEPT:
                self._size -= getsizeof(piece) + getsizeof(self._known.pop(piece)) + ENTRY_BYTES

    def _add(self, entries: dict) -> None:
        self._known.update(entries)
        self._size += sum(map(getsizeof, entries)) + sum(map(getsizeof, entries.values())) + ENTRY_BYTES * len(entries)


def slices(batch, column: str, max_bytes: int = 4_000_000):
    """Cut an Arrow batch into slices of about `max_bytes` of text; yields each
    slice with its texts, null as an empty text."""
    import pyarrow.compute as pc

    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > max_bytes:
            part = batch.slice(start, i - start)
            yield part, [t or "" for t in part.column(column).to_pylist()]
            start, total = i, 0
        total += size
    if start < len(sizes):
        part = batch.slice(start)
        yield part, [t or "" for t in part.column(column).to_pylist()]


def read_bytes(path: str) -> bytes:
    """A tokenizer file, read where the job is planned and shipped with the tasks."""
    with open(path, "rb") as f:
        return f.read()
