"""Token counts of whole texts under a sentencepiece vocabulary.

The vocabulary has no piece that joins a word with the space after it, so a
text has as many tokens as its space-led words together. Counting is a lookup in
two tiers on the map side: a broadcast table holds the lengths of the corpus's
most frequent words, and each worker remembers the other words it has encoded.
No word is ever shuffled.
"""

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.llm.piece_cache import PieceCache, read_bytes, slices, worker_cache

# Size of the broadcast table, and the share of a partition's words that makes a
# word a candidate for it: at most 1 / share candidates leave a partition.
FREQUENT_WORDS = 16_384
FREQUENT_SHARE = 1 / 20_000
MAX_COUNTED = 400_000

SPACE_LED = re.compile(" *[^ ]+| +$")


def words_of(text: str) -> list[str]:
    """The text's words, each without the one space (or the start) that leads it;
    further spaces before a word stay with it. U+2581 is the vocabulary's own
    sign for a space and means the same in a text."""
    if not text:
        return []
    text = text.replace("▁", " ")
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return [w[1:] for w in SPACE_LED.findall(" " + text)]
    return text.split(" ")


def frequent_words(docs: DataFrame, text: str = "text", limit: int = FREQUENT_WORDS) -> list[str]:
    """The most frequent words of all texts, at most `limit`.

    Every partition sums up its own texts to the few words that hold a fixed
    share of them, so what leaves a partition does not grow with it.
    """
    def heavy(batches):
        counts, total = Counter(), 0
        for batch in batches:
            for _, texts in slices(batch, text):
                for t in texts:
                    found = words_of(t)
                    total += len(found)
                    counts.update(found)
                if len(counts) > MAX_COUNTED:
                    counts = Counter({w: n for w, n in counts.items() if n > total * FREQUENT_SHARE / 2})
        kept = {w: n for w, n in counts.items() if n >= max(2, total * FREQUENT_SHARE) and len(w) <= 64}
        yield pa.RecordBatch.from_pydict({"word": pa.array(kept, pa.string()), "n": pa.array(kept.values(), pa.int64())})

    found = (docs.select(text).mapInArrow(heavy, "word string, n long")
             .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(limit))
    return [r.word for r in found.collect()]


def count_tokens(docs: DataFrame, model_path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row (key, n_bytes, n_tokens) for each row of `docs`.

    n_bytes is the UTF-8 size. A null text counts as an empty one, with 0 bytes
    and 0 tokens; repeated rows give repeated results; begin and end tokens are
    not counted, and names of special tokens inside a text are ordinary text.
    """
    model = read_bytes(model_path)
    common = frequent_words(docs, text)
    lengths = dict(zip(common, _lengths(model, common)))
    shared = docs.sparkSession.sparkContext.broadcast((model, lengths))
    version = hash((model, tuple(common)))

    def count(batches):
        held, frequent = shared.value
        cache = worker_cache(("token counts", version), lambda: PieceCache(lambda words: _lengths(held, words), frequent))
        for batch in batches:
            for part, texts in slices(batch, text):
                totals = [sum(n) for n in cache.encode([words_of(t) for t in texts])]
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(totals, pa.int64())],
                    [key, "n_bytes", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(count, f"`{key}` {kind}, n_bytes long, n_tokens long")


_models: dict[int, object] = {}


def _lengths(model: bytes, words: list[str]) -> list[int]:
    import sentencepiece

    if hash(model) not in _models:
        _models[hash(model)] = sentencepiece.SentencePieceProcessor(model_proto=model)
    # An empty word is a single space at the end of a text, a token of its own.
    return [len(ids) or 1 for ids in _models[hash(model)].encode(words, num_threads=1)] if words else []
