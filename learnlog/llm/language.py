"""Language of texts, and of the spans of mixed-language texts.

Each word gets a score for every language from its letter trigrams; only
languages written in the word's script compete. A Viterbi path over the words,
with a penalty for each change of language, labels them, and the language with
the most letters on the path is the text's.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlog.llm.piece_cache import PieceCache, slices, worker_cache
from learnlog.llm.samples import sample_of_each

# First and last code point of the letters of each script.
SCRIPTS = (
    ("latin", 0x41, 0x24F), ("greek", 0x370, 0x3FF), ("cyrillic", 0x400, 0x52F), ("armenian", 0x530, 0x58F), ("hebrew", 0x590, 0x5FF),
    ("arabic", 0x600, 0x77F), ("devanagari", 0x900, 0x97F), ("bengali", 0x980, 0x9FF), ("tamil", 0xB80, 0xBFF), ("thai", 0xE00, 0xE7F),
    ("georgian", 0x10A0, 0x10FF), ("latin", 0x1E00, 0x1EFF), ("kana", 0x3040, 0x30FF), ("han", 0x3400, 0x9FFF), ("hangul", 0xAC00, 0xD7AF),
)
UNKNOWN = "und"

# Bounds on the texts that a model learns from and on the trigrams it keeps, for each language.
TRAINING_TEXTS = 1_000
TRIGRAMS = 50_000
SWITCH_PENALTY = 12.0
# What a language not written in a word's script loses on that word.
OTHER_SCRIPT = 20.0


def script_of(letter: str) -> str:
    return next((name for name, first, last in SCRIPTS if first <= ord(letter) <= last), "other")


def trigrams(word: str) -> list[str]:
    """The trigrams of a word's letters in lower case, with its ends marked."""
    letters = word.lower()
    if not letters.isalpha():
        letters = "".join(filter(str.isalpha, letters))
    padded = f"^{letters}$"
    return [padded[i: i + 3] for i in range(len(padded) - 2)] if letters else []


@dataclass
class LanguageModel:
    """Log probabilities of trigrams: a row of `scores` for each of `grams`, a column for
    each language; `scripts` holds the scripts that each language is written in."""
    languages: list[str]
    grams: dict[str, int]
    scores: np.ndarray
    unseen: np.ndarray
    scripts: list[set[str]]

    def words(self, words: list[str]) -> list[bytes]:
        """For each word the number of its letters and its score for each language, as floats."""
        unseen = len(self.grams)
        table = np.vstack([self.scores, self.unseen, np.zeros(len(self.languages))])
        lost = {s: np.array([0 if s in own else OTHER_SCRIPT for own in self.scripts]) if any(s in own for own in self.scripts) else 0.0
                for s in {name for name, _, _ in SCRIPTS} | {"other"}}
        starts, letters, flat, others = [], [], [], []
        for i, found in enumerate(map(trigrams, words)):
            starts.append(len(flat))
            letters.append(len(found))
            # A word without letters takes the table's last row, which is zero.
            flat.extend([self.grams.get(g, unseen) for g in found] or [unseen + 1])
            if found and not "a" <= found[0][1] <= "z":
                others.append((i, script_of(found[0][1])))
        if not words:
            return []
        scores = np.add.reduceat(table[flat], starts, axis=0)
        plain = np.ones(len(words), bool)
        for i, script in others:
            plain[i] = False
            scores[i] -= lost[script]
        scores[plain & (np.array(letters) > 0)] -= lost["latin"]
        rows = np.column_stack([letters, scores - scores.max(axis=1, keepdims=True)]).astype(np.float32)
        return [row.tobytes() for row in rows]


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn every language of `lang` from about `texts` of its rows; null labels and texts
    are left out. Without any the model knows no language."""
    def count(batches):
        words, counts = {}, Counter()
        for batch in batches:
            for part, found in slices(batch, text):
                for label, t in zip(part.column(lang).to_pylist(), found):
                    words.setdefault(label, Counter()).update(t.split())
        for label, seen in words.items():
            for word, n in seen.items():
                for gram in trigrams(word):
                    counts[label, gram] += n
        yield pa.RecordBatch.from_pydict({"lang": pa.array([k[0] for k in counts], pa.string()), "gram": pa.array([k[1] for k in counts], pa.string()),
                                          "n": pa.array(counts.values(), pa.int64())})

    labelled = docs.select(key, text, F.col(lang).cast("string").alias(lang)).where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = (sample_of_each(labelled, key, lang, texts).select(text, lang).mapInArrow(count, "lang string, gram string, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    most_frequent = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    # At most TRIGRAMS rows for each language.
    rows = counts.withColumn("place", most_frequent).where(F.col("place") <= TRIGRAMS).orderBy("lang", "place").collect()
    if not rows:
        return LanguageModel([], {}, np.zeros((0, 0)), np.zeros(0), [])
    languages, grams = sorted({r.lang for r in rows}), {}
    for r in rows:
        grams.setdefault(r.gram, len(grams))
    table = np.full((len(grams), len(languages)), 0.5)
    scripts = [Counter() for _ in languages]
    for r in rows:
        table[grams[r.gram], languages.index(r.lang)] += r.n
        scripts[languages.index(r.lang)][script_of(r.gram[1])] += r.n
    totals = table.sum(axis=0)
    return LanguageModel(languages, grams, np.log(table / totals), np.log(0.5 / totals),
                         [{s for s, n in c.items() if n >= 0.01 * c.total()} for c in scripts])


def path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of each word: the highest sum of scores (words x languages)
    less `penalty` for every change between neighbours."""
    best = int(scores.sum(axis=0).argmax())
    # Two stretches share one change, more need more changes: if no stretch gains more than
    # half of what a change costs, one language is best throughout.
    gains = np.vstack([np.zeros(scores.shape[1]), np.cumsum(scores - scores[:, [best]], axis=0, dtype=float)])
    if (gains - np.minimum.accumulate(gains, axis=0)).max() <= penalty / 2:
        return np.full(len(scores), best)
    current, cameby = scores[0].astype(float), np.empty(scores.shape, np.int16)
    stay = np.arange(scores.shape[1])
    for i in range(1, len(scores)):
        top = int(current.argmax())
        moved = current[top] - penalty > current
        cameby[i] = np.where(moved, top, stay)
        current = np.where(moved, current[top] - penalty, current) + scores[i]
    out = np.empty(len(scores), int)
    out[-1] = current.argmax()
    for i in range(len(scores) - 1, 0, -1):
        out[i - 1] = cameby[i, out[i]]
    return out


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """`docs` with the columns lang_pred, lang_score (the share of letters in words of that
    language, 0 to 1) and lang_spans, replacing columns of these names.

    lang_spans lists the stretches of one language: lang, first word, words. A text
    that is null or has no letter is `und` with score 0 and no spans, as is every text
    if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    version = shared.id if hasattr(shared, "id") else id(model)
    kept = docs.drop("lang_pred", "lang_score", "lang_spans")
    span = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("words", pa.int32())]))

    def label(words: np.ndarray, languages: list[str]):
        if not words[:, 0].any():
            return UNKNOWN, 0.0, []
        chosen = path(words[:, 1:])
        letters = np.bincount(chosen, words[:, 0], len(languages))
        cuts = [0, *(np.flatnonzero(np.diff(chosen)) + 1).tolist(), len(chosen)]
        return languages[letters.argmax()], float(letters.max() / letters.sum()), [
            {"lang": languages[chosen[a]], "first_word": a, "words": b - a} for a, b in zip(cuts, cuts[1:])]

    def run(batches):
        known = shared.value
        if not known.languages:
            for batch in batches:
                nothing = [pa.array([v] * batch.num_rows, t) for v, t in ((UNKNOWN, pa.string()), (0.0, pa.float64()), ([], span))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *nothing], [*batch.schema.names, "lang_pred", "lang_score", "lang_spans"])
            return
        cache, width = worker_cache(("languages", version, len(known.grams)), lambda: PieceCache(known.words)), len(known.languages) + 1
        for batch in batches:
            for part, texts in slices(batch, text):
                found = [label(np.frombuffer(b"".join(words), np.float32).reshape(-1, width), known.languages)
                         for words in cache.encode([t.split() for t in texts])]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()), pa.array([f[2] for f in found], span)],
                    [*part.schema.names, "lang_pred", "lang_score", "lang_spans"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema)
    return kept.mapInArrow(run, fields + "lang_pred string, lang_score double, lang_spans array<struct<lang:string,first_word:int,words:int>>")
