"""Language labels for spans of mixed-language text.

The script of a word narrows its candidate languages, character trigrams score the word in each
of them, and a Viterbi path over the words, which pays a penalty for every switch, cuts the text into spans.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.grouping import bounded_sample, with_columns_from

# First code points of Unicode script ranges; a range reaches to the next entry.
SCRIPTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew", 0x0600: "Arabic",
    0x0900: "Devanagari", 0x0980: "Bengali", 0x0A00: "Gurmukhi", 0x0A80: "Gujarati", 0x0B00: "Oriya",
    0x0B80: "Tamil", 0x0C00: "Telugu", 0x0C80: "Kannada", 0x0D00: "Malayalam", 0x0D80: "Sinhala", 0x0E00: "Thai",
    0x0E80: "Lao", 0x0F00: "Tibetan", 0x1000: "Myanmar", 0x10A0: "Georgian", 0x1100: "Hangul", 0x1200: "Ethiopic",
    0x1E00: "Latin", 0x1F00: "Greek", 0x2000: "Latin", 0x2E80: "Han", 0x3040: "Kana", 0x3100: "Han",
    0xA000: "Other", 0xAC00: "Hangul", 0xD7B0: "Other", 0xF900: "Han", 0xFB00: "Latin", 0xFB1D: "Hebrew",
    0xFB50: "Arabic", 0xFE70: "Arabic", 0xFF00: "Latin", 0xFF66: "Kana", 0x10000: "Other", 0x20000: "Han",
}
_NAMES = sorted(set(SCRIPTS.values()))
_STARTS = np.array(sorted(SCRIPTS))
_SCRIPT_OF_RANGE = np.array([_NAMES.index(SCRIPTS[s]) for s in sorted(SCRIPTS)])
BUCKETS = 1 << 17  # hashed trigrams
BLOCK_CHARS = 1 << 20  # characters handled at once
PIECE_LETTERS = 1 << 18  # letters whose scores are held at once
_tables: list[np.ndarray] = []


def _letter_tables() -> list[np.ndarray]:
    """Per code point: whether it is a letter, and its small form where that is one code point too (else itself)."""
    if not _tables:
        small = (chr(i).lower() for i in range(0x110000))
        _tables.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
        _tables.append(np.fromiter((ord(x) if len(x) == 1 else i for i, x in enumerate(small)), np.uint32, 0x110000))
    return _tables


@dataclass
class Words:
    """The words (runs of letters) of several texts."""
    bucket: np.ndarray   # trigram bucket of every letter
    letter: np.ndarray   # position of every letter in the joined texts
    first: np.ndarray    # per word: index of its first letter among the letters
    start: np.ndarray    # per word: position in the joined texts
    size: np.ndarray     # per word: number of letters
    script: np.ndarray   # per word
    counts: np.ndarray   # words per text
    offset: np.ndarray   # per text: position in the joined texts


def find_words(texts: list[str]) -> Words:
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    offset = np.r_[0, np.cumsum(lengths)]
    joined = "\n".join(texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter, small = _letter_tables()
    letters, points = is_letter[points], small[points]
    padded = np.r_[np.uint32(0), np.where(letters, points, 0).astype(np.uint32), np.uint32(0)]
    at = np.flatnonzero(letters)
    mixed = padded[at] * np.uint32(0x9E3779B1) ^ padded[at + 1] * np.uint32(0x85EBCA77) ^ padded[at + 2] * np.uint32(0xC2B2AE3D)
    bucket = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(32 - 17)
    first = np.flatnonzero(np.r_[True, np.diff(at) > 1]) if len(at) else np.zeros(0, np.int64)
    start = at[first]
    script = _SCRIPT_OF_RANGE[np.searchsorted(_STARTS, points[start], "right") - 1]
    counts = np.diff(np.searchsorted(start, offset))
    return Words(bucket, at, first, start, np.diff(np.r_[first, len(at)]), script, counts, offset[:-1])


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # BUCKETS x languages: log probability of a trigram, less its mean over the languages
    allowed: np.ndarray  # scripts x languages
    switch_penalty: float

    def word_scores(self, words: Words) -> np.ndarray:
        if not len(words.first):
            return np.zeros((0, len(self.languages)), np.float32)
        ends = np.r_[words.first[1:], len(words.bucket)]
        cuts = np.unique(np.r_[0, np.searchsorted(ends, np.arange(PIECE_LETTERS, len(words.bucket), PIECE_LETTERS)), len(ends)])
        scores = np.concatenate([
            np.add.reduceat(self.weights[words.bucket[words.first[a]:ends[b - 1]]], words.first[a:b] - words.first[a], axis=0)
            for a, b in zip(cuts, cuts[1:])])
        usable = self.allowed[words.script]
        return np.where(usable | ~usable.any(1, keepdims=True), scores, np.float32(-1e4))

    def best_path(self, scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Language index of every word; all texts advance together, the longest first."""
        label = np.zeros(len(scores), np.int64)
        starts = np.r_[0, np.cumsum(counts)[:-1]]
        order = np.argsort(-counts, kind="stable")
        first, falling = starts[order], -counts[order]
        came_from = np.zeros(scores.shape, np.uint8 if scores.shape[1] < 256 else np.int32)
        keep = np.arange(scores.shape[1])
        total = np.zeros((len(counts), scores.shape[1]), np.float32)
        steps = int(counts.max(initial=0))
        active = np.searchsorted(falling, -np.arange(steps), "left")  # texts with more words than the step
        for step in range(steps):
            n = active[step]
            now = total[:n]
            best = now.argmax(1)
            switched = now[np.arange(n), best][:, None] - self.switch_penalty
            row = first[:n] + step
            came_from[row] = np.where(now >= switched, keep, best[:, None])
            total[:n] = np.maximum(now, switched) + scores[row]
        state = total.argmax(1)
        for step in range(steps - 1, -1, -1):
            n = active[step]
            row = first[:n] + step
            label[row] = state[:n]
            state[:n] = came_from[row, state[:n]]
        return label


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", max_texts: int = 20_000,
                  switch_penalty: float = 12.0) -> LanguageModel:
    """Learn trigram weights and scripts from at most about ``max_texts`` rows with a language.

    Counting is done in Spark; what reaches the driver is bounded by the number of trigram buckets
    times languages.  Equal texts of one language count once.
    """
    known = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"))
    chosen = bounded_sample(known, F.col("text"), max_texts).dropDuplicates(["text", "lang"])

    def count(batches):
        import pandas as pd
        for batch in batches:
            for name, group in batch.groupby("lang"):
                texts, size, part = list(group["text"]), 0, []
                for i, value in enumerate(texts):
                    part.append(value)
                    size += len(value)
                    if size > BLOCK_CHARS or i == len(texts) - 1:
                        words = find_words(part)
                        grams = np.bincount(words.bucket, minlength=BUCKETS)
                        scripts = np.bincount(words.script, weights=words.size, minlength=len(_NAMES)).astype(np.int64)
                        both = np.r_[grams, scripts]
                        hit = np.flatnonzero(both)
                        yield pd.DataFrame({"lang": name, "bucket": hit, "n": both[hit]})
                        size, part = 0, []

    counts = (chosen.mapInPandas(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + len(_NAMES), len(languages)))
    table[counts["bucket"], counts["lang"].map({x: i for i, x in enumerate(languages)}).astype(int)] = counts["n"]
    grams, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    logs = np.log(grams / grams.sum(0)) if languages else grams
    weights = (logs - logs.mean(1, keepdims=True)).astype(np.float32) if languages else grams.astype(np.float32)
    return LanguageModel(languages, weights, scripts >= 0.01 * scripts.sum(0), switch_penalty)


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text", drop_text: bool = True) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` to every row.

    ``spans`` lists (start, length, lang) in code points, from the first to the last letter of each
    span.  ``lang_pred`` is the language with the most letters (ties: the first by name) and ``score``
    its share of all letters.  Texts that are NULL or have no letter get ``und``, 0 and no spans.  If the
    model knows no language, a text with letters gets ``und``, 0 and one span whose language is NULL.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by trigram buckets times languages

    def start():
        fitted = shared.value

        def of_batch(texts: list) -> list:
            made, part, size = [], [], 0
            for i, value in enumerate(texts):
                part.append(value or "")
                size += len(part[-1])
                if size > BLOCK_CHARS or i == len(texts) - 1:
                    made += _label(fitted, part)
                    part, size = [], 0
            return [[m[0] for m in made], [m[1] for m in made], [m[2] for m in made]]

        return of_batch

    schema = "lang_pred string, score double, spans array<struct<start:int,length:int,lang:string>>"
    return with_columns_from(docs, text, schema, start, drop_text)


def _label(model: LanguageModel, texts: list[str]) -> list[tuple[str, float, list[dict]]]:
    words = find_words(texts)
    if not model.languages:
        made = []
        for count, end, offset in zip(words.counts.tolist(), np.cumsum(words.counts).tolist(), words.offset.tolist()):
            spans = []
            if count:
                begin, last = int(words.start[end - count]), int(words.start[end - 1] + words.size[end - 1])
                spans.append({"start": begin - offset, "length": last - begin, "lang": None})
            made.append(("und", 0.0, spans))
        return made
    labels = model.best_path(model.word_scores(words), words.counts)
    owner = np.repeat(np.arange(len(texts)), words.counts)
    letters = np.zeros((len(texts), len(model.languages)))
    np.add.at(letters, (owner, labels), words.size)
    total = letters.sum(1)
    best = letters.argmax(1)
    spans: list[list[dict]] = [[] for _ in texts]
    if len(labels):
        begin = np.flatnonzero(np.r_[True, (labels[1:] != labels[:-1]) | (owner[1:] != owner[:-1])])
        end = np.r_[begin[1:], len(labels)] - 1
        where = words.start[begin] - words.offset[owner[begin]]
        length = words.start[end] + words.size[end] - words.start[begin]
        for text, at, size, lang in zip(owner[begin].tolist(), where.tolist(), length.tolist(), labels[begin].tolist()):
            spans[text].append({"start": at, "length": size, "lang": model.languages[lang]})
    return [(model.languages[b], float(letters[i, b] / t), spans[i]) if t else ("und", 0.0, [])
            for i, (b, t) in enumerate(zip(best.tolist(), total.tolist()))]
