"""Toxicity from a weighted lexicon.

Texts are folded (lower case, look-alike letters and digits to plain letters), an Aho-Corasick
automaton finds lexicon entries, and the summed weights are set against the length of the text.
Entries are whole words or word beginnings; of overlapping matches the longest counts, so a longer
exception phrase hides the entry inside it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import pairwise

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.grouping import bounded_sample, with_columns_from
from strata.operators.materialize import materialize

# Letters of other scripts, digits and signs, each with the plain letter it is used for.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "к": "k",
    "м": "m", "т": "t", "н": "h", "в": "b", "α": "a", "ο": "o", "ρ": "p", "ν": "v", "τ": "t", "ι": "i", "κ": "k",
    "υ": "u", "ε": "e", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
_FOLD = str.maketrans(LOOKALIKES | {chr(0xFF41 + i): chr(97 + i) for i in range(26)})  # full-width letters
_BREAKS = re.compile(r"[\W\d_]+")
STEMS = range(3, 9)  # lengths of word beginnings that can become entries


def fold(text: str) -> str:
    """``text`` as words with a space on both sides of each."""
    return "  ".join([" ", *_BREAKS.split(text.lower().translate(_FOLD)), " "])


def terms_of(text: str) -> set[str]:
    """Lexicon entries that a text could support: `` word `` and `` stem`` with a leading space."""
    words = set(fold(text).split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEMS if len(w) > n}


def phrases_around(text: str, lexicon: dict[str, float]) -> set[str]:
    """Pairs of neighbouring words of which one holds an entry with a weight, written as they would be entries."""
    def weight(word: str) -> float:
        forms = [f" {word} ", *(f" {word[:n]}" for n in reversed(STEMS) if len(word) > n)]
        return next((lexicon[f] for f in forms if f in lexicon), 0.0)

    words = fold(text).split()
    held = {w for w in set(words) if weight(w) > 0}
    return {f" {a}  {b} " for a, b in pairwise(words) if a in held or b in held} if held else set()


@dataclass
class ToxicityModel:
    weights: dict[str, float]  # entry -> weight; exceptions have 0
    coefficients: list[float] = field(default_factory=lambda: [-3.0, 1.0, 0.0, 0.0])

    def automaton(self) -> ahocorasick.Automaton:
        built = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            built.add_word(entry, (entry, weight))
        built.make_automaton()
        return built


def features(found: list[float], words: int) -> list[float]:
    """What the score is made of: the evidence, its density and the length."""
    total, size = sum(found), math.log1p(words)
    return [1.0, min(total, 50.0), total / (1.0 + size), size]


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def fit_toxicity(labelled: DataFrame, max_texts: int = 12_000, exceptions: list[str] = (),
                 min_texts: int = 3) -> ToxicityModel:
    """Learn the lexicon and the score's scale from at most about ``max_texts`` rows of ``(text, toxic)``.

    Entries are words and word beginnings that occur in ``min_texts`` toxic texts at least and are
    clearly likelier there.  A word that starts like an entry but is at home in clean texts becomes an
    exception, and so does a phrase of two words around an entry that ``min_texts`` clean texts hold at least.
    The phrases in ``exceptions`` are added to them.  The scale comes from a logistic regression in which
    each text's own share in the counts is left out.
    """
    known = labelled.filter("text IS NOT NULL AND toxic IS NOT NULL").select("text", F.col("toxic").cast("int"))
    sample = materialize(bounded_sample(known, F.col("text"), max_texts).dropDuplicates(["text"])
                         .repartition(labelled.sparkSession.sparkContext.defaultParallelism), "toxicity-sample")

    def count(terms_in: Callable[[str], set[str]], wanted: set[str] | None):
        def run(batches):
            for batch in batches:
                seen = Counter()
                for text in batch["text"]:
                    terms = terms_in(text)
                    seen.update(terms if wanted is None else terms & wanted)
                if seen:  # without rows, the columns would have no type
                    yield pd.DataFrame({"term": list(seen.keys()), "n": list(seen.values())})
        return run

    def tally(rows: DataFrame, wanted: set[str] | None, least: int, terms_in=terms_of) -> dict[str, int]:
        counted = rows.mapInPandas(count(terms_in, wanted), "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
        return {r["term"]: r["n"] for r in counted.filter(F.col("n") >= least).toLocalIterator()}

    toxic_texts, texts = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("toxic")).first()
    clean_texts = texts - toxic_texts
    toxic = tally(sample.filter("toxic = 1"), None, min_texts)
    clean = tally(sample.filter("toxic = 0"), set(toxic), 1)

    def weight(bad: int, good: int) -> float:
        return math.log((bad + 0.1) / (toxic_texts + 1)) - math.log((good + 0.5) / (clean_texts + 1))

    strength = {t: weight(n, clean.get(t, 0)) for t, n in toxic.items()}
    chosen: dict[str, float] = {}
    for term in sorted(toxic, key=len):
        shorter = max((chosen.get(term[:n], 0.0) for n in range(2, len(term))), default=0.0)
        if strength[term] > 1.5 and strength[term] > shorter + 0.5:
            chosen[term] = strength[term]
        elif shorter and term.endswith(" ") and strength[term] <= 0.5:
            chosen[term] = 0.0
    if chosen:
        lexicon = dict(chosen)
        innocent = tally(sample.filter("toxic = 0"), None, min_texts, lambda text: phrases_around(text, lexicon))
        guilty = tally(sample.filter("toxic = 1"), set(innocent), 1, lambda text: phrases_around(text, lexicon))
        chosen |= {p: 0.0 for p, n in innocent.items() if weight(guilty.get(p, 0), n) <= 0.5}
    for phrase in exceptions:
        chosen[f" {'  '.join(fold(phrase).split())} "] = 0.0
    model = ToxicityModel(chosen)
    entries = {t: (toxic.get(t, 0), clean.get(t, 0)) for t in chosen}

    def measure(batches):
        automaton = model.automaton() if chosen else None
        for batch in batches:
            rows = []
            for text, label in zip(batch["text"], batch["toxic"]):
                folded = fold(text)
                hits = {entry for _, (entry, w) in automaton.iter_long(folded) if w} if automaton else ()
                found = [max(0.0, weight(max(0, entries[e][0] - label), max(0, entries[e][1] - 1 + label))) for e in hits]
                rows.append([float(label), *features(found, folded.count("  "))])
            yield pd.DataFrame(rows, columns=["y", "a", "b", "c", "d"])

    table = sample.mapInPandas(measure, "y double, a double, b double, c double, d double").toPandas().to_numpy()
    if 0 < toxic_texts < texts:
        x, y = table[:, 1:], table[:, 0]
        beta, ridge = np.zeros(x.shape[1]), np.diag([1e-3, 0.1, 0.1, 0.1])
        for _ in range(30):
            p = _sigmoid(x @ beta)
            beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ beta)
        model.coefficients = beta.tolist()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, drop_text: bool = True) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from ``threshold``) and ``matches`` (entries found) to every row.

    NULL and empty texts hold no evidence and get the score of an empty text.  Each entry counts once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample it was learned from

    def start():
        automaton = shared.value.automaton() if shared.value.weights else None
        beta = np.array(shared.value.coefficients)

        def of_batch(texts: list) -> list:
            table, matches = [], []
            for text in texts:
                folded = fold(text or "")
                hits = {e: w for _, (e, w) in automaton.iter_long(folded) if w} if automaton else {}
                table.append(features(list(hits.values()), folded.count("  ")))
                matches.append([e.strip() for e in hits])
            scores = _sigmoid(np.array(table).reshape(-1, len(beta)) @ beta)
            return [scores.tolist(), (scores >= threshold).astype(int).tolist(), matches]

        return of_batch

    return with_columns_from(docs, "text", "score double, predicted int, matches array<string>", start, drop_text)
