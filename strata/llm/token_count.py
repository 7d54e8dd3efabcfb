"""Token counts of a SentencePiece BPE model, word by word.

No piece of the model has a space after another character, so a text's tokens are those of its
words, each with the spaces before it.  A vocabulary entry that encodes alone as one token settles
its word at once; only other words go through the merges, and their counts are kept for reuse.
"""

from __future__ import annotations

import re

import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.grouping import with_columns_from

SPACE = "▁"
KEPT_WORDS = 400_000  # counts that a Python worker remembers before it starts afresh
KEPT_LENGTH = 48      # longer words, such as whole sentences of a script without spaces, are counted anew
_AFTER_WORD = re.compile(r"(?<=[^ ]) ")
_loaded: dict[bytes, sentencepiece.SentencePieceProcessor] = {}


def read_model(path: str) -> bytes:
    """The model file's bytes, to be sent along with a job (a few hundred kB)."""
    with open(path, "rb") as file:
        return file.read()


def load_model(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The model as a processor, one per Python worker."""
    if model not in _loaded:
        _loaded[model] = sentencepiece.SentencePieceProcessor(model_proto=model)
    return _loaded[model]


def whole_tokens(processor: sentencepiece.SentencePieceProcessor) -> dict[str, int]:
    """Words that encode alone as one token, found by encoding every vocabulary entry that starts a word."""
    words = [piece[1:] for piece in map(processor.id_to_piece, range(processor.get_piece_size()))
             if piece.startswith(SPACE) and len(piece) > 1]
    return {word: 1 for word, ids in zip(words, processor.encode(words, num_threads=1)) if len(ids) == 1}


def split_words(text: str) -> list[str]:
    """Words that encode independently: every space after a non-space starts a new one."""
    text = text.replace(SPACE, " ")
    return _AFTER_WORD.split(text) if "  " in text or text.startswith(" ") else text.split(" ")


class WordCounts(dict):
    """Token count of a word that is not the start of a text of its own, by word."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor):
        super().__init__()
        self.processor, self.whole = processor, whole_tokens(processor)
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.update(self.whole)
        self[""] = 1  # a single space at the end of a text

    def __missing__(self, word: str) -> int:
        count = len(self.processor.encode(word))
        if len(word) <= KEPT_LENGTH:
            self[word] = count
        return count

    def of_text(self, text: str | None) -> int:
        return sum(map(self.__getitem__, split_words(text))) if text else 0


def count_tokens(docs: DataFrame, text: str, model: bytes, limit: int) -> DataFrame:
    """Replace ``text`` by ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Counts are those of the SentencePiece library without begin or end tokens.  NULL counts as
    empty: no bytes, no tokens.  Other columns pass through; ones named like the new are replaced.
    """
    def start():
        counts = WordCounts(load_model(model))

        def of_batch(texts: list) -> list:
            totals = []
            for value in texts:
                totals.append(counts.of_text(value))
                if len(counts) > KEPT_WORDS:
                    counts.reset()
            return [totals]

        return of_batch

    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
    return with_columns_from(sized, text, "n_tokens long", start).withColumn("over_limit", F.col("n_tokens") > limit)
