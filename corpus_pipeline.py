"""Documents to training tokens: language, toxicity, near-duplicates, source weights, token ids.

Each stage takes ``(spark, docs, folder)`` and returns the documents that it keeps, with the columns of
the documents table; the last returns token ids.  ``run`` writes every stage's result as Parquet below
the session's checkpoint folder and hands it to the next stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.jaccard_join import one_of_each_group
from strata.llm.jobs import labelled_texts, read, tokenizer_model
from strata.llm.language_id import fit_languages, label_languages
from strata.llm.sentencepiece_codec import encode
from strata.llm.source_mixing import mix_sources, repeat_rows, word_count
from strata.llm.toxicity import fit_toxicity, score_toxicity
from strata.session import checkpoint_root


def _packed(docs: DataFrame, *beside: str) -> DataFrame:
    """``text`` and the columns ``beside`` it, with all others in a struct, where their names can't clash with a stage's own."""
    plain = ["text", *beside]
    return docs.select(*plain, F.struct(*[c for c in docs.columns if c not in plain]).alias("_doc"))


def _unpacked(found: DataFrame, docs: DataFrame, **changed) -> DataFrame:
    """The columns of ``docs`` again, in order, with those in ``changed`` replaced."""
    inside = found.schema["_doc"].dataType.names
    return found.select(*[changed.get(c, F.col(f"_doc.`{c}`") if c in inside else F.col(c)).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without any letter, which have no language, and fills in missing languages.

    If no document has a language to learn from, the missing ones stay NULL.
    """
    found = label_languages(_packed(docs), fit_languages(docs), drop_text=False).filter(F.size("spans") > 0)
    return _unpacked(found, docs, lang=F.coalesce("_doc.lang", F.nullif("lang_pred", F.lit("und"))))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the toxicity score marks."""
    model = fit_toxicity(labelled_texts(docs, read(spark, folder, "labels")))
    return _unpacked(score_toxicity(_packed(docs), model, drop_text=False).filter("predicted = 0"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group with 80 % Jaccard similarity of five-word shingles."""
    return one_of_each_group(docs).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that sources come near their target weights."""
    mixed = mix_sources(_packed(docs, "source"), word_count(F.col("text")), [F.col("_doc.doc_id"), F.xxhash64("text")])
    return _unpacked(repeat_rows(mixed), docs)


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return encode(docs.select("doc_id", "lang", "source", "text"), "text", tokenizer_model())


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the last one's result."""
    docs = read(spark, folder, "documents")
    root = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
