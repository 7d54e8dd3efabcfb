"""Jobs that run each operator over a whole table of a folder of Parquet tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.chat_format import conversation_digests
from strata.llm.embedding_dedup import link_embeddings
from strata.llm.filter_audit import audit_orders, count_repeats, measure_texts
from strata.llm.grouping import join_groups
from strata.llm.jaccard_join import Similarity, similar_groups
from strata.llm.language_id import fit_languages, label_languages
from strata.llm.line_quality import judge_quality
from strata.llm.neighbour_search import nearest_neighbours
from strata.llm.sentencepiece_codec import decode, encode
from strata.llm.source_mixing import mix_sources, word_count
from strata.llm.token_count import count_tokens, read_model
from strata.llm.toxicity import fit_toxicity, score_toxicity
from strata.llm.url_filter import judge_urls
from strata.llm.vector_codes import compress_vectors
from strata.operators import HotKeys, skew_safe_join
from strata.operators.materialize import materialize

URL_RULES = [  # host, path, verdict
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]
MAX_TOKENS = 4096


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return read_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def _in_fold(modulus: int, remainder: int):
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == remainder, F.lit(False))


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three of four folds of the documents' own labels."""
    docs = read(spark, folder, "documents")
    held_out = _in_fold(4, 2)
    model = fit_languages(docs.filter(~held_out & F.col("doc_id").isNotNull()))
    found = label_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def tokens_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece token ids of every document, and the SHA-256 of the text that they decode to."""
    model = tokenizer_model()
    encoded = encode(read(spark, folder, "documents").select("doc_id", "text"), "text", model)
    decoded = decode(encoded.withColumn("ids", F.col("token_ids")), "ids", model)
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
                          F.sha2("text", 256).alias("decoded_sha256"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    values = ", ".join(f"('{h}', '{p}', '{v}')" for h, p, v in URL_RULES)
    rules = spark.sql(f"SELECT * FROM VALUES {values} AS rules(host, path, verdict)")
    found = judge_urls(read(spark, folder, "pages").select("page_id", "url"), "url", rules)
    return found.select("page_id", "host", "path", "rule", "verdict")


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(text, toxic)`` of the labelled documents outside the held-out fold; repeated labels count once."""
    known = labels.filter(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.filter(~_in_fold(3, 1)).select("doc_id", "text").join(known, "doc_id").select("text", "toxic")


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from two of three folds of the labels."""
    docs = read(spark, folder, "documents")
    model = fit_toxicity(labelled_texts(docs, read(spark, folder, "labels")))
    scored = score_toxicity(docs.select("doc_id", _in_fold(3, 1).alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", "predicted")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document under 85 % Jaccard similarity of four-word shingles."""
    found = similar_groups(read(spark, folder, "documents"), how=Similarity(words=4, percent=85))
    return found.select("doc_id", "n_shingles", "component_id")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and SentencePiece tokens of every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, "text", tokenizer_model(), MAX_TOKENS).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix with source weights 5, 2, 1 takes of every document."""
    docs = read(spark, folder, "documents").select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                                                   word_count(F.col("text")).alias("size"))
    mixed = mix_sources(docs, F.col("size"), [F.col("doc_id"), F.col("text_hash")])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(read(spark, folder, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 50 == 0)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with one label and a cosine of 0.98 or more."""
    return link_embeddings(read(spark, folder, "embeddings"), "vec_id", "embedding", "label").select(
        "vec_id", "n_links", "component_id", "kept")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of all conversations, read back from their formatted text."""
    return conversation_digests(turns)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language's documents, in every order in which they can run.

    A: under 100 words.  B: under 80 % different words.  C: over 10 % capitals.  D: any of ``#$%&*|``.  E: a copy of an
    earlier document.
    """
    docs = read(spark, folder, "documents").select(
        "doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("content"))
    m = lambda name: F.col(f"measures.{name}")
    measured = measure_texts(docs).select(
        "doc_id", "part", "content", (m("n_words") < 100).alias("a"), (100 * m("n_distinct") < 80 * m("n_words")).alias("b"),
        (100 * m("n_capitals") > 10 * m("n_points")).alias("c"), (m("n_symbols") > 0).alias("d"))
    labels = (read(spark, folder, "labels").groupBy(F.col("doc_id").alias("_doc"))
              .agg(F.coalesce(F.max("quality") == 1, F.lit(False)).alias("good"), F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic")))
    known = skew_safe_join(measured, labels, F.col("doc_id"), F.col("_doc"), hot=HotKeys())
    profile = ["part", "a", "b", "c", "d", "good", "toxic"]
    counts = count_repeats(materialize(known, "filter-verdicts"), "doc_id", "content", profile, "e")
    return audit_orders(counts, "part", {x.upper(): F.col(x) for x in "abcde"}, {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and quality verdict of every document; its source is its host."""
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    return judge_quality(docs).select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                      "base_failed", "kept", "shared_words")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte code of every embedding, its error, its label's summed error, and a digest of the codebooks."""
    made = None
    for rows, books in compress_vectors(read(spark, folder, "embeddings").select("vec_id", "embedding", "label"), "vec_id", "embedding"):
        code = F.array_join(F.transform("entry", lambda e: F.lower(F.lpad(F.hex(e), 2, "0"))), "")
        error = F.aggregate("distance", F.lit(0).cast("long"), lambda a, b: a + b)
        digest = hashlib.sha256(books.text().encode()).hexdigest()
        part = rows.select("row.vec_id", "row.label", code.alias("code"), error.alias("error"), F.lit(digest).alias("codebooks_sha256"))
        made = part if made is None else made.union(part)
    if made is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    labels = materialize(made.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("size")), "label-errors")
    return join_groups(made, labels, "label", "size").select("vec_id", "code", "error", "label_error", "codebooks_sha256")
