"""Text operators against the tokenizer library, brute force and held-out labels, on small made-up rows."""

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from strata.llm.jaccard_join import Similarity, close_groups, one_of_each_group, similar_groups, sketch
from strata.llm.jobs import language_of_documents, tokenizer_model, tokens_of_documents, toxicity_of_documents
from strata.llm.language_id import fit_languages, label_languages
from strata.llm.sentencepiece_codec import decode, encode
from strata.llm.token_count import count_tokens
from strata.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

# Made-up texts: empty, blank, control strings, runs of spaces, other scripts, one very long word.
ODD_TEXTS = [None, "", " ", "  two  spaces ", "a▁b", "<s>x</s>", "\n\tline\r\n", "日本語 текст", "🙂🙂 é ﬁ", "aaaa" * 300,
             "the cat sat on the mat"]
SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def model():
    return tokenizer_model()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _odd_docs(spark):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id"), (10, ODD_TEXTS[10])]
    return spark.createDataFrame(rows, SCHEMA).withColumns({"n_tokens": F.lit("clash"), "score": F.lit("clash")})


def test_token_counts_equal_the_library(spark, model, library):
    counted = count_tokens(_odd_docs(spark), "text", model, 5).collect()
    assert len(counted) == len(ODD_TEXTS) + 2
    for row in counted:
        text = "no id" if row.doc_id is None else ODD_TEXTS[row.doc_id] or ""
        expected = len(library.encode(text))
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (expected, len(text.encode()), expected > 5)
    assert count_tokens(_odd_docs(spark).limit(0), "text", model, 5).count() == 0


def test_chunked_encoding_equals_the_library(spark, model, library):
    rng = random.Random(4)
    parts = ["the", "ing", " ", "  ", "aaaa", "é", "語", "\n", "tion", "▁", "123", "zzq", ". "]
    texts = ["".join(rng.choices(parts, k=rng.randint(40, 400))) for _ in range(25)]
    texts += ["".join(rng.choices(["in", "g", "th", "e", "aa", "語"], k=500)), "a" * 900, " " * 700, *ODD_TEXTS]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    for row in encode(docs, "text", model, chunk_chars=24).collect():
        assert row.token_ids == library.encode(texts[row.doc_id] or ""), texts[row.doc_id]
    for row in decode(encode(docs, "text", model, chunk_chars=100), "token_ids", model).collect():
        assert row.text == (texts[row.doc_id] or "").replace("▁", " ")


def test_tokens_of_documents_decode_to_their_texts(spark, library, tmp_path):
    spark.createDataFrame(list(enumerate(ODD_TEXTS)), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = tokens_of_documents(spark, str(tmp_path)).collect()
    assert len(found) == len(ODD_TEXTS)
    for row in found:
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.token_ids == library.encode(text)
        assert row.decoded_sha256 == hashlib.sha256(text.replace("▁", " ").encode()).hexdigest()


def test_languages_of_spans(spark):
    known = [("the house and the garden are near the river", "en"), ("das haus und der garten sind nicht weit", "de"),
             ("дом и сад стоят у реки", "ru"), (None, "en"), ("the", None)]
    model = fit_languages(spark.createDataFrame(known * 3, "text string, lang string"), switch_penalty=4.0)
    rows = [(1, "the garden and the river das haus und der garten sind nicht"), (2, "сад у реки"), (3, None), (4, "12 !"), (5, "")]
    found = {r.doc_id: r for r in label_languages(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert [s.lang for s in found[1].spans] == ["en", "de"]
    text, first = rows[0][1], found[1].spans[0]
    assert text[first.start:first.start + first.length] == "the garden and the river"
    assert (found[2].lang_pred, found[2].score) == ("ru", 1.0)
    assert all((found[i].lang_pred, found[i].score, found[i].spans) == ("und", 0.0, []) for i in (3, 4, 5))


def test_a_text_does_not_change_the_language_of_others(spark):
    # Made-up capitals; the small form of the added text's first letter has two code points.
    known = spark.createDataFrame([("the house and the garden", "en"), ("das haus und der garten", "de")] * 4, "text string, lang string")
    model = fit_languages(known)
    texts = ["THE HOUSE AND THE GARDEN", "DAS HAUS UND DER GARTEN"]
    label = lambda rows: {r.text: (r.lang_pred, r.score) for r in label_languages(
        spark.createDataFrame([(x,) for x in rows], "text string").coalesce(1), model, drop_text=False).collect()}
    alone, together = label(texts), label([*texts, "\u0130zmir"])
    assert [alone[x][0] for x in texts] == ["en", "de"] and all(together[x] == alone[x] for x in texts)


def test_best_path_equals_trying_every_path(monkeypatch):
    from itertools import product
    from strata.llm import language_id
    rng = np.random.default_rng(3)
    counts = np.array([3, 0, 5, 1])
    scores = rng.integers(0, 20, (9, 3)).astype(np.float32)
    model = language_id.LanguageModel(["a", "b", "c"], None, None, 7.0)
    found, begin = model.best_path(scores, counts), 0
    value = lambda part, path: sum(part[i, p] for i, p in enumerate(path)) - 7 * sum(x != y for x, y in zip(path, path[1:]))
    for n in counts:
        part = scores[begin:begin + n]
        assert value(part, found[begin:begin + n]) == max(value(part, p) for p in product(range(3), repeat=n))
        begin += n
    # Long texts are scored in pieces, which changes nothing.
    words = language_id.find_words(["several words of one text", "and of another one"])
    whole = language_id.LanguageModel(["a", "b"], rng.random((language_id.BUCKETS, 2)).astype(np.float32), np.ones((len(language_id._NAMES), 2), bool), 1.0)
    scored = whole.word_scores(words)
    monkeypatch.setattr(language_id, "PIECE_LETTERS", 5)
    assert (whole.word_scores(words) == scored).all()


def test_documents_without_any_known_language_are_kept(spark):
    rows = [(1, "the garden"), (2, "12 дом и сад!"), (3, None), (4, "12 !"), (5, "")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("lang", F.lit(None).cast("string"))
    assert sorted(map(tuple, keep_known_languages(spark, docs, "").collect())) == [(*r, None) for r in rows[:2]]
    spans = {r.doc_id: r.spans for r in label_languages(docs, fit_languages(docs)).collect()}
    assert [tuple(s) for s in spans[2]] == [(3, 9, None)] and spans[3] == spans[4] == []
    some = docs.withColumn("lang", F.when(F.col("doc_id") == 1, "en"))
    assert sorted(r.lang for r in keep_known_languages(spark, some, "").collect()) == ["en", "en"]


def test_held_out_languages(spark, mid_dir):
    truth = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    held = language_of_documents(spark, mid_dir).filter("held_out").join(truth, "doc_id")
    right, rows = held.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("lang")).first()
    assert right >= 0.97 * rows


def test_toxic_words_are_found_through_disguises(spark):
    # Made-up insult, disguised with a digit and a Cyrillic letter, and an innocent phrase that holds it.
    model = ToxicityModel({" blorg ": 6.0, " blorg  fish ": 0.0}, [-3.0, 1.0, 0.0, 0.0])
    rows = [(1, "you BL0RG!"), (2, "you blоrg"), (3, "a blorg fish swims"), (4, "a nice day"), (5, None), (6, "")]
    found = {r.doc_id: r for r in score_toxicity(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert [found[i].predicted for i in range(1, 7)] == [1, 1, 0, 0, 0, 0]
    assert found[1].matches == ["blorg"]
    empty = fit_toxicity(spark.createDataFrame([], "text string, toxic int"))
    assert score_toxicity(spark.createDataFrame(rows, SCHEMA), empty).filter("predicted = 1").count() == 0


def test_innocent_phrases_are_learned(spark):
    # Made-up insult that is harmless before "fish".
    rng = random.Random(4)

    def filler():
        return " ".join(f"w{rng.randrange(500)}" for _ in range(8))

    labelled = ([(f"{filler()} blorg {filler()}", 1) for _ in range(60)] + [(f"{filler()} blorg fish {filler()}", 0) for _ in range(20)]
                + [(filler(), 0) for _ in range(400)])
    model = fit_toxicity(spark.createDataFrame(labelled, "text string, toxic int"))
    assert model.weights[" blorg  fish "] == 0 and model.weights[" blo"] > 0
    rows = [(1, f"{filler()} blorg {filler()}"), (2, f"{filler()} BL0RG fish {filler()}"), (3, f"blorg fish, blorg {filler()}")]
    found = {r.doc_id: r for r in score_toxicity(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert [found[i].matches for i in (1, 2, 3)] == [["blo"], [], ["blo"]]
    assert found[1].score > found[2].score
    given = fit_toxicity(spark.createDataFrame([], "text string, toxic int"), exceptions=["Blorg cake"])
    assert given.weights == {" blorg  cake ": 0.0}


def test_toxic_and_clean_texts_may_share_no_word(spark):
    # Made-up insult.
    rows = [("blorg", 1)] * 3 + [("blorg you", 1), ("blorg him", 1), ("blorg her", 1), ("", 1)]
    rows += [(f"nice {'abcdef'[i % 6] * (i + 1)}", 0) for i in range(30)]
    model = fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert any(term.startswith(" blo") for term in model.weights)


def test_held_out_toxicity(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = toxicity_of_documents(spark, folder).filter("held_out").join(labels, "doc_id").select("predicted", "toxic").toPandas()
    hits = ((held.predicted == 1) & (held.toxic == 1)).sum()
    assert hits >= 0.8 * (held.toxic == 1).sum() and hits >= 0.95 * (held.predicted == 1).sum()


def _brute_groups(rows, words, percent):
    sets = {}
    for doc_id, text in rows:
        w = (text or "").lower().split()
        sets[doc_id] = {tuple(w[i:i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    root = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    return {d: (len(sets[d]), root[d]) for d in sets}


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_similar_groups_equal_all_pairs(spark, words, percent):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one two"), (4, "One TWO"), (5, "one")]
    for base in range(12):
        text = rng.choices(vocabulary, k=rng.choice([6, 30, 120]))
        for _ in range(6):
            copy = [w if rng.random() > 0.02 else rng.choice(vocabulary) for w in text]
            rows.append((len(rows), " ".join(copy)))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    how = Similarity(words, percent)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, how=how).collect()}
    expected = _brute_groups(rows, words, percent)
    assert found == expected
    kept = [r.doc_id for r in one_of_each_group(docs.union(docs.filter("doc_id > 2")), how).collect()]
    assert sorted(kept) == sorted({root for _, root in expected.values()})


def test_a_common_passage_groups_no_documents(spark):
    """Texts that share a third of their shingles often meet in a bucket, but only real copies stay together."""
    rng = random.Random(3)
    passage = " ".join(f"common{i}" for i in range(150))
    rows = [(i, passage + "".join(f" w{rng.randrange(100_000)}" for _ in range(150))) for i in range(1500)]
    rows += [(len(rows) + i, text + " end") for i, (_, text) in enumerate(rows[:20])]
    docs = spark.createDataFrame(rows, SCHEMA)
    how = Similarity(4, 85)
    sketches = sketch(docs.select("doc_id", F.col("text").alias("_text")), how).cache()
    sharing = sketches.select(F.explode("bands").alias("band")).groupBy("band").count().filter("count > 1").count()
    assert sharing > 100
    assert close_groups(sketches, how).count() == 40
    found = {r.doc_id: r.component_id for r in similar_groups(docs, how=how).collect()}
    assert found == {i: i - 1500 if i >= 1500 else i for i, _ in rows}


def test_signatures_keep_pairs_at_the_threshold():
    for percent in (80, 85):
        how = Similarity(percent=percent)
        agreeing = np.random.default_rng(1).binomial(128, percent / 100, 1_000_000)
        assert (agreeing >= how.least_equal).all() and how.least_equal > 64


def test_similar_groups_of_nothing(spark):
    assert similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "same words in this text"), (7, "same words in this text"), (7, None)]
    found = similar_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.component_id for r in found] == [7, 7, 7]


def test_stages_leave_columns_of_any_name_alone(spark, small_dir):
    from corpus_pipeline import STAGES
    extra = {"size": 1, "target": "x", "score": 2, "spans": "y", "copies": 3, "matches": "z"}
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumns({k: F.lit(v) for k, v in extra.items()})
    for name, stage in STAGES[:-1]:
        found = stage(spark, docs, small_dir)
        assert found.schema.names == docs.schema.names, name
        assert [tuple(r) for r in found.select(*extra).distinct().collect()] == [tuple(extra.values())], name
