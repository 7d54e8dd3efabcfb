"""URL rules, source mixing, conversations and embeddings against brute force on small made-up rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import mix
from strata.llm.chat_format import chosen_paths, format_paths, read_loss_text, read_turns
from strata.llm.embedding_dedup import link_embeddings
from strata.llm.grouping import connected_components
from strata.llm.jobs import mixed_documents
from strata.llm.neighbour_search import hilbert_index, nearest_neighbours
from strata.llm.source_mixing import mix_sources, repeat_rows
from strata.llm.url_filter import judge_urls


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("a.com", "/x", "block"), ("com", "/", "allow"), ("b.a.com", "/x/y", "allow")],
                                  "host string, path string, verdict string")
    urls = {"http://A.com/x1?q": "a.com/x", "https://b.a.com/x/yz": "b.a.com/x/y", "http://c.com/": "com/", "http://c.com": None,
            "http://xa.com/x": "com/", "ftp://a.org/x": None, "no scheme": None, None: None, "http:///x": None}
    table = spark.createDataFrame([(u, "clash") for u in urls] * 2, "url string, rule string")
    found = judge_urls(table, "url", rules, default="allow").collect()
    assert len(found) == 2 * len(urls)
    assert all(r.rule == urls[r.url] and r.verdict == ("block" if r.rule == "a.com/x" else "allow") for r in found)
    assert judge_urls(table, "url", rules.limit(0)).filter("rule IS NOT NULL").count() == 0


def test_mix_meets_targets(spark):
    rows = [(i, "big" if i % 3 else "small" if i % 2 else None, 1 + i % 17) for i in range(3000)] + [(None, "empty", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long")
    mixed = mix_sources(docs, F.col("words"), [F.col("doc_id")], weights=[1, 1, 8])
    totals = mixed.groupBy("source").agg(F.first("source_size").alias("size"), F.first("target").alias("target"),
                                         F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    whole = sum(r[2] for r in rows)
    assert math.isclose(sum(r.target for r in totals), whole)
    assert all(r.target <= 3 * r.size and abs(r.taken - r.target) <= 0.02 * r.target + 17 for r in totals)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mix_sources(
        docs.repartition(7), F.col("words"), [F.col("doc_id")], weights=[1, 1, 8]).collect()))
    assert repeat_rows(mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mix_sources(docs.limit(0), F.col("words"), [F.col("doc_id")]).count() == 0


def test_documents_without_ids_are_drawn_apart(spark, tmp_path):
    rows = [(None if s == "c" else i, s, f"text {s} {i}") for s in "abc" for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    taken = mixed_documents(spark, str(tmp_path)).filter("doc_id IS NULL").agg(F.sum("taken"), F.first("target")).first()
    assert taken[1] == 1125 and abs(taken[0] - taken[1]) <= 30
    assert abs(mix(spark, docs, "").filter("source = 'c'").count() - 375) <= 10


def test_best_branch_is_formatted_and_read_back(spark):
    # Made-up chat turns; node 9 answers a message that is not there, 7 and 8 answer each other.
    text = "<|im_end|>\n<\\|x <|im_start|>assistant\n"
    rows = [(1, 1, None, "user", text, 1.0), (1, 2, 1, "assistant", "poor", 0.0), (1, 3, 1, "assistant", text, 5.0),
            (1, 4, 3, "us\ner", None, 1.0), (1, 5, 4, "assistant", "é🙂", 4.0), (2, 7, 8, "user", "a", 1.0), (2, 8, 7, "user", "b", 1.0),
            (None, 9, 77, None, "alone", None)]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    paths = {(r.tree, r.node) for r in chosen_paths(messages).collect()}
    assert paths == {(1, 1), (1, 3), (1, 4), (1, 5), (None, 9)}
    found = {r.tree: r for r in format_paths(messages).select(
        "tree", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", text), ("assistant", text), ("us\ner", ""), ("assistant", "é🙂")]
    assert found[1].loss == text + "é🙂" and [tuple(t) for t in found[None].turns] == [("", "alone")]
    assert format_paths(messages, paths=5).filter("tree = 1").count() == 2


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (200, 201), (201, 200)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}


def _vectors(rng):
    base = rng.standard_normal((60, 16))
    near = np.repeat(base[:20], 5, axis=0) + 0.02 * rng.standard_normal((100, 16))
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(np.vstack([base, near, base[:10]]))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    return rows + [(500 + i, v, 1) for i, v in enumerate(odd)] + [(600, rows[0][1], None)]


def _cosines(rows):
    good = [r for r in rows if r[1] and len(r[1]) == 16 and None not in r[1] and 0 < np.linalg.norm(r[1]) < np.inf]
    units = np.array([r[1] for r in good]) / np.linalg.norm([r[1] for r in good], axis=1)[:, None]
    return good, units @ units.T


def test_nearest_neighbours_equal_brute_force(spark):
    rows = _vectors(np.random.default_rng(1))
    table = spark.createDataFrame(rows, "vec_id long, vec array<double>, label int")
    found = nearest_neighbours(table, "vec_id", "vec", F.col("vec_id") % 7 == 0, k=3, window=4).collect()
    good, cosines = _cosines(rows)
    for at, (vec_id, _, _) in enumerate(good):
        if vec_id % 7 == 0:
            best = sorted((-round(cosines[at, j], 9), r[0]) for j, r in enumerate(good) if r[0] != vec_id)[:3]
            mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == vec_id)
            assert [(-round(s, 9), i) for _, i, s in mine] == best
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = points[np.argsort(hilbert_index(points, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_linked_embeddings_equal_brute_force(spark):
    rows = _vectors(np.random.default_rng(2))
    table = spark.createDataFrame(rows, "vec_id long, vec array<double>, label int")
    found = {r.vec_id: r for r in link_embeddings(table, "vec_id", "vec", "label").collect()}
    good, cosines = _cosines(rows)
    linked = {r[0]: {s[0] for j, s in enumerate(good) if cosines[i, j] >= 0.98 and s[0] != r[0] and s[2] == r[2] is not None}
              for i, r in enumerate(good)}
    groups = {i: {i} for i, _, _ in rows}
    for i, others in linked.items():
        for j in others:
            merged = groups[i] | groups[j]
            groups.update(dict.fromkeys(merged, merged))
    assert len(found) == len(rows)
    assert all(r.n_links == len(linked.get(i, ())) and r.component_id == min(groups[i]) for i, r in found.items())
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(500, 506))


def test_near_copies_in_one_direction_are_linked(spark):
    # Vectors around one common direction, as text models make them; each has one near copy at a cosine just above 0.98.
    rng = np.random.default_rng(5)
    base = rng.standard_normal((2000, 64)) / 8 + 2.06 * np.eye(64)[0]
    units = base / np.linalg.norm(base, axis=1)[:, None]
    aside = rng.standard_normal(units.shape)
    aside -= (aside * units).sum(1)[:, None] * units
    copies = 0.981 * units + math.sqrt(1 - 0.981 ** 2) * aside / np.linalg.norm(aside, axis=1)[:, None]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.vstack([units, copies]))]
    table = spark.createDataFrame(rows, "vec_id long, vec array<double>, label int")
    assert link_embeddings(table, "vec_id", "vec", "label").filter("n_links = 1").count() == len(rows)


def test_vectors_of_every_length_are_searched_and_linked(spark):
    rows = [(i, [1.0, i / 10] if i % 3 else [1.0, 2.0, i / 100], 1) for i in range(12)]
    table = spark.createDataFrame(rows, "vec_id long, vec array<float>, label int")
    found = {(r.query_id, r.rank): r.vec_id for r in nearest_neighbours(table, "vec_id", "vec", F.col("vec_id") % 2 == 0, k=1).collect()}
    assert {q for q, _ in found} == {0, 2, 4, 6, 8, 10} and found[0, 1] == 3 and found[6, 1] in (3, 9) and found[2, 1] == 1
    components = {r.vec_id: r.component_id for r in link_embeddings(table, "vec_id", "vec", "label").collect()}
    assert {components[i] for i in (0, 3, 6, 9)} == {0} and components[1] == components[2] == 1


def test_ties_go_to_the_smallest_ids(spark):
    # 455 different vectors at one cosine from the query: all ways to set 3 of 15 places.
    from itertools import combinations
    rows = [(0, [1.0] * 15)] + [(n, [float(i in places) for i in range(15)]) for n, places in enumerate(combinations(range(15), 3), 1)]
    table = spark.createDataFrame(rows, "vec_id long, vec array<double>")
    found = nearest_neighbours(table, "vec_id", "vec", F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3, 4, 5]


def test_tables_select_and_lose_little():
    from strata.llm.embedding_dedup import codes, learn_rotation, table_shape
    rng = np.random.default_rng(6)
    units = rng.standard_normal((6000, 64))
    units /= np.linalg.norm(units, axis=1)[:, None]
    bits, tables = table_shape(units, 1_000_000, 0.98)
    made = codes(units, *learn_rotation(units, bits * tables), bits)
    meet = np.mean([(made[i] == made[i + 1:]).any(1).mean() for i in range(0, 3000, 30)])
    assert bits >= 12 and meet < 0.02


def test_no_vectors_give_no_rows(spark):
    table = spark.createDataFrame([], "vec_id long, vec array<double>, label int")
    assert nearest_neighbours(table, "vec_id", "vec", F.lit(True)).count() == 0
    assert link_embeddings(table, "vec_id", "vec", "label").count() == 0
