"""Filter audit, line rules and vector codes against brute force on small rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from strata.llm import filter_audit, jobs, vector_codes
from strata.llm.line_quality import Limits, judge_quality

WORD = re.compile("[^\x20\x09-\x0D]+")
# Invented texts: odd spaces, letters of several bytes, symbols, capitals, repeats, nothing at all.
ODD_TEXTS = [None, "", " \t\n", "a", "a b a b a b", "Ünï côde ÄÖ \x0b x\x0cy\r\n z", "# $ % & * | < >", "one word here",
             "A B C D", "lone \U0001f600 smile \U0001f600", "same same same same", "a b c a b c\na b c\n\na b c", "\n\nline\nline\nline 1\nline 2\n"]


def brute_measures(text):
    words = WORD.findall(text or "")
    return (len(words), len(set(words)), len(re.findall("[A-Z]", text or "")), len(text or ""), len(re.findall(r"[#$%&*|]", text or "")))


@pytest.mark.parametrize("piece, table", [(1 << 20, 1 << 25), (3, 8)])
def test_transducer_counts_like_patterns(monkeypatch, piece, table):
    monkeypatch.setattr(filter_audit, "PIECE", piece)
    monkeypatch.setattr(filter_audit, "TABLE_BYTES", table)
    rng = random.Random(5)
    made = ["".join(rng.choice("ab Ü€\U0001f600\n\tA$") for _ in range(n)) for n in range(60)]
    for text in ODD_TEXTS + made:
        assert filter_audit.measure((text or "").encode()) == brute_measures(text), repr(text)


def brute_audit(docs, labels):
    """All figures by running every order over every document."""
    seen, failures = {}, {}
    for doc, text, _ in docs:
        seen.setdefault(text or "", []).append(doc)
    for doc, text, lang in docs:
        words, distinct, capitals, points, symbols = brute_measures(text)
        failures[doc] = {x for x, bad in zip("ABCDE", (words < 100, 100 * distinct < 80 * words, 100 * capitals > 10 * points,
                                                       symbols > 0, doc > min(seen[text or ""]))) if bad}
    rows = set()
    for part in {lang or "" for _, _, lang in docs}:
        mine = [doc for doc, _, lang in docs if (lang or "") == part]
        totals, found = Counter(), []
        for order in permutations("ABCDE"):
            left = list(mine)
            for step, letter in enumerate(order, 1):
                removed = [d for d in left if letter in failures[d]]
                gone = [d for d in mine if d not in left and letter in failures[d]]
                left = [d for d in left if letter not in failures[d]]
                totals[letter] += len(removed)
                found.append(("".join(order), step, len(left), len(removed), len(gone), sum(failures[d] == {letter} for d in mine),
                              sum(labels.get(d, (0, 0))[0] == 1 for d in removed), sum(labels.get(d, (0, 0))[1] == 1 for d in removed)))
        rows |= {(part, *f, totals[f[0][f[1] - 1]]) for f in found}
    return rows


def write(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_filter_audit_equals_running_every_order(spark, tmp_path):
    rng = random.Random(1)
    texts = ODD_TEXTS + [" ".join(rng.choice(["x", "YY", "z$", *map(str, range(300))]) for _ in range(n)) for n in (90, 120, 150, 300)]
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", "", None])) for i in range(80)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 80, 2)}
    folder = write(spark, tmp_path, documents=(docs, "doc_id long, text string, lang string"),
                   labels=([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int"))
    rows = [tuple(r) for r in jobs.filter_interactions(spark, folder).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute_audit(docs, labels)


def test_filter_audit_of_nothing_is_empty(spark, tmp_path):
    folder = write(spark, tmp_path, documents=([], "doc_id long, text string, lang string"), labels=([], "doc_id long, quality int, toxic int"))
    assert jobs.filter_interactions(spark, folder).count() == 0


def brute_quality(docs, limits):
    """Every document's figures and verdict, line by line."""
    normal = lambda line: " ".join(WORD.findall(re.sub("[0-9]+", "0", line))).lower()
    holders = {}
    for _, text, host in docs:
        for line in (text or "").split("\n"):
            holders.setdefault((host, normal(line)), set()).add(text)
    rows = []
    for doc, text, host in docs:
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        shared = sum(len(WORD.findall(x)) for x in lines if len(holders[host, normal(x)]) > limits.max_line_texts)
        failed = len(words) < limits.min_words or len(repeated) > limits.max_repeat_share * len(words)
        rows.append((doc, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                     len(repeated), failed, not failed and len(words) - shared >= limits.min_left_share * len(words), shared))
    return rows


def test_line_rules_equal_line_by_line_counts(spark):
    rng = random.Random(2)
    lines = ["Copyright 2020  Shop", "copyright 1999 shop", "home | about", "", "\t", "buy <now>", *[f"line {chr(97 + i)} of text" for i in range(20)]]
    docs = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 9))), rng.choice(["a", "b", None])) for i in range(120)]
    docs += [(1000 + i, text, "a") for i, text in enumerate(ODD_TEXTS)] + [(None, "no id here", "a"), (7, docs[7][1], docs[7][2])]
    limits = Limits(min_words=4, max_line_texts=8)
    # The clashing columns must come through as they are.
    table = spark.createDataFrame([(*d, 1, "x", 2) for d in docs], "doc_id long, text string, source string, row int, lines string, size int")
    found = judge_quality(table, limits=limits)
    rows = found.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "shared_words")
    assert Counter(map(tuple, rows.collect())) == Counter(brute_quality(docs, limits))
    assert found.select("doc.row", "doc.lines", "doc.size").distinct().collect() == [(1, "x", 2)]


def test_shared_lines_leave_the_text(spark):
    docs = [(i, f"own words of number {chr(97 + i)}\nShared notice {i}", "h") for i in range(5)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    limits = Limits(min_words=1, max_line_texts=3)
    kept = judge_quality(table, limits=limits, drop_text=False).filter("kept").select("clean_text").collect()
    assert sorted(r[0] for r in kept) == [f"own words of number {chr(97 + i)}" for i in range(5)]
    assert judge_quality(table.limit(0)).count() == 0


def brute_codes(rows, entries, rounds, parts=4):
    """Plain Lloyd's rounds on whole numbers, comparing every part with every entry."""
    kept = sorted((i, [int(np.floor(1024 * np.float64(np.float32(x)))) for x in v]) for i, v, _ in rows
                  if v is not None and all(x is not None and np.isfinite(x) for x in v))
    data = np.array([v for _, v in kept], np.int64).reshape(len(kept), parts, -1)
    books = [data[:entries, p].copy() for p in range(parts)]
    nearest = lambda p: ((data[:, p, None] - books[p][None]) ** 2).sum(2)
    for _ in range(rounds):
        for p in range(parts):
            entry = nearest(p).argmin(1)
            for e in set(entry.tolist()):
                mine = data[entry == e, p]
                books[p][e] = mine.sum(0) // len(mine)
    final = [nearest(p) for p in range(parts)]
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    return {i: ("".join(f"{f[n].argmin():02x}" for f in final), int(sum(f[n].min() for f in final))) for n, (i, _) in enumerate(kept)}, digest


def test_vector_codes_equal_plain_rounds(spark, tmp_path):
    rng = np.random.default_rng(4)
    # Coarse values give many ties and repeated vectors.
    rows = [(i, (rng.integers(-4, 5, 8) / 8).tolist(), int(rng.integers(0, 3)) if i % 7 else None) for i in range(900)]
    rows += [(2000, None, 1), (2001, [0.1] * 7 + [None], 1), (2002, [float("nan")] * 8, 1), (2003, [float("-inf")] * 8, 1), (2004, [0.0] * 8, 1)]
    folder = write(spark, tmp_path, embeddings=(rows, "vec_id long, embedding array<float>, label int"))
    expected, digest = brute_codes(rows, 256, 4)
    found = jobs.embedding_codes(spark, folder).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found} == expected and len(found) == len(expected)
    assert {r["codebooks_sha256"] for r in found} == {digest}
    labels, errors = {i: label for i, _, label in rows}, Counter()
    for i, (_, error) in expected.items():
        errors[labels[i]] += error
    assert all(r["label_error"] == errors[labels[r["vec_id"]]] for r in found)


def test_vector_codes_of_few_and_of_no_vectors(spark, tmp_path):
    rows = [(5, [0.5, 0.25, -0.1, 1.0], 1), (3, [0.0] * 4, None), (9, [1.0] * 8, 1)]
    folder = write(spark, tmp_path / "few", embeddings=(rows, "vec_id long, embedding array<float>, label int"))
    found = {r["vec_id"]: r for r in jobs.embedding_codes(spark, folder).collect()}
    assert [found[i]["code"] for i in (3, 5, 9)] == ["00000000", "01010101", "00000000"] and all(r["error"] == 0 for r in found.values())
    folder = write(spark, tmp_path / "none", embeddings=([], "vec_id long, embedding array<float>, label int"))
    assert jobs.embedding_codes(spark, folder).count() == 0


def test_only_moved_entries_are_compared_for_settled_parts(monkeypatch):
    rng = np.random.default_rng(8)
    points, entries = rng.integers(-9, 10, (200, 2)), rng.integers(-9, 10, (12, 2))
    entry, distance = vector_codes.assign(points, entries, np.ones(12, bool), np.full(200, -1), np.zeros(200, np.int64))
    moved, changed = np.arange(12) < 3, entries.copy()
    changed[:3] += 1
    compared, plain = [], vector_codes.distances
    monkeypatch.setattr(vector_codes, "distances", lambda a, b: compared.append(len(a) * len(b)) or plain(a, b))
    found, least = vector_codes.assign(points, changed, moved, entry, distance)
    every = plain(points, changed)
    assert (found == every.argmin(1)).all() and (least == every.min(1)).all()
    rescanned = int(moved[entry].sum())
    assert sum(compared) == rescanned * 12 + (200 - rescanned) * 3
