"""Spelling variants, ranked search and secret scans against brute force.
All texts, keys and passwords here are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablesync.llm import lexical, secret_scan, shingles, spelling

LOWER = str.maketrans({i: i + 32 for i in range(65, 91)})
DOCS = "doc_id long, text string, word string, n int, score string"


def noisy_texts(seed: int, texts: int, words: int) -> list[str]:
    """Texts of frequent words, some with a slip, some with accents or capitals."""
    r = random.Random(seed)
    known = ["".join(r.choice("abeéñort") for _ in range(r.randrange(4, 11))) for _ in range(120)]
    out = []
    for _ in range(texts):
        line = []
        for _ in range(words):
            w = known[min(int(r.expovariate(0.06)), 119)]
            if r.random() < 0.2:
                i = r.randrange(len(w))
                w = w[:i] + r.choice(["", "a", "e" + w[i]]) + w[i + 1 :]
            line.append(r.choice([w, w, w, w.upper(), w.title()]) + r.choice([" ", " ", ", ", "\n", "7", "÷"]))
        out.append("".join(line))
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Ordinary and odd rows: nulls, empty and repeated texts, ties, a missing id, one long text."""
    texts = [None, "", " \n", "...", "one", *noisy_texts(1, 40, 150), *noisy_texts(2, 1, 30_000)]
    rows = [(i, t) for i, t in enumerate(texts)]
    return [*rows, rows[9], rows[9], (500, texts[9]), (None, texts[10]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, None) for r in rows], DOCS)


def spelling_by_pairs(rows: list[tuple], letters: int, least: int, ratio: int) -> dict:
    counts = Counter()
    for i, text in rows:
        for w in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(LOWER)):
            mark = zlib.crc32(f"{'' if i is None else i}:{w}".encode())
            at = mark % len(w)
            counts[w if mark % 199 else w[:at] + w[at + 1 :]] += 1
    words = {w: n for w, n in counts.items() if len(w) >= letters and n >= least}

    def near(a: str, b: str) -> bool:
        if len(a) > len(b):
            a, b = b, a
        i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a != b and (len(b) - len(a) == 1 and a[i:] == b[i + 1 :] or len(a) == len(b) and a[i + 1 :] == b[i + 1 :])

    around = {w: [v for v in words if abs(len(v) - len(w)) < 2 and near(w, v)] for w in words}
    best = {w: min(found, key=lambda v: (-words[v], v)) for w, found in around.items() if found}
    form = {w: v for w, v in best.items() if words[v] >= ratio * words[w]}
    out = {}
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n, len(around[w]), words.get(form.get(w)))
    return out


def test_spelling_variants_equal_all_pairs(spark, rows, docs):
    for letters, least, ratio in ((6, 5, 5), (4, 1, 2)):
        found = spelling.spelling_variants(docs, letters, least, ratio)
        want = spelling_by_pairs(rows, letters, least, ratio)
        assert {r["word"]: tuple(r)[1:] for r in found.collect()} == want
        assert found.count() == len(want) and any(v[0] for v in want.values())
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_words_of_long_texts_stay_whole(spark):
    text = ("x" * 70_000 + " ") + "word " * 30_000 + "é" * 66_000
    got = spelling.word_counts(spark.createDataFrame([(1, text)], "doc_id long, text string"), slips=0)
    assert {(len(r["word"]), r["n"]) for r in got.collect()} == {(70_000, 1), (4, 30_000), (66_000, 1)}


def test_pivots_are_the_cheapest_that_do_not_overlap():
    r = random.Random(3)
    for _ in range(300):
        places = sorted(r.sample(range(9), r.randrange(3, 7)))
        costs = [r.randrange(9) for _ in places]
        cost = dict(zip(places, costs))
        a, b = spelling.pivots(places, costs)
        assert b - a >= 2
        assert cost[a] + cost[b] == min(cost[x] + cost[y] for x in places for y in places if y - x >= 2)


def ranking_of_all(rows: list[tuple], items: list[tuple], size: int) -> set:
    terms = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER)) for _, t in rows]
    n, total = sum(map(bool, terms)), sum(map(len, terms))
    df = Counter(w for t in terms for w in set(t))
    out = set()
    for name, text in items:
        scored = []
        for (doc, _), have in zip(rows, terms):
            tf, m = Counter(have), 75 + 25 * len(have) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * tf[w] // (1000 * tf[w] + 12 * m))
                for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)) if w in tf
            )
            scored += [(-score, doc is None, doc or 0)] if score > 0 else []
        out |= {(name, rank, None if missing else doc, -score) for rank, (score, missing, doc) in enumerate(sorted(scored)[:size], 1)}
    return out


def test_ranking_equals_scores_of_all_documents(spark, rows, docs):
    more = [(1000 + i, t) for i, t in enumerate(noisy_texts(5, 600, 40))]
    r = random.Random(6)
    items = [(i, " ".join(r.sample(more[i][1].split(), 8) * (1 + i % 2))) for i in range(25)] + [(90, None), (91, ""), (92, "zzz"), (None, more[0][1])]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    for size in (3, 20):
        found = lexical.rank_documents(table, asked, size).collect()
        want = ranking_of_all(rows + more, items, size)
        assert {tuple(x) for x in found} == want and len(found) == len(want)
    assert lexical.rank_documents(table.limit(0), asked).count() == 0
    assert lexical.rank_documents(table, asked.limit(0)).count() == 0


def test_blocks_are_skipped_only_below_the_mark():
    r = np.random.default_rng(1)
    kinds = [r.permutation(60)[:12] for _ in range(8)]  # documents of eight topics
    lists = [np.unique(np.concatenate([r.choice(kinds[i % 8], 8), r.integers(0, 60, 2)])) for i in range(3000)]
    cuts = np.concatenate([[0], np.cumsum([len(x) for x in lists])])
    scores = r.integers(1, 1000, cuts[-1])
    segment = lexical.Segment(pa.array(range(3000)), cuts, np.concatenate(lists), scores)
    looked = []
    for kind in kinds:
        terms, times, weigh, best = np.sort(kind[:6]), np.ones(6, np.int64), np.zeros(60, np.int64), lexical.Best(5)
        weigh[terms] = 1
        add = best.add
        best.add = lambda scores, *rest: (looked.append(len(scores)), add(scores, *rest))
        segment.search(terms, times, weigh, best)
        every = np.add.reduceat(weigh[segment.terms] * scores, cuts[:-1])
        assert best.rows[0].tolist() == sorted(every.tolist(), reverse=True)[:5]
    assert sum(looked) < 0.8 * 8 * 3000


def test_hashes_do_not_depend_on_pieces(monkeypatch):
    texts = pa.array(["ab " * 50 + "c" * 200 + " d", None, "x", "ab"])
    whole, ends = shingles.word_hashes(texts)
    monkeypatch.setattr(shingles, "_PIECE", 16)
    pieces, same = shingles.word_hashes(texts)
    assert (whole == pieces).all() and (ends == same).all() and whole[0] == whole[-1]


def identifiers(seed: int, n: int) -> list[str]:
    """Pronounceable words, alone and joined as in code and paths."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("bcdfghjklmnpqrstvwxyz") + r.choice("aeiou") for _ in range(r.randrange(2, 5)))
    forms = ["_".join, "-".join, lambda w: "".join(x.title() for x in w), lambda w: "/" + "/".join(w), lambda w: w[0].upper() + str(r.randrange(99)), " ".join]
    return [r.choice(forms)([word() for _ in range(4)]) for _ in range(n)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, " ".join(identifiers(i, 30))) for i in range(200)]
    return secret_scan.train(secret_scan.labelled_samples(spark.createDataFrame(rows, "doc_id long, text string")))


def test_patterns_find_what_they_state(model):
    cases = {
        "password: hunter2hunter2": "assign:0:24", 'API_KEY = "abc/def+ghi="': "assign:0:23", "token=short": "", "ſecret=abcdefabcdefghi": "",
        "token=api_key : abcdefghijklmnop": "", "é😀 secret='aaaaaaaaaaaa' ": "assign:3:23", "AKIA" + "B" * 13: "", "xAKIA" + "B" * 14: "access:1:19",
        "0123456789abcdef": "hex:0:16", "0123456789abcde": "", "passwd=" + "0" * 16: "assign:0:23,hex:7:23",
    }
    for text, want in cases.items():
        assert ",".join(f"{k}:{a}:{b}" for a, k, b in secret_scan.spans(text, model, 1.5) if k != "random") == want, text


def test_models_tell_random_strings_from_words(spark, model):
    r = random.Random(8)
    keys = ["".join(r.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(24)) for _ in range(400)]
    words = identifiers(999, 400)
    found = lambda text: any(kind == "random" for _, kind, _ in secret_scan.spans(text, model, 1.5))
    assert sum(map(found, keys)) > 0.98 * len(keys) and sum(map(found, words)) < 0.02 * len(words)
    assert not secret_scan.train(spark.createDataFrame([("abc", True)], "text string, random boolean")).any()


def test_secrets_of_odd_rows(spark, rows, docs, scratch, model):
    key = "f" * 20 + " Xk29fLq0ZpT4vBn8RsW3"
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(900, key)], "doc_id long, text string"))
    found = secret_scan.find_secrets(table, model).collect()
    assert len(found) == len(rows) + 1
    assert [tuple(s) for r in found if r["doc_id"] == 900 for s in r["spans"]] == [(0, "hex", 20), (21, "random", 41)]
    assert all(not r["spans"] for r in found if r["doc_id"] in (0, 1, 2, 3, 4))
    prose = [(i, " ".join(identifiers(i, 30))) for i in range(200)]
    spark.createDataFrame([*prose, (900, key), (901, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    row = secret_scan.secrets_at(spark, scratch).where("doc_id = 900").first()
    assert (row["n_hex"], row["base_sha256"], row["spans"]) == (1, hashlib.sha256(b"hex:0:20").hexdigest(), "hex:0:20,random:21:41")
    assert secret_scan.find_secrets(docs.limit(0), model).count() == 0
