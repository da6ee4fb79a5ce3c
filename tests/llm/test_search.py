"""Lexical search against scores worked out term by term."""

import math
import random
import re
from collections import Counter

from pagestar.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def brute_force(docs, items, top):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    n_docs, length = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, tf in counts:
            m = 50 + 50 * sum(tf.values()) * n_docs // length
            score = 0
            for term in set(terms(text)) & set(tf):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                score += weight * (1_000_000_000 * tf[term] // (1000 * tf[term] + 20 * m))
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id or 0, doc_id))
        out += [(item_id, rank + 1, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:top])]
    return sorted(out, key=str)


def test_search_equals_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    known = ["Ädam", "straße", "naïve", "x", "X1", "the", "of", "日本", "42", *(f"w{k}" for k in range(60))]

    def text(n):
        return "".join(rng.choice(known) + rng.choice([" ", "-", "_", "\n", ".\x00", "'"]) for _ in range(n))

    docs = [(k, text(rng.choice([1, 5, 30, 200]))) for k in range(400)]
    docs += [(None, "the naïve"), (401, None), (402, ""), (403, "-.-"), (404, "of " * 50_000), (405, docs[3][1]), (3, docs[3][1])]
    items = [(k, text(rng.choice([1, 3, 40]))) for k in range(90)] + [(90, None), (91, "?"), (None, "the 日本"), (91, "ädam ÄDAM")]
    made = [spark.createDataFrame([(*row, 1) for row in rows], f"{key} long, text string, score int")
            for rows, key in ((docs, "doc_id"), (items, "item_id"))]
    want = brute_force(docs, items, 7)
    assert want

    def found(sizes):
        return sorted((tuple(r) for r in search.search_documents(spark, *made, top=7, sizes=sizes).collect()), key=str)

    assert found(search.Sizes()) == want
    # Small tiles and several passes give the same.
    monkeypatch.setattr(search, "PASS_TERMS", 400)
    assert found(search.Sizes(queries=8, terms=16, documents=33)) == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.search_documents(spark, docs.limit(0), items).count() == 0
    assert search.search_documents(spark, docs, items.limit(0)).count() == 0
    assert search.search_documents(spark, docs, items).count() == 1
