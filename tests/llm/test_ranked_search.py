"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from faregrid.llm import ranked_search
from faregrid.llm.ranked_search import best_documents, terms_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs, items, k):
    counts = [(key, Counter(terms(text))) for key, text, *_ in docs]
    total = sum(sum(c.values()) for _, c in counts)
    n = sum(bool(c) for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    rows = []
    for item, query in wanted.items():
        scored = []
        for key, c in counts:
            length = 50 + 50 * sum(c.values()) * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 20 * length)) for t in query if c[t])
            if score > 0:
                scored.append((-score, key))
        rows += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


def test_terms():
    for text in (None, "", "Don't STOP-me9 now", "Élan ÉTÉ naïve x", "a_b`c{d}~\x7fe", "日本語 text"):
        assert [t.decode() for t in terms_of(text)] == terms(text)


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEMS", 3)
    draw = random.Random(3)
    words = [f"Word{i}" for i in range(150)]
    docs = [(i, " ".join(draw.choices(words, weights=range(1, 151), k=draw.choice((0, 1, 5, 40, 300)))), "x")
            for i in range(400)]
    docs += [(1000 + i, docs[7][1] or "word1", None) for i in range(30)] + [(2000, None, "x"), (2001, "?!", "x")]
    items = [(1, "word3, word9 WORD3"), (2, None), (3, "unknown"), (4, " ".join(words)), (5, "word149"),
             (6, "word1"), (6, "word2"), (7, " ".join(words[:70]))]
    # Extra columns share names with what the search itself uses.
    frame = spark.createDataFrame(docs, "doc_id long, text string, terms string").repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    for k in (1, 10, 50):
        got = sorted(map(tuple, best_documents(frame, asked, k).collect()))
        assert got == brute_force(docs, items, k)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(docs.limit(0), items).isEmpty()
    assert best_documents(docs, items.limit(0)).isEmpty()
    assert best_documents(spark.createDataFrame([(1, None)], docs.schema), items).isEmpty()
