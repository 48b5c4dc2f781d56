"""Ranked texts against scores worked out text by text."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from snapwright.llm import ranking
from snapwright.llm.ranking import rank_texts

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return Counter(TERM.findall("".join(c.lower() if c.isascii() else c for c in text or "")))


def expected(docs, items, k):
    counts = [(i, terms(t)) for i, t in docs]
    n_texts, all_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = {}
    for item, text in items:
        scores = []
        for doc, c in counts:
            norm = 75 + 25 * sum(c.values()) * n_texts // max(1, all_terms)
            score = sum(
                n * math.floor(1000 * math.log((2 * n_texts + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * norm))
                for t, n in terms(text).items() if t in c
            )
            scores += [(-score, doc)] if score > 0 else []
        out |= {(item, rank): (doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def check(spark, docs, items, k=3):
    texts = spark.createDataFrame([(*d, "extra") for d in docs], "doc_id bigint, text string, item_id string")
    rows = rank_texts(texts, spark.createDataFrame(items, "item_id bigint, text string"), k).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in rows} == expected(docs, items, k)


def test_same_as_all_scores(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SHARD_BYTES", 20_000)
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.randrange(1, 80)))) for i in range(600)]
    docs += [(1000 + i, docs[3][1]) for i in range(100)]  # equal scores
    check(spark, docs, [(i, " ".join(rng.choices(words, k=12))) for i in range(20)] + [(50, docs[3][1])], 5)


def test_odd_texts(spark):
    docs = [(1, None), (2, ""), (3, "--"), (4, "Ärger, ärger_x 12"), (5, "ONE one\x00two"), (6, "one"), (7, "one"), (8, "long " * 200_000), (9, "K one")]
    check(spark, docs, [(1, "one"), (2, None), (3, "?!"), (4, "Ärger X 12 12"), (5, "unknown"), (6, "LONG k"), (7, "two one one")])


def test_no_texts(spark):
    check(spark, [], [(1, "one")])
    check(spark, [(1, "one"), (2, "two")], [])
