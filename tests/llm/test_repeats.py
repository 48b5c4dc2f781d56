"""Removed words against a brute-force search of all windows."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from snapwright.llm import repeats
from snapwright.llm.repeats import remove_repeats


def _expected(rows, window):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][at : at + window]), i)
    out = {}
    for i, own in words.items():
        gone = {at + k for at in range(len(own) - window + 1) if first[tuple(own[at : at + window])] < i for k in range(window)}
        out[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return out


@pytest.mark.parametrize("batch_bytes", [16 << 20, 3000])
def test_equals_brute_force(spark, monkeypatch, batch_bytes):
    monkeypatch.setattr(repeats, "BATCH_BYTES", batch_bytes)
    monkeypatch.setattr(repeats, "PART_BYTES", 20_000)
    rnd = random.Random(4)
    vocabulary = [f"w{i}" for i in range(50)] + ["é", "Ü,", "x" * 300]
    passages = [rnd.choices(vocabulary, k=n) for n in (12, 13, 14, 40, 200)]
    rows = [(1, None), (2, ""), (3, " \n "), (4, "one"), (5, "a " * 5000)]
    for i in range(10, 300):
        text = []
        for _ in range(rnd.randrange(4)):
            text += rnd.choices(vocabulary, k=rnd.randrange(30))
            passage = rnd.choice(passages)
            text += passage[rnd.randrange(3) :] if rnd.random() < 0.7 else []
        rows.append((i, rnd.choice([" ", "\n", " \t "]).join(text)))
    rows += [(i, rows[20][1]) for i in range(400, 430)]
    rnd.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, text string, start string")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(docs).collect()}
    assert found == _expected(rows, 13)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_a_phrase_in_every_text_is_dealt_over_all_parts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PART_BYTES", 20_000)
    rnd = random.Random(7)
    phrase = "to be or not to be".split()
    rows = [(i, " ".join(w for _ in range(10) for w in [*phrase, *(f"w{rnd.randrange(10**6)}" for _ in range(5))])) for i in range(200)]
    rows += [(1000 + i, rows[i][1]) for i in range(0, 200, 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(docs).collect()}
    assert found == _expected(rows, 13)

    def largest(crowded):
        batch = pa.RecordBatch.from_pydict({"doc_id": [i for i, _ in rows[:200]], "text": [t for _, t in rows[:200]]})
        sizes = {}
        for paths in repeats._paths(8, 13, crowded)([batch]):
            for part, edges in zip(paths.column("part").to_pylist(), paths.column("edges").to_pylist()):
                sizes[part] = sizes.get(part, 0) + len(edges)
        return max(sizes.values()) / sum(sizes.values())

    crowded = repeats.crowded_groups(docs, 8, 13)
    assert crowded.any()
    assert largest(crowded) < 0.3 < largest(np.zeros_like(crowded))
