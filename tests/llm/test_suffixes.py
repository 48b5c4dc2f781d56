"""Shared passages in made-up texts, word for word."""

import random

import pytest

from snapwright.llm import suffixes
from snapwright.llm.suffixes import remove_shared_passages


@pytest.mark.parametrize("part_bytes", [16 << 20, 4000])
def test_only_later_copies_of_long_passages_go(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(suffixes, "PART_BYTES", part_bytes)  # small parts split the run of a common passage
    rnd = random.Random(8)
    word = (f"w{i}" for i in range(10**7))
    passages = [[next(word) for _ in range(n)] for n in (20, 49, 50, 51, 90, 400)]
    rows, expected, first = [(1, None), (2, ""), (3, "one two")], {1: "", 2: "", 3: "one two"}, {}
    for doc_id in range(10, 260):
        text, kept = [], []
        for number in rnd.sample(range(6), rnd.randrange(3)) + ([3] if doc_id % 2 else []):
            own = [next(word) for _ in range(rnd.randrange(1, 40))]
            text += own + passages[number]
            kept += own + (passages[number] if len(passages[number]) < 50 or first.setdefault(number, doc_id) == doc_id else [])
        rows.append((doc_id, "\n".join(text)))
        expected[doc_id] = " ".join(kept)
    rnd.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, text string, start string")
    found = {r.doc_id: r.kept for r in remove_shared_passages(docs).collect()}
    assert found == expected


@pytest.mark.parametrize("part_bytes", [16 << 20, 4000])
def test_every_earlier_holder_counts(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(suffixes, "PART_BYTES", part_bytes)
    word = (f"w{i}" for i in range(10**7))
    rows, expected = [], {}
    for number, (common, own) in enumerate([(45, 5), (45, 10), (45, 15), (30, 40), (0, 0)]):  # a notice whose variants begin alike
        begin = [next(word) for _ in range(common)]
        variants = [begin + [next(word) for _ in range(own)] for _ in range(3)]
        for i in range(60):
            doc_id = 100 * number + i
            around = [next(word) for _ in range(8)]
            rows.append((doc_id, " ".join(around[:4] + variants[i % 3] + around[4:])))
            expected[doc_id] = " ".join(around[:4] + (variants[i % 3] if i < 3 else []) + around[4:])
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: r.kept for r in remove_shared_passages(docs).collect()} == expected


def test_empty_table(spark):
    assert remove_shared_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
