"""Benchmark passages in made-up texts, with replaced words."""

import random
from itertools import combinations

from snapwright.llm import decontamination
from snapwright.llm.decontamination import contaminated


def test_passages_with_replaced_words(spark, monkeypatch):
    rnd = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    items = [(i, " ".join(rnd.choices(words, k=rnd.randrange(14, 50))), "x") for i in range(20)] + [(90, None, "x"), (91, "two words", "x")]
    docs, expected = [(1, None, "x"), (2, "", "x"), (3, "two words", "x")], set()
    for i in range(300):
        text = rnd.choices(words, k=rnd.randrange(0, 200))
        if i % 3 == 0:
            item = rnd.randrange(20)
            passage = items[item][1].upper().split()
            if i % 2:
                passage[rnd.randrange(len(passage))] = "other"
            at = rnd.randrange(len(text) + 1)
            text[at:at] = passage
            expected.add((100 + i, item))
        docs.append((100 + i, " \n".join(text), "x"))
    docs.append((900, items[0][1][: items[0][1].index(" ", 30)], "x"))  # a few words only
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, words string")
    bench = spark.createDataFrame(items, "item_id bigint, text string, words string")
    for limit in (decontamination.BROADCAST_SEEDS, 0):
        monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", limit)
        assert {(r.doc_id, r.item_id) for r in contaminated(frame, bench).collect()} == expected
    assert contaminated(frame.limit(0), bench).count() == contaminated(frame, bench.limit(0)).count() == 0


def test_any_two_replaced_words_of_thirteen(spark):
    short, long = [f"a{i}" for i in range(13)], [f"b{i}" for i in range(60)]
    rows, expected = [], {}

    def add(words, replaced, found):
        text = ["other" if i in replaced else w for i, w in enumerate(words)]
        expected.update({len(rows): found} if found else {})
        rows.append((len(rows), " ".join(["before", "it", *text, "after", "it"])))

    for pair in combinations(range(13), 2):
        add(short, pair, (1, 11, 2))
    for one in range(13):
        add(short, [one], (1, 12, 2))
    for three in combinations(range(13), 3):
        add(short, three, None)
    for phase in range(5):  # every fifth word
        start = next(at for at in range(48) if sum(i % 5 == phase for i in range(at, at + 13)) == 2)
        add(long, range(phase, 60, 5), (2, 11, 2 + start))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    bench = spark.createDataFrame([(1, " ".join(short)), (2, " ".join(long))], "item_id bigint, text string")
    assert {r.doc_id: (r.item_id, r.n_equal, r.first_word) for r in contaminated(docs, bench).collect()} == expected


def test_a_long_text_with_a_match_at_every_word(spark):
    item = [f"a{i}" for i in range(20)]
    docs = spark.createDataFrame([(1, " ".join(item * 1000)), (2, "nothing of it")], "doc_id bigint, text string")
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    assert [tuple(r) for r in contaminated(docs, bench).collect()] == [(1, 1, 13, 0)]
