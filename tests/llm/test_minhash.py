"""Near-duplicate groups against all pairs of shingle sets."""

import random
import re

import numpy as np
import pandas as pd

from snapwright.llm.minhash import SHORT_SET, _joining_links, near_duplicates


def _expected(rows):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1 if words else 0))}
    group = {d: d for d in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d]) for d in sets}


def test_groups_equal_all_pairs(spark):
    rnd = random.Random(11)
    words = [f"w{i}" for i in range(4000)]
    passage = rnd.choices(words, k=60)
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one TWO"), (6, "one two three"), (7, "É x"), (8, "é x")]
    for i in range(100, 160):  # a common passage in otherwise different texts
        rows.append((i, " ".join(passage + rnd.choices(words, k=rnd.randrange(5, 60)))))
    for base in range(1000, 3000, 100):  # chains of edits around the threshold
        text = rnd.choices(words, k=rnd.randrange(20, 300))
        for step in range(rnd.randrange(1, 25)):
            rows.append((base + step, "  ".join(text)))
            text = text[:]
            for _ in range(rnd.randrange(0, 1 + len(text) // 45)):
                text[rnd.randrange(len(text))] = rnd.choice(words)
    rows.append((9000, " ".join(rnd.choices(words, k=30_000))))
    rnd.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, text string, component string")
    found = near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _expected(rows)
    assert len(found) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_very_long_texts_at_the_threshold(spark):
    """Sets that share one shingle too few are not linked, however large."""
    own = 57_000
    rows = []
    for first_id, shared in ((1, 6 * own - 1), (3, 6 * own)):  # 75 percent of the union at 6 * own
        common = " ".join(f"{first_id}c{i}" for i in range(shared + 4))
        for doc_id in (first_id, first_id + 1):
            rows.append((doc_id, common + " " + " ".join(f"{doc_id}d{i}" for i in range(own))))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {1: (7 * own - 1, 1), 2: (7 * own - 1, 2), 3: (7 * own, 3), 4: (7 * own, 3)}


def test_mixed_list_of_short_and_long_sets():
    """Comparing a block at once finds the same groups as comparing pairs."""
    rng = np.random.default_rng(3)
    block, sets = [], []
    for base in range(6):
        size = SHORT_SET + (base % 3 - 1) * 400
        values = rng.choice(1 << 62, size, replace=False).astype(np.uint64)
        for i in range(30):
            changed = np.unique(np.concatenate([values[i * 3 :], rng.choice(1 << 62, i * 3, replace=False).astype(np.uint64)]))
            sets.append(set(changed.tolist()))
            held = changed.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :5] if len(changed) > SHORT_SET else (changed >> np.uint64(32)).astype(np.uint32)
            n = len(sets)
            block.append((n, n, len(changed), 0, held.tobytes()))
    frame = pd.DataFrame(block, columns=["doc_id", "component", "n_shingles", "own_block", "shingles"])
    links = _joining_links(75)((0, 0, 0), frame)
    group = list(range(len(sets) + 1))
    for a, b in zip(links.a, links.b):
        assert 100 * len(sets[a - 1] & sets[b - 1]) >= 75 * len(sets[a - 1] | sets[b - 1])
        group = [group[a] if g == group[b] else g for g in group]
    assert len(set(group[1:])) == 6


def test_copies_and_repeated_ids(spark):
    text = "one text that very many documents hold word for word"
    rows = [(i, text) for i in range(500, 0, -1)] + [(900, "another text of a few words"), (900, "another text of a few words")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(found) == 502 and {(r.doc_id, r.component_id) for r in found} == {(i, 1) for i in range(1, 501)} | {(900, 900)}
