"""Hashes of words, and counts of values that sketches share."""

import numpy as np
import pyarrow as pa

from snapwright.llm.minhash import COLUMNS, _shared_values
from snapwright.llm.shingles import shingle_sets
from snapwright.llm.words import LONG_RUN, words_of


def test_equal_words_have_equal_hashes_and_others_do_not():
    lengths = [1, 7, 8, 9, 16, 17, LONG_RUN - 1, LONG_RUN, LONG_RUN + 1, LONG_RUN + 8, 5000]
    words = ["a" * n for n in lengths]
    for n in lengths:  # one other character, in the first, middle and last place
        words += {"a" * i + "b" + "a" * (n - i - 1) for i in (0, n // 2, n - 1)}
    texts = pa.array([" ".join(words), None, "", "\t".join(reversed(words))])
    found = words_of(texts)
    assert found.counts().tolist() == [len(words), 0, 0, len(words)]
    assert len(set(found.hashes.tolist())) == len(set(words)) == len(words)
    assert (found.hashes[: len(words)] == found.hashes[len(words) :][::-1]).all()


def test_shingle_sets_of_short_repeated_and_missing_texts():
    texts = ["a b c d e f", "A B C D E", "x x x x x x x x", "a b", "", None, "a b", "a b c d e"]
    hashes, bounds = shingle_sets(pa.array(texts))
    sets = [hashes[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    assert [len(s) for s in sets] == [2, 1, 1, 1, 0, 0, 1, 1]
    assert sets[1] == sets[7] and sets[1][0] in sets[0] and sets[3] == sets[6]
    assert all(s == sorted(s) for s in sets)


def test_shared_values_equal_a_count_by_sets():
    rng = np.random.default_rng(3)
    for n_texts, n_values in ((1, 5), (9, 40), (40, 3 * COLUMNS)):
        sketches = [np.unique(rng.integers(0, n_values, n_values // 2).astype(np.uint64)) for _ in range(n_texts)]
        sketches[0] = sketches[0][:0]
        every = np.arange(n_texts)
        for a, b in ((every, every), (every[: n_texts // 2], every[n_texts // 2 :])):
            found = _shared_values(sketches, a, b)
            for i, j in ((i, j) for i in a for j in b if i != j):
                assert found[i - a[0], j - b[0]] == len(set(sketches[i].tolist()) & set(sketches[j].tolist()))
