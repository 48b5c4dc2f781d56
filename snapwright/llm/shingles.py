"""Sets of word shingles of whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from snapwright.llm.words import gram_hashes, words_of


def shingle_sets(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``size`` lower-cased words of each text, as
    ascending 64-bit hashes one text after the other, and their bounds. A text
    with fewer words has one shingle of all of them; one without words has none."""
    words = words_of(texts, lower=True)
    counts = words.counts()
    grams = gram_hashes(words.hashes, size)
    whole = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(whole)])
    hashes = np.zeros(bounds[-1], np.uint64)
    first = np.ones(len(hashes), bool)
    for start, end, a, b in zip(bounds.tolist(), bounds[1:].tolist(), words.bounds.tolist(), words.bounds[1:].tolist()):
        if b - a >= size:
            own = hashes[start:end]
            own[:] = grams[a : b - size + 1]
            own.sort()
            np.not_equal(own[1:], own[:-1], out=first[start + 1 : end])
        elif b > a:
            hashes[start:end] = gram_hashes(words.hashes[a:b], b - a)
    return hashes[first], np.concatenate([[0], np.cumsum(first)])[bounds]
