"""Words of whole texts as 64-bit hashes, in arrays over many texts at once.

Words are maximal runs of characters other than the space and the control
characters tab to carriage return. These are single bytes in UTF-8, so words
are found in the raw bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ODD = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 63, 4096, np.uint64) * np.uint64(2) + np.uint64(1)
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)  # keeps the first n of eight bytes
#: Longer runs of bytes are hashed one by one.
LONG_RUN = 256


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after the other, and the bounds of each text.
    A null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_runs(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each run ``[start, end)``; runs are not
    empty. Eight bytes are read at a time, and each such group is mixed with an
    odd number for its place in the run."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(raw) + 1, "<u8", padded, strides=(1,))  # the bytes from every position on
    total = mix(eight[starts] & _FIRST[np.minimum(lengths, 8)]) + lengths.astype(np.uint64)
    longer = np.flatnonzero(lengths > 8)
    for at in range(8, LONG_RUN, 8):
        group = eight[starts[longer] + at] & _FIRST[np.minimum(lengths[longer] - at, 8)]
        total[longer] += mix(group + _ODD[at // 8])
        longer = longer[lengths[longer] > at + 8]
    for run in longer:
        at = np.arange(LONG_RUN, lengths[run], 8)
        group = eight[starts[run] + at] & _FIRST[np.minimum(lengths[run] - at, 8)]
        total[[run]] += mix(group + at.astype(np.uint64) * _ODD[0]).sum(keepdims=True)
    return mix(total)


@dataclass
class Words:
    """``hashes`` of all words in order, the ``starts`` and ``ends`` of their
    bytes in ``raw``, and ``bounds`` of each text's words among them."""

    raw: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """The words of each text; ``lower`` maps A-Z to a-z first."""
    raw, offsets = text_bytes(texts)
    if lower:
        raw = np.where((raw >= 65) & (raw <= 90), raw | 32, raw)
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    solid = (raw != 32) & ((raw < 9) | (raw > 13))
    before = np.concatenate([[False], solid[:-1]]) if len(raw) else solid
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.concatenate([solid[1:], [False]]) if len(raw) else solid
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return Words(raw, starts, ends, hash_runs(raw, starts, ends), np.searchsorted(starts, offsets))


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of each run of ``n`` following words. Runs may cross from
    one text to the next; callers drop those."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        total += words[i : i + len(total)] * _ODD[i + 1]
    return mix(total)


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's words where ``keep`` is true, joined by one space."""
    starts, ends = words.starts[keep], words.ends[keep]
    lengths = ends - starts + 1
    total = np.cumsum(lengths)
    at = np.repeat(starts - total + lengths, lengths) + np.arange(total[-1] if len(total) else 0)
    out = np.append(words.raw, np.uint8(32))[at]
    out[total - 1] = 32
    kept = np.concatenate([[0], np.cumsum(keep)])[words.bounds]
    bounds = np.concatenate([[0], total])[kept]
    some = np.diff(bounds) > 0
    solid = np.ones(len(out), bool)
    solid[bounds[1:][some] - 1] = False  # no space after the last word of a text
    offsets = np.concatenate([[0], np.cumsum(np.diff(bounds) - some)])
    return pa.Array.from_buffers(pa.large_string(), len(some), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out[solid])])
