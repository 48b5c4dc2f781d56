"""Whole texts to token ids, exactly as the tokenizers library encodes them.

Both byte-level and word-end vocabularies never join characters across certain
places, such as a space before a letter. Texts are cut there, equal pieces are
encoded once, and the ids are put back together. Prose repeats its words so
often that most pieces are found in the worker's bounded memory of pieces seen
before.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snapwright.llm.words import hash_runs, text_bytes

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder``, by default in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the runs ``[start, start + length)``, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - ends + lengths, lengths) + np.arange(total)


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows that hold about ``max_bytes`` of text; a longer
    text is a run of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes) // max_bytes
    bounds = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for a, b in zip(bounds, bounds[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def _cuts(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where texts may be cut: at their bounds, before a space that a character
    other than white space follows, between a letter and a full stop or comma,
    and between a lone line feed and a letter. Only ASCII and the letters of
    Latin-1 count as known characters; no cut is made beside others."""
    n = len(raw)
    latin = np.zeros(n + 3, bool)  # second byte of a letter from U+00C0 to U+00FF
    latin[3:] = (np.concatenate([[0], raw[:-1]]) == 0xC3) & (raw != 0x97) & (raw != 0xB7) if n else False
    byte = np.concatenate([[0, 0, 0], raw, [0, 0]]).astype(np.uint8)
    letter = ((byte | 32) >= 97) & ((byte | 32) <= 122)
    known = (byte > 32) & (byte < 127)
    here, following = byte[3:-2], byte[4:-1]
    letter_before = letter[2:-3] | latin[2:-1]
    known_start = known | (byte == 0xC3)
    cut = (here == 32) & known_start[4:-1]
    cut |= ((here == 46) | (here == 44)) & letter_before
    cut |= (byte[2:-3] == 10) & (letter[3:-2] | (here == 0xC3)) & (known[1:-4] | latin[1:-2])
    cut = np.append(cut, False)
    cut[bounds] = True
    return np.flatnonzero(cut[:n])


class TextEncoder:
    """Token ids of whole texts. ``remember`` bounds the pieces kept in memory,
    at about 20 bytes each."""

    def __init__(self, path: str, remember: int = 3_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() < 1 << 16 else np.uint32
        self.remember = remember
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.starts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.sizes, self.ids = np.zeros(0, np.int32), np.zeros(0, self.dtype)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int32, len(encoded))
        ids = np.fromiter(chain.from_iterable(encoded), self.dtype, int(sizes.sum()))
        at = np.searchsorted(self.hashes, hashes)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.hashes, self.sizes = np.insert(self.hashes, at, hashes), np.insert(self.sizes, at, sizes)
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` one after the other, and the number of ids of
        each text. A null text has none."""
        raw, bounds = text_bytes(texts)
        starts = _cuts(raw, bounds)
        ends = np.append(starts[1:], len(raw))[: len(starts)]
        pieces, first, which = np.unique(hash_runs(raw, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) + len(pieces) > self.remember:
            self._forget()
        new = ~np.isin(pieces, self.hashes, assume_unique=True)
        if new.any():
            data = raw.tobytes()
            self._learn(pieces[new], [data[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
        at = np.searchsorted(self.hashes, pieces)[which]
        lengths = self.sizes[at].astype(np.int64)
        filled = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[ragged(self.starts[at], lengths)], np.diff(filled[np.searchsorted(starts, bounds)])


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for the tokenizer file at ``path``."""
    return TextEncoder(path)


def ids_with_end(enc: TextEncoder, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``enc.encode``, with ``end_id`` after each text."""
    ids, lengths = enc.encode(texts)
    at = np.cumsum(lengths)
    return np.insert(ids, at, end_id), lengths + 1


def binary_rows(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """One binary value for each run of ``lengths`` items of ``values``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]) * values.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]
    ).cast(pa.binary())
