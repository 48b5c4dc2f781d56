"""Canonical length-limited Huffman codes over token ids, in arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bits that the first look at a code takes in. No code is longer unless more
#: than 2**16 ids occur; the rest of longer ones is looked up in a second table.
LOOK_BITS = 16
#: Ids in a block. Each block starts at a recorded bit and is decoded by itself.
BLOCK = 512


def code_lengths(counts: np.ndarray, max_bits: int | None = None) -> np.ndarray:
    """The code length of each id for its count, at most ``max_bits``, with the
    least total length (package-merge). Ids that never occur get 0. By default
    codes have up to ``LOOK_BITS`` bits, or two more than the ids need if these
    don't fit."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if max_bits is None:
        max_bits = LOOK_BITS if len(used) <= 1 << LOOK_BITS else (len(used) - 1).bit_length() + 2
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids need codes of more than {max_bits} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.int64)
    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        rank = np.argsort(merged, kind="stable")
        merged = merged[rank]
        levels.append(rank < len(weights))
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(weights) - 2
    for leaf in reversed(levels):
        leaves = int(leaf[:take].sum())
        lengths[order[:leaves]] += 1
        take = 2 * (take - leaves)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each id: by length, then by id."""
    codes = np.zeros(len(lengths), np.uint32)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        n = lengths[order].astype(np.int64)
        step = np.int64(1) << (n[-1] - n)
        codes[order] = (np.cumsum(step) - step) >> (n[-1] - n)
    return codes


def encode(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes of ``ids`` one after the other, and the bit at which each
    block of ``BLOCK`` ids starts."""
    n = lengths[ids].astype(np.int64)
    ends = np.cumsum(n)
    at = ends - n
    word = at >> 5
    shifted = codes[ids].astype(np.uint64) << (64 - n - (at & 31)).astype(np.uint64)
    total = int(ends[-1]) if len(ends) else 0
    out = np.zeros((total + 31) // 32 + 1, np.uint64)
    if len(ids):
        first = np.flatnonzero(np.diff(word, prepend=-1))
        sums = np.add.reduceat(shifted, first)  # codes share no bit, so adding joins them
        out[word[first]] += sums >> np.uint64(32)
        out[word[first] + 1] += sums & np.uint64(0xFFFFFFFF)
    return out.astype(">u4").tobytes()[: (total + 7) // 8], at[::BLOCK]


@dataclass
class DecodingTable:
    """The id and the code length for every value of the next ``LOOK_BITS`` bits,
    and, where codes are longer, for every value of ``more`` further bits."""

    ids: np.ndarray
    bits: np.ndarray
    more: int
    long_ids: np.ndarray
    long_bits: np.ndarray


def decoding_table(lengths: np.ndarray) -> DecodingTable:
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    longest = max(LOOK_BITS, int(lengths.max(initial=0)))
    spans = 1 << (longest - lengths[order].astype(np.int64))
    rest = (1 << longest) - int(spans.sum())
    ids = np.concatenate([np.repeat(order, spans), np.zeros(rest, np.int64)]).astype(np.uint32)
    bits = np.concatenate([np.repeat(lengths[order], spans), np.zeros(rest, np.uint8)]).astype(np.int64)
    step = 1 << (longest - LOOK_BITS)
    return DecodingTable(ids[::step].copy(), bits[::step].copy(), longest - LOOK_BITS, ids, bits)


def decode(data: bytes, starts: np.ndarray, n_ids: int, table: DecodingTable) -> np.ndarray:
    """The ``n_ids`` ids in ``data``, all blocks side by side."""
    raw = np.frombuffer(data + bytes(5), np.uint8).astype(np.uint32)
    look = raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]

    def next_bits(at: np.ndarray) -> np.ndarray:
        return look[at >> 3] >> (8 - (at & 7)).astype(np.uint32) & np.uint32(0xFFFF)

    at = starts.astype(np.int64).copy()
    out = np.zeros((len(at), BLOCK), np.uint32)
    for i in range(BLOCK if len(at) else 0):
        if i == n_ids - (len(at) - 1) * BLOCK:
            at = at[:-1]  # the last block can be shorter
            if not len(at):
                break
        code = next_bits(at)
        found, bits = table.ids[code], table.bits[code]
        if table.more and len(long := np.flatnonzero(bits > LOOK_BITS)):
            further = next_bits(at[long] + LOOK_BITS) >> np.uint32(LOOK_BITS - table.more)
            whole = code[long] << np.uint32(table.more) | further
            found[long], bits[long] = table.long_ids[whole], table.long_bits[whole]
        out[: len(at), i] = found
        at += bits
    return out.reshape(-1)[:n_ids]
