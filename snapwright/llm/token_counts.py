"""How many tokens a unigram tokenizer makes of each text, without making them.

The tokenizer picks the split of a word whose pieces have the highest summed
score. Aho-Corasick finds all vocabulary pieces in a word in one pass; dynamic
programming carries the best score and its number of pieces from character to
character. No lattice is kept and no text is rebuilt. Words repeat, so a worker
counts each one once and remembers the number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from snapwright.llm.tables import read_table
from snapwright.llm.tokens import text_slices, tokenizer_path
from snapwright.llm.words import hash_runs, text_bytes

PIECES = "piece_bpe_32k.model"
#: Stands for a space and begins every word.
SPACE = "▁"
#: What a character outside the vocabulary costs beyond the worst piece.
UNKNOWN_PENALTY = 10.0


def vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file, in the order of their ids."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class UnigramCounter:
    """Counts the pieces of words as a unigram tokenizer splits them.

    Rules of the tokenizer: of splits with equal scores, the one whose last
    piece starts earliest wins, at every character. A character that is no piece
    itself may stand as unknown; it gives one piece for each of its UTF-8 bytes
    if the vocabulary has all byte pieces, else neighbouring unknown characters
    give one piece together.
    """

    def __init__(self, pieces: list[tuple[str, float]], remember: int = 3_000_000):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        names = {p for p, _ in pieces}
        self.characters = {p for p in names if len(p) == 1}
        self.by_bytes = all(f"<0x{b:02X}>" in names for b in range(256))
        self.unknown = min(s for _, s in pieces) - UNKNOWN_PENALTY
        self.remember = remember
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def count(self, word: str) -> int:
        """Pieces of ``word``, which begins with ``SPACE``."""
        n = len(word)
        if self.characters.issuperset(word):
            best, pieces = [0.0] + [-inf] * n, [0] * (n + 1)
            for last, (length, own) in self.automaton.iter(word):  # at each character the longest first
                total = own + best[last + 1 - length]
                if total > best[last + 1]:
                    best[last + 1], pieces[last + 1] = total, pieces[last + 1 - length] + 1
            return pieces[n]
        return self._count_with_unknown(word)

    def _count_with_unknown(self, word: str) -> int:
        n = len(word)
        score, number, after_unknown = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        found: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for last, piece in self.automaton.iter(word):
            found[last].append(piece)
        for last, ending in enumerate(found):
            best, start, single = None, last, False
            for length, own in sorted(ending, reverse=True) if len(ending) > 1 else ending:
                total = own + score[last + 1 - length]
                single |= length == 1
                if best is None or total > best:
                    best, start = total, last + 1 - length
            unknown = False
            if not single and (best is None or self.unknown + score[last] > best):
                best, start, unknown = self.unknown + score[last], last, True
            more = 1
            if unknown:
                more = len(word[last].encode()) if self.by_bytes else int(not after_unknown[last])
            score[last + 1], number[last + 1], after_unknown[last + 1] = best, number[start] + more, unknown
        return number[n]

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Pieces of each whole text; a null text has none."""
        raw, bounds = text_bytes(texts)
        mark = np.frombuffer(SPACE.encode(), np.uint8)
        cut = np.append(raw == 32, False)
        if len(raw) > 2:
            cut[: len(raw) - 2] |= (raw[:-2] == mark[0]) & (raw[1:-1] == mark[1]) & (raw[2:] == mark[2])
        cut[bounds] = True
        starts = np.flatnonzero(cut[: len(raw)])
        ends = np.append(starts[1:], len(raw))[: len(starts)]
        words, first, which = np.unique(hash_runs(raw, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) + len(words) > self.remember:
            self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        new = ~np.isin(words, self.hashes, assume_unique=True)
        if new.any():
            data = raw.tobytes()
            numbers = []
            for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist()):
                word = data[a:b].decode().replace(" ", SPACE)
                numbers.append(self.count(word if word.startswith(SPACE) else SPACE + word))
            at = np.searchsorted(self.hashes, words[new])
            self.hashes, self.numbers = np.insert(self.hashes, at, words[new]), np.insert(self.numbers, at, numbers)
        total = np.concatenate([[0], np.cumsum(self.numbers[np.searchsorted(self.hashes, words)][which])])
        return np.diff(total[np.searchsorted(starts, bounds)])


@lru_cache(maxsize=1)
def _counter(path: str) -> UnigramCounter:
    return UnigramCounter(vocabulary(path))


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (of UTF-8 text) and ``n_tokens`` of each row of
    ``docs`` under the vocabulary of the sentencepiece file ``model``.

    Null and empty texts have no tokens. Rows that repeat a ``doc_id`` each
    give a row; an empty table gives none; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = part.column("text")
                sizes = np.diff(text_bytes(texts)[1])
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "n_bytes": sizes, "n_tokens": counter.count_texts(texts)})

    columns = docs.select("doc_id", "text")
    return columns.mapInArrow(count, f"doc_id {columns.dtypes[0][1]}, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document under a unigram split of the vocabulary.

    ``PIECES`` is the vocabulary of a BPE model, whose own encoder merges pieces
    by rank and gives fewer tokens. To plan a run
    with a unigram tokenizer, call ``count_tokens`` with that tokenizer's file."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path(PIECES))
