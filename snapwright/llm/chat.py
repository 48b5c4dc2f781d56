"""Conversations as training examples: token ids with a mask of what to learn.

The template marks every turn: start, role, separator, text, end. Roles and
texts are encoded by themselves, and the marks are spliced in as reserved ids
above the vocabulary, so no text can ever produce one. In texts, strings that
look like marks of this or other common templates get a backslash after their
first character; those that already have backslashes there get one more, which
makes the change reversible. So the text form is as unambiguous as the ids.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwright.llm.tables import stored
from snapwright.llm.tokens import BYTE_BPE, binary_rows, encoder, text_slices, tokenizer_path

#: Marks of this template, in the order of their reserved ids.
START, SEPARATOR, END = MARKS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
#: Control strings of other common templates.
FOREIGN = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_CONTROL = "|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in MARKS + FOREIGN)
_FIRST = re.compile(f"(?=({_CONTROL})).")
_ESCAPED = re.compile(r"(?=(" + "|".join(re.escape(c[0]) + r"\\+" + re.escape(c[1:]) for c in MARKS + FOREIGN) + r")).\\")

EXAMPLES = "conv_id bigint, n_turns bigint, ids binary, loss_mask binary, text string"


def escape(text: str) -> str:
    """``text`` without any control string, reversible by ``unescape``."""
    return _FIRST.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0], text)


def _segments(tokenizer: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer)
        for batch in batches:
            for part in text_slices(batch, "text"):
                columns = {c: part.column(c) for c in ("conv_id", "turn")}
                for c in ("role", "text"):
                    segment = pa.array(map(escape, pc.fill_null(part.column(c), "").to_pylist()), pa.string())
                    ids, lengths = enc.encode(segment)
                    columns |= {c: segment, f"{c}_ids": binary_rows(ids.astype("<u4"), lengths)}
                yield pa.RecordBatch.from_pydict(columns)

    return encode


def _assemble(first_mark: int, learn: str):
    marks = np.arange(first_mark, first_mark + 3, dtype="<u4").reshape(3, 1)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist()):
                parts, learned = [], []
                for t in turns:
                    role, text = (np.frombuffer(t[c], "<u4") for c in ("role_ids", "text_ids"))
                    parts += [marks[0], role, marks[1], text, marks[2]]
                    learned += [0, 0, 0, int(t["role"] == learn), 0]
                ends = np.cumsum([len(p) for p in parts])
                change = np.zeros(ends[-1] + 1, np.int8)
                at, before = np.append(0, ends), np.array([0, *learned, 0], np.int8)
                np.add.at(change, at, np.diff(before))
                mask = np.cumsum(change[:-1], dtype=np.int8)
                text = "".join(START + t["role"] + SEPARATOR + t["text"] + END for t in turns)
                rows.append((conv_id, len(turns), np.concatenate(parts).tobytes(), mask.tobytes(), text))
            types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.string()]
            names = [c.split()[0] for c in EXAMPLES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    return join


def format_conversations(turns: DataFrame, tokenizer: str, first_mark: int, learn: str = "assistant") -> DataFrame:
    """One training example for each conversation of ``turns`` (``conv_id``,
    ``turn``, ``role``, ``text``): its ``ids`` (little-endian unsigned 32-bit),
    a ``loss_mask`` with one byte for each id, and the ``text`` form.

    Turns are encoded where they lie; only a conversation's own ids meet in one
    row. The mask is 1 on the texts of role ``learn``. ``first_mark`` is the
    first of three ids outside the vocabulary. A null role or text is empty.
    Turns come by ``turn``, nulls first, equal ones by role and text; repeated
    rows are repeated turns. Rows without ``conv_id`` belong to no conversation
    and are left out. An empty table gives no rows; other columns are ignored.
    """
    columns = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", "role", "text")
    kind = columns.schema["turn"].dataType.simpleString()
    encoded = columns.mapInArrow(_segments(tokenizer), f"conv_id bigint, turn {kind}, role string, role_ids binary, text string, text_ids binary")
    turn = F.struct("turn", "role", "text", "role_ids", "text_ids")
    return encoded.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).mapInArrow(_assemble(first_mark, learn), EXAMPLES)


def _decode(tokenizer: str, first_mark: int):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = encoder(tokenizer).tokenizer
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                ids, mask = np.frombuffer(r["ids"], "<u4"), np.frombuffer(r["loss_mask"], np.int8)
                marks = np.flatnonzero(ids >= first_mark)
                spans = [(a + 1, b) for a, b in pairwise(marks.tolist()) if ids[a] != first_mark + 2]
                segments = [unescape(s) for s in decoder.decode_batch([ids[a:b].tolist() for a, b in spans], skip_special_tokens=False)]
                learned = "".join(s for s, (a, b) in zip(segments, spans) if mask[a:b].any())
                digest = hashlib.sha256("".join(s + "\n" for s in segments).encode()).hexdigest()
                rows.append((r["conv_id"], len(spans) // 2, digest, len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(r["text"])))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    return decode


def conversation_digest(turns: DataFrame) -> DataFrame:
    """Format ``turns``, write the examples, and return what a reader finds in
    each: its turns, and the text under the loss mask."""
    tokenizer = tokenizer_path(BYTE_BPE)
    first_mark = encoder(tokenizer).tokenizer.get_vocab_size()
    examples = stored(format_conversations(turns, tokenizer, first_mark), "chat-examples")
    return examples.mapInArrow(
        _decode(tokenizer, first_mark),
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )
