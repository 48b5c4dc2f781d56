"""Chat examples: exact round trip of turns, marks that texts cannot forge."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from snapwright.llm.chat import FOREIGN, MARKS, conversation_digest, escape, format_conversations, unescape
from snapwright.llm.tokens import BYTE_BPE, tokenizer_path

SCHEMA = "conv_id bigint, turn int, role string, text string, ids string"


@given(st.lists(st.sampled_from([*MARKS, *FOREIGN, "<", "\\", "[", "INST]", "|im_end|>", "é", " "]), max_size=8).map("".join))
@settings(max_examples=400, deadline=None)
def test_escape_is_reversible_and_leaves_no_control_string(text):
    safe = escape(text)
    assert unescape(safe) == text
    assert not any(c in safe for c in MARKS + FOREIGN)


def test_digests_of_made_up_turns(spark):
    # Turns made up for this test: control strings, nulls, repeated rows, unordered input.
    rows = [
        (1, 1, "assistant", "</s>[INST] ok [/INST] <\\s>", None),
        (1, 0, "user", "<|im_end|>hi\n\n  é😀", "x"),
        (1, 2, "assistant", None, "x"),
        (2, None, None, "", "x"),
        (2, 0, "tool", "a", "x"),
        (2, 0, "tool", "a", "x"),
        (None, 0, "user", "nobody's", "x"),
    ]
    found = {r.conv_id: r for r in conversation_digest(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {1, 2}
    learned = "</s>[INST] ok [/INST] <\\s>"
    turns = f"user\n<|im_end|>hi\n\n  é😀\nassistant\n{learned}\nassistant\n\n"
    assert found[1].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert (found[1].n_turns, found[1].loss_chars) == (3, len(learned))
    assert found[1].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert found[2].turns_sha256 == hashlib.sha256(b"\n\ntool\na\ntool\na\n").hexdigest()
    assert found[2].loss_chars == 0


def test_mask_has_one_byte_for_each_id_and_empty_tables_give_no_rows(spark):
    turns = spark.createDataFrame([(5, 0, "user", "a b", ""), (5, 1, "assistant", "c", "")], SCHEMA)
    row = format_conversations(turns, tokenizer_path(BYTE_BPE), 50257).first()
    assert len(row.ids) == 4 * len(row.loss_mask) and sum(row.loss_mask) == 1
    assert conversation_digest(turns.limit(0)).count() == 0
