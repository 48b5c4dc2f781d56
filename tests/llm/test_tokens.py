"""Token ids, token files, packing and counts against the tokenizers library."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from snapwright.llm import huffman
from snapwright.llm.packing import pack_documents
from snapwright.llm.token_counts import PIECES, UnigramCounter, count_tokens, vocabulary
from snapwright.llm.token_files import read_token_file, write_token_file
from snapwright.llm.tokens import BYTE_BPE, WORD_BPE, TextEncoder, tokenizer_path

TEXT = st.text(st.sampled_from("abcT's.,;\n\t   éÉ×÷ß«😀́　\x1f09▁<|>"), max_size=30)
SCHEMA = "doc_id bigint, text string, source string, ids string"
ODD_ROWS = [
    (3, "some words, and more words.\nThen others", "web", "x"),
    (1, None, "web", "x"),
    (2, "", None, "x"),
    (9, "word " * 3000, "book", None),
    (9, "a repeated id", "book", None),
    (4, "some words, and more words.\nThen others", "web", "x"),
]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_encoder_equals_the_library(name):
    enc = TextEncoder(tokenizer_path(name), remember=500)

    @given(st.lists(st.none() | TEXT, max_size=6))
    @settings(max_examples=300, deadline=None)
    def check(texts):
        ids, lengths = enc.encode(pa.array(texts, pa.string()))
        expected = [enc.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert lengths.tolist() == list(map(len, expected)) and ids.tolist() == sum(expected, [])

    check()


@given(st.lists(st.integers(0, 60), max_size=1500), st.integers(0, 50))
@settings(max_examples=60, deadline=None)
def test_huffman_round_trip(ids, heavy):
    ids = np.array(ids + [heavy] * 3000 * (heavy % 2), np.int64)
    lengths = huffman.code_lengths(np.bincount(ids, minlength=1) ** 3)
    assert (0.5 ** lengths[lengths > 0].astype(float)).sum() <= 1 and lengths.max(initial=0) <= huffman.LOOK_BITS
    data, blocks = huffman.encode(ids, lengths, huffman.canonical_codes(lengths))
    table = huffman.decoding_table(lengths)
    assert huffman.decode(data, blocks, len(ids), table).tolist() == ids.tolist()
    if len(blocks) > 1:
        assert huffman.decode(data, blocks[1:2], min(huffman.BLOCK, len(ids) - huffman.BLOCK), table).tolist() == ids[huffman.BLOCK : 2 * huffman.BLOCK].tolist()


def test_huffman_codes_of_more_ids_than_one_look_tells_apart():
    rng = np.random.default_rng(5)
    n_ids = 150_000
    common = np.minimum(rng.geometric(0.01, 200_000), n_ids) - 1
    ids = rng.permutation(np.concatenate([np.arange(n_ids), common]))
    lengths = huffman.code_lengths(np.bincount(ids))
    assert (0.5 ** lengths.astype(float)).sum() == 1 and lengths.min() < huffman.LOOK_BITS < lengths.max() <= 20
    data, blocks = huffman.encode(ids, lengths, huffman.canonical_codes(lengths))
    assert (huffman.decode(data, blocks, len(ids), huffman.decoding_table(lengths)) == ids).all()


def test_token_file_round_trip(spark, scratch):
    docs = spark.createDataFrame(ODD_ROWS, SCHEMA)
    write_token_file(docs, f"{scratch}/file", tokenizer_path(WORD_BPE))
    found = read_token_file(spark, f"{scratch}/file").orderBy("start").collect()
    library = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    expected = {(i, tuple(library.encode(t or "", add_special_tokens=False).ids + [1])) for i, t, *_ in ODD_ROWS}
    assert {(r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found} == expected
    assert [r.doc_id for r in found] == [1, 2, 3, 4, 9, 9]
    assert [r.start for r in found] == (np.cumsum([r.n_tokens for r in found]) - [r.n_tokens for r in found]).tolist()
    write_token_file(docs.limit(0), f"{scratch}/empty", tokenizer_path(WORD_BPE))
    assert read_token_file(spark, f"{scratch}/empty").count() == 0


def test_packing_places_every_id_once(spark):
    docs = spark.createDataFrame(ODD_ROWS + [(100 + i, f"text {i} " * (i % 40), f"s{i % 3}", "") for i in range(300)], SCHEMA)
    path = tokenizer_path(BYTE_BPE)
    pieces = pack_documents(docs, path, window=64, grain=16, shard_bytes=8000).toPandas()
    library = Tokenizer.from_file(path)
    texts = {i: t for i, t, *_ in docs.collect() if i != 9}
    for doc_id, own in pieces[pieces.doc_id != 9].groupby("doc_id"):
        own = own.sort_values("start")
        ids = b"".join(own.ids)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        assert [zlib.crc32(x) for x in own.ids] == own.ids_crc32.tolist()
    assert set(pieces.doc_id) == {*texts, 9}
    filled = pieces.groupby("sequence_id").length.sum()
    shards = (filled.index.to_numpy() >> 32)
    assert filled.max() == 64 and (filled < 64).sum() <= len(set(shards)) > 1
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist()
    assert pack_documents(docs.limit(0), path).count() == 0


def test_packing_keeps_the_mixture_in_every_stretch(spark):
    docs = spark.createDataFrame([(i, "a b c d " * 40, "big" if i % 4 else "small", "") for i in range(400)], SCHEMA)
    pieces = pack_documents(docs, tokenizer_path(BYTE_BPE), window=256, grain=32, shard_bytes=20_000).toPandas()
    small = pieces.sort_values(["sequence_id", "offset"])
    share = (small.length * (small.source == "small")).cumsum() / small.length.cumsum()
    assert share.iloc[50:].between(0.2, 0.3).all()
    weighted = pack_documents(docs, tokenizer_path(BYTE_BPE), window=256, grain=32, mixture={"big": 1, "small": 1}).toPandas()
    start = weighted.sort_values(["sequence_id", "offset"]).head(60)
    assert 0.4 < (start.length * (start.source == "small")).sum() / start.length.sum() < 0.6


def test_packing_with_a_mixture_over_several_shards(spark):
    docs = spark.createDataFrame([(i, "a b c d " * 40, "big" if i % 4 else "small", "") for i in range(400)], SCHEMA)

    def pack(mixture):
        pieces = pack_documents(docs, tokenizer_path(BYTE_BPE), window=256, grain=32, shard_bytes=20_000, mixture=mixture)
        return pieces.toPandas().sort_values(["sequence_id", "offset"]).reset_index(drop=True)

    assert pack({"big": 3, "small": 1}).equals(pack(None))  # the same target, so the same balances from shard to shard
    assert pack({"elsewhere": 1}).length.sum() == pack(None).length.sum()  # neither source is named


def _library(pieces, by_bytes):
    tokenizer = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=by_bytes))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    return tokenizer


@given(st.dictionaries(st.text("abc▁é", min_size=1, max_size=4), st.integers(-4, -1).map(float), min_size=1, max_size=14), st.lists(st.text("abcé ▁😀ß", max_size=14), min_size=1, max_size=8))
@settings(max_examples=200, deadline=None)
def test_counts_follow_the_library_on_ties_and_unknown_characters(pieces, texts):
    pieces = [("<unk>", 0.0), *pieces.items()]
    library = _library(pieces, False)
    assert UnigramCounter(pieces).count_texts(pa.array(texts)).tolist() == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_counts_over_a_table(spark):
    library = _library(vocabulary(tokenizer_path(PIECES)), True)
    docs = spark.createDataFrame([*ODD_ROWS, (7, "日本 😀x <s>  y", "", "")], SCHEMA)
    found = sorted(count_tokens(docs, tokenizer_path(PIECES)).select("doc_id", "n_tokens").collect())
    assert found == sorted((i, len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in docs.collect())
    assert count_tokens(docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], PIECES)).count() == 0
