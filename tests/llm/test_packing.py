"""Tests for tokenization and round-tripping documents through power-of-two chunks."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import collect_rows
from tests.llm.corpora import make_documents_df, read_table_rows
from waxledger.llm import queries, recipe
from waxledger.llm.packing import pack_documents
from waxledger.llm.tokens import TOKEN_ID_DTYPE, Encoder

TEXT_FRAGMENTS = [
    *" \t\n\x0b\x1c\xa0\u2003'sSİΣé\u0301😀1.",
    "the",
    "<|endoftext|>",
    "\x00",
]


@cache
def tokenizer_and_encoder(name: str) -> tuple[Tokenizer, Encoder]:
    tokenizer_json = (
        Path(recipe.tokenizer_file()).with_name(name).read_text(encoding="utf-8")
    )
    return Tokenizer.from_str(tokenizer_json), Encoder(
        tokenizer_json, remembered_words=50
    )


def encode_text(text: str | None) -> list[int]:
    tokenizer, _ = tokenizer_and_encoder(recipe.TOKENIZER_FILENAME)
    return [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        recipe.EOS_TOKEN_ID,
    ]


@pytest.mark.parametrize("name", [recipe.TOKENIZER_FILENAME, "byte_bpe_50k.json"])
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
@settings(deadline=None)
def test_word_cache_does_not_change_token_ids(name, texts):
    tokenizer, encoder = tokenizer_and_encoder(name)
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == expected


def test_documents_round_trip_through_power_of_two_chunks(spark):
    documents = [(n_words, "the " * n_words) for n_words in range(70)]
    packed_df = pack_documents(
        make_documents_df(spark, documents),
        recipe.tokenizer_file(),
        2,
        16,
        batch_tokens=32,
    )
    chunks = packed_df.orderBy("doc_id", "start").toArrow().to_pylist()

    token_ids = defaultdict(list)
    lengths = defaultdict(list)
    tokens_per_batch = Counter()
    for chunk in chunks:
        assert (chunk["start"], chunk["offset"]) == (len(token_ids[chunk["doc_id"]]), 0)
        token_ids[chunk["doc_id"]] += np.frombuffer(
            chunk["ids"], TOKEN_ID_DTYPE
        ).tolist()
        lengths[chunk["doc_id"]].append(chunk["length"])
        tokens_per_batch[chunk["length"], chunk["batch"]] += chunk["length"]

    assert token_ids == {doc_id: encode_text(text) for doc_id, text in documents}
    assert (lengths[0], lengths[15], lengths[42]) == ([1], [16], [16, 16, 8, 2, 1])
    assert len({chunk["sequence_id"] for chunk in chunks}) == len(chunks)
    for (length, batch), n_tokens in tokens_per_batch.items():
        assert n_tokens == 32 or (
            n_tokens < 32 and (length, batch + 1) not in tokens_per_batch
        )


def test_rejects_non_power_of_two_max_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(
            make_documents_df(spark, []), recipe.tokenizer_file(), 2, max_length=100
        )


def test_checksums_cover_each_token_exactly_once(spark, small_dir):
    token_ids = {
        i: encode_text(text)
        for i, text in read_table_rows(small_dir, "documents", "doc_id", "text")
    }
    chunks = sorted(collect_rows(queries.packed_pieces(spark, small_dir)))
    covered = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in chunks:
        assert (start, doc_tokens) == (covered[doc_id], len(token_ids[doc_id]))
        assert checksum == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], TOKEN_ID_DTYPE)
        )
        assert length <= 4096 and length.bit_count() == 1
        covered[doc_id] += length
    assert covered == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
