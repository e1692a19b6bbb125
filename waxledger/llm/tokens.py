"""Document tokenization using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

from array import array
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from waxledger.llm.arrays import to_binary_array, to_list_array, lengths_to_offsets
from waxledger.llm.corpus import texts
from waxledger.llm.tasks import ARROW_BATCH_BYTES, map_chunks
from waxledger.llm.words import EncodedTexts

TOKEN_ID_DTYPE = np.dtype("<u4")

# Each worker's cache uses about 40 bytes per word.
WORD_CACHE_SIZE = 1_000_000

_WORDS_PER_CALL = 256
_PROBE_TEXT = " Any  words,\ton\ntwo lines. It's 12 3 UNHEARDof qzxw. "


def tokenize(docs: DataFrame, tokenizer_path: str, eos_token_id: int) -> DataFrame:
    """Return ``doc_id`` and ``ids`` per row: the full text's token ids, then ``eos_token_id``.

    ``ids`` is binary, with one little-endian uint32 per token. No other special tokens are added.
    The tokenizer file is read on the driver and broadcast. Null text is treated as empty, rows with
    a null id are dropped, duplicate rows are preserved, and other columns are ignored.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def encode_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        # Workers reuse a broadcast value across tasks, so cache the encoder in it.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        ids, offsets = broadcast_state.value["encoder"].encode(chunk["text"])
        ids_with_eos = np.insert(
            ids.astype(TOKEN_ID_DTYPE, copy=False), offsets[1:], eos_token_id
        )
        blobs = to_binary_array(ids_with_eos, offsets + np.arange(len(offsets)))
        return pa.record_batch({"doc_id": chunk["doc_id"], "ids": blobs})

    return map_chunks(
        texts(docs), encode_chunk, "doc_id long, ids binary", ARROW_BATCH_BYTES
    )


class Encoder:
    """A tokenizer with two fast paths, each enabled only if it gives the same ids on a probe text.

    If whitespace does not affect the ids, each distinct word is encoded once and cached. If
    preprocessing only lowercases a plain ASCII word and splits off a trailing period or comma, such
    words go directly to the tokenizer's model. Byte-level tokenizers, for example, fall back to
    encoding full texts.
    """

    def __init__(self, definition: str, remembered_words: int = WORD_CACHE_SIZE):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._capacity = remembered_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE_TEXT, *added_tokens])
        words = pa.array(probe.split())
        expected = self._encode_texts([probe]).flatten()
        self._ignores_space = self._encode_words(words).flatten().equals(expected)
        self._knows_plain_words = (
            self._encode_mostly_plain(words).flatten().equals(expected)
        )

    def encode(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        if self._ignores_space:
            words = EncodedTexts.of(batch.cast(pa.string()))
            id_lists = _expand_word_token_ids(words, self._recall(words.vocabulary))
        else:
            id_lists = self._encode_texts(batch.to_pylist())
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()

    def _recall(self, vocabulary: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word, caching new words until the cache is full."""
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(vocab_indices >= 0)
        take_indices = np.full(len(vocabulary), -1)
        take_indices[vocab_indices[cache_hits]] = np.arange(len(cache_hits))
        is_new = take_indices < 0
        new_words = vocabulary.filter(is_new)
        take_indices[is_new] = len(cache_hits) + np.arange(len(new_words))
        encode = (
            self._encode_mostly_plain if self._knows_plain_words else self._encode_words
        )
        new_ids = encode(new_words)
        if len(self._words) < self._capacity:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return pa.concat_arrays([self._ids.take(cache_hits), new_ids]).take(
            take_indices
        )

    def _encode_mostly_plain(self, words: pa.Array) -> pa.Array:
        is_plain = np.asarray(pc.match_substring_regex(words, "^[A-Za-z]+[.,]?$"))
        plain_words = pc.ascii_lower(words.filter(is_plain))
        for punctuation in ".,":
            plain_words = pc.replace_substring(
                plain_words, punctuation, f" {punctuation}"
            )
        pretokens = EncodedTexts.of(plain_words)
        tokenize_word = self._tokenizer.model.tokenize
        ids = _to_id_list_array(
            [token.id for token in tokenize_word(text)]
            for text in np.asarray(pretokens.vocabulary)
        )
        id_lists = [
            _expand_word_token_ids(pretokens, ids),
            self._encode_words(words.filter(~is_plain)),
        ]
        return pa.concat_arrays(id_lists).take(
            np.argsort(np.argsort(~is_plain, kind="stable"))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids = array("I")
        lengths = np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = np.asarray(words[start : start + _WORDS_PER_CALL]).tolist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.extend(encoding.ids)
            word_indices = np.array(encoding.word_ids, np.int64)
            lengths[start : start + len(batch)] = np.bincount(
                word_indices, minlength=len(batch)
            )
        return to_list_array(np.array(ids, np.uint32), lengths_to_offsets(lengths))

    def _encode_texts(self, batch: list[str]) -> pa.Array:
        encode = self._tokenizer.encode
        return _to_id_list_array(
            encode(text, add_special_tokens=False).ids for text in batch
        )


def _to_id_list_array(id_lists: Iterable[list[int]]) -> pa.Array:
    ids, offsets = array("I"), [0]
    for row_token_ids in id_lists:
        ids.extend(row_token_ids)
        offsets.append(len(ids))
    return to_list_array(np.array(ids, np.uint32), np.array(offsets))


def _expand_word_token_ids(words: EncodedTexts, vocabulary_ids: pa.Array) -> pa.Array:
    """Build each text's token ids from the token ids of the distinct words."""
    word_token_ids = vocabulary_ids.take(words.codes)
    return to_list_array(
        word_token_ids.flatten(), word_token_ids.offsets.to_numpy()[words.bounds]
    )
