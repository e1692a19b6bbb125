"""Sequence packing by power-of-two decomposition.

Each document is split into chunks following the binary decomposition of its length, and the chunks
are bucketed by length. Each chunk is a separate sequence, so sequences never cross document
boundaries or need padding. A training batch takes all its sequences from one bucket (Pouransari
et al., "Dataset decomposition", 2024).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.llm.corpus import materialize_to_scratch
from waxledger.llm.tokens import TOKEN_ID_DTYPE, tokenize
from waxledger.operators.numbering import number_across_slices


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_length: int = 4096,
    batch_tokens: int = 1 << 19,
) -> DataFrame:
    """Tokenize the documents and split them into sequences of power-of-two length.

    Returns one row per chunk: ``doc_id``, ``start`` within the document, ``length`` (the bucket),
    ``ids`` as encoded by ``tokenize``, ``doc_tokens``, ``sequence_id``, ``offset`` within the
    sequence (always 0) and ``batch``. Batches are numbered from 0 within a bucket, and all but the
    last hold exactly ``batch_tokens`` tokens. Every token belongs to exactly one chunk, and token
    data is never shuffled: sequences are numbered by input partition, then by ``doc_id``.

    Null or empty text produces the single chunk ``[eos_id]``. Duplicate rows are packed into
    separate sequences. Rows with a null id are dropped, other columns are ignored, and empty input
    returns no rows.
    """
    if max_length.bit_count() != 1 or batch_tokens <= 0 or batch_tokens % max_length:
        raise ValueError("max_length must be a power of two that divides batch_tokens")
    chunks = split_into_length_buckets(
        tokenize(docs, tokenizer_path, eos_id), max_length
    )
    sorted_chunks = chunks.sortWithinPartitions(
        "length", "doc_id", "start"
    ).withColumns(
        {"_slice": F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
    )
    n_buckets = max_length.bit_length()
    return number_across_slices(
        materialize_to_scratch(sorted_chunks), ["length"], "place"
    ).selectExpr(
        *chunks.columns,
        f"(place - 1) * {n_buckets} + bit_count(length - 1) AS sequence_id",
        "0L AS offset",
        f"(place - 1) * length div {batch_tokens} AS batch",
    )


def split_into_length_buckets(tokenized: DataFrame, max_length: int) -> DataFrame:
    """Split ``ids`` into chunks of ``max_length``, and the remainder into decreasing powers of two."""
    token_bytes = TOKEN_ID_DTYPE.itemsize
    full_chunks = (
        f"transform(array_repeat({max_length}L, int(doc_tokens div {max_length})),"
        " (size, i) -> struct(i * size AS start, size AS length))"
    )
    # The chunk for each set bit starts where the chunks for all higher bits end.
    powers = ", ".join(
        f"{max_length >> shift}L" for shift in range(max_length.bit_length())
    )
    remainder_chunks = (
        f"transform(filter(array({powers}), size -> (doc_tokens % {max_length}) & size > 0),"
        " size -> struct(doc_tokens - doc_tokens % (2 * size) AS start, size AS length))"
    )
    return (
        tokenized.selectExpr(
            "doc_id", "ids", f"octet_length(ids) div {token_bytes} AS doc_tokens"
        )
        .selectExpr("*", f"inline(concat({full_chunks}, {remainder_chunks}))")
        .selectExpr(
            "doc_id",
            "start",
            "length",
            f"substring(ids, int(start * {token_bytes} + 1), int(length * {token_bytes})) AS ids",
            "doc_tokens",
        )
    )
