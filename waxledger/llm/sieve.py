"""A cheap prefilter that drops suffixes that cannot be under a deep node of the suffix tree.

Most shingles occur in only one document. Shuffling them as text would multiply the corpus size by
the shingle width, so they are first shuffled as short fingerprints. The filter has no false
negatives, and its false positive rate is a few in ten thousand.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    mix,
    mark_run_starts,
)
from waxledger.llm.tasks import get_balanced_group_count, map_chunks, map_groups
from waxledger.llm.words import EncodedTexts, hash_shingles

# Approximate bytes of input text per bucket. A task compares one bucket's fingerprints at a time.
BUCKET_BYTES = 8 << 20

_CHUNK_BYTES = 2 << 20
_HOT_HASH_THRESHOLD = 8


def find_candidate_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id`` and ``start`` of ``width``-word shingles that may be in another document.

    A shingle may appear twice in the output.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = get_balanced_group_count(docs.sparkSession, n_bytes / BUCKET_BYTES)

    def find_bucket_candidates(bucket: pa.Table) -> pa.Table:
        counts = from_binary_array(bucket["counts"], np.int32)[0]
        doc_ids = np.repeat(from_binary_array(bucket["doc_ids"], np.int64)[0], counts)
        shared_indices = _find_cross_document_indices(
            from_binary_array(bucket["prints"], np.uint32)[0], doc_ids
        )
        starts = from_binary_array(bucket["starts"], np.int32)[0]
        return pa.table(
            {"doc_id": doc_ids[shared_indices], "start": starts[shared_indices]}
        )

    bucket_schema = (
        "group int, doc_ids binary, counts binary, starts binary, prints binary"
    )
    bucketed = map_chunks(
        docs,
        lambda chunk: _pack_shingles_by_bucket(chunk, width, n_buckets),
        bucket_schema,
        _CHUNK_BYTES,
    )
    return map_groups(bucketed, find_bucket_candidates, "doc_id long, start int")


def _pack_shingles_by_bucket(
    chunk: pa.RecordBatch, width: int, n_buckets: int
) -> pa.RecordBatch:
    """Pack shingles into one row per bucket, deriving bucket and fingerprint from the same hash.

    To limit skew, shingles that are frequent and shared by documents within the chunk are salted.
    All occurrences go to a salted bucket that varies by chunk, and only a copy of the first goes
    to the unsalted bucket.
    """
    words = EncodedTexts.of(chunk["text"])
    row_indices, starts = words.windows(width)
    doc_ids = chunk["doc_id"].to_numpy()[row_indices]
    hashes = hash_shingles(words.hashes(), starts, width)

    hot_indices = _find_hot_hash_indices(hashes)
    hot_indices = hot_indices[
        _find_cross_document_indices(
            np.cumsum(mark_run_starts(hashes[hot_indices])), doc_ids[hot_indices]
        )
    ]
    is_run_start = mark_run_starts(hashes[hot_indices])
    representatives = hot_indices[is_run_start]
    partition_keys = np.concatenate([hashes, hashes[representatives]])
    partition_keys[hot_indices] = mix(
        hashes[hot_indices]
        + doc_ids[representatives][np.cumsum(is_run_start) - 1].view(np.uint64)
    )
    bucket_ids = ((partition_keys >> np.uint64(32)) % np.uint64(n_buckets)).view(
        np.int64
    )
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(n_buckets)), kind="stable")
    bucket_ids = bucket_ids[order]
    output_indices = np.concatenate([np.arange(len(hashes)), representatives])[order]

    is_bucket_start = mark_run_starts(bucket_ids)
    is_doc_start = is_bucket_start | mark_run_starts(doc_ids[output_indices])
    offsets = np.append(np.flatnonzero(is_bucket_start), len(output_indices))
    doc_offsets = lengths_to_offsets(is_doc_start)[offsets]
    counts = np.diff(np.flatnonzero(is_doc_start), append=len(output_indices))
    return pa.record_batch(
        {
            "group": bucket_ids[is_bucket_start].astype(np.int32),
            "doc_ids": to_binary_array(
                doc_ids[output_indices[is_doc_start]], doc_offsets
            ),
            "counts": to_binary_array(counts.astype(np.int32), doc_offsets),
            "starts": to_binary_array(
                (starts - words.bounds[row_indices]).astype(np.int32)[output_indices],
                offsets,
            ),
            "prints": to_binary_array(
                hashes.astype(np.uint32)[output_indices], offsets
            ),
        }
    )


def _find_hot_hash_indices(hashes: np.ndarray) -> np.ndarray:
    """Return indices of hashes seen more than ``_HOT_HASH_THRESHOLD`` times, grouped by hash."""
    sorted_hashes = np.sort(hashes)
    hot_hashes = np.unique(
        sorted_hashes[_HOT_HASH_THRESHOLD:][
            sorted_hashes[_HOT_HASH_THRESHOLD:] == sorted_hashes[:-_HOT_HASH_THRESHOLD]
        ]
    )
    indices = np.flatnonzero(pc.is_in(hashes, pa.array(hot_hashes)))
    return indices[np.argsort(hashes[indices], kind="stable")]


def _find_cross_document_indices(
    fingerprints: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return the sorted indices of fingerprints that occur in more than one document."""
    sorted_keys = np.sort(
        fingerprints.astype(np.int64) << 31 | np.arange(len(fingerprints))
    )
    is_run_start = mark_run_starts(sorted_keys >> 31)
    is_duplicate = ~(is_run_start & np.roll(is_run_start, -1))
    indices = sorted_keys[is_duplicate] & (1 << 31) - 1
    is_run_start = is_run_start[is_duplicate]
    run_doc_ids = doc_ids[indices]
    run_starts = np.flatnonzero(is_run_start)
    is_cross_document = np.minimum.reduceat(
        run_doc_ids, run_starts
    ) < np.maximum.reduceat(run_doc_ids, run_starts)
    return np.sort(indices[is_cross_document[np.cumsum(is_run_start) - 1]])
