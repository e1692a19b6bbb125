"""Helpers for processing Arrow batches in Spark tasks.

Variable-length lists are stored as flat values and ``offsets``: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20

# The constants of the SplitMix64 generator (Steele et al., 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def chunk_by_bytes(texts: pa.Array, n_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of about ``n_bytes`` each, without splitting any text."""
    chunk_ids = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // n_bytes
    boundaries = [*np.flatnonzero(mark_run_starts(chunk_ids)), len(texts)]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each list as a binary value to avoid per-element overhead in Spark."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    blobs: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of ``to_binary_array`` into flat values and offsets."""
    values = np.frombuffer(b"".join(blobs.to_pylist()), dtype)
    return (
        values,
        lengths_to_offsets(pc.binary_length(blobs).to_numpy()) // values.itemsize,
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter(
        (digest(value, seed) for value in encoded), np.uint64, len(strings)
    )


def mix(hashes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on all input bits."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * _MIX_MULTIPLIER_1
    hashes = (hashes ^ (hashes >> np.uint64(27))) * _MIX_MULTIPLIER_2
    return hashes ^ (hashes >> np.uint64(31))
