"""Large-scale counting of integer pairs, most of which occur only once.

Shuffling one row per pair costs about twelve bytes each, and map-side aggregation saves little.
Packing the pairs by hash bucket (the ``lane`` column) reduces this to about three bytes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from waxledger.operators.joins import repartition_for_fanout
from waxledger.operators.lanes import pack, unpack

PAIRS_PER_BUCKET = 2_000_000

_PACK_BATCH_SIZE = 1_000_000
_PACKED_COLUMNS = ["first", "second", "n", "bonus"]

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_frequent_pairs(pairs: DataFrame, n_rows: int, min_total: int) -> DataFrame:
    """Return the (``first``, ``second``) pairs whose ``total`` is at least ``min_total``.

    ``total`` is a pair's row count plus its ``bonus``, which must be the same on all of its rows.
    Pairs are bucketed by ``first``, so it should be the value that appears in fewer pairs to avoid
    skew. ``n_rows`` determines the number of buckets.
    """
    bucket_sql = f"pmod(xxhash64(first), {n_rows // PAIRS_PER_BUCKET + 2}) AS lane"
    packed = pairs.selectExpr(
        bucket_sql, "bigint(first)", "bigint(second)", "bigint(bonus)"
    ).mapInArrow(
        _pack_batches,
        "lane long, " + ", ".join(f"{name} binary" for name in _PACKED_COLUMNS),
    )
    return (
        repartition_for_fanout(packed, ["lane"])
        .groupBy("lane")
        .applyInArrow(
            lambda group: _aggregate_pair_totals(group, min_total),
            "first long, second long, total long",
        )
    )


def _pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= _PACK_BATCH_SIZE:
            yield _pack_pairs_by_bucket(pa.Table.from_batches(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _pack_pairs_by_bucket(pa.Table.from_batches(buffer))


def _pack_pairs_by_bucket(pairs: pa.Table) -> pa.RecordBatch:
    """Pack each bucket's sorted, distinct pairs and their counts (``n``) into one row."""
    bucket, first, second, bonus = (column.to_numpy() for column in pairs.columns)
    indices, counts = _sum_by_pair(first, second, np.ones(len(first), np.int64))
    order = np.argsort(bucket[indices], kind="stable")
    indices, counts = indices[order], counts[order]
    bucket_ids, starts = np.unique(bucket[indices], return_index=True)
    arrays = (first[indices], second[indices], counts, bonus[indices])
    packed = [[*map(pack, np.split(array, starts[1:]))] for array in arrays]
    return pa.record_batch([bucket_ids, *packed], ["lane", *_PACKED_COLUMNS])


def _aggregate_pair_totals(packed: pa.Table, min_total: int) -> pa.Table:
    first, second, counts, bonus = (unpack(packed[name]) for name in _PACKED_COLUMNS)
    indices, counts = _sum_by_pair(first, second, counts)
    total = counts + bonus[indices]
    pairs = pa.table(
        {"first": first[indices], "second": second[indices], "total": total}
    )
    return pairs.filter(total >= min_total)


def _sum_by_pair(
    first: np.ndarray, second: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index and the sum of ``counts`` for each distinct pair, sorted by pair."""
    order = np.lexsort((second, first))
    starts = np.flatnonzero(np.r_[1, np.diff(first[order]) | np.diff(second[order])])
    return order[starts], np.add.reduceat(counts[order], starts)
