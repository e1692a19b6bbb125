"""Cross-document substring deduplication using a partitioned suffix tree.

1. A prefilter drops suffixes that cannot reach a deep node of the tree. The rest are merged into
   candidate passages, and only these are shuffled as text.
2. Identical passages would follow the same paths, so only those from the earliest document are
   inserted into the tree. Copies in later documents are marked as repeats directly.
3. The deep internal nodes identify suffixes that share a prefix with one from an earlier document.
4. Adjacent repeated suffixes are merged into maximal repeats, which are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waxledger.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    materialize_to_scratch,
    materialize_with_metric,
    texts,
)
from waxledger.llm.sieve import find_candidate_shingles
from waxledger.llm.suffix_trees import GROUP_WORDS, find_repeated_suffixes
from waxledger.operators.joins import join_on

_EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: int, stop: int>>)"


def remove_repeats(
    docs: DataFrame, min_words: int = 50, group_words: int = GROUP_WORDS
) -> DataFrame:
    """Remove every ``min_words``-word shingle that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace, and shingles are matched against the original input.
    Returns ``doc_id``, the remaining ``text`` (each word keeps its trailing whitespace),
    ``n_words``, ``n_removed`` and the removed ``spans`` as in ``find_maximal_repeats``.

    Null text is treated as empty, and long texts are not truncated. Repeats within a document are
    kept. An id identifies one text, so duplicate rows do not match each other and each appears in
    the output. Rows with a null id are dropped, other columns are ignored, and empty input gives
    empty output.
    """
    repeats = find_maximal_repeats(docs, min_words, group_words)
    retained_slices_sql = (
        "zip_with(concat(array(0), spans.stop), concat(spans.start, array(size(words))),"
        " (start, stop) -> slice(words, start + 1, greatest(stop - start, 0)))"
    )
    return (
        texts(docs)
        .join(repeats, "doc_id", "left")
        .select(
            "doc_id",
            F.regexp_extract_all(
                "text", F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
            ).alias("words"),
            F.expr(f"coalesce(spans, {_EMPTY_SPANS_SQL}) AS spans"),
        )
        .withColumn("kept", F.flatten(F.expr(retained_slices_sql)))
        .selectExpr(
            "doc_id",
            "array_join(kept, '') AS text",
            "bigint(size(words)) AS n_words",
            "bigint(size(words) - size(kept)) AS n_removed",
            "spans",
        )
    )


def find_maximal_repeats(
    docs: DataFrame, min_words: int = 50, group_words: int = GROUP_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of text repeated from documents with smaller ids.

    Each span is a half-open range ``[start, stop)`` of 0-based word indices. Spans are sorted and
    maximal. Each subtree task holds about ``group_words`` words.
    """
    if min_words < 1:
        raise ValueError("expected min_words >= 1")
    passages = materialize_to_scratch(
        _extract_candidate_passages(texts(docs), min_words)
    )
    doc_rank = F.rank().over(Window.partitionBy("digest").orderBy("doc_id"))
    first_passages, n_suffixes = materialize_with_metric(
        passages.withColumn("place", doc_rank).filter("place = 1"), F.sum("n_suffixes")
    )
    repeated_suffixes = find_repeated_suffixes(
        first_passages.select("doc_id", "start", "text"),
        n_suffixes or 0,
        min_words,
        group_words,
    )
    first_doc_ids = first_passages.selectExpr("digest", "doc_id AS first").distinct()
    duplicate_spans = (
        join_on(passages.drop("text"), first_doc_ids, ["digest"])
        .filter("doc_id > first")
        .selectExpr("doc_id", "start", f"start + n_suffixes + {min_words - 1} AS stop")
    )
    suffix_spans = materialize_to_scratch(repeated_suffixes).selectExpr(
        "doc_id", "int(start)", f"int(start + {min_words}) AS stop"
    )
    intervals = F.collect_set(F.struct("start", "stop"))
    endpoint_aggs = [
        F.sort_array(intervals[end]).alias(f"{end}s") for end in ("start", "stop")
    ]
    endpoints = (
        suffix_spans.union(duplicate_spans).groupBy("doc_id").agg(*endpoint_aggs)
    )
    return materialize_to_scratch(
        endpoints.select(
            "doc_id", _merge_intervals("starts", "stops", gap=0).alias("spans")
        )
    )


def _extract_candidate_passages(docs: DataFrame, min_words: int) -> DataFrame:
    """Extract maximal passages in which every ``min_words``-word shingle passes the prefilter."""
    candidates = find_candidate_shingles(docs, min_words)
    starts = candidates.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("start")).alias("starts")
    )
    candidate_ranges = materialize_to_scratch(
        starts.select(
            "doc_id", _merge_intervals("starts", "starts", gap=1).alias("runs")
        )
    )
    text_sql = f"array_join(slice(words, start + 1, n_suffixes + {min_words - 1}), ' ')"
    return (
        docs.join(candidate_ranges, "doc_id")
        .select(
            "doc_id",
            "runs",
            F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words"),
        )
        .select("doc_id", "words", F.inline("runs"))
        .withColumn("n_suffixes", F.expr("stop - start + 1"))
        .selectExpr("doc_id", "start", "n_suffixes", f"{text_sql} AS text")
        .withColumn("digest", F.unhex(F.sha2("text", 256)))
    )


def _merge_intervals(starts: str, stops: str, gap: int) -> Column:
    """Merge a document's intervals that are at most ``gap`` apart, given their sorted endpoints."""
    starts_sql = (
        f"filter({starts}, (x, i) -> coalesce(x - get({stops}, i - 1) > {gap}, true))"
    )
    stops_sql = (
        f"filter({stops}, (x, i) -> coalesce(get({starts}, i + 1) - x > {gap}, true))"
    )
    to_span_sql = "(start, stop) -> named_struct('start', start, 'stop', stop)"
    return F.expr(f"zip_with({starts_sql}, {stops_sql}, {to_span_sql})")
