"""Fuzzy matching of unknown album titles against the catalog."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.functions.text import normalize_nfc
from waxledger.functions.values import to_int
from waxledger.operators.joins import join_on, union_by_name, tiled_join
from waxledger.plans.normalize import normalize
from waxledger.runtime.scratch import materialize
from waxledger.schema import ALBUM_KEY

_TITLE_KEY = ["release_year", "words"]
_BLOCKING_KEY = ["release_year", "word"]


def match_unknown_albums(
    feeds: Mapping[str, DataFrame], threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Return each owned or wishlisted album missing from the catalog, with its best match if any.

    Candidates are albums from the same year whose title tokens have a Jaccard similarity of at
    least ``threshold``, ignoring case and Unicode form. The most similar candidate is selected,
    with ties going to the lexicographically smallest title.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    year = to_int(F.col("release_year")).alias("release_year")
    album_refs = [
        feeds[name].select("album_title", year, F.lit(False).alias("listed"))
        for name in ("owned", "wishlist")
    ]
    tokens = F.array_remove(
        F.split(F.lower(normalize_nfc(F.col("album_title"))), " "), ""
    )
    titles = materialize(
        union_by_name(
            [
                *album_refs,
                normalize(feeds).albums.selectExpr(*ALBUM_KEY, "true AS listed"),
            ]
        )
        .dropna()
        .groupBy(*ALBUM_KEY)
        .agg(F.bool_or("listed").alias("listed"), F.count("*").alias("n_rows"))
        .withColumn("words", F.array_sort(F.array_distinct(tokens)))
    )
    matches = _find_best_matches(titles, threshold)
    return join_on(titles.filter("NOT listed"), matches, _TITLE_KEY, "left").selectExpr(
        *ALBUM_KEY,
        "n_rows",
        "nvl(n_candidates, 0) AS n_candidates",
        "matched_title",
        "similarity",
    )


def _find_best_matches(titles: DataFrame, threshold: Fraction) -> DataFrame:
    """Match distinct token sets using a Jaccard similarity join with prefix filtering.

    With tokens sorted by ascending frequency, two titles can only meet the threshold if their
    first shared token is in both prefixes. Only those pairs are compared, once each.
    """
    token_sets = titles.groupBy(*_TITLE_KEY, "listed").agg(
        F.count("*").alias("n_albums"), F.min("album_title").alias("title")
    )
    tokens = token_sets.withColumn("word", F.explode("words"))
    tokens_by_frequency = F.sort_array(F.collect_list(F.struct("count", "word")))[
        "word"
    ]
    max_distance = 1 - threshold
    prefix_length = F.expr(
        f"int(size(words) * {max_distance.numerator}L div {max_distance.denominator} + 1)"
    )
    prefix_tokens = materialize(
        join_on(tokens, tokens.groupBy(*_BLOCKING_KEY).count(), _BLOCKING_KEY)
        .groupBy(*token_sets.columns)
        .agg(F.slice(tokens_by_frequency, 1, prefix_length).alias("early"))
        .withColumn("word", F.explode("early"))
    )
    unknown_titles = prefix_tokens.filter("NOT listed").select(
        *_BLOCKING_KEY, "words", "early"
    )
    catalog_titles = prefix_tokens.filter("listed").selectExpr(
        *_BLOCKING_KEY, "words AS other", "n_albums", "title"
    )
    intersection_size = F.size(F.array_intersect("words", "other"))
    union_size = F.size("words") + F.size("other") - intersection_size
    return (
        tiled_join(unknown_titles, catalog_titles, _BLOCKING_KEY)
        .filter("word = get(array_intersect(early, other), 0)")
        .filter(
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )
        .withColumn("similarity", intersection_size / union_size)
        .groupBy(*_TITLE_KEY)
        .agg(
            F.sum("n_albums").alias("n_candidates"),
            F.expr("min_by(title, struct(-similarity, title)) AS matched_title"),
            F.max("similarity").alias("similarity"),
        )
    )
