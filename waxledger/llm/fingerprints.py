"""I-Match document fingerprints.

The *lexicon* holds the terms within an inverse document frequency (IDF) range: common words are
uninformative, and the rarest are often noise. A signature is the hash of a document's sorted,
distinct lexicon terms (Chowdhury et al., 2002). It is sensitive to a single changed term, so extra
signatures are computed over random subsets of the lexicon (Kolcz et al., "Improved robustness of
signature-based near-replica detection via lexicon randomization", 2004).

Subset sizes decay geometrically. Large subsets distinguish near-duplicates from less similar
documents, while small ones still match after heavy edits, regardless of document length.

This module uses only built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waxledger.llm.corpus import materialize_lookup, texts

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class IMatch:
    """I-Match fingerprinting with a configurable IDF range and random lexicon subsets.

    The range uses normalised IDF, ``log(N / df) / log(N)``, which is 0 for a term that occurs in
    all ``N`` documents and 1 for a term that occurs in only one. Subset ``k`` keeps each term with
    probability ``shrink ** k``, so subset 0 is the full lexicon.
    """

    min_idf: float = 0.2
    max_idf: float = 0.85
    n_subsets: int = 64
    shrink: float = 0.87
    min_terms: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.min_idf <= self.max_idf <= 1
            and 0 < self.shrink < 1 < self.n_subsets
        ):
            raise ValueError(
                "expected 0 <= min_idf <= max_idf <= 1 and 0 < shrink < 1 < n_subsets"
            )

    def lexicon(self, docs: DataFrame) -> DataFrame:
        """Return the 64-bit hashes (always even) of the terms within the IDF range.

        A term is a lowercased sequence of letters and digits. Document frequencies are computed
        over all rows with a non-null id, including duplicate rows.
        """
        text_df = texts(docs)
        n_docs = max(text_df.count(), 1)
        frequencies = (
            text_df.select(F.explode(_extract_terms()).alias("term"))
            .groupBy(_hash_term())
            .count()
        )
        in_idf_range = F.col("count").between(
            n_docs ** (1 - self.max_idf), n_docs ** (1 - self.min_idf)
        )
        return materialize_lookup(frequencies.filter(in_idf_range).select("term"))

    def fingerprints(self, docs: DataFrame, lexicon: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text_sha256`` and ``fingerprint`` for each distinct (id, text) pair.

        A fingerprint is a dot-separated list of subset signatures. A signature is empty if its
        subset has no terms from the text. Identical texts have identical fingerprints, and term
        order and frequency are ignored. With fewer than ``min_terms`` lexicon terms, the first
        signature falls back to a hash of the full text, so that short texts do not all collide.

        Null text is treated as empty, texts are never truncated, and rows are deduplicated. Rows
        with a null id are dropped, other columns are ignored, and empty input returns no rows.
        """
        # The first row of each text holds its digest and is kept even if its term is not in the lexicon.
        occurrences = (
            texts(docs)
            .withColumns({"digest": F.sha2("text", 256), "variant": F.xxhash64("text")})
            .select(
                "doc_id",
                "digest",
                "variant",
                F.posexplode_outer(_extract_terms()).alias("at", "term"),
            )
            .select(
                "doc_id",
                "variant",
                _hash_term(),
                F.expr("if(at > 0, null, digest) AS digest"),
            )
            .join(lexicon.withColumn("known", F.col("term")), "term", "left")
            .filter("known IS NOT NULL OR digest IS NOT NULL")
        )
        doc_terms = occurrences.groupBy("doc_id", "variant").agg(
            F.max("digest").alias("text_sha256"),
            F.sort_array(F.collect_set("known")).alias("terms"),
        )
        lexicon_signature = F.when(
            F.size("terms") >= self.min_terms, F.hex(F.xxhash64("terms"))
        )
        borders, subsets = self._subsets()
        first_signature = lexicon_signature.otherwise(F.left("text_sha256", F.lit(16)))
        fingerprint = F.concat_ws(
            ".", first_signature, F.transform(F.lit(subsets), _signature)
        )
        return doc_terms.withColumn("cuts", _find_boundary_positions(borders)).select(
            "doc_id", "text_sha256", F.lower(fingerprint).alias("fingerprint")
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two fingerprints' lexicon terms.

        Identical fingerprints score 1. Otherwise about ``log(1 - J) / log(shrink)`` non-empty
        signatures match at similarity ``J``, regardless of the number of terms.
        """
        left, right = (
            F.col(column) if isinstance(column, str) else column
            for column in (left, right)
        )
        matches = F.zip_with(
            F.split(left, r"\."),
            F.split(right, r"\."),
            lambda a, b: (a == b) & (a != ""),
        )
        n_matches = F.size(F.array_remove(matches, False))
        return F.when(left == right, 1.0).otherwise(
            1 - F.pow(F.lit(self.shrink), n_matches)
        )

    def _subsets(self) -> tuple[list[int], list[list[int]]]:
        """Return the sorted hash range boundaries and each subset's pair of boundary indices.

        A random hash range selects a random subset of the lexicon as a slice of the sorted terms.
        """
        rng, ranges = Random(self.seed), []
        for subset in range(1, self.n_subsets):
            width = max(int(self.shrink**subset * 2**64), 2)
            low = rng.randrange(-(2**63), 2**63 - width)
            ranges.append((low | 1, low + width | 1))
        borders = sorted({border for pair in ranges for border in pair})
        return borders, [
            [borders.index(low), borders.index(high)] for low, high in ranges
        ]


def _find_boundary_positions(borders: list[int]) -> Column:
    """Return each boundary's index in a sorted merge with the terms. Only boundaries are odd."""
    merged = F.sort_array(F.concat("terms", F.lit(borders)))
    positions = F.transform(
        merged, lambda value, index: F.when(value % 2 != 0, index).otherwise(-1)
    )
    return F.array_remove(positions, -1)


def _signature(borders: Column) -> Column:
    """Return a 32-bit hash of the sorted terms between two boundaries, or "" if there are none."""
    start, stop = (F.get("cuts", borders[i]) - borders[i] for i in range(2))
    digest = F.xxhash64(F.slice("terms", start + 1, stop - start))
    return F.when(start < stop, F.hex(F.shiftrightunsigned(digest, 32))).otherwise("")


def _extract_terms() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(_TERM_PATTERN), 0)
    )


def _hash_term() -> Column:
    return F.shiftleft(F.xxhash64("term"), 1).alias("term")
