"""Queries that run the corpus operators with default parameters on a directory of Parquet tables.

The directory contains ``documents``, ``pages`` and ``labels`` (``doc_id``, ``quality``, ``toxic``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waxledger.llm import recipe
from waxledger.llm.corpus import WHITESPACE_PATTERN, read_table
from waxledger.llm.exact_dedup import copy_groups
from waxledger.llm.extraction.main_text import fit_default_extractor, extract_main_text
from waxledger.llm.minhash import MinHash
from waxledger.llm.mixing import plan_mix, cyclic_weights
from waxledger.llm.near_dedup import near_copy_groups
from waxledger.llm.packing import pack_documents
from waxledger.llm.quality import fit_quality
from waxledger.llm.substring_dedup import remove_repeats
from waxledger.llm.toxicity import fit_toxicity
from waxledger.llm.url_filter import classify_urls


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, cyclic_weights(recipe.SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        read_table(spark, data_dir, "pages"), fit_default_extractor()
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), recipe.create_url_rules_df(spark)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's packed position, with a checksum in place of its token ids."""
    segments = pack_documents(
        read_table(spark, data_dir, "documents"),
        recipe.tokenizer_file(),
        recipe.EOS_TOKEN_ID,
    )
    return segments.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams seen in earlier documents and return word counts and a text hash."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents"), min_words=13
    )
    normalized_text = F.rtrim(F.regexp_replace("text", f"{WHITESPACE_PATTERN}+", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fixed 20% of the labels for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores = fit_toxicity(docs, labels.filter(~recipe.is_held_out())).score(docs)
    return scores.select(
        "doc_id", recipe.is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and ``kept`` flag, holding out 20% of the labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality(
        docs,
        recipe.ratings(labels.filter(~recipe.is_held_out())),
        recipe.QUALITY_GRADES,
    )
    return model.score(docs, recipe.READABLE).withColumn(
        "held_out", recipe.is_held_out()
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group, in which the last document is retained."""
    return copy_groups(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 80% similarity of four-word shingles."""
    return near_copy_groups(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )
