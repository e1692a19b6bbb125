"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are written as Parquet to the cluster's
shared checkpoint directory and read back, so losing an executor recomputes at most part of a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waxledger.llm import recipe
from waxledger.llm.corpus import read_table, materialize_to_scratch
from waxledger.llm.exact_dedup import drop_exact_duplicates
from waxledger.llm.mixing import apply_mix, plan_mix, cyclic_weights
from waxledger.llm.near_dedup import drop_near_duplicates
from waxledger.llm.packing import pack_documents
from waxledger.llm.quality import fit_quality


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a model trained on the labels in `sf_dir`."""
    ratings = recipe.ratings(read_table(spark, sf_dir, "labels"))
    return fit_quality(docs, ratings, recipe.QUALITY_GRADES).select(
        docs, recipe.READABLE
    )


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the last document in each group."""
    return drop_exact_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (word 5-gram Jaccard similarity >= 0.8), keeping the first per group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return apply_mix(docs, plan_mix(docs, cyclic_weights(recipe.SOURCE_WEIGHTS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents, including upsampled copies, and pack them into sequences."""
    return pack_documents(docs, recipe.tokenizer_file(), recipe.EOS_TOKEN_ID)


STAGES = [
    ("quality", keep_readable),
    ("exact_dedup", keep_distinct),
    ("near_dedup", keep_dissimilar),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize_to_scratch(stage(spark, df, sf_dir))
    return df
