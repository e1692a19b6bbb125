"""Configuration shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SOURCE_WEIGHTS = (5, 2, 1)

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

QUALITY_GRADES = JUNK, READABLE, CLEAN = (0, 1, 2)

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )


def ratings(labels: DataFrame) -> DataFrame:
    """Derive ``grade`` from ``quality`` and ``toxic``: junk, readable but toxic, or clean."""
    readable_grade = F.when(F.col("toxic") == 1, READABLE).otherwise(CLEAN)
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, readable_grade
    )
    return labels.select("doc_id", grade.alias("grade"))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the fixed 20% holdout set, which must not be trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def create_url_rules_df(spark: SparkSession) -> DataFrame:
    """Return ``URL_RULES`` as a DataFrame."""
    return spark.createDataFrame(
        pa.table({"rule": [*URL_RULES], "verdict": [*URL_RULES.values()]})
    )
