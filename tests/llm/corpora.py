"""Helpers for building small test corpora. All generated text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import make_df, collect_rows


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string").repartition(3)


def random_text(seed: int | str, n_words: int, vocabulary: int = 5000) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, n_edits: int, seed: int | str) -> str:
    """Replace `n_edits` randomly chosen words with unique out-of-vocabulary words."""
    rng, words = Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    )
