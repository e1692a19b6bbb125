"""Train/holdout split of albums for model evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waxledger.operators.numbering import with_row_numbers
from waxledger.runtime.scratch import materialize

HOLDOUT_INTERVAL = 5


def split_albums(albums: DataFrame, is_labelled: Column) -> DataFrame:
    """Materialize the albums with boolean ``labelled``, ``held_out`` and ``training`` columns.

    Exactly every fifth labelled album is held out, ordered by a hash of title and artist. The split
    is deterministic, does not rely on label values, and never holds out all labelled albums.
    """
    hashed_albums = albums.withColumns(
        {"labelled": is_labelled, "lot": F.xxhash64("album_title", "artist_name")}
    )
    sort_cols = ["lot", "album_title", "cover_url", "release_year"]
    return materialize(
        with_row_numbers(hashed_albums, sort_cols, "turn", per=["labelled"])
        .withColumn("held_out", F.expr(f"labelled AND turn % {HOLDOUT_INTERVAL} = 0"))
        .withColumn("training", F.expr("labelled AND NOT held_out"))
        .drop("lot", "turn")
    )
