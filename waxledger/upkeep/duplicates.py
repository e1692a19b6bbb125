"""Merge duplicate albums whose titles differ only in spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.catalog import Catalog
from waxledger.functions.values import interval_to_seconds
from waxledger.insights.quality import find_spelling_variants
from waxledger.integrity.rekeying import with_new_keys
from waxledger.integrity.requests import new_names
from waxledger.operators.joins import (
    bloom_join,
    join_on,
    filter_by_batch_keys,
    union_by_name,
    unmatched,
)
from waxledger.operators.ranking import deduplicate_by_key
from waxledger.plans.validation import publish_checked
from waxledger.runtime.scratch import materialize
from waxledger.runtime.session import map_in_parallel
from waxledger.schema import ALBUM_KEY, ARTIST_KEY, LOADED_TABLES
from waxledger.sources.ledger import propagate_key_changes
from waxledger.sources.store import Snapshot, Store

MERGED_ALBUMS_TABLE = "absorbed_albums"

_SURVIVOR_KEY = new_names(ALBUM_KEY)
_COUNTED_TABLES = {
    "n_merged": MERGED_ALBUMS_TABLE,
    "n_genres": "genres",
    "n_tracks": "tracks",
    "n_editions": "editions",
    "n_copies": "owned",
    "n_wishes": "wishlist",
}


def merge_duplicate_albums(store: Store) -> Snapshot:
    """Merge each group of spelling variants into one surviving album and update all references.

    Rows that share a key after rekeying are deduplicated, keeping the smallest values. The
    ``absorbed_albums`` table maps each duplicate to its survivor. The merge is idempotent.
    """
    draft = store.draft()
    survivor_mapping = materialize(choose_survivors(draft.catalog()))
    draft.create(MERGED_ALBUMS_TABLE, dict(survivor_mapping.dtypes))
    if survivor_mapping.isEmpty():
        return draft.publish()
    affected_keys = (
        survivor_mapping.select(*ALBUM_KEY)
        .union(survivor_mapping.select(*_SURVIVOR_KEY.values()))
        .distinct()
    )

    def merge_table_rows(name: str) -> None:
        df = draft.base.read(name)
        table = LOADED_TABLES[name]
        if name == "albums":
            draft.replace(name, unmatched(df, survivor_mapping, ALBUM_KEY))
            return
        rekeyed = with_new_keys(
            materialize(filter_by_batch_keys(df, affected_keys, ALBUM_KEY)),
            survivor_mapping,
            _SURVIVOR_KEY,
        )
        deduplicated = (
            deduplicate_by_key(rekeyed, table.key)
            if table.values
            else rekeyed.distinct()
        )
        draft.replace(
            name,
            union_by_name(
                [deduplicated, bloom_join(df, affected_keys, ALBUM_KEY, "left_anti")]
            ),
        )
        propagate_key_changes(draft, name, survivor_mapping, _SURVIVOR_KEY)

    keyed_by_album = [
        name for name, table in LOADED_TABLES.items() if {*ALBUM_KEY} <= {*table.key}
    ]
    map_in_parallel(
        store.spark,
        merge_table_rows,
        [name for name in keyed_by_album if name in draft],
    )
    draft.append(MERGED_ALBUMS_TABLE, survivor_mapping)
    return publish_checked(draft)


def choose_survivors(catalog: Catalog) -> DataFrame:
    """Map each duplicate album to the variant with the most copies, breaking ties by ascending title."""
    group_key = ["group_title", "release_year"]
    variants = materialize(find_spelling_variants(catalog))
    copy_counts = (
        filter_by_batch_keys(catalog.owned, variants, ALBUM_KEY)
        .groupBy(*ALBUM_KEY)
        .count()
    )
    survivor_expr = F.expr(
        "min_by(album_title, struct(-coalesce(count, 0), album_title)) AS survivor"
    )
    survivors = (
        variants.join(copy_counts, ALBUM_KEY, "left")
        .groupBy(*group_key)
        .agg(survivor_expr)
    )
    duplicates = join_on(variants, survivors, group_key).filter(
        "album_title != survivor"
    )
    return duplicates.select(*ALBUM_KEY, "survivor", "release_year").toDF(
        *ALBUM_KEY, *_SURVIVOR_KEY.values()
    )


def compute_album_totals(snapshot: Snapshot) -> DataFrame:
    """Return each album's merged duplicate count, referencing row counts and total duration."""

    def select_references(count_column: str, table_name: str) -> DataFrame:
        key = _SURVIVOR_KEY.values() if table_name == MERGED_ALBUMS_TABLE else ALBUM_KEY
        seconds = (
            interval_to_seconds() if table_name == "tracks" else F.lit(0).cast("long")
        )
        df = snapshot.read(table_name).select(*key, F.lit(1), seconds)
        return df.toDF(*ALBUM_KEY, count_column, "total_seconds")

    sum_exprs = [
        F.sum(name).alias(name) for name in (*_COUNTED_TABLES, "total_seconds")
    ]
    totals = (
        union_by_name(select_references(*entry) for entry in _COUNTED_TABLES.items())
        .groupBy(*ALBUM_KEY)
        .agg(*sum_exprs)
    )
    return (
        snapshot.read("albums")
        .select(*ALBUM_KEY, *ARTIST_KEY)
        .join(totals, ALBUM_KEY, "left")
        .fillna(0)
    )
