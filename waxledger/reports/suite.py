"""The suite of twelve standard reports, and the end-to-end job that builds it from feed files."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waxledger.catalog import Catalog, SummaryBuilder
from waxledger.operators.joins import join_on, union_by_name
from waxledger.plans.load import draft_load
from waxledger.plans.validation import check_draft
from waxledger.reports import albums, collectors
from waxledger.runtime.scratch import materialize
from waxledger.runtime.session import map_in_parallel, run_in_parallel
from waxledger.schema import USER_KEY
from waxledger.sources.feed_files import read_feeds
from waxledger.sources.store import Draft, Store


@dataclass(frozen=True)
class ReportParameters:
    """Filter values and thresholds for the reports. ``owner`` and ``wisher`` are exact full names."""

    owner: str
    wisher: str
    name_like: str
    format_name: str = "Vinyl"
    genre: str = "Electronic"
    conditions: tuple[str, ...] = ("NM", "M")
    more_tracks_than: int = 5
    more_editions_than: int = 5
    first_year: int = 1970
    last_year: int = 1972
    released_before: int = 2000


# The twelve reports by name. Their order determines ``report_no``.
STANDARD_REPORTS: dict[str, Callable[[Catalog, ReportParameters], DataFrame]] = {
    "report_track_counts": lambda c, p: albums.track_counts(c, p.more_tracks_than),
    "report_owned_by_format": lambda c, p: collectors.owned_by_format(
        c, p.owner, p.format_name
    ),
    "report_longest_album": lambda c, p: albums.longest_albums(c),
    "report_wishlist_artists": lambda c, p: collectors.wishlist_artists(c, p.owner),
    "report_editions_in_range": lambda c, p: albums.editions_in_range(
        c, p.first_year, p.last_year
    ),
    "report_genre_artists": lambda c, p: albums.genre_artists(c, p.genre),
    "report_album_durations": lambda c, p: albums.album_durations(c, p.released_before),
    "report_owned_if_wishing": lambda c, p: collectors.owned_if_wishing(
        c, p.owner, p.wisher
    ),
    "report_owned_by_condition": (
        lambda c, p: collectors.owned_by_condition(c, p.name_like, p.conditions)
    ),
    "report_collection_stats": lambda c, p: collectors.collection_stats(c),
    "report_artist_editions": lambda c, p: albums.artist_editions(
        c, p.more_editions_than
    ),
    "report_top_collectors": lambda c, p: collectors.top_collectors(c),
}

# Reports that need ``users`` and ``owned`` rows only for the users selected by the parameters.
_PERSONAL_REPORTS = (
    "report_owned_by_format",
    "report_wishlist_artists",
    "report_owned_if_wishing",
    "report_owned_by_condition",
)

# Aggregates shared by multiple reports.
_SHARED_SUMMARIES = (
    albums.track_figures,
    albums.edition_totals,
    collectors.collection_figures,
)


def load_and_report(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    parameters: ReportParameters,
    strict: bool = False,
    file_names: Mapping[str, str] | None = None,
    sort_tables: bool = False,
) -> DataFrame:
    """Load feed files and build the standard reports from the stored tables.

    Each report is written as a table in the store at ``output_dir``. The catalog and reports are
    published atomically. Returns ``report_no``, ``report`` and ``n_rows``.
    """
    feeds = read_feeds(spark, feed_dir, file_names)
    draft = draft_load(feeds, Store(spark, output_dir), strict, sort_tables)
    run_in_parallel(
        spark,
        lambda: check_draft(draft),
        lambda: add_reports_to_draft(draft, parameters),
    )
    snapshot = draft.publish()
    return union_by_name(
        snapshot.read(name).select(
            F.lit(report_no).alias("report_no"),
            F.lit(name).alias("report"),
            F.count("*").alias("n_rows"),
        )
        for report_no, name in enumerate(STANDARD_REPORTS, start=1)
    )


def add_reports_to_draft(draft: Draft, parameters: ReportParameters) -> None:
    """Add the standard reports to a draft, computing shared inputs only once."""
    spark = draft.store.spark
    catalog = draft.catalog()

    def materialize_summary(build_summary: SummaryBuilder) -> None:
        catalog.use_summary(build_summary, materialize(build_summary(catalog)))

    personal_catalog, _ = run_in_parallel(
        spark,
        lambda: _build_personal_catalog(catalog, parameters),
        lambda: map_in_parallel(spark, materialize_summary, _SHARED_SUMMARIES),
    )
    personal_catalog.use_summary(
        albums.edition_totals, catalog.summary(albums.edition_totals)
    )

    def write_report(name: str) -> None:
        source_catalog = personal_catalog if name in _PERSONAL_REPORTS else catalog
        draft.replace(name, STANDARD_REPORTS[name](source_catalog, parameters))

    map_in_parallel(spark, write_report, STANDARD_REPORTS)


def _build_personal_catalog(catalog: Catalog, parameters: ReportParameters) -> Catalog:
    """Build a catalog with ``users`` and ``owned`` filtered and materialized for personal reports."""
    full_name = F.col("full_name")
    is_owner = full_name == parameters.owner
    matches_pattern = full_name.like(parameters.name_like)
    users_df = collectors.filter_users(
        catalog, is_owner | matches_pattern | (full_name == parameters.wisher)
    )
    owned_df = join_on(catalog.owned, users_df, USER_KEY).filter(
        is_owner | (matches_pattern & F.col("condition").isin(*parameters.conditions))
    )
    personal_catalog = Catalog(lambda table: catalog[table])
    personal_catalog.use_stored("users", users_df)
    personal_catalog.use_stored(
        "owned", materialize(owned_df.select(*catalog.owned.columns))
    )
    return personal_catalog
