"""Streaming jobs for wishlists: alerts, fulfilment and the weekly chart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.functions.clock import day_of, week_start
from waxledger.operators.joins import flag_matches, join_on, filter_by_batch_keys
from waxledger.operators.ranking import limit_per_group
from waxledger.schema import ALBUM_KEY, INSERT, USER_KEY, WISH_KEY
from waxledger.sources.store import Draft
from waxledger.streaming.job import StreamJob

WISH_ALERTS_TABLE = "wish_alerts"
FULFILLED_WISHES_TABLE = "fulfilled_wishes"
WISH_CHART_TABLE = "wish_chart"


def wish_alerts(changes: DataFrame) -> StreamJob:
    """Build a job that appends an alert for each added copy of an album that other users want.

    Albums are matched against the stored ``wishlist`` table.
    """
    copies = (
        _filter_inserts(changes, "owned")
        .select("change_id", "changed_at", *USER_KEY, *ALBUM_KEY, "condition")
        .dropDuplicates(["change_id"])
    )

    def append_alerts(draft: Draft, batch: DataFrame) -> None:
        wishes = filter_by_batch_keys(draft.read("wishlist"), batch, ALBUM_KEY)
        wish_counts = wishes.groupBy(*ALBUM_KEY).count()
        matches = flag_matches(
            join_on(batch, wish_counts, ALBUM_KEY), wishes, WISH_KEY, "own_wish"
        )
        alerts = matches.withColumn("n_wishers", F.expr("count - int(own_wish)"))
        draft.append(WISH_ALERTS_TABLE, alerts.filter("n_wishers > 0"))

    types = {**dict(copies.dtypes), "n_wishers": "bigint"}
    return StreamJob(
        WISH_ALERTS_TABLE, copies, append_alerts, {WISH_ALERTS_TABLE: types}
    )


def fulfilled_wishes(
    changes: DataFrame, within_days: int = 30, lanes: int = 4
) -> StreamJob:
    """Build a job that matches wishes to the user's purchases of the album within ``within_days``.

    Events are bucketed into periods of that length, and a wish is joined only to purchases in the
    same period or the next. To mitigate skew, wishes are salted into ``lanes`` buckets and
    purchases are replicated to each one, spreading a hot user-album key across several tasks.
    """
    period = F.floor(F.unix_date(day_of(F.col("changed_at"))) / within_days)

    def get_unique_inserts(table: str) -> DataFrame:
        inserts = _filter_inserts(changes, table).select(
            "change_id", "changed_at", *WISH_KEY
        )
        return inserts.dropDuplicates(["change_id"])

    wishes = (
        get_unique_inserts("wishlist")
        .withColumn("period", F.explode(F.array(period, period + 1)))
        .withColumn("lane", F.pmod(F.hash("change_id"), F.lit(lanes)))
        .withColumnsRenamed({"change_id": "wish_id", "changed_at": "wished_at"})
    )
    purchases = (
        get_unique_inserts("owned")
        .withColumn("period", period)
        .withColumn("lane", F.explode(F.lit(list(range(lanes)))))
        .withColumnsRenamed({"change_id": "purchase_id", "changed_at": "purchased_at"})
    )
    deadline = F.col("wished_at") + F.make_dt_interval(days=F.lit(within_days))
    matches = (
        wishes.join(purchases, [*WISH_KEY, "period", "lane"])
        .filter(F.col("purchased_at").between(F.col("wished_at"), deadline))
        .select(
            "wish_id", "purchase_id", *USER_KEY, *ALBUM_KEY, "wished_at", "purchased_at"
        )
    )

    def append_batch(draft: Draft, batch: DataFrame) -> None:
        draft.append(FULFILLED_WISHES_TABLE, batch)

    return StreamJob(
        FULFILLED_WISHES_TABLE,
        matches,
        append_batch,
        {FULFILLED_WISHES_TABLE: dict(matches.dtypes)},
    )


def wish_chart(changes: DataFrame, places: int = 10) -> StreamJob:
    """Build a job that ranks the ``places`` albums added to the most wishlists in each week."""
    chart_key = ["week_start", *ALBUM_KEY]
    counts = (
        _filter_inserts(changes, "wishlist")
        .select(week_start(F.col("changed_at")).alias("week_start"), *WISH_KEY)
        .distinct()
        .groupBy(*chart_key)
        .agg(F.count("*").alias("n_wishers"))
    )

    def rerank(draft: Draft, batch: DataFrame) -> None:
        # Counts never decrease, so an album can enter the chart only in a batch that updates it.
        candidates = draft.read(WISH_CHART_TABLE).drop("rank").unionByName(batch)
        latest = candidates.groupBy(*chart_key).agg(
            F.max("n_wishers").alias("n_wishers")
        )
        order_by = [F.desc("n_wishers"), *ALBUM_KEY]
        draft.replace(
            WISH_CHART_TABLE, limit_per_group(latest, ["week_start"], order_by, places)
        )

    types = {"week_start": "date", "rank": "int", **dict(counts.dtypes)}
    return StreamJob(
        WISH_CHART_TABLE, counts, rerank, {WISH_CHART_TABLE: types}, "update"
    )


def _filter_inserts(changes: DataFrame, table: str) -> DataFrame:
    """Return the inserts into ``table`` that have non-null user and album keys."""
    inserts = changes.filter(
        (F.col("table_name") == table) & (F.col("operation") == INSERT)
    )
    return inserts.dropna(subset=WISH_KEY)
