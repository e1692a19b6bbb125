"""Write a stream to a store with exactly-once semantics for each micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from waxledger.runtime.scratch import materialized
from waxledger.sources.store import Draft, Snapshot, Store

LAST_BATCH_PREFIX = "last_batch_"


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, ``rows``, and the function that applies each micro-batch to a store.

    ``tables`` gives the column types of the tables that must exist before the first batch. The
    checkpoint is kept inside the store, and the last batch ID is committed with the tables. On
    restart Spark replays at most one batch, which is skipped if it was already committed.
    """

    name: str
    rows: DataFrame
    apply_batch: Callable[[Draft, DataFrame], None]
    tables: Mapping[str, Mapping[str, str]]
    output_mode: str = "append"

    def catch_up(self, store: Store) -> Snapshot:
        """Process all input that has arrived since the last run, then stop."""
        self._writer(store).trigger(availableNow=True).start().awaitTermination()
        return store.snapshot()

    def start(self, store: Store, trigger_interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that polls for new input at the given interval."""
        return self._writer(store).trigger(processingTime=trigger_interval).start()

    def _writer(self, store: Store) -> DataStreamWriter:
        draft = store.draft()
        for table, types in self.tables.items():
            draft.create(table, types)
        draft.publish()
        return (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{store.root}/_streams/{self.name}")
            .foreachBatch(lambda batch, batch_id: self._commit(store, batch, batch_id))
        )

    def _commit(self, store: Store, batch: DataFrame, batch_id: int) -> None:
        # Materializing the batch runs its stateful operators exactly once, even on a replay, and
        # moves the rows to the store's session, where adaptive query execution is not disabled.
        with materialized(store.spark, batch) as df:
            draft = store.draft()
            last_batch_key = LAST_BATCH_PREFIX + self.name
            if batch_id > draft.marks.get(last_batch_key, -1):
                self.apply_batch(draft, df)
                draft.marks[last_batch_key] = batch_id
                draft.publish()
