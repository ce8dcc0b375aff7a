"""Append-only outbox tables for consumers that watch for new files.

Compaction would redeliver rows to these consumers, so event files accumulate, one per batch and
queue. To avoid scanning them, the writer tracks sent events in a narrow key table that is
compacted. Consumers are free to archive the files they have processed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from opstally.runtime import materialize, scratch_scope
from opstally.sinks.daily import DailyTable
from opstally.sinks.store import TableStore


class Outbox:
    """An append-only daily table called ``name`` in a store, deduplicated by ``key``.

    Duplicate events must share the same ``ts``. Events written before the key table was created
    are treated as already sent.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        schema: str,
        key: Sequence[str],
        subfolders: Sequence[str] = (),
    ):
        self._store, self._key = store, list(key)
        event_schema = StructType.fromDDL(schema)
        table_args = (store.spark, store.folder)
        key_schema = StructType(
            [event_schema[column] for column in [*key, "ts"]]
        ).toDDL()
        self._events = DailyTable(
            *table_args, name, schema, tuple(subfolders), append_only=True
        )
        self._sent = DailyTable(*table_args, f"_sent_{name}", key_schema)
        if not self._sent.days() and self._events.days():
            store.upsert({self._sent: self.read().select(*key, "ts")})

    def send(self, events_df: DataFrame) -> None:
        """Append the events that have not been sent yet. Safe to retry after an interrupted run."""
        with scratch_scope():
            unsent_df = materialize(self._sent.unseen(events_df, self._key), "outgoing")
            self._store.upsert(
                {
                    self._events: unsent_df,
                    self._sent: unsent_df.select(*self._key, "ts"),
                }
            )

    def read(self) -> DataFrame:
        """Read all events currently in the outbox."""
        return self._events.read()
