"""Connection state for the socket streams.

Socket IDs can reappear and connects or disconnects can arrive late, so any event may affect a
connection of any age. Each connection's earliest connect and disconnect are therefore kept in
streaming state, which Spark looks up by key. The state also identifies where a connection's row is
stored: in the open table, or in the closed table's partition for its end day. A batch therefore
never scans connections that closed on other days.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, struct, when

from opstally.functions.dates import utc_date
from opstally.operators.connections import CONNECTION_KEYS
from opstally.sinks.daily import DailyTable
from opstally.sinks.key_ranges import Table
from opstally.sinks.store import TableStore

IS_CLOSED = "started_at IS NOT NULL AND ended_at IS NOT NULL"

_BOUNDS_SCHEMA = (
    "server string, socket_id string, started_at timestamp, ended_at timestamp"
)


def with_running_bounds(events: DataFrame) -> DataFrame:
    """Union the ``events`` stream with the running bounds of each connection in a micro-batch.

    The result must be written in update mode. Use ``split_batch`` to separate events from bounds.
    """
    is_disconnect = col("kind") == "disconnect"
    bounds = events.groupBy(CONNECTION_KEYS).agg(
        F.min(when(col("kind") == "connect", col("ts"))).alias("started_at"),
        F.min(when(is_disconnect, struct("ts", "event_id", "reason"))).alias("closing"),
        collect_set(when(is_disconnect, utc_date("ts"))).alias("end_days"),
    )
    return events.unionByName(bounds, allowMissingColumns=True)


def split_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a micro-batch into its events and its connections' bounds over all events so far.

    ``end_days`` holds the distinct dates of a connection's disconnects.
    """
    events = batch.filter("end_days IS NULL").select(
        "event_id", "ts", *CONNECTION_KEYS, "kind"
    )
    bounds = batch.filter("end_days IS NOT NULL").selectExpr(
        *CONNECTION_KEYS,
        "started_at",
        "closing.ts AS ended_at",
        "closing.reason",
        "end_days",
    )
    return events, bounds


@dataclass(frozen=True)
class ConnectionTables:
    """One row per connection: in ``closed`` if its start and end are known, else in ``open``."""

    store: TableStore
    open: Table
    closed: Table

    @classmethod
    def named(
        cls, store: TableStore, name: str, *extra_columns: str
    ) -> ConnectionTables:
        """Define ``open_<name>`` and ``closed_<name>`` with the bounds and ``extra_columns``."""
        schema = ", ".join([_BOUNDS_SCHEMA, *extra_columns])
        position = f"xxhash64({', '.join(CONNECTION_KEYS)})"
        closed_layout = {
            "key": (*CONNECTION_KEYS, "end_day"),
            "partition": "end_day",
            "position": position,
        }
        return cls(
            store,
            Table(f"open_{name}", schema, key=tuple(CONNECTION_KEYS)),
            Table(f"closed_{name}", f"{schema}, end_day date", **closed_layout),
        )

    def rows_of(self, bounds: DataFrame) -> DataFrame:
        """Read the stored rows of a batch's connections, skipping files that cannot hold them."""
        keys = self._places(bounds)
        closed_df = self.store.read(self.closed, keys[self.closed]).drop("end_day")
        return self.store.read(self.open, keys[self.open]).unionByName(closed_df)

    def upsert(
        self, df: DataFrame, other_changes: Mapping[Table | DailyTable, DataFrame]
    ) -> None:
        """Upsert each connection into the open or closed table, together with ``other_changes``."""
        changes = {
            self.open: df.filter(f"NOT ({IS_CLOSED})"),
            self.closed: df.filter(IS_CLOSED).withColumn(
                "end_day", utc_date("ended_at")
            ),
        }
        self.store.upsert({**changes, **other_changes}, self._places(df))

    def _places(self, bounds: DataFrame) -> dict[Table, DataFrame]:
        """Return lookup keys per table, covering all ``end_days`` in case of late disconnects."""
        return {
            self.open: bounds.select(CONNECTION_KEYS),
            self.closed: bounds.select(
                *CONNECTION_KEYS, explode("end_days").alias("end_day")
            ),
        }
