"""Incrementally maintain each message's reach, at a cost proportional to a batch's changes.

Each server has a stored count of open connections and a log of the deltas (steps) to that count.
The count at an earlier time is the current count minus the deltas since then. A batch therefore
reads only its own connections, however many are open or are missing a disconnect event. A late
event is logged as deltas that retract a connection's old bounds and apply its new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, unix_micros

from opstally.functions.dates import utc_date
from opstally.operators import connections
from opstally.operators.joins import skew_join
from opstally.runtime import materialize
from opstally.sinks.daily import MAX_TIMESTAMP_MICROS, DailyTable, TimeRange
from opstally.sinks.key_ranges import Table
from opstally.sinks.store import TableStore
from opstally.sources.tables import filter_by_kind
from opstally.streaming.connection_tables import ConnectionTables, split_batch

REACH_TABLE = Table(
    "reach",
    """event_id bigint, server string, socket_id string, ts timestamp, recipients bigint,
       sender_open boolean, day date""",
    key=("event_id", "ts", "day"),
    partition="day",
    position="unix_micros(ts)",
)
OPEN_COUNTS_TABLE = Table("open_counts", "server string, open bigint", key=("server",))


class ReachTables:
    """A store's message reach table and its supporting connection, count and delta tables."""

    def __init__(self, store: TableStore):
        self._store = store
        self._connections = ConnectionTables.named(store, "connections")
        schema = "server string, ts timestamp, step bigint"
        self._steps = DailyTable(store.spark, store.folder, "count_steps", schema)
        if store.holds(self._connections.open) and not store.holds(OPEN_COUNTS_TABLE):
            raise ValueError(
                f"{store.folder} has connections but no counts; take a new folder"
            )

    def update(self, batch: DataFrame) -> None:
        """Apply a micro-batch from ``with_running_bounds``. Replaying a batch is idempotent."""
        events, bounds = split_batch(batch)
        affected_bounds = materialize(
            connections.find_affected_connections(bounds, events), "connections"
        )
        changes = connections.step_changes(
            affected_bounds, self._connections.rows_of(affected_bounds)
        )
        changes = materialize(changes, "step-changes")
        pending_messages = materialize(self._due(events, changes), "due-messages")
        deltas = self._steps_behind(pending_messages).unionByName(
            changes.drop("socket_id")
        )
        reach = connections.with_recipients(
            connections.with_sender_open(pending_messages, bounds), deltas
        )
        reach_updates = reach.filter(
            "before IS DISTINCT FROM struct(recipients, sender_open)"
        )
        count_updates = {
            OPEN_COUNTS_TABLE: self._counts_after(changes),
            self._steps: connections.net(changes),
        }
        self._connections.upsert(
            affected_bounds, {REACH_TABLE: reach_updates, **count_updates}
        )

    def _due(self, events: DataFrame, changes: DataFrame) -> DataFrame:
        """Return new messages and those affected by ``changes``, with old values in ``before``."""
        messages = (
            filter_by_kind(events, "message").drop("kind").dropDuplicates(["event_id"])
        )
        incoming_df = messages.withColumns(
            {"day": utc_date("ts"), "sender_open": lit(False)}
        )
        stored_df = self._store.read(REACH_TABLE, incoming_df.select(*REACH_TABLE.key))
        stale_df = self._stale(changes).withColumn(
            "before", struct("recipients", "sender_open")
        )
        return incoming_df.join(stored_df, "event_id", "left_anti").unionByName(
            stale_df.drop("recipients"), allowMissingColumns=True
        )

    def _stale(self, changes: DataFrame) -> DataFrame:
        if not self._store.holds(REACH_TABLE):
            return self._store.read(REACH_TABLE)
        intervals = connections.get_changed_intervals(changes)
        endpoints = intervals.selectExpr("explode(array(first, last)) AS ts")
        stored_df = self._store.read_between(
            REACH_TABLE, endpoints.withColumn("day", utc_date("ts"))
        )
        joined_df = skew_join(
            stored_df, intervals, ["server"], spread=["event_id"], how="inner"
        )
        return joined_df.filter("ts BETWEEN first AND last").drop("first", "last")

    def _steps_behind(self, messages: DataFrame) -> DataFrame:
        """Return stored deltas from the earliest message on, plus a baseline for all prior ones."""
        (start_micros,) = messages.agg(unix_micros(F.min("ts"))).first()
        if start_micros is None or not self._steps.days():
            return self._steps.read([])
        recent_deltas = self._steps.during(
            [TimeRange(start_micros, MAX_TIMESTAMP_MICROS)]
        )
        counts = self._store.read(OPEN_COUNTS_TABLE, messages.select("server"))
        baseline = counts.union(recent_deltas.selectExpr("server", "-step")).selectExpr(
            "server", f"timestamp_micros({start_micros}) AS ts", "open AS step"
        )
        return baseline.unionByName(recent_deltas)

    def _counts_after(self, changes: DataFrame) -> DataFrame:
        stored_counts = self._store.read(OPEN_COUNTS_TABLE, changes.select("server"))
        combined_df = stored_counts.union(changes.select("server", "step"))
        return combined_df.groupBy("server").agg(F.sum("open").alias("open"))
