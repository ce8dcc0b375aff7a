"""Incrementally update report tables by fetch.

Alongside its tables, a report stores a digest of all inputs to each fetch's rows. Each run parses
only the fetches with a new or changed digest and replaces their rows in all tables in one upsert.
The tables are range-partitioned by ``fetch_id``, so files for other fetches are not rewritten.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable

from pyspark.sql import DataFrame

from opstally.operators.joins import semi_join, anti_join
from opstally.runtime import materialize, run_together, scratch_scope
from opstally.sinks.key_ranges import Table
from opstally.sinks.store import TableStore
from opstally.sinks.tables import ACCOUNT_PARTITION_COLUMN

Tables = dict[str, DataFrame]

# Roughly 6 months x 40 services. Shared by all tables so that their key ranges align.
_ESTIMATED_ROWS_PER_FETCH = 250


def upsert_changed_fetches(
    pages: DataFrame,
    digests: DataFrame,
    build_tables: Callable[[DataFrame], Tables],
    output_dir: str | None,
    result_name: str,
    result_schema: str,
) -> DataFrame:
    """Run ``build_tables`` on the pages of new and changed fetches and upsert the results.

    ``digests`` holds the ``digest`` for each ``fetch_id`` in ``pages``. Returns the stored rows of
    table ``result_name`` for all of those fetches, with the columns in ``result_schema``.
    """
    spark = pages.sparkSession
    store = TableStore(pages.sparkSession, output_dir)
    digest_table = _define_fetch_table("fetches", "fetch_id bigint, digest bigint")
    result_table = _define_fetch_table(result_name, result_schema)

    def replace_fetches(changed_digests: DataFrame, tables: Tables) -> None:
        updates = {_infer_fetch_table(name, df): df for name, df in tables.items()} | {
            digest_table: changed_digests
        }
        store.upsert(updates, keys=dict.fromkeys(updates, changed_digests))

    if not store.holds(digest_table):
        tasks = [
            lambda: materialize(digests, "fetch-digests"),
            lambda: build_tables(pages),
        ]
        replace_fetches(*run_together(spark, tasks))
        return store.read(result_table)

    incoming_digests = materialize(digests, "fetch-digests")
    with scratch_scope():
        existing_digests = store.read(digest_table, incoming_digests.select("fetch_id"))
        changed_digests = materialize(
            anti_join(incoming_digests, existing_digests), "changed-fetches"
        )
        if not changed_digests.isEmpty():
            replace_fetches(
                changed_digests,
                build_tables(semi_join(pages, changed_digests.select("fetch_id"))),
            )
    return store.read(result_table, incoming_digests.select("fetch_id"))


def _define_fetch_table(name: str, schema: str) -> Table:
    return Table(
        name,
        schema,
        ("fetch_id",),
        position="fetch_id",
        rows_per_key=_ESTIMATED_ROWS_PER_FETCH,
    )


def _infer_fetch_table(name: str, df: DataFrame) -> Table:
    table = _define_fetch_table(name, df.schema.toNullable().toDDL())
    if ACCOUNT_PARTITION_COLUMN not in df.columns:
        return table
    # The page count per fetch is unbounded, so limit each write task to a range of pages.
    return dataclasses.replace(
        table, subfolder=ACCOUNT_PARTITION_COLUMN, spread=("page_no DIV 256",)
    )
