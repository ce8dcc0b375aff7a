"""Lookups over a snapshot of deployed stacks. All are narrow transformations with no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, exists, explode, lit


def named(stacks: DataFrame, stack_name: str | None) -> DataFrame:
    """Filter stacks by name, or return all stacks if no name is given."""
    return stacks.filter(col("stack_name") == stack_name) if stack_name else stacks


def filter_by_tag(resources: DataFrame, key: str, value: str) -> DataFrame:
    """Return the rows where a single tag matches both the key and the value."""
    return resources.filter(
        exists(
            "tags", lambda tag: (tag["tag_key"] == key) & (tag["tag_value"] == value)
        )
    )


def explode_outputs(stacks: DataFrame, output_key: str | None = None) -> DataFrame:
    """Return one row per output with its 1-based position, optionally filtered by key."""
    outputs = stacks.selectExpr("*", "posexplode(outputs) AS (at, output)").selectExpr(
        "stack_id",
        "at + 1 AS position",
        "account_id",
        "region_name",
        "stack_name",
        "output.*",
    )
    return outputs.filter(col("output_key") == output_key) if output_key else outputs


def resolve_required_outputs(stacks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first non-empty value per stack and required key, or flag it as ``missing``."""
    required_keys = array(*map(lit, dict.fromkeys(keys))).cast("array<string>")
    first_value = """get(filter(outputs, one -> one.output_key = output_key
                                           AND one.output_value != ''), 0).output_value"""
    return (
        stacks.withColumn("output_key", explode(required_keys))
        .selectExpr(
            "stack_id", "output_key", "stack_name", f"{first_value} AS output_value"
        )
        .selectExpr("*", "output_value IS NULL AS missing")
    )
