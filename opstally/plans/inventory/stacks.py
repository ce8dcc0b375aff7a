"""Inventory queries for deployed stacks: tags, outputs, parameters and deployment order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from opstally.operators import stack_impact, stack_order, stacks, validation
from opstally.sources.tables import read_table

# Output keys that expose a stack's security groups to downstream stacks.
SECURITY_GROUP_OUTPUTS = ("HttpsSGId", "WebSGId", "DatabaseSGId")


def stacks_by_tag(
    spark: SparkSession,
    data_dir: str,
    *,
    key: str = "Environment",
    value: str = "Production",
) -> DataFrame:
    """Return the stacks with the given tag key and value."""
    tagged_stacks = stacks.filter_by_tag(
        read_table(spark, data_dir, "stack_inventory"), key, value
    )
    return tagged_stacks.select("stack_id", "account_id", "region_name", "stack_name")


def stack_output_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    stack_name: str | None = None,
    output_key: str | None = None,
) -> DataFrame:
    """Return stack outputs as a key-value lookup table, optionally filtered by stack name."""
    selected_stacks = stacks.named(
        read_table(spark, data_dir, "stack_inventory"), stack_name
    )
    return stacks.explode_outputs(selected_stacks, output_key)


def required_stack_outputs(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: Sequence[str] = SECURITY_GROUP_OUTPUTS,
    stack_name: str | None = None,
) -> DataFrame:
    """Look up required stack outputs and flag missing ones, optionally filtered by stack name."""
    selected_stacks = stacks.named(
        read_table(spark, data_dir, "stack_inventory"), stack_name
    )
    return stacks.resolve_required_outputs(selected_stacks, keys)


def stack_parameter_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults and validate each stack's parameters against its template's constraints."""
    return validation.check_parameters(
        read_table(spark, data_dir, "stack_inventory"),
        read_table(spark, data_dir, "config_rules"),
    )


def stack_deploy_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topologically sort stacks into deployment waves by their output-to-parameter dependencies."""
    return stack_order.compute_deploy_waves(
        read_table(spark, data_dir, "stack_inventory")
    )


def stack_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the direct and transitive dependents that a change to each stack would affect."""
    return stack_impact.compute_change_impact(
        read_table(spark, data_dir, "stack_inventory")
    )
