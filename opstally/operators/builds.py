"""Derive builds and their environment variables from repository events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull

from opstally.functions import json_objects
from opstally.functions.basics import prevent_inlining, is_valid_pattern
from opstally.operators.joins import skew_join
from opstally.sources.tables import filter_by_kind


def match_event_filters(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per event and matching build ``target``, with the lowest matching ``rule_id``.

    A filter matches if all of its non-null conditions hold. Filters with an invalid regular
    expression can never match and are dropped up front so they cannot fail the job.
    """

    def is_null_or_valid(pattern_col: str) -> Column:
        return isnull(pattern_col) | is_valid_pattern(pattern_col)

    # Use the event name as the join key, with an empty array as wildcard, to keep an equi-join.
    filters = (
        filter_by_kind(rules, "event_filter")
        .filter(
            is_null_or_valid("event_filter.ref_pattern")
            & is_null_or_valid("event_filter.base_ref_pattern")
        )
        .selectExpr(
            "rule_id",
            "rule_set AS target",
            "event_filter AS wanted",
            "array_compact(array(event_filter.event_name)) AS names",
        )
    )
    keyed_events = events.selectExpr(
        "*", "explode(array(array(event_name), array())) AS names"
    )
    match_condition = """(wanted.environment IS NULL OR environment = wanted.environment)
        AND (wanted.ref_pattern IS NULL OR regexp_like(git_ref, wanted.ref_pattern))
        AND (wanted.base_ref_pattern IS NULL OR regexp_like(base_ref, wanted.base_ref_pattern))"""
    return (
        skew_join(keyed_events, filters, ["names"], spread=["event_id"], how="inner")
        .filter(match_condition)
        .groupBy(*events.columns, "target")
        .agg(F.min("rule_id").alias("rule_id"))
    )


def parse_parameters(events: DataFrame) -> DataFrame:
    """Parse distinct, non-empty event parameters into ``members``, null unless a JSON object."""
    raw_parameters = (
        events.filter("parameters != ''").select("event_id", "parameters").distinct()
    )
    members = json_objects.deduplicate_members(
        json_objects.object_members("parameters")
    )
    return raw_parameters.withColumn("members", prevent_inlining(members))


def explode_parameters(parsed: DataFrame) -> DataFrame:
    """Return one row per key, numbered in key order. Strings are unescaped; other values stay JSON."""
    return parsed.selectExpr("event_id", "posexplode(members) AS (at, member)").select(
        "event_id",
        expr("member.key AS parameter_key"),
        expr("at + 1 AS position"),
        json_objects.json_to_text("member.value_json").alias("parameter_value"),
    )
