"""Validation of required arguments and of parameter values against declared constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_like,
    size,
    when,
)
from pyspark.sql.types import ArrayType

from opstally.functions.basics import anchor_pattern, split_comma_separated
from opstally.operators.joins import skew_join
from opstally.sources.tables import filter_by_kind

_PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]++(\.[0-9]++)?\z"


def missing_fields(df: DataFrame, required: Sequence[str]) -> Column:
    """Return the names of required columns that are null or an empty string or array, in order."""

    def name_if_missing(name: str) -> str:
        length_func = (
            "array_size"
            if isinstance(df.schema[name].dataType, ArrayType)
            else "length"
        )
        return f"if({length_func}(`{name}`) > 0, NULL, '{name}')"

    return expr(f"array_compact(array({', '.join(map(name_if_missing, required))}))")


def missing_fields_message(missing: Column) -> Column:
    """Build an error message listing the missing fields, or null if there are none."""
    message = concat(lit("Missing required parameters: "), array_join(missing, ", "))
    return when(size(missing) > 0, message)


def check_required_fields(
    df: DataFrame, key_col: str, required: Sequence[str], lists: Sequence[str] = ()
) -> DataFrame:
    """Return status 200 for complete rows, or 400 and the missing field names for incomplete ones.

    Field values never appear in the output. The fields in ``lists`` may also be comma-separated
    strings, such as command-line arguments.
    """
    cols_to_split = [
        name for name, dtype in df.dtypes if name in lists and dtype == "string"
    ]
    df = df.withColumns({name: split_comma_separated(name) for name in cols_to_split})
    return df.select(key_col, missing_fields(df, required).alias("missing")).select(
        key_col,
        expr("if(size(missing) = 0, 200, 400) AS status"),
        expr("size(missing) AS missing_count"),
        missing_fields_message(col("missing")).alias("message"),
    )


def check_parameters(stacks: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the effective value and violations (``breaches``) per stack and template constraint."""
    constraints = filter_by_kind(rules, "limits").selectExpr(
        "rule_id", "rule_set AS template", "limits.*"
    )
    constraints = constraints.withColumn("whole", anchor_pattern("pattern"))
    supplied_value = """try_element_at(
                   array_compact(filter(parameters, one -> one.parameter_key = parameter_key)
                                 .parameter_value), -1)"""
    stack_parameters = stacks.select("stack_id", "template", "parameters")
    effective_values = (
        skew_join(
            stack_parameters,
            constraints,
            ["template"],
            spread=["stack_id"],
            how="inner",
        )
        .withColumn("given", expr(supplied_value))
        .withColumn("value", coalesce("given", "default_value"))
        .withColumn(
            "number",
            regexp_extract("value", _PLAIN_DECIMAL_PATTERN, 0).try_cast("double"),
        )
        .withColumn("fits", regexp_like("value", "whole"))
    )
    violations = """if(value IS NULL, 'missing', concat_ws(',',
        if(size(allowed) > 0 AND array_contains(allowed, value) IS NOT TRUE, 'allowed', NULL),
        if(length(value) < min_length OR length(value) > max_length, 'length', NULL),
        if(coalesce(min_value, max_value) IS NOT NULL
           AND (number IS NULL OR number < min_value OR number > max_value), 'range', NULL),
        if(pattern IS NOT NULL AND fits IS NOT TRUE, 'pattern', NULL))) AS breaches"""
    return effective_values.selectExpr(
        "stack_id",
        "rule_id",
        "parameter_key",
        "value",
        "given IS NULL AND default_value IS NOT NULL AS defaulted",
        violations,
    )
