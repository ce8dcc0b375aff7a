"""General-purpose column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    lit,
    nullif,
    sha1,
    split,
    try_reflect,
    when,
)

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def default_if_empty(text: ColumnOrName, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    return coalesce(null_if_empty(text), lit(default))


def prevent_inlining(expr: Column) -> Column:
    """Prevent Catalyst from inlining an expensive expression into every filter on its result."""
    return explode_outer(array(expr))


def non_foldable_key(value: str | int) -> Column:
    """Return a literal that Catalyst cannot constant-fold, so it remains a join or window key."""
    return prevent_inlining(lit(value))


def is_valid_pattern(pattern: ColumnOrName) -> Column:
    """Check whether a regex compiles. This is slow, so evaluate it once per rule, not per row."""
    result = try_reflect(
        lit("java.util.regex.Pattern"), lit("matches"), pattern, lit("")
    )
    return result.isNotNull()


def anchor_pattern(pattern: ColumnOrName) -> Column:
    """Anchor a regex so that it matches only the full string; null if the regex is invalid."""
    # The pattern may end inside a \Q quote or a comment, which must be terminated first.
    candidates = [
        concat(lit(r"\A(?:"), pattern, lit(rf"{suffix})\z"))
        for suffix in ("", r"\E", "\n")
    ]
    anchored = coalesce(*[when(is_valid_pattern(regex), regex) for regex in candidates])
    return when(is_valid_pattern(pattern), anchored)


def split_comma_separated(text: ColumnOrName) -> Column:
    """Split a string on commas without trimming. An empty string yields an empty array."""
    return when(to_column(text) == "", array()).otherwise(split(text, ","))


def folder_name(value: ColumnOrName) -> Column:
    """Return a path-safe directory name: the value itself if safe, otherwise its SHA-1 digest.

    Slashes, ``..``, a leading underscore or an overly long name would misplace or hide the files.
    """
    text = to_column(value).cast("string")
    is_safe = text.rlike(r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,99}\z")
    return when(is_safe, text).otherwise(concat_ws("", lit("~"), sha1(text)))
