"""Parse JSON objects with arbitrary keys while preserving their raw values.

Parsing into a map with ``from_json`` loses the distinction between ``0`` and ``"0"`` and reformats
numbers, while variants reorder keys. These functions return each value as it appears in the input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    btrim,
    concat,
    concat_ws,
    equal_null,
    flatten,
    from_json,
    get,
    isnull,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)

from opstally.functions.basics import ColumnOrName, to_column

# Fast path: most objects have no nesting, escapes or decimals and can be parsed with a regex.
_WHITESPACE = r"[ \t\r\n]*+"
_PLAIN_STRING = r'"[^"\\\x00-\x1F]*+"'
_PLAIN_VALUE = rf"{_PLAIN_STRING}|-?(?:0|[1-9]\d*+)|true|false|null"
_PLAIN_MEMBER = (
    rf"({_PLAIN_STRING}){_WHITESPACE}:{_WHITESPACE}({_PLAIN_VALUE}){_WHITESPACE}"
)
_PLAIN_OBJECT = (
    rf"\A\{{{_WHITESPACE}(?:{_PLAIN_MEMBER}(?:,{_WHITESPACE}{_PLAIN_MEMBER})*+)?+\}}\z"
)

_STRING = r'"(?:[^"\\\x00-\x1F]++|\\(?:["\\/bfnrt]|u\p{XDigit}{4}))*+"'
# A malformed string consumes the rest of the input, which leaves the object unclosed.
_STRING_OR_BROKEN_TAIL = rf'{_STRING}|"(?s:.*)'
_TOKEN = rf"{_STRING}|[-+.\w]++|\S"

_UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)
_STRICT_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    **_UNLIMITED_PARSER_OPTIONS,
}

# Matches the JSON literals for null, false, the empty string and zero.
_FALSY_PATTERN = r'\A(null|false|""|-?0(\.0+)?([eE][-+]?\d+)?)\z'


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return get(transform(array(value), func), 0)


def _strip_quotes(token: Column) -> Column:
    return btrim(token, lit('"'))


def _unquote(token: Column) -> Column:
    unescaped = from_json(
        concat(lit("["), token, lit("]")), "array<string>", _UNLIMITED_PARSER_OPTIONS
    )
    return when(token.contains("\\"), get(unescaped, 0)).otherwise(_strip_quotes(token))


def object_members(text: ColumnOrName) -> Column:
    """Return the members of a JSON object in source order; null if the input is not an object.

    Each member has the unescaped ``key``, plus the raw ``key_json`` and ``value_json`` with
    whitespace between tokens removed. There is no limit on length or nesting depth.
    """
    keys, values = (
        regexp_extract_all(text, lit(_PLAIN_MEMBER), group) for group in (1, 2)
    )
    plain_members = zip_with(
        keys, values, lambda key, value: _member_struct(_strip_quotes(key), key, value)
    )
    tokens = regexp_extract_all(text, lit(_TOKEN), 0)
    return when(to_column(text).rlike(_PLAIN_OBJECT), plain_members).when(
        is_json_object(text), _bind_once(tokens, _tokens_to_members)
    )


def _member_struct(key: Column, key_json: Column, value_json: Column) -> Column:
    return struct(
        key.alias("key"), key_json.alias("key_json"), value_json.alias("value_json")
    )


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether a string is exactly one JSON object, of any depth and length."""
    # Validate the structure with Spark's parser, emptying all strings to avoid its key length limit.
    masked_json = regexp_replace(text, _STRING_OR_BROKEN_TAIL, '""')
    # The parser ignores trailing content, so append a sentinel. All masked keys are empty, so
    # finding ``last`` in the second element proves that the input held exactly one value.
    parsed = from_json(
        concat(lit('{"objects":['), masked_json, lit(',{"last":true}]}')),
        "objects array<struct<last boolean>>, corrupt string",
        _STRICT_PARSER_OPTIONS,
    )
    return to_column(text).rlike(rf"\A{_WHITESPACE}\{{") & _bind_once(
        parsed,
        lambda result: isnull(result["corrupt"]) & get(result["objects"], 1)["last"],
    )


def _tokens_to_members(tokens: Column) -> Column:
    """Group tokens into members. Ignoring nested content, each is four tokens: ``, key : value``."""

    def find_indices(*symbols: str) -> Column:
        indices = transform(
            tokens, lambda token, i: when((i > 0) & token.isin(*symbols), i)
        )
        return array_compact(indices)

    def find_nested_indices(opens: Column, closes: Column) -> Column:
        # A token is nested if, for some n, it comes after the n-th opening bracket and no later
        # than the n-th closing one. Capping each range at the next opening bracket avoids overlaps.
        return flatten(
            transform(
                opens, lambda i, n: sequence(i + 1, least(closes[n], get(opens, n + 1)))
            )
        )

    def build_members(top_level: Column) -> Column:
        def build_member(offset: Column) -> Column:
            key = tokens[top_level[offset]]
            start = top_level[offset + 2]
            end = top_level[offset + 3]
            value_tokens = transform(sequence(start, end - 1), lambda i: tokens[i])
            return _member_struct(_unquote(key), key, concat_ws("", value_tokens))

        key_offsets = sequence(lit(1), size(top_level), lit(4))
        return transform(
            F.filter(key_offsets, lambda offset: offset + 3 < size(top_level)),
            build_member,
        )

    nested_indices = _bind_once(
        find_indices("{", "["),
        lambda opens: _bind_once(
            find_indices("}", "]"), lambda closes: find_nested_indices(opens, closes)
        ),
    )
    return _bind_once(
        array_except(sequence(lit(0), size(tokens) - 1), nested_indices), build_members
    )


def deduplicate_members(members: ColumnOrName) -> Column:
    """Keep the last member for each key, sorted by key in code point order."""

    def add_sort_key(member: Column, index: Column) -> Column:
        return struct(
            member["key"].alias("key"), index.alias("place"), member.alias("member")
        )

    def keep_last_per_key(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: ~equal_null(entry["key"], get(entries, i + 1)["key"]),
        )

    return _bind_once(sort_array(transform(members, add_sort_key)), keep_last_per_key)[
        "member"
    ]


def get_member_json(members: ColumnOrName, key: str) -> Column:
    """Return the raw JSON of the last value for ``key``, or null if the key is missing."""
    matches = F.filter(members, lambda member: member["key"] == key)
    return try_element_at(matches, lit(-1))["value_json"]


def json_to_text(value_json: ColumnOrName) -> Column:
    """Unquote and unescape a JSON string. Other JSON values are returned unchanged."""
    value = to_column(value_json)
    return when(value.startswith('"'), _unquote(value)).otherwise(value)


def is_truthy(value_json: ColumnOrName) -> Column:
    """Check whether a JSON value is anything other than null, false, the empty string or zero."""
    return ~to_column(value_json).rlike(_FALSY_PATTERN)


def parse_json_document(text: ColumnOrName, schema: str) -> Column:
    """Parse JSON into a struct of a ``valid`` flag and the ``value`` cast to ``schema``.

    A field of the wrong type becomes null without affecting other fields. Malformed JSON yields
    a null value, whereas ``from_json`` would return a partial result.
    Spark's parser also rejects 1,000 levels of nesting, keys over 50,000 characters,
    numbers over 1,000 digits and strings over 20 million characters.
    """
    # Append the input's hash as a sentinel. The input cannot contain its own hash, so finding it
    # as the second element rules out trailing content.
    sentinel = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))

    def unwrap(document: Column) -> Column:
        is_valid = equal_null(try_variant_get(document, "$[1]", "string"), sentinel)
        value = when(is_valid, try_variant_get(document, "$[0]", schema))
        return struct(is_valid.alias("valid"), value.alias("value"))

    return _bind_once(wrapped, unwrap)
