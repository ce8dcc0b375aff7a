"""Test the JSON helpers against Python's parser. The malformed inputs are synthetic."""

import json

import pytest
from hypothesis import strategies as st

from opstally.functions import json_objects
from tests.support import evaluate, generate_examples

TEXTS = st.text("a{},: 1", max_size=4) | st.text('ab"\\/{}[],: 1\n\x01é🙂', max_size=6)
SCALARS = st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | TEXTS
VALUES = st.recursive(
    SCALARS, lambda inner: st.lists(inner) | st.dictionaries(TEXTS, inner), max_leaves=8
)
OBJECTS = st.builds(
    json.dumps,
    st.dictionaries(TEXTS, VALUES, max_size=5),
    ensure_ascii=st.booleans(),
    indent=st.sampled_from([None, 1]),
)

INVALID_JSON_OBJECTS = [
    *[
        None,
        "",
        " ",
        "null",
        "1",
        '"a"',
        '""',
        "[]",
        "[{}]",
        "{",
        '{"a":1',
        '{"a":"b',
        "{a:1}",
    ],
    *[
        "{'a':1}",
        '{"a":01}',
        '{"a":1.}',
        '{"a":+1}',
        '{"a":NaN}',
        '{"a":1,}',
        '{"a":[1,],"b":2}',
    ],
    *[
        '{"a":1} x',
        '{"a":1}{"b":2}',
        '{"a":1},{"":""}',
        '{"a":1}],"x":[2',
        "{1:2}",
        '{"a":{1:2}}',
    ],
    *[
        '{"a":"\\x"}',
        '{"a":"\t"}',
        '{"a":"\\u12"}',
        '\ufeff{"a":1}',
        '{"a":1 2}',
        '{"a":True}',
    ],
]


@st.composite
def damaged(draw):
    text = draw(OBJECTS)
    index = draw(st.integers(0, len(text)))
    replacement = draw(st.sampled_from(['"', "\\", ",", "}", "]", "0", ""]))
    return text[:index] + replacement + text[index + 1 :]


def parse_members_as_dicts(spark, texts):
    def parse_members(name):
        return json_objects.deduplicate_members(json_objects.object_members(name))

    return [
        (
            None
            if members is None
            else {m["key"]: json.loads(m["value_json"]) for m in members}
        )
        for members in evaluate(spark, parse_members, texts)
    ]


def is_json_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_parsed_members_match_python_and_are_sorted_by_key(spark):
    texts = generate_examples(OBJECTS, 300)
    actual = parse_members_as_dicts(spark, texts)
    assert actual == [json.loads(text) for text in texts]
    assert all(list(members) == sorted(members) for members in actual)


def test_mutated_json_validation_matches_python(spark):
    texts = generate_examples(damaged(), 500)
    actual = evaluate(spark, json_objects.object_members, texts)
    assert dict(zip(texts, (members is not None for members in actual))) == {
        t: is_json_object(t) for t in texts
    }


def test_returns_null_unless_input_is_a_single_valid_object(spark):
    actual = evaluate(spark, json_objects.object_members, INVALID_JSON_OBJECTS)
    assert dict(zip(INVALID_JSON_OBJECTS, actual)) == dict.fromkeys(
        INVALID_JSON_OBJECTS
    )


def test_values_are_preserved_verbatim_except_for_whitespace(spark):
    text = '{"n": 1.50, "big": 1E400, "deep": {"z": [1e3, "a b"], "a": "\\u00e9🙂", "z": -0}}'
    (members,) = evaluate(spark, json_objects.object_members, [text])
    values = [member["value_json"] for member in members]
    assert values == ["1.50", "1E400", '{"z":[1e3,"a b"],"a":"\\u00e9🙂","z":-0}']


def test_duplicate_keys_keep_last_value_regardless_of_escaping(spark):
    assert parse_members_as_dicts(spark, ['{"a":1,"b":2,"\\u0061":null}']) == [
        {"a": None, "b": 2}
    ]


@pytest.mark.parametrize(
    "value",
    [{"text": '"\\' * 200_000}, {str(n): n for n in range(20_000)}],
    ids=["long", "wide"],
)
def test_large_objects_are_fully_parsed(spark, value):
    text = json.dumps(value)
    assert parse_members_as_dicts(spark, [text, text[:-2]]) == [value, None]


def test_parses_long_keys_and_deeply_nested_values(spark):
    key = "k" * 60_000
    nested = '[{"a":' * 5_000 + "[]" + "}]" * 5_000
    number = "9" * 5_000 + ".5"
    values = ["1", "1.5", nested, number]
    actual = evaluate(
        spark, json_objects.object_members, [f'{{"{key}":{v},"z":0}}' for v in values]
    )
    assert [[(m["key"], m["value_json"]) for m in members] for members in actual] == [
        [(key, value), ("z", "0")] for value in values
    ]


def test_parse_json_document_nulls_schema_mismatches_and_rejects_malformed_input(spark):
    texts = [
        '{"a":[{"b":"x"},7,{"b":"y"}]}',
        "[]",
        '{"a":[{"b":"x"}',
        '{"a":[]}]',
        '{},"1"',
        None,
    ]
    schema = "struct<a array<struct<b string>>>"
    assert evaluate(
        spark, lambda name: json_objects.parse_json_document(name, schema), texts
    ) == [
        {"valid": True, "value": {"a": [{"b": "x"}, None, {"b": "y"}]}},
        {"valid": True, "value": None},
        *[{"valid": False, "value": None}] * 4,
    ]
