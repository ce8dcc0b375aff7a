"""Test manifest parsing and directory scans. Malformed and malicious documents are synthetic."""

import pytest
import yaml

from opstally.functions.manifests import read_manifest
from opstally.plans.documents import extraction
from tests.support import timestamp_at, read_rows, collect_tuples


class StringScalarLoader(yaml.SafeLoader):
    """Safe YAML loader that keeps non-null scalars as strings."""

    yaml_constructors = yaml.SafeLoader.yaml_constructors | {
        f"tag:yaml.org,2002:{name}": yaml.SafeLoader.construct_scalar
        for name in ("int", "float", "bool", "timestamp")
    }


def parse_full_manifest(content):
    """Load the entire manifest and return (error, repository, tag, suite_match)."""
    try:
        document = yaml.load(content.decode("utf-8-sig"), StringScalarLoader)
    except (UnicodeDecodeError, yaml.YAMLError):
        return "unreadable", None, None, None
    error, values = None, []
    for path in (
        "metadata.repository",
        "metadata.tag",
        "v1.action.test_suite.suite_type",
    ):
        node = document
        for key in path.split("."):
            if not isinstance(node, dict):
                error, node = "misshapen", {}
            node = node.get(key, {})
        values.append(node if isinstance(node, str) else None)
    return error, *values[:2], values[2] == "suites.core.all_tests"


@pytest.mark.parametrize(
    "text, tag, misshapen",
    [
        ("metadata: {tag: 1.10}", "1.10", False),
        ("\ufeffmetadata:\r\n  tag: a\r\n  tag: 'null'", "null", False),
        ("metadata: {tag: ~}", None, False),
        ("metadata: {tag: [a]}", None, False),
        ("a: &a {tag: one}\nb: &b {tag: two}\nmetadata: {<<: [*a, *b]}", "one", False),
        ("a: &a {tag: merged}\nmetadata: {tag: own, <<: *a}", "own", False),
        ("metadata: &self {<<: *self}", None, False),
        ("metadata: {tag: x}\nv1: {action: }", "x", True),
        ("metadata: [a]", None, True),
        ("", None, True),
    ],
)
def test_fields_are_parsed_as_strings(text, tag, misshapen):
    fields = read_manifest(text.encode())
    assert (fields["tag"], fields["misshapen"]) == (tag, misshapen)


@pytest.mark.parametrize(
    "content",
    [
        b"\xff",
        b"a: [",
        b"a: 1\n---\nb: 2",
        b"a: *none",
        b"\x00",
        b"{<<: 5}",
        b"[" * 200_000,
    ],
    ids=lambda content: repr(content[:12]),
)
def test_unreadable_documents_return_an_error(content):
    assert read_manifest(content).keys() == {"error"}


def test_handles_deep_nesting_and_long_merge_chains():
    text = f"deep: {'[' * 5_000}{']' * 5_000}\nn0: &n0 {{tag: found}}\n"
    text += "".join(f"n{n + 1}: &n{n + 1} {{<<: *n{n}}}\n" for n in range(5_000))
    assert read_manifest(f"{text}metadata: *n5000".encode())["tag"] == "found"


def test_prevents_code_execution_and_exponential_alias_expansion(tmp_path):
    marker = tmp_path / "made"
    text = f"metadata: {{tag: !!python/object/apply:os.mkdir ['{marker}']}}\nn0: &n0 {{a: b}}\n"
    text += "".join(f"n{n + 1}: &n{n + 1} {{<<: [*n{n}, *n{n}]}}\n" for n in range(60))
    assert read_manifest(f"{text}v1: *n60".encode())["tag"] is None
    assert not marker.exists()


def test_sample_extraction_matches_full_yaml_parse(spark, sample_dir):
    objects = read_rows(sample_dir, "stored_objects")
    contents = {(row["bucket"], row["object_key"]): row["content"] for row in objects}
    expected_strict, expected_lenient = set(), set()
    for (bucket, key), content in contents.items():
        if key.endswith((".yaml", ".yml")):
            error, *fields = parse_full_manifest(content)
            result = (500, error, None, None, None) if error else (200, None, *fields)
            expected_strict.add((bucket, key, *result))
            expected_lenient.add(
                (
                    bucket,
                    key,
                    *(result if error != "misshapen" else (200, None, *fields)),
                )
            )
    assert (
        collect_tuples(extraction.manifest_strict_extraction(spark, sample_dir))
        == expected_strict
    )
    assert (
        collect_tuples(extraction.manifest_lenient_extraction(spark, sample_dir))
        == expected_lenient
    )

    expected_responses = set()
    for row in read_rows(sample_dir, "job_requests"):
        if row["kind"] == "manifest":
            location = tuple((row["manifest"] or {"bucket": None}).values())
            error, *fields = parse_full_manifest(contents.get(location, b"\xff"))
            status = 400 if not all(location) else 500 if error == "unreadable" else 200
            expected_responses.add((row["request_id"], status, *fields, status == 200))
    responses_df = extraction.manifest_request_handler(spark, sample_dir)
    assert (
        collect_tuples(
            responses_df.selectExpr(*responses_df.columns[:-1], "error IS NULL")
        )
        == expected_responses
    )


def test_directory_scan_reads_all_files_recursively(spark, tables, tmp_path):
    files = {
        "b/deep/er/a b+%41:é.yaml": b"v1: {action: {test_suite: {suite_type: mine}}}",
        "b/empty.yaml": b"",
        "b/_under/.hidden": b"\xff",
        "b/plain.gz": b"not compressed",
        "loose": b"x",
    }
    root = tmp_path / "tree"
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    scanned_df = extraction.object_text_scan(spark, "unused", tree=str(root))
    assert collect_tuples(
        scanned_df.selectExpr("ltrim('/', bucket || '/' || object_key)", "size_bytes")
    ) == {(name, len(content)) for name, content in files.items()}
    matched_df = extraction.object_text_scan(
        spark, "unused", tree=str(root), pattern="*.yaml"
    )
    assert matched_df.count() == 2

    location = {"bucket": "b", "object_key": "deep/er/a b+%41:é.yaml"}
    request = {
        "request_id": 1,
        "requested_at": timestamp_at(0),
        "kind": "manifest",
        "manifest": location,
    }
    responses_df = extraction.manifest_request_handler(
        spark, tables(job_requests=[request]), suite="mine", tree=str(root)
    )
    assert collect_tuples(responses_df, "status", "suite_match") == {(200, True)}
