"""Extract text and manifests from stored objects. Malformed objects never fail the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, equal_null, expr, lit, when

from opstally.functions.manifests import extract_manifest_fields
from opstally.functions.paths import file_name
from opstally.operators.joins import skew_join
from opstally.operators.validation import missing_fields, missing_fields_message

DEFAULT_SUITE = "suites.core.all_tests"

_OBJECT_KEYS = ["bucket", "object_key"]


def scan_text(objects: DataFrame) -> DataFrame:
    """Return each object's name, size and unmodified text (null unless it is valid UTF-8)."""
    return objects.select(
        *_OBJECT_KEYS,
        file_name("object_key").alias("file_name"),
        expr("bigint(length(content)) AS size_bytes"),
        expr("is_valid_utf8(string(content)) AS is_utf8"),
        expr("try_validate_utf8(string(content)) AS text"),
    )


def _parse_manifests(objects: DataFrame) -> DataFrame:
    return objects.select(
        *_OBJECT_KEYS, extract_manifest_fields("content").alias("manifest")
    )


def _response_columns(suite: str) -> list[Column]:
    """Return the extracted manifest columns, which are null unless ``status`` is 200."""
    columns = {
        "repository": col("manifest.repository"),
        "tag": col("manifest.tag"),
        "suite_match": equal_null("manifest.suite_type", lit(suite)),
    }
    return [
        when(expr("status = 200"), column).alias(name)
        for name, column in columns.items()
    ]


def extract_manifests(
    objects: DataFrame, suite: str = DEFAULT_SUITE, strict: bool = True
) -> DataFrame:
    """Extract the repository, tag and test-suite flag from every ``.yaml`` or ``.yml`` object.

    With ``strict``, an unexpected document structure is an error; otherwise its fields are null.
    """
    manifests = objects.filter(
        "endswith(object_key, '.yaml') OR endswith(object_key, '.yml')"
    )
    problem_expr = f"""CASE WHEN manifest.error IS NOT NULL THEN 'unreadable'
                       WHEN manifest.misshapen AND {strict} THEN 'misshapen' END"""
    return (
        _parse_manifests(manifests)
        .withColumn("problem", expr(problem_expr))
        .withColumn("status", expr("if(problem IS NULL, 200, 500)"))
        .select(*_OBJECT_KEYS, "status", "problem", *_response_columns(suite))
    )


def answer_manifest_requests(
    requests: DataFrame, objects: DataFrame, suite: str = DEFAULT_SUITE
) -> DataFrame:
    """Build a response for each request by looking up its ``bucket`` and ``object_key``.

    Only requested objects are parsed, once each regardless of the number of requests.
    """
    validated = requests.withColumn(
        "refusal", missing_fields_message(missing_fields(requests, _OBJECT_KEYS))
    )
    requested_objects = objects.join(
        requests.select(_OBJECT_KEYS).distinct(), _OBJECT_KEYS, "left_semi"
    )
    error_expr = (
        "coalesce(refusal, if(manifest IS NULL, 'No such object', manifest.error))"
    )
    status_expr = "CASE WHEN refusal IS NOT NULL THEN 400 WHEN error IS NOT NULL THEN 500 ELSE 200 END"
    return (
        skew_join(
            validated,
            _parse_manifests(requested_objects),
            _OBJECT_KEYS,
            spread=["request_id"],
        )
        .withColumn("error", expr(error_expr))
        .withColumn("status", expr(status_expr))
        .select("request_id", "status", *_response_columns(suite), "error")
    )
