"""Resolve file requests against an object store."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from opstally.functions import paths
from opstally.functions.basics import prevent_inlining
from opstally.operators.joins import skew_join
from opstally.runtime import materialize

# Maps each basic path mode to the function that converts a path to an object key.
PATH_MODES = {"raw": paths.raw_key, "prefix": paths.prefix_key}


def filter_by_bucket(objects: DataFrame, bucket: str) -> DataFrame:
    return objects.filter(col("bucket") == bucket)


def filter_requested_files(files: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the files whose object key appears in the single-column DataFrame ``keys``."""
    return files.join(keys.toDF("object_key").distinct(), "object_key", "left_semi")


def derive_path_keys(requests: DataFrame) -> DataFrame:
    """Derive each request's file name and its raw, prefix, decoded and project object keys."""
    return requests.select(
        "request_id",
        paths.raw_key("path").alias("raw_key"),
        paths.prefix_key("path").alias("prefix_key"),
        paths.decoded_key("path").alias("decoded_key"),
        paths.file_name("path").alias("file_name"),
        paths.project_key("path").alias("project_key"),
    )


def _build_responses(
    requests: DataFrame,
    files: DataFrame,
    with_object_key: Callable[[DataFrame], DataFrame],
    content_type: Column,
    disposition: str,
    bodies: bool,
) -> DataFrame:
    """Join requests to files on the ``object_key`` added by ``with_object_key``.

    A non-null ``refusal`` skips the lookup and becomes the response status.
    Only requested files are encoded, once each regardless of the number of requests.
    If ``bodies`` is false, file contents are not read at all.
    """
    join_key = expr("if(refusal IS NULL, object_key, NULL)")
    requested_keys = with_object_key(requests.drop("request_id").distinct()).select(
        prevent_inlining(join_key)
    )
    body = paths.unbroken_base64("content") if bodies else lit(None).cast("string")
    matched_files = filter_requested_files(files, requested_keys).select(
        col("object_key").alias("sought"), lit(200).alias("found"), body.alias("body")
    )
    keyed_requests = with_object_key(requests).withColumn("sought", join_key)
    is_found = isnotnull("found")
    return skew_join(
        keyed_requests, matched_files, ["sought"], spread=["request_id"]
    ).select(
        *[name for name in ("request_id", "mode") if name in keyed_requests.columns],
        expr("coalesce(refusal, found, 404) AS status"),
        "object_key",
        when(is_found, content_type).alias("content_type"),
        when(is_found, paths.content_disposition(disposition, "object_key")).alias(
            "disposition"
        ),
        "body",
    )


def build_project_responses(
    requests: DataFrame, files: DataFrame, root_folder: str | None, bodies: bool = True
) -> DataFrame:
    """Serve ``/pki/<project>/<file>`` inline with its extension's media type; else return 400."""
    object_key = paths.project_key("path", root_folder)

    def with_object_key(df: DataFrame) -> DataFrame:
        error_status = expr("if(object_key IS NULL, 400, NULL)")
        return df.withColumn("object_key", object_key).withColumn(
            "refusal", error_status
        )

    request_paths = requests.select("request_id", "path")
    return _build_responses(
        request_paths,
        files,
        with_object_key,
        paths.media_type("object_key"),
        "inline",
        bodies,
    )


def build_certificate_responses(
    requests: DataFrame, files: DataFrame, modes: Sequence[str], bodies: bool = True
) -> DataFrame:
    """Serve each request as a certificate attachment, once for each of ``modes``."""
    if not modes or not set(modes) <= PATH_MODES.keys():
        raise ValueError(f"Choose modes from {sorted(PATH_MODES)}, not {list(modes)}")
    key_structs = [
        struct(lit(mode).alias("mode"), PATH_MODES[mode]("path").alias("object_key"))
        for mode in dict.fromkeys(modes)
    ]

    def with_object_key(df: DataFrame) -> DataFrame:
        return df.select("*", inline(array(*key_structs)), expr("int(NULL) AS refusal"))

    is_pem = expr("mode = 'prefix' AND endswith(object_key, '.pem')")
    content_type = when(is_pem, paths.PEM_TYPE).otherwise(paths.CERTIFICATE_TYPE)
    request_paths = requests.select("request_id", "path")
    return _build_responses(
        request_paths, files, with_object_key, content_type, "attachment", bodies
    )


def build_gateway_responses(
    decisions: DataFrame, files: DataFrame, bodies: bool = True
) -> DataFrame:
    """Serve the object at the URL-decoded key if ``decision`` is ``allow``; else return 403."""

    def with_object_key(df: DataFrame) -> DataFrame:
        return df.withColumn("object_key", paths.decoded_key("path"))

    requests = decisions.selectExpr(
        "request_id", "path", "if(decision = 'allow', NULL, 403) AS refusal"
    )
    return _build_responses(
        requests,
        files,
        with_object_key,
        lit(paths.CERTIFICATE_TYPE),
        "attachment",
        bodies,
    )


def aggregate_daily_outcomes(
    routed_requests: DataFrame,
    files: DataFrame,
    root_folder: str | None,
    file_target: str,
) -> DataFrame:
    """Aggregate requests, clients and bytes served by site, ``request_date`` and outcome.

    Counts per client and file are materialized first, so route matching runs only once.
    """
    is_file_request = col("target") == file_target
    client_day_keys = ["site", "request_date", "source_ip"]
    grouped = routed_requests.groupBy(
        *client_day_keys,
        is_file_request.alias("for_files"),
        when(is_file_request, paths.project_key("path", root_folder)).alias(
            "object_key"
        ),
    )
    request_counts = materialize(
        grouped.agg(count("*").alias("requests")), "routed-requests"
    )
    file_sizes = files.selectExpr("object_key", "length(content) AS size")
    outcome_expr = """CASE WHEN for_files IS NULL THEN 'no_route'
                      WHEN NOT for_files THEN 'forwarded'
                      WHEN object_key IS NULL THEN 'bad_path'
                      WHEN size IS NULL THEN 'not_found'
                      ELSE 'served' END AS outcome"""
    return (
        skew_join(request_counts, file_sizes, ["object_key"], spread=client_day_keys)
        .groupBy("site", "request_date", expr(outcome_expr))
        .agg(
            F.sum("requests").alias("requests"),
            count_distinct("source_ip").alias("clients"),
            expr("coalesce(sum(requests * size), 0) AS bytes_served"),
        )
    )
