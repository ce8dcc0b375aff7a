"""Inventory stored certificates, resolve their issuer chains and audit their downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, min_by, struct, when

from opstally.functions.basics import prevent_inlining
from opstally.functions.certificates import (
    extract_certificate_fields,
    sha1_fingerprint,
    decode_first_pem_block,
)
from opstally.operators.joins import skew_join
from opstally.runtime import materialize


def build_certificate_inventory(objects: DataFrame) -> DataFrame:
    """Parse the first certificate in each ``.pem`` or ``.crt`` object; failures get status 500."""
    cert_objects = objects.filter(col("object_key").rlike(r"(?i)\.(pem|crt)\z"))
    parsed = cert_objects.select(
        "bucket",
        "object_key",
        prevent_inlining(decode_first_pem_block("content")).alias("der"),
    ).withColumn("fields", prevent_inlining(extract_certificate_fields("der")))
    return parsed.select(
        "bucket",
        "object_key",
        expr("if(fields.error IS NULL, 200, 500) AS status"),
        "fields.subject",
        "fields.issuer",
        "fields.valid_from",
        "fields.valid_to",
        when(isnull("fields.error"), sha1_fingerprint("der")).alias("fingerprint"),
        "fields.error",
    )


def find_invalid_downloads(downloads: DataFrame, certificates: DataFrame) -> DataFrame:
    """Return certificates from a single bucket that were downloaded outside their validity period."""
    validity = certificates.filter("status = 200").select(
        "object_key", "valid_from", "valid_to"
    )
    cert_downloads = skew_join(
        downloads, validity, ["object_key"], spread=["request_id"], how="inner"
    )
    agg_exprs = [
        "count(*) AS downloads",
        "count_if(invalid) AS invalid_downloads",
        "count(DISTINCT if(invalid, source_ip, NULL)) AS affected_clients",
        "max(if(invalid, ts, NULL)) AS last_invalid_at",
    ]
    return (
        cert_downloads.selectExpr(
            "*", "ts NOT BETWEEN valid_from AND valid_to AS invalid"
        )
        .groupBy(validity.columns)
        .agg(*map(expr, agg_exprs))
        .filter("invalid_downloads > 0")
    )


def resolve_chains(certificates: DataFrame) -> DataFrame:
    """Classify each distinct certificate's issuer chain as ``rooted``, ``broken`` or ``cycle``.

    If several certificates have the issuer's name as subject, the one that expires last is the
    parent. Only parents are traversed iteratively; other certificates are joined once at the end.
    """
    parsed_certs = certificates.filter("status = 200").select(
        "fingerprint", "subject", "issuer", "valid_to"
    )
    paths = parsed_certs.distinct().selectExpr(
        "fingerprint",
        "subject",
        "nullif(issuer, subject) AS next_issuer",
        "if(issuer = subject, fingerprint, NULL) AS root",
        "0 AS depth",
        "valid_to",
    )
    paths = materialize(paths, "certificates")
    return _extend_paths(paths, _traverse_chains(_select_issuers(paths))).selectExpr(
        "fingerprint",
        """CASE WHEN root IS NOT NULL THEN 'rooted'
                WHEN next_issuer IS NULL THEN 'broken' ELSE 'cycle' END AS status""",
        "if(root IS NULL, NULL, depth) AS depth",
        "root AS root_fingerprint",
        "if(root IS NULL, NULL, valid_to) AS chain_valid_to",
    )


def _select_issuers(paths: DataFrame) -> DataFrame:
    """Select the latest-expiring certificate for each subject that has issued another certificate."""
    issuers = paths.selectExpr("next_issuer AS subject").distinct()
    sort_key = expr("struct(-unix_micros(valid_to), fingerprint)")
    latest_by_subject = paths.groupBy("subject").agg(
        min_by(struct("*"), sort_key).alias("walk")
    )
    return latest_by_subject.join(issuers, "subject", "left_semi").select("walk.*")


def _traverse_chains(parents: DataFrame) -> DataFrame:
    """Extend paths by pointer jumping until all are resolved or only cycles remain."""
    parents = materialize(parents, "issuer-walks")
    unresolved_count = parents.filter("next_issuer IS NOT NULL").count()
    while unresolved_count:
        parents = materialize(_extend_paths(parents, parents), "issuer-walks")
        previous_count = unresolved_count
        unresolved_count = parents.filter("next_issuer IS NOT NULL").count()
        if unresolved_count == previous_count:
            break
    return parents


def _extend_paths(paths: DataFrame, parents: DataFrame) -> DataFrame:
    """Extend each path with its next issuer's path. A missing issuer ends it with a null root."""
    parent_paths = parents.selectExpr(
        "subject AS next_issuer", "struct(next_issuer, root, depth, valid_to) AS onward"
    )
    return skew_join(
        paths, parent_paths, ["next_issuer"], spread=["fingerprint"]
    ).selectExpr(
        "fingerprint",
        "subject",
        "onward.next_issuer",
        "coalesce(root, onward.root) AS root",
        "depth + coalesce(onward.depth + 1, 0) AS depth",
        "least(valid_to, onward.valid_to) AS valid_to",
    )
