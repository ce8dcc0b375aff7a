"""Extract fields from document collections.

If ``tree`` is set, jobs read from a ``<bucket>/<key>`` directory tree instead of the object table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opstally.operators import certificates, documents
from opstally.operators.documents import DEFAULT_SUITE
from opstally.sinks.tables import save_table
from opstally.sources.objects import read_objects
from opstally.sources.tables import filter_by_kind, read_table

# Broad globs that avoid opening unrelated files in a tree. The operators apply the exact filters.
_MANIFEST_GLOB = "*.y*ml"
_CERTIFICATE_GLOB = "*.[pPcC][eErR][mMtT]"


def object_text_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    tree: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Return each object's key, size and UTF-8 text, flagging non-text objects."""
    return documents.scan_text(read_objects(spark, data_dir, tree, pattern))


def manifest_strict_extraction(
    spark: SparkSession,
    data_dir: str,
    *,
    suite: str = DEFAULT_SUITE,
    tree: str | None = None,
) -> DataFrame:
    """Extract repository, tag and test-suite flag, treating malformed manifests as errors."""
    return documents.extract_manifests(
        _read_manifests(spark, data_dir, tree), suite, strict=True
    )


def manifest_lenient_extraction(
    spark: SparkSession,
    data_dir: str,
    *,
    suite: str = DEFAULT_SUITE,
    tree: str | None = None,
) -> DataFrame:
    """Extract repository, tag and test-suite flag, with partial results for malformed manifests."""
    return documents.extract_manifests(
        _read_manifests(spark, data_dir, tree), suite, strict=False
    )


def manifest_request_handler(
    spark: SparkSession,
    data_dir: str,
    *,
    suite: str = DEFAULT_SUITE,
    tree: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Respond to manifest requests with repository, tag and test-suite flag, or with an error."""
    requests = filter_by_kind(read_table(spark, data_dir, "job_requests"), "manifest")
    responses = documents.answer_manifest_requests(
        requests.select("request_id", "manifest.*"),
        read_objects(spark, data_dir, tree),
        suite,
    )
    return save_table(responses, output, "responses")


def certificate_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    tree: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Extract the subject, issuer, validity and fingerprint of each stored PEM certificate."""
    return save_table(_read_certificates(spark, data_dir, tree), output, "certificates")


def certificate_chains(
    spark: SparkSession, data_dir: str, *, tree: str | None = None
) -> DataFrame:
    """Resolve certificate chains to their roots, reporting broken chains and the earliest expiry."""
    return certificates.resolve_chains(_read_certificates(spark, data_dir, tree))


def _read_manifests(spark: SparkSession, data_dir: str, tree: str | None) -> DataFrame:
    return read_objects(spark, data_dir, tree, _MANIFEST_GLOB if tree else None)


def _read_certificates(
    spark: SparkSession, data_dir: str, tree: str | None
) -> DataFrame:
    objects = read_objects(spark, data_dir, tree, _CERTIFICATE_GLOB if tree else None)
    return certificates.build_certificate_inventory(objects)
