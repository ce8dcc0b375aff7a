"""Helpers for URL paths, object keys and the HTTP headers of served files."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    coalesce,
    concat,
    from_json,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    try_element_at,
    url_decode,
    when,
)

from opstally.functions.basics import ColumnOrName, to_column

CERTIFICATE_TYPE = "application/x-x509-ca-cert"
PEM_TYPE = "application/x-pem-file"
UNKNOWN_TYPE = "application/octet-stream"

# Media types by file extension.
MEDIA_TYPES = {
    "cer": "application/pkix-cert",
    "crl": "application/pkix-crl",
    "crt": CERTIFICATE_TYPE,
    "css": "text/css",
    "csv": "text/csv",
    "der": CERTIFICATE_TYPE,
    "gif": "image/gif",
    "html": "text/html",
    "jpeg": "image/jpeg",
    "jpg": "image/jpeg",
    "js": "text/javascript",
    "json": "application/json",
    "pdf": "application/pdf",
    "pem": PEM_TYPE,
    "png": "image/png",
    "svg": "image/svg+xml",
    "txt": "text/plain",
    "xml": "application/xml",
    "yaml": "application/yaml",
    "yml": "application/yaml",
    "zip": "application/zip",
}

_PROJECT_PATH_PATTERN = r"(?s)\A/*+pki/++([^/]++)/++([^/]++).*"


def raw_key(path: ColumnOrName) -> Column:
    """Strip leading slashes from a path."""
    return regexp_replace(path, r"\A/++", "")


def prefix_key(path: ColumnOrName) -> Column:
    """Strip leading slashes and at most one ``pki/`` prefix from a path."""
    return regexp_replace(path, r"\A/*+(?:pki/)?", "")


def decoded_key(path: ColumnOrName) -> Column:
    """Strip leading slashes from a path and URL-decode it once.

    A ``%`` that does not start a valid escape is preserved. Invalid UTF-8 bytes become U+FFFD.
    """
    escaped = regexp_replace(raw_key(path), r"%(?!\p{XDigit}{2})", "%25")
    # Java replaces an encoded surrogate with a single U+FFFD; Unicode recommends one per byte.
    return url_decode(regexp_replace(escaped, r"(?i)%ED(?=%[AB])", "%FF"))


def project_key(path: ColumnOrName, root_folder: str | None = None) -> Column:
    """Build the key ``[<root>/]pki/<project>/<file>`` from a project path; null for other paths.

    Empty segments and any segments after the file name are ignored.
    """
    root = (root_folder or "").rstrip("/")
    prefix = lit(f"{root}/pki/" if root else "pki/")
    key = concat(prefix, regexp_replace(path, _PROJECT_PATH_PATTERN, "$1/$2"))
    return when(to_column(path).rlike(_PROJECT_PATH_PATTERN), key)


def file_name(key: ColumnOrName) -> Column:
    """Return the last path segment, or the whole key if it has no slash."""
    return substring_index(key, "/", -1)


def media_type(key: ColumnOrName) -> Column:
    """Look up the media type by the key's file extension (case-insensitive)."""
    extension = lower(regexp_extract(file_name(key), r"(?s)\A\.*+.+\.([^.]++)\z", 1))
    media_type_map = from_json(lit(json.dumps(MEDIA_TYPES)), "map<string,string>")
    return coalesce(try_element_at(media_type_map, extension), lit(UNKNOWN_TYPE))


def content_disposition(disposition: str, key: ColumnOrName) -> Column:
    """Build the Content-Disposition header; ``disposition`` is ``inline`` or ``attachment``."""
    return concat(lit(f'{disposition}; filename="'), file_name(key), lit('"'))


def unbroken_base64(content: ColumnOrName) -> Column:
    """Encode as padded base64, removing the line breaks that Spark inserts."""
    return replace(base64(content), lit("\r\n"))
