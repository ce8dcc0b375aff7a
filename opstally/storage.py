"""File system utilities for any URI accessible through the cluster's Hadoop configuration."""

from __future__ import annotations

import copy
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import quote

from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_CALLS = 16
# Maps the Hadoop URI schemes that Arrow supports to their Arrow equivalents.
_ARROW_SCHEMES = {
    **{name: name for name in ("abfs", "abfss", "file", "gs", "hdfs", "s3", "viewfs")},
    "s3a": "s3",
}


class Location:
    """A file or folder. Paths without a scheme resolve to the cluster's default file system."""

    def __init__(self, spark: SparkSession, uri: str):
        self._jvm = spark._jvm
        path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(str(uri))
        self._system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._system.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, relative_path: str) -> Location:
        child = copy.copy(self)
        child._path = self._path.suffix(f"/{relative_path}")
        return child

    @property
    def scheme(self) -> str:
        return self._path.toUri().getScheme()

    @property
    def arrow_uri(self) -> str:
        """This location as a ``pyarrow.fs`` URI that tasks can open."""
        uri, scheme = self._path.toUri(), self.scheme
        if scheme not in _ARROW_SCHEMES:
            raise ValueError(
                f"Tasks cannot open {scheme}: URIs, only {', '.join(_ARROW_SCHEMES)}"
            )
        return f"{_ARROW_SCHEMES[scheme]}://{uri.getAuthority() or ''}{quote(uri.getPath())}"

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isDirectory()

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch the paths as one string, since each JVM call takes about as long as the listing.
        statuses = self._system.listStatus(self._path)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def create_folder(self) -> None:
        self._system.mkdirs(self._path)

    def create_empty_file(self) -> None:
        self._system.create(self._path, False).close()

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Cannot move {self._path} to {target._path}")

    def delete(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)

    def delete_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)


def map_concurrently(
    func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, since remote file system calls are I/O-bound.

    An exception is raised only after all running calls have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        return list(pool.map(func, items))
