"""Select a table's small files for compaction.

Each batch adds a file to every partition it writes to, and later batches open all of them. Without
compaction, the file count and the cost per batch would grow with the number of batches.

A file is only compacted with others whose combined row count is at least its own. Each rewrite
therefore at least doubles the size of a row's file, so both write amplification and the remaining
file count are logarithmic in the row count of a full file.
"""

from __future__ import annotations

import posixpath
from collections import Counter, defaultdict
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring_index

from opstally.sinks.key_ranges import get_rows_per_file

FILES_PER_MERGE_CONF = "spark.opstally.filesPerMerge"

# Spark's default estimate of the cost of opening a file, in equivalent bytes read.
_SMALL_FILE_BYTES = 4 << 20


def relative_file_path(depth: int) -> Column:
    """Return the last ``depth`` components of each row's source file path."""
    return substring_index("_metadata.file_path", "/", -depth)


def find_files_to_compact(scan_df: DataFrame, depth: int) -> list[str]:
    """Return the ``relative_file_path`` of each input file to compact, selected per directory.

    No files are opened unless a directory reaches the file count threshold, and then only small ones.
    """
    spark = scan_df.sparkSession
    min_files = int(spark.conf.get(FILES_PER_MERGE_CONF, "16"))
    if min_files < 2:
        raise ValueError(f"{FILES_PER_MERGE_CONF} must be at least 2, not {min_files}")
    if (
        max(Counter(map(posixpath.dirname, scan_df.inputFiles())).values(), default=0)
        < min_files
    ):
        return []
    small_files_df = (
        scan_df.filter(col("_metadata.file_size") < _SMALL_FILE_BYTES)
        .groupBy(relative_file_path(depth))
        .count()
        .filter(2 * col("count") <= get_rows_per_file(spark))
    )
    row_counts_by_dir: dict[str, dict[str, int]] = defaultdict(dict)
    for path, row_count in small_files_df.collect():
        row_counts_by_dir[posixpath.dirname(path)][path] = row_count
    return [
        path
        for row_counts in row_counts_by_dir.values()
        for path in select_compaction_candidates(row_counts, min_files)
    ]


def select_compaction_candidates(
    row_counts: Mapping[str, int], min_files: int
) -> list[str]:
    """Select as many of the smallest files as possible with none holding over half their total rows.

    Return an empty list if fewer than ``min_files`` qualify.
    """
    paths = sorted(row_counts, key=lambda path: (row_counts[path], path))
    cumulative_rows = list(accumulate(row_counts[path] for path in paths))
    for num_files in range(len(paths), min_files - 1, -1):
        if 2 * row_counts[paths[num_files - 1]] <= cumulative_rows[num_files - 1]:
            return paths[:num_files]
    return []
