"""File listing and reading that includes empty and hidden files.

Spark's own listing skips empty files and those whose names start with an underscore or a dot.
A load has to account for them, so this module lists the folder directly.
"""

import re
from collections.abc import Iterable
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillsift.operators.frames import create_small_dataframe
from tillsift.sources.filesystem import FileSystem, escape_glob

# Commit markers, metadata and temporary files left by writers. These are not input data.
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(started|committed)_\d+"
    r"|\.DS_Store|\..*\.crc|.*\._COPYING_"
)
_EPOCH = datetime(1970, 1, 1)


class ListedFile(NamedTuple):
    """A file's path, UTC modification time and size. Spark will not read it if `is_hidden`."""

    file_name: str
    received_at: datetime
    size: int

    @property
    def is_hidden(self) -> bool:
        return self.file_name.rpartition("/")[2].startswith(("_", "."))


def list_files(spark: SparkSession, path: str) -> list[ListedFile]:
    """Recursively list files at a path or glob, except known markers. Raise if it is missing."""
    return [
        ListedFile(name, _EPOCH + timedelta(milliseconds=modified_ms), size)
        for name, modified_ms, size in FileSystem(spark, path).walk(
            path, skip=_MARKER_FILE_PATTERN.fullmatch
        )
    ]


def get_escaped_paths(files: Iterable[ListedFile]) -> list[str]:
    """Return the file paths, escaped so that readers do not interpret them as globs."""
    return [escape_glob(file.file_name) for file in files]


def file_metadata_columns() -> list[Column]:
    """Return `file_name` and `received_at` for a row's source file, matching `list_files`."""
    micros = "unix_micros(_metadata.file_modification_time)"
    return [
        expr("url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_name"),
        expr(
            f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '{_EPOCH}') AS received_at"
        ),
    ]


def read_whole_files(spark: SparkSession, files: Iterable[ListedFile]) -> DataFrame:
    """Read files of up to 2 GiB as rows of `file_name`, `received_at` and `content`.

    The content of a non-empty hidden file is null.
    """
    readable_files, skipped_files = [], []
    for file in files:
        (readable_files if file.size and not file.is_hidden else skipped_files).append(
            file
        )
    rows = [
        (file.file_name, file.received_at, None if file.size else b"")
        for file in skipped_files
    ]
    skipped_df = create_small_dataframe(
        spark, rows, "file_name string, received_at timestamp_ntz, content binary"
    )
    if not readable_files:
        return skipped_df
    binary_df = spark.read.load(
        get_escaped_paths(readable_files), "binaryFile", recursiveFileLookup=True
    )
    return binary_df.select(*file_metadata_columns(), "content").union(skipped_df)
