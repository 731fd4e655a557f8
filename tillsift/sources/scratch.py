"""Intermediate results, materialized as Parquet in the cluster's shared checkpoint directory.

Unlike caching, writing to storage survives executor loss, truncates the lineage, and preserves the
rows when the input is overwritten.
"""

import tempfile
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillsift.sources.filesystem import FileSystem


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave that unset."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = "file:" + tempfile.mkdtemp(prefix="tillsift-")
    FileSystem(spark, temp_dir).remove_at_exit(temp_dir)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


class ScratchDirectory:
    """A unique temporary directory under the shared checkpoint directory.

    When used as a context manager, it is deleted at the end of the block.
    """

    def __init__(self, spark: SparkSession):
        self._root = f"{get_checkpoint_dir(spark).rstrip('/')}/tillsift-{uuid4().hex}"
        self._files = FileSystem(spark, self._root)

    @classmethod
    def until_exit(cls, spark: SparkSession) -> Self:
        """Create a directory that is deleted on application exit, for results read lazily."""
        scratch = cls(spark)
        scratch._files.make_folder(scratch._root)
        scratch._files.remove_at_exit(scratch._root)
        return scratch

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._files.remove(self._root)

    def new_path(self) -> str:
        """Return a unique path in this directory."""
        return f"{self._root}/{uuid4().hex}"

    def snapshot(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize `df` as Parquet and return a DataFrame that reads it back."""
        path = self.new_path()
        df.write.parquet(path, compression=compression)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def snapshot(df: DataFrame) -> DataFrame:
    """Materialize `df` and retain the result until the application exits."""
    return ScratchDirectory.until_exit(df.sparkSession).snapshot(df)
