"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame

from starweave.config import fresh_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share and read it back.

    Later steps then start from files, so a lost executor costs only its own
    tasks and values like row numbers cannot change between two uses.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared folder, for tasks that read or write files themselves."""
    if uri.startswith("file:/") and not uri.startswith("file://"):  # as Hadoop prints it
        uri = uri.replace("file:", "file://", 1)
    return fs.FileSystem.from_uri(uri)
