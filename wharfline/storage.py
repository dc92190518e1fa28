"""Shared storage utilities: the cluster's scratch folder, lineage truncation and small JSON files."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Falls back to a temporary folder in local mode only."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="wharfline-"))
    return context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back.

    This truncates the lineage: later actions see the same values even after executor loss, and each reads only the
    columns and row groups it needs. The copy is deleted when the application exits.
    """
    folder, materialized_df = _write_and_reload(df)
    folder.discard_on_exit()
    return materialized_df


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the copy when the block exits. Use for repeated work in long-running jobs."""
    folder, materialized_df = _write_and_reload(df)
    try:
        yield materialized_df
    finally:
        folder.discard()


def _write_and_reload(df: DataFrame) -> tuple["FreshFolder", DataFrame]:
    spark = df.sparkSession
    folder = FreshFolder(spark, f"{shared_folder(spark)}/staged")
    df.write.parquet(folder.path)
    return folder, spark.read.schema(df.schema).parquet(folder.path)


class Folder:
    """A folder on any Hadoop-compatible file system, used for listings and small JSON files."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(path)
        self._fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._fs.makeQualified(location)
        self.path: str = self._location.toString()

    def create(self) -> None:
        """Create the folder and its parents if they don't exist."""
        self._fs.mkdirs(self._location)

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._fs.globStatus(self._child(pattern)) or ())

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        """Write a JSON file, overwriting any existing file of that name."""
        self.write_bytes(name, json.dumps(value, default=str).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._fs.create(self._child(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_json(self, name: str, value: Any) -> None:
        """Create a JSON file atomically, raising `FileExistsError` if it already exists."""
        temp_name = f"_draft_{uuid.uuid4().hex}"
        self.write_json(temp_name, value)
        if self.has(name) or not self._fs.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(f"{self.path}/{name} exists already")

    def _child(self, name: str) -> Any:
        return self._hadoop_path(self._location, name)


class FreshFolder(Folder):
    """A new, uniquely named folder. Unlike `Folder` it supports deletion, since it only holds this run's output."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{uuid.uuid4().hex}")

    def discard(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._location, True)

    def discard_on_exit(self) -> None:
        self._fs.deleteOnExit(self._location)

    def discard_matching(self, pattern: str) -> None:
        """Recursively delete the entries that match a glob pattern."""
        for entry in self._fs.globStatus(self._child(pattern)) or ():
            self._fs.delete(entry.getPath(), True)
