"""Storage locations for a job's datasets, tables, streaming checkpoints and reports."""

import logging
import threading
import uuid
from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wharfline.functions.text import quoted
from wharfline.sources.catalog import create_database, register_external_table
from wharfline.storage import Folder, shared_folder
from wharfline.versioned.table import VersionedTable

log = logging.getLogger(__name__)


class Workspace:
    """A root directory and a database. Rerunning a job in the same workspace overwrites or resumes its output."""

    def __init__(self, spark: SparkSession, root: str, namespace: str):
        self.spark = spark
        self.root = Folder(spark, root).path
        self.namespace = namespace
        self._registering = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the cluster's shared directory, for runs that don't specify one."""
        name = f"wharfline_{uuid.uuid4().hex}"
        return cls(spark, f"{shared_folder(spark)}/{name}", name)

    def path(self, dataset: str) -> str:
        """The folder of a dataset, such as `silver/staff`."""
        return f"{self.root}/{dataset}"

    def table_name(self, dataset: str) -> str:
        """The catalog name of a dataset: `silver/staff` is the table `silver_staff`. Creates a missing database."""
        return f"{self._database}.{quoted(dataset.replace('/', '_'))}"

    def table(self, dataset: str) -> DataFrame:
        """Read the current state of a dataset, including new commits from streams and other sessions.

        Without a metastore the catalog is session-scoped, so tables from earlier runs are resolved by path.
        """
        name = self.table_name(dataset)
        versioned_table = VersionedTable.named(self, dataset)
        with self._registering:
            is_registered = self.spark.catalog.tableExists(name)
            if versioned_table.exists():
                if not is_registered:
                    versioned_table.serve(versioned_table.latest(), name)
                return versioned_table.read()
            if not is_registered and self._is_stored(dataset):
                register_external_table(self.spark, name, self.path(dataset))
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def store(self, df: DataFrame, dataset: str) -> DataFrame:
        """Overwrite a Parquet dataset and read it back."""
        df.write.mode("overwrite").parquet(self.path(dataset))
        return self.spark.read.schema(df.schema).parquet(self.path(dataset))

    def publish(
        self, df: DataFrame, dataset: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a dataset, register it in the catalog and read it back.

        The dataset is a versioned table whose catalog entry is updated only after the write completes. A failed refresh
        therefore changes nothing, and a bad one can be rolled back until the previous version expires.
        """
        table = VersionedTable.named(self, dataset)
        return table.scan(
            table.overwrite(df, partition_by, served_as=self.table_name(dataset))
        )

    def report(self, name: str, metrics: Mapping[str, Any]) -> None:
        """Log a job's metrics and write them to `reports/<name>.json`."""
        log.info("%s: %s", name, dict(metrics))
        Folder(self.spark, self.path("reports")).write_json(
            f"{name}.json", dict(metrics)
        )

    def read_report(self, name: str) -> dict[str, Any]:
        return Folder(self.spark, self.path("reports")).read_json(f"{name}.json")

    def _is_stored(self, dataset: str) -> bool:
        """Return whether the dataset directory has a batch success marker or a streaming commit log."""
        return any(
            map(
                Folder(self.spark, self.path(dataset)).has,
                ("_SUCCESS", "_spark_metadata"),
            )
        )

    @cached_property
    def _database(self) -> str:
        create_database(self.spark, self.namespace, self.path("managed"))
        return self.namespace
