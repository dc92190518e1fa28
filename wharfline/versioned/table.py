"""A versioned Parquet table backed by a commit log."""

from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from typing import TYPE_CHECKING, Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wharfline.operators.quality import ExpectationError, holds, require_expectations
from wharfline.session import as_schema, create_small_dataframe
from wharfline.sources.catalog import register_table_or_view
from wharfline.sources.files import rebalance_for_write
from wharfline.storage import Folder, FreshFolder
from wharfline.versioned.files import (
    ALL_FILES_MASK,
    BATCH_COLUMN,
    DATA_DIR,
    FileSet,
    WriteFolder,
)

if TYPE_CHECKING:
    from wharfline.workspace import Workspace

_HISTORY_SCHEMA = (
    "version int, committed_at timestamp, operation string, rows_affected bigint, row_count bigint, "
    "metrics map<string, bigint>, readable boolean"
)
_DETAIL_SCHEMA = (
    "location string, version int, columns string, clustering_columns string, constraints map<string, string>, "
    "row_count bigint, file_count bigint, size_bytes bigint"
)


class VersionError(LookupError):
    """The requested version doesn't exist or has expired."""


@dataclass(frozen=True)
class Version:
    """An entry in a table's commit log. The defaults describe a table before its first commit."""

    number: int = -1
    committed_at: datetime = datetime.min.replace(tzinfo=UTC)
    operation: str = ""
    metrics: Mapping[str, int] = field(default_factory=dict)
    row_count: int = 0
    schema: StructType = field(default_factory=StructType)
    # All data files in this version, or only the added files if it `extends` the previous version.
    files: FileSet = field(default_factory=FileSet)
    extends: bool = False
    # CHECK constraints: named SQL conditions that every row must satisfy.
    constraints: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    # Target file size of the last compaction, in bytes.
    compacted_to: int = 0
    # Catalog name that is repointed to the latest version on each commit.
    served_as: str | None = None
    # Last load committed by each ingestion job, so it can resume without loading duplicates.
    progress: Mapping[str, int] = field(default_factory=dict)

    def has_loaded(self, job_name: str, load_no: int) -> bool:
        return job_name in self.progress and load_no <= self.progress[job_name]


@dataclass(frozen=True)
class UncommittedWrite:
    """Data files that have been written but not yet committed."""

    folder: FreshFolder
    files: FileSet
    row_count: int

    def files_of_batch(self, batch_no: int) -> FileSet:
        name = f"{BATCH_COLUMN}={batch_no}"
        return FileSet.union(
            [
                (
                    WriteFolder(
                        f"{self.folder.path}/{name}",
                        self.folder.count(f"{name}/part-*"),
                    ),
                    ALL_FILES_MASK,
                )
            ]
        )


class VersionedTable:
    """A table that commits every change as a new version.

    Each change writes data files to a new directory, then adds a small commit log entry; see `FileSet`. Files are
    immutable, so incomplete writes are invisible to readers and older versions stay readable. Only one writer is
    supported at a time; a commit fails if its version number already exists.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.log = Folder(spark, f"{path}/_history")
        self.own_folders: list[FreshFolder] = []

    @classmethod
    def named(cls, workspace: "Workspace", name: str) -> "VersionedTable":
        """Return the named table in a workspace. The table does not have to exist yet."""
        return cls(workspace.spark, workspace.path(name))

    def exists(self) -> bool:
        return self.log.has(_log_file_name(0))

    def latest(self) -> Version:
        """Return the latest version, or a default `Version` if there are no commits."""
        # Version numbers are contiguous, so exponential search finds the latest without listing the whole log.
        number, step = -1, 1
        while step:
            number, step = (
                (number + step, step * 2)
                if self.log.has(_log_file_name(number + step))
                else (number, step // 2)
            )
        return self.version(number) if number >= 0 else Version()

    def version(self, number: int) -> Version:
        if not self.log.has(_log_file_name(number)):
            reason = (
                f"has no version {number}" if self.exists() else "is not a table yet"
            )
            raise VersionError(f"{self.path} {reason}")
        entry = self.log.read_json(_log_file_name(number))
        entry["committed_at"] = datetime.fromisoformat(entry["committed_at"])
        entry["schema"] = StructType.fromJson(entry["schema"])
        entry["files"] = FileSet.from_json(entry["files"])
        return Version(**entry)

    def versions(self, since: int = 0) -> Iterator[Version]:
        return map(self.version, range(since, self.latest().number + 1))

    def version_at(self, timestamp: datetime) -> Version:
        """Return the latest version committed at or before `timestamp`."""
        numbers = range(self.latest().number + 1)
        commit_count = bisect_right(
            numbers,
            _as_aware_datetime(timestamp),
            key=lambda number: self.version(number).committed_at,
        )
        if not commit_count:
            raise VersionError(f"{self.path} has no version as early as {timestamp}")
        return self.version(commit_count - 1)

    def is_expired(self, number: int) -> bool:
        return self.log.has(_log_file_name(number, "expired"))

    def mark_expired(self, number: int, at: datetime) -> None:
        self.log.write_json(_log_file_name(number, "expired"), {"expired_at": at})

    def is_cloned(self, number: int) -> bool:
        """Return whether a shallow clone references the version's files."""
        return self.log.has(_log_file_name(number, "cloned"))

    def mark_cloned(self, number: int, clone_path: str) -> None:
        self.log.write_json(
            _log_file_name(number, "cloned"), {"latest_clone": clone_path}
        )

    def files(self, version: Version) -> FileSet:
        """Return all data files in a version, including those inherited from the versions it extends."""
        folder_masks = list(version.files.masks.items())
        while version.extends and version.number > 0:
            version = self.version(version.number - 1)
            folder_masks += version.files.masks.items()
        return FileSet.union(folder_masks)

    def size_bytes(self, version: Version) -> int:
        return (
            self.files(version).listing(self.spark).agg(F.sum("size_bytes")).first()[0]
            or 0
        )

    def read(
        self, version: int | None = None, as_of: datetime | None = None
    ) -> DataFrame:
        """Read the latest version, or time travel to a version number or timestamp."""
        if version is not None and as_of is not None:
            raise ValueError("ask for a version or for a moment, not both")
        if as_of is not None:
            return self.scan(self.version_at(as_of))
        return self.scan(self.latest() if version is None else self.version(version))

    def read_at(self, as_of: int | datetime | None) -> DataFrame:
        """Read the table as of a version number or timestamp. `None` reads the latest version."""
        return (
            self.read(as_of=as_of) if isinstance(as_of, datetime) else self.read(as_of)
        )

    def scan(self, version: Version, files: FileSet | None = None) -> DataFrame:
        """Read a version, or a subset of its files. Columns added after a file was written are read as null."""
        if version.number < 0:
            raise VersionError(f"{self.path} is not a table yet")
        if self.is_expired(version.number):
            raise VersionError(f"version {version.number} of {self.path} has expired")
        files = self.files(version) if files is None else files
        return (
            self.spark.read.schema(version.schema)
            .parquet(*files.paths)
            .filter(files.condition())
        )

    def history(self, since: int = 0) -> DataFrame:
        """Return one row per version starting at `since`, including expired versions."""
        rows = (
            (
                v.number,
                v.committed_at,
                v.operation,
                sum(v.metrics.values()),
                v.row_count,
                list(v.metrics.items()),
            )
            for v in self.versions(since)
        )
        return create_small_dataframe(
            self.spark,
            ((*row, not self.is_expired(row[0])) for row in rows),
            _HISTORY_SCHEMA,
        )

    def describe(self) -> DataFrame:
        """Return a single row of table metadata without opening any data files."""
        version = self.version(self.latest().number)
        columns = ", ".join(
            f"{column.name} {column.dataType.simpleString()}"
            for column in version.schema
        )
        metadata = (
            columns,
            ", ".join(version.cluster_by),
            list(version.constraints.items()),
        )
        stats = (version.row_count, len(self.files(version)), self.size_bytes(version))
        return create_small_dataframe(
            self.spark, [(self.path, version.number, *metadata, *stats)], _DETAIL_SCHEMA
        )

    def create(
        self,
        schema: StructType | str,
        constraints: Mapping[str, str] | None = None,
        **commit_kwargs: Any,
    ) -> Version:
        """Create an empty table, replacing any existing one."""
        empty_version = replace(
            Version(), schema=as_schema(schema), constraints=constraints or {}
        )
        return self.commit(
            self.succeeded_by(empty_version), "CREATE", {}, **commit_kwargs
        )

    def overwrite(
        self, df: DataFrame, partition_by: Sequence[str] = (), **commit_kwargs: Any
    ) -> Version:
        """Create or replace the table with the data and schema of `df`, writing one file per DataFrame partition.

        `partition_by` writes a subdirectory per partition value. A partitioned table can only be replaced or restored.
        """
        columns = [
            *(name for name in df.columns if name not in partition_by),
            *partition_by,
        ]
        base = self.succeeded_by(
            replace(Version(), schema=StructType([df.schema[name] for name in columns]))
        )
        staged = self.write(
            rebalance_for_write(df, partition_by), base, partition_by=partition_by
        )
        updates = {
            "files": staged.files,
            "row_count": staged.row_count,
            "partition_by": list(partition_by),
        }
        return self.commit(
            base, "WRITE", {"inserted": staged.row_count}, **updates, **commit_kwargs
        )

    def append(
        self, df: DataFrame, *, add_columns: bool = False, **commit_kwargs: Any
    ) -> Version:
        """Append rows atomically, matching columns by name. New columns are rejected unless `add_columns` is set."""
        base = self.fitted_to(df, add_columns)
        staged = self.write(df, base)
        return self.extend(
            base, staged.files, {"inserted": staged.row_count}, **commit_kwargs
        )

    def extend(
        self,
        base: Version,
        files: FileSet,
        metrics: Mapping[str, int],
        **commit_kwargs: Any,
    ) -> Version:
        """Commit staged files as an append to `base`. The `metrics` values must sum to the files' row count."""
        row_count = base.row_count + sum(metrics.values())
        return self.commit(
            base,
            "APPEND",
            metrics,
            files=files,
            extends=True,
            row_count=row_count,
            **commit_kwargs,
        )

    def fitted_to(self, df: DataFrame, add_columns: bool) -> Version:
        """Return the latest version with the schema of `df` merged in. New columns require `add_columns`."""
        base = self.latest()
        existing_columns = {name.lower() for name in base.schema.names}
        new_columns = [
            column
            for column in df.schema
            if column.name.lower() not in existing_columns
        ]
        if new_columns and base.number >= 0 and not add_columns:
            raise ValueError(
                f"{self.path} has no column {', '.join(column.name for column in new_columns)}"
            )
        return replace(base, schema=StructType([*base.schema, *new_columns]))

    def add_constraint(
        self, name: str, condition: str, **commit_kwargs: Any
    ) -> Version:
        """Add a CHECK constraint after validating the existing rows against its SQL condition."""
        base = self.latest()
        require_expectations(self.scan(base), {name: condition})
        constraints = {**base.constraints, name: condition}
        return self.commit(
            base,
            "ADD CONSTRAINT",
            {},
            extends=True,
            constraints=constraints,
            **commit_kwargs,
        )

    def write(
        self,
        df: DataFrame,
        base: Version,
        batch_no: Column | None = None,
        *,
        partition_by: Sequence[str] = (),
    ) -> UncommittedWrite:
        """Stage data files for a commit, counting rows and validating constraints in the same pass.

        If `batch_no` is given, the output is partitioned by it so that each batch can be committed separately.
        """
        if base.partition_by and not partition_by:
            raise ValueError(
                f"{self.path} is partitioned, so it can only be replaced or restored"
            )
        folder = FreshFolder(self.spark, f"{self.path}/{DATA_DIR}")
        observation = Observation()
        violation_counts = (
            F.count_if(~holds(condition)).alias(name)
            for name, condition in base.constraints.items()
        )
        output_df = df.to(_to_nullable_schema(base.schema)).observe(
            observation, F.count("*").alias("_rows"), *violation_counts
        )
        if batch_no is not None:
            output_df = output_df.withColumn(BATCH_COLUMN, batch_no)
            partition_by = [BATCH_COLUMN]
        # Write one file per task in each directory so that the part number uniquely identifies a file.
        output_df.write.option("maxRecordsPerFile", 0).parquet(
            folder.path, partitionBy=list(partition_by) or None
        )
        metrics = observation.get
        if violations := {
            name: metrics[name] for name in base.constraints if metrics[name]
        }:
            folder.discard()
            raise ExpectationError(violations)
        self.own_folders.append(folder)
        write_folder = WriteFolder(
            folder.path,
            (
                folder.count("*/" * len(partition_by) + "part-*")
                if metrics["_rows"]
                else 0
            ),
        )
        return UncommittedWrite(
            folder, FileSet.union([(write_folder, ALL_FILES_MASK)]), metrics["_rows"]
        )

    def commit(
        self,
        base: Version,
        operation: str,
        metrics: Mapping[str, int],
        *,
        files: FileSet = FileSet(),
        extends: bool = False,
        at: datetime | None = None,
        progress: Mapping[str, int] | None = None,
        **updates: Any,
    ) -> Version:
        """Commit the next version after `base`, with the given files and field `updates`.

        All table operations forward `at` (the commit timestamp, defaulting to now) and `progress` to this method.
        """
        if at is not None and _as_aware_datetime(at) < base.committed_at:
            raise ValueError(
                f"commit time {at} lies before that of version {base.number}"
            )
        version = replace(
            base,
            number=base.number + 1,
            committed_at=(
                _as_aware_datetime(at)
                if at
                else max(datetime.now(UTC), base.committed_at)
            ),
            operation=operation,
            metrics=metrics,
            files=files,
            extends=extends,
            progress={**base.progress, **(progress or {})},
            **updates,
        )
        entry = vars(version) | {
            "schema": version.schema.jsonValue(),
            "files": files.to_json(),
        }
        self.log.create_json(_log_file_name(version.number), entry)
        if version.served_as and self.spark.catalog.databaseExists(
            version.served_as.partition(".")[0]
        ):
            self.serve(version, version.served_as)
        return version

    def serve(self, version: Version, name: str) -> None:
        """Register a version in the catalog as a table or view called `name`."""
        files = self.files(version)
        layout = (version.partition_by, version.cluster_by)
        register_table_or_view(
            self.spark,
            name,
            _to_nullable_schema(version.schema),
            files.paths,
            files.condition(),
            *layout,
        )

    def succeeded_by(self, version: Version) -> Version:
        """Rebase `version`, which may come from any table, onto the latest version for a commit that replaces the table."""
        latest = self.latest()
        return replace(
            version,
            number=latest.number,
            committed_at=latest.committed_at,
            served_as=latest.served_as,
        )


def _log_file_name(number: int, kind: str = "version") -> str:
    return f"{kind}_{number:08d}.json"


def _as_aware_datetime(timestamp: datetime) -> datetime:
    """Return a timezone-aware datetime, treating naive values as UTC."""
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _to_nullable_schema(schema: StructType) -> StructType:
    return StructType(
        [StructField(column.name, column.dataType) for column in schema.toNullable()]
    )
