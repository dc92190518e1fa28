"""Streaming sinks in a workspace. Each has its own checkpoint and writes every row exactly once across restarts.

Without an `interval`, a query processes the available data and stops. With one, such as `5 minutes`, it keeps running.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wharfline.operators.changes import MergeRule
from wharfline.operators.cleansing import deduplicate_by_key
from wharfline.sources.tables import file_stream_reader
from wharfline.storage import Folder
from wharfline.versioned.changes import merge
from wharfline.versioned.table import VersionedTable
from wharfline.workspace import Workspace

_WRITER_ID = "stream"


def append_to_folder(
    stream: DataFrame, workspace: Workspace, dataset: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet folder."""
    return _build_stream_writer(stream, workspace, dataset, interval).start(
        workspace.path(dataset), "parquet"
    )


def append_to_table(
    stream: DataFrame, workspace: Workspace, dataset: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to an external Parquet table. New columns are added to the table and are null in earlier rows."""
    spark = workspace.spark
    name = workspace.table_name(dataset)
    Folder(spark, workspace.path(dataset)).create()
    if spark.catalog.tableExists(name):
        existing_columns = spark.table(name).columns
        if new_fields := [
            field
            for field in stream.schema.toNullable()
            if field.name not in existing_columns
        ]:
            spark.sql(
                f"ALTER TABLE {name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
    return _build_stream_writer(stream, workspace, dataset, interval).toTable(
        name, "parquet", path=workspace.path(dataset)
    )


def stream_folder(workspace: Workspace, dataset: str, schema: StructType) -> DataFrame:
    """Stream from a folder written by `append_to_folder`. Only committed batches are visible."""
    return (
        file_stream_reader(workspace.spark)
        .schema(schema)
        .parquet(workspace.path(dataset))
    )


def stream_table(workspace: Workspace, dataset: str) -> DataFrame:
    """Stream from a table written by `append_to_table`, as input to the downstream layer."""
    return file_stream_reader(workspace.spark).table(workspace.table_name(dataset))


def commit_batches(
    stream: DataFrame,
    workspace: Workspace,
    dataset: str,
    commit_fn: Callable[..., object],
    interval: str | None = None,
) -> StreamingQuery:
    """Call `commit_fn(table, batch, batch_no, progress=...)` once per micro-batch to write to a versioned table.

    The batch number is stored in the same commit as the rows, which makes the write idempotent: a batch replayed
    after a failure is skipped.
    """

    def commit_if_new(batch: DataFrame, batch_no: int) -> None:
        table = VersionedTable(batch.sparkSession, workspace.path(dataset))
        if not table.latest().has_loaded(_WRITER_ID, batch_no):
            commit_fn(table, batch, batch_no, progress={_WRITER_ID: batch_no})

    return (
        _build_stream_writer(stream, workspace, dataset, interval)
        .foreachBatch(commit_if_new)
        .start()
    )


def upsert_latest(
    stream: DataFrame,
    workspace: Workspace,
    dataset: str,
    keys: Sequence[str],
    sequence_by: Sequence[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest record per key into a versioned table. Late-arriving records never overwrite newer ones."""

    def build_sequence_expr(alias: str) -> str:
        return f"struct({', '.join(f'{alias}.{name}' for name in sequence_by)})"

    rule = MergeRule(
        keys,
        update_when=f"{build_sequence_expr('source')} > {build_sequence_expr('target')}",
    )

    def upsert_batch(
        table: VersionedTable, batch: DataFrame, batch_no: int, **commit_kwargs: object
    ) -> None:
        merge(
            table, deduplicate_by_key(batch, keys, sequence_by), rule, **commit_kwargs
        )

    target = VersionedTable.named(workspace, dataset)
    if not target.exists():
        target.create(stream.schema)
    return commit_batches(stream, workspace, dataset, upsert_batch, interval)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. If one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _build_stream_writer(
    stream: DataFrame, workspace: Workspace, dataset: str, interval: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option(
        "checkpointLocation", workspace.path(f"progress/{dataset}")
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
