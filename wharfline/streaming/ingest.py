"""Incremental ingestion of landing files: CSV with schema drift, and an audit log of ingested files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wharfline.sources.delimited import (
    header_name,
    header_positions,
    parse_by_header,
    split_fields,
)
from wharfline.sources.landing import split_lines_with_header
from wharfline.sources.schemas import SchemaStore, evolve_schema
from wharfline.streaming.sinks import append_to_table, commit_batches
from wharfline.versioned.table import VersionedTable
from wharfline.workspace import Workspace

UNKNOWN_COLUMN_MODES = ("ignore", "rescue", "fail")


def ingest_csv(
    files: DataFrame,
    workspace: Workspace,
    dataset: str,
    initial_schema: StructType | str,
    unknown_columns: str = "ignore",
    interval: str | None = None,
) -> StreamingQuery:
    """Load a stream of CSV files into a table with a fixed schema, mapping columns by each file's header.

    The first run stores `initial_schema` and later runs reuse it. Unknown columns are dropped (`ignore`), kept in
    `rescued_data` along with type mismatches (`rescue`), or fail the query before their batch is committed (`fail`).
    """
    if unknown_columns not in UNKNOWN_COLUMN_MODES:
        raise ValueError(
            f"unknown mode {unknown_columns!r}; choose from {', '.join(UNKNOWN_COLUMN_MODES)}"
        )
    schema_store = SchemaStore(workspace.spark, workspace.path("schemas"))
    schema = schema_store.get(dataset) or schema_store.put(dataset, initial_schema)
    positions = (
        _strict_positions(schema)
        if unknown_columns == "fail"
        else header_positions(schema)
    )
    lines = split_lines_with_header(files, positions=positions)
    parsed_df = parse_by_header(lines, schema, rescue=unknown_columns == "rescue")
    return append_to_table(parsed_df, workspace, dataset, interval)


def ingest_growing_csv(
    files: DataFrame,
    workspace: Workspace,
    dataset: str,
    initial_schema: StructType | str,
    interval: str | None = None,
) -> StreamingQuery:
    """Load a stream of CSV files into a versioned table, adding a string column for each new header name.

    The schema evolves before each batch is parsed, so a file that introduces a column keeps its values and the query
    never has to restart. Fields that don't become columns (see `evolve_schema`) are kept in `other_fields`.
    """
    schema_store = SchemaStore(workspace.spark, workspace.path("schemas"))

    def append_batch(
        table: VersionedTable, batch: DataFrame, batch_no: int, **commit_kwargs: object
    ) -> None:
        schema, has_other_fields = evolve_schema(
            split_lines_with_header(batch), schema_store.get(dataset)
        )
        lines = split_lines_with_header(batch, positions=header_positions(schema))
        parsed_df = parse_by_header(
            lines, schema_store.put(dataset, schema), keep_others=has_other_fields
        )
        table.append(parsed_df, add_columns=True, **commit_kwargs)

    target = VersionedTable.named(workspace, dataset)
    if not target.exists():
        target.create(
            StructType(
                [files.schema["file_path"], *schema_store.put(dataset, initial_schema)]
            )
        )
    return commit_batches(files, workspace, dataset, append_batch, interval)


def archive_files(
    files: DataFrame, workspace: Workspace, dataset: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream of raw files to a versioned table, recording each file's size and batch number."""

    def with_audit_columns(batch: DataFrame, batch_no: int) -> DataFrame:
        audit_columns = {
            "size_bytes": F.octet_length("body"),
            "batch_no": F.lit(batch_no),
        }
        return batch.withColumns(
            {name: value.cast("bigint") for name, value in audit_columns.items()}
        )

    def append_batch(
        table: VersionedTable, batch: DataFrame, batch_no: int, **commit_kwargs: object
    ) -> None:
        table.append(with_audit_columns(batch, batch_no), **commit_kwargs)

    target = VersionedTable.named(workspace, dataset)
    if not target.exists():
        target.create(with_audit_columns(files, 0).schema)
    return commit_batches(files, workspace, dataset, append_batch, interval)


def file_ledger(archive: DataFrame) -> DataFrame:
    """Return one row per archived file with its ingestion count, without reading the `body` column."""
    return archive.groupBy("file_path").agg(
        F.min("modified_at").alias("modified_at"),
        F.min("size_bytes").alias("size_bytes"),
        F.count("*").alias("times_ingested"),
        F.min("batch_no").alias("batch_no"),
    )


def _strict_positions(schema: StructType) -> Column:
    """Like `header_positions`, but fail on unknown columns.

    Every parsed value depends on the positions, so Spark cannot prune the check.
    """
    unknown_columns = F.array_except(
        split_fields("header"), F.lit(["", *map(header_name, schema)])
    )
    message = F.format_string(
        "%s has unknown columns: %s", "file_path", F.array_join(unknown_columns, ", ")
    )
    return F.when(F.size(unknown_columns) > 0, F.raise_error(message)).otherwise(
        header_positions(schema)
    )
