"""Export customer data to downstream systems."""

from collections.abc import Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.operators.cleansing import nullify_empty_strings
from wharfline.operators.sets import union_with_source_label
from wharfline.plans.customers.quality import read_customers
from wharfline.plans.registry import job
from wharfline.session import run_concurrently, create_small_dataframe
from wharfline.sources.catalog import write_table
from wharfline.sources.files import (
    FORMATS,
    LOSSLESS_OPTIONS,
    check_format,
    read_files,
    write_files,
)
from wharfline.sources.tables import SourceLike
from wharfline.workspace import Workspace

TARGETS = (*FORMATS, "table")
EXPORT_OPTIONS = {
    "csv": {**LOSSLESS_OPTIONS["csv"], "sep": "|"},
    "xml": {**LOSSLESS_OPTIONS["xml"], "rowTag": "customer"},
}


@job
def customer_format_migration(
    spark: SparkSession,
    source: SourceLike,
    workspace: Workspace | None = None,
    *,
    targets: Sequence[str] = TARGETS,
    files: int = 0,
) -> DataFrame:
    """Export customers to each target format and return the rows read back, to show that the round trip is lossless.

    Empty strings are exported as null because CSV cannot distinguish the two. `files` is the number of files per
    target; 0 writes one per input split and avoids a shuffle.
    """
    targets = [check_format(target, TARGETS) for target in targets]
    workspace = workspace or Workspace.scratch(spark)
    customers = nullify_empty_strings(read_customers(spark, source))
    customers = customers.repartition(files) if files else customers

    def export(target: str) -> DataFrame:
        if target == "table":
            write_table(customers, workspace.table_name("exports/customers"))
            return workspace.table("exports/customers")
        path = workspace.path(f"exports/customers_{target}")
        options = EXPORT_OPTIONS.get(target, {})
        write_files(customers, path, target, **options)
        return read_files(spark, path, target, customers.schema, **options)

    exported = run_concurrently(spark, [partial(export, target) for target in targets])
    return union_with_source_label(dict(zip(targets, exported, strict=True)), "target")


@job
def customer_save_modes(
    spark: SparkSession,
    source: SourceLike,
    workspace: Workspace | None = None,
    *,
    modes: Sequence[str] = ("error", "error", "ignore", "append", "overwrite"),
) -> DataFrame:
    """Write customers to one CSV path with each save mode in turn, reporting the outcome and resulting row count."""
    path = (workspace or Workspace.scratch(spark)).path("exports/customers_delivery")
    customers = read_customers(spark, source)
    options = EXPORT_OPTIONS["csv"]

    def write_fails(mode: str) -> bool:
        try:
            write_files(customers, path, "csv", mode, **options)
        except AnalysisException as error:
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            return True
        return False

    steps = [
        (
            step_no,
            mode,
            write_fails(mode),
            read_files(spark, path, "csv", customers.schema, **options).count(),
        )
        for step_no, mode in enumerate(modes, start=1)
    ]
    return create_small_dataframe(
        spark, steps, "step_no int, mode string, failed boolean, row_count bigint"
    )


@job
def customer_pilot_extract(
    spark: SparkSession,
    source: SourceLike,
    workspace: Workspace | None = None,
    *,
    profession: str = "Pilot",
    file_format: str = "json",
) -> DataFrame:
    """Publish customers with the given profession as a table and export them as files for a partner."""
    check_format(file_format)
    workspace = workspace or Workspace.scratch(spark)
    matching_customers = read_customers(spark, source).filter(
        F.col("profession") == profession
    )
    table = workspace.publish(matching_customers, "exports/profession")
    path = workspace.path(f"exports/profession_{file_format}")
    write_files(table, path, file_format, **EXPORT_OPTIONS.get(file_format, {}))
    return table
