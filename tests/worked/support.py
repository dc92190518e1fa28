"""Helpers for tests with hand-calculated expected results."""

from decimal import Decimal

from tests.support import (
    assert_rows_equal,
    append_source_file,
    land_packed,
    collect_rows,
)
from wharfline.plans.registry import all_jobs


def create_source(tmp_path_factory, tables, files=None):
    source = tmp_path_factory.mktemp("worked")
    for table, rows in tables.items():
        append_source_file(source, table, rows)
    land_packed(source, files or {})
    return str(source)


def assert_result(spark, source, job_name, columns, expected, workspace=None):
    """Run a job and compare the given columns (`*` for all). Expected decimals may be numbers; dates are strings."""
    result_df = all_jobs()[job_name](
        spark, source, *([workspace] if workspace else [])
    ).select(*columns.split())
    date_casts = {
        column: result_df[column].cast("string")
        for column, dtype in result_df.dtypes
        if dtype == "date"
    }
    decimal_flags = [dtype.startswith("decimal") for _, dtype in result_df.dtypes]

    def convert_decimals(row):
        pairs = zip(row, decimal_flags, strict=True)
        return tuple(
            Decimal(str(value)) if is_decimal and value is not None else value
            for value, is_decimal in pairs
        )

    assert_rows_equal(
        result_df.withColumns(date_casts), map(convert_decimals, expected)
    )


def get_history_metrics(table):
    return [
        dict(metrics)
        for (metrics,) in collect_rows(
            table.history().orderBy("version").select("metrics")
        )
    ]
