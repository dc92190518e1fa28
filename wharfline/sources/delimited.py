"""Parse the lines of delimited files into typed rows.

Spark's CSV reader assumes one column order for all files and validates only the columns that a query uses.
Landed feeds need each file parsed by its own header, and record validation that is independent of column pruning.
These functions take the line DataFrames from `wharfline.sources.landing` and support both batch and streaming.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from wharfline.functions.dates import parse_date
from wharfline.functions.numbers import parse_integer
from wharfline.functions.text import quoted
from wharfline.session import as_schema
from wharfline.sources.files import LOSSLESS_OPTIONS

ERROR_COLUMN = "error_rec"
RESCUE_COLUMN = "rescued_data"
OTHER_FIELDS_COLUMN = "other_fields"
BAD_RECORD_POLICIES = ("keep", "drop", "fail")


class BadRecordError(ValueError):
    """Raised when a record does not match the schema under the `fail` policy."""


@dataclass(frozen=True)
class QuoteOptions:
    """The quote, escape and comment characters of a feed."""

    quote: str = '"'
    escape: str = "\\"
    comment: str = "#"

    def options(self) -> dict[str, str | bool]:
        """Return Spark CSV reader and writer options for a lossless round trip."""
        return {
            **LOSSLESS_OPTIONS["csv"],
            "multiLine": False,
            "charToEscapeQuoteEscaping": self.escape,
            **vars(self),
        }


def split_fields(line: Column | str, delimiter: str = ",") -> Column:
    """Split an unquoted line into fields, including empty and trailing ones."""
    return F.split(line, re.escape(delimiter))


def records(lines_df: DataFrame) -> DataFrame:
    """Return the data lines, excluding each file's header."""
    return lines_df.filter(~F.col("is_header"))


def header_name(column: StructField) -> str:
    """Return a column's source header name from its metadata, defaulting to the column name."""
    return column.metadata.get("header", column.name)


def header_positions(schema: StructType | str, delimiter: str = ",") -> Column:
    """Return the zero-based index of each schema column's first occurrence in `header`, or -1 if it is absent."""
    expected_names = F.array(
        *(F.lit(header_name(column)) for column in as_schema(schema))
    ).cast("array<string>")

    def find_positions(names: Column) -> Column:
        return F.transform(
            expected_names, lambda name: (F.array_position(names, name) - 1).cast("int")
        )

    return F.transform(F.array(split_fields("header", delimiter)), find_positions)[0]


def parse_by_position(
    lines_df: DataFrame, schema: StructType | str, delimiter: str = ","
) -> DataFrame:
    """Parse each line's fields in schema order. Empty, missing and unparseable fields become null.

    `error_rec` holds the raw line if it has the wrong field count or an unparseable field, and is null otherwise.
    """
    schema = as_schema(schema)
    fields = F.col("_fields")
    raw_values = [_get_field_text(fields, position) for position in range(len(schema))]
    typed_df = lines_df.withColumn("_fields", split_fields("line", delimiter)).select(
        "file_path",
        F.col("line").alias("_line"),
        "_fields",
        *map(_cast_field, raw_values, schema),
    )
    is_malformed = F.size(fields) != len(schema)
    for raw_value, column in zip(raw_values, schema, strict=True):
        if not isinstance(column.dataType, StringType):
            is_malformed |= raw_value.isNotNull() & F.isnull(quoted(column.name))
    return typed_df.withColumn(ERROR_COLUMN, F.when(is_malformed, F.col("_line"))).drop(
        "_line", "_fields"
    )


def parse_by_header(
    lines_df: DataFrame,
    schema: StructType | str,
    delimiter: str = ",",
    *,
    rescue: bool = False,
    keep_others: bool = False,
) -> DataFrame:
    """Parse each record by the exact names in its file's header. Missing and unparseable fields become null.

    With `rescue`, the column `rescued_data` lists every field that would otherwise be lost, as `name=value;...`.
    With `keep_others`, the column `other_fields` lists the name and value of each named field outside the schema.
    A `positions` column precomputed with `header_positions` for this schema avoids a header lookup on every row.
    """
    schema = as_schema(schema)
    positions = (
        F.col("positions")
        if "positions" in lines_df.columns
        else header_positions(schema, delimiter)
    )
    exprs = {
        "_names": split_fields("header", delimiter),
        "_fields": split_fields("line", delimiter),
        "_at": positions,
    }
    split_df = records(lines_df).withColumns(exprs)
    names = F.col("_names")
    fields = F.col("_fields")
    index_by_name = {name: index for index, name in enumerate(schema.names)}

    def get_position(column: StructField) -> Column:
        return F.col("_at")[index_by_name[column.name]]

    columns = [
        _cast_field(_get_field_text(fields, get_position(column)), column)
        for column in schema
    ]
    if rescue:
        columns.append(
            _format_rescued_fields(names, fields, schema, get_position).alias(
                RESCUE_COLUMN
            )
        )
    if keep_others:
        known_names = ["", *map(header_name, schema)]
        pairs = F.arrays_zip(names.alias("name"), fields.alias("value"))
        columns.append(
            F.filter(pairs, lambda pair: ~pair["name"].isin(known_names)).alias(
                OTHER_FIELDS_COLUMN
            )
        )
    return split_df.select("file_path", *columns)


def select_fields(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select the schema's columns from `parse_by_header` output, falling back to `other_fields` and then to null."""
    schema = as_schema(schema)

    def resolve_column(column: StructField) -> Column:
        pairs = F.filter(
            OTHER_FIELDS_COLUMN, lambda pair: pair["name"] == header_name(column)
        )
        existing = [F.col(quoted(column.name))] if column.name in df.columns else []
        return F.coalesce(
            *existing, _cast_field(_get_field_text(pairs["value"], 0), column)
        )

    resolved_columns = {
        column.name: resolve_column(column)
        for column in schema
        if column.name != "file_path"
    }
    return (
        df.withColumns(resolved_columns) if OTHER_FIELDS_COLUMN in df.columns else df
    ).to(schema)


def parse_quoted(
    df: DataFrame, schema: StructType | str, quoting: QuoteOptions, delimiter: str = ","
) -> DataFrame:
    """Parse each line's fields in schema order, allowing quoted fields that contain the delimiter."""
    schema = as_schema(schema)
    string_schema = ", ".join(f"{quoted(name)} string" for name in schema.names)
    options = {"sep": delimiter, "quote": quoting.quote, "escape": quoting.escape}
    split_df = df.select(
        "file_path", F.from_csv("line", string_schema, options).alias("_fields")
    )
    return split_df.select(
        "file_path",
        *(_cast_field(F.col("_fields")[column.name], column) for column in schema),
    )


def apply_bad_record_policy(parsed_df: DataFrame, policy: str) -> DataFrame:
    """Handle bad records in `parse_by_position` output: `keep` them, `drop` them, or `fail` if there are any."""
    if policy not in BAD_RECORD_POLICIES:
        raise ValueError(
            f"unknown policy {policy!r}; choose from {', '.join(BAD_RECORD_POLICIES)}"
        )
    is_valid = F.isnull(ERROR_COLUMN)
    if policy == "fail" and (
        bad_record := parsed_df.filter(~is_valid)
        .select("file_path", ERROR_COLUMN)
        .first()
    ):
        raise BadRecordError(
            f"bad record in {bad_record.file_path}: {bad_record[ERROR_COLUMN]!r}"
        )
    return (parsed_df.filter(is_valid) if policy == "drop" else parsed_df).drop(
        ERROR_COLUMN
    )


def count_ragged_rows(lines_df: DataFrame, delimiter: str = ",") -> DataFrame:
    """Return each file's expected field count and the number of records with too few or too many fields."""
    expected, actual = (
        F.array_size(split_fields(name, delimiter)) for name in ("header", "line")
    )
    field_counts_df = lines_df.select(
        "file_path", "is_header", expected.alias("expected"), actual.alias("found")
    )
    return field_counts_df.groupBy("file_path").agg(
        F.max("expected").alias("expected_fields"),
        F.count_if(~F.col("is_header")).alias("data_rows"),
        F.count_if(F.col("found") < F.col("expected")).alias("short_rows"),
        F.count_if(F.col("found") > F.col("expected")).alias("long_rows"),
    )


def _get_field_text(fields: Column, position: Column | int) -> Column:
    return F.nullif(F.get(fields, position), F.lit(""))


def _cast_field(text: Column, column: StructField) -> Column:
    if isinstance(column.dataType, IntegralType):
        value = parse_integer(text, column.dataType.simpleString())
    elif isinstance(column.dataType, DateType):
        value = parse_date(text, "yyyy-MM-dd")
    else:
        value = text.try_cast(column.dataType)
    return value.alias(column.name)


def _format_rescued_fields(
    names: Column,
    fields: Column,
    schema: StructType,
    get_position: Callable[[StructField], Column],
) -> Column:
    def format_entry(text: Column, position: Column) -> Column:
        needs_rescue = text != ""
        for column in schema:
            needs_rescue &= (position != get_position(column)) | _cast_field(
                text, column
            ).isNull()
        name = F.coalesce(
            F.get(names, position), F.concat(F.lit("_c"), position.cast("string"))
        )
        return F.when(needs_rescue, F.concat(name, F.lit("="), text))

    return F.nullif(F.array_join(F.transform(fields, format_entry), ";"), F.lit(""))
