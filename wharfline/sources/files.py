"""A common reader and writer for all supported file formats."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from wharfline.functions.text import quoted
from wharfline.session import as_schema

FORMATS = ("csv", "json", "xml", "parquet", "orc")

# Spark's text formats trim values and break on embedded newlines by default. Using these options for both the
# write and the read lets strings round-trip unchanged. CSV still cannot distinguish an empty string from null.
LOSSLESS_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "xml": {"rowTag": "row", "ignoreSurroundingSpaces": False},
}
_INVALID_XML_CHARS = r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]"


def check_format(file_format: str, supported: Sequence[str] = FORMATS) -> str:
    """Return the format if it is supported; otherwise fail fast with a `ValueError`."""
    if file_format not in supported:
        raise ValueError(
            f"unsupported format {file_format!r}; choose from {', '.join(supported)}"
        )
    return file_format


def read_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    file_format: str,
    schema: StructType | str | None = None,
    **options: Any,
) -> DataFrame:
    """Read a file, a directory, a glob pattern or a list of them. Options are passed to Spark's reader.

    Without a schema Spark infers one, which costs an extra pass over the data for text formats.
    """
    paths = paths if isinstance(paths, str) else list(paths)
    if file_format == "xml" and schema:
        return _read_xml(spark, paths, as_schema(schema), options)
    return spark.read.load(
        paths, format=check_format(file_format), schema=schema, **options
    )


def write_files(
    df: DataFrame,
    path: str,
    file_format: str,
    mode: str = "overwrite",
    *,
    files: int | None = None,
    partition_by: Sequence[str] = (),
    **options: Any,
) -> None:
    """Write a DataFrame to a directory with the given save mode: `overwrite`, `append`, `ignore` or `error`.

    `files` sets the number of write tasks, and therefore the number of files per directory. For XML, invalid
    characters become the Unicode replacement character instead of failing the write.
    """
    if file_format == "xml":
        columns = [name for name, data_type in df.dtypes if data_type == "string"]
        df = df.withColumns(
            {
                name: F.regexp_replace(quoted(name), _INVALID_XML_CHARS, "\ufffd")
                for name in columns
            }
        )
    output_df = (
        df.repartition(files) if files else rebalance_for_write(df, partition_by)
    )
    output_df.write.save(
        path, check_format(file_format), mode, list(partition_by) or None, **options
    )


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns, so that small partitions get one file and skewed ones several writers."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def _read_xml(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    options: Mapping[str, Any],
) -> DataFrame:
    """Read XML, casting integers from strings because Spark's reader loses the minimum value of each integer type."""
    int_types = {
        column.name: column.dataType
        for column in schema
        if isinstance(column.dataType, IntegralType)
    }
    read_fields = [
        StructField(column.name, StringType()) if column.name in int_types else column
        for column in schema
    ]
    df = spark.read.load(paths, format="xml", schema=StructType(read_fields), **options)
    return df.withColumns(
        {
            name: df[quoted(name)].try_cast(data_type)
            for name, data_type in int_types.items()
        }
    )
