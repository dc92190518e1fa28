"""String helpers for names, blank values and file path components."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote an identifier so that its dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_non_blank(text: Column | str) -> Column:
    """Return whether the string contains a non-whitespace character."""
    return as_column(text).rlike(r"\S")


def build_full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate the first and last name with a space. Return null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def join_non_null_names(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate the non-null name parts with a space. Return null only if both are null."""
    return F.coalesce(build_full_name(first_name, last_name), first_name, last_name)


def build_partition_value_sql(column_name: str) -> str:
    """Build SQL that maps any string to a path-safe, bounded-length partition value: a sanitized prefix plus a hash."""
    identifier = quoted(column_name)
    return f"concat(regexp_replace(left({identifier}, 40), '[^A-Za-z0-9]', '_'), '-', left(sha2({identifier}, 256), 32))"


def file_name(path: Column | str) -> Column:
    """Return the file name after the last slash in a path."""
    return F.substring_index(path, "/", -1)


def extract_file_name_part(path: Column | str, index: int) -> Column:
    """Split the file name (up to its first dot) on underscores and return the part at zero-based `index`, or null."""
    return F.get(F.split(F.substring_index(file_name(path), ".", 1), "_"), index)
