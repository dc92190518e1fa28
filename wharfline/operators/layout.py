"""File layout clustering for data skipping."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from wharfline.functions.text import quoted
from wharfline.operators.skew import repartition_by_salted_range

SORT_BYTES_CONF_KEY = "spark.wharfline.sortBytesPerTask"

# An executor with 1 GB of heap per core can sort this much per task without spilling.
_DEFAULT_SORT_BYTES = 256 * 2**20
# Sort memory per row: a header and index entry, one slot per column, and padding for each variable-width value.
_ROW_BYTES, _SLOT_BYTES, _PADDING_BYTES = 48, 8, 4
_FIXED_WIDTH_TYPES = (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)
_SAMPLES_PER_BUCKET = 200


def cluster_by_columns(
    df: DataFrame, columns: Sequence[str], num_files: int, salt: Column | None = None
) -> DataFrame:
    """Cluster rows by `columns` into at least `num_files` sorted partitions of similar size, using one shuffle.

    Each partition covers a narrow range of every clustering column. Follows Sort-Tile-Recursive packing
    (Leutenegger, Lopez and Edgington, 1997): all columns but the last are split into quantile buckets, and each
    bucket is range-partitioned on the last. Being rank-based, this works for any type and distribution. `salt`
    spreads a hot value across several files, as in `repartition_by_salted_range`.

    Rows are many times larger in memory than on disk, so the partition count is at least `estimate_sort_tasks`.
    """
    num_files = max(num_files, math.ceil(estimate_sort_tasks(df)))
    *leading_cols, last_col = columns
    num_buckets = round(num_files ** (1 / len(columns)))
    bucket_cols = {
        f"_{name}_band": F.when(F.isnull(name), -1).otherwise(
            _band(_bucket_boundary_conditions(df, name, num_buckets))
        )
        for name in leading_cols
    }
    # Alternate sort direction between adjacent buckets, so a file spanning two keeps a narrow range in the last column.
    is_ascending = sum(map(F.col, bucket_cols), F.lit(0)) % 2 == 0
    sort_exprs = (
        F.when(is_ascending, F.col(last_col)).asc(),
        F.when(~is_ascending, F.col(last_col)).desc(),
    )
    partitioned_df = repartition_by_salted_range(
        df.withColumns(bucket_cols), [*bucket_cols, *sort_exprs], num_files, salt
    ).drop(*bucket_cols)
    return partitioned_df.sortWithinPartitions(*columns)


def estimate_sort_tasks(df: DataFrame) -> float:
    """Estimate the number of tasks needed to sort the DataFrame in memory. Only variable-width columns are read.

    The per-task budget is 256 MiB unless the session sets `SORT_BYTES_CONF_KEY`. Nested values are sized as strings.
    """
    variable_width_cols = [
        quoted(field.name)
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    sizes = (
        F.octet_length(F.col(name).cast("string")) + _PADDING_BYTES
        for name in variable_width_cols
    )
    row_count, *column_bytes = df.agg(
        F.count("*"), *(F.zeroifnull(F.sum(size)) for size in sizes)
    ).first()
    total_bytes = row_count * (_ROW_BYTES + _SLOT_BYTES * len(df.columns)) + sum(
        column_bytes
    )
    return total_bytes / int(
        df.sparkSession.conf.get(SORT_BYTES_CONF_KEY, str(_DEFAULT_SORT_BYTES))
    )


def file_number() -> Column:
    """Return the Spark part number of a row's data file, which is unique within a single write."""
    return F.substring_index(
        F.substring_index("_metadata.file_name", "-", 2), "-", -1
    ).cast("int")


def file_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and the min/max values of `columns` for each data file."""
    min_max_exprs = [
        agg_fn(quoted(name)).alias(f"{prefix}_{name}")
        for name in columns
        for prefix, agg_fn in (("min", F.min), ("max", F.max))
    ]
    return df.groupBy(file_number().alias("file_no")).agg(
        F.count("*").alias("row_count"), *min_max_exprs
    )


def _bucket_boundary_conditions(
    df: DataFrame, name: str, num_buckets: int
) -> list[Column]:
    """Return one predicate per bucket boundary, in order, that is true for rows below that boundary.

    A hot value gets its own bucket. Boundaries come from a sample whose size depends only on `num_buckets`.
    """
    non_null_df = df.select(name).dropna()
    column = F.col(name)
    fraction = min(1.0, num_buckets * _SAMPLES_PER_BUCKET / max(non_null_df.count(), 1))
    sample = sorted(
        value for (value,) in non_null_df.sample(fraction, seed=0).collect()
    )
    conditions = []
    for boundary in sorted(
        {
            sample[len(sample) * bucket // num_buckets]
            for bucket in range(1, num_buckets)
            if sample
        }
    ):
        is_hot = sample.count(boundary) >= len(sample) / num_buckets / 2
        conditions += (
            [column < boundary, column <= boundary] if is_hot else [column < boundary]
        )
    return conditions


def _band(conditions: Sequence[Column], offset: int = 0) -> Column:
    """Compute a row's bucket index by binary search over the boundary conditions."""
    if not conditions:
        return F.lit(offset)
    mid = len(conditions) // 2
    return F.when(conditions[mid], _band(conditions[:mid], offset)).otherwise(
        _band(conditions[mid + 1 :], offset + mid + 1)
    )
