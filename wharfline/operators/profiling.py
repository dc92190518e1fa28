"""Data profiling: column statistics, quantiles, distinct counts and duplicates. All results are DataFrames."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wharfline.functions.numbers import nullify_non_finite
from wharfline.functions.text import quoted


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, exact counts, min/max as strings, and numeric mean and sample stddev."""

    def build_aggregates(name: str, column: Column) -> dict[str, Column]:
        data_type = df.schema[name].dataType
        numeric_value = (
            column if isinstance(data_type, NumericType) else F.lit(None)
        ).cast("double")
        return {
            "data_type": F.lit(data_type.simpleString()),
            "filled_count": F.count(column),
            "null_count": F.count_if(column.isNull()),
            "min_value": F.min(column).cast("string"),
            "max_value": F.max(column).cast("string"),
            "mean": F.avg(numeric_value),
            "stddev": F.stddev_samp(numeric_value),
        }

    # Compute distinct counts separately: combining them with a string min turns the hash aggregate into a full sort.
    distinct_counts_df = _aggregate_per_column(
        df, df.columns, lambda _, column: {"distinct_count": F.count_distinct(column)}
    )
    leading_cols = (
        "column_name",
        "data_type",
        "filled_count",
        "null_count",
        "distinct_count",
    )
    profile_df = _aggregate_per_column(df, df.columns, build_aggregates).join(
        distinct_counts_df, "column_name"
    )
    return profile_df.select(*leading_cols, "min_value", "max_value", "mean", "stddev")


def estimate_distinct(df: DataFrame, precision: int = 16) -> DataFrame:
    """Return one row per column with its exact non-null count and approximate distinct count.

    Each task emits one HyperLogLog sketch of `2 ** precision` registers per column. The default error is about 0.4%.
    """

    def build_aggregates(_: str, column: Column) -> dict[str, Column]:
        sketch = F.hll_sketch_agg(
            F.when(column.isNotNull(), F.xxhash64(column)), precision
        )
        return {
            "filled_count": F.count(column),
            "distinct_estimate": F.hll_sketch_estimate(sketch),
        }

    return _aggregate_per_column(df, df.columns, build_aggregates)


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (25, 50, 75),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of the finite values, returning one row per column and percentile.

    The relative rank error is at most `1 / accuracy`.
    """

    def build_aggregates(_: str, column: Column) -> dict[str, Column]:
        finite_value = nullify_non_finite(column.cast("double"))
        estimates = F.percentile_approx(
            finite_value, [percentile / 100 for percentile in percentiles], accuracy
        )
        return {"value_count": F.count(finite_value), "estimates": estimates}

    exploded_df = _aggregate_per_column(df, columns, build_aggregates).select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("index", "percent")
    )
    return exploded_df.select(
        "column_name",
        "percent",
        "value_count",
        F.get("estimates", "index").alias("estimate"),
    )


def profile_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return one row with counts of total rows, distinct rows, distinct keys, duplicate keys and null-key rows."""
    has_key = F.isnotnull(key)
    row_count = F.col("row_count")
    summary_df = _key_counts(df, key).agg(
        F.sum(row_count).alias("total_rows"),
        F.sum("variant_count").alias("distinct_rows"),
        F.count_if(has_key).alias("distinct_ids"),
        F.count_if(has_key & (row_count > 1)).alias("repeated_ids"),
        F.sum(F.when(~has_key, row_count)).alias("null_id_rows"),
    )
    return summary_df.fillna(0)


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return null or duplicate keys with their total and distinct row counts.

    A `variant_count` of 1 means that all rows with the key are identical.
    """
    return _key_counts(df, key).filter(F.isnull(key) | (F.col("row_count") > 1))


def _key_counts(df: DataFrame, key: str) -> DataFrame:
    distinct_rows_df = df.groupBy(*map(quoted, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    return distinct_rows_df.groupBy(key).agg(
        F.sum("_copies").alias("row_count"), F.count("*").alias("variant_count")
    )


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str, Column], Mapping[str, Column]],
) -> DataFrame:
    """Compute the same named aggregates for several columns in one pass, returning one row per column."""

    def build_stats_struct(name: str) -> Column:
        agg_exprs = (
            expr.alias(alias)
            for alias, expr in build_aggregates(name, F.col(quoted(name))).items()
        )
        return F.struct(F.lit(name).alias("column_name"), *agg_exprs)

    return df.agg(F.array(*map(build_stats_struct, columns)).alias("rows")).select(
        F.inline("rows")
    )
