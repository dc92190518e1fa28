"""Set operations for combining and comparing DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null.

    A column that is a string in any input is cast to string in all of them. Otherwise, Spark would coerce the
    strings to the other type and fail on the first invalid value.
    """
    dfs = list(dfs)
    string_cols = {
        name for df in dfs for name, data_type in df.dtypes if data_type == "string"
    }

    def align_string_types(df: DataFrame) -> DataFrame:
        cols_to_cast = [
            name
            for name, data_type in df.dtypes
            if name in string_cols and data_type != "string"
        ]
        return (
            df.withColumns({name: df[name].cast("string") for name in cols_to_cast})
            if cols_to_cast
            else df
        )

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(align_string_types, dfs),
    )


def union_with_source_label(
    dfs_by_label: Mapping[str | int, DataFrame], label_col: str
) -> DataFrame:
    """Union DataFrames as in `union_by_name`, prepending a column that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def overlap(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each distinct combination of `columns` on both sides, as `left_rows` and `right_rows`.

    Nulls compare as equal. The union, intersection and both differences can be derived from this one aggregation.
    """
    labeled_df = union_with_source_label(
        {"left": left.select(*columns), "right": right.select(*columns)}, "_side"
    )
    counts = (
        F.count_if(F.col("_side") == side).alias(f"{side}_rows")
        for side in ("left", "right")
    )
    return labeled_df.groupBy(*columns).agg(*counts)
