"""Compare the skew-aware window functions against Spark's native window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, collect_rows
from wharfline.operators.skew import (
    repartition_by_salted_range,
    scan_position_salt,
    split_hot_keys,
)
from wharfline.operators.windows import (
    DenseRank,
    First,
    Last,
    LagLead,
    Rank,
    RowNumber,
    RunningSum,
    add_global_row_number,
    sliced_analytics,
    with_window_functions,
)

SCHEMA = "shop string, day int, amount int"
WINDOW_FUNCTIONS = {
    "number": RowNumber(),
    "rank": Rank(),
    "dense": DenseRank(),
    "running": RunningSum("amount"),
    "first": First("amount"),
    "last": Last("amount"),
    "before": LagLead("amount", -1),
    "far_before": LagLead("amount", -3, default=-9),
    "after": LagLead("amount", 2, default=0),
}


def generate_skewed_sales(num_rows, num_days, seed):
    """Generate sales rows skewed toward one shop and one day, with nulls in every column."""
    rng = random.Random(seed)
    shops = ["hot"] * 6 + [None] * 2 + list("abcdef")
    amounts = [None, None, *range(6)]
    return [
        (
            rng.choice(shops),
            rng.choice([None, 2, 2, rng.randrange(num_days)]),
            rng.choice(amounts),
        )
        for _ in range(num_rows)
    ]


def with_native_windows(df, keys):
    day_window = Window.partitionBy(*keys).orderBy(F.desc("day"))
    row_window = Window.partitionBy(*keys).orderBy("number")
    unbounded_window = row_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumn(
        "number", F.row_number().over(day_window.orderBy(F.desc("day"), "amount"))
    ).withColumns(
        {
            "rank": F.rank().over(day_window),
            "dense": F.dense_rank().over(day_window),
            "running": F.sum("amount").over(day_window),
            "first": F.first("amount").over(unbounded_window),
            "last": F.last("amount").over(unbounded_window),
            "before": F.lag("amount").over(row_window),
            "far_before": F.lag("amount", 3, -9).over(row_window),
            "after": F.lead("amount", 2, 0).over(row_window),
        }
    )


@pytest.mark.parametrize(
    ("count", "days", "slices", "keys"),
    [
        (600, 40, 7, ["shop"]),
        (70, 4, 40, ["shop"]),
        (90, 6, 12, []),
        (30, 4, 1, ["shop"]),
        (0, 1, 4, ["shop"]),
    ],
    ids=["long pieces", "pieces of one row", "one group", "no cut", "no rows"],
)
def test_sliced_analytics_match_native_windows(frame, count, days, slices, keys):
    df = frame(SCHEMA, generate_skewed_sales(count, days, seed=count))
    result_df = sliced_analytics(
        df,
        keys,
        {"day": F.desc},
        WINDOW_FUNCTIONS,
        tiebreak={"amount": F.asc},
        slices=slices,
    )
    assert_rows_equal(result_df, with_native_windows(df, keys))


@pytest.mark.parametrize(
    ("keys", "hot_rows"),
    [(["shop"], 2000), (["shop"], 10**6), ([], 10**6)],
    ids=["some hot", "none hot", "one group"],
)
def test_matches_native_windows_with_and_without_hot_keys(frame, keys, hot_rows):
    df = frame(SCHEMA, generate_skewed_sales(20_000, 300, seed=1))
    result_df = with_window_functions(
        df,
        keys,
        {"day": F.desc},
        WINDOW_FUNCTIONS,
        tiebreak={"amount": F.asc},
        hot_rows=hot_rows,
    )
    assert_rows_equal(result_df, with_native_windows(df, keys))
    assert [data_type for _, data_type in result_df.dtypes[3:]] == ["bigint"] * 4 + [
        "int"
    ] * 5


def test_split_hot_keys_keeps_groups_intact_and_caps_keys_at_partition_count(
    spark, settings
):
    df = spark.range(90_000).selectExpr(
        "CASE id % 6 WHEN 0 THEN id WHEN 1 THEN -1 WHEN 2 THEN -1 END AS key"
    )
    non_hot_df, hot_df = split_hot_keys(df, ["key"], 10_000)
    assert_rows_equal(hot_df.groupBy("key").count(), [(-1, 30_000), (None, 45_000)])
    assert non_hot_df.count() == 15_000
    assert split_hot_keys(df, ["key"], 100_000)[1] is None
    settings({"spark.sql.shuffle.partitions": "1"})
    assert_rows_equal(split_hot_keys(df, ["key"], 10_000)[1].distinct(), [(None,)])


def test_duplicate_rows_are_distributed_across_tasks(spark):
    duplicates_df = spark.range(8000, numPartitions=16).select(
        F.lit("hot").alias("shop"), F.lit(1).alias("day")
    )
    numbered_df = with_window_functions(
        duplicates_df, ["shop"], {"day": F.asc}, {"number": RowNumber()}, hot_rows=1000
    )
    assert_rows_equal(
        numbered_df.select("number"), [(number,) for number in range(1, 8001)]
    )
    rows_per_task_df = (
        spark.read.parquet(*numbered_df.inputFiles())
        .groupBy("_metadata.file_name")
        .count()
    )
    assert max(count for _, count in collect_rows(rows_per_task_df)) <= 2000


def test_scan_position_salt_distributes_duplicates_from_single_file(spark, tmp_path):
    spark.range(8000, numPartitions=1).select(F.lit("same").alias("key")).write.parquet(
        str(tmp_path), "overwrite"
    )
    salted_df = repartition_by_salted_range(
        spark.read.parquet(str(tmp_path)), ["key"], 8, scan_position_salt()
    )
    partition_sizes = [
        size
        for _, size in collect_rows(salted_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 1500


@pytest.mark.parametrize("count", [0, 500])
def test_global_row_number_follows_sort_order(frame, count):
    rows = [
        (day, amount) for _, day, amount in generate_skewed_sales(count, 30, seed=5)
    ]
    numbered_df = add_global_row_number(
        frame("day int, amount int", rows),
        {"day": F.desc_nulls_last, "amount": F.asc},
        "number",
    )
    rows.sort(
        key=lambda row: (
            row[0] is None,
            -(row[0] or 0),
            row[1] is not None,
            row[1] or 0,
        )
    )
    assert_rows_equal(
        numbered_df, [(*row, number) for number, row in enumerate(rows, start=1)]
    )
