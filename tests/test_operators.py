"""Tests comparing join, aggregate, cleansing, profiling and hierarchy operators with brute-force results."""

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_executed_plan, collect_rows
from wharfline.operators.aggregates import (
    compute_subtotals,
    sum_over_join,
    top_ranked,
    get_top_rows,
    with_group_aggregates,
)
from wharfline.operators.cleansing import (
    NullPolicy,
    deduplicate_by_key,
    with_surrogate_key,
)
from wharfline.operators.hierarchy import find_roots
from wharfline.operators.joins import (
    join_to_lookup,
    count_co_occurrences,
    with_match_flag,
    cross_join_summaries,
    with_partner,
    without_partner,
)
from wharfline.operators.profiling import (
    estimate_distinct,
    estimate_quantiles,
    profile_columns,
    profile_duplicates,
)
from wharfline.operators.quality import (
    ExpectationError,
    count_expectations,
    drop_violations,
    flag_expectations,
    require_expectations,
)
from wharfline.operators.sets import overlap, union_by_name


@pytest.fixture
def people(frame):
    return frame("id int, name string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")])


@pytest.fixture
def homes(frame):
    return frame("id int, city string", [(1, "x"), (1, "y"), (3, "z"), (None, "n")])


def test_null_safe_join_is_opt_in(people, homes):
    matched_rows = [(1, name, city) for name in "ab" for city in "xy"]
    assert_rows_equal(
        join_to_lookup(people, homes, ["id"], "left"),
        [*matched_rows, (2, "c", None), (None, "d", None)],
    )
    assert_rows_equal(
        join_to_lookup(people, homes, ["id"], match_nulls=True),
        [*matched_rows, (None, "d", "n")],
    )
    with pytest.raises(ValueError, match="unsupported join type"):
        join_to_lookup(people, homes, ["id"], "full")


def test_existence_joins_do_not_duplicate_rows(people, homes):
    assert_rows_equal(with_partner(people, homes, ["id"]), [(1, "a"), (1, "b")])
    assert_rows_equal(without_partner(people, homes, ["id"]), [(2, "c"), (None, "d")])
    flagged_df = with_match_flag(people, homes, ["id"], "housed").drop("id")
    assert_rows_equal(
        flagged_df, [("a", True), ("b", True), ("c", False), ("d", False)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_aqe_skew_join_applies_with_aggregated_lookup(spark, settings, how):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    ids_df = spark.range(40_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "if(id % 2 = 0, 0, nullif(id, 1)) AS key", "xxhash64(id) AS x"
    )
    assert "skew=true" in get_executed_plan(
        join_to_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"], how)
    )


@pytest.mark.parametrize("tile_size", [1, 3, 256])
def test_co_occurrence_counts_match_brute_force(frame, tile_size):
    rng = random.Random(4)
    hubs = ["p", "q", None]
    names = "abcdefghijk"
    rows = [
        (
            rng.choice(hubs),
            rng.choice([0, 0, None, rng.randrange(20)]),
            rng.choice(names),
        )
        for _ in range(300)
    ]
    distinct_rows = sorted({row for row in rows if None not in row})
    pair_counts = Counter(
        (a[0], a[2], b[2]) for a, b in combinations(distinct_rows, 2) if a[:2] == b[:2]
    )
    actual_df = count_co_occurrences(
        frame("hub string, trip int, name string", rows),
        ["hub"],
        "trip",
        "name",
        tile_size,
    )
    assert_rows_equal(
        actual_df, [(*pair, count) for pair, count in pair_counts.items()]
    )


def test_cross_join_returns_cartesian_product(frame):
    left_values = [None, 1, 1, *range(2, 9)]
    right_values = [None, *"abcdefg"]
    joined_df = cross_join_summaries(
        frame("n int", zip(left_values)), frame("s string", zip(right_values))
    )
    assert_rows_equal(joined_df, product(left_values, right_values))


def test_sum_over_join_matches_join_then_aggregate(frame, homes):
    fact_df = frame(
        "id int, kind string, amount int",
        [(1, "k", 5), (1, None, None), (3, "k", 2), (None, "k", 9)] * 2,
    )
    dimension_df = homes.union(homes.filter("city = 'x'"))
    aggregates = {"total": F.sum("amount"), "pairs": F.count("*")}
    expected = (
        fact_df.join(dimension_df, "id")
        .groupBy("kind", "city")
        .agg(*aggregates.values())
    )
    assert_rows_equal(
        sum_over_join(
            fact_df,
            dimension_df,
            "id",
            aggregates,
            fact_groups=["kind"],
            dimension_groups=["city"],
        ),
        expected,
    )


def test_top_ranked_keeps_ties_and_nulls(frame):
    scores_df = frame(
        "team string, score int",
        [("a", 9), ("a", 9), ("a", 5), ("a", 1), (None, None), (None, 3)],
    )
    expected = [("a", 9, 1), ("a", 9, 1), ("a", 5, 2), (None, 3, 1), (None, None, 2)]
    assert_rows_equal(top_ranked(scores_df, ["team"], "score", 2), expected)
    assert_rows_equal(
        get_top_rows(scores_df, [F.desc("score")], 3),
        [(1, "a", 9), (2, "a", 9), (3, "a", 5)],
    )


def test_top_ranked_matches_dense_rank_across_partitions(spark):
    scores_df = spark.range(5000, numPartitions=7).selectExpr(
        "id", "nullif(id % 5, 0) AS team", "hash(id) % 300 AS score"
    )
    rank = F.dense_rank().over(Window.partitionBy("team").orderBy("score"))
    assert_rows_equal(
        top_ranked(scores_df, ["team"], "score", 4, "rank", F.asc),
        scores_df.withColumn("r", rank).filter("r <= 4"),
    )


def test_group_aggregates_include_null_keys(people):
    actual_df = with_group_aggregates(people, ["id"], {"size": F.count("*")})
    assert_rows_equal(
        actual_df, [(1, "a", 2), (1, "b", 2), (2, "c", 1), (None, "d", 1)]
    )


def test_subtotals_are_distinguishable_from_null_keys(frame):
    df = frame("a string, b string", [("x", None), (None, None)])
    detail_rows = [(0, "x", None, 1), (0, None, None, 1)]
    subtotals_by_a = [(1, "x", None, 1), (1, None, None, 1)]
    cube_df = compute_subtotals(df, ["a", "b"], {"n": F.count("*")}, cube=True)
    assert_rows_equal(
        cube_df, [*detail_rows, *subtotals_by_a, (2, None, None, 2), (3, None, None, 2)]
    )


@pytest.mark.parametrize(
    "policy",
    [
        NullPolicy("any"),
        NullPolicy("all"),
        NullPolicy("all", ["b", "c"]),
        NullPolicy(minimum=2),
    ],
    ids=repr,
)
def test_null_policies_match_dropna(frame, policy):
    df = frame("a int, b string, c int", product([0, None], ["", None], [1, None]))
    assert_rows_equal(
        df.filter(policy.keeps(df)),
        df.dropna(policy.how, policy.minimum, policy.columns or None),
    )


def test_deduplicate_keeps_one_intact_row_per_key(frame):
    df = frame(
        "name string, id int, age int",
        [("z", 1, None), ("a", 1, 30), ("b", 1, 20), ("c", None, None)] * 2,
    )
    assert_rows_equal(
        deduplicate_by_key(df, ["id"], ["age"], "copies"),
        [("a", 1, 30, 6), ("c", None, None, 2)],
    )


def test_surrogate_keys_are_unique_for_duplicate_rows(frame):
    keys = [
        key
        for key, _ in collect_rows(
            with_surrogate_key(frame("a int", [(None,)] * 50), "key")
        )
    ]
    assert len(set(keys)) == 50 and min(keys) >= 0


def test_union_casts_conflicting_types_to_string(frame):
    union_df = union_by_name(
        [frame("id string", [("ten",)]), frame("hub string, id bigint", [("h", 7)])]
    )
    assert_rows_equal(union_df, [("ten", None), ("7", "h")])


def test_overlap_counts_rows_per_key_on_each_side(people, homes):
    assert_rows_equal(
        overlap(people, homes, ["id"]), [(1, 2, 2), (2, 1, 0), (3, 0, 1), (None, 1, 1)]
    )


def test_expectations_treat_null_as_a_violation(people):
    rules = {"low_id": "id < 2", "named": F.isnotnull("name")}
    assert_rows_equal(
        count_expectations(people, rules), [("low_id", 2, 2), ("named", 4, 0)]
    )
    assert_rows_equal(
        flag_expectations(people, rules).filter("NOT low_id").select("name"),
        [("c",), ("d",)],
    )
    assert_rows_equal(
        require_expectations(drop_violations(people, rules), rules),
        [(1, "a"), (1, "b")],
    )
    with pytest.raises(ExpectationError, match="2 rows break the rule low_id"):
        require_expectations(people, rules)


def test_profiling_handles_empty_table(frame):
    empty_df = frame("`a.b` int", [])
    assert_rows_equal(
        profile_columns(empty_df), [("a.b", "int", 0, 0, 0, None, None, None, None)]
    )
    assert_rows_equal(estimate_distinct(empty_df), [("a.b", 0, 0)])
    assert_rows_equal(
        estimate_quantiles(empty_df, ["a.b"], [50]), [("a.b", 50, 0, None)]
    )
    assert_rows_equal(profile_duplicates(empty_df.toDF("id"), "id"), [(0, 0, 0, 0, 0)])


def test_find_roots_matches_recursive_traversal(frame):
    parents = {0: None, 100: 999, 200: 200, 201: 200, 300: 301, 301: 302, 302: 300}
    parents |= {node: node - 1 for node in (*range(1, 34), *range(303, 320))}

    def get_root_and_depth(node, depth=0):
        if depth > len(parents):
            return None, None
        return (
            get_root_and_depth(parents[node], depth + 1)
            if parents[node] in parents
            else (node, depth)
        )

    roots_df = find_roots(
        frame("id bigint, boss bigint", parents.items()), "id", "boss"
    )
    assert_rows_equal(roots_df, [(node, *get_root_and_depth(node)) for node in parents])
