"""Root resolution for parent-child hierarchies that may have arbitrary depth and contain cycles."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wharfline.operators.joins import with_match_flag, with_partner
from wharfline.operators.sets import union_by_name
from wharfline.storage import materialize


def find_roots(df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return the `root` and `depth` of each unique node; both are null if its ancestry contains a cycle.

    A root is a node whose parent is null or unknown. Most nodes in a hierarchy are leaves, so roots are resolved
    only for parent nodes and then joined back to their children.
    """
    nodes = df.select(
        F.col(node_col).alias("node"), F.col(parent_col).alias("ancestor")
    )
    parents = materialize(
        with_partner(nodes, nodes.select(F.col("ancestor").alias("node")), ["node"])
    )
    joined_df = nodes.join(
        _resolve_ancestors(parents).toDF("ancestor", "root", "depth", "at_root"),
        "ancestor",
        "left",
    )
    is_root = F.isnull("at_root")
    has_root = F.col("at_root")
    return joined_df.select(
        F.col("node").alias(node_col),
        F.when(is_root, F.col("node")).when(has_root, F.col("root")).alias("root"),
        F.when(is_root, 0).when(has_root, F.col("depth") + 1).alias("depth"),
    )


def _resolve_ancestors(nodes: DataFrame) -> DataFrame:
    """Return each `node` with the furthest `ancestor` reached, the `depth` to it, and an `at_root` flag.

    Uses pointer jumping: each iteration doubles the distance covered, so a chain of a million nodes takes about
    twenty joins. Only unresolved nodes are rewritten. If an iteration resolves no nodes, the rest must lead into
    cycles, since any unresolved acyclic chain would contain a node resolvable in that iteration.
    """
    flagged_df = with_match_flag(
        nodes, nodes.select(F.col("node").alias("ancestor")), ["ancestor"], "has_parent"
    )
    state_df, unresolved_count = _stage_and_count(
        flagged_df.select(
            "node",
            F.when(F.col("has_parent"), F.col("ancestor"))
            .otherwise(F.col("node"))
            .alias("ancestor"),
            F.col("has_parent").cast("bigint").alias("depth"),
            (~F.col("has_parent")).alias("at_root"),
        )
    )
    resolved_dfs: list[DataFrame] = []
    prev_unresolved_count = None
    while unresolved_count not in (0, prev_unresolved_count):
        advanced_df = _advance_ancestor_pointers(
            state_df.filter("NOT at_root"), union_by_name([*resolved_dfs, state_df])
        )
        resolved_dfs.append(state_df.filter("at_root"))
        prev_unresolved_count = unresolved_count
        state_df, unresolved_count = _stage_and_count(advanced_df)
    return union_by_name([*resolved_dfs, state_df])


def _advance_ancestor_pointers(
    unresolved_df: DataFrame, all_nodes_df: DataFrame
) -> DataFrame:
    ancestors_df = all_nodes_df.toDF("ancestor", "next_ancestor", "further", "at_root")
    return (
        unresolved_df.drop("at_root")
        .join(ancestors_df, "ancestor")
        .selectExpr(
            "node", "next_ancestor AS ancestor", "depth + further AS depth", "at_root"
        )
    )


def _stage_and_count(state_df: DataFrame) -> tuple[DataFrame, int]:
    observation = Observation()
    materialized_df = materialize(
        state_df.observe(observation, F.count_if(~F.col("at_root")).alias("unfinished"))
    )
    return materialized_df, observation.get["unfinished"]
