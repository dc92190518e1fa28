"""Connected components using partition-local contraction, alternated with large-star and small-star steps.

The star steps follow Kiveris et al. (2014), and contracting each partition first follows Park et al. (2016).
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfline.llm.batches import ship_library
from wharfline.llm.frames import stage_with_metrics
from wharfline.operators.joins import join_to_lookup
from wharfline.operators.skew import repartition_by_salted_range
from wharfline.storage import materialize

# Approximate maximum number of edges per task.
EDGES_PER_TASK = 1 << 20


def connected_components(
    input_edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` in an edge list of 64-bit ids to its `root`, the smallest node in its component.

    Roots themselves have no row. Duplicate edges, self-loops and edges with a null endpoint are ignored. The input is
    read twice, so `materialize` it if it is expensive. Each iteration counts the edges and partitions them across as
    many tasks as needed, and each task contracts its partition to stars. The star steps that merge partitions use
    aggregations and lookup joins, so a high-degree node's neighbours are never collected in one task. The number of
    iterations is logarithmic in the component size.
    """
    ship_library(input_edges.sparkSession)
    edges = input_edges.toDF("node", "root").filter("node != root")
    while (n_partitions := math.ceil(edges.count() / edges_per_task)) > 1:
        edges = _contract_edges(
            repartition_by_salted_range(edges, ["root", "node"], n_partitions)
        )
        symmetric_edges = edges.union(edges.select("root", "node")).toDF(
            "root", "neighbour"
        )
        neighbourhoods, metrics = stage_with_metrics(
            symmetric_edges.groupBy("root").agg(
                F.least(F.min("neighbour"), "root").alias("lowest"),
                F.count("*").alias("degree"),
            ),
            outside_stars=F.count_if(
                (F.col("lowest") < F.col("root")) & (F.col("degree") > 1)
            ),
        )
        if not metrics["outside_stars"]:
            return edges
        large_stars = join_to_lookup(edges, neighbourhoods, ["root"]).select(
            "node", F.col("lowest").alias("root")
        )
        edges = materialize(_apply_small_star(large_stars))
    return _contract_edges(edges.coalesce(1))


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union `left` with `right` pairwise and return the updated `roots`, the smallest index in each component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _contract_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.mapInArrow(_find_local_components, "node bigint, root bigint")
    )


def _find_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]:
        nodes, node_indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
        roots = nodes[merge_roots(np.arange(len(nodes)), *node_indices.reshape(2, -1))]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = join_to_lookup(
        edges, edges.groupBy("node").agg(F.min("root").alias("lowest")), ["node"]
    )
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()
