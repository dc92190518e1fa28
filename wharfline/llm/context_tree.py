"""Context-tree weighting over bytes (after Willems, Shtarkov and Tjalkens, 1995), built from corpus counts.

A byte is modelled as eight binary decisions. Each decision, given the earlier bits of its byte, has a tree whose nodes
are the contexts of 0 to `depth` preceding bytes. A node holds the Krichevsky-Trofimov (KT) estimate of the bits seen in
its context and a weighted probability: the mean of that estimate and the product of its children's weighted
probabilities. Both depend only on counts, so the corpus can be counted in any order. A bit's predictive probability is
the mixture of the estimates along its path.

A *gram* is a byte with its context, encoded as a little-endian integer with the oldest byte lowest. The trees are
computed in three tiers, each in parts of bounded size regardless of corpus size or skew:

- A *subtree* holds all grams whose context ends with the same three bytes, at most 65,536 at depth 4. Subtrees are
  hashed into *buckets* (the `bundle` column), so the grams after a frequent byte pair are spread over many tasks.
- A *parent node* sits directly above the subtrees. It aggregates at most 256 of them and is joined back to their
  buckets.
- The *upper levels* above the parent nodes have at most 257 * 255 nodes and are broadcast.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfline.session import get_shuffle_partitions
from wharfline.storage import materialize

MIN_DEPTH, BRANCH_DEPTH, MAX_DEPTH = 2, 3, 6
# Upper bound on the mean bucket size.
GRAMS_PER_BUCKET = 1 << 16
# A node's bit counts and, in `below`, the log of the product of its children's weighted probabilities.
_NODE_SUMS_SCHEMA = "node bigint, zeros double, ones double, below double"


class TreeLevel(NamedTuple):
    """The nodes at one depth. A node id packs its byte's earlier bits above its context; its parent is `id >> 8`."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray


def compute_gram_probabilities(grams: DataFrame, n_grams: int, depth: int) -> DataFrame:
    """Add the `log10` probability of each distinct `gram`'s byte, given training counts in `learned` (may be zero).

    `n_grams` is the row count and only affects how the work is partitioned.
    """
    bucketed = assign_gram_buckets(grams, n_grams, depth)

    def sum_bucket(bucket: pa.Table) -> pa.Table:
        sums = _sum_by_parent(_build_subtree_levels(bucket, depth)[-1])
        return sums.append_column("bundle", pa.repeat(bucket["bundle"][0], len(sums)))

    partials = materialize(
        bucketed.groupBy("bundle").applyInArrow(
            sum_bucket, f"{_NODE_SUMS_SCHEMA}, bundle bigint"
        )
    )
    parent_sums = _merge_node_sums(partials)
    upper_levels = grams.sparkSession.sparkContext.broadcast(
        _build_upper_levels(parent_sums, depth)
    )

    def predict(bucket: pa.Table, parents: pa.Table) -> pa.Table:
        nodes, bits = _extract_nodes_and_bits(bucket["gram"].to_numpy(), depth)
        probability = np.zeros(nodes.shape)
        for level in [
            *_build_subtree_levels(bucket, depth),
            _build_level(parents.sort_by("node")),
            *upper_levels.value,
        ]:
            indices = np.searchsorted(level.nodes, nodes)
            zeros = level.zeros[indices]
            ones = level.ones[indices]
            weight = level.own_share[indices]
            probability = (
                weight * (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
                + (1 - weight) * probability
            )
            nodes = nodes >> 8
        return bucket.append_column(
            "log10", pa.array(np.log10(probability).sum(axis=1))
        )

    bucket_parents = partials.select("bundle", "node").join(parent_sums, "node")
    schema = bucketed.withColumn("log10", F.lit(0.0)).schema.toNullable()
    return (
        bucketed.groupBy("bundle")
        .cogroup(bucket_parents.groupBy("bundle"))
        .applyInArrow(predict, schema)
        .drop("bundle")
    )


def assign_gram_buckets(grams: DataFrame, n_grams: int, depth: int) -> DataFrame:
    """Add each `gram`'s bucket id as `bundle`. Using several buckets per task keeps hash partitioning balanced."""
    suffix_bytes = min(depth, BRANCH_DEPTH)
    subtree_key = F.shiftright("gram", 8 * (depth - suffix_bytes)) % 256**suffix_bytes
    n_buckets = max(
        n_grams // GRAMS_PER_BUCKET + 1, 4 * get_shuffle_partitions(grams.sparkSession)
    )
    return grams.withColumn("bundle", F.pmod(F.xxhash64(subtree_key), n_buckets))


def _merge_node_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in ("zeros", "ones", "below"))
    )


def _build_upper_levels(parent_sums: DataFrame, depth: int) -> list[TreeLevel]:
    """Build the levels above the subtrees' parent nodes, deepest first."""

    def roll_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _sum_by_parent(_build_level(batch)).to_batches()

    deepest = _build_level(
        _merge_node_sums(parent_sums.mapInArrow(roll_up, _NODE_SUMS_SCHEMA))
        .toArrow()
        .sort_by("node")
    )
    return _build_ancestor_levels(deepest, min(depth, BRANCH_DEPTH) - 2)


def _extract_nodes_and_bits(
    grams: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf node and bit value for each of the eight bits of each gram's byte."""
    byte, context = np.divmod(grams[:, None], 256**depth)
    shifts = np.arange(8, 0, -1)
    return (byte | 256) >> shifts << 8 * depth | context, (
        byte >> shifts - 1 & 1
    ).astype(bool)


def _build_subtree_levels(bucket: pa.Table, depth: int) -> list[TreeLevel]:
    """Build the levels of a bucket's subtrees, deepest first."""
    nodes, bits = _extract_nodes_and_bits(bucket["gram"].to_numpy(), depth)
    counts = bucket["learned"].to_numpy()[:, None]
    leaves = _build_level(
        _sum_by_node(
            nodes.ravel(), zeros=(counts * ~bits).ravel(), ones=(counts * bits).ravel()
        )
    )
    return _build_ancestor_levels(leaves, max(depth - BRANCH_DEPTH, 0))


def _build_ancestor_levels(level: TreeLevel, n_ancestors: int) -> list[TreeLevel]:
    levels = [level]
    for _ in range(n_ancestors):
        levels.append(_build_level(_sum_by_parent(levels[-1])))
    return levels


def _sum_by_parent(level: TreeLevel) -> pa.Table:
    return _sum_by_node(
        level.nodes >> 8, zeros=level.zeros, ones=level.ones, below=level.log_weighted
    )


def _sum_by_node(nodes: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Sum each column per `node`, returning rows in ascending node order."""
    unique_nodes, inverse = np.unique(nodes, return_inverse=True)
    return pa.table(
        {"node": unique_nodes}
        | {name: np.bincount(inverse, values) for name, values in columns.items()}
    )


def _build_level(sums: pa.Table | pa.RecordBatch) -> TreeLevel:
    """Mix each node's KT estimate with its children's term, `below`. Leaves lack that column and use only KT."""
    nodes, zeros, ones = (sums[name].to_numpy() for name in ("node", "zeros", "ones"))
    log_kt = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - 2 * math.lgamma(0.5)
    )
    if "below" not in sums.column_names:
        return TreeLevel(nodes, zeros, ones, log_kt, np.ones(len(nodes)))
    log_total = np.logaddexp(log_kt, sums["below"].to_numpy())
    return TreeLevel(
        nodes, zeros, ones, log_total - math.log(2), np.exp(log_kt - log_total)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, unique_values.tolist()), float)[inverse]
