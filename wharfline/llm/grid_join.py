"""Near-duplicate embedding detection using an epsilon grid order join (after Böhm et al., 2001).

Unit vectors with a cosine similarity of at least c lie within epsilon = sqrt(2 - 2c) of each other, and so do their
projections onto the leading principal axes. The vectors are sorted by their projection's cell in a grid of that width.
Two intervals of this order are joined recursively by splitting them, and a pair of subintervals is pruned when their
bounding boxes are more than epsilon apart. Spark runs the upper levels of the recursion as joins on the bounding
boxes; each candidate interval pair then goes to a task, which runs the lower levels. A task also stops splitting when
all pairs across two ranges are provably within epsilon, as in a dense cluster of near-duplicates, and links the ranges
in bulk. No match is missed.

How much is pruned depends on the data. If no axis spreads the vectors further than epsilon, nothing is pruned and the
cost is quadratic in the number of distinct vectors.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharfline.llm.batches import ship_library
from wharfline.llm.components import connected_components, merge_roots
from wharfline.llm.frames import stage_with_metrics
from wharfline.operators.joins import join_to_lookup
from wharfline.operators.windows import add_global_row_number
from wharfline.session import get_shuffle_partitions
from wharfline.storage import materialize

FAN_OUT, LEAF_ROWS = 16, 512
# Cost limits for high-dimensional vectors: values per interval, and coordinates used to compute the principal axes.
INTERVAL_NUMBERS, AXIS_COORDINATES = 1 << 22, 1024
# Larger than any rounding error, so that rounding never affects pruning.
_TOLERANCE = 1e-9

RangePairPredicate = Callable[[range, range], bool]


def find_embedding_duplicates(
    vectors: DataFrame,
    *,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    min_cosine: float = 0.9,
    grid_dimensions: int = 8,
    interval_rows: int = 8192,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least `min_cosine` and group them into components.

    Returns one row per vector: `vec_id`, `n_links` (the number of other rows it matches), `component_id` (the smallest
    id in its connected component) and `kept` (whether its id equals `component_id`). A vector that is null, empty or
    zero, or has a null or non-finite element, matches nothing; vectors of different lengths never match. Every row
    counts as a vector, even with a null or duplicate id, and a component with only null ids has a null `component_id`.
    Other columns are ignored, and empty input gives empty output. Identical vectors are deduplicated before the join,
    and tasks return counts and a spanning forest instead of pairs.
    """
    if not 0 < min_cosine <= 1 or grid_dimensions < 1 or interval_rows < 1:
        raise ValueError(
            "min_cosine must be above 0 and at most 1, and the sizes at least 1"
        )
    ship_library(vectors.sparkSession)
    fingerprint = F.struct(
        *(F.xxhash64(F.lit(seed), embedding).alias(seed) for seed in ("high", "low"))
    )
    rows = vectors.select(
        F.col(vec_id).alias("vec_id"),
        F.col(embedding).alias("vector"),
        F.when(_is_finite_nonzero(F.col(embedding)), fingerprint).alias("fingerprint"),
    )
    grouped = rows.dropna(subset="fingerprint").groupBy("fingerprint")
    distinct, metrics = stage_with_metrics(
        grouped.agg(
            F.first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        ),
        vectors=F.count("*"),
        mean_length=F.avg(F.size("vector")),
    )
    interval_rows = min(
        interval_rows, math.ceil(INTERVAL_NUMBERS / (metrics["mean_length"] or 1))
    )
    epsilon = math.sqrt(2 - 2 * min_cosine + _TOLERANCE)
    axes = compute_principal_axes(distinct, grid_dimensions)
    ordered = _assign_grid_order(distinct, axes, epsilon).withColumn(
        "interval", F.expr(f"node DIV {interval_rows}")
    )
    pairs = materialize(
        find_candidate_interval_pairs(
            ordered,
            math.ceil(metrics["vectors"] / interval_rows),
            axes.shape[1] + 1,
            epsilon,
        )
    )
    components = _assign_components(
        ordered, materialize(_join_intervals(ordered, pairs, axes, min_cosine, epsilon))
    )
    labelled = join_to_lookup(rows.drop("vector"), components, ["fingerprint"], "left")
    component_id = F.coalesce("component_id", "vec_id")
    return labelled.select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def compute_principal_axes(vectors: DataFrame, n_axes: int) -> np.ndarray:
    """Return the leading principal axes, as columns, of the normalized `vector` values of the most common length.

    For very high-dimensional vectors, only the leading coordinates are used. Any orthonormal axes keep the join exact.
    """
    modal_length = vectors.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    if modal_length is None:
        return np.zeros((0, 0))
    dim = min(modal_length, AXIS_COORDINATES) + 1

    def compute_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Prepend a column of ones so that the same matrix product also gives the count and the sums.
        moments = np.zeros((dim, dim))
        for batch in batches:
            augmented = np.insert(
                _normalize_rows(_to_scaled_matrix(batch["vector"])), 0, 1, axis=1
            )[:, :dim]
            moments += augmented.T @ augmented
        cells = np.flatnonzero(moments)
        yield pa.record_batch({"cell": cells, "sum": moments.ravel()[cells]})

    filtered = vectors.select("vector").filter(F.size("vector") == modal_length)
    cells = (
        filtered.mapInArrow(compute_moments, "cell bigint, sum double")
        .groupBy("cell")
        .sum("sum")
        .toArrow()
    )
    moments = np.bincount(cells[0].to_numpy(), cells[1].to_numpy(), dim**2).reshape(
        dim, dim
    )
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / moments[0, 0]
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :n_axes]


def find_candidate_interval_pairs(
    points: DataFrame, n_intervals: int, n_dims: int, epsilon: float
) -> DataFrame:
    """Search top-down for `interval` pairs `a` <= `b` whose `point` bounding boxes are at most epsilon apart."""
    coordinates = [F.col("point")[axis] for axis in range(n_dims)]
    bounds = [
        F.array(*map(F.min, coordinates)).alias("low"),
        F.array(*map(F.max, coordinates)).alias("high"),
    ]
    corners = materialize(points.groupBy("interval").agg(*bounds)).withColumn(
        "point", F.explode(F.array("low", "high"))
    )
    pairs = points.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS a", "id AS b"
    )
    spans = [1]
    while spans[-1] * FAN_OUT < n_intervals:
        spans.append(spans[-1] * FAN_OUT)
    for span in reversed(spans):
        boxes = corners.groupBy(F.expr(f"interval DIV {span}")).agg(*bounds)
        for side in "ab":
            children = F.explode(
                F.sequence(F.col(side) * FAN_OUT, (F.col(side) + 1) * FAN_OUT - 1)
            )
            pairs = pairs.withColumn(side, children).join(
                boxes.toDF(side, f"low_{side}", f"high_{side}"), side
            )
        gaps = (
            F.expr(
                f"greatest(low_a[{axis}] - high_b[{axis}], low_b[{axis}] - high_a[{axis}], 0)"
            )
            for axis in range(n_dims)
        )
        pairs = pairs.filter(
            (F.col("a") <= F.col("b")) & (sum(gap**2 for gap in gaps) <= epsilon**2)
        ).select("a", "b")
    return pairs


def iter_candidate_leaf_pairs(
    points: np.ndarray,
    first: range,
    second: range,
    epsilon: float,
    all_match: RangePairPredicate = lambda a, b: False,
) -> Iterator[tuple[range, range]]:
    """Recursively bisect two equal or disjoint ranges of sorted points and yield the leaf pairs that are not pruned.

    A pair of ranges that satisfies `all_match` is yielded as a leaf pair without further splitting, whatever its size.
    """

    @cache
    def get_bounding_box(span: range) -> tuple[np.ndarray, np.ndarray]:
        return points[span.start : span.stop].min(axis=0), points[
            span.start : span.stop
        ].max(axis=0)

    def descend(a: range, b: range) -> Iterator[tuple[range, range]]:
        (low_a, high_a), (low_b, high_b) = get_bounding_box(a), get_bounding_box(b)
        if np.linalg.norm(np.maximum(low_a - high_b, low_b - high_a).clip(0)) > epsilon:
            return
        a, b = sorted((a, b), key=len, reverse=True)
        if len(a) <= LEAF_ROWS or all_match(a, b):
            yield a, b
            return
        left, right = a[: len(a) // 2], a[len(a) // 2 :]
        for child_pair in (
            ((left, left), (left, right), (right, right))
            if a == b
            else ((left, b), (right, b))
        ):
            yield from descend(*child_pair)

    return descend(first, second) if first and second else iter(())


def make_all_match_predicate(
    unit_vectors: np.ndarray, min_cosine: float
) -> RangePairPredicate:
    """Build a predicate that uses bounding spheres to check whether all pairs across two ranges must match."""

    @cache
    def get_bounding_sphere(span: range) -> tuple[np.ndarray, float]:
        members = unit_vectors[span.start : span.stop]
        centre = members.mean(axis=0)
        return centre, math.sqrt(
            1 + centre @ centre - 2 * (members @ centre).min() + _TOLERANCE
        )

    def all_match(a: range, b: range) -> bool:
        (centre_a, radius_a), (centre_b, radius_b) = get_bounding_sphere(
            a
        ), get_bounding_sphere(b)
        return (
            np.linalg.norm(centre_a - centre_b) + radius_a + radius_b
        ) ** 2 < 2 - 2 * min_cosine

    return all_match


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def _assign_grid_order(
    vectors: DataFrame, axes: np.ndarray, epsilon: float
) -> DataFrame:
    """Add each vector's projection (`point`) and grid order index (`node`). An extra axis separates vector lengths."""

    @F.arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(batch).to_numpy()
        points = np.zeros((len(batch), axes.shape[1] + 1))
        for length in np.unique(lengths):
            points[lengths == length] = _project_onto_axes(
                _normalize_rows(_to_scaled_matrix(batch.filter(lengths == length))),
                axes,
            )
        return pa.FixedSizeListArray.from_arrays(points.ravel(), points.shape[1]).cast(
            pa.list_(pa.float64())
        )

    projected = vectors.withColumn("point", project("vector"))
    with_cells = projected.withColumn(
        "cell", F.transform("point", lambda coordinate: F.floor(coordinate / epsilon))
    )
    numbered = add_global_row_number(
        with_cells, {"cell": F.asc, "point": F.asc, "fingerprint": F.asc}, "node"
    )
    return numbered.withColumn("node", F.col("node") - 1)


def _join_intervals(
    ordered: DataFrame,
    pairs: DataFrame,
    axes: np.ndarray,
    min_cosine: float,
    epsilon: float,
) -> DataFrame:
    """Return the matched nodes of each interval pair, with their match count (`links`) and local component `root`."""

    def join_pair(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        lengths = pc.list_value_length(rows["vector"]).to_numpy()
        length_groups = (
            rows.filter(lengths == length) for length in np.unique(lengths)
        )
        return pa.concat_tables(
            _link_similar_vectors(vectors, axes, min_cosine, epsilon)
            for vectors in length_groups
        )

    pair_intervals = pairs.withColumn(
        "interval", F.explode(F.array_distinct(F.array("a", "b")))
    )
    pair_vectors = ordered.select("interval", "node", "copies", "vector").join(
        pair_intervals, "interval"
    )
    grouped = pair_vectors.repartition(
        get_shuffle_partitions(ordered.sparkSession), "a", "b"
    ).groupBy("a", "b")
    return grouped.applyInArrow(join_pair, "node bigint, links bigint, root bigint")


def _link_similar_vectors(
    rows: pa.Table, axes: np.ndarray, min_cosine: float, epsilon: float
) -> pa.Table:
    nodes, copy_counts, intervals = (
        rows[name].to_numpy() for name in ("node", "copies", "interval")
    )
    matrix = _to_scaled_matrix(rows["vector"])
    unit_vectors = _normalize_rows(matrix)
    unit_f32 = unit_vectors.astype(np.float32)
    all_match = make_all_match_predicate(unit_vectors, min_cosine)
    ranges = (
        range(*np.searchsorted(intervals, rows[side][0].as_py() + np.arange(2)))
        for side in "ab"
    )
    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for a, b in iter_candidate_leaf_pairs(
        _project_onto_axes(unit_vectors, axes), *ranges, epsilon, all_match
    ):
        if all_match(a, b):
            slice_a = slice(a.start, a.stop)
            slice_b = slice(b.start, b.stop)
            link_counts[slice_a] += copy_counts[slice_b].sum()
            link_counts[slice_b] += (
                -copy_counts[slice_a] if a == b else copy_counts[slice_a].sum()
            )
            left = np.r_[slice_a, slice_b]
            right = np.full(len(a) + len(b), a.start)
        else:
            left, right = _find_matching_pairs(
                matrix,
                unit_vectors,
                _prefilter_candidates(unit_f32, a, b, min_cosine),
                b,
                min_cosine,
            )
            np.add.at(link_counts, left, copy_counts[right])
            np.add.at(link_counts, right, copy_counts[left])
        roots = merge_roots(roots, left, right)
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


def _prefilter_candidates(
    unit_f32: np.ndarray, a: range, b: range, min_cosine: float
) -> np.ndarray:
    """Return the indices in `a` that may match a vector in `b`, using float32 with a worst-case error margin."""
    max_cosines = (unit_f32[a.start : a.stop] @ unit_f32[b.start : b.stop].T).max(
        axis=1
    )
    return a.start + np.flatnonzero(
        max_cosines >= min_cosine - (unit_f32.shape[1] + 4) * np.finfo(np.float32).eps
    )


def _find_matching_pairs(
    matrix: np.ndarray,
    unit_vectors: np.ndarray,
    candidates: np.ndarray,
    span: range,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs from `candidates` and `span` that match in float64. Pairs within `span` appear once."""
    cosines = unit_vectors[candidates] @ unit_vectors[span.start : span.stop].T
    flat_indices = np.flatnonzero(cosines >= min_cosine - _TOLERANCE)
    left = candidates[flat_indices // len(span)]
    right = span.start + flat_indices % len(span)
    is_match = (left < right) | (left >= span.stop)
    # Recompute pairs near the threshold, limiting rounding to one square root and one division.
    for pair_index in np.flatnonzero(
        is_match & (cosines.ravel()[flat_indices] < min_cosine + _TOLERANCE)
    ):
        x = matrix[left[pair_index]]
        y = matrix[right[pair_index]]
        is_match[pair_index] = (
            x @ y / math.sqrt((x * x).sum() * (y * y).sum()) >= min_cosine
        )
    return left[is_match], right[is_match]


def _assign_components(ordered: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute `n_links` and `component_id` per `fingerprint` for vectors with a match or an exact duplicate."""
    counts = ordered.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    counts = counts.withColumn(
        "n_links", F.zeroifnull("links") + F.col("copies") - 1
    ).filter("n_links > 0")
    labelled = counts.join(
        connected_components(matches.select("node", "root")), "node", "left"
    )
    labelled = materialize(
        labelled.select(
            "fingerprint",
            "first_id",
            "n_links",
            F.coalesce("root", "node").alias("root"),
        )
    )
    return join_to_lookup(
        labelled,
        labelled.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two to avoid overflow or underflow when squared."""
    values = (
        pc.list_flatten(vectors).cast(pa.float64()).to_numpy().reshape(len(vectors), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _project_onto_axes(unit_vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project vectors onto `axes`. Truncated axes never increase distances, so any vector length is safe."""
    shared_dims = min(unit_vectors.shape[1], len(axes))
    return np.insert(
        unit_vectors[:, :shared_dims] @ axes[:shared_dims],
        0,
        4 * unit_vectors.shape[1],
        axis=1,
    )
