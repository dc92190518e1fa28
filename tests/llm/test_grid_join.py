"""Test the grid order join against a brute-force all-pairs comparison."""

import math
from itertools import combinations_with_replacement

import numpy as np
import pytest

from tests.llm.support import reference_connected_components
from tests.support import assert_rows_equal, collect_rows
from wharfline.llm.grid_join import (
    LEAF_ROWS,
    make_all_match_predicate,
    find_embedding_duplicates,
    find_candidate_interval_pairs,
    iter_candidate_leaf_pairs,
    compute_principal_axes,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_duplicates(matrix, min_cosine):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


@pytest.mark.parametrize(
    ("dimensions", "min_cosine", "interval_rows"), [(3, 0.998, 60), (24, 0.9, 700)]
)
def test_edge_counts_and_components_match_brute_force(
    frame, dimensions, min_cosine, interval_rows
):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(900, dimensions))
    perturbed = base[rng.integers(0, 40, 300)] + rng.normal(
        scale=0.35, size=(300, dimensions)
    )
    cluster = base[0] + rng.normal(scale=0.01, size=(200, dimensions))
    matrix = rng.permutation(
        np.vstack([base, perturbed, cluster, [base[1]] * 100, base[2:5] * 3])
    )
    actual = find_embedding_duplicates(
        frame(VECTOR_SCHEMA, enumerate(matrix.tolist())),
        min_cosine=min_cosine,
        interval_rows=interval_rows,
    )
    assert_rows_equal(actual, brute_force_duplicates(matrix, min_cosine))


def test_dense_cluster_is_matched_without_splitting(frame):
    rng = np.random.default_rng(2)
    size = 8 * LEAF_ROWS
    cluster = 1 + rng.normal(scale=0.02, size=(size, 8))
    unit_vectors = cluster / np.linalg.norm(cluster, axis=1, keepdims=True)
    all_rows = range(size)
    assert list(
        iter_candidate_leaf_pairs(
            unit_vectors,
            all_rows,
            all_rows,
            0.5,
            make_all_match_predicate(unit_vectors, 0.9),
        )
    ) == [(all_rows, all_rows)]

    rows = enumerate([*cluster.tolist(), *cluster[:10].tolist(), [1.0, -1.0] * 4])
    expected = [
        *((vec_id, size + 9, 0, vec_id == 0) for vec_id in range(size + 10)),
        (size + 10, 0, size + 10, True),
    ]
    assert_rows_equal(
        find_embedding_duplicates(
            frame(VECTOR_SCHEMA, rows), interval_rows=3 * LEAF_ROWS
        ),
        expected,
    )


def test_all_match_predicate_rejects_ranges_with_one_pair_below_threshold():
    angles = np.linspace(0, math.acos(0.9) + 1e-9, 100)
    all_match = make_all_match_predicate(
        np.column_stack([np.cos(angles), np.sin(angles)]), 0.9
    )
    assert all_match(range(40), range(40, 90))
    assert not any(
        all_match(range(end), range(start, 100))
        for end, start in ((1, 99), (50, 50), (100, 0))
    )


def test_handles_edge_case_vectors_ids_and_column_collisions(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        *(
            (20, [1e300, 0.0]),
            (21, [1e-300, 0.0]),
            (21, [1e-300, 0.0]),
            (None, [2.0, 0.1]),
        ),
        *((22, [1.0, 0.0, 0.0]), (23, [-1.0, 0.0]), (None, [0.0, 1.0])),
        *((30, [1.0] * 10 + [0.0]), (31, [0.0] + [1.0] * 10)),
        *((40, [1.0] * 50_000), (41, [2.0] * 50_000)),
    ]
    expected = [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *(
            (20, 3, 20, True),
            (21, 3, 20, False),
            (21, 3, 20, False),
            (None, 3, 20, False),
        ),
        *((22, 0, 22, True), (23, 0, 23, True), (None, 0, None, True)),
        *((30, 1, 30, True), (31, 1, 30, False), (40, 1, 40, True), (41, 1, 40, False)),
    ]
    vectors = frame(
        f"{VECTOR_SCHEMA}, vector int, n_links int", [(*row, 1, 2) for row in rows]
    )
    assert_rows_equal(find_embedding_duplicates(vectors), expected)


def test_high_dimensional_vectors_are_not_truncated(frame):
    prefix, tail_len = [1.0] * 2000, 60_000
    vectors = frame(
        VECTOR_SCHEMA,
        enumerate(
            [
                prefix + [1.0] * tail_len,
                prefix + [2.0] * tail_len,
                prefix + [-1.0] * tail_len,
            ]
        ),
    )
    assert_rows_equal(
        find_embedding_duplicates(vectors),
        [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)],
    )


def test_empty_input_returns_no_rows(frame):
    assert collect_rows(find_embedding_duplicates(frame(VECTOR_SCHEMA, []))) == []


def test_first_principal_axis_has_largest_variance(frame):
    matrix = np.random.default_rng(1).normal(scale=[0.1, 0.1, 2.0], size=(300, 3)) + [
        5,
        0,
        0,
    ]
    axes = compute_principal_axes(
        frame("vector array<double>", zip(matrix.tolist())), 2
    )
    assert abs(axes[2, 0]) > 0.99 and np.allclose(axes.T @ axes, np.eye(2))


def test_prunes_distant_interval_pairs(frame):
    points = frame(
        "interval bigint, point array<double>",
        [(n, [n + offset]) for n in range(40) for offset in (0.0, 0.9)],
    )
    neighbours = [
        (a, b) for a, b in combinations_with_replacement(range(40), 2) if b - a < 2
    ]
    assert_rows_equal(find_candidate_interval_pairs(points, 40, 1, 0.5), neighbours)


def test_prunes_distant_leaf_pairs():
    all_rows = range(16 * LEAF_ROWS)
    leaf_pairs = list(
        iter_candidate_leaf_pairs(
            np.array(all_rows, float)[:, None], all_rows, all_rows, 1.5
        )
    )
    assert len(leaf_pairs) == len(set(leaf_pairs)) == 16 + 15
