"""Test connected components against a pure-Python reference that merges sets."""

import random
from itertools import pairwise

import pytest

from tests.llm.support import reference_connected_components
from tests.support import assert_rows_equal
from wharfline.llm.components import EDGES_PER_TASK, connected_components


@pytest.mark.parametrize("task_links", [30, EDGES_PER_TASK])
def test_matches_reference_on_path_star_and_random_graphs(frame, task_links):
    rng = random.Random(0)
    path_edges = pairwise(rng.sample(range(60), 60))
    star_edges = ((199, leaf) for leaf in range(100, 199))
    edges = [
        *path_edges,
        *star_edges,
        *((rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)),
    ]
    roots = reference_connected_components(range(300), edges)
    edges_df = frame(
        "x bigint, y bigint", [*edges, *edges[:5], (7, 7), (None, 150), (500, 500)]
    )
    actual = connected_components(edges_df, task_links)
    assert_rows_equal(
        actual, [(node, root) for node, root in roots.items() if node != root]
    )


def test_empty_edge_list_returns_no_rows(frame):
    assert_rows_equal(connected_components(frame("x bigint, y bigint", [])), [])
