"""Test the shingle-based Jaccard join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    ascii_lower,
    edited,
    generate_text,
    reference_connected_components,
    split_on_whitespace,
)
from tests.support import assert_rows_equal, collect_rows
from wharfline.llm import jaccard
from wharfline.llm.jaccard import jaccard_join, deduplicate_by_jaccard


def build_shingles(text, width):
    words = split_on_whitespace(ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_edges(texts, width=5, min_percent=75):
    shingle_sets = [build_shingles(text, width) for text in texts]
    pairs = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    pair_sizes = (
        (a, b, overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for a, b, overlap in pairs
    )
    edges = [
        (a, b, overlap, overlap / union)
        for a, b, overlap, union in pair_sizes
        if 100 * overlap >= min_percent * union > 0
    ]
    return shingle_sets, edges


def expected_members(texts, width=5, min_percent=75):
    shingle_sets, edges = brute_force_edges(texts, width, min_percent)
    roots = reference_connected_components(
        range(len(texts)), (edge[:2] for edge in edges)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def members(result):
    return result.members.select("doc_id", "n_shingles", "component_id", "kept")


def test_components_match_brute_force(frame):
    base = generate_text(1, 120)
    shared_prefix = generate_text(2, 80)
    window_words = generate_text(3, 200).split()
    long_text = generate_text(4, 40_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            "Two words",
            "two\nWORDS",
            "two words more",
            "É",
            "é",
            "a b c d e",
            "a b c d",
        ),
        *(edited(base, seed, seed % 7) for seed in range(60)),
        *(
            f"{shared_prefix} {generate_text(100 + suffix_len, suffix_len)}"
            for suffix_len in range(0, 60, 2)
        ),
        *(" ".join(window_words[start : start + 60]) for start in range(0, 140, 7)),
        *("spam " * count for count in (5, 50)),
        *(long_text, edited(long_text, 0, 1000), edited(long_text, 1, 3000)),
    ]
    random.Random(0).shuffle(texts)
    result = jaccard_join(
        frame(TEXT_SCHEMA, enumerate(texts)).repartition(3), block_bytes=8000
    )
    assert_rows_equal(members(result), expected_members(texts))


def test_multi_pass_join_finds_all_edges_between_overlapping_sets(frame, monkeypatch):
    monkeypatch.setattr(jaccard, "STRAYS_PER_PASS", 4)
    monkeypatch.setattr(jaccard, "LANE_HOLDERS", 8)
    rng = random.Random(1)
    texts = [
        " ".join(rng.sample("abcdefghijklmno", rng.randint(4, 9))) for _ in range(120)
    ]
    docs = frame(TEXT_SCHEMA, enumerate(texts))
    options = {"shingle_words": 1, "min_percent": 65, "fragments": 3}
    assert_rows_equal(
        members(jaccard_join(docs, **options)), expected_members(texts, 1, 65)
    )

    shingle_sets, edges = brute_force_edges(texts, 1, 65)
    distinct_set_edges = [
        edge
        for edge in edges
        if all(
            shingle_sets.index(shingle_sets[doc_id]) == doc_id for doc_id in edge[:2]
        )
    ]
    assert len(distinct_set_edges) > 30
    assert_rows_equal(
        jaccard_join(docs, every_link=True, **options).links, distinct_set_edges
    )


def test_threshold_is_inclusive_and_dense_cluster_needs_few_edges(frame):
    words = generate_text(5, 30).split()
    base = generate_text(6, 200)
    texts = [
        " ".join(words[:7]),
        " ".join(words[:8]),
        " ".join(words[10:22]),
        " ".join(words[10:25]),
    ]
    near_duplicates = [edited(base, seed, 1) for seed in range(1000)]
    result = jaccard_join(
        frame(TEXT_SCHEMA, enumerate([*texts, *near_duplicates, *[base] * 500]))
    )
    assert_rows_equal(
        result.members.groupBy("component_id").count(),
        [(0, 2), (2, 1), (3, 1), (4, 1500)],
    )
    assert result.links.count() < 3 * len(near_duplicates)


def test_deduplicates_with_null_ids_duplicate_ids_and_column_collisions(frame):
    text_a = generate_text(7, 50)
    text_b = generate_text(8, 50)
    text_c = generate_text(9, 50)
    expected = [(5, text_a), (5, text_b), (None, text_c), (8, None), (9, None)]
    rows = [
        *expected,
        (5, text_a),
        (None, text_a),
        (7, f"{text_a} more"),
        (None, text_c),
        (9, None),
    ]
    docs = frame(
        f"{TEXT_SCHEMA}, _key string, node string, kept string",
        [(*row, "k", "n", "no") for row in rows],
    )
    assert_rows_equal(
        deduplicate_by_jaccard(docs), [(*row, "k", "n", "no") for row in expected]
    )


def test_handles_empty_input_and_rejects_invalid_threshold(frame):
    assert collect_rows(jaccard_join(frame(TEXT_SCHEMA, [])).members) == []
    with pytest.raises(ValueError, match="min_percent"):
        jaccard_join(frame(TEXT_SCHEMA, []), min_percent=0)
