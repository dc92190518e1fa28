"""Test temperature-based mixing: the exponent reaches the target entropy and each source meets its token budget."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, explain_plan, collect_rows
from wharfline.llm.jobs import source_mix
from wharfline.llm.mixing import (
    Mixture,
    mix_sources,
    solve_exponent,
    compute_source_budgets,
)

TOKEN_COUNT_SCHEMA = "doc_id bigint, source string, n_tokens bigint"
SOURCE_SIZE_COUNTS = {1_000_000: 1, 50_000: 3, 10_000: 2}
ROWS = [
    (
        n,
        ("web", "web", "web", "web", "web", "web", "books", "books", None)[n % 9],
        n % 37 + 1,
    )
    for n in range(1800)
]


def compute_weights(exponent):
    raw_weights = [
        size**exponent
        for size, count in SOURCE_SIZE_COUNTS.items()
        for _ in range(count)
    ]
    return [weight / sum(raw_weights) for weight in raw_weights]


def test_exponent_reaches_target_entropy_unless_limited_by_max_epochs():
    uncapped_weights = compute_weights(
        solve_exponent(SOURCE_SIZE_COUNTS, Mixture(target_entropy=0.9, max_epochs=100))
    )
    assert -sum(
        weight * math.log(weight, 6) for weight in uncapped_weights
    ) == pytest.approx(0.9)
    capped_weights = compute_weights(
        solve_exponent(
            SOURCE_SIZE_COUNTS,
            Mixture(target_entropy=0.9, max_epochs=2, budget_share=0.5),
        )
    )
    assert capped_weights[-1] * 0.5 * 1_170_000 / 10_000 == pytest.approx(2)
    assert (
        solve_exponent(SOURCE_SIZE_COUNTS, Mixture(target_entropy=0.1))
        == solve_exponent({5: 3}, Mixture())
        == 1
    )
    assert solve_exponent(
        SOURCE_SIZE_COUNTS, Mixture(target_entropy=1, max_epochs=100)
    ) == pytest.approx(0, abs=1e-6)


def test_each_source_meets_token_budget_in_consecutive_epochs(frame):
    docs = frame(TOKEN_COUNT_SCHEMA, ROWS)
    config = Mixture(target_entropy=0.99, block_tokens=200)
    budgets = dict(
        collect_rows(compute_source_budgets(docs, config).select("source", "budget"))
    )
    assert sum(budgets.values()) == pytest.approx(sum(row[2] for row in ROWS), abs=2)
    mixed = mix_sources(docs, config)
    sampled_tokens = Counter()
    first_quarter_tokens = Counter()
    epochs_by_doc = defaultdict(list)
    for row in mixed.collect():
        sampled_tokens[row.source] += row.n_tokens
        first_quarter_tokens[row.source] += row.n_tokens * (row.position < 0.25)
        epochs_by_doc[row.doc_id].append(row.epoch)
    for source, budget in budgets.items():
        source_rows = [row for row in ROWS if row[1] == source]
        n_epochs = budget / sum(row[2] for row in source_rows)
        assert abs(sampled_tokens[source] - budget) <= 37 / 2
        assert {len(epochs_by_doc[row[0]]) for row in source_rows} == {
            math.floor(n_epochs),
            math.ceil(n_epochs),
        }
        assert first_quarter_tokens[source] / budget == pytest.approx(0.25, abs=0.03)
    assert all(
        sorted(epochs) == list(range(len(epochs))) for epochs in epochs_by_doc.values()
    )
    assert not re.search("Python|Arrow|Pandas", explain_plan(mixed))


def test_mix_depends_on_seed_but_not_partitioning(frame):
    docs = frame(TOKEN_COUNT_SCHEMA, ROWS)
    config = Mixture(budget_share=2, max_epochs=9, block_tokens=200)
    mixed = mix_sources(docs, config).toArrow()
    assert_rows_equal(mix_sources(docs.repartition(5), config), mixed)
    null_source_rows = [
        row for row in mixed.sort_by("position").to_pylist() if row["source"] is None
    ]
    epoch0_blocks, epoch1_blocks = (
        list(
            dict.fromkeys(
                row["block"] for row in null_source_rows if row["epoch"] == epoch
            )
        )
        for epoch in (0, 1)
    )
    assert epoch0_blocks != epoch1_blocks and sorted(epoch0_blocks) == sorted(
        epoch1_blocks
    )
    reseeded = mix_sources(
        docs, Mixture(budget_share=2, max_epochs=9, block_tokens=200, seed=1)
    )
    assert Counter(collect_rows(reseeded.select("doc_id"))) != Counter(
        collect_rows(mixed.select(["doc_id"]))
    )


def test_heavily_duplicated_row_does_not_skew_blocks(spark):
    duplicates = spark.range(80_000).selectExpr(
        "7L AS doc_id", "'web' AS source", "1L AS n_tokens"
    )
    block_counts = (
        mix_sources(duplicates, Mixture(block_tokens=1000)).groupBy("block").count()
    )
    assert_rows_equal(
        block_counts.agg(F.sum("count"), F.max("count") < 2000), [(80_000, True)]
    )


def test_handles_edge_case_rows_and_column_collisions(frame):
    valid_rows = [(None, None, 5), (1, None, 5), (1, None, 5), (2, None, 10**12)]
    rows = [
        (*row, "e", "r")
        for row in [*valid_rows, (3, "a", 0), (4, "b", None), (5, "c", -1)]
    ]
    mixed = mix_sources(frame(f"{TOKEN_COUNT_SCHEMA}, EPOCH string, row string", rows))
    assert_rows_equal(
        mixed.select("doc_id", "source", "n_tokens", "row", "epoch"),
        [(*row, "r", 0) for row in valid_rows],
    )


def test_handles_empty_input_and_rejects_infeasible_budget(frame):
    assert collect_rows(mix_sources(frame(TOKEN_COUNT_SCHEMA, []))) == []
    with pytest.raises(ValueError, match="cannot be met"):
        Mixture(budget_share=2, max_epochs=1.5)


def test_sample_token_shares_match_source_weights(spark, larger_tables):
    source_totals = collect_rows(
        source_mix(spark, larger_tables)
        .groupBy("source", "source_weight")
        .sum("n_tokens")
    )
    total_tokens = sum(tokens for *_, tokens in source_totals)
    assert sum(weight for _, weight, _ in source_totals) == pytest.approx(1)
    assert (
        sum(abs(tokens / total_tokens - weight) for _, weight, tokens in source_totals)
        < 0.03
    )
