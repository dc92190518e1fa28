"""Temperature-based mixing of corpus sources, using only built-in Spark operators.

A source's weight is its share of the tokens raised to an exponent, then normalised. Exponent 1 keeps the original
proportions and 0 weights all sources equally. Bisection finds the highest exponent at which the weights reach a target
entropy. If that would oversample the smallest source, it finds the lowest exponent that the epoch limit allows instead.

Each weight is converted to a token budget. A source's documents are hashed into blocks, and every pass, or *epoch*,
over the source takes its blocks in a new seeded permutation until the budget is exhausted. The plan has one row per
block and epoch, not per document, and a source of any size is spread over as many tasks as it has blocks.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharfline.llm.frames import join_lookup
from wharfline.operators.skew import split_hot_keys
from wharfline.operators.windows import RunningSum, with_window_functions
from wharfline.storage import materialize

_BISECTION_STEPS = 50
_ADDED_COLUMNS = ("source_weight", "epoch", "block", "position")


@dataclass(frozen=True)
class Mixture:
    """Targets and limits for source mixing.

    `target_entropy` is relative to the entropy of uniform weights. `max_epochs` caps the passes over a source.
    `budget_share` is the size of the mix in tokens, relative to the corpus.
    """

    target_entropy: float = 0.95
    max_epochs: float = 4.0
    budget_share: float = 1.0
    block_tokens: int = 1 << 16
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.target_entropy <= 1 or self.block_tokens < 1:
            raise ValueError(
                "target_entropy must be from 0 to 1, and block_tokens at least 1"
            )
        if not 0 < self.budget_share <= self.max_epochs:
            raise ValueError(
                "budget_share must be above 0, and cannot be met if it is above max_epochs"
            )


def solve_exponent(size_counts: Mapping[int, int], config: Mixture) -> float:
    """Return the mixing exponent for a corpus in which `size_counts[n]` sources have n tokens each (n > 0)."""
    num_sources = sum(size_counts.values())
    total_tokens = sum(size * count for size, count in size_counts.items())
    if len(size_counts) < 2:
        return 1.0

    def is_below_target_entropy(exponent: float) -> bool:
        normalizer = _sum_size_powers(size_counts, exponent)
        mean_log = (
            math.fsum(
                count * size**exponent * math.log(size)
                for size, count in size_counts.items()
            )
            / normalizer
        )
        return math.log(
            normalizer
        ) - exponent * mean_log < config.target_entropy * math.log(num_sources)

    def is_within_epoch_limit(exponent: float) -> bool:
        epochs = (
            config.budget_share
            * total_tokens
            * min(size_counts) ** (exponent - 1)
            / _sum_size_powers(size_counts, exponent)
        )
        return epochs <= config.max_epochs

    return max(
        _bisect_threshold(is_below_target_entropy),
        _bisect_threshold(is_within_epoch_limit),
    )


def compute_source_budgets(
    docs: DataFrame,
    config: Mixture = Mixture(),
    *,
    source: str = "source",
    tokens: str = "n_tokens",
) -> DataFrame:
    """Return `source_tokens`, `exponent`, `source_weight` and `budget` for each `source` that has tokens.

    Only the distinct source sizes are collected to the driver. Their sum is at most the corpus size, so there are
    fewer than sqrt(2 * total tokens) of them, regardless of the number of sources.
    """
    by_source = docs.filter(F.col(tokens) > 0).groupBy(F.col(source).alias("source"))
    totals_df = materialize(by_source.agg(F.sum(tokens).alias("source_tokens")))
    size_counts = dict(totals_df.groupBy("source_tokens").count().collect())
    exponent = solve_exponent(size_counts, config)
    weight = F.pow("source_tokens", exponent) / (
        _sum_size_powers(size_counts, exponent) or 1.0
    )
    budget = F.round(
        weight * (config.budget_share * _sum_size_powers(size_counts, 1))
    ).cast("bigint")
    return totals_df.withColumns(
        {"exponent": F.lit(exponent), "source_weight": weight, "budget": budget}
    )


def mix_sources(
    docs: DataFrame,
    config: Mixture = Mixture(),
    *,
    doc_id: str = "doc_id",
    source: str = "source",
    tokens: str = "n_tokens",
) -> DataFrame:
    """Return each row once per `epoch` that samples it, with `source_weight`, `block` and `position` added.

    `position` runs from 0 to 1 through each source's budget, so sorting by it interleaves the sources' blocks evenly.
    Documents are never truncated: the last one is included if half of it fits, so a source misses its budget by at
    most half a document. The same ids and seed produce the same mix under any partitioning.

    A null source is treated as a regular source. Rows with a null or non-positive token count have nothing to train
    on and are dropped. Rows with a null or duplicate id count separately; which of them falls at the budget cutoff is
    nondeterministic. Existing columns named like the added ones are replaced. Empty input produces empty output.
    """
    keyed_df = docs.filter(F.col(tokens) > 0).select(
        F.struct("*").alias("row"),
        F.col(source).alias("source"),
        F.col(tokens).cast("bigint").alias("tokens"),
        F.xxhash64(F.lit(config.seed), doc_id).alias("lot"),
        F.monotonically_increasing_id().alias("serial"),
    )
    keyed_df = _salt_hot_ids(materialize(keyed_df))
    budgets_df = compute_source_budgets(keyed_df, config, tokens="tokens")
    block_counts_df = budgets_df.select(
        "source", F.ceil(F.col("source_tokens") / config.block_tokens).alias("blocks")
    )
    bucketed_df = join_lookup(keyed_df, block_counts_df, ["source"]).withColumn(
        "block", F.pmod("lot", "blocks")
    )
    planned_df = join_lookup(
        bucketed_df,
        _plan_epoch_blocks(bucketed_df, budgets_df, config.seed),
        ["source", "block"],
    )

    running_tokens = F.sum("tokens").over(
        Window.partitionBy("source", "block", "epoch").orderBy("lot", "serial")
    )
    last_blocks_df = planned_df.filter(F.isnotnull("room")).withColumn(
        "middle", running_tokens - F.col("tokens") / 2
    )
    sampled_df = planned_df.filter(F.isnull("room")).union(
        last_blocks_df.filter("middle <= room").drop("middle")
    )
    input_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in _ADDED_COLUMNS
    ]
    return sampled_df.select(*input_cols, *_ADDED_COLUMNS)


def _salt_hot_ids(df: DataFrame) -> DataFrame:
    """Salt the hash (`lot`) of hot ids, since rows with the same id would otherwise all land in one block."""
    cold_df, hot_df = split_hot_keys(df, ["lot"])
    return (
        cold_df
        if hot_df is None
        else cold_df.union(hot_df.withColumn("lot", F.xxhash64("lot", "serial")))
    )


def _plan_epoch_blocks(
    bucketed_df: DataFrame, budgets_df: DataFrame, seed: int
) -> DataFrame:
    """Select the blocks for each epoch. For the block that overruns a budget, `room` holds the remaining tokens."""
    blocks_df = join_lookup(
        bucketed_df.groupBy("source", "block").agg(F.sum("tokens").alias("size")),
        budgets_df,
        ["source"],
    )
    epochs = F.sequence(F.lit(0), F.expr("int((budget - 1) DIV source_tokens)"))
    epoch_blocks_df = blocks_df.filter("budget > 0").withColumn(
        "epoch", F.explode(epochs)
    )
    epoch_blocks_df = materialize(
        epoch_blocks_df.withColumn(
            "turn", F.xxhash64(F.lit(seed), "source", "epoch", "block")
        )
    )
    order_by = dict.fromkeys(("epoch", "turn", "block"), F.asc)
    cumulative_df = with_window_functions(
        epoch_blocks_df, ["source"], order_by, {"spent": RunningSum("size")}
    )
    tokens_before = F.col("spent") - F.col("size")
    budget = F.col("budget")
    return cumulative_df.filter(tokens_before < budget).select(
        "source",
        "block",
        "source_weight",
        "epoch",
        ((tokens_before + F.least("spent", budget)) / 2 / budget).alias("position"),
        F.when(F.col("spent") > budget, budget - tokens_before).alias("room"),
    )


def _sum_size_powers(size_counts: Mapping[int, int], exponent: float) -> float:
    return math.fsum(count * size**exponent for size, count in size_counts.items())


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Return the lowest value in [0, 1] at which a monotonic predicate becomes true, or 1 if it never does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high
