"""Document quality rules, and host-level filtering based on how often a host's documents fail them.

A host that serves mostly low-quality documents also serves some that the rules miss, so all of its documents are
dropped. A raw failure rate would reject a small host for one bad page, so each rate is shrunk towards a beta prior
fitted across all hosts. Everything is a built-in Spark expression, and computing the metrics requires no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharfline.llm.frames import (
    WORD_PATTERN,
    array_sum,
    join_lookup,
    let,
    stage_with_metrics,
    sanitize_text,
    with_struct_fields,
)
from wharfline.storage import materialize

RULE_NAMES = ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length")
ANY_RULE = "any"
# Minimum and maximum effective sample size of the prior, in documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Per-document thresholds, and the smoothed failure rate above which a host is rejected."""

    min_words: int = 20
    window_words: int = 8
    max_repeated_word_percent: int = 30
    max_symbols_per_100_words: int = 20
    max_repeated_line_percent: int = 50
    mean_word_length: tuple[int, int] = (2, 15)
    max_host_failure_rate: float = 0.5


def with_quality_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules(), *, text: str = "text"
) -> DataFrame:
    """Add each text's quality metrics and a `failed_rules` column listing the rules it fails.

    The metrics are `n_words`, `word_chars`, `n_symbols`, `n_lines` (lines containing a word), `n_dup_lines`
    (duplicates of an earlier line) and `n_repeat_words` (words covered by a repeated n-gram). A null or empty text has
    0 for every metric and fails `few_words`. Texts of any length are processed in full, in O(n log n) time. Rows are
    evaluated independently, including duplicates. Existing columns named like the added ones are replaced.
    """
    metrics_col = let(
        sanitize_text(text),
        lambda clean_text: _compute_text_metrics(clean_text, rules.window_words),
    )
    return with_struct_fields(
        docs,
        let(
            metrics_col,
            lambda metrics: metrics.withField(
                "failed_rules", _get_failed_rules(metrics, rules)
            ),
        ),
    )


def compute_host_failure_rates(
    metrics_df: DataFrame, rules: QualityRules = QualityRules(), *, host: str = "source"
) -> DataFrame:
    """Aggregate rule failures to one row per host, treating null as a regular host.

    Returns `host_documents`, `host_rule_rates` (the smoothed failure rate per rule), `host_failure_rate` (the smoothed
    share of documents failing any rule) and `host_rejected`. A rate exactly at the threshold is accepted.
    """
    failure_conditions = {
        name: F.array_contains("failed_rules", name) for name in RULE_NAMES
    }
    failure_conditions[ANY_RULE] = F.size("failed_rules") > 0
    counts_df = metrics_df.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("documents"),
        *(F.count_if(failed).alias(name) for name, failed in failure_conditions.items())
    )
    counts_df, priors = stage_with_metrics(
        counts_df,
        **{
            name: _estimate_beta_prior(F.col(name), F.col("documents"))
            for name in failure_conditions
        }
    )
    smoothed_rates = {
        name: (F.col(name) + prior.mean * prior.strength)
        / (F.col("documents") + prior.strength)
        for name, prior in priors.items()
    }
    return counts_df.select(
        F.col("host").alias(host),
        F.col("documents").alias("host_documents"),
        F.struct(*(smoothed_rates[name].alias(name) for name in RULE_NAMES)).alias(
            "host_rule_rates"
        ),
        smoothed_rates[ANY_RULE].alias("host_failure_rate"),
        (smoothed_rates[ANY_RULE] > rules.max_host_failure_rate).alias("host_rejected"),
    )


def with_quality_verdict(
    metrics_df: DataFrame, rules: QualityRules = QualityRules(), *, host: str = "source"
) -> DataFrame:
    """Add the `compute_host_failure_rates` columns and `kept`, true if no rule fails and the host is not rejected.

    The input is scanned twice, so `materialize` the metrics first. Empty input produces empty output.
    """
    joined_df = join_lookup(
        metrics_df, compute_host_failure_rates(metrics_df, rules, host=host), [host]
    )
    return joined_df.withColumn(
        "kept", (F.size("failed_rules") == 0) & ~F.col("host_rejected")
    )


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    text: str = "text",
    host: str = "source"
) -> DataFrame:
    """Return the rows that `with_quality_verdict` would mark as `kept`, with their original columns unchanged.

    Only text digests are materialized with the rule results, and only the digests of rejected rows are joined back.
    """
    join_keys = F.col(host).alias("host"), F.unhex(F.md5(sanitize_text(text))).alias(
        "digest"
    )
    metrics_df = with_quality_metrics(
        docs.select(*join_keys, F.col(text).alias("text")), rules
    )
    verdicts_df = with_quality_verdict(
        materialize(metrics_df.select("host", "digest", "failed_rules")),
        rules,
        host="host",
    )
    rejected_df = verdicts_df.filter("NOT kept").select("host", "digest").distinct()
    keyed_df = docs.select(F.struct("*").alias("row"), *join_keys)
    return join_lookup(keyed_df, rejected_df, ["host", "digest"], "anti").select(
        "row.*"
    )


def _compute_text_metrics(text: Column, window_words: int) -> Column:
    def build_metrics_struct(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words, window_words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        F.struct(words.alias("words"), lines.alias("lines")), build_metrics_struct
    )


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by a repeated n-gram of `width` words.

    A hash check rules out repeats for most texts. The rest are counted exactly by sorting the n-grams themselves.
    """
    starts = F.sequence(F.lit(1), F.size(words) - width + 1)
    hashes = F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, width)))
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", F.slice(words, start, width)).alias("words"),
            start.alias("start"),
        ),
    )
    covered_count = let(
        let(F.sort_array(ngrams), _find_repeat_starts),
        lambda repeats: _count_covered_words(repeats, width),
    )
    all_distinct = F.size(F.array_distinct(hashes)) == F.size(words) - width + 1
    return (
        F.when(F.size(words) <= width, 0).when(all_distinct, 0).otherwise(covered_count)
    )


def _find_repeat_starts(ordered: Column) -> Column:
    def is_duplicate(ngram: Column, index: Column) -> Column:
        prev_ngram = F.get(ordered, index - 1)
        next_ngram = F.get(ordered, index + 1)
        return (ngram["words"] == prev_ngram["words"]) | (
            ngram["words"] == next_ngram["words"]
        )

    return F.sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_covered_words(starts: Column, width: int) -> Column:
    return array_sum(
        F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(width)
            ),
        )
    )


def _get_failed_rules(metrics: Column, rules: QualityRules) -> Column:
    num_words, (min_length, max_length) = metrics["n_words"], rules.mean_word_length
    failure_conditions = {
        "few_words": num_words < rules.min_words,
        "repeated_words": 100 * metrics["n_repeat_words"]
        > rules.max_repeated_word_percent * num_words,
        "symbols": 100 * metrics["n_symbols"]
        > rules.max_symbols_per_100_words * num_words,
        "repeated_lines": 100 * metrics["n_dup_lines"]
        > rules.max_repeated_line_percent * metrics["n_lines"],
        "word_length": ~metrics["word_chars"].between(
            min_length * num_words, max_length * num_words
        ),
    }
    return F.array_compact(
        F.array(*(F.when(failure_conditions[name], name) for name in RULE_NAMES))
    )


def _estimate_beta_prior(failure_count: Column, doc_count: Column) -> Column:
    """Estimate the prior's mean and strength (alpha + beta) by the method of moments, as an aggregate over hosts.

    Hosts are weighted equally, so a very large host cannot dominate the prior. Sampling variance is subtracted; the
    less variance remains, the more similar the hosts are and the stronger the prior.
    """
    rate, (min_strength, max_strength) = (
        failure_count / doc_count,
        PRIOR_STRENGTH_BOUNDS,
    )
    mean = F.coalesce(F.avg(rate), F.lit(0.0))
    sampling_term = F.avg(1 / doc_count)
    correlation = F.try_divide(
        F.try_divide(F.var_samp(rate), mean * (1 - mean)) - sampling_term,
        1 - sampling_term,
    )
    strength = 1 / F.greatest(correlation, F.lit(1 / (max_strength + 1))) - 1
    return F.struct(
        mean.alias("mean"), F.greatest(strength, F.lit(min_strength)).alias("strength")
    )
