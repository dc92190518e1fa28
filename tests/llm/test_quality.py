"""Tests for quality metrics against a Python reference, and for host-level filtering. All texts are synthetic."""

import re
from collections import Counter
from statistics import fmean, variance

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_rows_equal, explain_plan, collect_rows
from wharfline.llm import frames
from wharfline.llm.quality import (
    with_quality_verdict,
    filter_by_quality,
    with_quality_metrics,
    compute_host_failure_rates,
)

HOST_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CLEAN, JUNK = generate_text(1, 40), "too short"


def reference_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_host_documents(counts):
    """Build document rows from a mapping of host to (passing, failing) document counts."""
    return [
        (0, text, host)
        for host, (n_passed, n_failed) in counts.items()
        for text in [CLEAN] * n_passed + [JUNK] * n_failed
    ]


def test_metrics_match_reference(frame):
    eight_words = generate_text(2, 8)
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * count for count in (7, 8, 9, 30)),
        f"{eight_words} {eight_words}",
        f"{eight_words} x\n{eight_words.upper()} y {eight_words}\tz",
        "one\none\r\none\n \n \n\none \none",
        "<a> #1 & 5% | $ * @",
        f"{generate_text(3, 60_000)} {generate_text(3, 20_000)}",
    ]
    rows = [*enumerate(texts), (None, texts[-2]), (None, texts[-2])]
    metrics_df = with_quality_metrics(frame(TEXT_SCHEMA, rows)).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_rows_equal(
        metrics_df, [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    )


def test_each_rule_fails_just_past_its_threshold(frame):
    passage = generate_text(4, 15)
    line = generate_text(5, 1)
    cases = [
        (generate_text(6, 19), ["few_words"]),
        (generate_text(6, 20), []),
        (f"{passage} {generate_text(7, 70)} {passage}", []),
        (f"{passage} {generate_text(7, 69)} {passage}", ["repeated_words"]),
        (generate_text(8, 50) + "#" * 10, []),
        (generate_text(8, 50) + "#" * 11, ["symbols"]),
        ("\n".join([CLEAN, *[line] * 3]), []),
        ("\n".join([CLEAN, *[line] * 4]), ["repeated_lines"]),
        (" ".join("abcdefghijklmnopqrstuvwxyz"), ["word_length"]),
        (None, ["few_words"]),
    ]
    metrics_df = with_quality_metrics(
        frame(TEXT_SCHEMA, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    )
    assert_rows_equal(
        metrics_df.select("doc_id", "failed_rules"),
        [(doc_id, case[1]) for doc_id, case in enumerate(cases)],
    )


def test_host_failure_rates_shrink_towards_fitted_prior(frame):
    counts = {f"good{n}": (40 - n % 5, n % 5) for n in range(60)} | {
        "spam": (10, 50),
        "unlucky": (1, 2),
        None: (9, 1),
    }
    rates = [n_failed / (n_passed + n_failed) for n_passed, n_failed in counts.values()]
    prior_mean = fmean(rates)
    mean_inverse_size = fmean(1 / sum(pair) for pair in counts.values())
    prior_strength = (1 - mean_inverse_size) / (
        variance(rates) / (prior_mean * (1 - prior_mean)) - mean_inverse_size
    ) - 1
    expected = [
        (
            host,
            (n_failed + prior_mean * prior_strength)
            / (n_passed + n_failed + prior_strength),
            host == "spam",
        )
        for host, (n_passed, n_failed) in counts.items()
    ]
    hosts = compute_host_failure_rates(
        with_quality_metrics(frame(HOST_DOCUMENT_SCHEMA, make_host_documents(counts)))
    )
    assert_rows_equal(
        hosts.select("source", "host_failure_rate", "host_rejected"), expected
    )
    assert_rows_equal(
        hosts.select("host_rule_rates.few_words"), hosts.select("host_failure_rate")
    )


@pytest.mark.parametrize("broadcast_bytes", [0, frames.BROADCAST_BYTES])
def test_drops_all_documents_from_rejected_host(
    frame, settings, monkeypatch, broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    docs = frame(
        HOST_DOCUMENT_SCHEMA,
        make_host_documents({"fine": (30, 2), None: (30, 1), "spam": (5, 60)}),
    )
    verdict_df = with_quality_verdict(with_quality_metrics(docs))
    filtered_df = filter_by_quality(docs)
    assert verdict_df.count() == 128
    assert_rows_equal(
        verdict_df.filter("kept").select(*docs.columns),
        make_host_documents({"fine": (30, 0), None: (30, 0)}),
    )
    assert_rows_equal(
        filtered_df, make_host_documents({"fine": (30, 0), None: (30, 0)})
    )
    assert ("BroadcastHashJoin" in explain_plan(filtered_df)) == bool(broadcast_bytes)
    assert not re.search("Python|Arrow|Pandas", explain_plan(filtered_df))


def test_accepts_host_exactly_at_threshold(frame):
    assert (
        filter_by_quality(
            frame(HOST_DOCUMENT_SCHEMA, make_host_documents({"even": (4, 4)}))
        ).count()
        == 4
    )


def test_handles_column_name_collisions_and_empty_input(frame):
    schema = f"{HOST_DOCUMENT_SCHEMA}, N_WORDS string, kept string, host string, row string, _fields string, host_rejected string"
    docs = frame(schema, [(1, CLEAN, "a", *"uvwxyz")])
    assert_rows_equal(filter_by_quality(docs), docs)
    verdict_df = with_quality_verdict(with_quality_metrics(docs))
    assert_rows_equal(
        verdict_df.select("n_words", "kept", "host", "_fields", "host_rejected"),
        [(40, True, "w", "y", False)],
    )
    assert (
        collect_rows(
            with_quality_verdict(with_quality_metrics(frame(HOST_DOCUMENT_SCHEMA, [])))
        )
        == []
    )
