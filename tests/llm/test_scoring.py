"""Tests for context-tree scores against an exact recursive reference, and unigram scores against token counts."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_rows_equal, collect_rows
from wharfline.llm.context_tree import assign_gram_buckets
from wharfline.llm.scoring import score_documents

SCHEMA = "doc_id bigint, text string, learn boolean"


def tokenize(text):
    return [*split_on_whitespace(ascii_lower(text)), None]


def iter_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit of the normalized text."""
    data = (
        b"\t" * depth
        + " ".join(split_on_whitespace(ascii_lower(text))).encode()
        + b"\n"
    )
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:bit_index], data[offset - depth : offset][::-1], bits[bit_index])
            for bit_index in range(8)
        )


def weighted(events):
    """Return a node's context-tree weighted probability, given its (remaining context, bit) events."""
    kt_estimate = Fraction(1)
    bit_counts = Counter()
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (kt_estimate + math.prod(map(weighted, children.values()))) / 2
        if children
        else kt_estimate
    )


def reference_scores(rows, depth):
    train_texts = [text for _, text, is_train in rows if is_train]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    trees = defaultdict(list)
    for prefix, context, bit in (
        bit_context
        for text in train_texts
        for bit_context in iter_bit_contexts(text, depth)
    ):
        trees[prefix].append((context, bit))
    for doc_id, text, is_train in rows:
        tokens = tokenize(text)
        base_score = sum(
            math.log10((counts[token] + 0.5) / (counts.total() + (len(counts) + 1) / 2))
            for token in tokens
        )
        bit_probs = (
            weighted([*trees[tree_key], event]) / weighted(trees[tree_key])
            for tree_key, *event in iter_bit_contexts(text, depth)
        )
        n_known = sum(token in counts for token in tokens)
        yield doc_id, not is_train, len(tokens), n_known, counts.total(), float(
            base_score
        ), sum(map(math.log10, bit_probs))


@pytest.mark.parametrize(("depth", "broadcast_keys"), [(2, 0), (4, 12), (6, 1000)])
def test_scores_match_reference_regardless_of_broadcast_size(
    frame, depth, broadcast_keys
):
    train_rows = [
        (1, "the cat sat", True),
        (1, "the cat sat", True),
        (None, " The  bat\tsat é", True),
        (2, None, True),
    ]
    rows = [
        *train_rows,
        (3, "that hat", None),
        *((4, text, False) for text in EDGE_CASE_TEXTS),
    ]
    docs = frame(f"{SCHEMA}, row int, score int", [(*row, 0, 0) for row in rows])
    scored_df = score_documents(
        docs, F.col("learn"), depth=depth, broadcast_keys=broadcast_keys
    )
    assert_rows_equal(
        scored_df.drop("n_bytes", "bits_per_byte"), reference_scores(rows, depth)
    )


def test_shuffled_text_has_higher_bits_per_byte_and_long_text_is_not_truncated(
    frame, sample_documents
):
    natural_text, *train_texts = sorted(
        (doc["text"] for doc in sample_documents if doc["lang"] == "en"), key=len
    )[40:]
    shuffled_text = "".join(random.Random(0).sample(natural_text, len(natural_text)))
    phrase = generate_text(0, 5) + " "
    held_out_rows = [
        (1, natural_text),
        (2, shuffled_text),
        *((n, phrase * n) for n in (3, 4, 200_000)),
    ]
    docs = frame(
        SCHEMA,
        [
            *((0, text, True) for text in train_texts),
            *((*row, False) for row in held_out_rows),
        ],
    )
    results = {
        row.doc_id: row
        for row in score_documents(docs, F.col("learn")).filter("held_out").collect()
    }
    assert results[1].bits_per_byte < 4 < 6 < results[2].bits_per_byte
    assert (results[200_000].n_tokens, results[200_000].n_bytes) == (
        1_000_001,
        200_000 * len(phrase),
    )
    assert results[200_000].score == pytest.approx(
        results[3].score + 199_997 * (results[4].score - results[3].score)
    )


def test_ngrams_sharing_two_byte_context_are_bucketed_without_skew(spark):
    n_grams = 256**2
    shared_bytes = int.from_bytes(b"\0\0e t", "little")
    grams = spark.range(n_grams).select((F.col("id") + shared_bytes).alias("gram"))
    bucket_sizes = [
        size
        for _, size in collect_rows(
            assign_gram_buckets(grams, n_grams, 4).groupBy("bundle").count()
        )
    ]
    assert sum(bucket_sizes) == n_grams and max(bucket_sizes) < n_grams / 10


def test_untrained_model_scores_eight_bits_per_byte(frame):
    scored_df = score_documents(frame(SCHEMA, [(1, "any text", False)]), F.col("learn"))
    assert_rows_equal(
        scored_df.select("n_known", "train_tokens", "base_score", "bits_per_byte"),
        [(0, 0, 0.0, 8.0)],
    )


def test_handles_empty_input_and_rejects_invalid_depth(frame):
    assert collect_rows(score_documents(frame(SCHEMA, []), F.col("learn"))) == []
    with pytest.raises(ValueError, match="depth"):
        score_documents(frame(SCHEMA, []), F.col("learn"), depth=7)
