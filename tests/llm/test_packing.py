"""Test that packing preserves all tokens, respects all three limits and is efficient. Prompts and chats are synthetic."""

from collections import defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, TEXT_SCHEMA, id_list, generate_text
from tests.support import explain_plan, collect_rows
from wharfline.llm.jobs import INSTRUCTION_LIMITS, document_packing, instruction_packing
from wharfline.llm.packing import (
    SequenceLimits,
    pack_bins,
    explode_segments,
    pack_assistant_turns,
    pack_sequences,
)
from wharfline.llm.tokenizer import get_tokenizer_path

TOKENIZER = "word_bpe_49k.json"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def group_segments(segments, group_key, sort_key):
    groups = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment[sort_key]):
        groups[segment[group_key]].append(segment)
    for group in groups.values():
        assert [segment[sort_key] for segment in group] == [
            0,
            *accumulate(segment["length"] for segment in group[:-1]),
        ]
    return list(groups.values())


def validate_and_unpack(sequences, limits):
    """Check the sequence limits, then yield each example's document id, token ids and loss mask."""
    segments = explode_segments(sequences).toArrow().to_pylist()
    for sequence in group_segments(segments, "sequence_id", "offset"):
        assert len(sequence) <= limits.segments
        assert sum(segment["length"] for segment in sequence) <= limits.tokens
        assert sum(segment["loss_tokens"] for segment in sequence) <= limits.loss_tokens
    for example in group_segments(segments, "example_id", "start"):
        token_ids = [token for segment in example for token in id_list(segment["ids"])]
        loss_mask = [
            remaining < segment["loss_tokens"]
            for segment in example
            for remaining in reversed(range(segment["length"]))
        ]
        assert {segment["doc_tokens"] for segment in example} == {len(token_ids)}
        yield example[0]["doc_id"], token_ids, loss_mask


def test_edge_case_documents_round_trip(frame, plain_encoder):
    encode = plain_encoder(TOKENIZER)
    limits = SequenceLimits()
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 30_000), "a " * 2047, "a " * 2048]
    rows = [*enumerate(texts), (None, "same"), (3, "same"), (3, "same")]
    docs = frame(
        f"{TEXT_SCHEMA}, prompt string, ids int", [(*row, "ignored", 0) for row in rows]
    )
    sequences = pack_sequences(docs, get_tokenizer_path(TOKENIZER), 1, limits)
    expected = [
        (doc_id, [*encode(text), 1], [True] * (len(encode(text)) + 1))
        for doc_id, text in rows
    ]
    assert sorted(validate_and_unpack(sequences, limits), key=repr) == sorted(
        expected, key=repr
    )
    assert "Exchange" not in explain_plan(sequences)


def test_instruction_packing_respects_all_limits(frame, plain_encoder):
    encode = plain_encoder(TOKENIZER)
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=48)
    rows = [
        (n, generate_text(n, n * 7 % 23), generate_text(-n, n * 5 % 61) or None)
        for n in range(300)
    ]
    examples = frame(f"{TEXT_SCHEMA}, question string", rows)
    sequences = pack_sequences(
        examples, get_tokenizer_path(TOKENIZER), 1, limits, prompt="question"
    )
    encoded = (
        (doc_id, encode(question), [*encode(answer), 1])
        for doc_id, answer, question in rows
    )
    expected = [
        (
            doc_id,
            prompt_ids + response_ids,
            [False] * len(prompt_ids) + [True] * len(response_ids),
        )
        for doc_id, prompt_ids, response_ids in encoded
    ]
    assert sorted(validate_and_unpack(sequences, limits)) == expected


def test_responses_are_paired_with_loss_masked_prompts(frame, plain_encoder):
    encode = plain_encoder(TOKENIZER)
    limits = SequenceLimits(tokens=64, segments=3, loss_tokens=24)
    # Synthetic chat turns. Each response is listed with its expected prompt.
    prompt_turns = [
        (1, 0, "system", "be brief"),
        (1, 1, "user", "why"),
        (1, 3, "user", "how"),
        (None, None, "user", "who"),
    ]
    ignored_turns = [(2, 0, None, "aside"), (3, 0, "user", "anyone there")]
    responses = [
        (1, 2, "because", "be brief\nwhy"),
        (1, 4, generate_text(0, 5000), "be brief\nhow"),
        (1, 5, None, "be brief"),
        (None, None, "nobody", "who"),
        (2, 1, "twice", ""),
        (2, 1, "twice", ""),
    ]
    rows = [
        *prompt_turns,
        *ignored_turns,
        *((conv_id, turn, "assistant", text) for conv_id, turn, text, _ in responses),
    ]
    turns = frame(
        f"{TURN_SCHEMA}, prompt int, user int", [(*row, 0, 0) for row in rows]
    )
    encoded = (
        ({"conv_id": conv_id, "turn": turn}, encode(prompt), [*encode(text), 1])
        for conv_id, turn, text, prompt in responses
    )
    expected = [
        (
            key,
            prompt_ids + response_ids,
            [False] * len(prompt_ids) + [True] * len(response_ids),
        )
        for key, prompt_ids, response_ids in encoded
    ]
    sequences = pack_assistant_turns(turns, get_tokenizer_path(TOKENIZER), 1, limits)
    assert sorted(validate_and_unpack(sequences, limits), key=repr) == sorted(
        expected, key=repr
    )
    assert (
        collect_rows(
            pack_assistant_turns(
                frame(TURN_SCHEMA, []), get_tokenizer_path(TOKENIZER), 1, limits
            )
        )
        == []
    )


def test_packs_all_sample_responses_within_limits(spark, sample_tables, plain_encoder):
    encode = plain_encoder(TOKENIZER)
    turns = pq.read_table(f"{sample_tables}/conversations.parquet").to_pylist()
    segments = instruction_packing(spark, sample_tables).toPandas()
    responses = {
        (row["conv_id"], row["turn"]): row["text"]
        for row in turns
        if row["role"] == "assistant"
    }
    loss_token_counts = (
        segments.groupby(["conv_id", "turn"])["loss_tokens"].sum().to_dict()
    )
    assert loss_token_counts == {
        key: len(encode(text)) + 1 for key, text in responses.items()
    }
    usage_by_sequence = segments.assign(tokens=segments["length"], segments=1).groupby(
        "sequence_id"
    )
    assert all(
        usage_by_sequence[name].sum().max() <= limit
        for name, limit in vars(INSTRUCTION_LIMITS).items()
    )


def test_packs_complementary_items_into_same_bin():
    demands = np.array([[6, 1], [6, 1], [4, 1], [4, 1], [1, 6], [1, 6], [3, 3], [3, 3]])
    bins = pack_bins(demands, np.array([10, 10]))
    assert sorted(demands[indices].sum(axis=0).tolist() for indices in bins) == [
        [8, 2],
        [10, 10],
        [10, 10],
    ]


def test_packs_sample_corpus_efficiently(
    spark, sample_tables, sample_documents, plain_encoder
):
    encode = plain_encoder(TOKENIZER)
    token_ids = {
        doc["doc_id"]: np.array([*encode(doc["text"]), 1], "<u4")
        for doc in sample_documents
    }
    segments = document_packing(spark, sample_tables).toArrow().to_pylist()
    for segment in segments:
        assert segment["ids_crc32"] == crc32(
            token_ids[segment["doc_id"]][segment["start"] :][: segment["length"]]
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(segment["length"] for segment in segments) == total_tokens and len(
        group_segments(segments, "doc_id", "start")
    ) == len(token_ids)
    assert (
        total_tokens / (2048 * len(group_segments(segments, "sequence_id", "offset")))
        > 0.97
    )


def test_handles_empty_input_and_rejects_invalid_limits(frame):
    assert (
        collect_rows(
            pack_sequences(frame(TEXT_SCHEMA, []), get_tokenizer_path(TOKENIZER), 1)
        )
        == []
    )
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(segments=0)
