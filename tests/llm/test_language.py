"""Test language identification: text vectors against a reference implementation, and accuracy on held-out documents."""

import zlib
from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import generate_text
from tests.support import assert_rows_equal, collect_rows
from wharfline.llm.jobs import document_languages
from wharfline.llm.language import (
    identify_languages,
    filter_by_language,
    learn_profiles,
    generate_letter_bits,
    iter_text_vectors,
)

LABELLED_SCHEMA = "text string, lang string"
ALPHABETS = {"el": "αβγδε", "en": "etaoi", "ru": "оеаин"}


def reference_text_vector(text, dimensions):
    def encode_letter(code_point):
        return 1 - 2 * np.unpackbits(
            generate_letter_bits(code_point, dimensions)
        ).astype(int)

    code_points = [0, *(ord(char.lower()) if char.isalpha() else 0 for char in text), 0]
    trigrams = Counter(
        trigram
        for trigram in zip(code_points, code_points[1:], code_points[2:], strict=False)
        if trigram[1]
    )
    trigram_vectors = {
        (a, b, c): np.roll(encode_letter(a), 16)
        * np.roll(encode_letter(b), 8)
        * encode_letter(c)
        for a, b, c in trigrams
    }
    return sum(
        (
            round(count**0.5) * trigram_vectors[trigram]
            for trigram, count in trigrams.items()
        ),
        np.zeros(dimensions),
    )


@pytest.fixture
def profiles(frame):
    training_rows = [
        (generate_text(seed, 200, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(3)
    ]
    return learn_profiles(
        frame(
            LABELLED_SCHEMA,
            [
                *training_rows,
                (generate_text(0, 50), None),
                (None, "xx"),
                ("12 34", "yy"),
            ],
        )
    )


def test_text_vectors_match_reference():
    texts = ["The cat, the CAT!", "", "7", "é語 a", "ab " * 40, generate_text(0, 600)]
    actual = np.vstack(list(iter_text_vectors(pa.array(texts), 256)))
    assert np.array_equal(actual, [reference_text_vector(text, 256) for text in texts])


def test_accuracy_on_held_out_documents(spark, larger_tables):
    labels = dict(
        collect_rows(
            pq.read_table(
                f"{larger_tables}/documents.parquet", columns=["doc_id", "lang"]
            )
        )
    )
    predictions = collect_rows(document_languages(spark, larger_tables))
    assert sorted(row[:2] for row in predictions) == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in sorted(labels)
    ]
    assert (
        fmean(
            labels[doc_id] == lang
            for doc_id, held_out, lang, _ in predictions
            if held_out
        )
        > 0.98
    )
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_handles_edge_case_texts_and_column_collisions(frame, profiles):
    assert profiles.languages == tuple(ALPHABETS)
    mostly_russian = f"{generate_text(1, 90_000, ALPHABETS['en'])} {generate_text(2, 300_000, ALPHABETS['ru'])}"
    cases = [
        (None, "und"),
        ("", "und"),
        ("1 + 2 😀", "und"),
        ("ΑΒΓΑ", "el"),
        ("ΑΒΓΑ", "el"),
        (mostly_russian, "ru"),
    ]
    docs = frame(
        "text string, wanted string, score string", [(*case, "old") for case in cases]
    )
    actual = identify_languages(docs, profiles).selectExpr(
        "wanted", "lang_pred", "score > 0"
    )
    assert_rows_equal(actual, [(lang, lang, lang != "und") for _, lang in cases])


def test_scores_are_partition_independent_and_ties_resolve_to_first_language(frame):
    docs = frame(
        LABELLED_SCHEMA,
        [(generate_text(seed, 30), lang) for seed in range(10) for lang in "ba"],
    )
    single_partition, multi_partition = (
        identify_languages(df, learn_profiles(df))
        for df in (docs.coalesce(1), docs.repartition(3))
    )
    assert sorted(collect_rows(single_partition)) == sorted(
        collect_rows(multi_partition)
    )
    assert_rows_equal(single_partition.select("lang_pred").distinct(), [("a",)])


def test_filters_out_unknown_scripts_and_excluded_languages(frame, profiles):
    known_rows = [
        (generate_text(9, 40, alphabet), lang) for lang, alphabet in ALPHABETS.items()
    ]
    docs = frame(
        LABELLED_SCHEMA,
        [
            *known_rows,
            (generate_text(9, 40, "אבגדהוזח"), "he"),
            (None, "en"),
            ("123", "en"),
        ],
    )
    assert_rows_equal(filter_by_language(docs, profiles), known_rows)
    assert_rows_equal(
        filter_by_language(docs, profiles, languages=["el"]), known_rows[:1]
    )


def test_handles_empty_training_data_and_empty_input(frame, profiles):
    empty_profiles = learn_profiles(frame(LABELLED_SCHEMA, []))
    docs = frame(LABELLED_SCHEMA, [("words", None), ("1", None)])
    assert_rows_equal(
        identify_languages(docs, empty_profiles).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    assert_rows_equal(filter_by_language(docs, empty_profiles), [("words", None)])
    assert collect_rows(identify_languages(frame(LABELLED_SCHEMA, []), profiles)) == []
