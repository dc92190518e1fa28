"""Tests that each corpus pipeline stage applies its transformation and handles edge-case input."""

from collections import Counter

from corpus_pipeline import COLUMNS, PIPELINE_STAGES, run
from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, edited, generate_text
from tests.support import collect_rows
from wharfline.storage import materialize

LETTERS = "etaoins"


def test_each_stage_removes_only_expected_documents(spark, frame):
    clean = [
        (n, generate_text(n, 60, LETTERS), "en", "web" if n % 5 else "books")
        for n in range(100)
    ]
    low_quality = [(100, "too short", "en", "web"), (101, None, "en", "web")]
    spam = [
        (110, generate_text(110, 60, LETTERS), "en", "spam"),
        *((n, "buy " * 50, "en", "spam") for n in range(111, 140)),
    ]
    non_english = [
        (200, generate_text(200, 60, "אבגדהוזח"), None, "web"),
        (201, generate_text(201, 60, "0123456789"), "en", "web"),
    ]
    duplicates = [
        (300, clean[0][1], "en", "web"),
        (301, edited(clean[1][1], 0, 1), "en", "books"),
        clean[2],
    ]
    docs, id_counts_by_stage = (
        frame(
            DOCUMENT_SCHEMA,
            [
                (*row, 0)
                for row in clean + low_quality + spam + non_english + duplicates
            ],
        ),
        [],
    )
    for _, stage in PIPELINE_STAGES:
        assert docs.columns == list(COLUMNS)
        docs = materialize(stage(spark, docs, "unused"))
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in collect_rows(docs.select("doc_id")))
        )

    expected_by_stage = (clean + non_english + duplicates, clean + duplicates, clean)
    assert id_counts_by_stage[:3] == [
        Counter(row[0] for row in rows) for rows in expected_by_stage
    ]
    assert (
        sum(
            count for doc_id, count in id_counts_by_stage[3].items() if doc_id % 5 == 0
        ),
        id_counts_by_stage[3].total(),
    ) == (25, 100)
    assert id_counts_by_stage[4] == id_counts_by_stage[3]


def test_each_stage_handles_edge_case_rows_and_column_name_collisions(spark, frame):
    long_text = generate_text(0, 20_000, LETTERS)
    rows = [
        *((n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
        *[(None, long_text, "en", None, None)] * 9,
    ]
    docs = frame(
        f"{DOCUMENT_SCHEMA}, n_tokens string, position string, score string",
        [(*row, *"xyz") for row in rows],
    )
    results = {
        name: stage(spark, docs, "unused").toArrow() for name, stage in PIPELINE_STAGES
    }
    packed = results.pop("packing")
    assert len(packed["example_id"].unique()) == len(rows)
    assert [len(table) for table in results.values()] == [
        9,
        9,
        len(EDGE_CASE_TEXTS) + 1,
        len(rows),
    ]
    assert all(table.column_names == list(COLUMNS) for table in results.values())


def test_empty_corpus_produces_no_sequences(spark, frame, tmp_path):
    frame(DOCUMENT_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_rows(run(spark, str(tmp_path))) == []
