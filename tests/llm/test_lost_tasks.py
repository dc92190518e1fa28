"""Test that the corpus operators return the same results when a task fails partway through and is retried."""

import pytest
from pyspark import TaskContext

from tests.llm.support import TEXT_SCHEMA, edited, generate_text
from tests.support import assert_rows_equal
from wharfline.llm.jaccard import jaccard_join
from wharfline.llm.packing import explode_segments, pack_sequences
from wharfline.llm.token_files import read_token_files, write_token_files
from wharfline.llm.tokenizer import get_tokenizer_path


@pytest.fixture
def docs(frame):
    return frame(
        TEXT_SCHEMA,
        [
            (doc_id, edited(generate_text(doc_id % 10, 100), doc_id, 1))
            for doc_id in range(60)
        ],
    ).coalesce(3)


@pytest.fixture
def unreliable_docs(docs):
    """Return the rows of `docs`, failing each partition's first task attempt after it has emitted them."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failing on purpose")

    return docs.mapInArrow(fail_once, TEXT_SCHEMA)


def test_components_are_complete_after_task_retry(unreliable_docs):
    members = jaccard_join(unreliable_docs, block_bytes=3000).members
    assert_rows_equal(
        members.select("doc_id", "component_id"),
        [(doc_id, doc_id % 10) for doc_id in range(60)],
    )


def test_sequences_and_token_files_contain_each_document_exactly_once(
    spark, docs, unreliable_docs, tmp_path
):
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    expected = explode_segments(pack_sequences(docs, tokenizer_path, 2)).toArrow()
    assert_rows_equal(
        explode_segments(pack_sequences(unreliable_docs, tokenizer_path, 2)), expected
    )
    write_token_files(unreliable_docs, str(tmp_path), tokenizer_path, 2)
    assert_rows_equal(
        read_token_files(spark, str(tmp_path)).select("doc_id", "ids"),
        expected.select(["doc_id", "ids"]),
    )
