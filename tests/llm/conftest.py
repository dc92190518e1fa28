"""Fixtures for the corpus tests. `TOKENIZER_DIR` points to the directory containing the tokenizer files."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from wharfline.llm.tokenizer import get_tokenizer_path


@pytest.fixture(scope="session")
def sample_documents(sample_tables):
    return pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def plain_encoder():
    """Return a factory that takes a tokenizer name and builds a function that encodes a full text in one call."""

    def load_encoder(name):
        tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
        tokenizer.encode_special_tokens = True
        return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

    return load_encoder
