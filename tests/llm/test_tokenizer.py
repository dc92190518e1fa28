"""Tests that encoding with a per-word cache produces the same token IDs as encoding the full text."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import id_list
from wharfline.llm import tokenizer
from wharfline.llm.tokenizer import CachingEncoder, get_tokenizer_path

TEXT_FRAGMENTS = [
    *"   \n\n\t\r\x0b\x1c\0aZé7'.<Σİ語😀\x85\xa0\u0301\u1680\u2003\u2028\u3000\ufeff",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_reference_on_random_texts(
    plain_encoder, monkeypatch, name
):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_BYTES", 250_000)
    encoder = CachingEncoder(Path(get_tokenizer_path(name)).read_text())
    reference_encode = plain_encoder(name)
    rng = random.Random(0)
    for _ in range(4):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25)))
            for _ in range(1500)
        ]
        encoded = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert list(map(id_list, encoded.to_pylist())) == list(
            map(reference_encode, texts)
        )
    assert encoder.encode(pa.array(["", ""])).to_pylist() == [b"", b""]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    base_config = json.loads(Path(get_tokenizer_path("byte_bpe_50k.json")).read_text())
    tokenizer_json = json.dumps(
        base_config | {"normalizer": {"type": "Prepend", "prepend": ">"}}
    )
    ids = CachingEncoder(tokenizer_json).encode(pa.array(["one two three"]))[0].as_py()
    assert (
        id_list(ids) == Tokenizer.from_str(tokenizer_json).encode("one two three").ids
    )
