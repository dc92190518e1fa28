"""Tests that a Python worker's peak and retained memory stay low relative to batch size. All texts are synthetic."""

import re
import tracemalloc
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import numpy as np
import pyarrow as pa

from tests.llm.support import EDGE_CASE_TEXTS, id_list, generate_text
from wharfline.llm.shingles import shingle_sets
from wharfline.llm.tokenizer import CachingEncoder, get_tokenizer_path

TOKENIZER = "word_bpe_49k.json"


def make_full_batch():
    return pa.array([generate_text(seed, 400) for seed in range(30)] * 100)


def make_encoder():
    return CachingEncoder(Path(get_tokenizer_path(TOKENIZER)).read_text())


def measure_peak_bytes(func, *args):
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def get_resident_bytes():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        << 10
    )


def bytes_kept_after_encoding():
    texts, encoder = make_full_batch(), make_encoder()
    rss_before = get_resident_bytes()
    encoder.encode(texts)
    return get_resident_bytes() - rss_before


def test_shingling_peak_memory_is_below_twice_batch_size():
    texts = make_full_batch()
    assert measure_peak_bytes(shingle_sets, texts, 5) < 2 * texts.nbytes


def test_encoding_peak_memory_is_below_batch_size():
    texts = make_full_batch()
    assert measure_peak_bytes(make_encoder().encode, texts) < texts.nbytes


def test_worker_releases_memory_after_encoding():
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        assert (
            pool.submit(bytes_kept_after_encoding).result()
            < 4 * make_full_batch().nbytes
        )


def test_large_batch_results_match_per_text_results(plain_encoder):
    edge_cases = [text or "" for text in EDGE_CASE_TEXTS]
    long_text = f"{generate_text(0, 100)} " * 900
    texts = [
        "",
        long_text,
        "",
        long_text,
        *edge_cases,
        *[generate_text(seed, 400) for seed in range(5)] * 50,
        *edge_cases,
    ]
    encoder = make_encoder()
    reference_encode = plain_encoder(TOKENIZER)
    expected_ids = {text: reference_encode(text) for text in set(texts)}
    assert list(map(id_list, encoder.encode(pa.array(texts)).to_pylist())) == [
        expected_ids[text] for text in texts
    ]
    assert len(encoder.encode(pa.array([], pa.string()))) == 0
    for text, hashes in zip(texts, shingle_sets(pa.array(texts), 5), strict=True):
        assert np.array_equal(hashes, shingle_sets(pa.array([text]), 5)[0])
