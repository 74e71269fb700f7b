"""Tests that a 32 MB text is processed in full within one Python worker's memory limit."""

import multiprocessing
import re
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import numpy as np

from starmill.llm import quality
from starmill.llm.fingerprints import parse_levels
from starmill.llm.hashing import stretches
from starmill.llm.parity import Similarity, Sketcher
from tests.llm.samples import prose

N_WORDS = 4_000_003
WORKER_MEGABYTES = 500


def _generate_long_text(n_words=N_WORDS):
    """Generate distinct seven-digit words so that any slice has a known shingle count."""
    words = np.full((n_words, 8), ord(" "), np.uint8)
    for position in range(7):
        words[:, position] = (
            ord("0") + np.arange(n_words, dtype=np.int32) // 10**position % 10
        )
    return words.tobytes()


def _measure_peak_kilobytes(work):
    return work(), int(
        re.search(r"VmHWM:\s*(\d+)", Path("/proc/self/status").read_text())[1]
    )


def _run_in_worker(work):
    """Run ``work`` in a subprocess, assert that it fits in worker memory and return its result."""
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        result, peak_kb = pool.submit(_measure_peak_kilobytes, work).result()
    assert peak_kb < WORKER_MEGABYTES * 1024
    return result


def _extract_long_text_features():
    return quality.text_features(_generate_long_text())


def _sum_hashes_by_level(**options):
    data = np.frombuffer(_generate_long_text(), np.uint8)
    return [
        hashes.sum()
        for _, hashes, _ in parse_levels(data, np.array([0, len(data)]), **options)
    ]


def _is_near_duplicate_of_prefix(n_words=N_WORDS, missing=0):
    """Return whether a text matches the prefix holding 85% of its shingles minus ``missing``."""
    pair = [
        _generate_long_text(n_words),
        _generate_long_text((n_words - 3) * 85 // 100 + 3 - missing),
    ]
    return not Sketcher(Similarity(4, 0.85)).link(pair, np.arange(2), 2).any()


def test_chunking_preserves_word_boundaries():
    text = f"{prose(1, 200)}\n{'a' * 500}\t{prose(2, 200)}".encode()
    chunks = list(stretches(text, 64))
    assert len(chunks) > 20 and b"".join(chunks) == text
    assert [word for chunk in chunks for word in chunk.split()] == text.split()


def test_chunked_quality_features_match_unchunked(monkeypatch):
    monkeypatch.setattr(quality, "stretches", lambda content: [content])
    monkeypatch.setattr(quality, "_BYTES_AT_ONCE", 2**30)
    assert all(
        map(
            np.array_equal,
            _run_in_worker(_extract_long_text_features),
            _extract_long_text_features(),
        )
    )


def test_windowed_parse_matches_single_window_parse():
    assert _run_in_worker(_sum_hashes_by_level) == _sum_hashes_by_level(window=2**30)


def test_pair_comparison_is_exact_at_threshold():
    assert _run_in_worker(_is_near_duplicate_of_prefix)
    assert not _is_near_duplicate_of_prefix(400_003, missing=1)
