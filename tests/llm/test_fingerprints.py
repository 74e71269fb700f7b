"""Test that parsing is locally consistent and that fingerprints estimate text similarity."""

from itertools import groupby, pairwise

import numpy as np
import pytest

from starmill.llm import jobs
from starmill.llm.fingerprints import (
    SIGNATURES,
    fingerprint_documents,
    estimate_similarity,
    parse_levels,
)
from starmill.llm.successors import with_next_row
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    assert_only_adds_columns,
    documents,
    prose,
    sha256,
)
from tests.support import assert_rows, create_df, largest_partition_share


def _phrase_hashes_by_level(*texts, **options):
    """Parse ``texts`` as one batch and return the last text's phrase hashes at each level."""
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    offsets = np.cumsum([0, *map(len, encoded)])
    parsed = parse_levels(data, offsets, **options)
    levels = (
        hashes[text_indices == len(texts) - 1] for text_indices, hashes, _ in parsed
    )
    return [hashes.tolist() for hashes in levels if len(hashes)]


@pytest.mark.parametrize("shift", [1, 2, 3, 7, 500])
def test_interior_phrases_are_preserved_at_any_offset(shift):
    passage = prose(1, 1500)
    embedded_levels = _phrase_hashes_by_level(
        prose(2, 200)[:shift] + passage + prose(3, 50)
    )
    for standalone, embedded in zip(_phrase_hashes_by_level(passage), embedded_levels):
        assert str(standalone[8:-4])[1:-1] in str(embedded)


def test_levels_shrink_by_at_least_half_and_are_independent_of_other_texts():
    text = prose(1, 1500) + "a" * 999 + "ab" * 999
    levels = _phrase_hashes_by_level(text)
    assert all(2 * len(upper) <= len(lower) for lower, upper in zip(levels, levels[1:]))
    assert len(levels[-1]) == 1
    assert (
        _phrase_hashes_by_level("", text[0], prose(2, 9000), text[:1], text) == levels
    )


@pytest.mark.parametrize("window", [1, 50, 333])
def test_parsing_is_independent_of_window_size(window):
    texts = [
        "x",
        prose(2, 90),
        "",
        "ab",
        prose(1, 900) + "a" * 999 + "ab" * 999 + prose(3, 99),
    ]
    for count in (2, len(texts)):
        assert _phrase_hashes_by_level(
            *texts[:count], window=window
        ) == _phrase_hashes_by_level(*texts[:count])


def _mix_hash(value):
    for multiplier in (0x7F4A7C15, 0x1CE4E5B9):
        value = (value ^ value >> 16) * multiplier % 2**32
    return value ^ value >> 16


def _deterministic_coin_toss(labels):
    """Encode the index and value of each label's lowest bit that differs from the previous label."""
    bits = [0] + [f"{a ^ b:032b}"[::-1].index("1") for a, b in pairwise(labels)]
    return [2 * bit + (label >> bit & 1) for label, bit in zip(labels, bits)]


def _reference_fingerprint(text):
    """Fingerprint a text one symbol at a time. Each level is a list of (hash, byte length) pairs."""
    level, seen, root = [(byte, 1) for byte in text.encode()], set(), 0
    while level:
        runs = [
            (phrase_hash, [size for _, size in run])
            for phrase_hash, run in groupby(level, lambda x: x[0])
        ]
        symbols = labels = [
            (phrase_hash + len(sizes) * 0x2C1B3C6D) % 2**32
            for phrase_hash, sizes in runs
        ]
        for _ in range(4):
            labels = _deterministic_coin_toss(labels)
        minima = [
            k
            for k in range(2, len(labels) - 1)
            if labels[k - 1] > labels[k] < labels[k + 1]
        ]
        level = []
        for start, end in pairwise([0, *minima, len(labels)]):
            position_encoded = (
                (symbol + k * 0x297A2D39) % 2**32
                for k, symbol in enumerate(symbols[start:end])
            )
            size = sum(sum(sizes) for _, sizes in runs[start:end])
            level.append((sum(map(_mix_hash, position_encoded)) % 2**32, size))
        seen.update(phrase_hash for phrase_hash, size in level if size >= 8)
        if len(level) == 1:
            root, _ = level.pop()
    return "".join(
        f"{phrase_hash:08x}"
        for phrase_hash in [root, *sorted(seen | {root})[:SIGNATURES]]
    )


def _reference_similarity(*fingerprints):
    left, right = (
        {fingerprint[k : k + 8] for k in range(8, len(fingerprint), 8)}
        for fingerprint in fingerprints
    )
    sample = sorted(left | right)[:SIGNATURES]
    return len(left & right & set(sample)) / len(sample)


def test_similarity_approximates_jaccard_index(spark):
    words = prose(1, 2000).split()
    overlap_sizes = [2000, 1800, 1000, 0]
    rows = [
        (n, " ".join([prose(n + 5, 2000 - n), *words[:n]]).strip())
        for n in overlap_sizes
    ]
    fingerprints = dict(
        fingerprint_documents(documents(spark, rows)).drop("text").collect()
    )
    pairs = create_df(
        spark,
        [(fingerprints[2000], fingerprints.get(n)) for n in [*overlap_sizes, None]],
        "a string, b string",
    )
    *similarities, null_similarity = [
        value for (value,) in pairs.select(estimate_similarity("a", "b")).collect()
    ]
    assert similarities == pytest.approx(
        [n / (4000 - n) for n in overlap_sizes], abs=0.15
    )
    assert similarities[0] == 1 and null_similarity is None


def test_job_matches_reference_on_edge_cases(spark, odd_corpus):
    rows = [(doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode()))
    next_texts = [text for _, text in rows[1:] + rows[:1]]
    edits = [
        text[: len(text) - len(text) // 2] + next_text[: len(text) // 2]
        for (_, text), next_text in zip(rows, next_texts)
    ]
    fingerprints = {
        text: _reference_fingerprint(text) for text in {*next_texts, *edits}
    }
    assert len(set(fingerprints.values())) == len(fingerprints)
    expected = [
        (
            doc_id,
            len(text),
            sha256(edit.encode()),
            fingerprints[text],
            fingerprints[edit],
        )
        + (
            _reference_similarity(fingerprints[text], fingerprints[edit]),
            _reference_similarity(fingerprints[text], fingerprints[next_text]),
        )
        for (doc_id, text), edit, next_text in zip(rows, edits, next_texts)
    ]
    assert_rows(jobs.fingerprint_likeness(spark, odd_corpus), expected)


@pytest.mark.parametrize("count", [0, 1, 2000])
def test_with_next_row_pairs_successors_without_partition_skew(
    spark, many_tasks, count
):
    keys = [i**3 for i in range(count)]
    pairs = with_next_row(create_df(spark, zip(keys[::-1]), "key bigint"), "key")
    assert_rows(
        pairs.selectExpr("row.key AS a", "next.key AS b"),
        zip(keys, keys[1:] + keys[:1]),
    )
    assert count < 2000 or largest_partition_share(pairs) < 0.35


def test_handles_conflicting_columns_and_empty_input(spark):
    assert_only_adds_columns(spark, fingerprint_documents, ["fingerprint"])
