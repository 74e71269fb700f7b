"""Tests that the parity-sketch join finds the same groups as brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from starmill.llm import jobs, jobs_sql
from starmill.llm.components import connected_components
from starmill.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from starmill.llm.parity import Similarity, Sketcher, build_bit_sketch
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    assert_only_adds_columns,
    documents,
    edited,
    prose,
    read_sample_rows,
)
from tests.support import assert_matches_sql, assert_rows, create_df, measuring


def _shingles(text, n):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[k : k + n]) for k in range(max(len(words) - n + 1, 1)) if words}


def brute_force_components(rows, similarity):
    """Return each row's ID, shingle count and component ID by comparing all pairs."""
    shingle_sets = [_shingles(text, similarity.words) for _, text in rows]
    groups, threshold = list(range(len(rows))), Fraction(str(similarity.threshold))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    memberships = [
        (doc_id, group)
        for (doc_id, _), group in zip(rows, groups)
        if doc_id is not None
    ]
    min_id_by_group = {
        group: doc_id for doc_id, group in sorted(memberships, reverse=True)
    }
    return [
        (row[0], len(shingles), min_id_by_group.get(group))
        for row, shingles, group in zip(rows, shingle_sets, groups)
    ]


def _assert_groups(spark, rows, similarity, **options):
    grouped_df = near_duplicate_groups(documents(spark, rows), similarity, **options)
    assert_rows(grouped_df.drop("text"), brute_force_components(rows, similarity))


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.85, 1.0])
def test_sets_at_threshold_share_minimum_number_of_join_keys(threshold):
    rng = np.random.default_rng(1)
    sketcher = Sketcher(Similarity(1, threshold))
    for union_size in [*range(1, 80)] * 20 + [*range(80, 3000, 7)]:
        diff_size = int(union_size * (1 - Fraction(str(threshold))))
        hashes = rng.integers(0, 2**64, union_size, np.uint64)
        offset = rng.integers(diff_size + 1)
        pair = np.sort(hashes[offset:]), np.sort(
            hashes[: union_size - diff_size + offset]
        )
        differing_bits = build_bit_sketch(pair[0], 128) ^ build_bit_sketch(pair[1], 128)
        assert np.bitwise_count(differing_bits).sum() <= diff_size
        assert any(
            len(np.intersect1d(left_keys, right_keys))
            >= max(left_min_shared, right_min_shared)
            for left_keys, left_min_shared in sketcher.join_keys(pair[0])
            for right_keys, right_min_shared in sketcher.join_keys(pair[1])
        )


def test_join_keys_are_uniformly_distributed():
    sketcher = Sketcher(Similarity())
    keys, _ = next(sketcher.join_keys(sketcher.shingle_hashes(prose(1, 5000).encode())))
    assert np.unique_counts(keys >> 61).counts.max() < len(keys) / 6


def test_handles_edge_cases_threshold_ties_and_transitive_matches(spark):
    words = [f"w{i}" for i in range(400)]
    # 17/20 shared shingles is exactly the 0.85 threshold; 16/19 is just below it.
    word_slices = [words[:23], words[:20], words[30:52], words[30:49]]
    word_slices += [words[start : start + 60] for start in range(100, 340, 4)]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((900 - i, " ".join(word_slice)) for i, word_slice in enumerate(word_slices)),
    ]
    _assert_groups(spark, rows, Similarity(4, 0.85))


def test_large_groups_stay_connected_across_small_tiles(spark, no_broadcasts):
    rng, base_text = random.Random(1), prose(1, 150)
    texts = [
        edited(base_text, *rng.sample(range(150), rng.choice([2, 3, 3, 4])))
        for _ in range(200)
    ]
    texts += [base_text] * 100 + [
        f"{base_text} {prose(seed, 30)}" for seed in range(2, 30)
    ]
    rng.shuffle(texts)
    _assert_groups(
        spark, list(enumerate(texts)), Similarity(5, 0.8), tile_shingles=10_000
    )


def _generate_templated_pages(count):
    """Generate pages from a template with 20 four-value slots, so most pairs are ~50% similar."""
    rng = random.Random(count)
    return [
        " ".join(
            f"w{position}x{rng.randrange(4) * (position % 10 == 5)}"
            for position in range(203)
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize("tile_shingles", [2_000, 250_000])
def test_finds_pairs_at_threshold_among_templated_pages(spark, tile_shingles):
    pages = _generate_templated_pages(400)
    # 170/200 shared shingles is exactly the 0.85 threshold; 169/200 is just below it.
    pages += [" ".join(page.split()[30 + i % 2 :]) for i, page in enumerate(pages[:40])]
    _assert_groups(
        spark, list(enumerate(pages)), Similarity(4, 0.85), tile_shingles=tile_shingles
    )


def test_shuffle_size_scales_linearly_with_templated_pages(
    spark, no_broadcasts, tmp_path
):
    shuffled_bytes = []
    for count in (1000, 2000):
        docs_df = documents(spark, enumerate(_generate_templated_pages(count)))
        with measuring(spark, tmp_path / str(count)) as metrics:
            near_duplicate_groups(docs_df, Similarity(4, 0.85)).drop("text").collect()
        shuffled_bytes.append(metrics["shuffled_bytes"])
    assert shuffled_bytes[1] <= 2.5 * shuffled_bytes[0]


def test_job_matches_brute_force(spark, sample_dir):
    expected = brute_force_components(read_sample_rows(sample_dir), Similarity(4, 0.85))
    assert_rows(jobs.jaccard_components(spark, sample_dir), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    text, other_text = prose(1, 100), prose(2, 100)
    expected = [
        (3, edited(text, 50)),
        (3, other_text),
        (None, prose(3, 9)),
        (8, None),
        (8, None),
        (9, " "),
    ]
    duplicates = [
        expected[0],
        expected[2],
        (5, text),
        (None, text),
        (4, other_text.replace(" ", "\n")),
    ]
    assert_rows(drop_near_duplicates(documents(spark, duplicates + expected)), expected)


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(200, 500)),
        (950, 950),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 200) for n in [*range(201, 500), 900]
    ]
    assert_rows(
        connected_components(create_df(spark, edges, "a bigint, b bigint")), expected
    )


def test_job_matches_sql(spark, larger_dir):
    components_df = jobs.jaccard_components(spark, larger_dir)
    assert_matches_sql(components_df, larger_dir, jobs_sql.JACCARD_COMPONENTS)


def test_handles_conflicting_columns_and_empty_input(spark):
    assert_only_adds_columns(
        spark, near_duplicate_groups, ["n_shingles", "component_id"]
    )
