"""Test phrase counts and collocations against a brute-force reference implementation."""

import random
import re
from collections import Counter

import pytest

from starmill.llm import jobs
from starmill.llm.collocations import get_top_phrases, mine_collocations
from starmill.llm.phrase_counts import PhraseCounts, count_phrases
from starmill.llm.rabin_karp import TextBlock, iter_text_blocks
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_rows, create_df

DOCS_SCHEMA = "lang string, text string"


def reference_phrase_counts(rows, max_words=4):
    """Count n-grams per language, representing each n-gram as a tuple of words."""
    counts = Counter()
    for lang, text in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowercased):
            words = re.findall(r"[^\x20\x09]+", segment)
            for n in range(1, max_words + 1):
                ngrams = zip(*(words[offset:] for offset in range(n)))
                counts.update(
                    ("und" if lang is None else lang, ngram) for ngram in ngrams
                )
    return counts


def reference_collocations(rows, min_count, top_k):
    counts = reference_phrase_counts(rows)
    totals = Counter()
    subsumed = set()
    by_lang = {}
    for (lang, words), count in counts.items():
        totals[lang] += count * (len(words) == 1)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    for (lang, words), count in candidates.items():
        spans = [
            (k, k + n) for n in range(2, len(words)) for k in range(len(words) - n + 1)
        ]
        subphrases = [(lang, words[start:end]) for start, end in spans]
        subsumed.update(key for key in subphrases if 100 * count >= 80 * counts[key])
    for lang, words in candidates.keys() - subsumed:
        count = counts[lang, words]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        weakest_split = min(splits, key=lambda split: 2_000_000 * count // sum(split))
        row = (
            " ".join(words),
            count,
            *weakest_split,
            totals[lang],
            2_000_000 * count // sum(weakest_split),
        )
        by_lang.setdefault(lang, []).append(row)
    for lang, scored_rows in by_lang.items():
        scored_rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row) for rank, row in enumerate(scored_rows[:top_k], 1)
        )


def _generate_repetitive_texts(n_texts):
    """Generate texts from a small vocabulary so that phrases repeat and scores tie."""
    rng = random.Random(1)
    words = [
        "a",
        "B",
        "b",
        "é",
        "É",
        "\uff5e",
        "\U0001f3ac",
        "x\xa0y",
        "new york city",
        "it's",
    ]
    separators = [" "] * 12 + [
        "\t",
        "  ",
        ". ",
        ",",
        ";",
        ":",
        "!",
        "?",
        "\n",
        "\v",
        "\f",
        "\r",
    ]
    for _ in range(n_texts):
        text = "".join(
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randrange(150))
        )
        yield rng.choice(["en", "en", "und", "", None]), text


def test_phrase_fingerprints_are_position_independent():
    def trigram_fingerprints(lang, text):
        return list(TextBlock.of_text(lang, text).fingerprints(3))[2][1].tolist()

    first, _, _, repeated, *_, reverse = trigram_fingerprints("en", b"a b c a b c b a")
    assert first == repeated != reverse
    assert (
        trigram_fingerprints("en", b"z\na  b c\nq r")
        == [first]
        != trigram_fingerprints("de", b"a b c")
    )


def test_text_without_phrase_delimiters_is_split_into_bounded_blocks():
    blocks = list(iter_text_blocks([("en", b"word " * 10_000)], 1000, 4))
    assert max(len(block.words) for block in blocks) <= 205
    assert sum(len(list(block.fingerprints(4))[3][0]) for block in blocks) == 9997


@pytest.mark.parametrize("key_bits", [32, 2], ids=["whole keys", "colliding keys"])
def test_counts_match_reference_with_small_blocks(spark, key_bits):
    rows = list(_generate_repetitive_texts(60))
    result = count_phrases(
        create_df(spark, rows, DOCS_SCHEMA), 4, 3, block_bytes=400, key_bits=key_bits
    )
    counts = reference_phrase_counts(rows).items()
    expected = [
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in counts
        if count >= 3
    ]
    assert_rows(result.phrases, expected)


def test_handles_edge_cases_ties_and_conflicting_columns(spark, no_broadcasts):
    rows = [
        *_generate_repetitive_texts(200),
        *(("xx", text) for text in EDGE_CASE_TEXTS),
        *[("fr", "Mot à mot")] * 4,
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCS_SCHEMA),
        "phrase",
        "rank",
        "a",
        "score",
        "bin",
        "doc_id",
    )
    assert_rows(
        mine_collocations(docs, 150, min_count=4), reference_collocations(rows, 4, 150)
    )


def test_drops_subphrases_at_exactly_80_percent_without_precision_loss(spark):
    scale = 10**18
    counts = {"a": 9, "b": 9, "c": 9, "a b": 5, "b c": 5, "a b c": 4}
    rows = [
        ("en", phrase, len(phrase.split()), count * scale + (phrase == "b c"))
        for phrase, count in counts.items()
    ]
    phrases = create_df(
        spark, rows, "lang string, phrase string, n_words int, count bigint"
    )
    totals = create_df(spark, [("en", 7)], "lang string, n bigint")
    expected = [
        ("en", 1, "a b c", 4 * scale, 9 * scale, 5 * scale + 1, 7, 571_428),
        ("en", 2, "b c", 5 * scale + 1, 9 * scale, 9 * scale, 7, 555_555),
    ]
    assert_rows(get_top_phrases(PhraseCounts(phrases, totals)), expected)


def test_job_matches_reference_on_sample_documents(spark, larger_dir):
    rows = (
        spark.read.parquet(f"{larger_dir}/documents.parquet")
        .select("lang", "text")
        .collect()
    )
    result = jobs.phrase_collocations(spark, larger_dir)
    assert {
        dtype for name, dtype in result.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
    expected = list(reference_collocations(rows, 30, 2000))
    assert expected
    assert_rows(result, expected)
