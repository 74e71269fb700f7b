"""Tests for substring deduplication against a brute-force sliding-window reference."""

import json
import random
import re
from collections import Counter

from starmill.llm import jobs
from starmill.llm.spill import Workspace
from starmill.llm.suffix_dedup import find_repeats, remove_repeats
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    assert_only_adds_columns,
    documents,
    edited,
    prose,
    read_sample_rows,
    sha256,
)
from tests.support import assert_rows, measuring


def brute_force_spans(rows, window):
    """Yield (id, encoded text, repeated spans, non-repeated segments) for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def iter_windows(data):
        return (data[start : start + window] for start in range(len(data) - window + 1))

    counts = Counter(ngram for _, data in texts for ngram in iter_windows(data))
    for doc_id, data in texts:
        mask = bytearray(len(data))
        for start, ngram in enumerate(iter_windows(data)):
            if counts[ngram] > 1:
                mask[start : start + window] = b"\1" * window
        spans = [run.span() for run in re.finditer(b"\1+", mask)]
        yield doc_id, data, spans, [
            data[slice(*run.span())] for run in re.finditer(b"\0+", mask)
        ]


def _assert_spans(spark, rows, window, **options):
    result_rows = find_repeats(documents(spark, rows), window, **options).collect()
    actual = [(row.doc_id, list(map(tuple, row.repeated_spans))) for row in result_rows]
    assert_rows(
        actual,
        [(doc_id, spans) for doc_id, _, spans, _ in brute_force_spans(rows, window)],
    )


def test_job_matches_reference_on_edge_case_and_sample_documents(
    spark, sample_dir, tmp_path
):
    passage = prose(20, 100).encode("ascii", "ignore").decode()
    edge_cases = [
        f"<{passage[:200]}>",
        f"[{passage[:200]}]",
        f"({passage[300:499]})",
        passage[300:499],
    ]
    edge_cases += [passage[210:290], passage[290:410], "b" * 200, "c" * 201]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *read_sample_rows(sample_dir),
        *enumerate(edge_cases, 1000),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (
            doc_id,
            len(data),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(b"".join(unique_segments)),
        )
        for doc_id, data, spans, unique_segments in brute_force_spans(rows, 200)
    ]
    assert_rows(jobs.repeated_passages(spark, str(tmp_path)), expected)


def test_short_windows_and_small_alphabet_with_disk_spill(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(300))))
        for doc_id in range(60)
    ]
    _assert_spans(
        spark, rows, 16, space=Workspace(str(tmp_path), 256, block=500, page=1000)
    )


def test_frequent_passage_is_split_across_shards(spark, no_broadcasts):
    passage = prose(0, 40)
    rows = [
        (i, f"{prose(i, 12)} {passage} {prose(-i - 0.5, 12)}") for i in range(1, 200)
    ]
    _assert_spans(
        spark, [*rows, (0, passage[:90]), (200, passage[70:])], 60, shard_bytes=12_000
    )


def _count_digest_join_rows(event_log):
    """Return each digest join's output row count, using an event log's plans and task metrics."""
    events = list(map(json.loads, event_log.read_bytes().splitlines()))
    nodes = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    accumulator_ids = set()
    for node in nodes:
        nodes += node["children"]
        if "Join" in node["nodeName"] and "digest" in node["simpleString"]:
            row_metrics = (
                metric
                for metric in node["metrics"]
                if metric["name"] == "number of output rows"
            )
            accumulator_ids.update(metric["accumulatorId"] for metric in row_metrics)
    row_counts = Counter()
    for event in events:
        if event["Event"] == "SparkListenerTaskEnd":
            updates = (
                acc
                for acc in event["Task Info"]["Accumulables"]
                if acc["ID"] in accumulator_ids
            )
            row_counts.update({acc["ID"]: int(acc["Update"]) for acc in updates})
    return row_counts.values()


def test_near_duplicates_do_not_cause_per_chunk_join_fanout(
    spark, no_broadcasts, tmp_path
):
    base_text = prose(1, 150)
    rows = [
        (doc_id, edited(base_text, doc_id % 150, doc_id * 7 % 149))
        for doc_id in range(400)
    ]
    with measuring(spark, tmp_path / "log"):
        _assert_spans(spark, rows, 60, shard_bytes=40_000)
    assert max(_count_digest_join_rows(tmp_path / "log" / "events")) <= 2 * len(rows)


def test_duplicate_chunk_ranges_are_not_replicated(spark, tmp_path):
    passage = prose(0, 40)
    rows = [(doc_id, f"{prose(doc_id, 12)} {passage}") for doc_id in range(1, 300)]
    with measuring(spark, tmp_path / "log"):
        _assert_spans(spark, rows, 60)
    assert (tmp_path / "log" / "events").read_text().count("replicaterows") == 0


def test_removal_respects_utf8_boundaries_and_updates_length(spark):
    # Each pair of multibyte characters shares the bytes next to the passage but differs elsewhere.
    rows = [
        (1, f"aé{prose(1, 9)}é!"),
        (2, f"bĩ{prose(1, 9)}è?"),
        (3, f"日{prose(2, 9)}\U0001f3ac."),
        (4, f"痥{prose(2, 9)}\U0001f3ad"),
        (5, f"日本{prose(3, 9)}\U0001f3ac{prose(3, 9)}é"),
        (6, None),
        (7, " "),
        *[(8, prose(4, 9))] * 2,
    ]
    cleaned_df = remove_repeats(
        documents(spark, rows).selectExpr("*", "-1L AS n_chars"), window=20
    )
    expected = [(1, "a!", 2), (2, "b?", 2), (3, ".", 1), (5, "日é", 2)]
    assert_rows(cleaned_df, [*expected, (6, None, -1), (7, " ", -1)])


def test_conflicting_columns_and_empty_input(spark):
    assert_only_adds_columns(spark, find_repeats, ["repeated_spans"])
