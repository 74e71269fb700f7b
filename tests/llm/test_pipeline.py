"""Tests that each corpus pipeline stage removes exactly the content it targets."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starmill.storage.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    edited,
    prose,
    with_conflicting_columns,
)
from tests.support import SimulatedCrash, get_file_mtimes, create_df, stopping_at

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def _write_data_dir(spark, data_dir, docs_df, labels):
    docs_df.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, labels, LABELS_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_removes_bad_content_and_packs_all_clean_text(spark, tmp_path, tokenizer_dir):
    clean = {doc_id: prose(doc_id, 120) for doc_id in range(60)}
    # Synthetic low-quality and toxic documents; "grumph" is a placeholder for a toxic word.
    low_quality = {
        doc_id: prose(doc_id, 120).upper().replace(" ", "!! ")
        for doc_id in range(100, 130)
    }
    toxic = {
        doc_id: f"grumph {prose(doc_id, 120)} grumph grumph"
        for doc_id in range(200, 230)
    }
    duplicates = {300: clean[1], 301: edited(clean[2], 60)}
    passage = prose(999, 55)
    overlapping = {
        400: f"{prose(400, 60)}1{passage}2",
        401: f"3{passage}4{prose(401, 60)}",
    }
    docs_df = documents(
        spark, (clean | low_quality | toxic | duplicates | overlapping).items()
    )
    labelled_ids = [doc_id for doc_id in clean | low_quality | toxic if doc_id % 5]
    labels = [
        (doc_id, int(doc_id not in low_quality), int(doc_id in toxic))
        for doc_id in labelled_ids
    ]
    sequences_df = corpus_pipeline.run(
        spark, _write_data_dir(spark, tmp_path, docs_df, labels)
    )

    tokens_by_doc = {}
    for sequence in sequences_df.orderBy("start").collect():
        tokens_by_doc.setdefault(sequence.doc_id, []).extend(
            np.frombuffer(sequence.tokens, "<u4").tolist()
        )
    assert {token_ids.pop() for token_ids in tokens_by_doc.values()} == {1}
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    trimmed = {400: f"{prose(400, 60)}12", 401: f"34{prose(401, 60)}"}
    assert {
        doc_id: tokenizer.decode(token_ids)
        for doc_id, token_ids in tokens_by_doc.items()
    } == clean | trimmed


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd rows", "no rows"])
def test_filter_stages_preserve_input_schema(spark, tmp_path, rows):
    docs_df = with_conflicting_columns(
        documents(spark, rows), "keep", "component_id", "repeated_spans"
    )
    docs_df = docs_df.selectExpr("*", "string(NULL) AS lang", "bigint(NULL) AS n_chars")
    data_dir = _write_data_dir(spark, tmp_path, docs_df, [])
    counts = []
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        filtered_df = materialize(stage(spark, docs_df, data_dir), name)
        assert filtered_df.dtypes == docs_df.dtypes
        docs_df = filtered_df
        counts.append(docs_df.count())
    assert counts == ([29, 23, 20] if rows else [0, 0, 0])
    assert pack(spark, docs_df, data_dir).filter("start = 0").count() == counts[-1]


def test_resumed_run_skips_completed_stages(spark, tmp_path, monkeypatch):
    rows = [(1, prose(1, 80)), (2, prose(1, 80)), (3, prose(3, 80))]
    data_dir = _write_data_dir(spark, tmp_path, documents(spark, rows), [])
    output_dir = tmp_path / "output"
    with stopping_at(monkeypatch, "suffix_array_dedup"), pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, data_dir, str(output_dir))
    mtimes_before_resume = get_file_mtimes(output_dir)

    def fail_if_called(*_):
        pytest.fail("a finished stage ran again")

    stages = corpus_pipeline.STAGES
    patched_stages = [(name, fail_if_called) for name, _ in stages[:2]] + stages[2:]
    monkeypatch.setattr(corpus_pipeline, "STAGES", patched_stages)
    sequences_df = corpus_pipeline.run(spark, data_dir, str(output_dir))
    assert {sequence.doc_id for sequence in sequences_df.collect()} == {1, 3}
    assert mtimes_before_resume.items() <= get_file_mtimes(output_dir).items()


def test_quality_stage_filters_edge_case_rows_by_text(spark, tmp_path):
    clean = [(doc_id, prose(doc_id, 80)) for doc_id in range(100, 140)]
    # Synthetic low-quality documents.
    low_quality = [
        (doc_id, prose(doc_id, 80).upper().replace(" ", "!! "))
        for doc_id in range(200, 240)
    ]
    labels = [(doc_id, int(doc_id < 200), 0) for doc_id, _ in clean + low_quality] + [
        (None, 0, 0),
        (40, None, 0),
    ]
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            *clean,
            *low_quality,
            (None, low_quality[0][1]),
            low_quality[1],
        ],
    )
    data_dir = _write_data_dir(spark, tmp_path, docs_df, labels)
    filtered_df = corpus_pipeline.filter_by_quality(
        spark, with_conflicting_columns(docs_df, "keep"), data_dir
    )
    texts = [row.text for row in filtered_df.collect()]
    assert {text for _, text in clean} <= set(texts) and not {
        text for _, text in low_quality
    } & set(texts)
    assert texts.count(prose(4, 80)) == 4 and prose(2, 60_000) in texts
    assert texts.count(None) == 2 * texts.count("")
