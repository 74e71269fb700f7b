"""Tests that packing assigns every token to exactly one sequence of power-of-two length."""

import struct
import zlib

import pytest
from tokenizers import Tokenizer

from starmill.llm import jobs
from starmill.llm.packing import bucket_sequences, decompose_documents
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    INTERNAL_COLUMN_NAMES,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_rows


def test_job_handles_edge_case_documents(spark, odd_corpus, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    expected = []
    for doc_id, text in EDGE_CASE_DOCUMENTS:
        token_ids, start = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ], 0
        while start < len(token_ids):
            length = max(
                2**power for power in range(12) if start + 2**power <= len(token_ids)
            )
            checksum = zlib.crc32(
                struct.pack(f"<{length}I", *token_ids[start : start + length])
            )
            expected.append((doc_id, start, length, checksum, len(token_ids)))
            start += length
    sequences = (
        jobs.packed_sequences(spark, odd_corpus).orderBy("sequence_id").collect()
    )
    assert_rows([sequence[:5] for sequence in sequences], expected)
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    lengths = [sequence.length for sequence in sequences]
    assert (
        lengths
        == sorted(lengths, reverse=True)
        == [2**sequence.bucket for sequence in sequences]
    )
    assert {sequence.offset for sequence in sequences} == {0}


def test_packing_preserves_token_ids_and_is_independent_of_partitioning(spark, codec):
    # " the" has token ID 262 in this vocabulary.
    docs_df = documents(spark, [(n, " the" * (n - 1)) for n in (1, 8, 16, 23)])
    single_partition_df, multi_partition_df = (
        bucket_sequences(
            decompose_documents(
                docs_df.repartition(n_partitions), codec, end_id=70_000, max_length=8
            )
        )
        for n_partitions in (1, 3)
    )
    assert_rows(single_partition_df, multi_partition_df)
    sequences = single_partition_df.orderBy("doc_id", "start").collect()
    assert [sequence.length for sequence in sequences] == [1, 8, 8, 8, 8, 8, 4, 2, 1]
    longest_doc_tokens = b"".join(sequence.tokens for sequence in sequences[4:])
    assert longest_doc_tokens == struct.pack("<23I", *[262] * 22, 70_000)


def test_handles_conflicting_columns_and_empty_input(spark, codec):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, None)]), "start", "length", "tokens", "doc_tokens"
    )
    sequences_df = with_conflicting_columns(
        decompose_documents(docs_df, codec, 1), "sequence_id", "offset"
    )
    assert_rows(
        bucket_sequences(sequences_df),
        [(1, 0, 1, 1, b"\1\0\0\0", *INTERNAL_COLUMN_NAMES, 0, 0, 0)],
    )
    assert not bucket_sequences(
        decompose_documents(documents(spark, []), codec, 1)
    ).collect()


def test_max_length_must_be_power_of_two(spark, codec):
    with pytest.raises(ValueError, match="power of two"):
        decompose_documents(documents(spark, []), codec, 1, max_length=1000)
