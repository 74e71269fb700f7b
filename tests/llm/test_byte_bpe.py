"""Test byte-level BPE encoding against tiktoken and tokenizers, and round-trip decoding."""

import base64
import random
import struct

import pytest
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from starmill.llm import jobs
from starmill.llm.byte_bpe import BYTE_TO_CHARACTER, ByteBpe, encode_documents
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    assert_only_adds_columns,
    documents,
    read_sample_rows,
    sha256,
)
from tests.support import assert_rows

# Pre-tokenization regex for the tiktoken rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def _generate_fuzz_texts(n_texts):
    """Generate random documents that exercise the split pattern's special cases."""
    rng = random.Random(1)
    fragments = [
        *"   \n\n\t\r\v\x1c\x85\xa0 　 'sSa1².é日́\x7f",
        "'ll",
        "the",
        "\U0001f3ac",
    ]
    return [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(14))))
        for doc_id in range(n_texts)
    ]


def _load_tiktoken_encoding(path):
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_byte_alphabet_matches_tokenizers():
    assert sorted(BYTE_TO_CHARACTER) == sorted(pre_tokenizers.ByteLevel.alphabet())


def test_round_trip_job_matches_tiktoken(spark, sample_dir, tokenizer_dir, tmp_path):
    rows = (
        EDGE_CASE_DOCUMENTS + _generate_fuzz_texts(5000) + read_sample_rows(sample_dir)
    )
    documents(spark, rows).coalesce(2).write.parquet(f"{tmp_path}/documents.parquet")
    encoding = _load_tiktoken_encoding(tokenizer_dir / "byte_bpe_50k.tiktoken")
    expected = []
    for doc_id, text in rows:
        ids = encoding.encode_ordinary(text or "")
        digests = sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(
            (text or "").encode()
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows(jobs.byte_bpe_round_trip(spark, str(tmp_path)), expected)


def test_ids_and_offsets_match_tokenizers_and_text_round_trips(
    spark, codec, tokenizer_dir
):
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    reference_tokenizer.encode_special_tokens = True
    docs = documents(
        spark, EDGE_CASE_DOCUMENTS[:15] + _generate_fuzz_texts(2000)
    ).coalesce(1)
    encoded = encode_documents(docs, codec)
    for row in encoded.withColumn("decoded", codec.decode("token_ids")).collect():
        expected = reference_tokenizer.encode(row.text or "", add_special_tokens=False)
        assert row.token_ids == expected.ids
        assert list(map(tuple, row.token_offsets)) == expected.offsets
        assert row.decoded == (row.text or "")


def test_decode_handles_partial_characters_and_unknown_ids(spark, codec):
    encoded = encode_documents(documents(spark, [(1, "a\U0001f3ac")]), codec)
    cases = encoded.selectExpr(
        "explode(array(slice(token_ids, 1, 2), slice(token_ids, 3, 9),"
        " array(-1, NULL, 99999), NULL))"
    )
    decoded = cases.select(codec.decode_bytes("col"), codec.decode("col"))
    head, tail, unknown, null = decoded.collect()
    assert (head[0] + tail[0]).decode() == "a\U0001f3ac"
    assert (head[1], unknown[1], null[1]) == ("a�", "�" * 3, "")


def test_decode_each_assigns_split_character_to_last_token(spark, codec):
    encoded = encode_documents(
        documents(spark, [(1, "a \U0001f3ac!"), (2, None)]), codec
    )
    decoded = encoded.select("doc_id", codec.decode_each("token_ids").alias("parts"))
    assert_rows(decoded, [(1, ["a", " ", "", "\U0001f3ac", "!"]), (2, [])])


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_json(tokenizer_dir / "word_bpe_49k.json")


def test_handles_conflicting_columns_and_empty_input(spark, codec):
    output_columns = ["token_ids", "token_offsets"]
    assert_only_adds_columns(
        spark, lambda docs: encode_documents(docs, codec), output_columns
    )
