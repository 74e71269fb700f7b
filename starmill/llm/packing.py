"""Sequence packing by power-of-two decomposition, without padding or mixing documents.

A document of 4,877 tokens is split into chunks of 2048, 2048, 512, 256, 8, 4 and 1. Each chunk is
its own training sequence, and sequences are bucketed by length so that dense batches can be drawn
from each bucket. See Pouransari et al., "Dataset Decomposition" (2024).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.byte_bpe import ByteBpe, token_ids_to_bytes
from starmill.llm.corpus import evaluate_once, store
from starmill.operators.ranking import number_rows

_ID_BYTES = 4


def _split_into_power_of_two_chunks(token_bytes: Column, max_length: int) -> Column:
    """Split token ids into ``max_length`` chunks, then one chunk per set bit of the remainder."""
    n_tokens = (F.length(token_bytes) / _ID_BYTES).cast("long")

    def build_chunk(start: Column, length: int) -> Column:
        chunk = F.struct(
            start.alias("start"),
            F.lit(length).cast("long").alias("length"),
            n_tokens.alias("doc_tokens"),
            F.substring(token_bytes, start * _ID_BYTES + 1, length * _ID_BYTES).alias(
                "tokens"
            ),
        )
        return F.when(start + length <= n_tokens, chunk)

    starts = F.sequence(F.lit(0).cast("long"), n_tokens, F.lit(max_length).cast("long"))
    full_chunks = F.transform(starts, lambda start: build_chunk(start, max_length))
    lengths = [max_length >> shift for shift in range(1, max_length.bit_length())]
    remainder_chunks = F.array(
        *(build_chunk(n_tokens - n_tokens % (2 * length), length) for length in lengths)
    )
    return F.array_compact(F.concat(full_chunks, remainder_chunks))


def decompose_documents(
    docs: DataFrame, tokenizer: ByteBpe, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the token ids into chunks, longest first.

    Each chunk has ``doc_id``, ``start`` (its token offset), ``length``, ``doc_tokens`` and
    ``tokens`` (its ids as little-endian unsigned 32-bit integers). Other columns are dropped.

    Null or empty text produces one chunk containing ``end_id``. Duplicate rows and rows with a null
    ``doc_id`` each produce their own chunks, and empty input returns no rows.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    end_token = F.lit(end_id.to_bytes(_ID_BYTES, "little"))
    encoded = F.concat(token_ids_to_bytes(tokenizer.encode("text")), end_token)
    chunks = evaluate_once(
        encoded,
        lambda token_bytes: _split_into_power_of_two_chunks(token_bytes, max_length),
    )
    return docs.select("doc_id", F.inline(chunks))


def bucket_sequences(chunks_df: DataFrame, seed: int = 0) -> DataFrame:
    """Make each chunk a sequence: add ``sequence_id``, ``offset`` (0) and ``bucket`` (log2 length).

    Ids are consecutive from 0 across buckets, longest first, so any id range within a bucket is a
    dense batch. The order within a bucket is pseudorandom and determined by ``seed``, regardless of
    input partitioning; matching chunks of a duplicate ``doc_id`` get adjacent ids in arbitrary
    order. Only the keys are sorted, using range partitioning, so a large bucket causes no skew.
    """
    added_columns = ("sequence_id", "bucket", "offset")
    indexed_df = chunks_df.drop(*added_columns).withColumn(
        "sequence_id", F.monotonically_increasing_id()
    )
    stored_df = store(indexed_df, "pieces")
    sort_keys_df = stored_df.select(
        F.col("sequence_id").alias("piece"),
        "length",
        F.xxhash64(F.lit(seed), "doc_id", "start").alias("draw"),
    )
    ranked_df = number_rows(
        sort_keys_df, [F.desc("length"), "draw", "piece"], "place"
    ).select("piece", "place")
    joined_df = stored_df.join(
        ranked_df, stored_df["sequence_id"] == ranked_df["piece"]
    )
    return joined_df.select(
        *(stored_df[f"`{name}`"] for name in stored_df.columns[:-1]),
        (ranked_df["place"] - 1).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        F.bit_count(stored_df["length"] - 1).alias("bucket"),
    )
