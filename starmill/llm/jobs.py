"""Ready-made corpus jobs: each applies one operator to a whole table in a data folder.

Jobs that need a vocabulary read it from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable. Only the submitting machine needs access to that folder.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm import impact_search
from starmill.llm.byte_bpe import ByteBpe
from starmill.llm.captures import assemble_captures, resolve_revisits
from starmill.llm.collocations import mine_collocations
from starmill.llm.corpus import (
    read_corpus_table,
    store,
    text_bytes,
    text_or_empty,
    with_struct_fields,
)
from starmill.llm.fingerprints import (
    format_fingerprint,
    fingerprint_bytes,
    estimate_similarity,
)
from starmill.llm.jaccard import near_duplicate_groups
from starmill.llm.licences import scan_licences
from starmill.llm.packing import bucket_sequences, decompose_documents
from starmill.llm.parity import Similarity
from starmill.llm.prefix_trie import build_trie
from starmill.llm.quality import QualityModel, grades_from_labels
from starmill.llm.sharding import SHARD_BYTES, write_shards
from starmill.llm.successors import with_next_row
from starmill.llm.suffix_dedup import find_repeats, bytes_outside_spans
from starmill.llm.token_counts import WordPieceAutomaton, count_tokens
from starmill.llm.warc import PAGE_ID_FIELD, metadata_field, read_warc, write_warc
from starmill.llm.warc_ranges import read_warc_by_ranges
from starmill.storage.scratch import release, create_scratch_folder

END_OF_DOCUMENT = 1


def _resolve_vocabulary_path(filename: str, tokenizer_dir: str | None) -> Path:
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass tokenizer_dir, or set TOKENIZER_DIR")
    return Path(folder, filename)


def load_training_codec(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the byte-level BPE tokenizer used to build training sequences."""
    return ByteBpe.from_json(
        _resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with the matching sentences."""
    return scan_licences(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        F.nullif(F.array_join("licences", " AND "), F.lit("")).alias("licences"),
        "licence_category",
        F.array_join("licence_sentences", " ").alias("licence_sentences"),
    )


def extendible_shards(
    spark: SparkSession,
    data_dir: str,
    max_bytes: int = SHARD_BYTES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write shards of at most ``max_bytes`` of text, and return each document's shard."""
    path = f"{output_dir or create_scratch_folder(spark, 'output')}/shards"
    sharded = write_shards(read_corpus_table(spark, data_dir), path, max_bytes)
    return sharded.select(
        "doc_id", "n_bytes", "shard_id", "prefix", "shard_bytes", "oversized"
    )


def impact_top_k(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the exact top-k neighbours of each ``query_every``-th id by quantised inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = store(impact_search.quantise(embeddings), "vectors")
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return impact_search.search(impact_search.build_index(vectors), queries, k)


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    automaton = WordPieceAutomaton.load(
        _resolve_vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    )
    token_counts = count_tokens(read_corpus_table(spark, data_dir), automaton)
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 200
) -> DataFrame:
    """Measure the repeated spans in each document, and compute a digest of the remaining bytes."""
    with_spans = find_repeats(read_corpus_table(spark, data_dir), window)
    n_bytes = F.length(text_bytes()).cast("long")
    return with_spans.withColumn("kept", bytes_outside_spans()).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_grades(
    spark: SparkSession, data_dir: str, max_examples: int = 8000
) -> DataFrame:
    """Grade every document from 0 (junk) through 1 (toxic) to 2 (clean), and flag those to keep.

    The model is fitted on at most ``max_examples`` of the documents in the ``labels`` table.
    """
    docs = read_corpus_table(spark, data_dir)
    ratings = grades_from_labels(read_corpus_table(spark, data_dir, "labels"))
    scored = QualityModel.fit(docs, ratings, max_examples=max_examples).score(docs)
    return scored.select("doc_id", "expected_grade", "tail_probability", "keep")


def fingerprint_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each document's fingerprint with those of an edited copy and of the next document.

    The edit replaces the second half of a text with the start of the next document in id order.
    The two similarity scores help to choose a threshold for a corpus.
    """
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", text_or_empty().alias("text")
    )
    pairs = with_next_row(docs.withColumn("mark", fingerprint_bytes("text")), "doc_id")
    half = F.shiftright("n_chars", 1)
    edited = F.concat(
        F.left("row.text", F.col("n_chars") - half), F.left("next.text", half)
    )
    fingerprints = (
        pairs.withColumn("n_chars", F.length("row.text"))
        .withColumn("edited", edited)
        .select(
            "row.doc_id",
            F.col("n_chars").cast("long"),
            F.sha2("edited", 256).alias("edited_sha256"),
            format_fingerprint("row.mark").alias("fingerprint"),
            format_fingerprint(fingerprint_bytes("edited")).alias("edited_fingerprint"),
            format_fingerprint("next.mark").alias("next_fingerprint"),
        )
    )
    return fingerprints.withColumns(
        {
            "near_edited": estimate_similarity("fingerprint", "edited_fingerprint"),
            "near_next": estimate_similarity("fingerprint", "next_fingerprint"),
        }
    ).drop("next_fingerprint")


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded bytes."""
    codec = ByteBpe.from_ranks(
        _resolve_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return with_struct_fields(
        read_corpus_table(spark, data_dir), codec.round_trip("text")
    ).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def jaccard_components(
    spark: SparkSession, data_dir: str, words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Group documents into connected components by the Jaccard similarity of their shingles."""
    docs = read_corpus_table(spark, data_dir)
    grouped = near_duplicate_groups(docs, Similarity(words, threshold))
    return grouped.select("doc_id", "n_shingles", "component_id")


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    max_length: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Split every document into sequences whose lengths are powers of two, each with a checksum."""
    docs = read_corpus_table(spark, data_dir)
    sequences = decompose_documents(
        docs, load_training_codec(tokenizer_dir), END_OF_DOCUMENT, max_length
    )
    checksum = F.crc32("tokens").alias("ids_crc32")
    return bucket_sequences(
        sequences.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation prefix, how many conversations share it and the tokens saved."""
    return build_trie(
        read_corpus_table(spark, data_dir, "conversations")
    ).with_end_digests()


def warc_inventory(
    spark: SparkSession, archive_dir: str, range_bytes: int | None = None
) -> DataFrame:
    """List the pages in a folder of WARC files, with the size and digest of each full payload.

    ``refers_to`` is the page whose response holds the payload of a revisit. Each file is read by
    one task or, if ``range_bytes`` is set, split across tasks in byte ranges of that size.
    """
    metadata_page_id = metadata_field(F.col("payload"), PAGE_ID_FIELD).try_cast("long")
    derived_cols = {
        "page_id": F.when(F.col("record_type") == "metadata", metadata_page_id),
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    link_cols = [
        "file",
        "position",
        "record_id",
        "record_type",
        "refers_to",
        "concurrent_to",
    ]
    if range_bytes is None:
        records = read_warc(spark, archive_dir)
    else:
        records = read_warc_by_ranges(spark, archive_dir, range_bytes)
    records = store(
        records.withColumns(derived_cols).select(*link_cols, *derived_cols),
        "warc-records",
    )
    pages = assemble_captures(records).select(
        F.array_min("metadata.page_id").alias("page_id"),
        F.explode("responses").alias("response"),
    )
    pages = pages.select(
        F.col("response").withField("page_id", F.col("page_id")).alias("page")
    )
    pages = store(pages.select("page.*"), "captures")
    release(records)
    return resolve_revisits(pages, list(derived_cols)).select(
        "page_id",
        *(
            F.expr(f"IF(record_type = 'revisit', original.{name}, {name}) AS {name}")
            for name in ("payload_bytes", "payload_digest")
        ),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files with deduplicated payloads, and return their inventory."""
    path = f"{output_dir or create_scratch_folder(spark, 'output')}/warc"
    write_warc(read_corpus_table(spark, data_dir, "pages"), path)
    return warc_inventory(spark, path)


def phrase_collocations(
    spark: SparkSession,
    data_dir: str,
    top: int = 2000,
    max_words: int = 4,
    min_count: int = 30,
) -> DataFrame:
    """Return the frequent phrases with the strongest word association in each language."""
    return mine_collocations(
        read_corpus_table(spark, data_dir), top, max_words, min_count
    )
