"""Four-stage pipeline that converts raw documents into training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. Every
stage except the last preserves its input columns, regardless of their names. Nulls in columns
other than ``doc_id`` and ``text`` do not affect which rows are kept.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm.corpus import read_corpus_table, store
from starmill.llm.jaccard import drop_near_duplicates
from starmill.llm.jobs import END_OF_DOCUMENT, load_training_codec
from starmill.llm.packing import bucket_sequences, decompose_documents
from starmill.llm.parity import Similarity
from starmill.llm.quality import QualityModel, grades_from_labels
from starmill.llm.suffix_dedup import remove_repeats
from starmill.sources.tables import table_path
from starmill.storage.outputs import OutputFolder
from starmill.storage.scratch import release


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on ``labels`` and keep documents with P(clean) >= 0.5.

    Each row is scored only on its full, untruncated text, so duplicate rows get the same result.
    Null text is treated as empty, and rows with a null id are excluded from training. All documents
    are kept if there are no labels. Empty input returns no rows.
    """
    grades = grades_from_labels(read_corpus_table(spark, sf_dir, "labels"))
    return QualityModel.fit(docs, grades).select(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    The row with the smallest id is kept, with null ids ordered last. Exact duplicate rows are also
    deduplicated. Rows whose text is null or has no words never match and are all kept. Long texts
    are compared without truncation. Empty input returns no rows.
    """
    return drop_near_duplicates(docs, Similarity(words=5, threshold=0.8))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of each duplicated 200-byte substring and update ``n_chars``.

    Documents reduced to whitespace, such as long duplicate rows, are dropped. Documents with no
    duplicated substring are unchanged, including null and empty ones. Ids are ignored, and texts
    are searched in full, including for repeats within a document. Empty input returns no rows.
    """
    return remove_repeats(docs, window=200)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into sequences of up to 2048 tokens, each with token ids and their checksum.

    Every row is packed independently and in full, including duplicates and rows with a null id.
    Null or empty text yields only the end-of-document token, and long text spans multiple sequences.
    ``doc_id`` is the only input column retained. Empty input returns no rows.
    """
    chunks = decompose_documents(
        docs, load_training_codec(), END_OF_DOCUMENT, max_length=2048
    )
    return bucket_sequences(chunks.withColumn("ids_crc32", F.crc32("tokens")))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output.

    With ``output_dir``, each output is saved under its stage name, and an interrupted run resumes
    after the last completed stage. Otherwise each output is released once the next is materialized.
    """
    input_paths = [table_path(sf_dir, name) for name in ("documents", "labels")]
    output = output_dir and OutputFolder.open(spark, output_dir, input_paths)
    df = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        run_stage = partial(stage, spark, df, sf_dir)
        previous_df = df
        df = output.table(name, run_stage) if output else store(run_stage(), name)
        release(previous_df)
    return df
