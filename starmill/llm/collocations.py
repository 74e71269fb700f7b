"""Mine collocations: frequent phrases whose parts mostly occur together.

Each two-way split of a phrase is scored by the Dice coefficient of its parts, which measures their
association. The score of the phrase is the minimum over its splits. Every subphrase of a frequent
phrase is also frequent, so the frequent phrase table contains all the required counts.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.corpus import store
from starmill.llm.phrase_counts import PhraseCounts, count_phrases
from starmill.operators.joins import lookup
from starmill.operators.ranking import top_k_per_group
from starmill.session import shuffle_partitions
from starmill.storage.scratch import release

# The score corresponding to a Dice coefficient of 1.
MAX_SCORE = 1_000_000


def _widen_count(column: str) -> Column:
    """Cast a count column to decimal so that multiplication cannot overflow."""
    return F.col(column).cast("decimal(20)")


def _with_weakest_split(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add ``l``, ``r`` and ``score`` for the lowest-scoring split, taking the first on a tie."""
    parts_expr = """stack(2, true, substring_index(phrase, ' ', k),
                        false, substring_index(phrase, ' ', k - n_words)) AS (is_first, part)"""
    splits = candidates.withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))
    )
    parts = splits.selectExpr("lang", "phrase", "a", "k", parts_expr)
    part_counts = lookup(
        parts, {("lang", "part"): phrases.selectExpr("lang", "phrase part", "count")}
    )
    return (
        part_counts.repartition("lang", "phrase")
        .groupBy("lang", "phrase", "a", "k")
        .agg(
            F.max_by("count", "is_first").alias("l"),
            F.min_by("count", "is_first").alias("r"),
        )
        .withColumns(
            {
                "twice": 2 * MAX_SCORE * _widen_count("a"),
                "both": _widen_count("l") + _widen_count("r"),
            }
        )
        .groupBy("lang", "phrase", "a")
        .agg(F.expr("min(struct(twice DIV both AS score, k, l, r)) AS cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )


def _drop_subsumed_phrases(
    candidates: DataFrame, subsumption_ratio: float
) -> DataFrame:
    """Drop phrases contained in a longer one with at least ``subsumption_ratio`` of their count."""
    subphrase_expr = (
        "substring_index(substring_index(phrase, ' ', last), ' ', -size) AS phrase"
    )
    subphrases = (
        candidates.filter(F.col("n_words") > 2)
        .withColumn("size", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)))
        .withColumn("last", F.explode(F.sequence("size", "n_words")))
        .groupBy("lang", F.expr(subphrase_expr))
        .agg(F.max("a").alias("within"))
    )
    numerator, denominator = Fraction(str(subsumption_ratio)).as_integer_ratio()
    not_subsumed = F.isnull("within") | (
        denominator * _widen_count("within") < numerator * _widen_count("a")
    )
    return (
        candidates.join(subphrases, ["lang", "phrase"], "left")
        .filter(not_subsumed)
        .drop("within")
    )


def score_phrases(counts: PhraseCounts, subsumption_ratio: float = 0.8) -> DataFrame:
    """Score each multi-word phrase by its weakest split, excluding subsumed phrases.

    ``a`` is the phrase count, and ``l`` and ``r`` are the counts of its left and right parts.
    ``score`` is their Dice coefficient in millionths, computed exactly and rounded down. A phrase is
    subsumed if a longer frequent phrase containing it has at least ``subsumption_ratio`` of its
    count.
    """
    candidates = counts.phrases.filter(F.col("n_words") > 1).withColumnRenamed(
        "count", "a"
    )
    filtered = store(
        _drop_subsumed_phrases(candidates, subsumption_ratio), "candidates"
    )
    scored = store(_with_weakest_split(filtered, counts.phrases), "collocations")
    release(filtered)
    return scored


def get_top_phrases(
    counts: PhraseCounts, top_k: int = 2000, subsumption_ratio: float = 0.8
) -> DataFrame:
    """Return the ``top_k`` rows of ``score_phrases`` for each language.

    Adds ``rank`` and the language's total word count ``n``. Ties are broken by descending count,
    then by the byte order of the phrase.
    """
    order_by = [F.desc("score"), F.desc("a"), "phrase"]
    candidates = score_phrases(counts, subsumption_ratio)
    # Phrases may be skewed towards one language, so take the top k per salted bucket before
    # ranking each language in a single task.
    n_partitions = shuffle_partitions(candidates.sparkSession)
    for n_buckets in (n_partitions, math.isqrt(n_partitions)):
        salted = candidates.withColumn(
            "heat", F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        )
        candidates = top_k_per_group(salted, ["lang", "heat"], order_by, top_k)
    ranked = top_k_per_group(candidates, ["lang"], order_by, top_k, "rank").join(
        counts.totals, "lang"
    )
    return ranked.select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def mine_collocations(
    docs: DataFrame,
    top_k: int = 2000,
    max_words: int = 4,
    min_count: int = 30,
    subsumption_ratio: float = 0.8,
) -> DataFrame:
    """Count phrases in documents with ``lang`` and ``text``, and rank them with ``get_top_phrases``.

    Null text is treated as empty and a null language as ``und``. Texts are not truncated and rows
    are not deduplicated. Other columns are ignored. Languages with no frequent phrases produce no
    rows, and empty input produces empty output.
    """
    counts = count_phrases(docs, max_words, min_count)
    top_phrases = get_top_phrases(counts, top_k, subsumption_ratio)
    release(counts.phrases)
    return top_phrases
