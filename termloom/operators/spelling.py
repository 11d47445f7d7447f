"""Spelling suggestions for out-of-vocabulary words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.joins import skew_join
from termloom.operators.ranking import top_per_group
from termloom.sources.scratch import materialize

MAX_BLOCKS = 32


def suggest_spellings(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Keep the rows whose ``word`` is not in the vocabulary, and add ``suggestion`` and ``suggestion_df``.

    The suggestion is the lowercased word if that is in the vocabulary. Otherwise it is the term
    with the highest document frequency within edit distance 1 of the lowercased word, or null.
    ``vocabulary`` is a materialized ``(term, df)`` table.
    """
    unknown = words.join(vocabulary, F.col("word") == F.col("term"), "left_anti")
    unknown = materialize(
        unknown.withColumn("lowered", F.lower("word")), "unknown-words"
    )
    candidates = join_within_one_edit(
        unknown.select(F.col("lowered").alias("word")).distinct(), vocabulary
    )
    candidate_order = [(F.col("term") == F.col("word")).desc(), F.desc("df"), "term"]
    suggestions = top_per_group(candidates, ["word"], candidate_order, 1).select(
        "word", "term", "df"
    )
    return unknown.join(
        suggestions.toDF("lowered", "suggestion", "suggestion_df"), "lowered", "left"
    ).drop("lowered")


def join_within_one_edit(words: DataFrame, terms: DataFrame) -> DataFrame:
    """Join ``word`` to every ``term`` within Levenshtein distance 1, measured in code points.

    Each term is split into blocks, of one code point each unless the term is very long. A single
    edit affects one block, so a word and a matching term share the prefix and suffix around some
    block. These form an equi-join key that only similar strings share. The result may contain
    duplicate pairs.
    """
    length = F.char_length("word")
    word_keys = _explode_block_keys(
        words.withColumn("_length", F.explode(F.sequence(length - 1, length + 1))),
        "word",
    )
    term_keys = _explode_block_keys(
        terms.withColumn("_length", F.char_length("term")), "term"
    )
    return (
        skew_join(term_keys, word_keys, "_key")
        .drop("_key")
        .filter(F.levenshtein("word", "term", 1) >= 0)
    )


def _explode_block_keys(rows: DataFrame, text_col: str) -> DataFrame:
    """Replace ``_length``, the candidate term length, with one join ``_key`` per block of such a term."""
    length = F.col("_length").cast("long")
    n_blocks = F.least(length, F.lit(MAX_BLOCKS))
    blocks = rows.filter(length > 0).withColumn(
        "_block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    start = F.floor(F.col("_block") * length / n_blocks)
    end = F.floor((F.col("_block") + 1) * length / n_blocks)
    prefix = F.left(text_col, start.cast("int"))
    suffix = F.right(text_col, (length - end).cast("int"))
    return blocks.withColumn("_key", F.xxhash64(length, "_block", prefix, suffix)).drop(
        "_length", "_block"
    )
