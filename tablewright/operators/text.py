"""Word and letter counting over text columns.

Tokens are produced by JVM regular expressions and exploded in place, and
counts use grouped aggregation, which pre-aggregates each partition before
the shuffle, so very frequent words cost one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import (space_split_drop_trailing, space_split_keep_empty,
                                        unicode_letters, whitespace_tokens)


def count_tokens(df: DataFrame, tokens, keys: Sequence[str] = (), name: str = "word") -> DataFrame:
    """Occurrences of each token (per key group), from an array-valued expression."""
    exploded = df.select(*keys, F.explode(tokens).alias(name))
    return exploded.groupBy(*keys, name).agg(F.count(F.lit(1)).alias("count"))


def word_count(df: DataFrame, col: str = "value") -> DataFrame:
    """Case-sensitive counts, lines split on single plain spaces, trailing empty pieces dropped."""
    return count_tokens(df, space_split_drop_trailing(F.col(col)))


def word_count_folded(df: DataFrame, col: str = "value") -> DataFrame:
    """Lower-cased counts, lines split on single plain spaces, every empty piece kept."""
    return count_tokens(df, space_split_keep_empty(F.lower(F.col(col))))


def word_count_whitespace(df: DataFrame, col: str = "value") -> DataFrame:
    """Lower-cased counts, lines split on runs of any Unicode white space, no empty tokens."""
    return count_tokens(df, whitespace_tokens(F.lower(F.col(col))))


def term_counts(df: DataFrame, id_col: str, col: str = "value", unit: str = "word") -> DataFrame:
    """Case-sensitive counts per document of words (white-space tokens) or Unicode letters."""
    if unit == "word":
        return count_tokens(df, whitespace_tokens(F.col(col)), [id_col], "word")
    if unit == "letter":
        return count_tokens(df, unicode_letters(F.col(col)), [id_col], "letter")
    raise ValueError(f"unit must be 'word' or 'letter', not {unit!r}")


def term_count_maps(counts: DataFrame, id_col: str, term: str = "word") -> DataFrame:
    """One row per document with its counts as a map of term to count.

    Each map holds one document's distinct terms, so it is bounded by the
    document, not by the corpus.
    """
    return counts.groupBy(id_col).agg(
        F.map_from_entries(F.collect_list(F.struct(term, "count"))).alias("counts"))


def token_stats(df: DataFrame, keys: Sequence[str], col: str = "value") -> DataFrame:
    """Per group: token count, min/max/mean length in code points, and tokens of two or
    more characters whose first and last characters are equal."""
    tok = df.select(*keys, F.explode(whitespace_tokens(F.col(col))).alias("__t"))
    length = F.length("__t")
    same_ends = (length >= 2) & (F.substring("__t", 1, 1) == F.substring("__t", -1, 1))
    return tok.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.min(length).cast("int").alias("min_len"),
        F.max(length).cast("int").alias("max_len"),
        F.avg(length).alias("avg_len"),
        F.count_if(same_ends).alias("n_match_ends"))
