"""Word-count jobs over a corpus stored one line per row in ``text_lines``.

Three token rules are offered because they give different counts: single
plain spaces with trailing empty pieces dropped, single plain spaces with
every piece kept, and runs of any Unicode white space without empty pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import WHITE_SPACE_CLASS, whitespace_tokens
from tablewright.operators import text
from tablewright.operators.relational import priority_sort as _priority_sort
from tablewright.operators.relational import top_k, top_per_group
from tablewright.session import work_dir
from tablewright.sources.io import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def corpus_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lower-cased white-space word counts of every line, written as (word, count) Parquet.

    The counts go to ``<out_dir>/word_counts``, replacing an earlier output there.
    """
    out = f"{out_dir or work_dir(spark, 'corpus_word_count')}/word_counts"
    text.word_count_whitespace(_lines(spark, data_dir).select("value")) \
        .write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def word_count_split_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive counts; plain-space split that drops trailing empty pieces."""
    return text.word_count(_lines(spark, data_dir))


def word_count_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased counts; plain-space split keeping every empty piece."""
    return text.word_count_folded(_lines(spark, data_dir))


def word_count_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased counts; split on runs of Unicode white space, no empty token."""
    return text.word_count_whitespace(_lines(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent lower-cased words, ties by word; ranked 1..k."""
    counts = text.word_count_whitespace(_lines(spark, data_dir))
    return top_k(counts, "count", k, tie="word").select("rank", "word", "count")


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive word counts per corpus file."""
    return text.term_counts(_lines(spark, data_dir), "file", unit="word")


def letter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive Unicode letter counts per corpus file."""
    return text.term_counts(_lines(spark, data_dir), "file", unit="letter")


def token_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token length statistics per corpus file."""
    return text.token_stats(_lines(spark, data_dir), ["file"])


def priority_sort(spark: SparkSession, data_dir: str, prefix: str = "ma") -> DataFrame:
    """Distinct lower-cased words, those starting with ``prefix`` first, each part ascending."""
    words = _lines(spark, data_dir).select(
        F.explode(whitespace_tokens(F.lower("value"))).alias("word")).distinct()
    return _priority_sort(words, F.col("word").startswith(prefix), [F.col("word").asc()]) \
        .select("word", "position")


def file_keywords(spark: SparkSession, text_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most characteristic words of each text file: frequent in the file, rare among files.

    Reads raw text files from subfolders ``file=<name>``. The score is the
    word's count times the log of (files + 1) / (files with the word + 1).
    """
    lines = spark.read.schema("value string, file string").text(text_dir)
    counts = text.term_counts(lines.withColumn("value", F.lower("value")), "file").withColumnRenamed("count", "n")
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    all_files = lines.select("file").distinct().select(F.count(F.lit(1))).scalar()
    score = F.round(F.col("n") * F.log((all_files + 1) / (F.col("n_files") + 1)), 9)
    scored = counts.join(spread, "word").select("file", "word", "n", score.alias("score"))
    return top_per_group(scored, "file", [F.col("score").desc(), F.col("word")], k) \
        .select("file", "rank", "word", "n", "score")


_TOKENS = f"regexp_extract_all(value, '[^{WHITE_SPACE_CLASS[1:-1]}]+')"

# Reference SQL for the corpus jobs (DuckDB dialect).
WORD_COUNT_WHITESPACE_SQL = f"""
SELECT lower(w) AS word, count(*) AS count FROM (SELECT unnest({_TOKENS}) AS w FROM text_lines) GROUP BY 1
"""
CORPUS_WORD_COUNT_SQL = WORD_COUNT_WHITESPACE_SQL
WORD_COUNT_FOLDED_SQL = """
SELECT w AS word, count(*) AS count
FROM (SELECT unnest(string_split(lower(value), ' ')) AS w FROM text_lines) GROUP BY 1
"""
WORD_COUNT_SPLIT_SPACE_SQL = """
SELECT w AS word, count(*) AS count
FROM (SELECT unnest(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(value, ' '), ' ') END) AS w FROM text_lines) GROUP BY 1
"""
TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT_WHITESPACE_SQL}) ORDER BY count DESC, word LIMIT 20
"""
TERM_COUNTS_SQL = f"""
SELECT file, w AS word, count(*) AS count FROM (SELECT file, unnest({_TOKENS}) AS w FROM text_lines) GROUP BY 1, 2
"""
LETTER_COUNTS_SQL = """
SELECT file, l AS letter, count(*) AS count
FROM (SELECT file, unnest(regexp_extract_all(value, '\\pL')) AS l FROM text_lines) GROUP BY 1, 2
"""
TOKEN_STATS_SQL = f"""
SELECT file, count(*) AS n_tokens, CAST(min(length(t)) AS INTEGER) AS min_len,
       CAST(max(length(t)) AS INTEGER) AS max_len, avg(length(t)) AS avg_len,
       count(*) FILTER (WHERE length(t) >= 2 AND left(t, 1) = right(t, 1)) AS n_match_ends
FROM (SELECT file, unnest({_TOKENS}) AS t FROM text_lines) GROUP BY file
"""
PRIORITY_SORT_SQL = f"""
SELECT word, row_number() OVER (ORDER BY starts_with(word, 'ma') DESC, word) AS position
FROM (SELECT DISTINCT lower(w) AS word FROM (SELECT unnest({_TOKENS}) AS w FROM text_lines))
"""
FILE_KEYWORDS_SQL = f"""
WITH counts AS (SELECT file, lower(w) AS word, count(*) AS n
                FROM (SELECT file, unnest({_TOKENS}) AS w FROM text_lines) GROUP BY 1, 2),
     spread AS (SELECT word, count(*) AS n_files FROM counts GROUP BY word),
     files AS (SELECT count(*) AS n_all FROM (SELECT DISTINCT file FROM text_lines)),
     scored AS (SELECT file, word, n, round(n * ln((n_all + 1) / (n_files + 1)), 9) AS score
                FROM counts JOIN spread USING (word), files)
SELECT file, rank, word, n, score
FROM (SELECT *, row_number() OVER (PARTITION BY file ORDER BY score DESC, word) AS rank FROM scored) WHERE rank <= 20
"""
