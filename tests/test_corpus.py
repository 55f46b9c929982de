"""Corpus word counts against reference SQL, plus the token-rule edge cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablewright.operators import text
from tablewright.plans import corpus
from tests.oracle import assert_same_rows

ORACLE_CASES = [
    (corpus.corpus_word_count, corpus.CORPUS_WORD_COUNT_SQL),
    (corpus.word_count_whitespace, corpus.WORD_COUNT_WHITESPACE_SQL),
    (corpus.word_count_folded, corpus.WORD_COUNT_FOLDED_SQL),
    (corpus.word_count_split_space, corpus.WORD_COUNT_SPLIT_SPACE_SQL),
    (corpus.top_words, corpus.TOP_WORDS_SQL),
    (corpus.term_counts, corpus.TERM_COUNTS_SQL),
    (corpus.letter_counts, corpus.LETTER_COUNTS_SQL),
    (corpus.token_stats, corpus.TOKEN_STATS_SQL),
    (corpus.priority_sort, corpus.PRIORITY_SORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def _counts(df):
    return {r["word"]: r["count"] for r in df.collect()}


def test_three_token_rules_differ(spark):
    lines = spark.createDataFrame([("p  q  ",)], "value string")
    assert sum(_counts(text.word_count(lines)).values()) == 3
    assert sum(_counts(text.word_count_folded(lines)).values()) == 5
    assert sum(_counts(text.word_count_whitespace(lines)).values()) == 2


def test_space_rule_edge_lines(spark):
    lines = spark.createDataFrame([("",), ("   ",), (" a",), ("a b c",)], "value string")
    assert _counts(text.word_count(lines)) == {"": 2, "a": 1, "a b": 1, "c": 1}
    folded = _counts(text.word_count_folded(lines))
    assert sum(folded.values()) == 4 + 5  # lines plus plain spaces
    ws = _counts(text.word_count_whitespace(lines))
    assert ws == {"a": 2, "b": 1, "c": 1}


def test_whitespace_counts_sum_to_tokens(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    counts = text.word_count_whitespace(lines)
    total = counts.agg(F.sum("count")).first()[0]
    tokens = lines.select(F.size(F.split(F.trim(F.regexp_replace("value", r"(?U)\s+", " ")), " ")).alias("n"),
                          F.trim(F.regexp_replace("value", r"(?U)\s+", " ")).alias("t")) \
        .where(F.col("t") != "").agg(F.sum("n")).first()[0]
    assert total == tokens


def test_term_maps_hold_each_files_counts(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    counts = text.term_counts(lines, "file")
    maps = {r["file"]: r["counts"] for r in text.term_count_maps(counts, "file").collect()}
    for r in counts.limit(50).collect():
        assert maps[r["file"]][r["word"]] == r["count"]


def test_keywords_of_raw_text_files(spark, tmp_path):
    # Made-up files: "the" stands in both, so words of one file rank before it.
    from tablewright.plans import corpus

    for name, lines in {"1": "The fox\n fox the\n", "b": "the\tdog\n\n"}.items():
        (tmp_path / f"file={name}").mkdir()
        (tmp_path / f"file={name}" / "part.txt").write_text(lines, encoding="utf-8")
    got = [tuple(r)[:4] for r in corpus.file_keywords(spark, str(tmp_path)).orderBy("file", "rank").collect()]
    assert got == [("1", 1, "fox", 2), ("1", 2, "the", 2), ("b", 1, "dog", 1), ("b", 2, "the", 1)]
