"""Feature preparation: text tokens, term weights, category codes, vectors and scaling.

MLlib stages are used where a fitted pipeline needs them; the per-term tables
(counts and TF-IDF weights) are built with grouped DataFrame operations, which
give the same numbers, scale with the number of (document, term) pairs and are
compared by term rather than by vector position.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import (IDF, CountVectorizer, OneHotEncoder, RegexTokenizer, SQLTransformer, StandardScaler,
                                StopWordsRemover, StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lower-case, then split at every run of characters outside ASCII letters,
# digits and underscore (accented letters therefore split words).
ASCII_WORD_GAPS = r"\W+"
UNICODE_WORD_GAPS = r"(?U)\W+"


def tokenizer(input_col: str = "text", output_col: str = "tokens",
              pattern: str = ASCII_WORD_GAPS) -> RegexTokenizer:
    return RegexTokenizer(inputCol=input_col, outputCol=output_col, pattern=pattern, gaps=True,
                          toLowercase=True, minTokenLength=1)


def stop_words_remover(input_col: str = "tokens", output_col: str = "filtered") -> StopWordsRemover:
    """Removes the default 181-word English list, ignoring case."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col, caseSensitive=False,
                            stopWords=StopWordsRemover.loadDefaultStopWords("english"), locale="en_US")


def tokenize(df: DataFrame, col: str = "text", out: str = "tokens", pattern: str = ASCII_WORD_GAPS) -> DataFrame:
    """Lower-cased word tokens; a NULL text gives an empty array."""
    filled = df.withColumn(col, F.coalesce(F.col(col), F.lit("")))
    return tokenizer(col, out, pattern).transform(filled)


def remove_stop_words(df: DataFrame, col: str = "tokens", out: str = "filtered") -> DataFrame:
    return stop_words_remover(col, out).transform(df)


def count_vectorizer(input_col: str = "filtered", output_col: str = "tf",
                     min_tf: float = 2.0, min_df: float = 1.0) -> CountVectorizer:
    """Keeps every term that meets ``min_df``. The vocabulary is held on the driver; raise ``min_df`` to bound it."""
    return CountVectorizer(inputCol=input_col, outputCol=output_col, minTF=min_tf, minDF=min_df,
                           vocabSize=2 ** 31 - 1)


def count_vectorize(df: DataFrame, col: str = "filtered", out: str = "tf", min_tf: float = 2.0,
                    min_df: float = 1.0) -> DataFrame:
    """Learn a vocabulary and add sparse term-count vectors (terms seen fewer than ``min_tf`` times
    in a document are dropped from that document)."""
    return count_vectorizer(col, out, min_tf, min_df).fit(df).transform(df)


def tf_idf(df: DataFrame, col: str = "tf", out: str = "tfidf") -> DataFrame:
    """Weight count vectors by ``ln((N + 1) / (df + 1))``."""
    return IDF(inputCol=col, outputCol=out).fit(df).transform(df)


TERM_COLUMNS = 1 << 18


def term_column(term: str, n_columns: int = TERM_COLUMNS) -> str:
    """SQL for the feature column of a term, from 0: a hash of its text, so that no vocabulary is needed."""
    return f"CAST(pmod(xxhash64({term}), {n_columns}) AS INT)"


def term_column_numbers(input_col: str = "filtered", output_col: str = "term_columns",
                        n_columns: int = TERM_COLUMNS) -> SQLTransformer:
    """Replaces terms by the numbers of their columns, as text. Counting these needs at most ``n_columns`` entries."""
    return SQLTransformer(statement=f"SELECT *, transform({input_col}, t -> string({term_column('t', n_columns)})) "
                                    f"AS {output_col} FROM __THIS__")


def term_columns_table(df: DataFrame, tokens_col: str = "filtered", n_columns: int = TERM_COLUMNS) -> DataFrame:
    """Every term with its column, the number of documents (rows) that hold it and of other terms in its column."""
    terms = df.select(F.explode(F.array_distinct(tokens_col)).alias("term")).groupBy("term") \
        .agg(F.count(F.lit(1)).alias("n_documents")).withColumn("column_no", F.expr(term_column("term", n_columns)))
    return terms.select("term", "column_no", "n_documents",
                        (F.count(F.lit(1)).over(Window.partitionBy("column_no")) - 1).alias("n_sharing"))


def term_counts_table(df: DataFrame, id_col: str, tokens_col: str = "filtered", min_tf: int = 2) -> DataFrame:
    """(id, term, count) for terms occurring at least ``min_tf`` times in their document."""
    exploded = df.select(id_col, F.explode(tokens_col).alias("term"))
    return exploded.groupBy(id_col, "term").agg(F.count(F.lit(1)).cast("double").alias("count")) \
        .where(F.col("count") >= min_tf)


def tf_idf_table(counts: DataFrame, documents: DataFrame, id_col: str) -> DataFrame:
    """TF-IDF weights ``count * ln((N + 1) / (df + 1))`` by term.

    N (documents) is a scalar subquery; document frequencies are one row per
    term, joined back on the term.
    """
    n_docs = documents.select(F.count(F.lit(1))).scalar()
    doc_freq = counts.groupBy("term").agg(F.count(F.lit(1)).alias("__df"))
    return counts.join(doc_freq, "term").select(
        id_col, "term", (F.col("count") * F.log((n_docs + 1) / (F.col("__df") + 1))).alias("weight"))


def category_indexer(input_cols: Sequence[str], output_cols: Sequence[str]) -> StringIndexer:
    """Most frequent first, ties alphabetical; NULL and unseen values get the last index."""
    return StringIndexer(inputCols=list(input_cols), outputCols=list(output_cols),
                         stringOrderType="frequencyDesc", handleInvalid="keep")


def index_categories(df: DataFrame, cols: Sequence[str], suffix: str = "_indexed") -> DataFrame:
    return category_indexer(cols, [c + suffix for c in cols]).fit(df).transform(df)


def one_hot_encoder(input_cols: Sequence[str], output_cols: Sequence[str]) -> OneHotEncoder:
    """Indicator vectors without the last slot, which the indexer keeps for NULL and unseen values."""
    return OneHotEncoder(inputCols=list(input_cols), outputCols=list(output_cols), dropLast=True)


def one_hot(df: DataFrame, cols: Sequence[str], suffix: str = "_onehot") -> DataFrame:
    """One indicator array per indexed column (K - 1 positions for K categories)."""
    index_cols = [c + "__idx" for c in cols]
    vec_cols = [c + "__vec" for c in cols]
    indexed = category_indexer(cols, index_cols).fit(df).transform(df)
    # The indexer keeps one extra slot for NULL; the encoder drops the last slot.
    encoded = OneHotEncoder(inputCols=index_cols, outputCols=vec_cols, dropLast=True) \
        .fit(indexed).transform(indexed)
    return encoded.select(*df.columns, *[vector_to_array(v).alias(c + suffix) for c, v in zip(cols, vec_cols)])


def assembler(cols: Sequence[str], output_col: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(cols), outputCol=output_col, handleInvalid="keep")


def assemble_features(df: DataFrame, cols: Sequence[str], output_col: str = "features") -> DataFrame:
    return assembler(cols, output_col).transform(df)


def distance_features(df: DataFrame, horizontal: str, vertical: str, slope: str,
                      along: dict[str, str]) -> DataFrame:
    """Straight-line distance from two legs, and horizontal distances corrected by a slope in degrees."""
    cos_slope = F.cos(F.radians(F.col(slope)))
    return df.withColumns({
        "Distance_to_water": F.hypot(F.col(horizontal).cast("double"), F.col(vertical).cast("double")),
        **{name: F.col(src).cast("double") / cos_slope for name, src in along.items()}})


# Barometric formula: sea-level pressure in pascals, temperature lapse term per
# metre, and exponent.
SEA_LEVEL_PRESSURE_PA = 101325.0
LAPSE_PER_METRE = 2.25577e-5
BAROMETRIC_EXPONENT = 5.25588


def pressure(elevation: Column) -> Column:
    """Air pressure at an elevation in metres, as an oxygen proxy."""
    return F.lit(SEA_LEVEL_PRESSURE_PA) * F.pow(1 - F.lit(LAPSE_PER_METRE) * elevation.cast("double"),
                                                 F.lit(BAROMETRIC_EXPONENT))


def pressure_feature(df: DataFrame, elevation: str = "Elevation", out: str = "pressure") -> DataFrame:
    return df.withColumn(out, pressure(F.col(elevation)))


def standardize(df: DataFrame, cols: Sequence[str], fit_on: DataFrame) -> DataFrame:
    """Zero mean, unit sample variance per column, statistics taken from ``fit_on``.

    One aggregate row of means and deviations is computed and applied as
    column expressions; a zero deviation gives 0.
    """
    stats = fit_on.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                       *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    out = {}
    for i, c in enumerate(cols):
        mean, sd = stats[f"m{i}"], stats[f"s{i}"]
        if mean is None or sd is None or sd == 0 or math.isnan(sd):
            out[c] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            out[c] = (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)
    return df.withColumns(out)


def standard_scaler(input_col: str = "features", output_col: str = "scaled") -> StandardScaler:
    return StandardScaler(inputCol=input_col, outputCol=output_col, withMean=True, withStd=True)


def hash_split(key: str, validation_share: float = 0.25, seed: int = 42,
               train: str = "train", validation: str = "validation") -> Column:
    """Part label from an md5 of seed and key: any partitioning or rerun gives the same split."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")))
    u = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
    return F.when(u < validation_share, F.lit(validation)).otherwise(F.lit(train))


def random_split(df: DataFrame, weights: Sequence[float], seed: int | None = None) -> list[DataFrame]:
    """Seeded random split; results change with partitioning, unlike :func:`hash_split`."""
    return df.randomSplit(list(weights), seed)
