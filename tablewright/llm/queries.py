"""The jobs of this package over the named tables of a data folder.

Each function reads whole tables and returns one row per document, piece or
neighbour; texts, ids and spans are summed up in counts and digests so that
results can be compared across runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import (byte_bpe, collocations, exact_duplicates, licenses, mixture_packing, near_duplicates,
                             nearest_vectors, packing, quality, repeated_text, secret_scan, toxicity, vector_codes)
from tablewright.llm.labelled import held_out
from tablewright.sources.io import read_table


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens: one row per piece."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document: token count and digests of ids and decoded bytes."""
    return byte_bpe.encode_documents(read_table(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licenses.license_summary(licenses.scan_licenses(read_table(spark, data_dir, "documents")))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents of equal text and mark the one that stays."""
    return exact_duplicates.duplicate_groups(read_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector."""
    return nearest_vectors.nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document by kind and place."""
    return secret_scan.secret_summary(secret_scan.find_secrets(read_table(spark, data_dir, "documents")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model trained on the labelled ones that are not held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))
    return scored.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", "predicted")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model trained on the labelled ones that are not held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = quality.score_quality(docs, quality.train_quality(docs, labels))
    return scored.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", "predicted")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents (5-word shingles, similarity of 0.85) and mark the one that stays."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents")).drop("place")


def text_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the strings of 400 bytes that occur more than once: sizes, digests and the bytes left."""
    return repeated_text.remove_repeated_text(read_table(spark, data_dir, "documents"), with_bytes=True)


def mixed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens that each hold every source in its share of the corpus."""
    return mixture_packing.pack_mixture(read_table(spark, data_dir, "documents"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, their errors by vector and label, and a digest of the codebooks."""
    return vector_codes.code_report(*vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings")))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
