"""The corpus operators applied to the tables of a folder.

Each job takes a session and a folder of Parquet tables, reads every document
whole and returns one row for each document, or for each piece of one.  Models
learn from fixed folds of the documents; ``held_out`` marks those left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.llm import alignment, centroids, digest, language, licenses, lm, mixing, packing, pieces, quality, rules, simhash, spans
from flowmill.llm.batches import in_fold, materialize
from flowmill.sources.tables import load


def language_id(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs, held_out = load(spark, root, "documents"), in_fold("doc_id", 4, 2)
    model = language.fit(docs, ~held_out)
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(load(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    held_out = in_fold("doc_id", 5, 0)
    measured = materialize(quality.measure(load(spark, root, "documents")), "quality-stats")
    labels = load(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(measured.where(~held_out).join(labels, "doc_id"))
    return quality.score(measured, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def text_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digest of every document, beside an edited form of it and the document after it."""
    found = digest.compare_with_next(load(spark, root, "documents"))
    return found.withColumns({c: F.lower(F.hex(c)) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")})


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Length and checksums of every document's SentencePiece ids and of their decoded text."""
    found = pieces.encode_documents(load(spark, root, "documents"), columns=("packed", "decoded", "covered"))
    return found.select("doc_id", (F.length("packed") / 4).cast("long").alias("n_tokens"), F.sha2("packed", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"), F.col("covered").alias("covered_bytes"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return rules.apply_rules(load(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "mean_word_chars", "symbol_share", "stop_word_share", "dup_line_share")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them."""
    held_out = in_fold("doc_id", 7, 2)
    found = lm.score_texts(load(spark, root, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place in the training windows."""
    return packing.pack_documents(load(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier document, or place, has."""
    return spans.remove_repeats(load(spark, root, "documents")).select("doc_id", "text", "removed_chars")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document."""
    return licenses.scan_licenses(load(spark, root, "documents"))


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Linked tokens of two tokenizers in every document, and how usual the links are in the corpus."""
    return alignment.align_tokenizers(load(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mixing.words_taken(load(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding and its distance from the centroid."""
    return centroids.cluster_vectors(load(spark, root, "embeddings"))
