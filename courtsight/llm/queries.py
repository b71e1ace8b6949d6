"""Jobs that run the corpus operators on the tables in an input directory."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, octet_length, sha2, size

from courtsight.llm.class_model import ClassModel
from courtsight.llm.collocations import mine_collocations
from courtsight.llm.corpus import (
    in_fold,
    read_documents,
    read_labels,
    text_bytes,
    get_tokenizer_path,
)
from courtsight.llm.language_id import LanguageCentroids
from courtsight.llm.mixing import balance_corpus
from courtsight.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces
from courtsight.llm.periodic_runs import add_periodic_runs
from courtsight.llm.phrase_fingerprints import add_fingerprints
from courtsight.llm.quality_classifier import classify_quality
from courtsight.llm.quality_rules import TEXT_METRICS, apply_quality_rules
from courtsight.llm.repeats import remove_repeats
from courtsight.llm.simhash import find_near_duplicate_groups
from courtsight.llm.token_counts import count_tokens
from courtsight.llm.token_shards import write_token_shards
from courtsight.runtime import new_scratch_path

# Equivalent DuckDB SQL for two of the jobs.
QUALITY_VERDICTS_SQL = (
    Path(__file__).parent / "sql" / "quality_verdicts.sql"
).read_text()
PHRASE_COLLOCATIONS_SQL = (
    Path(__file__).parent / "sql" / "phrase_collocations.sql"
).read_text()

SHARD_VOCABULARY = "word_bpe_49k.json"
SHARD_END_ID = 2


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the packed sequences and a checksum of its token IDs."""
    pieces = tokenize_pieces(read_documents(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed sequences with their token IDs."""
    return assemble_sequences(
        pack_pieces(tokenize_pieces(read_documents(spark, data_dir)))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeated-passage statistics and a digest of the remaining bytes for each document."""
    n_bytes = octet_length(text_bytes()).cast("long")
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Lempel-Ziv phrase fingerprint."""
    return add_fingerprints(read_documents(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of five label folds from training."""
    held_out = in_fold(0, 5)
    labels = read_labels(spark, data_dir).filter(~held_out)
    scored = classify_quality(read_documents(spark, data_dir), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality rules."""
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        *TEXT_METRICS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document sampling probabilities and draws to rebalance sources, languages and topics."""
    return balance_corpus(read_documents(spark, data_dir)).drop("document")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a class-based model with a 10% holdout."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 10)
    model, scores = ClassModel.fit_and_score(docs, ~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens under the most likely unigram segmentation."""
    return count_tokens(read_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training.

    `rejected` flags documents that are too far from the nearest language centroid to be accepted.
    """
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    model = LanguageCentroids.fit(docs.filter(~held_out))
    return model.identify(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        col("nearest_language").alias("lang_pred"),
        col("cosine").alias("score"),
        (col("language") != col("nearest_language")).alias("rejected"),
    )


def sharded_tokens(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token IDs to binary shards and return the documents they contain."""
    docs = read_documents(spark, data_dir)
    folder = folder or new_scratch_path(spark, "token-shards")
    shards = write_token_shards(
        docs, folder, SHARD_END_ID, get_tokenizer_path(SHARD_VOCABULARY)
    )
    return shards.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent phrases with the strongest word association in each language."""
    return mine_collocations(read_documents(spark, data_dir))


def collapsed_repetitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs and its text with each run collapsed to one period."""
    with_runs = add_periodic_runs(read_documents(spark, data_dir))
    return with_runs.select("doc_id", "n_words", "runs", "collapsed")
