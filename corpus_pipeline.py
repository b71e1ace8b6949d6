"""Five-stage pipeline that converts a raw corpus into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last return exactly
the `documents` schema. Empty input produces empty output at every stage.
Very long texts are classified, deduplicated and sampled as one document; only packing splits them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from courtsight.llm.corpus import (
    DOCUMENT_TYPES,
    in_fold,
    filter_documents_by_key,
    read_documents,
    read_labels,
)
from courtsight.llm.mixing import balance_corpus
from courtsight.llm.packing import pack_pieces, tokenize_pieces
from courtsight.llm.quality_classifier import classify_quality
from courtsight.llm.repeats import remove_repeats
from courtsight.llm.scratch import store
from courtsight.llm.simhash import drop_near_duplicates
from courtsight.sources.outputs import Outputs

# A repeated passage is removed if it reaches either the word or the byte threshold.
PASSAGE_WORDS = 51
PASSAGE_BYTES = 250


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, holding out 20% of labels for auditing.

    Null text is treated as empty, and duplicate rows are kept or dropped together. If there are no
    labels, all documents are kept.
    """
    train_labels = read_labels(spark, sf_dir).filter(~in_fold(0, 5))
    accepted_df = classify_quality(docs, train_labels).filter("predicted = 1")
    return filter_documents_by_key(docs.select(*DOCUMENT_TYPES), accepted_df)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the lowest ID in each group.

    Duplicate rows are reduced to one row. All null and empty texts count as a single group.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_TYPES))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a repeated passage and drop documents that become blank.

    Documents with no repeated passages, including those with null or empty text, are unchanged.
    """
    deduped_df = remove_repeats(
        docs.select(*DOCUMENT_TYPES), PASSAGE_BYTES, min_words=PASSAGE_WORDS
    )
    is_unchanged = size("spans") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("kept_text"))
    result_df = deduped_df.filter(is_unchanged | col("kept_text").rlike(r"\S"))
    result_df = result_df.withColumns({"text": col("kept_text"), "n_chars": n_chars})
    return result_df.select(*DOCUMENT_TYPES)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing across sources, languages and topics.

    A null source or language is its own category, and duplicate rows are sampled together.
    """
    return filter_documents_by_key(
        docs.select(*DOCUMENT_TYPES), balance_corpus(docs).filter("sampled")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token `ids`, `sequence_id` and `offset`.

    Null or empty text produces only the end-of-text token ID.
    """
    return pack_pieces(tokenize_pieces(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result to shared storage and reading it back.

    If `output_dir` is set, results are persisted there and a restarted run skips completed stages.
    Use a separate output directory for each input dataset.
    """
    docs = read_documents(spark, sf_dir)
    outputs = output_dir and Outputs(spark, output_dir)
    for name, stage in STAGES:
        if not outputs:
            docs = store(stage(spark, docs, sf_dir), name)
        elif outputs.exists(name):
            docs = outputs.read(name)
        else:
            docs = outputs.write(name, stage(spark, docs, sf_dir))
    return docs
