"""Test that every corpus job processes a multi-megabyte text without truncation."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from courtsight.llm import queries
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import Doc, random_text, write_corpus

NUM_WORDS = 400_000
TEXT_SUFFIX = " " + random_text(1, 100) + ". The End" * 100


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    """Write a synthetic corpus with a 2.4 MB text drawn from a few hundred words.

    The text ends with a passage shared with another document, then a repeated phrase.
    """
    long_text = " ".join(
        random.Random(0).choices(random_text(0, 300).split(), k=NUM_WORDS)
    )
    docs = [
        Doc(1, long_text + TEXT_SUFFIX),
        Doc(2, random_text(1, 100)),
        Doc(3, random_text(2, 100)),
    ]
    return write_corpus(tmp_path_factory.mktemp("long"), docs, {})


@pytest.mark.parametrize(
    ("job", "holds"),
    [
        (queries.packing_plan, f"start > {NUM_WORDS}"),
        (
            queries.repeated_passages,
            f"n_removed BETWEEN {len(TEXT_SUFFIX) - 2} AND {len(TEXT_SUFFIX)}",
        ),
        (queries.document_fingerprints, "size(fingerprint) = 128"),
        (queries.near_duplicates, "component_id = 1"),
        (queries.quality_scores, "score BETWEEN 0 AND 1"),
        (queries.quality_verdicts, f"n_words = {NUM_WORDS + 300}"),
        (queries.source_mixture, f"n_tokens > {NUM_WORDS}"),
        (queries.language_model_scores, f"n_tokens = {NUM_WORDS + 301}"),
        (queries.unigram_token_counts, f"n_tokens > {NUM_WORDS}"),
        (queries.predicted_languages, "lang_pred = 'en'"),
        (queries.sharded_tokens, f"n_tokens > {NUM_WORDS}"),
        (
            queries.collapsed_repetitions,
            f"element_at(runs, -1).start = {NUM_WORDS + 100}",
        ),
    ],
)
def test_job_does_not_truncate_long_text(spark, corpus, job, holds):
    assert (1, True) in collect_sorted_rows(
        job(spark, corpus).filter("doc_id = 1").selectExpr("doc_id", holds)
    )


def test_counts_phrases_at_end_of_long_text(spark, corpus):
    actual = collect_sorted_rows(
        queries.phrase_collocations(spark, corpus), "phrase", "a", "n"
    )
    assert ("the end", 100, NUM_WORDS + 500) in actual


def test_every_pipeline_stage_handles_long_text(spark, corpus):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    outputs = [
        stage(spark, docs_df, corpus).filter("doc_id = 1")
        for _, stage in corpus_pipeline.STAGES
    ]
    accepted, distinct, trimmed, sampled, pieces = (df.count() for df in outputs)
    assert (
        (accepted, distinct, trimmed) == (1, 1, 1)
        and sampled <= 1
        and pieces > NUM_WORDS / 2048
    )
