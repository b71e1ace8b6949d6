"""Test bucketed word counting and encoding against a word-by-word reference."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from courtsight.llm.scratch import workspace
from courtsight.llm.split_texts import SplitTexts
from courtsight.runtime import create_small_dataframe
from tests.llm.helpers import EDGE_CASE_DOCS, documents, make_docs, words_of

BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
UNSEEN = -1


@pytest.fixture
def short_batches(spark):
    """Shrink Arrow batches so that a bucket's vocabulary and text rows each span several batches."""
    original_batch_size = spark.conf.get(BATCH_ROWS_SETTING)
    spark.conf.set(BATCH_ROWS_SETTING, 7)
    yield
    spark.conf.set(BATCH_ROWS_SETTING, original_batch_size)


@pytest.mark.parametrize("words_per_bucket", [40, 1_000_000])
def test_counts_and_encoding_match_per_word_reference(
    spark, short_batches, words_per_bucket
):
    sequences = np.random.default_rng(0).zipf(1.2, (60, 30)) % 500
    texts = [" ".join(f"W{word_id}é" for word_id in sequence) for sequence in sequences]
    docs = make_docs([*texts, *(doc.text for doc in EDGE_CASE_DOCS)])
    words_by_doc = {doc.doc_id: words_of(doc.text, fold_case=True) for doc in docs}
    counts = Counter(
        word for doc_id in words_by_doc if doc_id % 3 for word in words_by_doc[doc_id]
    )
    word_to_unit = {word: unit for unit, word in enumerate(counts)}
    entries = [(word, counts[word], unit) for word, unit in word_to_unit.items()]
    vocabulary_df = create_small_dataframe(
        spark, entries, "word string, count long, unit int"
    )

    with workspace(spark, "test") as scratch:
        is_counted = col("doc_id") % 3 != 0
        split_texts = SplitTexts.of(
            documents(spark, docs), is_counted, scratch, words_per_bucket
        )
        assert sorted(map(tuple, split_texts.word_counts().collect())) == sorted(
            counts.items()
        )
        encoded_rows = split_texts.encode(
            vocabulary_df,
            lambda unknown_words: np.full(len(unknown_words), UNSEEN),
            0.5,
        ).collect()

    assert sorted(row.doc_id for row in encoded_rows) == sorted(words_by_doc)
    for row in encoded_rows:
        doc_words = words_by_doc[row.doc_id]
        assert list(np.frombuffer(row.text, np.int32)) == [
            word_to_unit.get(w, UNSEEN) for w in doc_words
        ]
        assert row.known == sum(word in counts for word in doc_words)
        assert row.log_count == pytest.approx(
            sum(math.log10(counts[w] + 0.5) for w in doc_words)
        )
