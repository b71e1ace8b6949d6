"""Corpus word counts, and per-document sums of word-level metrics from a lookup table.

A word is a run of characters other than ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
)
from pyspark.sql.types import StructType

from courtsight.llm.batches import Batches, slice_text_batches
from courtsight.llm.corpus import text_or_empty
from courtsight.llm.scratch import store

# Limits on the number and length of the words broadcast to every task.
MAX_COMMON_WORDS = 1 << 20
MAX_COMMON_WORD_BYTES = 32


class EncodedWords(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in reading order.

    For each word, `codes` holds its index in `distinct` and `owners` holds the index of its text.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    texts: int

    @classmethod
    def of(cls, texts: pa.Array, fold_case: bool) -> EncodedWords:
        """Split texts into words, lowercasing ASCII letters if `fold_case` is set."""
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if fold_case else texts
        )
        words = pc.list_flatten(word_lists)
        is_nonempty = pc.not_equal(words, "")
        encoded = words.filter(is_nonempty).dictionary_encode()
        text_idx = pc.list_parent_indices(word_lists).filter(is_nonempty)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_idx.to_numpy(),
            len(texts),
        )

    def places(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in a large `vocabulary` of distinct words, or -1 if missing."""
        indices = np.full(len(self.distinct) + 1, -1)
        indices[find_word_indices(vocabulary, self.distinct)] = np.arange(
            len(vocabulary)
        )
        return indices[self.codes]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word `values` for each text."""
        return np.bincount(self.owners, values, self.texts).astype(float)


def find_word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in `vocabulary`, or -1 if missing.

    Every call builds a hash table of `vocabulary`.
    """
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


def count_words(docs: DataFrame, fold_case: bool = False) -> DataFrame:
    """Return each distinct `word` and its corpus `count`, pre-aggregating before the shuffle."""

    def count_per_batch(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            words = EncodedWords.of(batch["text"], fold_case)
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.codes)}
            )

    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(count_per_batch, "word string, count long")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def sum_over_words(
    docs: DataFrame,
    lexicon: DataFrame,
    fold_case: bool = False,
    extra_metrics: Mapping[str, Callable[[EncodedWords], np.ndarray]] | None = None,
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Return `doc_id`, `n_words` and each `lexicon` metric summed over the document's words.

    `lexicon` is a materialized table of any size with `word`, `count` and the metric columns. Words
    missing from it contribute 0. Common words would be hot keys in a join, so they are looked up in
    a broadcast table and only rare words are joined. `extra_metrics` defines additional per-text
    metrics that are computed from the same tokenization.
    """
    metrics = {
        name: dtype for name, dtype in lexicon.dtypes if name not in ("word", "count")
    }
    extra_metrics = dict(extra_metrics or {})
    is_common = is_common_word(lexicon, max_common_words)
    common = lexicon.filter(is_common).drop("count").toArrow().combine_chunks()
    common = docs.sparkSession.sparkContext.broadcast(common)

    def sum_common_words(batches: Batches) -> Batches:
        vocabulary = common.value["word"].combine_chunks()
        # Append a 0 so that words missing from the vocabulary (index -1) contribute nothing.
        values = {
            name: np.append(common.value[name].to_numpy(), 0.0) for name in metrics
        }
        for batch in slice_text_batches(batches):
            words = EncodedWords.of(batch["text"], fold_case)
            indices = words.places(vocabulary)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.bincount(words.owners, minlength=words.texts),
                    "rare_words": group_words_by_text(words, indices < 0),
                    **{name: words.per_text(values[name][indices]) for name in metrics},
                    **{
                        name: metric_fn(words)
                        for name, metric_fn in extra_metrics.items()
                    },
                }
            )

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    metrics_ddl = "".join(f", {name} double" for name in [*metrics, *extra_metrics])
    new_fields = StructType.fromDDL(
        f"n_words long, rare_words array<string>{metrics_ddl}"
    )
    partial = texts.mapInArrow(
        sum_common_words, StructType([texts.schema["doc_id"], *new_fields])
    )
    partial = store(
        partial.withColumn("row", monotonically_increasing_id()), "word-sums"
    )

    rare = partial.select("row", explode("rare_words").alias("word"))
    rare = rare.join(lexicon.filter(~is_common), "word")
    rare_sums = rare.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in metrics)
    )
    totals = [
        (col(name) + coalesce(f"rare_{name}", lit(0))).cast(dtype).alias(name)
        for name, dtype in metrics.items()
    ]
    return partial.join(rare_sums, "row", "left").select(
        "doc_id", "n_words", *totals, *extra_metrics
    )


def is_common_word(lexicon: DataFrame, limit: int) -> Column:
    """Return a predicate matching at most `limit` of the most frequent short words.

    Words with equal counts are included or excluded together. Only the distinct counts are
    collected to the driver, and a corpus of n words has fewer than sqrt(2n) of them.
    """
    is_short = octet_length("word") <= MAX_COMMON_WORD_BYTES
    histogram = (
        lexicon.filter(is_short)
        .groupBy("count")
        .agg(count("*").alias("words"))
        .toArrow()
    )
    histogram = histogram.sort_by([("count", "descending")])
    excluded = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) > limit
    ]
    return is_short & (col("count") > int(excluded.max(initial=0)))


def group_words_by_text(words: EncodedWords, mask: np.ndarray) -> pa.Array:
    """Return one list per text of the words selected by `mask`."""
    offsets = np.searchsorted(words.owners[mask], np.arange(words.texts + 1))
    return pa.ListArray.from_arrays(offsets, words.distinct.take(words.codes[mask]))
