"""A class-based bigram language model (Brown et al., 1992) for perplexity scoring.

    P(word | previous word) = P(class | previous class) * P(word | class)

Each text is tokenized into ASCII-lowercased words plus one end token. Counts for all training words
are stored in a table, with no vocabulary cutoff. Classes are learned by exchange clustering over
the bigrams of all training texts. Words that occur at least twice are clustered individually, while
singletons and out-of-vocabulary words are grouped by suffix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    right,
    shiftright,
)
from pyspark.sql.types import StructType

from courtsight.llm.batches import (
    Batches,
    get_string_buffers,
    sum_arrays,
    slice_text_batches,
)
from courtsight.llm.bigrams import (
    UNIT_BITS,
    UnitValues,
    count_pairs,
    estimate_hot_words,
    coalesce_by_tokens,
    build_adjacency_lists,
)
from courtsight.llm.corpus import text_or_empty
from courtsight.llm.exchange import count_class_bigrams, exchange_classes
from courtsight.llm.exchange_sweeps import MAX_CLASSES, Exchange, count_leading_bigrams
from courtsight.llm.lexicon import find_word_indices
from courtsight.llm.parameters import read_parameters, write_parameters
from courtsight.llm.scratch import COMPRESSION, store, workspace
from courtsight.llm.split_texts import WORDS_PER_BUCKET, SplitTexts
from courtsight.sources.folders import Folder

# Maximum number of units (most frequent first) whose classes are collected and sent to every task.
MAX_LISTED_UNITS = 1 << 23

_SUFFIX_CHARS = 3
_BOUNDARY, _OTHER, _FIRST_ENDING = range(3)
# Number of low bits of `monotonically_increasing_id` that hold the row index within a partition.
_ROW_BITS = 33

_PARAMETER_TYPES = {
    "endings": "array<string>",
    "unit_classes": "binary",
    "transitions": "array<array<double>>",
    "types": "array<double>",
    "smoothing": "double",
}


@dataclass(frozen=True)
class UnitVocabulary:
    """Clustering units: the text boundary, a fallback, suffixes (`endings`) and repeated words.

    `vocabulary` holds the `word`, `count` and `unit` of every training word.
    """

    vocabulary: DataFrame
    endings: pa.Array
    size: int

    @classmethod
    def number(
        cls, word_counts: DataFrame, endings: int, scratch: Folder
    ) -> UnitVocabulary:
        """Assign ids to the top `endings` singleton suffixes, then repeated words, by frequency."""
        singletons = word_counts.filter("count = 1")
        suffix_counts = singletons.groupBy(
            right("word", lit(_SUFFIX_CHARS)).alias("word")
        ).count()
        suffixes = suffix_counts.orderBy(desc("count"), "word").limit(endings).toArrow()
        suffixes = suffixes["word"].combine_chunks()

        repeated = word_counts.filter("count > 1").orderBy(desc("count"), "word")
        repeated = store(
            repeated.withColumn("id", monotonically_increasing_id()), "ids", scratch
        )
        partition_id = shiftright("id", _ROW_BITS).cast("int")
        row_counts = dict(repeated.groupBy(partition_id).count().collect())
        row_counts = [
            row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)
        ]
        offsets = np.cumsum([_FIRST_ENDING + len(suffixes), *row_counts]).tolist()
        if offsets[-1] >> UNIT_BITS:
            raise ValueError(
                f"{offsets[-1]} units cannot be numbered in {UNIT_BITS} bits"
            )

        @arrow_udf("long")
        def get_suffix_units(words: pa.Array) -> pa.Array:
            return pa.array(_map_suffixes_to_units(words, suffixes), pa.int64())

        unit_id = lit(offsets)[partition_id] + col("id") % (1 << _ROW_BITS)
        vocabulary = repeated.withColumn("unit", unit_id).drop("id")
        vocabulary = vocabulary.unionByName(
            singletons.withColumn("unit", get_suffix_units("word"))
        )
        vocabulary = vocabulary.withColumn("unit", col("unit").cast("int"))
        return cls(store(vocabulary, "vocabulary"), suffixes, offsets[-1])

    def merged_by_class(
        self, classes: DataFrame, cutoff: int, n_classes: int
    ) -> UnitVocabulary:
        """Return a vocabulary with unit ids from `cutoff` up merged into one unit per class."""
        merged = self.vocabulary.join(classes, "unit").withColumn(
            "unit", cutoff + col("value")
        )
        vocabulary = self.vocabulary.filter(col("unit") < cutoff).unionByName(
            merged.drop("value")
        )
        return UnitVocabulary(
            store(vocabulary, "vocabulary"), self.endings, cutoff + n_classes
        )

    def of(self, words: pa.Array) -> np.ndarray:
        """Look up unit ids for a small array of words, using the suffix for unseen words."""
        query_df = self.vocabulary.sparkSession.createDataFrame(
            pa.table({"word": words})
        )
        matches = self.vocabulary.join(
            broadcast(query_df), "word", "left_semi"
        ).toArrow()
        indices = find_word_indices(words, matches["word"].combine_chunks())
        unit_ids = np.append(matches["unit"].to_numpy(), 0)[indices]
        return np.where(
            indices >= 0, unit_ids, _map_suffixes_to_units(words, self.endings)
        )

    def encode(self, texts: SplitTexts, smoothing: float) -> DataFrame:
        """Encode texts as unit ids and materialize them. Unseen words are mapped by suffix."""
        suffix_fallback = partial(_map_suffixes_to_units, endings=self.endings)
        return store(
            texts.encode(self.vocabulary, suffix_fallback, smoothing), "encoded"
        )


def _map_suffixes_to_units(words: pa.Array, endings: pa.Array) -> np.ndarray:
    suffix_indices = find_word_indices(
        pc.utf8_slice_codeunits(words, -_SUFFIX_CHARS), endings
    )
    return np.where(suffix_indices >= 0, _FIRST_ENDING + suffix_indices, _OTHER)


def _concat_with_boundaries(encoded: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch's unit ids with boundaries around each text, and the boundary positions."""
    data, offsets = get_string_buffers(encoded["text"])
    units = data.view(np.int32)
    offsets = offsets // units.itemsize
    return np.insert(units, offsets, _BOUNDARY), offsets + np.arange(len(offsets))


def _pairs(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        (units[:-1], units[1:])
        for units, _ in map(_concat_with_boundaries, slice_text_batches(batches))
    )


@dataclass(frozen=True)
class ClassModel:
    """A fitted class bigram model: unit vocabulary, class assignments and per-class counts.

    `transitions[a, b]` counts class b after class a. `types` counts distinct tokens per class.
    """

    units: UnitVocabulary
    classes: np.ndarray
    transitions: np.ndarray
    types: np.ndarray
    smoothing: float

    @classmethod
    def fit(cls, docs: DataFrame, *args, **kwargs) -> ClassModel:
        """Fit on the full text of every document. See `fit_and_score` for the options."""
        texts = docs.select(lit(0).alias("doc_id"), "text")
        return cls.fit_and_score(texts, lit(True), *args, **kwargs)[0]

    @classmethod
    def fit_and_score(
        cls,
        docs: DataFrame,
        is_training: Column,
        classes: int = 64,
        frequent_words: int = 1024,
        endings: int = 512,
        smoothing: float = 0.1,
        tolerance: float = 1e-3,
        max_listed_units: int = MAX_LISTED_UNITS,
    ) -> tuple[ClassModel, DataFrame]:
        """Fit on documents matching `is_training` (a predicate on `doc_id`) and score all `docs`.

        Texts are encoded once for both steps. An empty training set yields a uniform model.

        The top `frequent_words` are clustered first and guide the exchange clustering of all units.
        Iteration stops once the remaining moves' total estimated relative reduction in training
        perplexity is at most `tolerance`; with 0, once no single move helps. Classes of units
        beyond `max_listed_units` are kept in a table, which does not affect the results.
        """
        if classes > MAX_CLASSES:
            raise ValueError(f"there can be at most {MAX_CLASSES} classes")
        spark = docs.sparkSession
        with workspace(spark, "bigrams") as scratch:
            with workspace(spark, "words") as words_scratch:
                texts = SplitTexts.of(docs, is_training, words_scratch)
                word_counts = store(texts.word_counts(), "counts", words_scratch)
                n_tokens = word_counts.agg(F.sum("count")).first()[0] or 0
                units = UnitVocabulary.number(word_counts, endings, words_scratch)
                encoded = units.encode(texts, smoothing)
            train_df = encoded.filter(is_training).select("text")
            pairs = store(count_pairs(train_df, _pairs, n_tokens), "pairs", scratch)
            first_word_id = _FIRST_ENDING + len(units.endings)
            n_hot_units = min(units.size, first_word_id + estimate_hot_words(n_tokens))
            adjacency = store(
                build_adjacency_lists(pairs, n_tokens, n_hot_units),
                "neighbours",
                scratch,
            )
            pairs, adjacency = coalesce_by_tokens(pairs, n_tokens), coalesce_by_tokens(
                adjacency, n_tokens
            )

            bigrams = count_leading_bigrams(
                pairs, min(units.size, first_word_id + frequent_words + 1)
            )
            seed_classes = exchange_classes(bigrams, classes).astype(np.int32)
            n_listed = min(
                units.size, max(max_listed_units, n_hot_units, len(seed_classes))
            )
            tail_df = spark.range(n_listed, units.size).selectExpr(
                "int(id) unit", f"{seed_classes[-1]} value"
            )
            head_classes = seed_classes.take(np.arange(n_listed), mode="clip")
            exchange = Exchange(
                pairs, adjacency, n_hot_units, bigrams[:-1, :-1], scratch
            )
            (assignments, tail_df), transitions = exchange.run(
                UnitValues(head_classes, tail_df if n_listed < units.size else None),
                count_class_bigrams(bigrams, seed_classes, classes),
                tolerance,
            )
            if tail_df is not None:
                units = units.merged_by_class(tail_df, n_listed, classes)
                assignments = np.append(assignments, np.arange(classes))
        assignments = assignments.astype(np.min_scalar_type(classes))

        def add_type_counts(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            acc += np.bincount(assignments[batch["unit"].to_numpy()], minlength=classes)

        type_counts = sum_arrays(
            units.vocabulary.select("unit"), add_type_counts, (classes,)
        )
        type_counts[_BOUNDARY] = transitions.any()
        model = cls(units, assignments, transitions, type_counts, smoothing)
        return model, model._scores(encoded)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClassModel:
        """Load a saved model. The vocabulary remains a DataFrame backed by files under `path`."""
        params = read_parameters(spark, path, _PARAMETER_TYPES)
        transitions = np.array(params["transitions"])
        type_counts = np.array(params["types"])
        classes = np.frombuffer(
            params["unit_classes"], np.min_scalar_type(len(type_counts))
        )
        vocabulary = spark.read.parquet(f"{path}/vocabulary")
        units = UnitVocabulary(
            vocabulary, pa.array(params["endings"], pa.string()), len(classes)
        )
        return cls(units, classes, transitions, type_counts, params["smoothing"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. A partially written model cannot be loaded."""
        self.units.vocabulary.write.parquet(
            f"{path}/vocabulary", compression=COMPRESSION
        )
        params = {
            "endings": self.units.endings.to_pylist(),
            "unit_classes": self.classes.tobytes(),
        }
        write_parameters(spark, path, _PARAMETER_TYPES, params | vars(self))

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return int(self.transitions.sum())

    def transition_probabilities(self) -> np.ndarray:
        """Return P(class | previous class), with Witten-Bell interpolation against P(class)."""
        class_sizes = self.transitions.sum(axis=0) + self.smoothing
        n_successors = np.maximum((self.transitions > 0).sum(axis=1, keepdims=True), 1)
        interpolated = self.transitions + n_successors * class_sizes / class_sizes.sum()
        return interpolated / interpolated.sum(axis=1, keepdims=True)

    def emission_totals(self) -> np.ndarray:
        """Return the per-class denominators that normalize `count + smoothing` to P(word | class).

        Word classes reserve mass for one unknown word. The boundary class holds only the end token.
        """
        n_outcomes = self.types + 1
        n_outcomes[_BOUNDARY] = 1
        return self.transitions.sum(axis=0) + self.smoothing * n_outcomes

    def score(
        self, docs: DataFrame, words_per_bucket: int = WORDS_PER_BUCKET
    ) -> DataFrame:
        """Score each document under the model.

        Returns `doc_id`, `n_tokens`, `n_known`, `score`, `perplexity` and `unigram_score`. Scores
        are log10 probabilities of the full text; `unigram_score` is a unigram baseline with the
        same smoothing. A null or empty text consists of just the end token. Duplicate rows and null
        ids each produce an output row, long texts are not truncated, and extra columns are ignored.
        """
        with workspace(docs.sparkSession, "words") as scratch:
            texts = SplitTexts.of(docs, lit(False), scratch, words_per_bucket)
            return self._scores(self.units.encode(texts, self.smoothing))

    def _scores(self, encoded: DataFrame) -> DataFrame:
        bigram_scores = np.log10(
            self.transition_probabilities() / self.emission_totals()
        )
        classes = self.classes

        def add_class_scores(batches: Batches) -> Batches:
            for batch in slice_text_batches(batches):
                ids, boundaries = _concat_with_boundaries(batch)
                ids = classes.take(ids)
                class_scores = np.add.reduceat(
                    bigram_scores[ids[:-1], ids[1:]], boundaries[:-1]
                )
                stats = batch.drop_columns("text")
                stats = stats.append_column(
                    "n_words", pa.array(np.diff(boundaries) - 1)
                )
                yield stats.append_column("by_class", pa.array(class_scores))

        extra_fields = StructType.fromDDL("n_words long, by_class double")
        schema = StructType([*encoded.drop("text").schema, *extra_fields])
        stats_df = encoded.mapInArrow(add_class_scores, schema)

        n_end_tokens = self.transitions[:, _BOUNDARY].sum()
        n_tokens = col("n_words") + 1
        log_counts = col("log_count") + math.log10(n_end_tokens + self.smoothing)
        log_total = math.log10(self.tokens + self.smoothing * (self.types.sum() + 1))
        score = log_counts + col("by_class")
        return stats_df.select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (col("known") + int(n_end_tokens > 0)).alias("n_known"),
            score.alias("score"),
            F.pow(10, -score / n_tokens).alias("perplexity"),
            (log_counts - n_tokens * log_total).alias("unigram_score"),
        )
