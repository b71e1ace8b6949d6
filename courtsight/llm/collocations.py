"""Collocation mining: find phrases whose words co-occur far more often than expected by chance.

N-grams are counted exactly, one length at a time, in quotient filters keyed by word ids. An n-gram
can only be frequent if both of its (n-1)-grams are (the Apriori property), so most candidates are
pruned before counting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from courtsight.llm.batches import Batches
from courtsight.llm.corpus import join_lookup, text_bytes
from courtsight.llm.quotient_filter import FILTER_KEYS, NgramKeyCodec, count_ngrams
from courtsight.llm.scratch import store, workspace
from courtsight.llm.word_ids import GAP_ID, EncodedCorpus, read_sequences
from courtsight.operators.panel import union_by_name

UNKNOWN_LANGUAGE = "und"
# Log2 of the broadcast Bloom filter's maximum size in bits. A fuller filter just prunes less.
MAX_SIEVE_BITS = 28

_BLOOM_BITS_PER_PHRASE = 64
# 2**64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Rank each language's phrases in this many hash buckets first, then rank the buckets' top rows.
_RANKING_BUCKETS = 256


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    covered_percent: int = 100,
    top_k: int = 2_000,
) -> DataFrame:
    """Return the `top_k` collocations per language.

    Output columns are `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`. See
    `count_phrases`, `score_phrases` and `select_top_phrases` for edge cases and tie-breaking. The
    result is empty if the input is empty or has no frequent phrases.
    """
    phrase_counts = count_phrases(docs, min_count, max_words)
    return select_top_phrases(score_phrases(phrase_counts, covered_percent), top_k)


def count_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    filter_keys: int = FILTER_KEYS,
) -> DataFrame:
    """Count n-grams of 1 to `max_words` words that occur at least `min_count` times in a language.

    Returns `lang`, `words`, `count` and `n`, the language's total word count. Occurrences may
    overlap but never span punctuation, line breaks or documents, regardless of document length.
    Null text is treated as empty, a null language becomes 'und', and rows are not deduplicated.
    Ids and extra columns are ignored.
    """
    language = coalesce("lang", lit(UNKNOWN_LANGUAGE))
    texts = docs.select(language.alias("group"), text_bytes().alias("text"))
    with workspace(docs.sparkSession, "phrases") as scratch:
        corpus = EncodedCorpus.of(texts, min_count, scratch)
        ngram_dfs = [corpus.vocabulary.select(array("id").alias("ids"), "count")]
        for n_words in range(2, max_words + 1):
            ngram_df = _extend_phrases(
                corpus, ngram_dfs[-1], n_words, min_count, filter_keys
            )
            ngram_dfs.append(store(ngram_df, "frequent", scratch))

        exploded = union_by_name(ngram_dfs).select(
            "*", posexplode("ids").alias("place", "id")
        )
        decoded = join_lookup(exploded, corpus.vocabulary.drop("count"), ["id"])
        phrases = decoded.groupBy("group", "ids", "count").agg(
            expr(
                "cast(sort_array(collect_list((place, word))).word AS array<string>) AS words"
            )
        )
        phrase_counts = join_lookup(phrases, corpus.totals, ["group"])
        return store(
            phrase_counts.selectExpr("group AS lang", "words", "count", "n"), "phrases"
        )


def score_phrases(phrase_counts: DataFrame, covered_percent: int = 100) -> DataFrame:
    """Score each multi-word phrase from `count_phrases` by its minimum lift over two-way splits.

    A split scores floor(1000 * a * n / (l * r)), computed exactly, where `a` is the phrase count
    and `l` and `r` are the counts of its parts. Ties go to the first split. A phrase is dropped if
    a longer phrase containing it accounts for at least `covered_percent` of its occurrences.
    """
    counts = phrase_counts.select(
        "lang", _slice_phrase(1, size("words")).alias("part"), "count"
    )
    phrases = phrase_counts.filter("size(words) > 1").withColumnRenamed("count", "a")

    # Checking one-word extensions is enough, since longer extensions cannot be more frequent.
    subphrase = explode(
        array(*(_slice_phrase(start, size("words") - 1) for start in (1, 2)))
    )
    coverage = phrases.filter("size(words) > 2").select(
        "lang", subphrase.alias("phrase"), "a"
    )
    coverage = coverage.groupBy("lang", "phrase").agg(F.max("a").alias("covered"))
    phrases = phrases.withColumn("phrase", _slice_phrase(1, size("words")))
    phrases = phrases.join(coverage, ["lang", "phrase"], "left")
    phrases = phrases.filter(
        f"covered IS NULL OR 100 * covered < {covered_percent} * a"
    )

    splits = phrases.withColumn("k", explode(sequence(lit(1), size("words") - 1)))
    sides = {
        "l": _slice_phrase(1, col("k")),
        "r": _slice_phrase(col("k") + 1, size("words")),
    }
    for side, part in sides.items():
        splits = join_lookup(splits.withColumn("part", part), counts, ["lang", "part"])
        splits = splits.withColumnRenamed("count", side)
    score_sql = (
        "(cast(a AS decimal(19)) * n * 1000) div (cast(l AS decimal(19)) * r) AS score"
    )
    min_split = F.min(struct(expr(score_sql), "k", "l", "r")).alias("cut")
    scored_df = splits.groupBy("lang", "phrase", "a", "n").agg(min_split)
    return scored_df.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def select_top_phrases(scored_df: DataFrame, top_k: int) -> DataFrame:
    """Return the `top_k` phrases per language, ranked by score, then count, then UTF-8 order."""

    def get_top_k(df: DataFrame, *partition_cols: str | Column) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        return df.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= top_k
        )

    candidates = get_top_k(
        scored_df, "lang", pmod(xxhash64("phrase"), lit(_RANKING_BUCKETS))
    )
    rank = col("rank").cast("long")
    return get_top_k(candidates, "lang").select(
        "lang", rank, *scored_df.drop("lang").columns
    )


def _extend_phrases(
    corpus: EncodedCorpus,
    prev_ngrams: DataFrame,
    words: int,
    min_count: int,
    filter_keys: int,
) -> DataFrame:
    """Count the frequent n-grams of length `words`, given the frequent (n-1)-grams."""
    n_phrases, n_occurrences = prev_ngrams.agg(count("*"), F.sum("count")).first()
    hash_bits = min(
        ((n_phrases + 1) * _BLOOM_BITS_PER_PHRASE).bit_length(), MAX_SIEVE_BITS
    )
    bloom = prev_ngrams.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(prev_ngrams, words - 1, hash_bits)
    )

    def generate_candidates(batches: Batches) -> Iterator[np.ndarray]:
        for ids in read_sequences(batches):
            if len(ids) >= words:
                windows = sliding_window_view(ids, words - 1).T
                byte_idx, bit_idx = np.divmod(_hash_to_slots(windows, hash_bits), 8)
                maybe_frequent = (bloom.value[byte_idx] >> bit_idx & 1 == 1) & (
                    windows != GAP_ID
                ).all(axis=0)
                starts = np.flatnonzero(maybe_frequent[:-1] & maybe_frequent[1:])
                yield ids[starts + np.arange(words)[:, None]]

    codec = NgramKeyCodec(words, corpus.id_bits)
    n_expected = n_occurrences or 0
    return count_ngrams(
        corpus.sequences, generate_candidates, codec, n_expected, min_count, filter_keys
    )


def _build_bloom_filter(phrases: DataFrame, words: int, hash_bits: int) -> np.ndarray:
    """Build a single-hash Bloom filter over `phrases` and return its bitmap as a byte array."""

    @arrow_udf("long")
    def hash_phrases(ids: pa.Array) -> pa.Array:
        return pa.array(
            _hash_to_slots(ids.flatten().to_numpy().reshape(-1, words).T, hash_bits)
        )

    slots = phrases.select(hash_phrases("ids").alias("slot"))
    bitmasks = slots.groupBy(expr("slot div 64")).agg(
        expr("bit_or(shiftleft(1L, slot % 64))")
    )
    indices, values = (column.to_numpy() for column in bitmasks.toArrow())
    bitmap = np.zeros((1 << hash_bits) // 64, "<i8")
    bitmap[indices] = values
    return bitmap.view(np.uint8)


def _hash_to_slots(ngrams: np.ndarray, hash_bits: int) -> np.ndarray:
    hashes = np.zeros(ngrams.shape[1], np.uint64)
    for ids in ngrams:
        hashes = (hashes ^ ids.astype(np.uint64)) * _HASH_FACTOR
    return (hashes >> 64 - hash_bits).view(np.int64)


def _slice_phrase(first: int | Column, length: Column) -> Column:
    return array_join(F.slice("words", first, length), " ")
