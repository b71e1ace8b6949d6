"""Test collocations against brute-force phrase counts and quotient filters against a Counter."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from courtsight.llm import collocations, quotient_filter, word_ids
from courtsight.llm.collocations import select_top_phrases, count_phrases, score_phrases
from courtsight.llm.queries import PHRASE_COLLOCATIONS_SQL, phrase_collocations
from courtsight.llm.quotient_filter import NgramKeyCodec, merge, split
from courtsight.runtime import create_small_dataframe
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.helpers import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    read_input_docs,
    write_corpus,
)

COUNTS_SCHEMA = "lang string, words array<string>, count long, n long"


def make_collocation_docs() -> list[Doc]:
    """Generate documents that randomly mix a few words, fixed phrases and every separator."""
    rng = random.Random(0)
    words = [
        "a",
        "A",
        "b",
        "é",
        "É",
        "￮",
        "\U0001f3c0",
        "x\0y",
        "New York",
        "p q r s t u",
    ]
    separators = [*" " * 40, "\t", "  ", *".,;:!?\n\x0b\x0c\r", "\xa0"]
    docs = []
    for doc_id in range(300):
        text = "".join(rng.choice(words) + rng.choice(separators) for _ in range(30))
        docs.append(
            Doc(doc_id, text + "a", rng.choice(["en", "en", "de", "und", None]))
        )
    return [*docs, Doc(300, "ha " * 150), *EDGE_CASE_DOCS]


def reference_collocations(
    docs: list[Doc], min_count: int, percent: int, top_k: int
) -> list[tuple]:
    rows = []
    for lang in sorted({doc.lang or "und" for doc in docs}):
        counts = Counter()
        for doc in (doc for doc in docs if (doc.lang or "und") == lang):
            for segment in re.split(
                rb"[.,;:!?\x0A-\x0D]", (doc.text or "").encode().lower()
            ):
                words = re.findall(rb"[^ \t]+", segment)
                for size in range(1, 6):
                    counts.update(zip(*(words[offset:] for offset in range(size))))
        n = sum(count for words, count in counts.items() if len(words) == 1)
        frequent = {
            b" %s " % b" ".join(w): w
            for w, a in counts.items()
            if a >= min_count and len(w) > 1
        }
        ranked = []
        for phrase, words in frequent.items():
            a, superphrase_counts = counts[words], (
                counts[w] for p, w in frequent.items() if phrase in p and p != phrase
            )
            if all(100 * count < percent * a for count in superphrase_counts):
                split_counts = [
                    (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
                ]
                scores = [
                    1000 * a * n // (left * right) for left, right in split_counts
                ]
                ranked.append(
                    (-min(scores), -a, phrase[1:-1], *split_counts[np.argmin(scores)])
                )
        for rank, (score, a, phrase, *split_counts) in enumerate(
            sorted(ranked)[:top_k], 1
        ):
            rows.append((lang, rank, phrase.decode(), -a, *split_counts, n, -score))
    return rows


@pytest.mark.parametrize(
    ("words", "id_bits"), [(2, 1), (2, 32), (3, 7), (4, 17), (5, 33)]
)
def test_merged_filters_preserve_all_ngrams_and_counts(words, id_bits):
    rng = np.random.default_rng(0)
    codec = NgramKeyCodec(words, id_bits)
    ids = np.append(rng.integers(1 << id_bits, size=9), (1 << id_bits) - 1)
    shards = [ids[rng.zipf(1.4, (words, size)) % 10] for size in (1, 50, 3_000)]
    filters = []
    for ngrams, prefix_bits in zip(shards, (0, 1, 2)):
        key_counts = quotient_filter._sum_counts_by_key(
            codec.keys(ngrams), np.ones(ngrams.shape[1], np.int64)
        )
        filters += split(codec, *key_counts, prefix_bits)
    keys, counts = merge(codec, filters)
    actual = dict(zip(map(tuple, codec.ngrams(keys).T.tolist()), counts.tolist()))
    assert actual == Counter(map(tuple, np.hstack(shards).T.tolist()))


def test_filter_is_smaller_than_packed_keys():
    codec = NgramKeyCodec(2, 16)
    ngrams = np.random.default_rng(0).integers(1 << 16, size=(2, 100_000))
    (full_filter,) = split(
        codec,
        *quotient_filter._sum_counts_by_key(codec.keys(ngrams), np.ones(100_000, int)),
        0,
    )
    assert (
        sum(len(part) for part in full_filter if isinstance(part, bytes))
        < 2.5 * full_filter.size
    )


def test_job_matches_reference_sql(spark, ten_leagues, tmp_path):
    corpus = write_corpus(
        tmp_path, read_input_docs(ten_leagues) + make_collocation_docs(), {}
    )
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{corpus}/documents.parquet'"
        )
        expected = conn.sql(PHRASE_COLLOCATIONS_SQL).to_arrow_table()
    assert {phrase.count(" ") for phrase in expected["phrase"].to_pylist()} == {
        1,
        2,
        3,
        4,
    }
    assert_same_rows(phrase_collocations(spark, corpus), expected)


def test_matches_reference_with_many_rounds_saturated_sieve_and_vocabulary_join(
    spark, monkeypatch
):
    monkeypatch.setattr(quotient_filter, "SPLIT_BITS", 2)
    monkeypatch.setattr(collocations, "MAX_SIEVE_BITS", 6)
    monkeypatch.setattr(word_ids, "_WORDS_PER_GROUP", 20)
    monkeypatch.setattr(word_ids, "MAX_BROADCAST_BYTES", 0)
    counts_df = count_phrases(
        documents(spark, make_collocation_docs()), min_count=4, filter_keys=500
    )
    for percent, top_k in ((100, 10_000), (60, 25)):
        actual = collect_sorted_rows(
            select_top_phrases(score_phrases(counts_df, percent), top_k)
        )
        assert actual == reference_collocations(
            make_collocation_docs(), 4, percent, top_k
        )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    a, n = 10**14 + 1, 3 * 10**17 - 1
    counts = {
        "x": 6 * a,
        "y": 9 * a,
        "z": 4 * a,
        "x y": 3 * a,
        "y z": 2 * a,
        "x y z": a,
    }
    rows = [("en", phrase.split(), count, n) for phrase, count in counts.items()]
    scored_df = score_phrases(
        create_small_dataframe(spark, rows, COUNTS_SCHEMA)
    ).filter("phrase = 'x y z'")
    assert collect_sorted_rows(scored_df, "l", "r", "score") == [
        (6 * a, 2 * a, 1000 * n // (12 * a))
    ]
