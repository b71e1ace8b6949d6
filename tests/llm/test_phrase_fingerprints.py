"""Test fingerprint similarity against the exact Jaccard similarity of the full phrase sets."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from courtsight.llm.phrase_fingerprints import (
    add_fingerprints,
    fingerprint,
    estimate_jaccard_similarity,
    extract_lz78_phrases,
)
from courtsight.runtime import create_small_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import EDGE_CASE_DOCS, documents, random_text


def test_each_phrase_extends_an_earlier_phrase():
    assert extract_lz78_phrases("abababéab") == {"a", "b", "ab", "abé"}
    assert extract_lz78_phrases("aaaaaaa") == {"a", "aa", "aaa"}


def test_similarity_is_exact_for_short_texts_and_approximate_for_long_texts(spark):
    long_text = random_text(1, 3_000)
    other_text = random_text(2, 3_000)
    short_pairs = [
        ("abababéab", "abba"),
        ("abc", "xyz"),
        ("abc", ""),
        (long_text, long_text),
    ]
    long_pairs = [
        (long_text, long_text[:size] + other_text[size:])
        for size in (0, 6_000, 12_000, 17_000)
    ]
    pairs = [
        (pair_id, *pair)
        for pair_id, pair in enumerate([*short_pairs, *long_pairs, ("", None)])
    ]
    pairs_df = create_small_dataframe(
        spark, pairs, "number int, first string, second string"
    )
    similarity = estimate_jaccard_similarity(
        fingerprint(col("first")), fingerprint(col("second"))
    )
    actual = [
        value for _, value in collect_sorted_rows(pairs_df.select("number", similarity))
    ]

    def compute_exact_jaccard(text_pairs: list[tuple[str, str]]) -> list[float]:
        return [
            len(extract_lz78_phrases(a) & extract_lz78_phrases(b))
            / len(extract_lz78_phrases(a) | extract_lz78_phrases(b))
            for a, b in text_pairs
        ]

    assert actual[:4] == compute_exact_jaccard(short_pairs) and actual[-1] == 1
    assert actual[4:-1] == pytest.approx(compute_exact_jaccard(long_pairs), abs=0.12)


def test_edge_case_rows_get_one_fingerprint_per_text(spark):
    rows = add_fingerprints(documents(spark, EDGE_CASE_DOCS)).collect()
    text_signatures = {(row.text or "", tuple(row.fingerprint)) for row in rows}
    assert len(rows) == len(EDGE_CASE_DOCS) and {row.score for row in rows} == {
        "theirs"
    }
    assert (
        len(text_signatures)
        == len(dict(text_signatures))
        == len({hashes for _, hashes in text_signatures})
    )
    assert (
        dict(text_signatures)[""] == ()
        and max(len(hashes) for _, hashes in text_signatures) == 128
    )
