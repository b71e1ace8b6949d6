"""Test language identification on held-out texts, multiple scripts and unseen languages."""

from __future__ import annotations

import re
import zlib

import numpy as np

from courtsight.llm import language_id
from courtsight.llm.language_id import LanguageCentroids, ngram_counts
from courtsight.llm.queries import predicted_languages
from tests.helpers import to_sorted_pandas, collect_sorted_rows
from tests.llm.helpers import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    read_input_docs,
    make_docs,
    random_text,
    write_corpus,
)

# Synthetic alphabets for two languages, one of which has two scripts.
ALPHABETS = [("en", "etaoinshrdlu"), ("sr", "абвгдежз"), ("sr", "čćžšjkv")]


def reference_counts(text: str) -> np.ndarray:
    data = b" " + b" ".join(re.findall(b"[a-z\x80-\xff]+", text.lower().encode()))
    counts = np.zeros(2**13)
    for start in range(len(data)):
        for length in (2, 3, 4):
            ngram = int.from_bytes(data[start : start + length].ljust(length))
            counts[ngram * 0x9E3779B1 % 2**32 // 2**19] += 1
    return counts


def l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_centroids_and_predictions_match_numpy_reference(spark):
    scripts = enumerate(ALPHABETS * 8)
    train_docs = [
        Doc(n, random_text(n, 20 + 5 * n, alphabet), lang)
        for n, (lang, alphabet) in scripts
    ]
    test_texts = [
        random_text(n, n, alphabet)
        for n in (2, 400)
        for alphabet in ("ETAoinshrdlu1", "čćžšjkv")
    ]
    model = LanguageCentroids.fit(
        documents(spark, train_docs), centroids=2, accepted_share=0.75
    )
    counts = np.array(
        [
            reference_counts(text)
            for text in [*(d.text for d in train_docs), *test_texts]
        ]
    )
    idf = 1 + np.log(
        (1 + len(train_docs)) / (1 + (counts[: len(train_docs)] > 0).sum(axis=0))
    )
    train_vectors, test_vectors = np.split(
        l2_normalize_rows(np.sqrt(counts) * idf), [len(train_docs)]
    )

    cosines, radii = [], []
    for lang_id, lang in enumerate(["en", "sr"]):
        vectors = train_vectors[[doc.lang == lang for doc in train_docs]]
        nearest = (vectors @ model.centroids[model.owners == lang_id].T).argmax(axis=1)
        centroids = l2_normalize_rows(
            np.array([vectors[nearest == n].sum(axis=0) for n in range(2)])
        )
        np.testing.assert_allclose(
            model.centroids[model.owners == lang_id], centroids, atol=1e-5
        )
        radii.append(
            np.quantile(
                1 - (vectors @ centroids.T).max(axis=1), 0.75, method="inverted_cdf"
            )
        )
        cosines.append((test_vectors @ centroids.T).max(axis=1))
    np.testing.assert_allclose(model.radius, radii, atol=1e-3)

    actual = to_sorted_pandas(
        model.identify(documents(spark, make_docs(test_texts))), "doc_id"
    )
    lang_ids = np.argmax(cosines, axis=0)
    cosines = np.max(cosines, axis=0)
    np.testing.assert_allclose(actual.cosine, cosines, atol=1e-5)
    assert list(actual.nearest_language) == [
        ["en", "sr"][lang_id] for lang_id in lang_ids
    ]
    assert list(actual.language == "und") == list(
        1 - cosines > np.take(radii, lang_ids)
    )
    assert set(actual.language) == {"en", "sr", "und"}


def test_language_ties_are_broken_alphabetically(spark):
    docs_df = documents(
        spark, [Doc(n, random_text(0, 50), lang) for n, lang in enumerate(["nn", "nb"])]
    )
    assert (
        collect_sorted_rows(
            LanguageCentroids.fit(docs_df).identify(docs_df), "language"
        )
        == [("nb",)] * 2
    )


def test_predicts_held_out_languages_without_label_leakage(
    spark, ten_leagues, tmp_path
):
    docs = read_input_docs(ten_leagues)
    actual = to_sorted_pandas(predicted_languages(spark, ten_leagues), "doc_id")
    assert list(actual.held_out) == [
        zlib.crc32(b"%d" % doc.doc_id) % 4 == 2 for doc in docs
    ]
    assert (actual.lang_pred == [doc.lang for doc in docs])[
        actual.held_out
    ].mean() >= 0.98
    assert actual.score.between(0, 1).all() and actual.rejected.mean() < 0.03

    relabeled = [
        doc._replace(lang="xx") if is_held_out else doc
        for doc, is_held_out in zip(docs, actual.held_out)
    ]
    rerun_df = predicted_languages(
        spark, write_corpus(tmp_path, reversed(relabeled), {})
    )
    np.testing.assert_allclose(
        to_sorted_pandas(rerun_df, "doc_id").score, actual.score, atol=1e-6
    )


def test_scripts_get_separate_centroids_and_unseen_languages_are_rejected(spark):
    train_docs = [
        Doc(doc_id, random_text(doc_id, 40 + doc_id, alphabet), lang)
        for doc_id, (lang, alphabet) in enumerate(ALPHABETS * 40)
    ]
    model = LanguageCentroids.fit(
        documents(spark, train_docs), centroids=4, clustered_texts=30
    )
    test_texts = [
        random_text(999, 100, alphabet)
        for _, alphabet in [*ALPHABETS, (None, "αβγδεζ")]
    ]
    actual = to_sorted_pandas(
        model.identify(documents(spark, make_docs(test_texts))), "doc_id"
    )
    assert list(actual.language) == ["en", "sr", "sr", "und"]
    assert actual.cosine[1:3].min() > 0.8 and actual.nearest_language[3] != "und"


def test_edge_case_docs_are_undetermined_only_without_letters(spark):
    docs_df = documents(spark, EDGE_CASE_DOCS)
    actual = collect_sorted_rows(
        LanguageCentroids.fit(docs_df).identify(docs_df), "doc_id", "nearest_language"
    )
    assert len(actual) == len(EDGE_CASE_DOCS)
    assert [doc_id for doc_id, nearest in actual if nearest != "en"] == [
        900,
        901,
        902,
        908,
    ]

    untrained_df = LanguageCentroids.fit(docs_df.where("lang IS NULL")).identify(
        docs_df
    )
    assert set(collect_sorted_rows(untrained_df, "language", "cosine", "owner")) == {
        ("und", 0, "theirs")
    }


def test_ngram_counts_are_unchanged_by_chunking(monkeypatch):
    text = random_text(1, 500, "aBé中")
    expected = ngram_counts(text)
    monkeypatch.setattr(language_id, "_BYTES_AT_ONCE", 100)
    np.testing.assert_array_equal(
        ngram_counts(text.upper().replace(" ", ", ")), expected
    )
