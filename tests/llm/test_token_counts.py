"""Test token counts against exhaustive segmentation and a per-word Viterbi reference."""

from __future__ import annotations

import math
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from courtsight.llm.queries import unigram_token_counts
from courtsight.llm.token_counts import (
    WORD_START,
    ForwardTrie,
    count_tokens,
    load_pieces,
)
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    read_input_docs,
    sort_rows,
    words_of,
)

PIECES = {"a": -1.3, "b": -1.7, "ab": -2.1, "bab": -2.9, "aab": -4.75, "bbbb": -3.01}


def segmentations(word: str):
    if not word:
        yield []
    for piece in PIECES:
        if word.startswith(piece):
            yield from ([piece, *rest] for rest in segmentations(word[len(piece) :]))


def assert_counts(counts_df, docs: list[Doc], pieces: dict[str, float]) -> None:
    max_piece_length = max(map(len, pieces))
    byte_score = min(pieces.values()) - 1

    @cache
    def segment(word: str) -> tuple[float, int]:
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            n_bytes = len(word[end - 1].encode())
            candidates = [
                (best[start][0] + pieces[word[start:end]], best[start][1] + 1)
                for start in range(max(end - max_piece_length, 0), end)
                if word[start:end] in pieces
            ]
            candidates.append(
                (best[-1][0] + n_bytes * byte_score, best[-1][1] + n_bytes)
            )
            best.append(max(candidates, key=lambda candidate: candidate[0]))
        return best[-1]

    expected = []
    for doc in docs:
        word_results = [segment(WORD_START + word) for word in words_of(doc.text)]
        expected.append(
            (
                doc.doc_id,
                len(word_results),
                sum(n for _, n in word_results),
                sum(s for s, _ in word_results),
            )
        )
    actual, expected = collect_sorted_rows(counts_df), sort_rows(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])


@given(st.lists(st.text("ab", min_size=1, max_size=9)))
def test_trie_scores_each_prefix_once_and_finds_optimal_segmentation(words):
    trie = ForwardTrie(PIECES)
    for word in sorted(words):
        candidates = [
            (sum(map(PIECES.get, segmentation)), len(segmentation))
            for segmentation in segmentations(word)
        ]
        n_tokens, score = trie.insert(word)
        assert (
            score == pytest.approx(max(candidates)[0])
            and (pytest.approx(score), n_tokens) in candidates
        )
    assert trie.nodes == len(
        {word[: n + 1] for word in words for n in range(len(word))}
    )


def test_unknown_character_falls_back_to_one_token_per_byte():
    assert ForwardTrie(PIECES).insert("ab中a")[0] == 5


def test_job_counts_tokens_for_entire_corpus(spark, one_league):
    pieces = load_pieces()
    assert sum(map(math.exp, pieces.values())) == pytest.approx(1)
    assert_counts(
        unigram_token_counts(spark, one_league), read_input_docs(one_league), pieces
    )


@pytest.mark.parametrize("max_common_words", [1, 5_000])
def test_edge_case_counts_match_for_map_side_and_join_paths(spark, max_common_words):
    pieces = load_pieces()
    counts_df = count_tokens(documents(spark, EDGE_CASE_DOCS), pieces, max_common_words)
    assert_counts(counts_df, EDGE_CASE_DOCS, pieces)
