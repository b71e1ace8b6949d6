"""Test periodic run detection against a brute-force comparison of each text with its shifts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtsight.llm import periodic_runs
from courtsight.llm.ntt import PRIME, BlockMatcher
from courtsight.llm.periodic_runs import add_periodic_runs
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.helpers import (
    EDGE_CASE_DOCS,
    documents,
    sort_rows,
    make_docs,
    random_text,
    words_of,
)

REPEATED_UNITS = st.tuples(st.text("abc", min_size=1, max_size=11), st.integers(1, 7))
TEXTS = st.lists(REPEATED_UNITS, max_size=5).map(
    lambda runs: "".join(unit * n for unit, n in runs)
)


def reference_runs(
    words: list[str], min_repeats: int = 4, min_length: int = 6
) -> list[tuple]:
    """Return (start, length, period) for each run, ordered by start and period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = word_ids[period:] == word_ids[:-period]
        spans = np.flatnonzero(np.diff(matches, prepend=False, append=False)).reshape(
            -1, 2
        )
        for start, end in spans[
            np.diff(spans)[:, 0] + period >= max(min_length, min_repeats * period)
        ]:
            periods.setdefault((int(start), int(end - start) + period), period)
    return sorted(
        ((*run, period) for run, period in periods.items()), key=lambda run: run[::2]
    )


def reference_collapsed_text(words: list[str], runs: list[tuple]) -> str:
    """Join the words, dropping everything after the first period of each run."""
    dropped = {
        start + n for start, length, period in runs for n in range(period, length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def assert_runs_match_reference(
    texts: list[str], min_repeats: int = 4, min_length: int = 6
) -> None:
    actual = periodic_runs._analyze_texts(
        pa.array(texts), min_repeats, min_length
    ).to_pylist()
    for words, row in zip(map(words_of, texts), actual, strict=True):
        runs = reference_runs(words, min_repeats, min_length)
        assert [tuple(run.values()) for run in row["runs"]] == runs
        assert (row["n_words"], row["collapsed"]) == (
            len(words),
            reference_collapsed_text(words, runs),
        )


@pytest.mark.parametrize(("block", "size"), [(1, 2), (2, 8), (16, 64), (3, 32)])
def test_ntt_computes_exact_sums_of_squared_differences(block, size):
    values = np.random.default_rng(0).integers(
        PRIME, size=(block + size, 3), dtype=np.uint64
    )
    blocks = values[:block].astype(object)
    windows = values[block:].astype(object)
    shifts = range(size - block + 1)
    expected = [
        ((blocks - windows[d : d + block]) ** 2).sum(axis=0) % PRIME for d in shifts
    ]
    actual = BlockMatcher(size).squared_differences(values[:block], values[block:])
    assert actual.tolist() == np.array(expected).tolist()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(TEXTS, min_size=1, max_size=3),
    st.integers(1, 5),
    st.integers(2, 5),
    st.data(),
)
def test_detects_nested_and_overlapping_runs_in_adjacent_texts(
    texts, copies, min_repeats, data
):
    min_length = data.draw(st.sampled_from([1, 6, 30]))
    assert_runs_match_reference(
        [" ".join(text * copies) for text in texts] * 2, min_repeats, min_length
    )


def test_detects_every_period_at_minimum_length_but_not_below():
    rng, texts = random.Random(0), []
    for period in [*range(1, 130), 384, 385, 386, 387, 1_537, 1_538]:
        for length in (max(6, 4 * period) - 1, max(6, 4 * period)):
            run = (words_of(random_text(period, period)) * 6)[:length]
            texts.append(" ".join([*map(str, range(rng.randrange(40))), *run, "end"]))
    assert_runs_match_reference(texts)


def test_false_positive_match_triggers_retry(monkeypatch):
    original_init = periodic_runs._RunSearch.__init__
    attempts = []

    def force_collision_on_first_attempt(search, *args):
        original_init(search, *args)
        if not attempts:
            search._symbols[1:-1] = 7
        attempts.append(search)

    monkeypatch.setattr(
        periodic_runs._RunSearch, "__init__", force_collision_on_first_attempt
    )
    assert_runs_match_reference([random_text(0, 50) + " ha" * 9])
    assert len(attempts) == 2


def test_edge_case_docs_keep_input_columns_and_udf_runs_once(spark):
    result_df = add_periodic_runs(documents(spark, EDGE_CASE_DOCS))
    expected = []
    for doc, words in zip(
        EDGE_CASE_DOCS, (words_of(doc.text) for doc in EDGE_CASE_DOCS)
    ):
        runs = reference_runs(words)
        expected.append(
            (
                doc.doc_id,
                len(words),
                reference_collapsed_text(words, runs),
                runs,
                "theirs",
            )
        )
    assert collect_sorted_rows(
        result_df, "doc_id", "n_words", "collapsed", "runs", "start"
    ) == sort_rows(expected)
    assert (
        get_physical_plan(result_df.filter("size(runs) > 0")).count("ArrowEvalPython")
        == 1
    )


def test_long_single_word_runs_avoid_quadratic_time(spark):
    docs_df = documents(spark, make_docs(["0 " * 600_000 + "1 " + "0 " * 500_000]))
    runs = [(0, 600_000, 1), (600_001, 500_000, 1)]
    assert collect_sorted_rows(add_periodic_runs(docs_df), "runs", "collapsed") == [
        (runs, "0 1 0")
    ]
