"""Test repeated passage removal against a brute-force count of all sliding windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from courtsight.llm import suffixes
from courtsight.llm.queries import repeated_passages
from courtsight.llm.repeats import remove_spans, remove_repeats, find_repeated_spans
from courtsight.llm.suffix_index import SuffixIndex
from tests.helpers import get_physical_plan, collect_sorted_rows, settings
from tests.llm.helpers import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    read_input_docs,
    sort_rows,
    make_docs,
    random_text,
)


def reference_remove_repeats(docs: list[Doc], window_size: int) -> list[tuple]:
    """Return the ID, remaining bytes and removed spans for each document."""
    texts = [(doc.text or "").encode() for doc in docs]
    windows = [
        [hash(t[n : n + window_size]) for n in range(len(t) - window_size + 1)]
        for t in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for doc, text, doc_windows in zip(docs, texts, windows):
        removed_mask = np.zeros(len(text), dtype=bool)
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                removed_mask[start : start + window_size] = True
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        results.append(
            (doc.doc_id, kept_bytes, [tuple(span) for span in spans.tolist()])
        )
    return sort_rows(results)


def make_overlapping_texts(window_size: int) -> list[str]:
    """Build overlapping excerpts and edited copies of a passage, periodic text and near misses."""
    rng = random.Random(1)
    passage = random_text(1, 60, "abé中")
    texts = []
    for i in range(60):
        start = rng.randrange(100)
        edit_position = rng.randrange(len(passage))
        excerpt = passage[start : start + rng.randrange(10, 120)]
        texts.append(
            random_text(100 + i, 5, "abé中")
            + excerpt
            + random_text(200 + i, 5, "abè丰")
        )
        texts.append(passage[:edit_position] + "!" + passage[edit_position + 1 :])
    texts += [
        "".join(rng.choices(["ab" * 9, "abb" * 7, "\0" * 30], k=12)) for _ in range(9)
    ]
    texts += [
        "q" * window_size,
        "r" * (window_size + 1),
        "st " * 200,
        random_text(3, 30) * 2,
    ]
    for seed, size in enumerate([window_size - 1, window_size], 4):
        texts += [
            f"{delimiter}{random_text(seed, 99)[:size]}{delimiter}"
            for delimiter in "<>"
        ]
    full_text = random_text(6, 99)[: window_size + 20]
    return [*texts, full_text, full_text[:30], full_text[30:]]


def test_repeat_removal_is_exact_for_large_match_groups_and_edge_cases(spark):
    docs = make_docs(make_overlapping_texts(60)) + EDGE_CASE_DOCS
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows = remove_repeats(
            documents(spark, docs), 60, batches=2, max_compared=3
        ).collect()
    assert sort_rows(
        (r.doc_id, r.kept_bytes, r.spans) for r in rows
    ) == reference_remove_repeats(docs, 60)
    for row in rows:
        assert row.document == "theirs"
        if row.spans:
            assert (
                0
                <= len(row.kept_bytes) - len(row.kept_text.encode())
                <= 4 * len(row.spans)
            )
            assert set(row.kept_text) <= set(row.text)
        else:
            assert row.kept_text == row.text


def test_job_reports_every_document(spark, one_league):
    docs = read_input_docs(one_league)
    expected = []
    for doc, (_, kept_bytes, spans) in zip(docs, reference_remove_repeats(docs, 400)):
        n_bytes = len(doc.text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc.doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), digest)
        )
    assert collect_sorted_rows(repeated_passages(spark, one_league)) == expected


def test_reopened_index_matches_new_batches_and_merges_same_size_levels(
    spark, tmp_path, monkeypatch
):
    early_repeat = random_text(1, 30)
    late_repeat = random_text(2, 30)
    endings = [early_repeat + late_repeat, early_repeat, "", late_repeat]
    docs = make_docs(
        random_text(10 + n, 750) + ending for n, ending in enumerate(endings)
    )
    size_classes = []
    for doc in docs:
        index = SuffixIndex(spark, str(tmp_path), 100, buckets=3)
        index.add(documents(spark, [doc]))
        size_classes.append([level.size_class for level in index.manifest.levels])
    assert size_classes == [[7], [8], [8, 7], [9]]

    plan = get_physical_plan(index.merge_scan(index.manifest.levels[0]))
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert not spark.catalog.listTables()

    # A batch that fails before its manifest is committed must not affect the index.
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(SuffixIndex, "_commit")
        index.add(documents(spark, docs[2:3]))
    index, corpus_df = SuffixIndex(spark, str(tmp_path), 100), documents(spark, docs)
    trimmed_df = remove_spans(
        corpus_df, find_repeated_spans(index, corpus_df, since_batch=3)
    )
    actual = collect_sorted_rows(trimmed_df, "doc_id", "kept_bytes", "spans")
    assert actual[2:] == reference_remove_repeats(docs, 100)[2:]
    assert (
        late_repeat.encode()[:20] not in actual[0][1]
        and early_repeat.encode()[:20] in actual[0][1]
    )
    with pytest.raises(ValueError, match="100 bytes"):
        SuffixIndex(spark, str(tmp_path), 50)


@given(
    st.lists(st.sampled_from([b"a", b"ab", b"\0" * 9, b"xyzzy"]), max_size=40).map(
        b"".join
    )
)
def test_every_window_has_one_minimizer_regardless_of_chunking(text):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffixes, "_WINDOWS_AT_ONCE", 17)
        minimizers = list(suffixes._iter_minimizers(text, 20, 8))
    window_minimizers = [
        (n, position)
        for start, position, end in minimizers
        for n in range(start, end - 19)
    ]
    assert [start for start, _ in window_minimizers] == list(range(len(text) - 19))
    offsets = {
        (text[start : start + 20], position - start)
        for start, position in window_minimizers
    }
    assert len(offsets) == len(dict(offsets)) and all(
        0 <= offset <= 12 for _, offset in offsets
    )


def test_periodic_text_produces_few_index_entries():
    assert len(list(suffixes._iter_suffixes(b"spam " * 10_000, 400, 64))) <= 3
