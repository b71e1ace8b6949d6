"""Test the pipeline on synthetic and edge-case documents, and every job on an empty corpus."""

from __future__ import annotations

import random
from collections import Counter
from string import ascii_letters

import pandas as pd
import pytest

import corpus_pipeline
from courtsight.llm import queries, repeats
from courtsight.llm.__main__ import main
from courtsight.llm.corpus import DOCUMENT_TYPES, join_lookup
from courtsight.llm.short_passages import find_dense_spans
from courtsight.llm.suffixes import sample_suffixes
from tests.helpers import get_physical_plan, collect_sorted_rows, settings
from tests.llm.helpers import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    read_input_docs,
    make_docs,
    write_corpus,
)


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"), [], {})


def make_unseen_text(words: list[str], start: int, size: int) -> str:
    """Build synthetic text from the words of high-quality documents, in an order none of them uses."""
    return " ".join(words[start::7][:size])


def test_each_stage_handles_its_target_cases_and_preserves_clean_documents(
    spark, ten_leagues, tmp_path
):
    input_docs = read_input_docs(ten_leagues)
    high_quality_ids = set(
        pd.read_parquet(f"{ten_leagues}/labels.parquet").query("quality == 1").doc_id
    )
    words = " ".join(
        d.text for d in input_docs if d.doc_id in high_quality_ids and d.lang == "en"
    ).split(" ")
    clean, original, left, right = (
        make_unseen_text(words, start, 700) for start in range(4)
    )
    passage = make_unseen_text(words, 4, 51)
    synthetic_texts = {
        2000: clean,
        2001: " ".join(word + "###" for word in clean.split()),
        2002: original,
        2003: original,
        2004: original + " extra",
        2005: f"{left} {passage}",
        2006: f"{passage} {right}",
    }
    docs = input_docs + [
        Doc(doc_id, text, n_chars=len(text)) for doc_id, text in synthetic_texts.items()
    ]
    docs = documents(
        spark,
        docs + [d._replace(doc_id=d.doc_id and d.doc_id * 9) for d in EDGE_CASE_DOCS],
    )

    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, ten_leagues).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(docs.toArrow().to_pandas())
    accepted, deduplicated, trimmed, mixed, packed = results
    assert all(list(result.columns) == list(DOCUMENT_TYPES) for result in results[:-1])
    assert synthetic_texts.keys() - set(accepted.doc_id) == {2001}
    assert synthetic_texts.keys() - set(deduplicated.doc_id) == {2001, 2003, 2004}
    assert not deduplicated.text.duplicated().any()

    synthetic_rows = trimmed[trimmed.doc_id.isin(synthetic_texts)].sort_values("doc_id")
    assert list(synthetic_rows.text.str.strip()) == [clean, original, left, right]
    assert (synthetic_rows.n_chars == synthetic_rows.text.str.len()).all()
    assert (
        len(mixed.merge(trimmed)) == len(mixed)
        and 0.3 < len(mixed) / len(trimmed) < 0.7
    )
    assert (packed.piece == 0).sum() == len(mixed)
    assert packed.groupby("sequence_id").length.sum().max() == 2048
    assert (packed.ids.str.len() == 4 * packed.length).all()


def test_removes_repeated_passages_over_fifty_words_regardless_of_word_length(spark):
    # Synthetic passages: 51 words in 101 bytes, 50 words, and 60 words that occur only once.
    over_limit = " ".join(ascii_letters[:51])
    at_limit = " ".join(map(str, range(50)))
    unchanged_texts = [
        f"one {at_limit} two",
        f"six {at_limit} ten",
        " ".join(map(str, range(100, 160))),
        None,
    ]
    docs_df = documents(
        spark,
        make_docs(
            [f"école {over_limit}", f"{over_limit}\nend", over_limit, *unchanged_texts]
        ),
    )
    actual = collect_sorted_rows(
        corpus_pipeline.cut_repeated_passages(spark, docs_df, ""), "doc_id", "text"
    )
    assert actual == [(0, "école "), (1, "\nend"), *enumerate(unchanged_texts, 3)]


def test_short_passage_removal_is_exact_and_runs_once_on_skewed_and_large_inputs(spark):
    rng = random.Random(0)
    digits = [str(rng.randrange(10)) for _ in range(520_000)]
    hot_passage = digits[:55]
    long_passage = digits[20_000:]
    texts = [
        [f"a{n}", *digits[100 + 9 * n :][: n % 9], *hot_passage[n % 7 :], f"z{n}"]
        for n in range(900)
    ]
    texts += [
        [
            *long_passage,
            "and",
            *long_passage[5_000:5_051],
            "and",
            *long_passage[9_000:9_050],
        ],
        ["0"] * 300,
    ]
    windows = [
        [" ".join(words[n : n + 51]) for n in range(len(words) - 50)] for words in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    expected = []
    for words, doc_windows in zip(texts, windows):
        removed_positions = {
            n + k
            for n, window in enumerate(doc_windows)
            if counts[window] > 1
            for k in range(51)
        }
        expected.append(
            [word for n, word in enumerate(words) if n not in removed_positions]
        )

    docs_df = documents(spark, make_docs(map(" ".join, texts)))
    spans_df = repeats.find_repeated_short_passages(docs_df, 51, 250)
    trimmed_df = repeats.remove_spans(docs_df, spans_df).where("kept_text IS NOT NULL")
    assert [
        text.split()
        for _, text in collect_sorted_rows(trimmed_df, "doc_id", "kept_text")
    ] == expected
    assert get_physical_plan(trimmed_df).count("ArrowEvalPython") == 1
    assert (
        sample_suffixes(find_dense_spans(docs_df, 51, 250), 408, 128).count()
        < len(long_passage) / 8
    )


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        queries.training_sequences,
        queries.document_fingerprints,
        queries.near_duplicates,
        queries.quality_verdicts,
        queries.language_model_scores,
        queries.unigram_token_counts,
        queries.predicted_languages,
        queries.sharded_tokens,
        queries.phrase_collocations,
        queries.collapsed_repetitions,
    ],
)
def test_empty_corpus_returns_empty_result(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_interrupted_run_resumes_after_completed_stages(
    spark, one_league, tmp_path, monkeypatch
):
    input_counts = []

    def keep_first_half(spark, docs, data_dir):
        input_counts.append(docs.count())
        assert len(input_counts) != 2, "stopped"
        return docs.where(f"doc_id < {input_counts[-1] // 2}")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", keep_first_half), ("second", keep_first_half)],
    )
    with pytest.raises(AssertionError, match="stopped"):
        corpus_pipeline.run(spark, one_league, str(tmp_path))
    assert corpus_pipeline.run(spark, one_league, str(tmp_path)).count() == 50
    assert input_counts == [200, 100, 100]


def test_lookup_uses_skew_join_even_between_aggregations(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "nullif(if(id % 2 = 0, 0, id), -1) key", "id"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_join_conf):
        joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        result_df = joined_df.groupBy("key").sum("count", "id")
        result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


def test_cli_writes_job_output(spark, one_league, tmp_path):
    main(["document_fingerprints", one_league, str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 200
