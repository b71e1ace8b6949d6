"""Test the quality rules against SQL and Python references, and on a host with boilerplate."""

from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter

import duckdb

from courtsight.llm.quality_rules import (
    TEXT_METRICS,
    QualityThresholds,
    apply_quality_rules,
)
from courtsight.llm.queries import QUALITY_VERDICTS_SQL, quality_verdicts
from tests.helpers import assert_same_rows, collect_sorted_rows, settings
from tests.llm.helpers import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    sort_rows,
    random_text,
    words_of,
)


def reference_quality_metrics(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def plain_form(line: str) -> str | None:
    """Normalize a line for comparison, or return None if it has no words."""
    chars = "".join(words_of(line.lower()))
    unpunctuated = "".join(
        char for char in chars if not unicodedata.category(char).startswith("P")
    )
    return re.sub("[0-9]+", "0", unpunctuated) if chars else None


def reference_filter_result(
    doc: Doc, docs: list[Doc], thresholds: QualityThresholds
) -> tuple:
    host_docs = {
        (other.doc_id, other.text) for other in docs if other.source == doc.source
    }
    line_sets = [
        set(map(plain_form, text.split("\n")))
        for _, text in host_docs
        if words_of(text)
    ]
    max_doc_frequency = max(
        thresholds.line_documents, thresholds.line_share * len(line_sets)
    )
    kept_lines = []
    removed_lines = []
    for line in (doc.text or "").split("\n"):
        is_boilerplate = (
            words_of(line)
            and sum(plain_form(line) in line_set for line_set in line_sets)
            > max_doc_frequency
        )
        (removed_lines if is_boilerplate else kept_lines).append(line)
    (n_words, *_, n_repeated_words), n_removed_words = reference_quality_metrics(
        doc.text
    ), len(words_of(" ".join(removed_lines)))
    passes_rules = (
        n_words - n_removed_words >= thresholds.min_words
        and 100 * n_repeated_words <= thresholds.max_repeat_percent * n_words
        and 100 * n_removed_words <= thresholds.max_removed_percent * n_words
    )
    return (
        doc.doc_id,
        doc.text and "\n".join(kept_lines),
        len(removed_lines),
        n_removed_words,
        passes_rules,
    )


def test_filter_results_match_brute_force_per_host_reference(spark):
    # Synthetic menu lines with spelling variants and a skewed frequency distribution.
    menu = [
        "Home | News",
        "HOME|news.",
        "Page 7 of 12",
        "page 31, of 5",
        "«Été»",
        "été",
        "..",
        " ",
    ]
    menu += [random_text(seed, 9).replace("\n", " ") for seed in range(100, 112)]
    rng, docs = random.Random(0), list(EDGE_CASE_DOCS)
    for doc_id in range(90):
        lines = rng.choices(menu, range(len(menu), 0, -1), k=rng.randrange(9))
        lines.insert(rng.randrange(9), random_text(doc_id, rng.randrange(40)))
        host = rng.choice(["web", "web", "web", "blog", "", None])
        docs += [Doc(doc_id, "\n".join(lines), source=host)] * rng.choice([1, 1, 4])
    thresholds = QualityThresholds(
        min_words=10, line_documents=3, line_share=0.15, max_removed_percent=40
    )
    expected = sort_rows(reference_filter_result(doc, docs, thresholds) for doc in docs)
    assert (
        len(
            {
                (n_removed_words > 0, is_kept)
                for *_, n_removed_words, is_kept in expected
            }
        )
        == 4
    )

    result_df = apply_quality_rules(documents(spark, docs), limits=thresholds)
    columns = ("doc_id", "kept_text", "n_removed_lines", "n_removed_words", "kept")
    assert collect_sorted_rows(result_df, *columns) == expected


def test_job_matches_sql_without_python_udfs_or_text_shuffle(
    spark, ten_leagues, capsys
):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{ten_leagues}/documents.parquet'"
        )
        expected = connection.sql(QUALITY_VERDICTS_SQL).to_arrow_table()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = quality_verdicts(spark, ten_leagues)
        result_df.explain("formatted")
        assert_same_rows(result_df, expected)
    plan = capsys.readouterr().out
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)
    assert not re.search("Python|Pandas|Arrow", plan)


def test_computes_metrics_for_every_edge_case_row(spark):
    result_df = apply_quality_rules(documents(spark, EDGE_CASE_DOCS))
    expected = [
        (doc.doc_id, *reference_quality_metrics(doc.text), doc.text, "theirs")
        for doc in EDGE_CASE_DOCS
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", *TEXT_METRICS, "kept_text", "line"
    ) == sort_rows(expected)
    assert {row.doc_id for row in result_df.where("kept").collect()} == {
        906,
        910,
        911,
        None,
    }


def test_removes_host_boilerplate_and_rejects_mostly_boilerplate_documents(spark):
    notice = random_text(0, 70).replace("\n", " ")
    bodies = [random_text(seed, size) for seed, size in enumerate([200, 74, 73, 10], 1)]
    pages = [
        f"Page {n}: OF {10**n}!\n{body}\n\n{notice}" for n, body in enumerate(bodies)
    ]
    docs = [Doc(n, page, source=None) for n, page in enumerate(pages)]
    # On a second host, the lines occur in only one distinct document; duplicate rows do not count.
    docs += [Doc(4, pages[0], source="elsewhere")] * 4
    # On a large host, the same document count as on the first host is below the share threshold.
    docs += [
        Doc(n, pages[0] if n < 9 else str(n) + "x" * n, source="large")
        for n in range(5, 50)
    ]
    result_df = apply_quality_rules(
        documents(spark, docs),
        limits=QualityThresholds(line_documents=3, line_share=0.1),
    )
    actual = collect_sorted_rows(
        result_df.where("doc_id < 9"), "doc_id", "kept_text", "n_removed_words", "kept"
    )
    assert actual[:4] == [(n, f"{body}\n", 74, n < 2) for n, body in enumerate(bodies)]
    assert actual[4:] == [(n, pages[0], 0, True) for n in (4, 4, 4, 4, 5, 6, 7, 8)]
