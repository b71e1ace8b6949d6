"""Test that models produce the same results on new texts after a save/load round trip."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from courtsight.llm import quality_classifier
from courtsight.llm.class_model import ClassModel
from courtsight.llm.language_id import LanguageCentroids
from courtsight.llm.quality_classifier import (
    QualityModel,
    classify_quality,
    train_quality_model,
)
from courtsight.runtime import discarding_scratch, create_small_dataframe
from tests.helpers import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.helpers import EDGE_CASE_DOCS, Doc, documents, random_text

TRAINING_DOCS = [
    *(Doc(doc_id, random_text(doc_id, 80)) for doc_id in range(20)),
    *(Doc(doc_id, random_text(doc_id, 30, "KXZQ#$"), "xx") for doc_id in range(20, 40)),
    *EDGE_CASE_DOCS,
]
with_and_without_texts = pytest.mark.parametrize(
    "training", [TRAINING_DOCS, []], ids=["texts", "none"]
)


def quality_labels(spark):
    return create_small_dataframe(
        spark, [(n, int(n < 20)) for n in range(40)], "doc_id long, quality int"
    )


@with_and_without_texts
def test_saved_quality_model_scores_without_shuffle(spark, tmp_path, training):
    training_df = documents(spark, training)
    labels_df = quality_labels(spark)
    train_quality_model(training_df, labels_df).save(spark, str(tmp_path))
    model = QualityModel.load(spark, str(tmp_path))

    all_docs_df = documents(spark, training + EDGE_CASE_DOCS)
    columns = ("doc_id", "predicted", "score")
    expected = classify_quality(all_docs_df, labels_df).select(*columns)
    assert_same_rows(model.classify(all_docs_df).select(*columns), expected, rtol=1e-6)
    assert "Exchange" not in get_physical_plan(
        model.classify(create_small_dataframe(spark, [("a b",)], "text string"))
    )


def test_rejects_model_overwrite_and_incompatible_loads(spark, tmp_path, monkeypatch):
    model = train_quality_model(documents(spark, []), quality_labels(spark))
    model_dir = str(tmp_path)
    model.save(spark, model_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(spark, model_dir)
    with pytest.raises(AnalysisException, match="languages"):
        LanguageCentroids.load(spark, model_dir)
    monkeypatch.setattr(
        quality_classifier, "STATISTICS", quality_classifier.STATISTICS[::-1]
    )
    with pytest.raises(ValueError, match="other text statistics"):
        QualityModel.load(spark, model_dir)


@with_and_without_texts
def test_saved_centroids_predict_same_languages(spark, tmp_path, training):
    model = LanguageCentroids.fit(documents(spark, training))
    model.save(spark, str(tmp_path))
    loaded_model = LanguageCentroids.load(spark, str(tmp_path))
    docs_df = documents(spark, EDGE_CASE_DOCS)
    columns = ("doc_id", "nearest_language", "cosine", "language")
    assert collect_sorted_rows(
        loaded_model.identify(docs_df), *columns
    ) == collect_sorted_rows(model.identify(docs_df), *columns)


@with_and_without_texts
def test_saved_language_model_works_after_scratch_table_cleanup(
    spark, tmp_path, training
):
    docs_df = documents(spark, [*EDGE_CASE_DOCS, Doc(1, random_text(77, 200))])
    with discarding_scratch(spark):
        model = ClassModel.fit(
            documents(spark, training), classes=6, frequent_words=40, endings=20
        )
        expected = model.score(docs_df).toArrow()
        model.save(spark, str(tmp_path))
    assert_same_rows(ClassModel.load(spark, str(tmp_path)).score(docs_df), expected)
