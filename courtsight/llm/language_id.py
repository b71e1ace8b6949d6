"""Nearest-centroid language identification with several centroids per language.

Each text is represented as a unit vector of TF-IDF weights over its hashed byte n-grams. Spherical
k-means (Dhillon and Modha, 2001) fits a few centroids per language, so that different scripts and
registers need not share one. A text is assigned the language of the centroid with the highest
cosine similarity, and is rejected if it is farther away than nearly all of that language's training
texts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when

from courtsight.llm.batches import make_arrow_udf, sum_arrays
from courtsight.llm.corpus import lot, make_temp_column_name
from courtsight.llm.parameters import read_parameters, write_parameters
from courtsight.operators.summaries import as_matrix
from courtsight.runtime import create_small_dataframe

UNKNOWN_LANGUAGE = "und"
# The centroids are sent to every task, which limits the number of labels.
MAX_LANGUAGES = 1_000

_NGRAM_BYTES = (2, 3, 4)
_BUCKET_BITS = 13
_BUCKETS = 1 << _BUCKET_BITS
_BYTES_AT_ONCE = 1 << 20
_DISTANCE_BINS = 1_000
# 2**32 divided by the golden ratio, the standard multiplicative hashing constant.
_HASH_FACTOR = np.uint32(0x9E3779B1)
_LETTERS_ONLY = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))

_PARAMETER_TYPES = {
    "languages": "array<string>",
    "idf": "array<float>",
    "centroids": "array<array<float>>",
    "owners": "array<long>",
    "radius": "array<double>",
}


@dataclass(frozen=True)
class LanguageCentroids:
    """A nearest-centroid language classifier.

    `owners` maps each of the unit-length `centroids` to an index in `languages`. `radius` holds the
    maximum accepted cosine distance for each language.
    """

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    radius: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        centroids: int = 6,
        clustered_texts: int = 1_000,
        accepted_share: float = 0.995,
        seed: int = 0,
    ) -> LanguageCentroids:
        """Fit the model on rows with a non-null `lang` and at least one letter in their text.

        Each language's `centroids` are fitted on at most `clustered_texts` of its texts, sampled by
        hash. All training rows are used for the document frequencies and for each language's
        radius, the cosine distance that covers `accepted_share` of its texts.
        """
        labelled = docs.filter(col("lang").isNotNull() & _has_letter())
        lang_counts = sorted(
            labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
        lang_index = [(*row, lang_id) for lang_id, row in enumerate(lang_counts)]
        lang_index = create_small_dataframe(
            docs.sparkSession, lang_index, "lang string, size long, owner long"
        )
        examples = labelled.select("doc_id", "text", "lang").join(
            broadcast(lang_index), "lang"
        )

        idf = _inverse_document_frequencies(labelled)
        fitted = _fit_centroids(
            _sample_per_language(examples, clustered_texts, seed), idf, centroids, seed
        )
        model = cls(
            [row.lang for row in lang_counts], idf, *fitted, np.ones(len(lang_counts))
        )
        return replace(model, radius=_compute_radii(examples, model, accepted_share))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageCentroids:
        """Load a saved model from `folder`."""
        params = read_parameters(spark, folder, _PARAMETER_TYPES)
        return cls(
            params["languages"],
            np.array(params["idf"], np.float32),
            np.array(params["centroids"], np.float32).reshape(-1, _BUCKETS),
            np.array(params["owners"], int),
            np.array(params["radius"]),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new `folder`."""
        write_parameters(spark, folder, _PARAMETER_TYPES, vars(self))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Classify each full text, adding `nearest_language`, `cosine` and the accepted `language`.

        `language` is `UNKNOWN_LANGUAGE` outside the nearest language's radius. If the text is null
        or has no letters, or the model is empty, both language columns are `UNKNOWN_LANGUAGE` and
        `cosine` is 0. Ties go to the language that sorts first. The result depends only on the
        text, so duplicate rows get the same values. Other columns are preserved.
        """
        fields = {
            "nearest_language": "string",
            "cosine": "double",
            "language": "string",
        }
        return_type = ", ".join(f"{field} {dtype}" for field, dtype in fields.items())
        classify_udf = make_arrow_udf(self.classify, return_type)
        temp_col = make_temp_column_name(docs)
        scored = docs.withColumn(
            temp_col, classify_udf(when(_has_letter(), col("text")))
        )
        return scored.withColumns({name: col(temp_col)[name] for name in fields}).drop(
            temp_col
        )

    def classify(self, text: str | None) -> tuple[str, float, str]:
        """Return `(nearest_language, cosine, language)` for one text. See `identify`."""
        if text is None or not len(self.owners):
            return UNKNOWN_LANGUAGE, 0.0, UNKNOWN_LANGUAGE
        cosines = self.cosines(text)
        lang_id = self.owners[cosines.argmax()]
        cosine = float(cosines.max())
        nearest = self.languages[lang_id]
        return (
            nearest,
            cosine,
            nearest if 1 - cosine <= self.radius[lang_id] else UNKNOWN_LANGUAGE,
        )

    def cosines(self, text: str) -> np.ndarray:
        """Return the cosine similarity between the text and each centroid."""
        return np.minimum(self.centroids @ _compute_tfidf_vector(text, self.idf), 1)


def ngram_counts(text: str) -> np.ndarray:
    """Count byte n-grams per hash bucket, ignoring case and treating ASCII non-letters as spaces."""
    data = (
        b" "
        + b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split())
        + b"   "
    )
    counts = np.zeros(_BUCKETS, dtype=np.int64)
    for start in range(0, len(data) - 3, _BYTES_AT_ONCE):
        size = min(_BYTES_AT_ONCE, len(data) - 3 - start)
        four_grams = np.ndarray(size, ">u4", data, start, strides=1).astype(np.uint32)
        ngrams = np.concatenate([four_grams >> 8 * (4 - n) for n in _NGRAM_BYTES])
        counts += np.bincount(
            ngrams * _HASH_FACTOR >> 32 - _BUCKET_BITS, minlength=_BUCKETS
        )
    return counts


def spherical_kmeans(vectors: np.ndarray, num_clusters: int, seed: int) -> np.ndarray:
    """Fit up to `num_clusters` unit centroids to unit `vectors`, iterating until convergence."""
    initial_indices = np.random.default_rng(seed).permutation(len(vectors))[
        :num_clusters
    ]
    centroids = vectors[initial_indices]
    score = -np.inf
    while True:
        cosines = vectors @ centroids.T
        previous_score = score
        score = cosines.max(axis=1).mean()
        if score <= previous_score + 1e-6:
            return centroids
        nearest = cosines.argmax(axis=1)
        sums = (np.unique(nearest)[:, None] == nearest).astype(vectors.dtype) @ vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _compute_tfidf_vector(text: str, idf: np.ndarray) -> np.ndarray:
    """Return a unit TF-IDF vector, using square-root counts so common n-grams do not dominate."""
    weights = np.sqrt(ngram_counts(text).astype(np.float32)) * idf
    return weights / np.sqrt(weights @ weights)


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    def accumulate_doc_counts(total: np.ndarray, batch: pa.RecordBatch) -> None:
        total[-1] += len(batch)
        for text in batch["text"]:
            total[:-1] += ngram_counts(text.as_py()) > 0

    counts = sum_arrays(docs.select("text"), accumulate_doc_counts, (_BUCKETS + 1,))
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _sample_per_language(examples: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample up to `limit` texts per language, prefiltering to about twice that before ranking."""
    candidates = examples.withColumn("lot", lot("centroids", seed, "doc_id", "text"))
    candidates = candidates.filter(col("lot") < 2 * limit / col("size"))
    row_number = F.row_number().over(Window.partitionBy("owner").orderBy("lot"))
    deduplicated = candidates.select("owner", "lot", "text").distinct()
    return deduplicated.withColumn("place", row_number).filter(col("place") <= limit)


def _fit_centroids(
    sample: DataFrame, idf: np.ndarray, num_clusters: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit centroids for every language and return them with their language indices."""

    def fit_language(texts: pa.Table) -> pa.Table:
        vectors = np.empty((len(texts), _BUCKETS), dtype=np.float32)
        for row_number, text in zip(texts["place"].to_pylist(), texts["text"]):
            vectors[row_number - 1] = _compute_tfidf_vector(text.as_py(), idf)
        centroids = spherical_kmeans(vectors, num_clusters, seed)
        return pa.table(
            {"owner": texts["owner"][: len(centroids)], "centroid": list(centroids)}
        )

    schema = "owner long, centroid array<float>"
    fitted = sample.groupBy("owner").applyInArrow(fit_language, schema).toArrow()
    fitted = fitted.sort_by("owner")
    centroids = (
        as_matrix(fitted["centroid"])
        if len(fitted)
        else np.empty((0, _BUCKETS), np.float32)
    )
    return centroids, fitted["owner"].to_numpy()


def _compute_radii(
    examples: DataFrame, model: LanguageCentroids, accepted_share: float
) -> np.ndarray:
    """Return each language's `accepted_share` quantile of distance to its own nearest centroid."""

    def update_histogram(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for lang_id, text in zip(batch["owner"].to_pylist(), batch["text"]):
            cosine = model.cosines(text.as_py())[model.owners == lang_id].max(initial=0)
            total[
                lang_id, min(int((1 - cosine) * _DISTANCE_BINS), _DISTANCE_BINS - 1)
            ] += 1

    shape = (len(model.languages), _DISTANCE_BINS)
    cumulative = sum_arrays(
        examples.select("owner", "text"), update_histogram, shape
    ).cumsum(axis=1)
    return (
        1 + (cumulative < accepted_share * cumulative[:, -1:]).sum(axis=1)
    ) / _DISTANCE_BINS
