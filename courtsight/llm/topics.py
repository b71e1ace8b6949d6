"""Unsupervised topic clustering: spherical k-means over hashed TF-IDF vectors of all texts.

Words are hashed into many buckets, which are weighted by inverse document frequency. Signed feature
hashing (Weinberger et al., 2009) then projects the buckets into a short dense vector, so each
k-means iteration reads only a few hundred bytes per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from courtsight.llm.batches import get_string_buffers, sum_arrays, slice_text_batches
from courtsight.llm.corpus import text_bytes
from courtsight.llm.scratch import store, workspace

TOPICS = 8
# Minimum length for a run of letters to count as a term. Terms are truncated to eight bytes.
MIN_TERM_BYTES = 4

_BUCKET_BITS = 16
_DIMENSIONS = 128
# 2**64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Sample size for choosing the initial centroids. Later iterations use all texts.
_SEED_TEXTS = 512
# Convergence threshold on the relative gain in total cosine similarity to the centroids.
_TOLERANCE = 5e-3
_TERM_DTYPE = np.dtype([("bucket", "<u2"), ("count", "<u2")])
_IS_LETTER = bytes(byte >= 0x80 or chr(byte).isalpha() for byte in range(256))


def hashed_terms() -> Column:
    """Return the hashed term counts of the `text` column, in the format `add_topics` expects."""

    @arrow_udf("binary")
    def hash_terms(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.array(
            [terms for batch in batches for terms in _encode_terms(batch["text"])],
            pa.binary(),
        )

    return hash_terms(text_bytes())


def add_topics(df: DataFrame, n_topics: int = TOPICS, seed: int = 0) -> DataFrame:
    """Replace the `hashed_terms` in `topic` with a cluster label and return the stored table.

    Texts with no terms, including null or empty ones, get a null topic. Identical texts get the
    same topic, all texts have equal weight regardless of length, and ties go to the first centroid.
    """
    with workspace(df.sparkSession, "topics") as scratch:
        df = store(df, "terms", scratch)
        df = store(
            df.withColumn("topic", _build_weighted_vector(df.select("topic"))),
            "vectors",
            scratch,
        )
        centroids = _fit_centroids(df.select("topic").dropna(), n_topics, seed)

        @arrow_udf("string")
        def assign_topic(vectors: pa.Array) -> pa.Array:
            labels = [
                f"topic{n}"
                for n in (_decode_vectors(vectors) @ centroids.T).argmax(axis=1)
            ]
            indices = pa.array(
                np.cumsum(vectors.is_valid()) - 1, mask=np.array(vectors.is_null())
            )
            return pa.array(labels, pa.string()).take(indices)

        return store(df.withColumn("topic", assign_topic("topic")), "topics")


def _encode_terms(texts: pa.Array) -> Iterator[bytes]:
    data, bounds = get_string_buffers(texts)
    lowercased = np.insert(data, bounds[1:], 0).tobytes().lower() + bytes(8)
    edges = np.flatnonzero(
        np.diff(np.frombuffer(lowercased.translate(_IS_LETTER), bool), prepend=False)
    )
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]
    starts = starts[lengths >= MIN_TERM_BYTES]
    lengths = lengths[lengths >= MIN_TERM_BYTES]
    prefixes = np.ndarray(len(lowercased) - 7, ">u8", lowercased, strides=1)[starts]
    prefixes = prefixes >> (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)
    buckets = (prefixes * _HASH_FACTOR >> 64 - _BUCKET_BITS).astype(np.int64)

    indices = np.arange(len(bounds))
    doc_indices = indices[:-1].repeat(
        np.diff(np.searchsorted(starts, bounds + indices))
    )
    keys, counts = np.unique(doc_indices << _BUCKET_BITS | buckets, return_counts=True)
    terms = np.empty(len(keys), _TERM_DTYPE)
    terms["bucket"], terms["count"] = keys, np.minimum(counts, np.iinfo(np.uint16).max)
    splits = np.searchsorted(keys, indices[1:-1] << _BUCKET_BITS)
    return (doc_terms.tobytes() for doc_terms in np.split(terms, splits))


def _build_weighted_vector(terms: DataFrame) -> Column:
    """Return the unit TF-IDF vector of `topic` (null if zero), with IDF fitted on `terms`."""

    def accumulate_doc_freqs(total: np.ndarray, batch: pa.RecordBatch) -> None:
        total += np.bincount(
            get_string_buffers(batch[0])[0].view(_TERM_DTYPE)["bucket"],
            minlength=len(total),
        )

    doc_freqs = sum_arrays(terms, accumulate_doc_freqs, (1 << _BUCKET_BITS,))
    signs = np.where(np.arange(len(doc_freqs)) & _DIMENSIONS, -1, 1)
    weights = signs * np.log((terms.count() + 1) / np.maximum(doc_freqs, 1))

    @arrow_udf("binary")
    def vectorize(packed: pa.Array) -> pa.Array:
        data, bounds = get_string_buffers(packed)
        buckets = data.view(_TERM_DTYPE)["bucket"]
        counts = data.view(_TERM_DTYPE)["count"]
        row_offsets = (np.arange(len(packed)) * _DIMENSIONS).repeat(
            np.diff(bounds) // _TERM_DTYPE.itemsize
        )
        tfidf = weights[buckets] * (1 + np.log(counts))
        vectors = np.bincount(
            row_offsets + buckets % _DIMENSIONS, tfidf, len(packed) * _DIMENSIONS
        )
        vectors = _l2_normalise(vectors.reshape(-1, _DIMENSIONS)).astype(np.float16)
        return pa.array(
            [vector.tobytes() for vector in vectors],
            pa.binary(),
            mask=~vectors.any(axis=1),
        )

    return vectorize("topic")


def _fit_centroids(vectors: DataFrame, n_topics: int, seed: int) -> np.ndarray:
    sample = vectors.orderBy(xxhash64(lit(seed), "topic")).limit(_SEED_TEXTS).toArrow()
    if not len(sample):
        return np.zeros((1, _DIMENSIONS))
    centroids, prev_similarity = (
        _init_centroids(_decode_vectors(sample[0].combine_chunks()), n_topics),
        0.0,
    )

    def accumulate_cluster_sums(total: np.ndarray, batch: pa.RecordBatch) -> None:
        points = _decode_vectors(batch[0])
        total += (
            np.eye(len(centroids))[(points @ centroids.T).argmax(axis=1)].T @ points
        )

    while True:
        sums = sum_arrays(vectors, accumulate_cluster_sums, centroids.shape)
        centroids, similarity = _l2_normalise(sums), np.linalg.norm(sums, axis=1).sum()
        if similarity - prev_similarity <= _TOLERANCE * similarity:
            return centroids
        prev_similarity = similarity


def _init_centroids(sample: np.ndarray, n_topics: int) -> np.ndarray:
    """Greedily pick the sample vectors that maximize total similarity to the nearest centroid."""
    similarity = sample @ sample.T
    best_similarity = np.zeros(len(sample))
    selected = []
    for _ in range(n_topics):
        selected.append(np.maximum(similarity, best_similarity).sum(axis=1).argmax())
        best_similarity = np.maximum(best_similarity, similarity[selected[-1]])
    return sample[selected]


def _decode_vectors(vectors: pa.Array) -> np.ndarray:
    data, _ = get_string_buffers(vectors.drop_null())
    return data.view(np.float16).reshape(-1, _DIMENSIONS).astype(float)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
