"""Lempel-Ziv phrase fingerprints (Raff and Nicholas, 2017).

Two texts compress well together if their Lempel-Ziv dictionaries share phrases. The Jaccard
similarity of their phrase sets thus approximates compression-based similarity, and can be estimated
from the smallest hashes of each set (bottom-k MinHash).
"""

from __future__ import annotations

from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    col,
    lit,
    sort_array,
    try_divide,
)

from courtsight.llm.batches import make_arrow_udf

# The standard error of the similarity estimate is at most 0.5 / sqrt(size).
SIGNATURE_SIZE = 128


def add_fingerprints(docs: DataFrame, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Add a `fingerprint` of each full text without a shuffle, preserving other columns.

    Identical texts get identical fingerprints. Null or empty text gets an empty fingerprint.
    """
    return docs.withColumn("fingerprint", fingerprint(col("text"), size))


def fingerprint(text: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Return the `size` smallest 32-bit hashes of a text's phrases, in ascending order."""
    return make_arrow_udf(partial(_compute_signature, size=size), "array<int>")(text)


def estimate_jaccard_similarity(
    left: Column, right: Column, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints.

    The result is exact if the union has at most `size` phrases. Two empty texts score 1.0.
    """
    union_signature = F.slice(sort_array(array_union(left, right)), 1, size)
    shared_hashes = array_intersect(union_signature, array_intersect(left, right))
    return coalesce(
        try_divide(F.size(shared_hashes), F.size(union_signature)), lit(1.0)
    )


def extract_lz78_phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary: each phrase is the shortest unseen prefix of the remaining text."""
    dictionary, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def _compute_signature(text: str | None, size: int) -> np.ndarray:
    phrases = extract_lz78_phrases(text or "")
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, map(str.encode, phrases)), np.uint32, len(phrases)
    )
    ordered = np.sort(hashes.view(np.int32))
    return np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]][: size - 1])
