"""Surface-level text statistics that are independent of language and topic."""

from __future__ import annotations

import math
import string
from collections import Counter
from itertools import pairwise

import numpy as np
from pyspark.sql import Column

from courtsight.llm.batches import make_arrow_udf
from courtsight.llm.corpus import text_bytes

_PROSE_PUNCTUATION = ".,;:?'\"()-"
# Byte classes whose relative frequency is computed for each text.
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "prose_marks": _PROSE_PUNCTUATION.encode(),
    "symbols": bytes(
        ord(char) for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ),
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MASKS = np.array(
    [[b in byte_class for b in range(256)] for byte_class in _BYTE_CLASSES.values()],
    float,
)

STATISTICS = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "log_word_length",
    "log_line_length",
    "distinct_words",
    "commonest_word",
    "repeated_word_pairs",
    "repeated_lines",
)


def text_statistics() -> Column:
    """Return an array of `STATISTICS` over each full `text`; all zeros for null or empty text."""
    return make_arrow_udf(_compute_statistics, "array<double>")(text_bytes())


def _compute_statistics(text: bytes) -> list[float]:
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    return [
        *(_BYTE_CLASS_MASKS @ byte_freqs).tolist(),
        float(-nonzero_freqs @ np.log2(nonzero_freqs)),
        math.log1p(len(words)),
        math.log1p(len(text) / n_words),
        math.log1p(len(words) / n_lines),
        len(word_counts) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        (n_words - 1 - len(set(pairwise(words)))) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
    ]
