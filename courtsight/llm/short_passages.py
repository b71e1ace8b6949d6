"""Detection of passages that have many words but too few bytes for the byte-level search.

A word is a run of characters other than ASCII whitespace. Such dense passages are rare in prose.
Within them, each word is replaced with a fixed-width hash, so that a fixed word count corresponds
to a fixed byte length and the regular substring search applies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from courtsight.llm.batches import Batches, slice_text_batches
from courtsight.llm.corpus import document_key, text_bytes

WORD_BYTES = 8

_IS_SPACE = bytes(bytes([byte]).isspace() for byte in range(256))


def find_dense_spans(docs: DataFrame, num_words: int, byte_limit: int) -> DataFrame:
    """Return the spans covered by passages of `num_words` words in fewer than `byte_limit` bytes.

    Each row has the `document`, the hashed words as `text`, and their `start` offset in the hashed
    document.
    """

    def hash_dense_spans(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            rows = [
                (doc_index, *span)
                for doc_index, text in enumerate(batch["text"])
                for span in _iter_dense_spans(text.as_py(), num_words, byte_limit)
            ]
            if rows:
                doc_indices, starts, texts = map(pa.array, zip(*rows))
                doc_keys = batch["document"].take(doc_indices)
                yield pa.record_batch(
                    {"document": doc_keys, "start": starts, "text": texts}
                )

    texts = docs.select(document_key().alias("document"), text_bytes().alias("text"))
    span_fields = StructType.fromDDL("start long, text binary")
    return texts.mapInArrow(
        hash_dense_spans, StructType([texts.schema["document"], *span_fields])
    )


def find_word_boundaries(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the words in `text`."""
    is_space = np.frombuffer((b" " + text + b" ").translate(_IS_SPACE), bool)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    return boundaries[::2], boundaries[1::2]


def _iter_dense_spans(
    text: bytes, num_words: int, byte_limit: int
) -> Iterator[tuple[int, bytes]]:
    starts, ends = find_word_boundaries(text)
    ends = ends[num_words - 1 :]
    if (dense_windows := np.flatnonzero(ends - starts[: len(ends)] < byte_limit)).size:
        for overlapping in np.split(
            dense_windows, np.flatnonzero(np.diff(dense_windows) > num_words) + 1
        ):
            first, last = overlapping[[0, -1]].tolist()
            span_text = text[starts[first] : ends[last]]
            yield first * WORD_BYTES, b"".join(
                map(xxhash.xxh3_64_digest, span_text.split())
            )
