"""Exact substring deduplication (Lee et al., 2022) using a suffix index.

The index finds matching sampled suffixes, and this module extends each match to its exact byte
range. Two windows can only be equal if their sampled suffixes match, so it is enough to compare the
contexts within each match.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    floor,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from courtsight.llm.batches import (
    Batches,
    make_arrow_udf,
    slice_text_batches,
    rebatch_by_key,
)
from courtsight.llm.corpus import (
    enrich_documents,
    document_key,
    join_lookup,
    lot,
    text_bytes,
    make_temp_column_name,
)
from courtsight.llm.scratch import store, workspace
from courtsight.llm.short_passages import (
    WORD_BYTES,
    find_dense_spans,
    find_word_boundaries,
)
from courtsight.llm.suffix_index import MIN_LENGTH, SuffixIndex
from courtsight.llm.suffixes import sample_suffixes
from courtsight.sources.folders import Folder

# A match with more distinct contexts than this is split before a task compares them.
MAX_COMPARED = 512

# Each split reduces the number of candidate suffixes per window by this factor.
_NARROWING_FACTOR = 20
_CONTEXTS_PER_BATCH = 512
# Short words have low cardinality, so suffixes of hashed words are matched on sixteen words.
_SHORT_DEPTH = 16 * WORD_BYTES


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    batches: int = 3,
    max_compared: int = MAX_COMPARED,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least `min_length` bytes that occurs more than once.

    All occurrences are removed, within and across documents, including overlapping ones. The
    corpus is split into `batches` that are added to a temporary index in turn; their number bounds
    the shuffle size and does not change the result. Adds the columns of `remove_spans`. If
    `min_words` is set, repeated passages of that many words are also removed, at any byte length.

    Null, empty and short texts are unchanged. Duplicate rows count as repeats, so all their text is
    removed if it is long enough. Very long texts are searched in full, with one span per sampled
    suffix rather than per window. Null ids and other columns are preserved.
    """
    spark = docs.sparkSession
    batch_id = floor(lot("batch", 0, "doc_id") * batches)
    with workspace(spark, "suffix-index") as folder:
        index = SuffixIndex(spark, folder.path, min_length)
        for batch in range(batches):
            index.add(docs.filter(batch_id == batch))
        spans = find_repeated_spans(index, docs, max_compared=max_compared)
    if min_words is not None:
        short_spans = find_repeated_short_passages(docs, min_words, min_length)
        spans = spans.unionByName(short_spans, allowMissingColumns=True)
    return remove_spans(docs, spans)


def find_repeated_spans(
    index: SuffixIndex,
    docs: DataFrame,
    since_batch: int = 0,
    max_compared: int = MAX_COMPARED,
) -> DataFrame:
    """Return byte ranges (`document`, `start`, `end`) whose union is exactly the repeated text.

    `docs` must hold the documents of every indexed batch. With `since_batch`, the ranges are
    complete from that batch onward, and also cover the earlier text that those batches repeat.
    """
    texts = docs.select(document_key().alias("document"), text_bytes().alias("text"))
    with workspace(docs.sparkSession, "contexts") as scratch:
        verifier = _MatchVerifier(index.manifest.min_length, max_compared, scratch)
        return verifier.spans(texts, index.matches(since_batch), index.manifest.depth)


def find_repeated_short_passages(
    docs: DataFrame, num_words: int, byte_limit: int
) -> DataFrame:
    """Return word ranges covering repeated passages of `num_words` words under `byte_limit` bytes.

    The ranges are flagged `in_words`. Whitespace differences between words are ignored.
    """
    min_length = num_words * WORD_BYTES
    with workspace(docs.sparkSession, "short-passages") as scratch:
        dense_spans = store(
            find_dense_spans(docs, num_words, byte_limit), "dense", scratch
        )
        verifier = _MatchVerifier(min_length, MAX_COMPARED, scratch)
        return verifier.search(dense_spans, min(_SHORT_DEPTH, min_length)).selectExpr(
            "document",
            f"(start + {WORD_BYTES - 1}) div {WORD_BYTES} AS start",
            f"end div {WORD_BYTES} AS end",
            "true AS in_words",
        )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the given spans from each text, adding `spans`, `kept_bytes` and `kept_text`.

    The `spans` column holds the merged ranges that were removed, as `start` and `end`. If a range
    splits a multi-byte character, `kept_text` omits the whole character. If nothing was removed,
    `kept_text` is the original text, even when that is null.
    """
    runs_type = "array<struct<start: long, end: long>>"
    remove_udf = make_arrow_udf(
        _remove_text_spans, f"runs {runs_type}, kept_bytes binary, kept_text string"
    )
    in_words = expr("int(in_words <=> true)") if "in_words" in spans.columns else lit(0)
    span = array("start", "end", in_words)
    spans_by_doc = spans.groupBy("document").agg(collect_set(span).alias("spans"))

    def build_result(lookup: Column) -> dict[str, Column]:
        affected_text = when(lookup["spans"].isNotNull(), text_bytes())
        # Mark the UDF nondeterministic so that a filter on its result does not evaluate it again.
        return {
            result_col: remove_udf.asNondeterministic()(affected_text, lookup["spans"])
        }

    result_col = make_temp_column_name(docs) + "cut"
    columns = {
        "spans": col(result_col)["runs"],
        "kept_bytes": coalesce(col(result_col)["kept_bytes"], text_bytes()),
        "kept_text": coalesce(col(result_col)["kept_text"], col("text")),
    }
    return (
        enrich_documents(docs, spans_by_doc, build_result)
        .withColumns(columns)
        .drop(result_col)
    )


class _MatchVerifier:
    """Resolves suffix matches to exact repeated ranges, stored outside its scratch workspace."""

    def __init__(self, min_length: int, max_compared: int, scratch: Folder):
        self._min_length = min_length
        self._max_compared = max_compared
        self._scratch = scratch

    def spans(self, texts: DataFrame, matches: DataFrame, depth: int) -> DataFrame:
        """Return repeated ranges, taking duplicate contexts whole and comparing the rest."""
        location = struct("document", "start", "lead", "length")
        contexts = matches.groupBy("match", "digest").agg(
            F.sum("copies").alias("copies"), F.min(location).alias("place")
        )
        contexts = store(contexts, "distinct", self._scratch)
        duplicates = contexts.filter("copies > 1").select("digest")
        spans = join_lookup(matches, duplicates, ["digest"], "left_semi").select(
            "document", "start", "end"
        )
        spans = store(spans, "copied-spans")
        if depth == self._min_length:
            return spans

        match_stats = contexts.groupBy("match").agg(
            count("*").alias("rivals"), F.min("copies").alias("fewest_copies")
        )
        unresolved = match_stats.filter("rivals > 1 AND fewest_copies = 1").select(
            "match", (col("rivals") > self._max_compared).alias("crowded")
        )
        candidates = join_lookup(contexts, unresolved, ["match"]).select(
            "place.*", "match", "crowded"
        )
        candidate_texts = store(
            _join_context_text(candidates, texts), "undecided", self._scratch
        )
        verified_spans = _compare_contexts(
            candidate_texts.filter("NOT crowded"), self._min_length, depth
        )
        spans = spans.unionByName(store(verified_spans, "compared-spans"))
        oversized = candidate_texts.filter("crowded")
        return (
            spans
            if oversized.isEmpty()
            else spans.unionByName(self._split(oversized, depth))
        )

    def _split(self, oversized: DataFrame, depth: int) -> DataFrame:
        """Search the contexts of oversized matches as a separate corpus, using longer prefixes.

        Contexts that differ move to separate matches, and the rest become exact duplicates. The
        recursion ends, at the latest, when the prefix covers a whole window.
        """
        depth = self._min_length - (self._min_length - depth) // _NARROWING_FACTOR
        return self.search(oversized, depth)

    def search(self, segments: DataFrame, depth: int) -> DataFrame:
        """Find repeated ranges among `text` segments, each at offset `start` in its `document`."""
        texts = segments.select(struct("document", "start").alias("document"), "text")
        suffixes = sample_suffixes(texts, self._min_length, depth)
        matches = suffixes.withColumn("match", xxhash64("prefix")).drop("prefix")
        return self.spans(
            texts, store(matches, "deeper", self._scratch), depth
        ).selectExpr(
            "document.document",
            "document.start + start AS start",
            "document.start + end AS end",
        )


def _join_context_text(contexts: DataFrame, texts: DataFrame) -> DataFrame:
    """Replace each context's `length` with its `text`, reading each document only once."""
    context = struct("start", "length", "lead", "match", "crowded")
    contexts_by_doc = contexts.groupBy("document").agg(
        collect_list(context).alias("contexts")
    )

    def extract_contexts(batches: Batches) -> Batches:
        for batch in slice_text_batches(_deduplicate_within_partition(batches)):
            doc_indices = batch["contexts"].value_parent_indices()
            exploded = pa.RecordBatch.from_struct_array(batch["contexts"].flatten())
            doc_texts = batch["text"].to_pylist()
            locations = (
                column.to_pylist()
                for column in (doc_indices, exploded["start"], exploded["length"])
            )
            slices = [
                doc_texts[i][start : start + length]
                for i, start, length in zip(*locations)
            ]
            exploded = exploded.drop_columns("length").append_column(
                "text", pa.array(slices, pa.binary())
            )
            yield exploded.append_column(
                "document", batch["document"].take(doc_indices)
            )

    fields = StructType.fromDDL(
        "start long, lead int, match long, crowded boolean, text binary"
    )
    schema = StructType([*fields, texts.schema["document"]])
    return join_lookup(texts, contexts_by_doc, ["document"]).mapInArrow(
        extract_contexts, schema
    )


def _deduplicate_within_partition(batches: Batches) -> Batches:
    """Deduplicate a partition by `document`, so that duplicate rows cannot inflate a comparison."""
    seen = set()
    for batch in batches:
        is_new = np.zeros(len(batch), dtype=bool)
        for i, document in enumerate(map(str, batch["document"].to_pylist())):
            is_new[i] = document not in seen
            seen.add(document)
        yield batch.filter(is_new)


def _compare_contexts(contexts: DataFrame, min_length: int, depth: int) -> DataFrame:
    """Return the range covered by each context's repeated windows, which always overlap."""

    def compare_contexts(batches: Batches) -> Batches:
        for table in rebatch_by_key(batches, "match", _CONTEXTS_PER_BATCH):
            suffix_offsets = table["lead"].to_numpy()
            is_repeated = _find_repeated_windows(
                table["text"].to_pylist(), suffix_offsets, min_length, depth
            )
            matched = np.flatnonzero(is_repeated.any(axis=0))
            suffix_starts = (table["start"].to_numpy() + suffix_offsets)[matched]
            min_offset = is_repeated[:, matched].argmax(axis=0)
            max_offset = (
                len(is_repeated) - 1 - is_repeated[::-1, matched].argmax(axis=0)
            )
            ranges = {
                "start": suffix_starts - max_offset,
                "end": suffix_starts - min_offset + min_length,
            }
            yield from pa.table(
                {"document": table["document"].take(matched), **ranges}
            ).to_batches()

    schema = StructType(
        [contexts.schema["document"], *StructType.fromDDL("start long, end long")]
    )
    # Range partitioning balances row counts, so several large matches do not land in one task.
    grouped = (
        contexts.drop("crowded")
        .repartitionByRange("match")
        .sortWithinPartitions("match")
    )
    return grouped.mapInArrow(compare_contexts, schema)


def _find_repeated_windows(
    contexts: Sequence[bytes], suffix_offsets: np.ndarray, min_length: int, depth: int
) -> np.ndarray:
    """Return a boolean matrix of the windows that each context shares with another.

    Entry [k, i] is for the window that starts k bytes before the suffix of context i. Two windows
    are equal if they match in both the k bytes before their suffixes and the remaining bytes.
    """
    window_offsets = np.arange(min_length - depth + 1)
    pairs = list(zip(contexts, suffix_offsets.tolist()))
    left_ids = _prefix_classes(
        [text[:offset][::-1] for text, offset in pairs], window_offsets
    )
    right_ids = _prefix_classes(
        [text[offset:] for text, offset in pairs], min_length - window_offsets
    )
    window_ids = left_ids * (len(contexts) + 1) + right_ids
    order = window_ids.argsort(axis=1)
    equals_next = np.diff(np.take_along_axis(window_ids, order, axis=1), axis=1) == 0
    equals_neighbor = np.pad(equals_next, [(0, 0), (1, 0)]) | np.pad(
        equals_next, [(0, 0), (0, 1)]
    )
    is_repeated = np.empty(window_ids.shape, dtype=bool)
    np.put_along_axis(is_repeated, order, equals_neighbor, axis=1)
    return is_repeated


def _prefix_classes(strings: Sequence[bytes], lengths: np.ndarray) -> np.ndarray:
    """For each of `lengths`, assign the same id to strings that share a prefix of that length."""
    order = sorted(range(len(strings)), key=strings.__getitem__)
    sorted_strings = [strings[i] for i in order]
    sizes = np.fromiter(map(len, sorted_strings), np.int64)
    width = sizes.max() + 1
    padded = np.array(sorted_strings, f"S{width}").view(np.uint8).reshape(-1, width)
    mismatches = padded[1:] != padded[:-1]
    mismatches[np.arange(len(mismatches)), np.minimum(sizes[1:], sizes[:-1])] = True
    common_prefix_lengths = np.append(-1, mismatches.argmax(axis=1))
    class_ids = np.cumsum(common_prefix_lengths < lengths[:, None], axis=1)
    return class_ids.take(np.argsort(order), axis=1)


def _remove_text_spans(text: bytes | None, spans: Sequence[list[int]] | None) -> tuple:
    if spans is None:
        return [], None, None
    starts, ends = (
        find_word_boundaries(text)
        if any(in_words for *_, in_words in spans)
        else ((), ())
    )
    ranges = (
        (starts[a], ends[b - 1]) if in_words else (a, b)
        for a, b, in_words in spans
        if a < b
    )
    merged, kept_parts, position = [], [], 0
    for start, end in sorted(ranges):
        if merged and start <= position:
            start = merged.pop()[0]
        else:
            kept_parts.append(text[position:start])
        position = max(position, end)
        merged.append((start, position))
    kept_parts.append(text[position:])
    return (
        merged,
        b"".join(kept_parts),
        "".join(part.decode(errors="ignore") for part in kept_parts),
    )
