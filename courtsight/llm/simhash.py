"""Near-duplicate detection with SimHash (Charikar, 2002) and an index of fingerprint bytes.

Fingerprints within Hamming distance d share at least 8 - d of their eight bytes. An inverted index
on (position, byte) generates candidate pairs, which are filtered by their number of shared bytes
and then verified by exact Hamming distance.

The posting list for a single (position, byte) would hold 1/256 of the corpus. The index therefore
stores intersections of those lists, chosen so that every pair with enough shared bytes appears
together in at least one. Lists that are still oversized are split further, with no loss of recall.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    xxhash64,
)

from courtsight.llm.batches import Batches, make_arrow_udf, rebatch_by_key
from courtsight.llm.components import connected_components, find_local_components
from courtsight.llm.corpus import (
    document_key,
    join_lookup,
    text_bytes,
    make_temp_column_name,
)
from courtsight.llm.scratch import store, workspace
from courtsight.runtime import create_small_dataframe
from courtsight.sources.folders import Folder

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# A posting list with more fingerprints than this is split before pairwise comparison.
MAX_POSTING_LIST_SIZE = 256

_FINGERPRINT_BYTES = 8
_KEY_BYTES = 4
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_POSTINGS_PER_BATCH = 10_000


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash fingerprint of the `text` column as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 of over half the word shingles, after ASCII lowercasing.
    A text with fewer than `shingle_words` words is one shingle; one without words hashes to 0.
    """
    return make_arrow_udf(
        partial(_compute_fingerprint, shingle_words=shingle_words), "long"
    )(text_bytes())


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_list: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's smallest id).

    Documents are connected if their fingerprints differ in at most `max_distance` bits. Null and
    empty texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved.
    `component_id` is null only if all ids in the component are null. Other columns are ignored.
    """
    members = _assign_groups(docs, shingle_words, max_distance, max_list)
    members = members.select("document.doc_id", "fingerprint", "group")
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return join_lookup(members, component_ids, ["group"]).drop("group")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_list: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`.

    Ties are broken by text hash, and one copy of a duplicate row is kept. Preserves all columns.
    """
    key_col = make_temp_column_name(docs)
    nulls_last = struct(isnull("document.doc_id"), "document")
    members = _assign_groups(docs, shingle_words, max_distance, max_list)
    canonical_keys = members.groupBy("group").agg(
        min_by("document", nulls_last).alias(key_col)
    )
    # Match the key type exactly so that the join reuses the shuffle from dropDuplicates.
    join_key = document_key().cast(canonical_keys.schema[key_col].dataType)
    deduplicated = docs.withColumn(key_col, join_key).dropDuplicates([key_col])
    return deduplicated.join(canonical_keys.select(key_col), key_col, "left_semi").drop(
        key_col
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_list: int = MAX_POSTING_LIST_SIZE,
    scratch: Folder | None = None,
) -> DataFrame:
    """Return edges (`node`, `parent`) between `fingerprint` values.

    The edges form the same connected components as the full set of pairs within `max_distance`.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES or max_list < 1 << max_distance:
        raise ValueError(
            "the distance must be 0 to 7, and lists must hold 2 ** distance entries"
        )
    masks = array(
        *(
            lit(mask).cast("long")
            for mask in _byte_masks(_FINGERPRINT_BYTES - max_distance)
        )
    )
    postings = (
        fingerprints.select("fingerprint").distinct().withColumn("mask", explode(masks))
    )

    small_lists = []
    while postings is not None:
        postings = postings.withColumn(
            "key", col("fingerprint").bitwiseAND(col("mask"))
        )
        list_sizes = postings.groupBy("key", "mask").count().filter("count > 1")
        collisions = store(
            join_lookup(postings, list_sizes, ["key", "mask"]), "postings", scratch
        )
        small_lists.append(collisions.filter(col("count") <= max_list))
        postings = _split_posting_lists(
            collisions.filter(col("count") > max_list), max_distance
        )

    def build_edges(batches: Batches) -> Batches:
        for table in rebatch_by_key(batches, "list", _POSTINGS_PER_BATCH):
            list_ids = table["list"].to_numpy()
            members = table["fingerprint"].to_numpy()
            nodes, parents = find_local_components(
                *_find_close_pairs(list_ids, members, max_distance)
            )
            yield pa.record_batch({"node": nodes, "parent": parents})

    candidates = reduce(DataFrame.unionByName, small_lists)
    candidates = candidates.select(xxhash64("key", "mask").alias("list"), "fingerprint")
    grouped = candidates.repartition("list").sortWithinPartitions("list")
    return grouped.mapInArrow(build_edges, "node long, parent long")


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, max_list: int
) -> DataFrame:
    """Return each row's `document`, `fingerprint` and `group` (smallest connected fingerprint)."""
    fingerprints = docs.select(
        document_key().alias("document"), simhash(shingle_words).alias("fingerprint")
    )
    with workspace(docs.sparkSession, "simhash") as scratch:
        fingerprints = store(fingerprints, "fingerprints", scratch)
        edges = link_fingerprints(fingerprints, max_distance, max_list, scratch)
        components = connected_components(edges, scratch).toDF("fingerprint", "group")
        members = join_lookup(fingerprints, components, ["fingerprint"], "left")
        return store(
            members.withColumn("group", coalesce("group", "fingerprint")), "groups"
        )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    shingles = map(b" ".join, zip(*(words[n:] for n in range(width))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8", num_shingles
    )
    bit_counts = np.zeros(8 * _FINGERPRINT_BYTES, dtype=np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 8 * _FINGERPRINT_BYTES).sum(
            axis=0, dtype=np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def _byte_masks(min_matches: int) -> list[int]:
    """Greedily choose byte masks so that any `min_matches` positions contain at least one mask."""
    candidates = [
        set(c)
        for c in combinations(range(_FINGERPRINT_BYTES), min(_KEY_BYTES, min_matches))
    ]
    uncovered = [set(c) for c in combinations(range(_FINGERPRINT_BYTES), min_matches)]
    masks = []
    while uncovered:
        best = max(
            candidates,
            key=lambda candidate: sum(candidate <= shared for shared in uncovered),
        )
        uncovered = [shared for shared in uncovered if not best <= shared]
        masks.append(
            _make_bitmask(
                bit for bit in range(8 * _FINGERPRINT_BYTES) if bit // 8 in best
            )
        )
    return masks


def _split_posting_lists(oversized: DataFrame, max_distance: int) -> DataFrame | None:
    """Re-key oversized posting lists with longer masks, or return None if there are no such lists.

    The bits outside the key are split into `max_distance` + 1 blocks, and a close pair must match
    in at least one. The masks depend only on the settings, so their number is bounded.
    """
    mask_pairs = []
    for (mask,) in oversized.select("mask").distinct().collect():
        free_bits = [
            bit for bit in range(8 * _FINGERPRINT_BYTES) if not mask >> bit & 1
        ]
        blocks = np.array_split(free_bits, max_distance + 1)
        mask_pairs += [(mask, mask | _make_bitmask(block.tolist())) for block in blocks]
    if not mask_pairs:
        return None
    mask_pairs = broadcast(
        create_small_dataframe(
            oversized.sparkSession, mask_pairs, "mask long, longer long"
        )
    )
    return (
        oversized.join(mask_pairs, "mask")
        .selectExpr("fingerprint", "longer AS mask")
        .distinct()
    )


def _make_bitmask(bits: Iterable[int]) -> int:
    return int.from_bytes(
        sum(1 << bit for bit in bits).to_bytes(_FINGERPRINT_BYTES), signed=True
    )


def _find_close_pairs(
    list_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the close fingerprint pairs within each posting list as a two-row array.

    Pairs are filtered by their number of shared bytes first, and then by Hamming distance.
    """
    pairs = []
    left = np.arange(len(list_ids))
    for offset in count(1):
        left = left[left + offset < len(list_ids)]
        left = left[list_ids[left] == list_ids[left + offset]]
        diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
        shared_bytes = (
            diff_bits.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES) == 0
        ).sum(axis=1)
        candidates = np.flatnonzero(shared_bytes >= _FINGERPRINT_BYTES - max_distance)
        matched = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        pairs.append(np.stack([fingerprints[matched], fingerprints[matched + offset]]))
        if not len(left):
            return np.hstack(pairs)
