"""Test SimHash groups against a brute-force pairwise comparison of fingerprints."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from courtsight.llm import simhash
from courtsight.llm.components import connected_components
from courtsight.llm.corpus import read_documents
from courtsight.llm.queries import near_duplicates
from courtsight.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from courtsight.runtime import create_small_dataframe
from tests.helpers import collect_sorted_rows, settings
from tests.llm.helpers import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    read_input_docs,
    sort_rows,
    make_docs,
    random_text,
    words_of,
)


def reference_fingerprint(text: str | None) -> int:
    words = words_of(text, fold_case=True)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints: list[int], max_distance: int = 3) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component."""
    values = np.array(fingerprints, dtype=np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while (
        (min_labels := np.where(adjacency, labels, len(values)).min(axis=1)) < labels
    ).any():
        labels = min_labels
    return labels


def reference_simhash_groups(docs: list[Doc]) -> list[tuple]:
    docs = sorted(docs, key=lambda doc: (doc.doc_id is None, doc.doc_id or 0))
    fingerprints = [reference_fingerprint(doc.text) for doc in docs]
    canonical_ids = [docs[root].doc_id for root in reference_components(fingerprints)]
    return sort_rows(zip([doc.doc_id for doc in docs], fingerprints, canonical_ids))


def test_job_groups_entire_corpus(spark, one_league):
    expected = reference_simhash_groups(read_input_docs(one_league))
    expected = [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in expected
    ]
    assert collect_sorted_rows(near_duplicates(spark, one_league)) == expected


def test_groups_and_deduplicates_edge_case_rows_and_edited_copies(spark):
    text = random_text(1, 400)
    docs = (
        make_docs(text[: len(text) - 9 * n].upper() for n in range(30)) + EDGE_CASE_DOCS
    )
    docs.append(Doc(None, text))
    expected = reference_simhash_groups(docs)
    actual = collect_sorted_rows(find_near_duplicate_groups(documents(spark, docs)))
    assert (
        sort_rows(
            (doc_id, fingerprint % 2**64, canonical_id)
            for doc_id, fingerprint, canonical_id in actual
        )
        == expected
    )
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, canonical_id in expected
                if canonical_id == 0
            }
        )
        > 3
    )

    deduplicated_df = drop_near_duplicates(documents(spark, docs))
    canonical_ids = {canonical_id for *_, canonical_id in expected}
    assert deduplicated_df.columns == documents(spark, docs).columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in [*canonical_ids, None, 911]
    )


def test_drop_near_duplicates_shuffles_text_once(spark, one_league, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        drop_near_duplicates(read_documents(spark, one_league)).explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput .*(text|first)#", capsys.readouterr().out))
        == 1
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(0)
    center = rng.getrandbits(64) | 1 << 63
    variable_bits = range(0, 64, 2)
    cluster = {
        center ^ sum(1 << b for b in rng.sample(variable_bits, 4)) for _ in range(700)
    }
    values = np.array(
        [*cluster, *(rng.getrandbits(64) for _ in range(50))], dtype=np.uint64
    )
    signed_values = np.sort(values.view(np.int64))
    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in signed_values.tolist()], "fingerprint long"
    )
    actual = collect_sorted_rows(
        connected_components(link_fingerprints(fingerprints_df, max_list=8))
    )
    roots = signed_values[
        reference_components(signed_values.view(np.uint64).tolist())
    ].tolist()
    assert actual == [
        (node, root)
        for node, root in zip(signed_values.tolist(), roots)
        if node != root
    ]
    assert len(set(roots)) > 80 and len(actual) > 300


@pytest.mark.parametrize("distance", range(8))
def test_fingerprints_within_distance_share_a_bucket(distance):
    masks = simhash._byte_masks(8 - distance)
    for differing_bytes in combinations(range(8), distance):
        assert any(
            not mask & sum(0xFF << 8 * byte for byte in differing_bytes)
            for mask in masks
        )


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = np.random.default_rng(0).permutation(40).tolist()
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:])]
    edges += [(5_000, leaf) for leaf in range(100, 2_000)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_sorted_rows(
            connected_components(
                create_small_dataframe(spark, edges, "node long, parent long")
            )
        )
    star_component = [(node, 100) for node in [*range(101, 2_000), 5_000]]
    assert actual == [(node, 0) for node in range(1, 40)] + star_component
