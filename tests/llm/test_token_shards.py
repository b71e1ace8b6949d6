"""Test token shards against tokenizer output, and the wavelet matrix against a plain array."""

from __future__ import annotations

import zlib
from functools import cache

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from courtsight.llm import wavelet_matrix
from courtsight.llm.corpus import get_tokenizer_path
from courtsight.llm.queries import SHARD_VOCABULARY, sharded_tokens
from courtsight.llm.token_shards import Shard, TokenShards, write_token_shards
from courtsight.llm.tokenizer import ID_TYPE
from courtsight.llm.wavelet_matrix import BitPlane, WaveletMatrix
from tests.helpers import to_sorted_pandas, collect_sorted_rows
from tests.llm.helpers import EDGE_CASE_DOCS, Doc, documents, read_input_docs, sort_rows


@cache
def plain_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(SHARD_VOCABULARY))


def reference_token_ids(text: str | None) -> np.ndarray:
    ids = plain_tokenizer().encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 2], ID_TYPE)


def write(spark, docs, output_dir, **options) -> TokenShards:
    tokenizer_path = get_tokenizer_path(SHARD_VOCABULARY)
    return write_token_shards(
        documents(spark, docs), str(output_dir), 2, tokenizer_path, **options
    )


@pytest.mark.parametrize("size", [1, 127, 128, 3_000])
@pytest.mark.parametrize("alphabet", [1, 2, 5, 256, 70_000])
def test_wavelet_matrix_queries_match_plain_array(monkeypatch, size, alphabet):
    monkeypatch.setattr(wavelet_matrix, "BLOCK_BITS", 128)
    rng = np.random.default_rng(size)
    ids = (3 * rng.integers(alphabet, size=size)).astype(ID_TYPE)
    matrix = WaveletMatrix.of(ids)
    positions = rng.integers(size, size=50)
    np.testing.assert_array_equal(matrix.unpacked(), ids)
    np.testing.assert_array_equal(matrix.access(positions), ids[positions])
    for token_id in [*ids[positions[:5]].tolist(), 1, -1]:
        start, end = sorted(rng.integers(size + 9, size=2))
        np.testing.assert_array_equal(
            matrix.positions(token_id), np.flatnonzero(ids == token_id)
        )
        assert matrix.count(token_id, start, end) == (ids[start:end] == token_id).sum()


def test_count_decompresses_at_most_two_blocks_per_bit_plane(monkeypatch):
    ids = np.random.default_rng(0).integers(16, size=1_000_000).astype(ID_TYPE)
    matrix = WaveletMatrix.of(ids)
    decompress_block = BitPlane._block
    calls = []
    monkeypatch.setattr(
        BitPlane, "_block", lambda *args: calls.append(args) or decompress_block(*args)
    )
    assert matrix.count(3) == (ids == 3).sum() and len(calls) <= 2 * 4


def test_job_round_trips_token_ids(spark, ten_leagues, tmp_path):
    expected, offset = [], 0
    for doc in read_input_docs(ten_leagues):
        ids = reference_token_ids(doc.text)
        expected.append((doc.doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        collect_sorted_rows(sharded_tokens(spark, ten_leagues, str(tmp_path)))
        == expected
    )

    serialized_shards = [
        path.read_bytes() for path in (tmp_path / "shards").glob("part-*")
    ]
    assert (
        sum(Shard.from_bytes(data).tokens.size for data in serialized_shards) == offset
    )
    assert sum(map(len, serialized_shards)) < 1.5 * offset


def test_edge_case_rows_can_be_read_counted_and_looked_up_across_shards(
    spark, tmp_path
):
    write(spark, EDGE_CASE_DOCS, tmp_path, shard_tokens=300, parts=3)
    shards = TokenShards(spark, str(tmp_path))
    assert len(list((tmp_path / "shards").glob("part-*"))) > 3
    _, doc_ids, encoded_docs = zip(
        *collect_sorted_rows(shards.documents(), "start", "doc_id", "ids")
    )
    expected = sort_rows(
        (doc.doc_id, reference_token_ids(doc.text).tobytes()) for doc in EDGE_CASE_DOCS
    )
    assert sort_rows(zip(doc_ids, encoded_docs)) == expected
    assert list(doc_ids) == [doc_id for doc_id, _ in expected]

    all_tokens = np.frombuffer(b"".join(encoded_docs), ID_TYPE).tolist()
    doc_offsets = [
        (d, n) for d, ids in zip(doc_ids, encoded_docs) for n in range(len(ids) // 4)
    ]
    query_tokens = [2, 49_407, all_tokens[5], all_tokens[-9], 60_000]
    expected_occurrences = sorted(
        (token, n, *doc_offsets[n])
        for n, token in enumerate(all_tokens)
        if token in query_tokens
    )
    assert collect_sorted_rows(shards.occurrences(query_tokens)) == expected_occurrences
    tokens_in_range = all_tokens[100:-500]
    expected_counts = {
        token: tokens_in_range.count(token)
        for token in query_tokens
        if token in tokens_in_range
    }
    assert (
        dict(
            collect_sorted_rows(shards.count(query_tokens, 100, len(all_tokens) - 500))
        )
        == expected_counts
    )
    positions_df = spark.range(-7, len(all_tokens) + 70, 7).toDF("position")
    assert (
        collect_sorted_rows(shards.access(positions_df.union(positions_df)))
        == list(enumerate(all_tokens))[::7]
    )


def test_duplicate_rows_are_spread_across_partitions(spark, tmp_path):
    shards = write(spark, [Doc(1, "the same again")] * 400, tmp_path, parts=4)
    assert list(to_sorted_pandas(shards.documents(), "start").start) == list(
        range(0, 1_600, 4)
    )
    assert spark.read.parquet(f"{tmp_path}/parts").count() == 4


def test_rejects_incomplete_directory_and_non_shard_file(spark, tmp_path):
    (tmp_path / "shards").mkdir()
    with pytest.raises(AnalysisException, match="parts"):
        TokenShards(spark, str(tmp_path))
    with pytest.raises(ValueError, match="not a token shard"):
        Shard.from_bytes(b"PAR1")
