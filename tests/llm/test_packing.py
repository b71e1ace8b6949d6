"""Test sequence packing against the reference tokenizer and naive best-fit decreasing."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from courtsight.llm import tokenizer
from courtsight.llm.corpus import get_tokenizer_path
from courtsight.llm.packing import (
    assemble_sequences,
    pack_pieces,
    plan_best_fit,
    tokenize_pieces,
)
from courtsight.llm.queries import packing_plan
from courtsight.llm.tokenizer import DEFAULT_VOCABULARY, ID_TYPE, TextEncoder
from courtsight.runtime import create_small_dataframe
from tests.helpers import to_sorted_pandas, collect_sorted_rows
from tests.llm.helpers import (
    EDGE_CASE_DOCS,
    documents,
    read_input_docs,
    sort_rows,
    make_docs,
)

# Fragments that affect where the byte-level pre-tokenizer pattern splits a text.
FRAGMENTS = [*" \n\t\r\x1c\x85  　", "  ", "'s", "'ll", "'", "a", "The", "é", "中", "7"]
FRAGMENTS += [
    ".",
    "!?",
    "@",
    "[",
    "`",
    "{",
    "\0",
    "\x7f",
    "\U0001f3c0",
    "<|endoftext|>",
]
FRAGMENTS += ["\u0301", "İ", "Σ", "ǅ", "É", "ß", "<|", "|>"]


@cache
def tokenizers_of(name: str) -> tuple[Tokenizer, TextEncoder]:
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    return reference, TextEncoder(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    )


def reference_pieces(text: str | None, max_length: int) -> list[tuple]:
    ids = (
        tokenizers_of(DEFAULT_VOCABULARY)[0]
        .encode(text or "", add_special_tokens=False)
        .ids
    )
    ids, pieces, start = [*ids, 0], [], 0
    while start < len(ids):
        length = (len(ids) - start) % max_length or max_length
        content = np.array(ids[start : start + length], ID_TYPE).tobytes()
        pieces.append((len(pieces), start, length, content))
        start += length
    return pieces


def best_fit_loads(lengths, max_length: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= max_length), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def assert_best_fit(packed_df, max_length: int) -> None:
    rows = to_sorted_pandas(packed_df, "sequence_id", "offset")
    by_sequence = rows.groupby("sequence_id").length
    assert (rows.offset == by_sequence.cumsum() - rows.length).all()
    assert sorted(by_sequence.sum()) == best_fit_loads(rows.length, max_length)


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=1)
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    reference, encoder = tokenizers_of(name)
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_low_code_point_encoding_matches_reference_tokenizer():
    reference, encoder = tokenizers_of(DEFAULT_VOCABULARY)
    text = "".join(f" a{chr(code)}{chr(code)}s {chr(code)}" for code in range(0x600))
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    loads, ranks = defaultdict(int), defaultdict(list)
    for slots in plan_best_fit(histogram, 24):
        for i, rank in enumerate(range(slots.first_rank, slots.end_rank)):
            sequence_offset, slot_index = divmod(i, slots.per_sequence)
            sequence_id = slots.first_sequence + sequence_offset
            assert loads[sequence_id] == slots.first_offset + slot_index * slots.length
            loads[sequence_id] += slots.length
            ranks[slots.length].append(rank)
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert sorted(loads.values()) == best_fit_loads(Counter(histogram).elements(), 24)


def test_plan_stays_small_for_trillions_of_pieces():
    counts = np.random.default_rng(0).integers(1, 10**10, 2048).tolist()
    assert len(plan_best_fit(dict(enumerate(counts, 1)), 2048)) < 20_000


def test_edge_case_docs_are_split_packed_and_assembled_losslessly(spark):
    packed_df = pack_pieces(tokenize_pieces(documents(spark, EDGE_CASE_DOCS), 64), 64)
    expected = [
        (doc.doc_id, *piece)
        for doc in EDGE_CASE_DOCS
        for piece in reference_pieces(doc.text, 64)
    ]
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == sort_rows(expected)
    assert_best_fit(packed_df, 64)

    expected_sequences = defaultdict(bytes)
    for sequence_id, _, ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        expected_sequences[sequence_id] += ids
    assert (
        dict(collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids"))
        == expected_sequences
    )


def test_packing_is_independent_of_partitioning_and_preserves_extra_columns(spark):
    pieces_df = spark.range(1500).selectExpr(
        "id doc_id",
        "0 piece",
        "if(id % 3 = 0, 7, id % 19 + 1) length",
        "-id rank",
        "1 offset",
    )
    first_df, second_df = (pack_pieces(pieces_df.repartition(n), 20) for n in (1, 7))
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df)
    assert first_df.where("rank = -doc_id").count() == 1500
    assert_best_fit(first_df, 20)


@pytest.mark.parametrize("length", [None, 0, 21])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 20"):
        pack_pieces(
            create_small_dataframe(
                spark, [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            20,
        )


def test_job_packs_entire_corpus(spark, one_league):
    plan_df = packing_plan(spark, one_league)
    assert collect_sorted_rows(
        plan_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == [
        (doc.doc_id, *position, zlib.crc32(ids))
        for doc in read_input_docs(one_league)
        for *position, ids in reference_pieces(doc.text, 2048)
    ]
    assert_best_fit(plan_df, 2048)


def test_special_tokens_can_be_encoded_as_plain_text(spark):
    docs_df = documents(spark, make_docs(["a <|endoftext|> b"]))
    lengths = [
        tokenize_pieces(docs_df, specials_as_text=as_text).first().length
        for as_text in (False, True)
    ]
    assert lengths == [5, 10]


def test_encoder_evicts_cached_words_by_byte_size(monkeypatch):
    monkeypatch.setattr(tokenizer, "_MAX_REMEMBERED_BYTES", 10_000)
    encoder = TextEncoder(
        Path(get_tokenizer_path(DEFAULT_VOCABULARY)).read_text(encoding="utf-8")
    )
    for text in ("a few words", "a few more", "x" * 10_000):
        encoder.encode(pa.array([text]))
    assert (list(encoder._recurring), encoder._met_once) == (["a", " few"], {})
