"""Encode full texts to token ids with a `tokenizers` vocabulary, caching the ids of each word."""

from __future__ import annotations

import codecs
import json
import os
import re
import struct
from collections.abc import Callable
from itertools import accumulate, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from courtsight.llm.batches import get_string_buffers, slice_text_batches
from courtsight.llm.corpus import text_bytes, get_tokenizer_path
from courtsight.runtime import broadcast

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# The word cache size that triggers eviction, and the estimated overhead per cache entry.
_MAX_REMEMBERED_BYTES = 64 << 20
_BYTES_PER_ENTRY = 140
# A pattern that drops whitespace and splits between letters, single digits and other characters.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# A run of Latin, Greek or Cyrillic letters with an optional leading space. The dotted capital I is
# excluded because it lowercases to a letter plus a combining mark.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ωЀ-џ]+")
# The byte-level alphabet: visible Latin-1 bytes map to themselves, others to code points from 256.
_INVISIBLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_ALPHABET = "".join(
    chr(256 + _INVISIBLE.index(byte) if byte in _INVISIBLE else byte)
    for byte in range(256)
)


class TextEncoder:
    """Encodes texts exactly as the tokenizer would, without adding special tokens.

    A special token's literal in a text is encoded as that token unless `specials_as_text` is set.
    """

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False):
        # Spark runs one task per core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = specials_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, self._normalizer = (
            self._tokenizer.model,
            self._tokenizer.normalizer,
        )
        self._by_word = _never_merges_words(self._tokenizer)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._specials = [
            re.compile(re.escape(token.content.encode())) for token in added_tokens
        ]
        self._arguments = (tokenizer_json, specials_as_text)
        self._recurring: dict[str, bytes] = {}
        self._met_once: dict[str, bytes] = {}
        self._remembered_bytes = 0

    def __reduce__(self) -> tuple:
        return type(self), self._arguments

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of n non-null `texts` and their n + 1 offsets."""
        data, bounds = get_string_buffers(texts)
        splits = (
            _find_split_points(data, bounds, self._specials)
            if self._by_word
            else bounds
        )
        words = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        ).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        distinct_ids = pa.array(self._ids_of(distinct_words), pa.large_binary())
        ids, word_bounds = get_string_buffers(distinct_ids.take(words.indices))
        return (
            ids.view(ID_TYPE),
            word_bounds[np.searchsorted(splits, bounds)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, words: list[str]) -> list[bytes]:
        ids = list(map(self._recurring.get, words))
        for index in [index for index, cached in enumerate(ids) if cached is None]:
            word = words[index]
            if word in self._met_once:
                ids[index] = self._recurring[word] = self._met_once.pop(word)
            else:
                ids[index] = self._met_once[word] = self._new_ids(word)
                self._remembered_bytes += _BYTES_PER_ENTRY + len(word) + len(ids[index])
        if self._remembered_bytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        return ids

    def _forget(self) -> None:
        """Evict cache entries, keeping the earliest words to recur as likely the most frequent."""
        sizes = (
            _BYTES_PER_ENTRY + len(word) + len(ids)
            for word, ids in self._recurring.items()
        )
        totals = [
            total for total in accumulate(sizes) if total < 0.7 * _MAX_REMEMBERED_BYTES
        ]
        self._recurring = dict(islice(self._recurring.items(), len(totals)))
        self._met_once, self._remembered_bytes = {}, max(totals, default=0)

    def _new_ids(self, word: str) -> bytes:
        if self._by_word and _PLAIN_WORD.fullmatch(word):
            # The pre-tokenizer would not split this word, and a direct model call is far cheaper.
            if self._normalizer is not None:
                use_lower = word.isascii() or word.islower()
                word = (
                    word.lower() if use_lower else self._normalizer.normalize_str(word)
                ).lstrip()
            byte_level_word = codecs.charmap_decode(
                word.encode(), "strict", _BYTE_ALPHABET
            )[0]
            ids = [token.id for token in self._model.tokenize(byte_level_word)]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


def encoder_factory(
    spark: SparkSession, vocabulary: str | None = None, specials_as_text: bool = False
) -> Callable[[], TextEncoder]:
    """Broadcast a `TextEncoder` and return its getter. Executors do not need the vocabulary file.

    Tasks in one Python worker share the encoder and its cache until the worker runs other work.
    """
    path = Path(vocabulary or get_tokenizer_path(DEFAULT_VOCABULARY))
    broadcast_encoder = broadcast(
        spark, TextEncoder(path.read_text(encoding="utf-8"), specials_as_text)
    )
    return lambda: broadcast_encoder.value


def encoded_length(spark: SparkSession, vocabulary: str | None = None) -> Column:
    """Return the token count of the `text` column; 0 for null or empty text."""
    get_encoder = encoder_factory(spark, vocabulary)

    # Unlike an iterator UDF, a scalar UDF shares its worker and input with adjacent UDFs.
    @arrow_udf("long")
    def count_ids(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        counts = (np.diff(get_encoder().encode(batch["text"])[1]) for batch in batches)
        return pa.chunked_array(counts, pa.int64()).combine_chunks()

    return count_ids(text_bytes())


def _never_merges_words(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer uses a pipeline for which `_find_split_points` is safe.

    Two are supported: the byte-level pattern alone, and `_WORD_PATTERN` on lowercased NFC text.
    """
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(t.lstrip or t.rstrip or t.single_word or t.normalized for t in added_tokens):
        return False
    steps = [
        *_get_component_configs(tokenizer.normalizer),
        *_get_component_configs(tokenizer.pre_tokenizer),
    ]
    byte_level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
    word_pattern_steps = [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": 1,
        },
        byte_level | {"use_regex": False},
    ]
    return steps in ([byte_level | {"use_regex": True}], word_pattern_steps)


def _get_component_configs(component: object | None) -> list[dict]:
    """Return the config of a normalizer or pre-tokenizer, or of each step if it is a sequence."""
    if component is None:
        return []
    config = json.loads(component.__getstate__())
    return config.get("normalizers") or config.get("pretokenizers") or [config]


def _find_split_points(
    data: np.ndarray, bounds: np.ndarray, special_patterns: list[re.Pattern]
) -> np.ndarray:
    """Return byte offsets that no token spans, including the text boundaries in `bounds`.

    Both supported patterns always split between an ASCII letter and a following ASCII non-letter,
    at a space next to a visible character, and after a single newline between visible characters.
    Any further splits are left to the tokenizer, as are matches of `special_patterns`.
    """
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # The second range covers the UTF-8 lead bytes of U+00C0 to U+0FFF, none of which is whitespace.
    is_visible = (data > 0x20) & (data < 0x7F) | (data >= 0xC3) & (data <= 0xE0)
    is_space = data == 0x20
    is_split = np.zeros(len(data) + 1, dtype=bool)
    is_split[1:-1] = (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        | is_visible[:-1] & is_space[1:]
    )
    is_split[:-2] |= is_space[:-1] & is_visible[1:]
    is_split[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    for match in (
        match for pattern in special_patterns for match in pattern.finditer(data.data)
    ):
        is_split[max(match.start() - 1, 0) : match.end()] = False
    is_split[bounds] = True
    return np.flatnonzero(is_split)
