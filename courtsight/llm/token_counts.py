"""Token counts for a unigram tokenizer (Kudo, 2018), using a trie to reuse prefix scores.

A pre-token is a word prefixed with the word-start marker; tokens never span pre-tokens. Its best
segmentation is derived from forward scores, which depend only on the prefix up to each position.
The corpus's distinct pre-tokens are therefore inserted into a trie, each node is scored once, and
token counts are read from the terminal nodes. A document's count is a sum over that lookup table.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Mapping
from os.path import commonprefix

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from courtsight.llm.batches import Batches
from courtsight.llm.corpus import get_tokenizer_path
from courtsight.llm.lexicon import MAX_COMMON_WORDS, count_words, sum_over_words
from courtsight.llm.scratch import store

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
# SentencePiece's word-start marker.
WORD_START = "▁"


class ForwardTrie:
    """A trie whose nodes hold the score and token count of their prefix's best segmentation.

    Inserting in sorted order never revisits an earlier branch, so only the path to the latest
    pre-token is kept and memory is bounded by the longest pre-token.
    """

    def __init__(self, pieces: Mapping[str, float]):
        # Index every suffix of every piece so that the backward search can stop early.
        self._endings = {
            piece[n:]: -math.inf for piece in pieces for n in range(1, len(piece))
        }
        self._endings.update(pieces)
        self._byte_score = min(pieces.values(), default=0.0) - 1
        self._path = ""
        self._scores = array("d", [0.0])
        self._tokens = array("q", [0])
        self.nodes = 0

    def insert(self, pretoken: str) -> tuple[int, float]:
        """Add any missing nodes for `pretoken` and return its token count and log probability."""
        prefix_length = len(commonprefix([self._path, pretoken]))
        del self._scores[prefix_length + 1 :], self._tokens[prefix_length + 1 :]
        self._path = pretoken
        for end in range(prefix_length + 1, len(pretoken) + 1):
            self._add_node(end)
        return self._tokens[-1], self._scores[-1]

    def _add_node(self, end: int) -> None:
        path = self._path
        scores = self._scores
        counts = self._tokens
        n_bytes = len(path[end - 1].encode())
        best_score = scores[-1] + n_bytes * self._byte_score
        best_count = counts[-1] + n_bytes
        for start in range(end - 1, -1, -1):
            score = self._endings.get(path[start:end])
            if score is None:
                break
            if scores[start] + score >= best_score:
                best_score = scores[start] + score
                best_count = counts[start] + 1
        scores.append(best_score)
        counts.append(best_count)
        self.nodes += 1


def load_pieces(vocabulary: str | None = None) -> dict[str, float]:
    """Load the pieces of a SentencePiece model with their natural log probabilities.

    A unigram model provides these directly. A BPE model has only integer ranks, so its pieces are
    assigned Zipf probabilities in id order.
    """
    model = sentencepiece.SentencePieceProcessor(
        vocabulary or get_tokenizer_path(DEFAULT_VOCABULARY)
    )
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        n
        for n in range(model.get_piece_size())
        if not any(check(n) for check in special_checks)
    ]
    scores = [model.get_score(n) for n in ids]
    if all(score.is_integer() for score in scores):
        ranks = range(1, len(ids) + 1)
        harmonic_sum = sum(1 / rank for rank in ranks)
        scores = [-math.log(rank * harmonic_sum) for rank in ranks]
    return dict(zip(model.id_to_piece(ids), scores))


def segment_pretokens(docs: DataFrame, pieces: Mapping[str, float]) -> DataFrame:
    """Return each distinct `word` in the corpus with its `count`, `n_tokens` and `log_probability`.

    Range partitioning gives each task an evenly sized, contiguous range of trie branches.
    """
    broadcast_pieces = docs.sparkSession.sparkContext.broadcast(dict(pieces))

    def segment_partition(batches: Batches) -> Batches:
        trie = ForwardTrie(broadcast_pieces.value)
        for batch in filter(len, batches):
            counts, scores = zip(
                *(trie.insert(WORD_START + w) for w in batch["word"].to_pylist())
            )
            with_counts = batch.append_column("n_tokens", pa.array(counts, pa.int64()))
            yield with_counts.append_column(
                "log_probability", pa.array(scores, pa.float64())
            )

    words = store(count_words(docs), "distinct-words")
    sorted_words = words.repartitionByRange("word").sortWithinPartitions("word")
    schema = "word string, count long, n_tokens long, log_probability double"
    return sorted_words.mapInArrow(segment_partition, schema)


def count_tokens(
    docs: DataFrame,
    pieces: Mapping[str, float] | None = None,
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Return `doc_id`, `n_pretokens`, `n_tokens` and total `log_probability` for each input row.

    `pieces` maps each token to its log probability and defaults to `load_pieces()`. Whitespace only
    separates pre-tokens. Out-of-vocabulary characters fall back to one token per UTF-8 byte, and
    ties between segmentations go to the longer final piece. Null or empty text yields zeros.
    Duplicate rows and rows with null ids are preserved; extra columns are ignored.
    """
    pieces = load_pieces() if pieces is None else pieces
    pretokens = store(segment_pretokens(docs, pieces), "pretokens")
    counts = sum_over_words(docs, pretokens, max_common_words=max_common_words)
    return counts.withColumnRenamed("n_words", "n_pretokens")
