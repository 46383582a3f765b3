"""Token counting with a unigram model, using Viterbi segmentation over a trie of pre-tokens.

Each task builds a trie from the distinct pre-tokens in a few megabytes of text. The best
segmentation of a prefix does not depend on what follows it, so its forward score and token count
are computed once per node, vectorised across each trie level. Counts at terminal nodes are then
summed per document. No shuffle is needed. See Kudo, "Subword regularization" (2018), for the model.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cinderband.llm.arrays import parent_indices, run_start_mask, struct_array
from cinderband.llm.text import code_points, read_text, with_struct_fields

WORD_BOUNDARY_MARKER = "▁"

_SLICE_BYTES = 1 << 22
_CODE_BITS = 21
_DEAD, _ROOT = 0, 1

# The smallest code points that need two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)


@dataclass(frozen=True)
class UnigramModel:
    """Vocabulary pieces and their log probabilities, with byte fallback for unknown characters."""

    pieces: Mapping[str, float]
    byte_score: float

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> Self:
        """Load the vocabulary from a SentencePiece model file on the driver.

        Unigram models provide log probabilities. BPE models only provide integer ranks, so their
        probabilities are assigned by Zipf's law and token counts approximate the BPE tokenizer's.
        """
        model = SentencePieceProcessor(model_file=model_file)
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = [model.get_score(i) for i in ids]
        if all(score.is_integer() for score in scores):
            ranks = range(1, len(ids) + 1)
            harmonic_sum = sum(1 / rank for rank in ranks)
            scores = [-math.log(rank * harmonic_sum) for rank in ranks]
        return cls(
            dict(zip(map(model.id_to_piece, ids), scores, strict=True)),
            min(scores) - 10,
        )


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``n_words``, and the ``n_tokens`` and ``log_probability`` of the best segmentation.

    Text is split on ASCII whitespace into pre-tokens, each prefixed with ``WORD_BOUNDARY_MARKER``.
    Ties between segmentations are broken by fewest tokens. Null, empty or blank text yields zeros.
    Results depend only on the text, so duplicate rows and rows with a null id are counted normally.

    Texts are never truncated, and empty input returns an empty DataFrame. Existing columns with the
    same name as an output column are replaced; all others are preserved.
    """
    broadcast_trie = docs.sparkSession.sparkContext.broadcast(
        _build_vocabulary_trie(model.pieces)
    )
    byte_score = model.byte_score
    return_type = "n_words long, n_tokens long, log_probability double"
    counts = read_text(
        lambda: _TokenCounter(*broadcast_trie.value, byte_score),
        return_type,
        _SLICE_BYTES,
    )
    return with_struct_fields(docs, counts)


def _build_vocabulary_trie(
    pieces: Mapping[str, float],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the trie as arrays of sorted (state, character) edges, targets and per-state scores."""
    prefixes = sorted(
        {piece[:end] for piece in pieces for end in range(len(piece) + 1)} | {""}
    )
    states = {prefix: state for state, prefix in enumerate(prefixes, _ROOT)}
    edges = [
        (states[x[:-1]] << _CODE_BITS | ord(x[-1]), states[x]) for x in prefixes[1:]
    ]
    keys, targets = np.array([*sorted(edges), (np.iinfo(np.int64).max, _DEAD)]).T.copy()
    return (
        keys,
        targets,
        np.array([-np.inf, *(pieces.get(x, -np.inf) for x in prefixes)]),
    )


@dataclass(frozen=True)
class _TokenCounter:
    edges: np.ndarray
    targets: np.ndarray
    piece_scores: np.ndarray
    byte_score: float

    def __call__(self, texts: pa.StringArray) -> pa.StructArray:
        split_texts = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(split_texts.flatten()).to_numpy() > 0
        words = split_texts.flatten().filter(is_word).dictionary_encode()
        pre_tokens = pc.binary_join_element_wise(
            WORD_BOUNDARY_MARKER, words.dictionary, ""
        )
        scores, counts = self._segment(pre_tokens)
        text_ids = parent_indices(split_texts.value_lengths().to_numpy())[is_word]
        word_ids = words.indices.to_numpy()
        return struct_array(
            n_words=np.bincount(text_ids, minlength=len(texts)),
            n_tokens=np.bincount(text_ids, counts[word_ids], len(texts)).astype(
                np.int64
            ),
            log_probability=np.bincount(text_ids, scores[word_ids], len(texts)).astype(
                float
            ),
        )

    def _segment(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the score and token count of each word's best segmentation.

        Sorting makes words with a common prefix adjacent, so each trie node is a contiguous run of
        words. Row ``j`` of the three DP tables describes the candidate piece starting ``j``
        characters before a node: its vocabulary trie state, and the score and count preceding it.
        """
        codes, offsets = code_points(words)
        word_scores = np.zeros(len(words))
        word_counts = np.zeros(len(words), np.int64)
        active = pc.sort_indices(words).to_numpy().astype(np.int64)
        positions, node_ids = offsets[active], np.zeros(len(words), np.int64)
        states, scores = np.full((1, 1), _ROOT), np.zeros((1, 1))
        counts = np.zeros((1, 1), np.int32)
        while len(active):
            chars = codes[positions]
            is_node_start = run_start_mask(node_ids) | run_start_mask(chars)
            tables = (
                table.take(node_ids[is_node_start], axis=1)
                for table in (states, scores, counts)
            )
            states, scores, counts = self._extend(*tables, chars[is_node_start])
            node_ids, positions = np.cumsum(is_node_start) - 1, positions + 1
            at_end = positions + 1 == offsets[active + 1]
            word_scores[active[at_end]] = scores[0, node_ids[at_end]]
            word_counts[active[at_end]] = counts[0, node_ids[at_end]]
            active, positions, node_ids = (
                active[~at_end],
                positions[~at_end],
                node_ids[~at_end],
            )
        return word_scores, word_counts

    def _extend(
        self,
        states: np.ndarray,
        scores: np.ndarray,
        counts: np.ndarray,
        chars: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the DP tables of child nodes from their parents' tables and next characters."""
        is_live = states != _DEAD
        keys = (states << _CODE_BITS | chars)[is_live]
        edge_ids = np.searchsorted(self.edges, keys)
        states[is_live] = np.where(
            self.edges[edge_ids] == keys, self.targets[edge_ids], _DEAD
        )
        path_scores = scores + self.piece_scores[states]
        path_counts = counts + 1
        unknown = np.flatnonzero(np.isinf(path_scores[0]))
        byte_lengths = 1 + np.searchsorted(
            _UTF8_LENGTH_THRESHOLDS, chars[unknown], side="right"
        )
        path_scores[0, unknown] = scores[0, unknown] + byte_lengths * self.byte_score
        path_counts[0, unknown] = counts[0, unknown] + byte_lengths
        best_scores = path_scores.max(axis=0)
        best_counts = np.where(
            path_scores == best_scores, path_counts, np.iinfo(np.int32).max
        ).min(axis=0)
        live_rows = (states != _DEAD).any(axis=1)
        return (
            np.vstack([np.full(len(chars), _ROOT), states[live_rows]]),
            np.vstack([best_scores, scores[live_rows]]),
            np.vstack([best_counts, counts[live_rows]]),
        )
