"""Marginalizes over all segmentations of words into the pieces of a fixed vocabulary.

Short words are processed in vectorized batches, one byte position at a time. A very long word would
stall its batch, so it is processed separately. Both paths are exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from fleetledger.llm import arrays

_LONG_WORD_BYTES = 512
_CELLS_PER_PASS = 1 << 15
_BYTES_PER_BLOCK = 1 << 12


@dataclass(frozen=True)
class _LatticeStep:
    """The lattice edges ending at one byte position, across all words that reach that position."""

    words: np.ndarray
    #: Per model and word, the ratio of the forward probability to that of the previous step.
    growth: np.ndarray
    edge_pieces: np.ndarray
    edge_starts: np.ndarray
    edge_ends: np.ndarray
    #: Per model and edge, the edge's fraction of the forward probability at its end position.
    edge_shares: np.ndarray


class PieceLattice:
    """A vocabulary of byte strings. It includes all single bytes, so any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))})

    @classmethod
    def from_sentencepiece(cls, path: str) -> PieceLattice:
        """Load a SentencePiece model's non-special pieces, with a space marking a word start."""
        model = SentencePieceProcessor(model_file=path)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        piece_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        pieces = model.id_to_piece(piece_ids)
        return cls(
            [
                piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
                for piece in pieces
            ]
        )

    def log_likelihoods(
        self, words: pa.StringArray, probabilities: np.ndarray
    ) -> np.ndarray:
        """Return each word's marginal log-likelihood under each row of piece probabilities."""
        prefixed, short_indices, long_indices = _prefix_and_split_by_length(words)
        totals = np.zeros((len(probabilities), len(words)))
        batch_size = max(_CELLS_PER_PASS // len(probabilities), 1)
        for batch_start in range(0, len(short_indices), batch_size):
            batch_indices = short_indices[batch_start : batch_start + batch_size]
            for step in self._forward(prefixed.take(batch_indices), probabilities):
                totals[:, batch_indices[step.words]] += np.log(step.growth)
        for index in long_indices:
            for forward in self._forward_alone(prefixed[index].as_py(), probabilities):
                totals[:, index] = forward[-1]
        return totals.T

    def expected_counts(
        self, words: pa.StringArray, counts: np.ndarray, probabilities: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts over all segmentations, weighted by word count."""
        expected = np.zeros(len(self.pieces))
        prefixed, short_indices, long_indices = _prefix_and_split_by_length(words)
        for index in long_indices:
            expected += counts[index] * self._expected_alone(
                prefixed[index].as_py(), probabilities
            )
        for batch_start in range(0, len(short_indices), _CELLS_PER_PASS):
            batch_indices = short_indices[batch_start : batch_start + _CELLS_PER_PASS]
            batch = prefixed.take(batch_indices)
            steps = list(self._forward(batch, probabilities[None]))
            # Backward pass: propagate expected boundary counts from the end of each word.
            ends = np.cumsum(pc.binary_length(batch).to_numpy() + 1) - 1
            boundary_counts = np.zeros(ends[-1] + 1)
            boundary_counts[ends] = counts[batch_indices]
            for step in reversed(steps):
                edge_counts = step.edge_shares[0] * boundary_counts[step.edge_ends]
                boundary_counts[step.edge_starts] += edge_counts
                np.add.at(expected, step.edge_pieces, edge_counts)
        return expected

    @cached_property
    def _longest(self) -> int:
        return max(map(len, self.pieces))

    @cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The transition table by node and byte (0: no child), and each node's piece ID (or -1)."""
        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(len(piece) + 1)}
        )
        nodes = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        children = np.zeros((len(nodes), 256), np.min_scalar_type(len(nodes)))
        for prefix in prefixes[1:]:
            children[nodes[prefix[:-1]], prefix[-1]] = nodes[prefix]
        piece_by_node = np.full(len(nodes), -1)
        piece_by_node[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        return children, piece_by_node

    def _forward(
        self, words: pa.BinaryArray, probabilities: np.ndarray
    ) -> Iterator[_LatticeStep]:
        """Run the forward algorithm on a batch of words.

        An active match is a substring that is a prefix of some piece. Its weight is the forward
        probability at its start relative to that at the current byte, which prevents underflow.
        Lattice positions are indexed across the batch, with n + 1 positions for a word of n bytes.
        """
        children, piece_by_node = self._trie
        data, offsets = arrays.from_string_array(words)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        byte_offsets = offsets[longest_first]
        lattice_offsets = byte_offsets + longest_first
        active_word_counts = len(words) - np.cumsum(np.bincount(lengths))[:-1]

        rank = node = start = np.zeros(0, np.int64)
        weight = np.zeros((len(probabilities), 0))
        for pos, num_words in enumerate(active_word_counts):
            rank = np.concatenate([rank, np.arange(num_words)])
            node = np.concatenate([node, np.zeros(num_words, node.dtype)])
            start = np.concatenate([start, np.full(num_words, pos)])
            weight = np.concatenate([weight, np.ones((len(weight), num_words))], axis=1)
            node = children[node, data.take(byte_offsets[rank] + pos, mode="clip")]
            active = np.flatnonzero((node > 0) & (rank < num_words))
            rank, node, start = rank[active], node[active], start[active]
            weight = weight.take(active, axis=1)

            piece_ids = piece_by_node[node]
            piece_probs = probabilities.take(piece_ids, axis=1) * (piece_ids >= 0)
            growth = np.stack(
                [np.bincount(rank, mass, num_words) for mass in weight * piece_probs]
            )
            weight /= growth.take(rank, axis=1)
            word_starts = lattice_offsets[rank]
            yield _LatticeStep(
                longest_first[:num_words],
                growth,
                piece_ids,
                word_starts + start,
                word_starts + pos + 1,
                weight * piece_probs,
            )

    def _forward_alone(
        self, word: bytes, probabilities: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield one word's log forward probabilities per byte and model, one block at a time."""
        max_length = self._longest
        carry = np.full((max_length, len(probabilities)), -np.inf)
        carry[0] = 0
        for block_start in range(0, len(word), _BYTES_PER_BLOCK):
            pieces = self._pieces_from(word, block_start)
            unique_pieces, edges = np.unique(pieces, return_inverse=True)
            log_probs = _piece_log_probabilities(probabilities, unique_pieces).T
            forward = np.pad(carry, ((0, len(pieces)), (0, 0)), constant_values=-np.inf)
            for pos, outgoing_edges in enumerate(edges.reshape(pieces.shape)):
                lookahead = forward[pos + 1 : pos + 1 + max_length]
                np.logaddexp(
                    lookahead, forward[pos] + log_probs[outgoing_edges], out=lookahead
                )
            carry = forward[len(pieces) :]
            yield forward[1 : len(pieces) + 1]

    def _expected_alone(self, word: bytes, probabilities: np.ndarray) -> np.ndarray:
        """Return expected piece counts over all segmentations of a single word."""
        max_length = self._longest
        blocks = [
            block[:, 0] for block in self._forward_alone(word, probabilities[None])
        ]
        forward = np.concatenate([[0], *blocks, np.zeros(max_length)])
        boundary_probs = np.zeros(len(forward))
        boundary_probs[len(word)] = 1
        expected = np.zeros(len(self.pieces))
        for block_start in reversed(range(0, len(word), _BYTES_PER_BLOCK)):
            pieces = self._pieces_from(word, block_start)
            starts = block_start + np.arange(len(pieces))[:, None]
            ends = starts + 1 + np.arange(max_length)
            edge_shares = np.exp(
                forward[starts]
                + _piece_log_probabilities(probabilities, pieces)
                - forward[ends]
            )
            for pos in reversed(range(block_start, block_start + len(pieces))):
                boundary_probs[pos] = edge_shares[pos - block_start].dot(
                    boundary_probs[pos + 1 : pos + 1 + max_length]
                )
            is_piece = pieces >= 0
            np.add.at(
                expected,
                pieces[is_piece],
                (edge_shares * boundary_probs[ends])[is_piece],
            )
        return expected

    def _pieces_from(self, word: bytes, first: int) -> np.ndarray:
        """Return piece IDs (or -1) by start position and length for the block at ``first``."""
        children, piece_by_node = self._trie
        data = np.frombuffer(word, np.uint8, offset=first)
        start = np.arange(min(len(data), _BYTES_PER_BLOCK))
        node = np.zeros_like(start)
        pieces = np.full((len(start), self._longest), -1)
        for depth in range(self._longest):
            node = children[node, data.take(start + depth, mode="clip")]
            is_active = (node > 0) & (start + depth < len(data))
            start, node = start[is_active], node[is_active]
            pieces[start, depth] = piece_by_node[node]
        return pieces


def _prefix_and_split_by_length(
    words: pa.StringArray,
) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
    """Return the space-prefixed words, the indices of short words and the indices of long words."""
    prefixed = pc.binary_join_element_wise("", words, " ").cast(pa.binary())
    is_long = pc.binary_length(prefixed).to_numpy() > _LONG_WORD_BYTES
    return prefixed, np.flatnonzero(~is_long), np.flatnonzero(is_long)


def _piece_log_probabilities(
    probabilities: np.ndarray, pieces: np.ndarray
) -> np.ndarray:
    """Return the log probability of each piece ID, mapping -1 (no piece) to ``-inf``."""
    return np.where(pieces >= 0, np.log(probabilities[..., pieces]), -np.inf)
