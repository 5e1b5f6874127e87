"""Vectorised forward filtering and backward sampling over the subword lattices of a batch of byte strings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from footfall.llm.batches import (
    to_byte_buffer,
    lengths_to_offsets,
    offsets_to_segment_ids,
    splitmix64,
)


@dataclass(frozen=True)
class Vocabulary:
    """A subword vocabulary: piece ids keyed by UTF-8 bytes, byte-fallback ids, and the log-probability of each id.

    If `leading_space` is set, a space is prepended to each text before encoding.
    """

    pieces: dict[bytes, int]
    byte_ids: np.ndarray
    log_probs: np.ndarray
    leading_space: bool = True

    @cached_property
    def spellings(self) -> pa.Array:
        """The bytes of each token, indexed by id, followed by an empty sentinel entry."""
        id_to_bytes = {
            id_: bytes([byte]) for byte, id_ in enumerate(self.byte_ids.tolist())
        }
        id_to_bytes |= {id_: piece for piece, id_ in self.pieces.items()}
        return pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(len(self.log_probs) + 1)],
            pa.large_binary(),
        )

    @cached_property
    def separable(self) -> np.ndarray:
        """A mask of the byte pairs that are safe to split: those never adjacent within a piece or a UTF-8 character."""
        data, offsets = to_byte_buffer(pa.array(list(self.pieces), pa.binary()))
        pair_starts = np.flatnonzero(np.diff(offsets_to_segment_ids(offsets)) == 0)
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = separable[
            data[pair_starts], data[pair_starts + 1]
        ] = False
        return separable

    @cached_property
    def trie(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per depth, the child node for each `256 * node + byte` (0 if none) and each node's piece id (-1 if none)."""
        data, offsets = to_byte_buffer(pa.array(list(self.pieces), pa.binary()))
        positions = offsets[:-1]
        ends = offsets[1:]
        ids = np.array(list(self.pieces.values()))
        nodes = np.zeros(len(ids), np.int64)
        n_nodes = 1
        levels = []
        while len(ids):
            transitions, nodes = np.unique(
                256 * nodes + data[positions], return_inverse=True
            )
            children = np.zeros(256 * n_nodes, np.min_scalar_type(len(transitions)))
            children[transitions] = np.arange(len(transitions)) + 1
            nodes = nodes + 1
            n_nodes = len(transitions) + 1
            positions = positions + 1
            piece_ids = np.full(n_nodes, -1, np.int32)
            has_more = positions < ends
            piece_ids[nodes[~has_more]] = ids[~has_more]
            levels.append((children, piece_ids))
            nodes = nodes[has_more]
            positions = positions[has_more]
            ends = ends[has_more]
            ids = ids[has_more]
        return levels


class Lattice:
    """All segmentations of the non-empty strings delimited by `offsets` in `data`.

    A node is the position after a byte, and its incoming arcs are the pieces that end there. Nodes are ordered by
    depth within their string, so each step of the forward pass processes all strings in one contiguous slice.
    """

    def __init__(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        vocabulary: Vocabulary,
        alpha: float,
    ):
        self._offsets = offsets
        sizes = np.diff(offsets)
        depths = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
        depth_order = np.argsort(
            depths.astype(np.min_scalar_type(sizes.max(initial=0))), kind="stable"
        )
        self._nodes = np.empty(len(data), np.int64)
        self._nodes[depth_order] = np.arange(len(data))

        matches = list(_matches(data, np.repeat(sizes, sizes) - depths, vocabulary))
        n_arcs = np.bincount(
            np.concatenate([last_pos for _, last_pos, _ in matches]),
            minlength=len(data),
        )
        # Nodes inside a character have no arcs. A zero-probability dummy arc avoids a special case in the forward pass.
        self._first_arcs = lengths_to_offsets(np.maximum(n_arcs, 1)[depth_order])
        start_node = len(data)
        n_slots = self._first_arcs[-1]
        self._ids = np.full(n_slots, -1, np.int32)
        self._lengths = np.zeros(n_slots, np.int16)
        sources = np.full(n_slots, start_node)
        next_slots = self._first_arcs[self._nodes]
        for length, last_pos, ids in reversed(matches):
            slots = next_slots[last_pos]
            self._ids[slots], self._lengths[slots] = ids, length
            sources[slots] = np.where(
                depths[last_pos] < length, start_node, self._nodes[last_pos - length]
            )
            next_slots[last_pos] = slots + 1
        log_weights = np.append(alpha * vocabulary.log_probs, -1e300)[self._ids]
        self._shares = self._filter_forward(
            sources, log_weights, lengths_to_offsets(np.bincount(depths))
        )

    def _filter_forward(
        self, sources: np.ndarray, log_weights: np.ndarray, level_offsets: np.ndarray
    ) -> np.ndarray:
        """Run the forward pass and return each arc's fraction of the total weight of all paths into its end node."""
        log_totals = np.zeros(len(self._nodes) + 1)
        arc_probs = np.empty(len(log_weights))
        n_arcs = np.diff(self._first_arcs)
        for start, stop in pairwise(level_offsets.tolist()):
            arcs = slice(self._first_arcs[start], self._first_arcs[stop])
            arc_offsets = self._first_arcs[start:stop] - arcs.start
            counts = n_arcs[start:stop]
            scores = log_totals[sources[arcs]] + log_weights[arcs]
            max_scores = np.maximum.reduceat(scores, arc_offsets)
            exp_scores = np.exp(scores - max_scores.repeat(counts))
            totals = np.add.reduceat(exp_scores, arc_offsets)
            log_totals[start:stop], arc_probs[arcs] = max_scores + np.log(
                totals
            ), exp_scores / totals.repeat(counts)
        # The last arc of each node absorbs any rounding error.
        arc_probs[self._first_arcs[1:] - 1] = np.inf
        return arc_probs

    def sample(
        self, string_ids: np.ndarray, seeds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Sample a path backwards through each given string, yielding (sample ids, positions, piece ids) per step."""
        sample_ids = np.arange(len(string_ids))
        starts = self._offsets[string_ids]
        positions = self._offsets[string_ids + 1] - starts
        while len(sample_ids):
            arcs = self._first_arcs[self._nodes[starts + positions - 1]]
            residuals = (
                splitmix64(seeds[sample_ids], positions) >> 11
            ) * 2.0**-53 - self._shares[arcs]
            pending = np.flatnonzero(residuals >= 0)
            while len(pending):
                arcs[pending] += 1
                residuals[pending] -= self._shares[arcs[pending]]
                pending = pending[residuals[pending] >= 0]
            positions = positions - self._lengths[arcs]
            yield sample_ids, positions, self._ids[arcs]
            active = np.flatnonzero(positions)
            sample_ids = sample_ids[active]
            starts = starts[active]
            positions = positions[active]


def _matches(
    data: np.ndarray, remaining_bytes: np.ndarray, vocabulary: Vocabulary
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, last byte positions, ids) for all piece matches, then byte fallbacks for unknown characters.

    `remaining_bytes` is the number of bytes from each position to the end of its string.
    """
    is_char_start = data & 0xC0 != 0x80
    starts = np.flatnonzero(is_char_start)
    char_indices = np.cumsum(is_char_start) - 1
    nodes = np.zeros(len(starts), np.int64)
    is_piece = np.zeros(len(starts), bool)
    for depth, (children, piece_ids) in enumerate(vocabulary.trie):
        nodes = children[256 * nodes + data[starts + depth]].astype(np.int64)
        ids = piece_ids[nodes]
        matched = np.flatnonzero(ids >= 0)
        match_starts = starts[matched]
        yield depth + 1, match_starts + depth, ids[matched]
        is_piece[
            char_indices[
                match_starts[
                    char_indices[match_starts] == char_indices[match_starts + depth]
                ]
            ]
        ] = True
        active = np.flatnonzero((nodes > 0) & (remaining_bytes[starts] > depth + 1))
        starts, nodes = starts[active], nodes[active]
    fallback_positions = np.flatnonzero(~is_piece[char_indices])
    yield 1, fallback_positions, vocabulary.byte_ids[data[fallback_positions]]
