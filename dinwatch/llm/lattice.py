"""Word segmentation lattices over a byte-level vocabulary, with forward-backward inference."""

from __future__ import annotations

import base64
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd

from dinwatch.llm.words import sizes_to_offsets, offsets_to_parent_indices

# Sums use float64 in linear space. Each byte contributes a factor between MIN_PROBABILITY and 1, so
# after scaling by _SCALE_PER_BYTE a product over MAX_RUN_BYTES bytes cannot underflow or overflow.
MIN_PROBABILITY = 1e-9
MAX_RUN_BYTES = 64
_SCALE_PER_BYTE = MIN_PROBABILITY**-0.5
_MODEL_BATCH_SIZE = 8


@dataclass(frozen=True)
class PieceTrie:
    """A vocabulary trie. ``steps[n]`` encodes the edge to node n + 1 as ``256 * parent + byte``."""

    steps: pd.Index
    piece_at: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> PieceTrie:
        """Build a trie from ``pieces`` plus all single bytes, so every word can be segmented."""
        pieces = list(dict.fromkeys([*pieces, *(bytes([byte]) for byte in range(256))]))
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        piece_at = np.full(len(transitions) + 1, -1, np.int32)
        piece_at[terminal_nodes] = np.arange(len(pieces))
        return cls(
            pd.Index(list(transitions)),
            piece_at,
            np.array([len(p) for p in pieces], np.int16),
        )

    @classmethod
    def read(cls, rank_file: str) -> PieceTrie:
        """Load a trie from a tiktoken rank file, with one Base64 piece and its rank per line."""
        lines = Path(rank_file).read_bytes().splitlines()
        pieces = (base64.b64decode(line.split()[0]) for line in lines if line)
        return cls.of([piece for piece in pieces if 0 < len(piece) <= MAX_RUN_BYTES])


class _Arcs(NamedTuple):
    """A batch of lattice arcs with the same start and end offsets in different runs."""

    runs: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray


class Lattice:
    """A segmentation lattice for a batch of words, with an arc for every piece match.

    Words longer than ``MAX_RUN_BYTES`` are split into runs, and no piece crosses a run boundary.
    Runs are sorted by descending length, so those that reach a given offset form a prefix.
    """

    def __init__(self, words: Sequence[bytes], trie: PieceTrie) -> None:
        word_lengths = np.fromiter(map(len, words), np.int64, len(words))
        run_bounds = sizes_to_offsets(-(-word_lengths // MAX_RUN_BYTES))
        word_indices = offsets_to_parent_indices(run_bounds)
        offsets_in_word = (
            np.arange(len(word_indices)) - run_bounds[word_indices]
        ) * MAX_RUN_BYTES
        run_lengths = np.minimum(
            word_lengths[word_indices] - offsets_in_word, MAX_RUN_BYTES
        )
        order = np.argsort(-run_lengths.astype(np.int16), kind="stable")
        run_starts = (sizes_to_offsets(word_lengths)[word_indices] + offsets_in_word)[
            order
        ]

        self._trie, self._n_words = trie, len(words)
        self._word_of = word_indices[order]
        self._lengths = run_lengths[order]
        runs_per_offset = np.bincount(run_lengths, minlength=1)[::-1].cumsum()[::-1]
        self._first_state = sizes_to_offsets(runs_per_offset)
        self._finals = self._first_state[self._lengths] + np.arange(len(order))
        self._arcs = self._find_arcs(
            np.frombuffer(b"".join(words), np.uint8), run_starts, runs_per_offset
        )

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's marginal log likelihood under each column of piece probabilities."""
        per_word = []
        for batch_start in range(0, probabilities.shape[1], _MODEL_BATCH_SIZE):
            weights = self._scaled(
                probabilities[:, batch_start : batch_start + _MODEL_BATCH_SIZE]
            )
            totals = self._forward(weights)[self._finals]
            per_run = np.log(totals) - self._lengths[:, None] * np.log(_SCALE_PER_BYTE)
            per_word += [
                np.bincount(self._word_of, log_probs, self._n_words)
                for log_probs in per_run.T
            ]
        return np.column_stack(per_word)

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under one model, weighted by ``word_counts``."""
        weights = self._scaled(probabilities[:, None])
        forward = self._forward(weights)[:, 0]
        weights = weights[:, 0]
        backward = np.zeros_like(forward)
        backward[self._finals] = 1
        counts = np.zeros(len(weights))
        for runs, sources, targets, pieces in reversed(self._arcs):
            suffix_weights = weights[pieces] * backward[targets]
            backward[sources] += suffix_weights
            posteriors = forward[sources] * suffix_weights / forward[self._finals[runs]]
            np.add.at(counts, pieces, posteriors * word_counts[self._word_of[runs]])
        return counts

    def _scaled(self, probabilities: np.ndarray) -> np.ndarray:
        scales = _SCALE_PER_BYTE ** np.arange(MAX_RUN_BYTES + 1)
        return (
            np.maximum(probabilities, MIN_PROBABILITY)
            * scales[self._trie.lengths, None]
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        forward = np.zeros((self._first_state[-1], weights.shape[1]))
        forward[: len(self._lengths)] = 1
        for _, sources, targets, pieces in self._arcs:
            incoming = forward.take(sources, axis=0) * weights.take(pieces, axis=0)
            forward[targets] = forward.take(targets, axis=0) + incoming
        return forward

    def _find_arcs(
        self, data: np.ndarray, run_starts: np.ndarray, runs_per_offset: np.ndarray
    ) -> list[_Arcs]:
        """Traverse the trie from every start offset, one byte at a time, vectorised across runs."""
        arcs, cursors = [], []
        for end in range(1, len(runs_per_offset)):
            next_bytes = data[run_starts[: runs_per_offset[end]] + end - 1]
            cursors.append(
                (
                    end - 1,
                    np.arange(runs_per_offset[end]),
                    np.zeros(runs_per_offset[end], np.int64),
                )
            )
            next_cursors = []
            for start, runs, nodes in cursors:
                runs = runs[: np.searchsorted(runs, runs_per_offset[end])]
                edge_keys = nodes[: len(runs)] * 256 + next_bytes[runs]
                nodes = self._trie.steps.get_indexer(edge_keys) + 1
                prefix_matches = np.flatnonzero(nodes)
                if len(prefix_matches):
                    runs = runs[prefix_matches]
                    nodes = nodes[prefix_matches]
                    next_cursors.append((start, runs, nodes))
                    arcs.append(
                        self._arcs_between(start, end, runs, self._trie.piece_at[nodes])
                    )
            cursors = next_cursors
        return arcs

    def _arcs_between(
        self, start: int, end: int, runs: np.ndarray, pieces: np.ndarray
    ) -> _Arcs:
        full_matches = np.flatnonzero(pieces >= 0)
        runs = runs[full_matches]
        sources = self._first_state[start] + runs
        targets = self._first_state[end] + runs
        return _Arcs(runs, sources, targets, pieces[full_matches])
