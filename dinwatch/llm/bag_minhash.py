"""Word shingle bags, BagMinHash signatures (Ertl, KDD 2018) and exact similarity grouping.

The similarity of two bags is the weighted Jaccard index: the sum over all shingles of the smaller
count, divided by the sum of the larger.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from dinwatch.llm.words import (
    sizes_to_offsets,
    hash_strings,
    offsets_to_parent_indices,
    mix64,
    split_words,
)

_RNG_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_HALF_WORD_BITS = np.uint64(32)


class ShingleBags(NamedTuple):
    """Distinct shingle hashes and their counts. Bag i spans ``bounds[i]:bounds[i + 1]``."""

    shingles: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


def build_shingle_bags(texts: Sequence[str], shingle_words: int) -> ShingleBags:
    """Build a bag of shingles for each text.

    A text shorter than ``shingle_words`` yields one shingle, or an empty bag if it has no words.
    """
    words = split_words(texts)
    lengths = np.diff(words.bounds)
    # Zero-pad between texts so that a short text still fills one shingle.
    padding = np.arange(len(texts) + 1) * shingle_words
    word_hashes = np.zeros(len(words.ids) + padding[-1] + shingle_words, np.uint64)
    positions = np.arange(len(words.ids)) + np.repeat(padding[:-1], lengths)
    word_hashes[positions] = hash_strings(words.vocabulary)[words.ids]
    hashes = np.zeros(len(word_hashes) - shingle_words, np.uint64)
    for offset in range(shingle_words):
        hashes = hashes * _RNG_INCREMENT + word_hashes[offset : offset + len(hashes)]

    sizes = np.maximum(lengths - shingle_words + 1, lengths > 0)
    bounds = sizes_to_offsets(sizes)
    shifts = (words.bounds + padding - bounds)[:-1]
    shingles = hashes[np.arange(bounds[-1]) + np.repeat(shifts, sizes)]
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[bounds] = True
    run_starts = np.flatnonzero(is_run_start)
    return ShingleBags(
        shingles[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, bounds),
    )


class _LevelProcesses(NamedTuple):
    """Unit-rate Poisson processes, one per shingle weight level, each at its next arrival."""

    bag: np.ndarray
    state: np.ndarray
    point: np.ndarray


class _RangeProcesses(NamedTuple):
    """Merged Poisson processes, each covering the ``width`` levels above ``low``."""

    bag: np.ndarray
    state: np.ndarray
    point: np.ndarray
    low: np.ndarray
    width: np.ndarray
    count: np.ndarray


def compute_signatures(bags: ShingleBags, size: int) -> np.ndarray:
    """Compute a BagMinHash signature with ``size`` components for each bag.

    Two bags match on a component with probability equal to their similarity.

    Each weight level 1, 2, 3 ... of each shingle has its own Poisson process, whose arrivals are
    assigned to random components. A component holds its earliest arrival from any level within the
    bag's counts. Levels start out merged in ranges of doubling width, and a range is split only if
    its next arrival could update the signature, so the cost is roughly logarithmic in the count.
    An empty bag's components are infinite.
    """
    signatures = np.full((len(bags.bounds) - 1, size), np.inf)
    levels, ranges = _init_processes(bags)
    max_points = np.full(len(signatures), np.inf)
    while len(levels.bag) or len(ranges.bag):
        component = (mix64(levels.state) >> _HALF_WORD_BITS) * np.uint64(
            size
        ) >> _HALF_WORD_BITS
        np.minimum.at(
            signatures.ravel(),
            levels.bag * size + component.view(np.int64),
            levels.point,
        )
        active_bags = np.flatnonzero(np.bincount(levels.bag))
        max_points[active_bags] = signatures[active_bags].max(axis=1)

        levels = _LevelProcesses(
            levels.bag, *_advance_processes(levels.state, levels.point)
        )
        if len(ranges.bag):
            ranges = _split_ranges(
                _filter_processes(ranges, ranges.point < max_points[ranges.bag])
            )
            single_levels = _LevelProcesses(
                *_filter_processes(ranges, ranges.width == 1)[:3]
            )
            levels = _concat_processes(levels, single_levels)
            ranges = _filter_processes(ranges, ranges.width > 1)
        levels = _filter_processes(levels, levels.point < max_points[levels.bag])
    return signatures


def band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of ``rows_per_band`` components, seeded by the band index."""
    # Cast to float32 to mask platform-dependent rounding differences in the logarithm.
    bits = (
        signatures.astype(np.float32)
        .view(np.uint32)
        .reshape(len(signatures), -1, rows_per_band)
    )
    keys = mix64(np.arange(1, bits.shape[1] + 1, dtype=np.uint64))
    for row in range(rows_per_band):
        keys = mix64(keys + bits[:, :, row])
    return keys.view(np.int64)


def group_similar_bags(bags: ShingleBags, threshold: float) -> np.ndarray:
    """Label each bag with the lowest bag index in its connected component.

    Two bags are connected if their exact similarity is at least ``threshold``. A bag assigned to a
    group is not compared with that group again, and a bag with too many unshared shingles to reach
    the threshold is skipped entirely.
    """
    n_bags = len(bags.bounds) - 1
    bag_ids = offsets_to_parent_indices(bags.bounds)
    sizes = np.bincount(bag_ids, bags.counts, n_bags)
    _, shingle_ids, doc_freqs = np.unique(
        bags.shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    shared_sizes = np.bincount(bag_ids, bags.counts * is_shared, n_bags)
    is_candidate = shared_sizes / np.maximum(sizes, 1) >= threshold

    labels = np.arange(n_bags)
    query_counts = np.zeros(len(doc_freqs), np.int64)
    postings = np.stack([bag_ids, shingle_ids, bags.counts])[
        :, is_shared & is_candidate[bag_ids]
    ]
    for root in np.flatnonzero(is_candidate):
        frontier, is_candidate[root] = [root] if is_candidate[root] else [], False
        while frontier and is_candidate.any():
            bag = frontier.pop()
            bag_slice = slice(*bags.bounds[bag : bag + 2])
            query_counts[shingle_ids[bag_slice]] = bags.counts[bag_slice]
            overlaps = np.bincount(
                postings[0], np.minimum(query_counts[postings[1]], postings[2]), n_bags
            )
            query_counts[shingle_ids[bag_slice]] = 0
            similarities = overlaps / (sizes + sizes[bag] - overlaps)
            neighbours = np.flatnonzero(is_candidate & (similarities >= threshold))
            if len(neighbours):
                labels[neighbours], is_candidate[neighbours] = root, False
                frontier.extend(neighbours)
                postings = postings.compress(is_candidate[postings[0]], axis=1)
    return labels


def _init_processes(bags: ShingleBags) -> tuple[_LevelProcesses, _RangeProcesses]:
    """Create processes for levels 1, 2, 3-4, 5-8 and so on, up to each shingle's count."""
    bag_ids = offsets_to_parent_indices(bags.bounds)
    levels = _LevelProcesses(bag_ids, *_advance_processes(bags.shingles, 0.0))
    repeated = np.flatnonzero(bags.counts > 1)
    bounds = sizes_to_offsets(np.frexp(bags.counts[repeated] - 1)[1])
    parent_idx = offsets_to_parent_indices(bounds)
    width = 1 << (np.arange(len(parent_idx)) - bounds[parent_idx])
    shingle_idx = repeated[parent_idx]
    state, point = _advance_processes(
        _fork_rng_state(bags.shingles[shingle_idx], width), 0.0, width
    )
    ranges = _RangeProcesses(
        bag_ids[shingle_idx], state, point, width, width, bags.counts[shingle_idx]
    )
    second_levels = _LevelProcesses(*_filter_processes(ranges, width == 1)[:3])
    return _concat_processes(levels, second_levels), _filter_processes(
        ranges, width > 1
    )


def _split_ranges(ranges: _RangeProcesses) -> _RangeProcesses:
    """Halve each range. A random half inherits the arrival, and the other advances from it."""
    width = ranges.width // 2
    in_upper_half = (mix64(ranges.state) >> np.uint64(63)).view(np.int64)
    selected = ranges._replace(
        state=ranges.state + _RNG_INCREMENT,
        low=ranges.low + width * in_upper_half,
        width=width,
    )
    state, point = _advance_processes(
        _fork_rng_state(ranges.state, width), ranges.point, width
    )
    sibling = selected._replace(
        state=state, point=point, low=ranges.low + width * (1 - in_upper_half)
    )
    halves = _concat_processes(selected, sibling)
    return _filter_processes(halves, halves.low < halves.count)


def _fork_rng_state(state: np.ndarray, stream_id: np.ndarray) -> np.ndarray:
    """Derive the state of a new, independent random stream."""
    return mix64(mix64(state) + stream_id.astype(np.uint64))


def _advance_processes(
    state: np.ndarray, start_time: np.ndarray | float, rate: np.ndarray | int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return each process's next RNG state and arrival time. The new state has one unused draw."""
    state = state + _RNG_INCREMENT
    uniform = ((mix64(state) >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52
    return state + _RNG_INCREMENT, start_time - np.log(uniform) / rate


def _filter_processes[P: (_LevelProcesses, _RangeProcesses)](
    processes: P, mask: np.ndarray
) -> P:
    indices = np.flatnonzero(mask)
    if len(indices) == len(mask):
        return processes
    return processes._make(field[indices] for field in processes)


def _concat_processes[P: (_LevelProcesses, _RangeProcesses)](first: P, second: P) -> P:
    return (
        first._make(map(np.concatenate, zip(first, second)))
        if len(second.bag)
        else first
    )
