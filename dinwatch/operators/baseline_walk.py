"""Vectorized exceedance detection within blocks for the frozen-baseline detector.

Prefix sums give each reading's baseline assuming no exceedances, which resolves all quiet periods
at once. From each reading that exceeds that baseline, a cursor scans forward until a full window
has passed without another exceedance. The cursors of all blocks advance in lockstep.
"""

from __future__ import annotations

import sys
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_BATCH_READINGS = 500_000
# Levels are fixed-point: (high * _BASE + low) / _UNIT. Integer sums are exact, so results do not
# depend on where the warm-up started.
_UNIT, _BASE = 10**10, 10**6
# The sums fit in int64 as long as window size times level in dB stays within this limit.
_MAX_PLAIN_FRAME_SIZE = 125_000


class BaselineRule(NamedTuple):
    """Exceedance threshold: baseline mean plus ``k_sigma`` standard deviations plus tolerance."""

    window: int
    fewest_values: int
    k_sigma: float
    tolerance: float

    def is_above(self, terms: np.ndarray, baseline_sums: np.ndarray) -> np.ndarray:
        """Return the exceedance mask, given each reading's moment terms and baseline sums."""
        n, high, low, high_sq, cross, low_sq = baseline_sums.T
        excess = ((n * terms[:, 1] - high) * _BASE + (n * terms[:, 2] - low)).astype(
            float
        )
        parts = (
            n * high_sq - high * high,
            2 * (n * cross - high * low),
            n * low_sq - low * low,
        )
        scaled_variance = (parts[0].astype(float) * _BASE + parts[1]) * _BASE + parts[2]
        sample_size = np.maximum(n.astype(float), 2)
        std = np.sqrt(
            np.abs(scaled_variance.astype(float)) / (sample_size * (sample_size - 1))
        )
        exceeds = excess / sample_size - self.k_sigma * std > self.tolerance * _UNIT
        return exceeds & (n >= self.fewest_values)


def find_exceedances(
    steps: pa.Array, levels: pa.Array, known_hits: pa.Array, rule: BaselineRule
) -> pa.Array:
    """Return the ``step`` and ``level`` of the exceedances in each block.

    A non-null ``known_hits`` entry lists the exceedances among the block's context (negative) steps.
    """
    batch_ids = np.cumsum(pc.list_value_length(steps).to_numpy()) // _MAX_BATCH_READINGS
    bounds = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1).tolist(), len(steps)]
    results = [
        _find_batch_exceedances(steps[a:b], levels[a:b], known_hits[a:b], rule)
        for a, b in pairwise(bounds)
    ]
    return pa.concat_arrays(results)


def _find_batch_exceedances(
    steps: pa.Array, levels: pa.Array, known_hits: pa.Array, rule: BaselineRule
) -> pa.Array:
    block, step, ticks = _flatten_steps(steps)
    order = np.argsort(ticks, kind="stable")
    step, ticks, level = step[order], ticks[order], levels.flatten().to_numpy()[order]
    is_known = (step < 0) & known_hits.is_valid().to_numpy(zero_copy_only=False)[block]
    is_known_hit = np.isin(ticks, _flatten_steps(known_hits)[2], kind="sort")
    bounds = np.searchsorted(block, np.arange(len(steps) + 1))

    hits = np.flatnonzero(
        _scan_exceedances(ticks, level, bounds, is_known, is_known_hit, rule)
    )
    offsets = np.searchsorted(hits, bounds)
    lists = [
        pa.ListArray.from_arrays(offsets, values[hits]) for values in (step, level)
    ]
    return pa.StructArray.from_arrays(lists, ["step", "level"])


def _flatten_steps(steps: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flat arrays of block indices, steps, and ticks offset to keep blocks far apart."""
    block = pc.list_parent_indices(steps).to_numpy()
    step = steps.flatten().to_numpy()
    return block, step, (block.astype(np.int64) << 34) + step


def _scan_exceedances(
    ticks: np.ndarray,
    levels: np.ndarray,
    bounds: np.ndarray,
    is_known: np.ndarray,
    is_known_hit: np.ndarray,
    rule: BaselineRule,
) -> np.ndarray:
    terms = _moment_terms(levels, rule.window)
    prefix_sums = terms.cumsum(axis=0) - terms
    frame_starts = np.searchsorted(ticks, ticks - rule.window)
    frame_sums = prefix_sums - prefix_sums[frame_starts]
    is_candidate = np.where(is_known, is_known_hit, rule.is_above(terms, frame_sums))
    candidates = np.append(np.flatnonzero(is_candidate), len(ticks))

    hits = np.zeros(len(ticks), bool)
    # Per scanned reading, the summed terms of earlier hits in its scan, to exclude from its baseline.
    hit_sums = np.zeros_like(terms)
    pos = start = last_hit = bounds[:-1]
    ends = bounds[1:]
    is_quiet = np.ones(len(pos), bool)
    while True:
        pos = np.where(is_quiet, candidates[np.searchsorted(candidates, pos)], pos)
        start, last_hit = np.where(is_quiet, pos, [start, last_hit])
        pos, start, last_hit, ends = np.compress(
            pos < ends, [pos, start, last_hit, ends], axis=1
        )
        if not len(pos):
            return hits
        baselines = (
            frame_sums[pos]
            - hit_sums[pos]
            + hit_sums[np.maximum(frame_starts[pos], start)]
        )
        hits[pos] = np.where(
            is_known[pos], is_known_hit[pos], rule.is_above(terms[pos], baselines)
        )
        last_hit = np.where(hits[pos], pos, last_hit)
        pos = pos + 1
        is_quiet = (pos == ends) | (frame_starts[np.minimum(pos, ends - 1)] > last_hit)
        prev_pos = pos[~is_quiet] - 1
        hit_sums[prev_pos + 1] = (
            hit_sums[prev_pos] + terms[prev_pos] * hits[prev_pos, None]
        )


def _moment_terms(levels: np.ndarray, window: int) -> np.ndarray:
    """Return each reading's contribution to a baseline's count, sum and sum of squares."""
    fixed_point = np.rint(levels * _UNIT)
    if max(np.abs(levels).max(), _BASE**2 / _UNIT) * window <= _MAX_PLAIN_FRAME_SIZE:
        fixed_point = fixed_point.astype(np.int64)
    else:
        fixed_point = np.frompyfunc(int, 1, 1)(fixed_point)
    high = fixed_point // _BASE
    low = fixed_point % _BASE
    return np.column_stack(
        [np.ones_like(high), high, low, high * high, high * low, low * low]
    )
