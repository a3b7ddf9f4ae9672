"""Deterministic per-row random numbers.

Spark's ``rand`` depends on partitioning and can change when a task is retried. These values are
hashes of a seed, a salt and the row's key columns, so they are stable in both cases.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RandomSampler:
    """Hash-based sampler keyed by the ``identity`` columns. Each salt gives independent samples."""

    seed: int
    identity: tuple[str, ...]

    def uniform(
        self, salt: str, low: float = 0.0, high: Column | float = 1.0
    ) -> Column:
        """Sample uniformly from ``[low, high)``."""
        row_hash = F.xxhash64(F.lit(self.seed), F.lit(salt), *self.identity)
        return F.shiftrightunsigned(row_hash, 11) / 2.0**53 * (high - low) + low

    def normal(self, salt: str, std: float) -> Column:
        """Sample from a zero-mean normal distribution using the Box-Muller transform."""
        radius = F.sqrt(F.log(1 - self.uniform(f"{salt} radius")) * -2)
        return radius * F.cos(self.uniform(f"{salt} angle") * 2 * F.pi()) * std

    def happens(self, salt: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.uniform(salt) < probability
