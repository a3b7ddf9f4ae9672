"""Size-checked broadcast joins for cases where adaptive query execution (AQE) cannot help.

AQE is disabled in stateful streaming. Elsewhere it only detects that a computed table is small
after the other side of the join has been shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.plans.lineage import checkpoint

BROADCAST_BYTES = 64 * 2**20

_SALTS = 32
_BYTES_PER_FIELD = 16

# Bloom filter layout: a hash's low bits select a word, and three higher groups select bits in it.
_FILTER_WORDS = 2**20
_BIT_GROUPS = (40, 46, 52)


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Checkpoint a numeric table and add a broadcast hint if its estimated size is small enough."""
    df = checkpoint(df)
    can_broadcast = df.count() * len(df.columns) * _BYTES_PER_FIELD <= max_bytes
    return F.broadcast(df) if can_broadcast else df


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Left-join a lookup table of numeric columns on its unique string key.

    The lookup's size is estimated first, and it is broadcast if small. Otherwise a salted join is
    used: the lookup is replicated per salt, and a hot key's rows are distributed by ``spread_by``.
    """
    row_bytes = F.octet_length(key) + _BYTES_PER_FIELD * len(lookup.columns)
    if (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes:
        return rows.join(F.broadcast(lookup), key, "left")
    salted = rows.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(_SALTS)))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))
    )
    return salted.join(replicated.hint("merge"), [key, "_salt"], "left").drop("_salt")


def split_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches in ``lookup`` and non-matches.

    The lookup keys are broadcast as a Bloom filter of bounded size, so more keys mean more false
    positives in the first result. As in a join, a null key matches nothing.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(key_hash, F.lit(_FILTER_WORDS))
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_GROUPS
    ]
    one = F.lit(1).cast("bigint")
    mask = reduce(
        Column.bitwiseOR,
        [F.call_function("shiftleft", one, pos) for pos in bit_positions],
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    all_bits_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) == mask
    may_match = reduce(and_, [F.col(key).isNotNull() for key in keys], all_bits_set)
    return probed.filter(may_match).drop(*bloom_filter.columns), probed.filter(
        ~may_match
    ).drop(*bloom_filter.columns)
