"""Mix sources to target weights by upsampling and downsampling their documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.functions.draws import RandomSampler
from dinwatch.llm.columns import unique_column_name, text_or_empty
from dinwatch.plans.lineage import coalesced_checkpoint
from dinwatch.plans.lookups import join_lookup
from dinwatch.plans.numbering import with_row_numbers

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings: a budget of ``volume`` times the corpus size is split by source weight.

    Each source is capped at ``max_repeats`` times its size; any excess goes to the other sources.
    """

    weigh: WeightFunction
    volume: float = 1.0
    max_repeats: float = 2.0
    seed: int = 0


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> WeightFunction:
    """Weight sources by name; unlisted sources and the null source get ``default_weight``."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit([float(w) for w in weights.values()])
        )
        weight = F.try_element_at(weight_map, F.col("source"))
        return sources.withColumn("weight", F.coalesce(weight, F.lit(default_weight)))

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources in code point order, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        with_null_flag = sources.withColumn("unnamed", F.col("source").isNull())
        ranked = with_row_numbers(with_null_flag, ["unnamed", "source"], "rank")
        weight = F.lit([float(w) for w in weights])[
            (F.col("rank") % len(weights)).cast("int")
        ]
        return ranked.withColumn("weight", weight).drop("unnamed", "rank")

    return assign_weights


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def mix_sources(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Emit each row as many times as ``plan_mix`` specifies, numbered from 1 in ``copy``."""
    rate_col = unique_column_name(docs, "rate")
    with_rates = _with_source_values(
        docs, source_targets(docs, config, size), {rate_col: "rate"}
    )
    n_copies = _copies(F.col(rate_col), config)
    copy_numbers = F.when(n_copies > 0, F.sequence(F.lit(1), n_copies))
    return with_rates.withColumn("copy", F.explode(copy_numbers)).drop(rate_col)


def plan_mix(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Add the per-source ``source_size``, ``target`` and ``rate``, and the per-row ``copies``.

    Each document gets floor(rate) copies, plus one with probability ``rate - floor(rate)``. The
    draw is a hash of ``doc_id`` and ``source``. Rows that match on both, including nulls, each
    count towards their source and get the same number of copies. Null is a separate source.
    """
    targets = source_targets(docs, config, size)
    with_rates = _with_source_values(
        docs, targets, {n: n for n in ("source_size", "target", "rate")}
    )
    return with_rates.withColumn("copies", _copies(F.col("rate"), config))


def source_targets(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Compute ``source_size``, ``weight``, ``target`` size and sampling ``rate`` per ``source``.

    ``size`` gives a document's size and defaults to its word count. A source of size 0 has rate 0.
    """
    size = word_count() if size is None else F.coalesce(size, F.lit(0))
    source_sizes = coalesced_checkpoint(
        docs.groupBy("source").agg(F.sum(size).alias("source_size"))
    )
    sources = coalesced_checkpoint(config.weigh(source_sizes))
    max_size = F.col("source_size") * float(config.max_repeats)
    target = F.least(
        max_size, F.col("weight") * _size_per_weight(sources, max_size, config.volume)
    )
    rate = F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0))
    return sources.withColumns({"target": target, "rate": rate})


def _size_per_weight(sources: DataFrame, max_size: Column, volume: float) -> float:
    """Return the target size per unit of weight after redistributing capped sources' excess."""
    unit_size = 0.0
    prev_n_capped = None
    while True:
        is_capped = max_size < F.col("weight") * unit_size
        budget, capped_size, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size") * volume,
            F.sum(F.when(is_capped, max_size).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return unit_size
        unit_size = max(unit_size, (budget - capped_size) / uncapped_weight)
        prev_n_capped = n_capped


def _with_source_values(
    docs: DataFrame, sources: DataFrame, column_map: dict[str, str]
) -> DataFrame:
    """Join per-source columns onto documents; ``column_map`` maps output names to input names."""
    key_col = unique_column_name(docs, "source")
    null_safe_key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    values = [F.col(old).alias(new) for new, old in column_map.items()]
    lookup = sources.select(null_safe_key.alias(key_col), *values)
    keyed = docs.drop(*column_map).withColumn(key_col, null_safe_key)
    return join_lookup(keyed, lookup, key_col, spread_by="doc_id").drop(key_col)


def _copies(rate: Column, config: MixConfig) -> Column:
    draw = RandomSampler(config.seed, ("doc_id", "source")).uniform("extra copy")
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
