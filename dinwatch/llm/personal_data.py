"""PII detection and redaction using boosted trees over candidate spans.

Regex patterns generate candidates with many false positives. The trees score each one on format
and context, and per-kind thresholds, calibrated on held-out candidates, select the spans to redact.
The model compiles to a SQL expression, so the scan is a single projection with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.llm.boosting import BoostedTrees, fit_calibration, fit_trees, sigmoid
from dinwatch.llm.columns import (
    bind,
    make_struct,
    prefix_scan,
    unique_column_name,
    text_or_empty,
)
from dinwatch.llm.personal_candidates import KINDS, find_pii_candidates
from dinwatch.llm.spans import redact

_HOLDOUT_MODULUS = 3
_THRESHOLDS = np.arange(1, 20) / 20


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with a linear margin calibration and a probability threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    offset: float
    thresholds: dict[str, float]

    def probability_sql(self, features: str) -> str:
        """Return SQL for the calibrated probability that a candidate with these features is PII."""
        log_odds = f"{self.slope!r}D * ({self.trees.sql(features)}) + {self.offset!r}D"
        return f"1 / (1 + exp(-({log_odds})))"


def fit_span_model(
    annotated: DataFrame, max_candidates: int = 50_000, false_negative_cost: float = 2.0
) -> SpanModel:
    """Fit a span classifier on a DataFrame of ``text`` and its annotated PII ``spans``.

    A candidate is positive if it exactly matches an annotated span. At most ``max_candidates`` are
    collected, sampled by text hash. A third of the texts is held out to calibrate the probabilities
    and select each kind's minimum-cost threshold, where a false negative costs as much as
    ``false_negative_cost`` false positives. Raises ``ValueError`` if there are no candidates.
    """
    candidate = F.col("candidate")
    is_pii = F.exists(
        "spans",
        lambda span: (span["kind"] == candidate["kind"])
        & (span["start"] == candidate["start"])
        & (span["end"] == candidate["end"]),
    )
    candidates = annotated.select(
        F.xxhash64("text").alias("draw"),
        "spans",
        F.explode(find_pii_candidates(text_or_empty())).alias("candidate"),
    ).select("draw", "candidate.kind", "candidate.features", is_pii.alias("label"))
    sample = candidates.orderBy(*candidates.columns).limit(max_candidates).collect()
    if not sample:
        raise ValueError("the annotated texts hold no candidate to learn from")

    text_hashes, kinds, features, labels = map(np.array, zip(*sample))
    labels = labels.astype(bool)
    held_out = text_hashes % _HOLDOUT_MODULUS == 0
    trees = fit_trees(features[~held_out], labels[~held_out])
    margins, kinds, labels = (
        trees.margins(features[held_out]),
        kinds[held_out],
        labels[held_out],
    )
    slope, offset = fit_calibration(margins, labels)
    probabilities = sigmoid(slope * margins + offset)
    thresholds = {
        kind: _min_cost_threshold(
            probabilities[kinds == kind], labels[kinds == kind], false_negative_cost
        )
        for kind in KINDS
    }
    return SpanModel(trees, slope, offset, thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add the detected PII ``spans``, sorted by start offset, and the ``redacted`` text.

    Each span has a ``probability`` and a ``certain`` flag, set for well-formed email and IPv4
    addresses, Luhn-valid card numbers and international phone numbers. Certain spans are always
    included. Others must meet their threshold and not be nested in another included span.

    Rows are processed independently. Null and empty texts have no spans and are left unchanged.
    """
    temp_col = unique_column_name(docs, "candidates")
    scored = F.expr(
        f"transform({temp_col}, c -> struct(c.kind, c.start, c.end, c.certain, "
        f"{model.probability_sql('c.features')} AS probability))"
    )
    thresholds = F.map_from_arrays(
        F.lit(list(model.thresholds)), F.lit(list(model.thresholds.values()))
    )
    selected = F.filter(
        scored, lambda c: c["certain"] | (c["probability"] >= thresholds[c["kind"]])
    )
    return (
        docs.withColumn(temp_col, find_pii_candidates(text_or_empty()))
        .withColumn("spans", _drop_nested_spans(selected))
        .withColumn("redacted", redact(F.col("text"), F.col("spans")))
        .drop(temp_col)
    )


def _min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the minimum-cost threshold. Ties go to the one nearest the optimum for perfect calibration."""
    predicted = probabilities >= _THRESHOLDS[:, None]
    costs = (predicted & ~labels).sum(axis=1) + false_negative_cost * (
        ~predicted & labels
    ).sum(axis=1)
    best_thresholds = _THRESHOLDS[costs == costs.min()]
    return float(
        best_thresholds[
            np.abs(best_thresholds - 1 / (1 + false_negative_cost)).argmin()
        ]
    )


def _drop_nested_spans(spans: Column) -> Column:
    """Sort spans by start offset and drop uncertain spans contained in another span."""

    def with_sort_key(span: Column) -> Column:
        return make_struct(
            start=span["start"],
            shortness=-span["end"],
            is_uncertain=~span["certain"],
            doubt=-span["probability"],
            span=span,
        )

    def drop_contained(sorted_spans: Column) -> Column:
        return bind(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, i: span["certain"]
                | (i == 0)
                | (span["end"] > F.get(max_ends, i - 1)),
            ),
        )

    return bind(F.sort_array(F.transform(spans, with_sort_key))["span"], drop_contained)
