"""Multiple-instance logistic regression with leaky noisy-OR pooling, trained on bag labels."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from dinwatch.llm.boosting import sigmoid

_STEPS = 400
_INITIAL_STEP_SIZE = 0.3
_MOMENTUM, _MEMORY = 0.9, 0.99
_L2_PENALTY = 0.2
_EPSILON = 1e-12


class Instances(NamedTuple):
    """Instance i occurs ``repeats[i]`` times in bag ``bag_of[i]``. Hits are (instance, feature) pairs."""

    bag_of: np.ndarray
    repeats: np.ndarray
    hit_instance: np.ndarray
    hit_feature: np.ndarray


class NoisyOr(NamedTuple):
    """Model parameters: feature weights, plus the instance ``bias`` and the ``leak`` as log-odds.

    The leak lets a bag be positive without any positive instance. It absorbs labels that no
    feature explains, which would otherwise inflate the bias and hence the score of every large bag.
    """

    weights: np.ndarray
    bias: float
    leak: float

    def log_odds(self, instances: Instances) -> np.ndarray:
        """Return the log-odds that each instance is positive."""
        terms = self.weights[instances.hit_feature]
        return self.bias + np.bincount(
            instances.hit_instance, terms, len(instances.bag_of)
        )

    def bag_chances(
        self, instances: Instances, log_odds: np.ndarray, n_bags: int
    ) -> np.ndarray:
        """Return the probability, per bag, that the leak or at least one instance is positive."""
        hazards = np.logaddexp(0, log_odds) * instances.repeats
        bag_hazards = np.bincount(instances.bag_of, hazards, n_bags) + np.logaddexp(
            0, self.leak
        )
        return np.abs(np.expm1(-bag_hazards))


def fit_noisy_or(
    instances: Instances,
    is_positive: np.ndarray,
    sample_weights: np.ndarray,
    n_features: int,
) -> NoisyOr:
    """Fit a noisy-OR model with non-negative weights to the bag labels using Adam.

    The L2 penalty concentrates weight on features that explain many bags and shrinks the weights
    of features that merely co-occur with them.
    """
    sample_weights = (
        sample_weights * len(sample_weights) / max(sample_weights.sum(), _EPSILON)
    )
    parameters = np.zeros(n_features + 2)
    parameters[-2:] = np.log((is_positive.sum() + 1) / (instances.repeats.sum() + 2))
    moment1 = np.zeros_like(parameters)
    moment2 = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        grad = _gradient(_as_model(parameters), instances, is_positive, sample_weights)
        moment1 += (1 - _MOMENTUM) * (grad - moment1)
        moment2 += (1 - _MEMORY) * (grad**2 - moment2)
        direction = (
            moment1
            / (1 - _MOMENTUM**step)
            / (np.sqrt(moment2 / (1 - _MEMORY**step)) + _EPSILON)
        )
        parameters -= _INITIAL_STEP_SIZE * (1 - step / _STEPS) * direction
        parameters[:-2] = np.maximum(parameters[:-2], 0)
    return _as_model(parameters)


def _as_model(parameters: np.ndarray) -> NoisyOr:
    return NoisyOr(parameters[:-2], *parameters[-2:])


def _gradient(
    model: NoisyOr,
    instances: Instances,
    is_positive: np.ndarray,
    sample_weights: np.ndarray,
) -> np.ndarray:
    """Return the gradient of the penalised negative log-likelihood w.r.t. weights, bias and leak."""
    log_odds = model.log_odds(instances)
    probabilities = model.bag_chances(instances, log_odds, len(is_positive))
    grad_hazard = sample_weights * (
        1 - is_positive / np.maximum(probabilities, _EPSILON)
    )
    grad_log_odds = (
        grad_hazard[instances.bag_of] * instances.repeats * sigmoid(log_odds)
    )
    grad_weights = np.bincount(
        instances.hit_feature, grad_log_odds[instances.hit_instance], len(model.weights)
    )
    grad_leak = grad_hazard.sum() * sigmoid(model.leak)
    return np.append(
        grad_weights + _L2_PENALTY * model.weights, [grad_log_odds.sum(), grad_leak]
    )
