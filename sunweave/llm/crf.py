"""A linear-chain conditional random field (CRF) that tags each token as inside or outside a span.

The score of a tag sequence is the sum of the feature weights of all inside tokens, plus the transition weight
``cohesion`` for each adjacent pair of inside tokens. With two tags, any transition matrix reduces to this form.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from sunweave.llm.fitting import minimise_lbfgs

_MAX_SCORE = 30.0


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters. ``weights`` has one entry per 64-bit key in ``features``, then a zero for unseen features."""

    features: pd.Index
    weights: np.ndarray
    bias: float
    cohesion: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        offsets: np.ndarray,
        sample_weights: np.ndarray,
        penalty: float,
    ) -> "ChainModel":
        """Fit the model by maximising the likelihood of ``tags`` with L2 regularisation of strength ``penalty``.

        ``features`` has one row per feature type and one column per token. ``offsets`` delimits the sequences, and
        ``sample_weights`` has one weight per sequence.
        """
        if not tags.any():
            return cls(pd.Index([], np.int64), np.zeros(1), -_MAX_SCORE, 0.0)
        keys, codes = np.unique(features, return_inverse=True)
        codes = codes.reshape(features.shape)
        has_prev = _has_predecessor(offsets)
        token_weights = np.repeat(sample_weights, np.diff(offsets))
        tagged_pairs = np.sum((token_weights * has_prev * tags)[1:] * tags[:-1])
        # The loss has much higher curvature along frequent features than rare ones; diagonal preconditioning evens it out.
        scales = (
            np.append(np.bincount(codes.ravel()), [len(tags), tags.sum()]) + 10.0
        ) ** -0.25

        def objective(scaled_params: np.ndarray) -> tuple[float, np.ndarray]:
            params = scaled_params * scales
            weights = params[:-2]
            bias = params[-2]
            cohesion = params[-1]
            scores = np.clip(
                bias + sum(weights[type_codes] for type_codes in codes),
                -_MAX_SCORE,
                _MAX_SCORE,
            )
            token_marginals, pair_marginals, log_z_terms = forward_backward(
                scores, has_prev * np.clip(cohesion, -10, 10)
            )
            loss = (
                token_weights @ (log_z_terms - tags * scores) - cohesion * tagged_pairs
            )
            residuals = token_weights * (token_marginals - tags)
            feature_gradient = sum(
                np.bincount(type_codes, residuals, len(keys)) for type_codes in codes
            )
            gradient = np.append(
                feature_gradient,
                [
                    residuals.sum(),
                    (token_weights * has_prev)[1:] @ pair_marginals - tagged_pairs,
                ],
            )
            return (
                loss + penalty * params @ params / 2,
                (gradient + penalty * params) * scales,
            )

        initial_params = np.zeros(len(scales))
        initial_params[-2] = np.log(token_weights @ tags / token_weights.sum())
        best_params = (
            minimise_lbfgs(
                objective, initial_params / scales, max_steps=60, tolerance=1e-4
            )
            * scales
        )
        return cls(
            pd.Index(keys),
            np.append(best_params[:-2], 0.0),
            float(best_params[-2]),
            float(np.clip(best_params[-1], -10, 10)),
        )

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's marginal probability of being inside a span, given its whole sequence."""
        scores = self.bias + sum(
            self.weights[self.features.get_indexer(type_keys)] for type_keys in features
        )
        emissions = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
        transitions = np.exp(self.cohesion * _has_predecessor(offsets))
        return _compute_marginals(
            emissions, *_compute_directional_odds(emissions, transitions)
        )


def _has_predecessor(offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that have a preceding token in the same sequence."""
    has_prev = np.ones(offsets[-1] + 1, bool)
    has_prev[offsets] = False
    return has_prev[:-1]


def forward_backward(
    scores: np.ndarray, transition_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token marginals, adjacent-pair marginals and per-token terms that sum to the log partition function.

    ``transition_scores`` links each token to the previous one. It is 0 at the start of each sequence, so multiple
    sequences can be processed as a single chain.
    """
    emissions = np.exp(scores)
    transitions = np.exp(transition_scores)
    forward, backward = _compute_directional_odds(emissions, transitions)
    pair_odds = transitions[1:] * forward[:-1] * backward[1:]
    return (
        _compute_marginals(emissions, forward, backward),
        pair_odds / (1 + forward[:-1] + backward[1:] + pair_odds),
        np.log1p(forward),
    )


def _compute_marginals(
    emissions: np.ndarray, forward: np.ndarray, backward: np.ndarray
) -> np.ndarray:
    odds_product = forward * backward
    return odds_product / (odds_product + emissions)


def _compute_directional_odds(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's odds of being inside a span, given its prefix (forward) and given its suffix (backward)."""
    ones = np.ones(len(emissions))
    forward = _solve_recurrence(emissions * transitions, emissions, ones)
    return (
        forward,
        _solve_recurrence(
            (emissions * np.roll(transitions, -1))[::-1], emissions[::-1], ones
        )[::-1],
    )


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1)`` for all ``t``, with an initial value of 0.

    Two steps compose into one of the same form, so a recursive prefix scan replaces a per-token Python loop.
    """
    if len(a) <= 1:
        return b
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    next_even = slice(2, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    values = np.empty(len(a))
    values[0] = b[0]
    values[odd] = _solve_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    prev_values = values[1:-1:2]
    values[next_even] = (a[next_even] * prev_values + b[next_even]) / (
        c[next_even] * prev_values + 1
    )
    return values
