"""Continuous optimization of the blending weights of three models, using a cutting-plane method.

The mean absolute error is convex in the weights, so its value and subgradient at a point rule out a half-plane in
which no blend beats the current best by more than the tolerance. Each scan evaluates many points in the remaining
region of the weight simplex. Once that region is empty, the best point is provably optimal within the tolerance.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from sunweave.operators.blending import FAMILIES, prediction_column, weight_column
from sunweave.operators.evaluation import filter_comparable_rows
from sunweave.operators.weight_search import WeightCandidates, score_candidates
from sunweave.schema import TARGET, to_ddl, quote_identifier
from sunweave.session import create_small_df
from sunweave.storage import checkpoint

_PROBES_PER_SCAN = 200
_MAX_SCANS = 50
_ERROR_EPSILON = 1e-12


def find_optimal_weights(
    df: DataFrame, models: Sequence[str] = FAMILIES, tolerance: float = 1e-5
) -> DataFrame:
    """Return one row of ``n_rows``, weights and ``mae``, optimal within relative ``tolerance``; empty without data."""
    if len(models) != 3:
        raise ValueError("the optimum is searched for exactly three models")
    weight_columns = [weight_column(model) for model in models]
    column_types = {
        "n_rows": "bigint",
        **dict.fromkeys([*weight_columns, "mae"], "double"),
    }
    df = checkpoint(
        filter_comparable_rows(df, models).select(
            TARGET, *(quote_identifier(prediction_column(m)) for m in models)
        )
    )

    vertices, best = np.eye(3), []
    rng = np.random.default_rng(0)
    for _ in range(_MAX_SCANS):
        interior_points = (
            rng.dirichlet(np.full(len(vertices), 0.5), _PROBES_PER_SCAN) @ vertices
        )
        candidates = WeightCandidates(
            models, np.vstack([vertices, vertices.mean(axis=0), interior_points])
        )
        scores = sorted(score_candidates(df, candidates, with_slopes=True).collect())
        best = sorted([*best, *scores], key=lambda score: score.mae)[:1]
        for score in scores:
            mae_threshold = best[0].mae * (1 - tolerance) - _ERROR_EPSILON
            lower_bounds = (
                score.mae
                + (vertices - [score[name] for name in weight_columns]) @ score.slopes
            )
            vertices = _cut(vertices, lower_bounds - mae_threshold)
        if not scores or not len(vertices):
            break
    else:
        raise RuntimeError(
            f"{_MAX_SCANS} scans did not prove a blend to be within {tolerance} of the best"
        )
    return create_small_df(
        df.sparkSession,
        [[score[name] for name in column_types] for score in best],
        to_ddl(column_types),
    )


def _cut(vertices: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Clip a convex polygon to the half-plane where a linear function, given by its value at each vertex, is negative."""
    clipped = []
    for vertex, next_vertex, value, next_value in zip(
        vertices, np.roll(vertices, -1, axis=0), values, np.roll(values, -1)
    ):
        if value < 0:
            clipped.append(vertex)
        if (value < 0) != (next_value < 0):
            fraction = value / (value - next_value)
            clipped.append((1 - fraction) * vertex + fraction * next_vertex)
    return np.array(clipped).reshape(-1, vertices.shape[1])
