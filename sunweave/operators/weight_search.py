"""Grid search for the blending weights that minimize the mean absolute error.

All candidates are scored in one scan. Each task multiplies its rows by the candidate weight matrix and keeps one
partial sum per candidate, so the input rows are neither replicated nor shuffled.
"""

import itertools
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, row_number

from sunweave.functions.values import as_column
from sunweave.operators.blending import FAMILIES, prediction_column, weight_column
from sunweave.operators.evaluation import filter_comparable_rows
from sunweave.schema import TARGET

log = logging.getLogger(__name__)

# Order of the model families in the product grid. It matters because ties go to the first candidate enumerated.
PRODUCT_GRID_ORDER = ("leafwise", "absolute", "squared")

MAX_CANDIDATES = 250_000

_CELLS_PER_MATMUL = 2**16
_RANKING_DECIMALS = 6


@dataclass(frozen=True)
class WeightCandidates:
    """Candidate weight vectors for ``models``, one per row of ``weights``; ``weight_id`` is the 1-based row index."""

    models: Sequence[str]
    weights: np.ndarray


def build_product_grid(
    models: Sequence[str] = PRODUCT_GRID_ORDER, steps: int = 10
) -> WeightCandidates:
    """Build the Cartesian product of integer weights 0 to ``steps``, excluding all zeros, normalized to sum to 1."""
    raw_weights = _to_weight_matrix(
        itertools.product(range(steps + 1), repeat=len(models))
    )[1:]
    return WeightCandidates(
        tuple(models), raw_weights / raw_weights.sum(axis=1, keepdims=True)
    )


def build_simplex_grid(
    models: Sequence[str] = FAMILIES, steps: int = 10
) -> WeightCandidates:
    """Build all weight vectors that sum to 1 in increments of ``1 / steps``, in ascending lexicographic order."""
    cut_points = _to_weight_matrix(
        itertools.combinations_with_replacement(range(steps + 1), len(models) - 1)
    )
    return WeightCandidates(
        tuple(models), np.diff(cut_points, axis=1, prepend=0, append=steps) / steps
    )


def score_candidates(
    df: DataFrame,
    candidates: WeightCandidates,
    by: str | None = None,
    with_slopes: bool = False,
) -> DataFrame:
    """Return ``weight_id``, ``n_rows``, the ``w_<model>`` weights and the blend's ``mae`` for each candidate.

    ``by`` names a low-cardinality, non-null integer column, such as the cluster, whose groups are scored separately.
    ``with_slopes`` adds ``slopes``, the partial derivatives of ``mae`` with respect to the weights.
    """
    models = candidates.models
    weights = candidates.weights
    n_slopes = len(models) if with_slopes else 0
    inputs = filter_comparable_rows(df, models).select(
        (col(by) if by else lit(0)).cast("bigint").alias("group_no"),
        *(
            as_column(name).cast("double")
            for name in (TARGET, *map(prediction_column, models))
        ),
    )
    # Deduplicate the weight vectors so that proportional candidates are scored once and tie exactly.
    unique_weights, inverse_indices = np.unique(weights, axis=0, return_inverse=True)
    rows_per_matmul = max(1, _CELLS_PER_MATMUL // len(unique_weights))
    sum_columns = ["error", *(f"slope_{i}" for i in range(n_slopes))]

    def sum_errors(batches):
        counts, sums = {}, {}
        for batch in batches:
            groups, targets, *predictions = (
                column.to_numpy() for column in batch.columns
            )
            predictions = np.column_stack(predictions)
            for group in np.unique(groups):
                group_indices = np.flatnonzero(groups == group)
                counts[group] = counts.get(group, 0) + len(group_indices)
                totals = sums.setdefault(
                    group, np.zeros((1 + n_slopes, len(unique_weights)))
                )
                for start in range(0, len(group_indices), rows_per_matmul):
                    chunk_indices = group_indices[start : start + rows_per_matmul]
                    errors = predictions[chunk_indices] @ unique_weights.T
                    errors -= targets[chunk_indices, None]
                    if n_slopes:
                        totals[1:] += predictions[chunk_indices].T @ np.sign(errors)
                    totals[0] += np.abs(errors, out=errors).sum(axis=0)
        for group, totals in sums.items():
            yield pa.record_batch(
                {
                    "group_no": np.full(len(weights), group),
                    "weight_id": np.arange(1, len(weights) + 1, dtype=np.int32),
                    "weights": weights.tolist(),
                    "n_rows": np.full(len(weights), counts[group]),
                    **dict(zip(sum_columns, totals[:, inverse_indices.ravel()])),
                }
            )

    schema = "group_no bigint, weight_id int, weights array<double>, n_rows bigint, "
    schema += ", ".join(f"{name} double" for name in sum_columns)
    means = (
        inputs.mapInArrow(sum_errors, schema)
        .groupBy("group_no", "weight_id", "weights")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *((F.sum(name) / F.sum("n_rows")).alias(name) for name in sum_columns),
        )
    )
    return means.select(
        *([col("group_no").alias(by)] if by else []),
        "weight_id",
        "n_rows",
        *(
            col("weights")[i].alias(weight_column(model))
            for i, model in enumerate(models)
        ),
        col("error").alias("mae"),
        *([array(*sum_columns[1:]).alias("slopes")] if with_slopes else []),
    )


def get_top_candidates(scores: DataFrame, top_n: int) -> DataFrame:
    """Return the best candidates with their 1-based rank in ``place``. ``weight_id`` breaks MAE ties at six decimals."""
    best = scores.orderBy(*_ranking_order()).limit(top_n)
    return best.select(
        row_number().over(Window.orderBy(*_ranking_order())).alias("place"), "*"
    )


def get_best_candidate_by(scores: DataFrame, by: str) -> DataFrame:
    """Return the best-scoring candidate for each value of ``by``."""
    rank = row_number().over(Window.partitionBy(by).orderBy(*_ranking_order()))
    return (
        scores.withColumn("place", rank).filter("place = 1").drop("place", "weight_id")
    )


def choose_weights(
    df: DataFrame, candidates: WeightCandidates, n_reported: int = 1
) -> Mapping[str, float]:
    """Return the best weights keyed by model, and log the top ``n_reported`` candidates with their MAE."""
    best = sorted(
        get_top_candidates(score_candidates(df, candidates), n_reported).collect()
    )
    if not best:
        raise ValueError(
            "no validation row has a target and a prediction from every model"
        )
    ranked_weights = [
        {model: row[weight_column(model)] for model in candidates.models}
        for row in best
    ]
    for row, weights in zip(best, ranked_weights):
        log.info("blend %d: validation MAE %.6f with %s", row.place, row.mae, weights)
    return ranked_weights[0]


def _ranking_order():
    return F.round("mae", _RANKING_DECIMALS), col("weight_id")


def _to_weight_matrix(vectors) -> np.ndarray:
    vector_list = list(itertools.islice(vectors, MAX_CANDIDATES + 1))
    if len(vector_list) > MAX_CANDIDATES:
        raise ValueError(
            f"the grid has more than {MAX_CANDIDATES} candidates; use fewer steps or models"
        )
    return np.array(vector_list, dtype=float)
