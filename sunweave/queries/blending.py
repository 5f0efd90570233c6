"""Queries that evaluate stored validation predictions and search for the best blend weights."""

from pyspark.sql import DataFrame, SparkSession

from sunweave.operators.blending import FAMILIES, weight_column
from sunweave.operators.evaluation import (
    compute_error_breakdown,
    compute_error_quantiles,
    join_targets,
    compute_model_errors,
)
from sunweave.operators.weight_optimum import find_optimal_weights
from sunweave.operators.weight_search import (
    get_best_candidate_by,
    build_product_grid,
    score_candidates,
    build_simplex_grid,
    get_top_candidates,
)
from sunweave.queries import sql
from sunweave.queries.tables import Tables
from sunweave.schema import CLUSTER

NO_CLUSTER = -1

_WEIGHT_COLUMNS = [weight_column(family) for family in FAMILIES]
_BLEND_MAE_SQL = "avg(abs(nins - (w_leafwise * p_leafwise + w_squared * p_squared + w_absolute * p_absolute)))"
_SIMPLEX_GRID_SQL = """(
    SELECT a / 10 AS w_leafwise, b / 10 AS w_squared, (10 - a - b) / 10 AS w_absolute
    FROM range(11) x(a), range(11) y(b) WHERE a + b <= 10)"""
_WITH_CLUSTERS = sql.clustered(sql.COMPARABLE, "LEFT", located_by=sql.TRAIN)


def model_validation_mae(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Compute each model's MAE on its stored validation predictions. With ``strict``, fail if a row cannot be scored."""
    tables = Tables(spark, data_dir)
    return compute_model_errors(
        join_targets(tables.read("val_predictions"), tables.train, how="left"),
        strict=strict,
    )


MODEL_ERRORS_SQL = " UNION ALL ".join(
    f"""SELECT '{family}' AS model_name, count(p_{family} - nins) AS n_scored, count(*) - n_scored AS n_skipped,
               avg(abs(p_{family} - nins)) AS mae
        FROM {sql.VAL_OUTPUTS} LEFT JOIN {sql.TRAIN} USING (row_id)"""
    for family in FAMILIES
)


def weight_search_product_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 4 of the 1,330 blends formed by normalizing integer weights from 0 to 10 per model."""
    scores_df = score_candidates(
        Tables(spark, data_dir).validation_outputs, build_product_grid()
    )
    return get_top_candidates(scores_df, 4).select(
        "place", "weight_id", *_WEIGHT_COLUMNS, "mae"
    )


BEST_GRID_BLENDS_SQL = f"""
    WITH grid AS (
        SELECT (121 * a + 11 * b + c)::INT AS weight_id, a / (a + b + c) AS w_leafwise, c / (a + b + c) AS w_squared,
               b / (a + b + c) AS w_absolute
        FROM range(11) x(a), range(11) y(b), range(11) z(c) WHERE a + b + c > 0)
    SELECT (row_number() OVER (ORDER BY round(mae, 6), weight_id))::INT AS place, *
    FROM (SELECT grid.*, {_BLEND_MAE_SQL} AS mae FROM {sql.COMPARABLE}, grid GROUP BY ALL)
    QUALIFY place <= 4"""


def weight_search_simplex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 of the 66 blends on the simplex grid, with weights in steps of 0.1."""
    scores_df = score_candidates(
        Tables(spark, data_dir).validation_outputs, build_simplex_grid()
    )
    return get_top_candidates(scores_df, 10).select("place", *_WEIGHT_COLUMNS, "mae")


BEST_SIMPLEX_BLENDS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY round(mae, 6), w_leafwise, w_squared))::INT AS place, *
    FROM (SELECT tenths.*, {_BLEND_MAE_SQL} AS mae FROM {sql.COMPARABLE}, {_SIMPLEX_GRID_SQL} tenths GROUP BY ALL)
    QUALIFY place <= 10"""


def weight_search_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best simplex-grid blend for each cluster, to check whether regions need their own weights."""
    tables = Tables(spark, data_dir)
    clustered_df = tables.train_clusters.attach(tables.validation_outputs).fillna(
        NO_CLUSTER, [CLUSTER]
    )
    return get_best_candidate_by(
        score_candidates(clustered_df, build_simplex_grid(), by=CLUSTER), CLUSTER
    )


BEST_BLEND_PER_CLUSTER_SQL = f"""
    SELECT * FROM (
        SELECT coalesce(r.cluster_no, -1) AS cluster_no, count(*) AS n_rows, tenths.*, {_BLEND_MAE_SQL} AS mae
        FROM {_WITH_CLUSTERS} r, {_SIMPLEX_GRID_SQL} tenths GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY cluster_no ORDER BY round(mae, 6), w_leafwise, w_squared) = 1"""


def optimize_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the continuous blend weights that minimize validation error."""
    return find_optimal_weights(Tables(spark, data_dir).validation_outputs)


def blend_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production blend's error overall and by site, cluster, hour of day and month."""
    tables = Tables(spark, data_dir)
    return compute_error_breakdown(tables.validation_outputs, tables.train_clusters)


_RESIDUALS_CTE = f"WITH errors AS (SELECT *, {sql.FIXED_BLEND} - nins AS miss FROM {_WITH_CLUSTERS}) "
BLEND_ERRORS_SQL = _RESIDUALS_CTE + " UNION ALL ".join(
    f"""SELECT '{dimension}' AS dimension, ({group_expr})::TEXT AS group_value, count(*) AS n_rows, avg(abs(miss)) AS mae,
               avg(miss) AS bias
        FROM errors WHERE {group_expr} IS NOT NULL GROUP BY group_value"""
    for dimension, group_expr in (
        ("all", "'all'"),
        ("site", "pv_id"),
        ("cluster", "cluster_no"),
        ("hour_of_day", "hour(obs_time)"),
        ("month", "month(obs_time)"),
    )
)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median and tail quantiles of absolute error per model and for the blend, which MAE alone hides."""
    return compute_error_quantiles(Tables(spark, data_dir).validation_outputs)
