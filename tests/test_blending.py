"""Test blend weights, weight search, error metrics and submission files."""

import csv
import math

import numpy as np
import pytest

from sunweave.operators.blending import get_fixed_weights, sort_models
from sunweave.operators.evaluation import compute_model_errors
from sunweave.operators.submission import (
    truncate_to_predictions,
    choose_prediction_or_target,
    target_or_last,
)
from sunweave.operators.weight_optimum import find_optimal_weights
from sunweave.operators.weight_search import (
    choose_weights,
    build_product_grid,
    score_candidates,
    build_simplex_grid,
)
from sunweave.plans.submissions import (
    write_model_submissions,
    write_positional_submissions,
    write_submission,
)
from sunweave.queries import blending
from sunweave.queries.tables import Tables
from sunweave.session import create_small_df
from sunweave.sources.observations import read_submission_template

SCORED_SCHEMA = "nins double, p_leafwise double, p_squared double, p_absolute double"


def compute_min_blend_error(data: np.ndarray) -> float:
    """Return the exact minimum blend MAE.

    The optimum lies at the intersection of two lines, each a row's zero-residual line or an edge of the weight simplex.
    """
    residuals = data[:, 1:] - data[:, :1]
    lines = np.vstack([residuals, np.eye(3)])
    vertices = np.cross(lines[:, None], lines).reshape(-1, 3)
    vertices = vertices[(vertices >= 0).all(axis=1) & (vertices.sum(axis=1) > 0)]
    return (
        np.abs(residuals @ (vertices / vertices.sum(axis=1, keepdims=True)).T)
        .mean(axis=0)
        .min()
    )


def read_csv_rows(directory, pattern="*/*.csv") -> list[dict]:
    return [
        row
        for part in sorted(directory.glob(pattern))
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def test_fixed_weights_are_matched_by_model_name_and_normalized():
    assert get_fixed_weights(["Squared_v2", "squared", "other"]) == {
        "Squared_v2": 0.5,
        "squared": 0.5,
        "other": 0,
    }
    assert sort_models(["b", "absolute", "a", "my_LEAFWISE"]) == [
        "my_LEAFWISE",
        "absolute",
        "a",
        "b",
    ]
    for model_names in ([], ["linear"]):
        with pytest.raises(ValueError):
            get_fixed_weights(model_names)


def test_grids_contain_all_candidates():
    assert (len(build_product_grid().weights), len(build_simplex_grid().weights)) == (
        1330,
        66,
    )
    assert build_simplex_grid(["only"]).weights.tolist() == [[1.0]]
    assert np.allclose(build_simplex_grid(list("abcde")).weights.sum(axis=1), 1)


def test_no_weights_without_complete_rows(spark):
    df = create_small_df(
        spark, [(1.0, None, 1.0, 1.0), (None, 1.0, 1.0, 1.0)], SCORED_SCHEMA
    )
    assert (
        score_candidates(df, build_simplex_grid()).collect()
        == find_optimal_weights(df).collect()
        == []
    )
    with pytest.raises(ValueError, match="no validation row"):
        choose_weights(df, build_simplex_grid())
    with pytest.raises(Exception, match="no target or no prediction"):
        compute_model_errors(df.selectExpr("*", "1 AS row_id"), strict=True).collect()


@pytest.mark.parametrize(
    "case", ["noisy", "twin models", "one exact model", "exact blend", "single row"]
)
def test_optimizer_reaches_minimum_mae(spark, case):
    rng = np.random.default_rng(11)
    target = rng.random(60) * 500
    data = np.column_stack(
        [target, target[:, None] + rng.normal(size=(60, 3)) * [20, 30, 60] + [5, -9, 0]]
    )
    if case == "twin models":
        data[:, 2] = data[:, 1]
    elif case == "one exact model":
        data[:, 3] = target
    elif case == "exact blend":
        data[:, 0] = data[:, 1:] @ [0.123, 0.456, 0.421]
    elif case == "single row":
        data = np.array([[2.0, 1.0, 3.0, 7.0]])
    n_rows, *weights, mae = find_optimal_weights(
        create_small_df(spark, data.tolist(), SCORED_SCHEMA)
    ).first()
    assert (
        n_rows == len(data) and min(weights) >= 0 and sum(weights) == pytest.approx(1)
    )
    assert mae == pytest.approx(
        np.abs(data[:, 1:] @ weights - data[:, 0]).mean(), abs=1e-9
    )
    assert mae <= compute_min_blend_error(data) * 1.00002 + 1e-9


def test_optimizer_is_no_worse_than_grid_search_and_raises_if_not_converged(
    spark, rough_dir, monkeypatch
):
    best_grid_mae = min(
        row.mae
        for row in blending.weight_search_product_grid(spark, rough_dir).collect()
    )
    assert (
        blending.optimize_blend_weights(spark, rough_dir).first().mae
        <= best_grid_mae * 1.00001
    )
    monkeypatch.setattr("sunweave.operators.weight_optimum._MAX_SCANS", 1)
    with pytest.raises(RuntimeError, match="did not prove"):
        blending.optimize_blend_weights(spark, rough_dir)


def test_approx_error_quantiles_are_within_rank_tolerance(spark, rough_dir):
    val_pdf = Tables(spark, rough_dir).validation_outputs.toPandas()
    val_pdf["p_blend"] = (
        0.88 * val_pdf.p_squared + 0.10 * val_pdf.p_leafwise + 0.02 * val_pdf.p_absolute
    )
    quantiles = blending.approx_error_quantiles(spark, rough_dir).collect()
    assert len(quantiles) == 12
    for model, percentile, n_rows, error in quantiles:
        errors = sorted((val_pdf[f"p_{model}"] - val_pdf.nins).abs())
        rank = percentile / 100 * len(errors)
        assert (
            n_rows == len(errors)
            and errors[math.floor(rank) - 1] <= error <= errors[math.ceil(rank)]
        )


def test_chooses_prediction_column_from_template_header():
    headers = (["nins", "z"], ["a", "z"], ["prediction", "nins"], [])
    assert [target_or_last(header) for header in headers] == [
        "nins",
        "z",
        "nins",
        "nins",
    ]
    assert [choose_prediction_or_target(header) for header in headers] == [
        "nins",
        "prediction",
        "prediction",
        "prediction",
    ]


def test_submission_preserves_template_columns_and_row_order(spark, tmp_path, caplog):
    (tmp_path / "sample.csv").write_text(
        "time,pv_id,guess\nlate+09:00,b,0\nearly,a,0\nnever,c,0\n"
    )
    predictions_df = create_small_df(
        spark, [(1, 20.0), (0, 10.0), (9, 90.0)], "row_id bigint, prediction double"
    )
    write_submission(
        read_submission_template(spark, str(tmp_path / "sample.csv")),
        predictions_df,
        str(tmp_path / "out"),
    )
    assert read_csv_rows(tmp_path / "out") == [
        {"time": "late+09:00", "pv_id": "b", "guess": "10.0"},
        {"time": "early", "pv_id": "a", "guess": "20.0"},
        {"time": "never", "pv_id": "c", "guess": ""},
    ]
    assert "1 sample rows lack a prediction, 1 predictions a sample row" in caplog.text


def test_positional_submissions_contain_only_template_columns(spark, tmp_path):
    (tmp_path / "sample.csv").write_text("pv_id,nins\nb,0\na,0\nc,0\n")
    outputs_df = create_small_df(
        spark,
        [(2, "m", 20.0), (0, "m", 10.0)],
        "row_id long, model_name string, prediction double",
    )
    write_positional_submissions(
        read_submission_template(spark, str(tmp_path / "sample.csv")),
        outputs_df,
        str(tmp_path / "out"),
    )
    assert read_csv_rows(tmp_path / "out", "*/*=m/*.csv") == [
        {"pv_id": "b", "nins": "10.0"},
        {"pv_id": "a", "nins": "20.0"},
    ]


def test_truncating_template_keeps_all_rows_with_predictions(spark):
    template_df = spark.range(6).toDF("row_id")
    predictions_df = create_small_df(spark, [(2,), (5,), (99,)], "row_id bigint")
    assert sorted(truncate_to_predictions(template_df, predictions_df).collect()) == [
        (0,),
        (2,),
        (5,),
    ]


def test_writes_all_rows_as_single_column_per_model_without_template(spark, tmp_path):
    predictions_df = create_small_df(
        spark,
        [(2, 3.0, 6.0), (0, 1.0, 4.0), (1, None, 5.0)],
        "row_id int, a double, b double",
    )
    write_model_submissions(
        None, predictions_df, {"first": "a", "second": "b"}, str(tmp_path)
    )
    assert read_csv_rows(tmp_path, "*/model_name=first/*.csv") == [
        {"nins": "1.0"},
        {"nins": ""},
        {"nins": "3.0"},
    ]
    assert read_csv_rows(tmp_path, "*/model_name=second/*.csv") == [
        {"nins": "4.0"},
        {"nins": "5.0"},
        {"nins": "6.0"},
    ]
