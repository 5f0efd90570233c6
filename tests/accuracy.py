"""Assertions that every model's predictions must satisfy."""

import pandas as pd

from sunweave.queries import sql
from tests.compare import run_sql


def assert_rows_match_relation(
    predictions: pd.DataFrame, relation: str, data_dir: str
) -> None:
    """Assert that the rows match a SQL relation exactly on row ID, site and non-imputed target."""
    expected = run_sql(
        f"SELECT row_id, pv_id, nins FROM {relation} ORDER BY row_id", data_dir
    ).to_pandas()
    pd.testing.assert_frame_equal(
        predictions[expected.columns].sort_values("row_id", ignore_index=True), expected
    )


def assert_accurate(predictions: pd.DataFrame, data_dir: str) -> None:
    """Assert that no prediction is null or negative, and the MAE is at most half that of a training-median baseline."""
    median = run_sql(f"SELECT median(nins) FROM {sql.TRAIN_SPLIT}", data_dir)[0][
        0
    ].as_py()
    assert (predictions.prediction >= 0).all()
    assert (predictions.prediction - predictions.nins).abs().mean() <= (
        predictions.nins - median
    ).abs().mean() / 2


def assert_complete_submission(predictions: pd.DataFrame, data_dir: str) -> None:
    """Assert that the predictions cover every row of the sample submission.

    A row must have a prediction if and only if its site has coordinates, and night values must be far below midday's.
    """
    has_location_sql = f"row_id IN (SELECT row_id FROM {sql.clustered(sql.TEST)})"
    template = run_sql(
        f"SELECT row_id, hour(obs_time) AS hour, {has_location_sql} AS located FROM submission_sample",
        data_dir,
    )
    test_pdf = predictions[predictions.dataset == "test"].merge(
        template.to_pandas(), on="row_id", how="outer", validate="1:1"
    )
    assert len(test_pdf) == template.num_rows == (predictions.dataset == "test").sum()
    assert ((test_pdf.prediction >= 0) == test_pdf.located).all()
    assert (
        test_pdf.prediction[test_pdf.hour < 4].mean()
        < test_pdf.prediction[test_pdf.hour.between(10, 13)].mean() / 5
    )
