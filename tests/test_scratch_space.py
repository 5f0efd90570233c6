"""Tests that jobs compress intermediate data and delete it once it is no longer needed. The readings are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from sunweave.models.boosted import TrainingSet
from sunweave.models.settings import get_boosting_config
from sunweave.operators.alignment import FeatureLayout
from sunweave.plans.config import RunConfig
from sunweave.plans.forecast import ForecastRun
from sunweave.plans.inference import infer
from sunweave.plans.submissions import write_model_submissions, write_submission
from sunweave.plans.training import predict, validate
from sunweave.sources.observations import SubmissionTemplate
from sunweave.storage import get_shared_folder
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def readings(spark):
    return spark.range(6000, numPartitions=1).selectExpr(
        "id AS row_id",
        "timestampadd(MINUTE, id % 600, timestamp_ntz '2024-01-01') AS obs_time",
        "concat('site ', id div 600) AS pv_id",
        "36 + (id div 600) / 9D AS coord1",
        "128D AS coord2",
        "double(id % 10) AS uv_idx",
        "50D AS humidity",
        "100D * (id % 10) AS nins",
    )


@pytest.fixture(scope="module")
def models(readings):
    config = get_boosting_config("squared", n_trees=1, max_depth=2)
    return [TrainingSet(readings, FeatureLayout(["uv_idx"], {})).fit("squared", config)]


def get_stored_bytes(df) -> int:
    return sum(Path(urlparse(uri).path).stat().st_size for uri in df.inputFiles())


def list_scratch_names(spark) -> set[str]:
    return {
        path.name for path in Path(urlparse(get_shared_folder(spark)).path).iterdir()
    }


def test_scored_rows_are_stored_compressed(readings, models, tmp_path):
    result = infer(models, readings, readings, None, str(tmp_path), "searched")
    expected_df = predict(readings, models)
    for scored_df in (
        result.test,
        result.validation.rows,
        validate(readings, models).rows,
    ):
        assert 0 < get_stored_bytes(scored_df) < 6000 * 8
        assert_same_rows(scored_df.select(*expected_df.columns), expected_df)


def test_submission_leaves_no_template_copy_in_scratch_space(spark, readings, tmp_path):
    template = SubmissionTemplate(
        readings.select("row_id", "pv_id", "nins"), ["row_id", "pv_id", "nins"]
    )
    predictions_df = readings.selectExpr("row_id", "uv_idx AS prediction")
    scratch_before = list_scratch_names(spark)
    blend_df = write_submission(template, predictions_df, str(tmp_path / "blend"))
    per_model_df = write_model_submissions(
        template, predictions_df, {"only": "prediction"}, str(tmp_path / "each")
    )
    assert list_scratch_names(spark) <= scratch_before
    for submission_df in (blend_df, per_model_df.drop("model_name")):
        assert_same_rows(
            submission_df, readings.selectExpr("row_id", "pv_id", "uv_idx AS nins")
        )


def test_cluster_step_deletes_parsed_copy_of_csv_split(spark, readings, tmp_path):
    readings.write.parquet(train_path := str(tmp_path / "train"))
    run = ForecastRun(
        spark,
        RunConfig(
            train_path, str(tmp_path / "run"), split_format="csv.gz", n_clusters=2
        ),
    )
    scratch_before = list_scratch_names(spark)
    run.run_steps(["split", "cluster"])
    assert not [
        name
        for name in list_scratch_names(spark) - scratch_before
        if name.startswith("input")
    ]
    assert [run.clustered(split).rows.count() for split in ("train", "val")] == [
        5400,
        600,
    ]
    assert run.clusters.with_clusters(run.sources()["val"]).count() == 600
