"""End-to-end pipeline tests from config and raw files to submissions: full, step-by-step and resumed runs."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from sunweave import storage
from sunweave.cli import main
from sunweave.plans.config import RunConfig
from sunweave.plans.forecast import STEPS, ForecastRun, StepFailedError
from sunweave.queries import models, sql
from sunweave.queries.tables import Tables
from sunweave.sources.observations import read_observations
from tests.accuracy import (
    assert_accurate,
    assert_complete_submission,
    assert_rows_match_relation,
)
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def whole_run(result) -> pd.DataFrame:
    return result.toPandas()


@pytest.fixture
def csv_files(data_dir, tmp_path) -> dict[str, str]:
    """Write the sample tables in the raw data logger format: CSV with source column names and no row IDs."""
    paths = {}
    for config_key, table in (
        ("train_path", "pv_train"),
        ("test_path", "pv_test"),
        ("sample_path", "submission_sample"),
    ):
        pdf = (
            pd.read_parquet(f"{data_dir}/{table}.parquet")
            .sort_values("row_id")
            .drop(columns="row_id")
        )
        paths[config_key] = str(tmp_path / f"{table}.csv")
        pdf.rename(columns={"obs_time": "time", "obs_type": "type"}).to_csv(
            paths[config_key], index=False
        )
    return paths


def write_config(base_dir: Path, **settings) -> str:
    (base_dir / "run.json").write_text(
        json.dumps({"output_dir": str(base_dir / "out"), **settings})
    )
    return str(base_dir / "run.json")


def read_submission(base_dir: Path, name: str) -> pd.DataFrame:
    return pd.concat(
        map(pd.read_csv, sorted(base_dir.glob(f"out/predictions/{name}/*/*.csv"))),
        ignore_index=True,
    )


def assert_good_forecast(
    predictions: pd.DataFrame, scored_relation: str, data_dir: str
) -> None:
    assert_rows_match_relation(
        predictions[predictions.dataset != "test"],
        sql.clustered(scored_relation),
        data_dir,
    )
    assert_accurate(predictions[predictions.dataset != "test"], data_dir)
    assert_complete_submission(predictions, data_dir)


@pytest.mark.job(query=models.end_to_end_forecast_run)
def test_ensemble_forecast_from_raw_data(whole_run, data_dir):
    assert_good_forecast(whole_run, sql.VAL_SPLIT, data_dir)


@pytest.mark.job(query=models.end_to_end_forecast_run)
def test_forecast_is_independent_of_input_partitioning_and_order(
    spark, data_dir, whole_run, tmp_path
):
    for table in ("pv_train", "pv_test", "submission_sample"):
        shuffled_df = spark.read.parquet(f"{data_dir}/{table}.parquet").repartition(5)
        shuffled_df.sortWithinPartitions("obs_time").write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    rerun_pdf = models.end_to_end_forecast_run(spark, str(tmp_path)).toPandas()
    sorted_pdfs = (
        pdf.sort_values(["dataset", "row_id"], ignore_index=True)
        for pdf in (rerun_pdf, whole_run)
    )
    pd.testing.assert_frame_equal(*sorted_pdfs)


@pytest.mark.job(query=models.single_model_submission_job)
def test_single_model_forecast_from_raw_data(data_dir, result):
    assert_good_forecast(result.toPandas(), sql.VAL_SPLIT, data_dir)


@pytest.mark.job(query=models.train_on_all_sites_job)
def test_training_on_all_sites(data_dir, result):
    assert_good_forecast(result.toPandas(), sql.TRAIN, data_dir)


@pytest.mark.job(query=models.retrain_from_saved_clusters_job)
def test_retraining_reuses_saved_clusters_and_validation_files(
    spark, data_dir, monkeypatch, result
):
    report = result.collect()
    site_counts = [
        f"(SELECT count(DISTINCT pv_id) FROM {sql.clustered(split)})"
        for split in (sql.TRAIN, sql.VAL_SPLIT)
    ]
    baseline_mae = f"avg(abs(nins - (SELECT median(nins) FROM {sql.TRAIN})))"
    metrics_sql = ", ".join([*site_counts, "count(nins)", baseline_mae])
    expected = run_sql(
        f"SELECT {metrics_sql} FROM {sql.clustered(sql.VAL_SPLIT)}", data_dir
    )
    assert [row.model_name for row in report] == ["leafwise", "squared", "absolute"]
    for row in report:
        assert [*row[1:4], row.baseline_mae] == pytest.approx(
            [column[0].as_py() for column in expected.columns]
        )
        assert (
            row.mae <= row.baseline_mae / 2
            and len(set(row.mae_by_trees)) == row.n_trees
        )

    tables = Tables(spark, data_dir)
    previous_run = models.get_fitted_run(tables)
    monkeypatch.setattr(
        "sunweave.plans.clustering.fit_centroids",
        lambda *args: pytest.fail("fitted again"),
    )
    new_run = tables.forecast(
        "again",
        centroids_path=previous_run.clusters.folder,
        val_ratio=0,
        test_path=None,
    )
    new_run.cluster()
    assert new_run.clusters.centroids() == previous_run.clusters.centroids()


@pytest.mark.job(query=models.end_to_end_forecast_run)
def test_step_by_step_run_matches_full_run(spark, data_dir, whole_run, tmp_path):
    paths = {
        f"{name}_path": f"{data_dir}/pv_{name}.parquet" for name in ("train", "test")
    }
    config_path = write_config(
        tmp_path,
        **paths,
        sample_path=f"{data_dir}/submission_sample.parquet",
        mode="no such mode",
    )
    assert [main(["run", config_path, "--step", step]) for step in STEPS] == [0] * len(
        STEPS
    )
    expected = whole_run[whole_run.dataset == "test"].sort_values("row_id")
    submission = read_submission(tmp_path, "fixed_blend")
    assert list(submission.row_id) == list(expected.row_id)
    assert list(submission.nins) == pytest.approx(
        list(expected.prediction), nan_ok=True
    )
    assert len(list(tmp_path.glob("out/predictions/per_model/*/model_name=*"))) == 3
    (settings_path,) = tmp_path.glob("out/settings/*/settings.json")
    assert (
        json.loads(settings_path.read_text())["models"]["squared"]["row_share"] == 0.856
    )


def test_csv_run_fills_submission_template_in_row_order(spark, csv_files, tmp_path):
    options = {
        "keep_unclustered": True,
        "fill_scope": "site",
        "validation_means": "filled",
        "weights": "searched",
    }
    assert (
        main(
            [
                "run",
                write_config(
                    tmp_path, **csv_files, **options, mode="leafwise", n_clusters=3
                ),
            ]
        )
        == 0
    )
    submission = read_submission(tmp_path, "searched_blend")
    template = pd.read_csv(csv_files["sample_path"])
    pd.testing.assert_frame_equal(
        submission.drop(columns="nins"), template.drop(columns="nins")
    )
    hour = pd.to_datetime(submission.time).dt.hour
    assert (
        submission.nins.notna().all()
        and submission.nins[hour < 4].mean() < submission.nins[hour == 12].mean() / 5
    )


def test_row_limit_truncates_submission_to_predicted_rows(spark, csv_files, tmp_path):
    config_path = write_config(
        tmp_path,
        **csv_files,
        first_rows=350,
        mode="squared",
        models={"squared": {"n_trees": 1}},
    )
    assert main(["log-target", config_path]) == 0
    assert (
        read_submission(tmp_path, "log_target_blend").nins.notna().tolist()
        == [True] * 350
    )


def test_cli_utility_commands(spark, csv_files, tmp_path, capsys):
    train_path = csv_files["train_path"]
    output_dir = str(tmp_path / "out")
    for command in (["split"], ["ingest"], ["export-clusters", "--clusters", "2"]):
        assert main([*command, train_path, output_dir]) == 0
    assert storage.list_names(spark, output_dir) == [
        "hour_ordered",
        "model",
        "observations",
        "quarantine",
        "train",
        "val",
    ]
    assert main(["compare", train_path, csv_files["test_path"]]) == 0
    assert "snow_depth" in capsys.readouterr().out
    assert (
        main(
            [
                "extract",
                train_path,
                f"{output_dir}/val",
                f"{tmp_path}/others",
                "--others",
                "--by-site",
            ]
        )
        == 0
    )
    assert_same_rows(
        read_observations(spark, f"{tmp_path}/others"),
        read_observations(spark, f"{output_dir}/train"),
    )


def test_resumed_run_reuses_completed_outputs(spark, data_dir, monkeypatch):
    tables = Tables(spark, data_dir)
    original_touch = storage.touch
    failed_run = tables.forecast_in_service("stopped", prepared_dir=None)

    def fail_on_val_features(session, path):
        if "/features/val/" in path:
            raise ConnectionError
        original_touch(session, path)

    with monkeypatch.context() as patch, pytest.raises(
        StepFailedError, match="'features'"
    ):
        patch.setattr(storage, "touch", fail_on_val_features)
        failed_run.run()
    assert failed_run.models.names() == []

    resumed_run = ForecastRun(spark, failed_run.config).prepare(
        skip=("split", "cluster")
    )
    assert [
        table for table, action in resumed_run.actions.items() if action == "built"
    ] == [("features", "val")]
    assert_same_rows(
        resumed_run.features_of("val"),
        tables.forecast_in_service("whole").prepare().features_of("val"),
    )

    reconfigured_run = ForecastRun(
        spark, replace(failed_run.config, latitude=35.0, test_path=None)
    ).prepare()
    assert {
        step
        for (step, dataset), action in reconfigured_run.actions.items()
        if action == "built"
    } == {"features"}


@pytest.mark.parametrize(
    ("step", "skip"),
    [("split", ["split"]), ("cluster", ["cluster"]), ("features", []), ("infer", [])],
)
def test_missing_input_error_names_the_failed_step(spark, data_dir, step, skip):
    with pytest.raises(
        StepFailedError, match=f"'{step}' failed: no (finished output|trained model)"
    ):
        Tables(spark, data_dir).forecast("empty").run(step, skip)


def test_config_validation(spark, tmp_path):
    example = RunConfig.from_file(
        Path(__file__).parents[1] / "examples" / "forecast.yaml"
    )
    assert example == RunConfig(
        example.train_path, example.output_dir, example.test_path, example.sample_path
    )
    assert main(["run", str(tmp_path / "absent.yaml")]) == 1
    assert main(["run", write_config(tmp_path, train_path="x", clusters=3)]) == 1
    assert main(["run", write_config(tmp_path, train_path="x", weights="best")]) == 1
