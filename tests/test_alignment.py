"""Test median and mode imputation, categorical encoding and the feature layout."""

import json
import math
from dataclasses import asdict

import numpy as np
import pandas as pd
import pytest

from sunweave.functions.values import nan_to_null
from sunweave.operators.alignment import (
    FeatureLayout,
    align_to_model_features,
    impute_categories,
)
from sunweave.operators.medians import compute_approx_medians, compute_exact_medians
from sunweave.queries.alignment import approx_feature_medians
from sunweave.schema import MissingColumnsError
from sunweave.session import create_small_df
from tests.builders import collect_column, observations


@pytest.fixture(scope="module")
def awkward_columns() -> pd.DataFrame:
    rng, n = np.random.default_rng(5), 40_000
    return pd.DataFrame(
        {
            "smooth": rng.normal(size=n),
            "odd count": np.append(rng.normal(size=n - 1), np.nan),
            "two far halves": np.repeat([-1e300, 7.0], n // 2) + rng.random(n),
            "half equal": np.where(np.arange(n) % 2, 0.0, rng.random(n) + 1),
            "mostly equal": np.where(rng.random(n) < 0.9, 3.0, rng.normal(size=n)),
            "last bits apart": -1 - rng.integers(0, 40, n) * 2.0**-52,
            "signed zeros": rng.choice([-0.0, 0.0, -1.0, 1.0], n),
            "wild": rng.standard_cauchy(n) ** 9,
            "one value": np.append(np.full(n - 1, np.nan), -4.0),
            "empty": np.nan,
        }
    )


@pytest.mark.parametrize(
    ("n_tasks", "rows_per_chunk"), [(1, 100_000), (1, 15_000), (7, 1)]
)
def test_medians_are_exact_regardless_of_partitioning(
    spark, awkward_columns, monkeypatch, n_tasks, rows_per_chunk
):
    monkeypatch.setattr("sunweave.operators.medians._ROWS_PER_CHUNK", rows_per_chunk)
    df = nan_to_null(spark.createDataFrame(awkward_columns)).repartition(n_tasks)
    stats_by_column = {
        row.column_name: row[1:]
        for row in compute_exact_medians(df, df.columns).collect()
    }
    for name, values in awkward_columns.items():
        assert stats_by_column[name] == (
            values.count(),
            values.isna().sum(),
            values.median() if values.count() else 0,
        )


def test_median_defaults_to_zero_for_empty_input(spark):
    assert compute_exact_medians(observations(spark, []), ["nins"]).collect() == [
        ("nins", 0, 0, 0.0)
    ]


def test_approx_medians_are_within_rank_tolerance(spark, awkward_columns):
    df = nan_to_null(spark.createDataFrame(awkward_columns))
    for name, n_values, median in compute_approx_medians(df, df.columns).collect():
        values = sorted(awkward_columns[name].dropna()) or [0]
        assert n_values == awkward_columns[name].count()
        assert (
            values[math.floor(0.499 * len(values))]
            <= median
            <= values[math.floor(0.501 * len(values))]
        )


def test_approx_feature_medians_are_within_tolerance_on_dirty_data(spark, rough_dir):
    train_pdf = pd.read_parquet(f"{rough_dir}/pv_train.parquet").dropna(subset="nins")
    for name, n_values, median in approx_feature_medians(spark, rough_dir).collect():
        low, high = train_pdf[name].quantile([0.499, 0.501]).fillna(0)
        assert n_values == train_pdf[name].count() and low <= median <= high


def test_mode_imputation_breaks_ties_by_smallest_value_and_defaults_to_missing(spark):
    df = create_small_df(
        spark,
        [(0, 10, None), (1, 9, None), (2, None, None)],
        "row_id int, tied int, empty string",
    )
    imputed_df = impute_categories(df, df, ["tied", "empty"])
    assert (
        collect_column(imputed_df, "tied"),
        collect_column(imputed_df, "empty"),
    ) == (["10", "9", "9"], ["missing"] * 3)


def test_underivable_features_fall_back_to_training_medians(spark, caplog):
    train_df = observations(
        spark,
        [{"nins": 1.0, "wind_spd_a": 3.0, "wind_spd_b": 4.0}, {"wind_spd_a": 99.0}],
    )
    input_df = observations(spark, [{"wind_spd_b": 1.0}]).drop("wind_spd_a")
    aligned_df = align_to_model_features(
        input_df, train_df, ["wind_resultant", "wind_spd_b", "uv_idx"]
    )
    assert aligned_df.first().asDict() == {
        "row_id": 0,
        "wind_resultant": 5.0,
        "wind_spd_b": 1.0,
        "uv_idx": 0.0,
    }
    assert "absent features take their training median: wind_resultant" in caplog.text


def test_layout_applies_to_new_data_after_json_round_trip(spark):
    schema = (
        "row_id int, cluster_no bigint, humidity double, energy double, nins double"
    )
    train_df = create_small_df(
        spark,
        [(0, 7, 1.0, 1.0, 1.0), (1, 7, 2.0, 1.0, 1.0), (2, 3, None, 1.0, 1.0)],
        schema,
    )
    test_df = create_small_df(
        spark,
        [(0, 3, None, 1.0, 1.0), (1, 5, 9.0, 1.0, 1.0), (2, None, 9.0, 1.0, 1.0)],
        schema,
    )
    layout = FeatureLayout(
        **json.loads(json.dumps(asdict(FeatureLayout.fit(train_df))))
    )
    assert (layout.features, layout.categorical) == (
        ["cluster_code", "humidity"],
        ["cluster_code"],
    )
    assert sorted(layout.matrix(test_df).collect()) == [
        (0, 0, 1.5),
        (1, -1, 9.0),
        (2, 1, 9.0),
    ]
    with pytest.raises(MissingColumnsError, match="test data .* humidity"):
        layout.check(test_df.drop("humidity"), "test")
