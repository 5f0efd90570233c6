"""Test row-wise features against published and hand-computed values."""

import math
from datetime import datetime, timedelta

import pytest

from sunweave.functions.calendar import add_calendar_features
from sunweave.functions.centroids import Centroids
from sunweave.functions.clock import add_obs_hour
from sunweave.functions.solar import add_solar_features
from sunweave.functions.values import clip_negative, weighted_sum
from sunweave.functions.weather import WEATHER_INTERACTIONS, add_weather_interactions
from sunweave.session import create_small_df
from tests.builders import observations


def make_timestamps_df(spark, *timestamps):
    return create_small_df(spark, [[ts] for ts in timestamps], "obs_time timestamp_ntz")


def test_solar_position_matches_reda_and_andreas_example(spark):
    # Golden, Colorado, on 2003-10-17 at 12:30:30 UTC-7, converted to the PV fleet's time zone (UTC+9).
    row = add_solar_features(
        make_timestamps_df(spark, datetime(2003, 10, 18, 4, 30, 30)),
        39.742476,
        -105.1786,
    ).first()
    assert row.solar_altitude == pytest.approx(90 - 50.11162, abs=0.02)
    assert row.solar_azimuth == pytest.approx(194.34024, abs=0.02)


def reference_solar_position(ts: datetime) -> tuple[float, float]:
    """Return true altitude and azimuth at 36 N, 128 E using Meeus's longer series, independently of the library."""
    t = (ts - datetime(2000, 1, 1, 21)).total_seconds() / 86400 / 36525
    mean_lon = math.radians(280.46646 + 36000.76983 * t)
    anomaly = math.radians(357.52911 + 35999.05029 * t)
    e = 0.0167
    node = math.radians(125.04 - 1934.136 * t)
    centre = (1.914602 - 0.004817 * t) * math.sin(anomaly) + 0.019993 * math.sin(
        2 * anomaly
    )
    obliquity = math.radians(23.439291 - 0.0130042 * t + 0.00256 * math.cos(node))
    declination = math.asin(
        math.sin(obliquity)
        * math.sin(mean_lon + math.radians(centre - 0.00569 - 0.00478 * math.sin(node)))
    )
    y = math.tan(obliquity / 2) ** 2
    eq_of_time = (
        y * math.sin(2 * mean_lon)
        - 2 * e * math.sin(anomaly)
        + 4 * e * y * math.sin(anomaly) * math.cos(2 * mean_lon)
    )
    eq_of_time -= y * y * math.sin(4 * mean_lon) / 2 + 1.25 * e * e * math.sin(
        2 * anomaly
    )
    hour_angle = math.radians(15 * (ts.hour + ts.minute / 60 - 21) + 128) + eq_of_time
    lat = math.radians(36)
    sin_altitude = math.sin(lat) * math.sin(declination) + math.cos(lat) * math.cos(
        declination
    ) * math.cos(hour_angle)
    azimuth = math.atan2(
        math.sin(hour_angle),
        math.cos(hour_angle) * math.sin(lat) - math.tan(declination) * math.cos(lat),
    )
    return math.degrees(math.asin(sin_altitude)), math.degrees(azimuth) + 180


def test_solar_position_matches_reference_day_and_night_all_year(spark):
    timestamps = [
        datetime(2024, 2, 1) + timedelta(minutes=197 * step) for step in range(3000)
    ]
    for row in add_solar_features(make_timestamps_df(spark, *timestamps)).collect():
        altitude, azimuth = reference_solar_position(row.obs_time)
        refraction = (
            1.016 / 60 / math.tan(math.radians(altitude + 10.3 / (altitude + 5.11)))
            if altitude > -1
            else 0
        )
        assert row.solar_altitude == pytest.approx(
            max(0, altitude + refraction), abs=0.02
        )
        assert abs((row.solar_azimuth - azimuth + 180) % 360 - 180) < 0.05
        assert 0 <= row.solar_azimuth < 360 and row.sun_up == (row.solar_altitude > 0)


def test_null_timestamp_yields_null_features(spark):
    assert set(
        add_solar_features(
            add_calendar_features(make_timestamps_df(spark, None))
        ).first()
    ) == {None}


def test_calendar_features_on_last_day_of_leap_year(spark):
    row = add_calendar_features(
        make_timestamps_df(spark, datetime(2024, 12, 31, 6, 0, 59))
    ).first()
    assert (
        row.day_of_year,
        row.week_of_year,
        row.is_weekend,
        row.season,
        row.minute_of_day,
    ) == (366, 1, 0, 1, 360)
    assert row.hour_sin == pytest.approx(1)


def test_obs_hour_ignores_session_time_zone_dst(spark):
    assert add_obs_hour(
        make_timestamps_df(spark, datetime(2024, 3, 10, 2, 30))
    ).first().obs_hour == datetime(2024, 3, 10, 2)


def test_interactions_are_skipped_when_input_columns_are_missing(spark):
    columns = set(
        add_weather_interactions(
            observations(spark, []).drop("wind_spd_a", "temp_a")
        ).columns
    )
    assert set(WEATHER_INTERACTIONS) - columns == {
        "wind_resultant",
        "gust_ratio",
        "temp_diff_surface",
        "dewpoint_spread",
    }


def test_clipping_and_blending_propagate_nulls(spark):
    df = create_small_df(spark, [(-1.0, None)], "a double, b double")
    sums = (weighted_sum({"a": 0.5, "b": 0.5}), weighted_sum({"a": 1.0, "b": 0.0}))
    assert tuple(df.select(clip_negative("a"), clip_negative("b"), *sums).first()) == (
        0.0,
        None,
        None,
        -1.0,
    )


def test_nearest_centroid_breaks_ties_by_lowest_cluster_number(spark):
    centroids = Centroids({7: (0.0, 0.0), 3: (2.0, 0.0)})
    df = create_small_df(
        spark, [(1.0, 0.0), (1.0, None)], "coord1 double, coord2 double"
    )
    tied_row, null_coord_row = (
        centroids.add_closeness(df).withColumn("nearest", centroids.nearest()).collect()
    )
    assert (
        tied_row.nearest.cluster_no,
        tied_row.cluster_3_ratio,
        tied_row.cluster_7_ratio,
    ) == (3, 0.25, 0.25)
    assert (null_coord_row.nearest, null_coord_row.cluster_3_ratio) == (None, None)
