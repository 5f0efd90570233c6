"""Feature engineering queries, from individual feature groups to the full feature matrices."""

from pyspark.sql import DataFrame, SparkSession

from sunweave.functions.calendar import CALENDAR_FEATURES, add_calendar_features
from sunweave.functions.solar import (
    FLEET_LATITUDE,
    FLEET_LONGITUDE,
    SOLAR_FEATURES,
    add_solar_features,
)
from sunweave.functions.weather import WEATHER_INTERACTIONS, add_weather_interactions
from sunweave.operators.alignment import add_label
from sunweave.plans.features import FeatureCache
from sunweave.queries import sql
from sunweave.queries.packing import (
    get_cluster_array_columns,
    pack_columns,
    union_datasets,
)
from sunweave.queries.tables import Tables
from sunweave.schema import LABEL, MEASUREMENTS, ROW_ID, TARGET, TIME, WEATHER

ROW_FEATURES = (*CALENDAR_FEATURES, *SOLAR_FEATURES, *WEATHER_INTERACTIONS)

_CALENDAR_EXPRS = """
    sin(2 * pi() * (60 * hour(obs_time) + minute(obs_time)) / 1440) AS hour_sin,
    cos(2 * pi() * (60 * hour(obs_time) + minute(obs_time)) / 1440) AS hour_cos,
    dayofyear(obs_time)::INT AS day_of_year,
    sin(2 * pi() * dayofyear(obs_time) / 365.25) AS day_sin, cos(2 * pi() * dayofyear(obs_time) / 365.25) AS day_cos,
    week(obs_time)::INT AS week_of_year, (isodow(obs_time) > 5)::TINYINT AS is_weekend,
    month(obs_time)::TINYINT AS month, [1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 1][month(obs_time)]::TINYINT AS season,
    (60 * hour(obs_time) + minute(obs_time))::SMALLINT AS minute_of_day"""

INTERACTIONS_SQL = """
    temp_max - temp_min AS temp_range, temp_a - temp_b AS temp_diff_surface, pressure - ground_press AS pressure_gap,
    real_feel_temp - real_feel_temp_shade AS feels_gap,
    sqrt(pow(coalesce(wind_spd_a, 0), 2) + pow(coalesce(wind_spd_b, 0), 2)) AS wind_resultant,
    wind_gust_spd / (wind_resultant + 0.001) AS gust_ratio, list_avg([cloud_a, cloud_b]) AS cloud_cover_mean,
    temp_a - dew_point AS dewpoint_spread, humidity / nullif(rel_hum, 0) AS humidity_ratio,
    (coalesce(precip_1h, 0) > 0)::TINYINT AS is_rainy"""


def row_features_sql(relation: str) -> str:
    """Build a subquery adding calendar, solar and weather features; solar position uses declination and hour angle."""
    return f"""(
        WITH given AS {relation},
        days AS (
            SELECT DISTINCT obs_time, trunc(epoch(obs_time) - epoch(TIMESTAMP '2000-01-01 21:00:00')) / 86400 AS d
            FROM given),
        orbit AS (
            SELECT *, radians(357.528 + 0.9856003 * d) AS m, radians(23.439 - 0.0000004 * d) AS tilt,
                   radians(280.460 + 0.9856474 * d + 1.915 * sin(m) + 0.020 * sin(2 * m)) AS lon
            FROM days),
        sky AS (
            SELECT obs_time, radians(36) AS lat, asin(sin(tilt) * sin(lon)) AS decl,
                   radians(280.46061837 + 360.98564736629 * d + 128) - atan2(cos(tilt) * sin(lon), cos(lon)) AS h
            FROM orbit),
        horizon AS (
            SELECT obs_time, degrees(asin(sin(lat) * sin(decl) + cos(lat) * cos(decl) * cos(h))) AS height,
                   180 + degrees(atan2(sin(h), cos(h) * sin(lat) - tan(decl) * cos(lat))) AS solar_azimuth
            FROM sky),
        sun AS (
            SELECT *, 1013.25 / 1010 * 283 / 285 * 1.02 / 60 / tan(radians(height + 10.3 / (height + 5.11))) AS lift,
                   if(height < -0.8333, 0, greatest(0, height + lift)) AS altitude
            FROM horizon)
        SELECT given.*, {_CALENDAR_EXPRS}, altitude AS solar_altitude, solar_azimuth, (altitude > 0)::TINYINT AS sun_up,
               altitude / 90 AS solar_altitude_norm, {INTERACTIONS_SQL}
        FROM given LEFT JOIN sun USING (obs_time))"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-of-day and time-of-year features for each labelled row."""
    return add_calendar_features(
        Tables(spark, data_dir).train.select(ROW_ID, TIME)
    ).drop(TIME)


CALENDAR_FEATURES_SQL = f"SELECT row_id, {_CALENDAR_EXPRS} FROM pv_train"


def solar_position_features(
    spark: SparkSession,
    data_dir: str,
    latitude: float = FLEET_LATITUDE,
    longitude: float = FLEET_LONGITUDE,
) -> DataFrame:
    """Compute solar altitude and azimuth for each labelled row, using one reference location for all sites."""
    return add_solar_features(
        Tables(spark, data_dir).train.select(ROW_ID, TIME), latitude, longitude
    )


SOLAR_POSITION_SQL = f"SELECT row_id, obs_time, {', '.join(SOLAR_FEATURES)} FROM {row_features_sql(sql.TRAIN)}"


def weather_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weather interaction features (differences, ratios and flags) for each labelled row."""
    return add_weather_interactions(Tables(spark, data_dir).train).select(
        ROW_ID, *WEATHER_INTERACTIONS
    )


WEATHER_INTERACTIONS_SQL = f"SELECT row_id, {INTERACTIONS_SQL} FROM {sql.TRAIN}"


def engineer_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled rows with calendar, solar and weather features, filling nulls in site and time order."""
    tables = Tables(spark, data_dir)
    cache = FeatureCache(spark, tables.output("features"))
    cache.build("observations", tables.source("pv_train"))
    return cache.table("observations").read()


ENGINEERED_FEATURES_SQL = "SELECT * FROM " + sql.filled_across_sites(
    row_features_sql(sql.TRAIN), [*MEASUREMENTS, *ROW_FEATURES]
)


def processed_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the split, cluster feature and feature engineering stages on raw data and return all cached datasets."""
    run = Tables(spark, data_dir).forecast_in_service("features").prepare()
    features_df = union_datasets(
        {dataset: run.cache.table(dataset).read() for dataset in run.datasets}
    )
    return pack_columns(
        features_df,
        {"weather": WEATHER, **get_cluster_array_columns(run.clusters.centroids())},
    )


def aligned_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the train, validation and test features to one schema, imputing nulls from training statistics only."""
    run = Tables(spark, data_dir).forecast_in_service("matrix").prepare()
    features_df = add_label(
        union_datasets({dataset: run.features_of(dataset) for dataset in run.datasets})
    )
    matrix_df = run.cache.layout().matrix(
        features_df, keep=["dataset", ROW_ID, TARGET, LABEL]
    )
    return pack_columns(
        matrix_df,
        {"weather": WEATHER, **get_cluster_array_columns(run.clusters.centroids())},
    )


_NUMERIC_FEATURES = [
    *MEASUREMENTS,
    *sql.MEAN_COLUMNS,
    *sql.RATIO_COLUMNS,
    *ROW_FEATURES,
]


def _processed_sql(dataset: str, relation: str, fillable_columns: list[str]) -> str:
    cluster_features_sql = sql.cluster_features(
        sql.clustered(relation), sql.clustered(sql.TRAIN_SPLIT), fillable_columns
    )
    engineered_sql = sql.filled_across_sites(
        row_features_sql(cluster_features_sql), _NUMERIC_FEATURES
    )
    return f"SELECT '{dataset}' AS dataset, * FROM {engineered_sql}"


_PROCESSED = f"""(
    {_processed_sql("train", sql.TRAIN_SPLIT, sql.FILLABLE_COLUMNS)} WHERE nins IS NOT NULL
    UNION ALL BY NAME {_processed_sql("val", sql.VAL_SPLIT, sql.FILLABLE_COLUMNS)}
    UNION ALL BY NAME {_processed_sql("test", sql.TEST, sql.TEST_FILLABLE_COLUMNS)})"""

PROCESSED_FEATURES_SQL = f"""
    SELECT dataset, row_id, obs_time, pv_id, coord1, coord2, [{", ".join(WEATHER)}] AS weather, obs_type, energy, nins,
           cluster_no, {sql.CLUSTER_ARRAYS}, {", ".join(ROW_FEATURES)}
    FROM {_PROCESSED}"""

FEATURE_MATRIX_SQL = f"""
    WITH processed AS MATERIALIZED {_PROCESSED},
    training AS (
        SELECT list_sort(list(DISTINCT cluster_no)) AS seen, {sql.format_each("median({0}::DOUBLE) AS {0}", _NUMERIC_FEATURES)}
        FROM processed WHERE dataset = 'train'),
    complete AS (
        SELECT dataset, row_id, nins, coalesce(list_position(seen, cluster_no) - 1, -1)::SMALLINT AS cluster_code,
               {sql.format_each("coalesce(processed.{0}::DOUBLE, training.{0}, 0) AS {0}", _NUMERIC_FEATURES)}
        FROM processed, training)
    SELECT dataset, row_id, nins, if(nins < 0, 0, nins) AS label, coord1, coord2, [{", ".join(WEATHER)}] AS weather,
           cluster_code, {sql.CLUSTER_ARRAYS}, {", ".join(ROW_FEATURES)}
    FROM complete"""
