"""Feature engineering: derive model features from observations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sunweave.functions.calendar import CALENDAR_FEATURES, add_calendar_features
from sunweave.functions.solar import (
    FLEET_LATITUDE,
    FLEET_LONGITUDE,
    SOLAR_FEATURES,
    add_solar_features,
)
from sunweave.functions.values import numeric_columns
from sunweave.functions.weather import add_weather_interactions
from sunweave.operators.fills import fill_across_sites, fill_within_site
from sunweave.schema import (
    CLUSTER,
    LABEL,
    LINE_ID,
    MEASURED_TARGET,
    MESSAGE_ID,
    POSITION,
    ROW_ID,
    SITE,
    TARGET,
    TIME,
    quote_identifier,
    require_columns,
)

# Numeric columns that identify a row or leak the target (a site's energy output tracks its irradiance).
NON_FEATURE_COLUMNS = (
    ROW_ID,
    MESSAGE_ID,
    LINE_ID,
    POSITION,
    "fold",
    "energy",
    TARGET,
    MEASURED_TARGET,
    LABEL,
)

_FILLED_TIME = "_filled_time"
_FILL_FUNCTIONS = {"fleet": fill_across_sites, "site": fill_within_site}
FILL_SCOPES = tuple(_FILL_FUNCTIONS)


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return the numeric columns in schema order, excluding identifiers and columns that leak the target."""
    return [name for name in numeric_columns(df) if name not in NON_FEATURE_COLUMNS]


def add_row_features(
    df: DataFrame, latitude: float = FLEET_LATITUDE, longitude: float = FLEET_LONGITUDE
) -> DataFrame:
    """Add the calendar, solar and weather features, which depend only on the current row."""
    require_columns(df, [TIME], "feature engineering")
    return add_weather_interactions(
        add_solar_features(add_calendar_features(df), latitude, longitude)
    )


def engineer_features(
    df: DataFrame,
    latitude: float = FLEET_LATITUDE,
    longitude: float = FLEET_LONGITUDE,
    fill_scope: str = "fleet",
) -> DataFrame:
    """Add the row-level features, then fill nulls in every numeric feature in site and time order.

    Derived features are filled like measured ones, not recomputed from filled inputs. With ``fill_scope="site"``,
    values never propagate across sites. Filling is skipped if there is no site id column.
    """
    if SITE not in df.columns:
        return add_row_features(df, latitude, longitude)
    require_columns(df, [TIME], "feature engineering")
    weather_df = add_weather_interactions(df)
    interaction_columns = weather_df.columns[len(df.columns) :]
    # Calendar and solar features are null exactly when the timestamp is, so filling a copy of it fills them all.
    fill_columns = [
        *(name for name in get_feature_columns(weather_df) if name != CLUSTER),
        _FILLED_TIME,
    ]
    filled_df = _FILL_FUNCTIONS[fill_scope](
        df.withColumn(_FILLED_TIME, col(TIME)), fill_columns, add_weather_interactions
    )
    features_df = add_solar_features(
        add_calendar_features(filled_df, _FILLED_TIME),
        latitude,
        longitude,
        _FILLED_TIME,
    )
    output_columns = dict.fromkeys(
        [*df.columns, *CALENDAR_FEATURES, *SOLAR_FEATURES, *interaction_columns]
    )
    return features_df.selectExpr(*map(quote_identifier, output_columns))
