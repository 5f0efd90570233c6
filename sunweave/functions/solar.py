"""Solar position features as column expressions.

Uses the low-precision algorithm from *The Astronomical Almanac* (Michalsky 1988), accurate to 0.01 degrees from 1950
to 2050. Atmospheric refraction uses Saemundsson's formula, as given by Meeus in *Astronomical Algorithms*.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sunweave.functions.clock import UTC_OFFSET_HOURS
from sunweave.functions.values import double_literal_sql
from sunweave.schema import TIME

SOLAR_FEATURES = ("solar_altitude", "solar_azimuth", "sun_up", "solar_altitude_norm")

# Geographic centre of the fleet, in degrees north and east.
FLEET_LATITUDE = 36.0
FLEET_LONGITUDE = 128.0

_PRESSURE_HPA = 1013.25
_TEMPERATURE_CELSIUS = 12.0


def add_solar_features(
    df: DataFrame,
    latitude: float = FLEET_LATITUDE,
    longitude: float = FLEET_LONGITUDE,
    time_col: str = TIME,
) -> DataFrame:
    """Add the apparent solar altitude (0 at night) and azimuth (clockwise from north) for a fixed location."""
    angle_exprs = _earth_angles_sql(time_col, longitude)
    position_exprs = _sun_vector_sql(latitude)
    for exprs in (angle_exprs, position_exprs, _solar_features_sql()):
        df = df.withColumns({name: expr(sql) for name, sql in exprs.items()})
    return df.drop(*angle_exprs, *position_exprs)


def _earth_angles_sql(time_col: str, longitude: float) -> dict[str, str]:
    """Return SQL for the sun's ecliptic longitude, the obliquity of the ecliptic and local sidereal time (radians)."""
    since_j2000 = f"{time_col} - INTERVAL {UTC_OFFSET_HOURS} HOURS - TIMESTAMP_NTZ '2000-01-01 12:00:00'"
    days = f"(bigint(cast({since_j2000} AS INTERVAL SECOND)) / 86400D)"
    anomaly = f"radians(357.528D + 0.9856003D * {days})"
    return {
        "_orbit": f"radians(280.460D + 0.9856474D * {days} + 1.915D * sin({anomaly}) + 0.020D * sin(2 * {anomaly}))",
        "_tilt": f"radians(23.439D - 0.0000004D * {days})",
        "_turn": f"radians(280.46061837D + 360.98564736629D * {days} + {double_literal_sql(longitude)})",
    }


def _sun_vector_sql(latitude: float) -> dict[str, str]:
    """Return SQL that converts the sun's equatorial unit vector to local altitude and azimuth."""
    x = "cos(_orbit)"
    y = "cos(_tilt) * sin(_orbit)"
    z = "sin(_tilt) * sin(_orbit)"
    east = f"({y} * cos(_turn) - {x} * sin(_turn))"
    meridian = f"({x} * cos(_turn) + {y} * sin(_turn))"
    sin_lat = double_literal_sql(math.sin(math.radians(latitude)))
    cos_lat = double_literal_sql(math.cos(math.radians(latitude)))
    north = f"({z} * {cos_lat} - {meridian} * {sin_lat})"
    up = f"({z} * {sin_lat} + {meridian} * {cos_lat})"
    return {
        "_height": f"degrees(atan2({up}, sqrt(abs(1 - {up} * {up}))))",
        "_bearing": f"(degrees(atan2({east}, {north})) + 360) % 360",
    }


def _solar_features_sql() -> dict[str, str]:
    air_density = double_literal_sql(
        _PRESSURE_HPA / 1010 * 283 / (273 + _TEMPERATURE_CELSIUS)
    )
    apparent_altitude = f"_height + {air_density} * 1.02D / 60 / tan(radians(_height + 10.3D / (_height + 5.11D)))"
    altitude = f"CASE WHEN _height < -0.8333D THEN 0D WHEN _height IS NOT NULL THEN greatest({apparent_altitude}, 0D) END"
    return dict(
        zip(
            SOLAR_FEATURES,
            (altitude, "_bearing", f"tinyint({altitude} > 0)", f"{altitude} / 90"),
        )
    )
