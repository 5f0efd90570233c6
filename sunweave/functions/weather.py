"""Differences, ratios and flags derived from one observation's weather readings."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sunweave.schema import WEATHER

_WIND_SPEED_SQL = (
    "sqrt(nvl(wind_spd_a * wind_spd_a, 0) + nvl(wind_spd_b * wind_spd_b, 0))"
)

WEATHER_INTERACTIONS = {
    "temp_range": "temp_max - temp_min",
    "temp_diff_surface": "temp_a - temp_b",
    "pressure_gap": "pressure - ground_press",
    "feels_gap": "real_feel_temp - real_feel_temp_shade",
    "wind_resultant": _WIND_SPEED_SQL,
    "gust_ratio": f"wind_gust_spd / ({_WIND_SPEED_SQL} + 0.001D)",
    "cloud_cover_mean": "coalesce((cloud_a + cloud_b) / 2, cloud_a, cloud_b)",
    "dewpoint_spread": "temp_a - dew_point",
    "humidity_ratio": "try_divide(humidity, rel_hum)",
    "is_rainy": "tinyint(nvl(precip_1h > 0, false))",
}


def add_weather_interactions(rows: DataFrame) -> DataFrame:
    """Add weather interaction features. Features with missing input columns are skipped rather than imputed."""
    missing_cols = set(WEATHER) - set(rows.columns)
    return rows.withColumns(
        {
            name: expr(sql)
            for name, sql in WEATHER_INTERACTIONS.items()
            if missing_cols.isdisjoint(re.findall(r"\w+", sql))
        }
    )
