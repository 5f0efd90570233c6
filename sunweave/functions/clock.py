"""Timestamp helpers for the fleet's local time zone.

Observation times are wall-clock ``timestamp_ntz`` values. These helpers do not depend on the session time zone
(unlike ``date_trunc``), so results are identical on every cluster, including around daylight-saving transitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from sunweave.schema import HOUR, TIME, quote_identifier

# Korea Standard Time.
UTC_OFFSET_HOURS = 9

_UTC_OFFSET_INTERVAL = f"INTERVAL {UTC_OFFSET_HOURS} HOURS"
_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?([+-]([01]\d|2[0-3]):[0-5]\d)?\z"
)


def add_obs_hour(df: DataFrame) -> DataFrame:
    """Add ``obs_hour``, the observation time truncated to the hour."""
    hour_sql = (
        f"cast(date({TIME}) AS timestamp_ntz) + make_dt_interval(0, hour({TIME}))"
    )
    return df.withColumn(HOUR, expr(hour_sql))


def to_utc(time_col: str = TIME) -> Column:
    """Convert a local timestamp column to UTC wall-clock time."""
    return expr(f"{quote_identifier(time_col)} - {_UTC_OFFSET_INTERVAL}")


def instant_to_local_sql(instant: str) -> str:
    """Return SQL that converts a timezone-aware timestamp to local wall-clock time."""
    return f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros({instant}) * INTERVAL 1 MICROSECOND + {_UTC_OFFSET_INTERVAL}"


def parse_local_time_sql(text: str) -> str:
    """Return SQL that parses ``yyyy-MM-dd HH:mm:ss[.fraction][+HH:MM]`` to local time, or null if invalid."""
    return f"""
        CASE
          WHEN NOT {text} RLIKE r'{_TIMESTAMP_PATTERN}' THEN null
          WHEN substr({text}, -6, 1) IN ('+', '-')
            THEN try_cast(left({text}, length({text}) - 6) AS timestamp_ntz) + {_UTC_OFFSET_INTERVAL}
                 - try_cast(right({text}, 6) AS INTERVAL HOUR TO MINUTE)
          ELSE try_cast({text} AS timestamp_ntz)
        END"""
