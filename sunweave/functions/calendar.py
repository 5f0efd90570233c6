"""Time-of-day and time-of-year features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sunweave.schema import TIME

_MINUTE_OF_DAY = "(60 * hour({0}) + minute({0}))"
_DAY_ANGLE = f"2 * pi() * {_MINUTE_OF_DAY} / 1440"
_YEAR_ANGLE = "2 * pi() * dayofyear({0}) / 365.25D"

# SQL templates; {0} is the placeholder for the timestamp column.
CALENDAR_FEATURES = {
    "hour_sin": f"sin({_DAY_ANGLE})",
    "hour_cos": f"cos({_DAY_ANGLE})",
    "day_of_year": "dayofyear({0})",
    "day_sin": f"sin({_YEAR_ANGLE})",
    "day_cos": f"cos({_YEAR_ANGLE})",
    "week_of_year": "weekofyear({0})",
    "is_weekend": "tinyint(weekday({0}) >= 5)",
    "month": "tinyint(month({0}))",
    "season": "tinyint(quarter(add_months({0}, 1)))",
    "minute_of_day": f"smallint({_MINUTE_OF_DAY})",
}


def add_calendar_features(df: DataFrame, time_col: str = TIME) -> DataFrame:
    """Add calendar features based on local time. All features are null if the timestamp is null.

    Cyclical sine/cosine encoding keeps midnight close to 23:59 and January close to December. Weeks are ISO weeks,
    and seasons range from 1 (December to February) to 4.
    """
    return df.withColumns(
        {
            name: expr(template.format(time_col))
            for name, template in CALENDAR_FEATURES.items()
        }
    )
