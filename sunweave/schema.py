"""Column names and declared types of the observation tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

ROW_ID = "row_id"
MESSAGE_ID = "msg_id"
SENT_AT = "sent_at"
LINE_ID = "line_id"
FILE_NAME = "file_name"
# Files delivered on different days may share a name, so the file key also includes a digest of the lines.
FILE_DIGEST = "file_digest"
FILE_KEY = (FILE_NAME, FILE_DIGEST)
LINE_KEY = (*FILE_KEY, LINE_ID)
SITE = "pv_id"
TIME = "obs_time"
HOUR = "obs_hour"
CLUSTER = "cluster_no"
TARGET = "nins"
# The raw sensor value of the target, kept alongside TARGET, whose nulls are filled within each cluster.
MEASURED_TARGET = "nins_measured"
LABEL = "label"
POSITION = "position"
MODEL_NAME = "model_name"
PREDICTION = "prediction"

COORDINATES = ("coord1", "coord2")
WEATHER = (
    "uv_idx",
    "humidity",
    "temp_a",
    "temp_b",
    "temp_max",
    "temp_min",
    "pressure",
    "ground_press",
    "real_feel_temp",
    "real_feel_temp_shade",
    "wind_spd_a",
    "wind_spd_b",
    "wind_gust_spd",
    "cloud_a",
    "cloud_b",
    "dew_point",
    "rel_hum",
    "precip_1h",
)
MEASUREMENTS = (*COORDINATES, *WEATHER)

OBSERVATION_TYPES = {
    TIME: "timestamp_ntz",
    SITE: "string",
    **dict.fromkeys(MEASUREMENTS, "double"),
    "obs_type": "string",
    "energy": "double",
    TARGET: "double",
}
LABELLED_TYPES = {ROW_ID: "bigint", **OBSERVATION_TYPES}
UNLABELLED_TYPES = {
    name: dtype
    for name, dtype in LABELLED_TYPES.items()
    if name not in ("energy", TARGET)
}
FEED_TYPES = {MESSAGE_ID: "bigint", SENT_AT: "timestamp_ntz", **OBSERVATION_TYPES}
MODEL_OUTPUT_TYPES = {ROW_ID: "bigint", MODEL_NAME: "string", PREDICTION: "double"}

# Maps canonical column names to the names used in the data loggers' CSV headers, where they differ.
CSV_COLUMN_NAMES = {TIME: "time", "obs_type": "type"}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def quote_identifier(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string for Spark's readers."""
    return ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in column_types.items()
    )


def require_columns(df: DataFrame, columns: Iterable[str], purpose: str) -> None:
    """Raise :class:`MissingColumnsError`, naming ``purpose`` and the missing columns, unless ``df`` has all ``columns``."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise MissingColumnsError(
            f"{purpose} needs the missing column(s) {', '.join(missing)}"
        )
