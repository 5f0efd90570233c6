"""Parsing of raw CSV deliveries, whose files have varying columns and may contain malformed lines.

Spark's CSV reader applies one column order to all files and does not report why a line failed, so lines are read as
text and parsed against their own file's header with column expressions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_xor, col, count_if, min_by, xxhash64

from sunweave import storage
from sunweave.functions.clock import parse_local_time_sql
from sunweave.operators.lookup import Lookup
from sunweave.schema import (
    COORDINATES,
    CSV_COLUMN_NAMES,
    FILE_DIGEST,
    FILE_NAME,
    LINE_ID,
    OBSERVATION_TYPES,
    SITE,
    TARGET,
    TIME,
)
from sunweave.sources.file_order import FILE_PATH, number_records, with_file_metadata

LINE_TEXT = "line_text"
STATUS = "status"
STATUSES = ("ok", "missing_columns", "bad_shape", "bad_value")
REQUIRED_COLUMNS = (TIME, SITE, *COORDINATES)
TEXT_OPTIONS = {"recursiveFileLookup": True, "lineSep": "\n"}

_NULL_MARKERS_SQL = "'', 'NaN', 'nan', 'NA', 'null'"
_NUMBER_PATTERN = r"^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'"{_QUOTED_CONTENT_PATTERN}"[^,]*+|[^,"][^,]*+|'
_NUMERIC_COLUMNS = [
    name for name, dtype in OBSERVATION_TYPES.items() if dtype == "double"
]
_STRING_COLUMNS = [
    name for name, dtype in OBSERVATION_TYPES.items() if dtype == "string"
]


def nullify_missing_sql(text: str) -> str:
    """Return SQL that replaces missing-value markers in a string field with null."""
    return f"if({text} IN ({_NULL_MARKERS_SQL}), null, {text})"


def parse_number_sql(text: str) -> str:
    """Return SQL that parses a finite decimal number, or yields null, even for castable values like ``1d`` or ``inf``."""
    return f"if({text} RLIKE r'{_NUMBER_PATTERN}' AND abs(try_cast({text} AS double)) < double('inf'), double({text}), null)"


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the lines of all files under ``input_dir`` in the format :func:`parse_deliveries` expects."""
    return add_file_name_and_line_number(
        with_file_metadata(spark.read.text(input_dir, **TEXT_OPTIONS)), input_dir
    )


def add_file_name_and_line_number(text: DataFrame, input_dir: str) -> DataFrame:
    """Add the file name, relative to ``input_dir``, and the per-file line number to each line of a text scan."""
    decoded_path = f"url_decode(replace({FILE_PATH}, '+', '%2B'))"
    root = storage.absolute_path(text.sparkSession, input_dir)
    relative_path = f"substr(regexp_replace({decoded_path}, '^[^/]*:(//[^/]*)?', ''), {len(root.rstrip('/')) + 2})"
    return number_records(text, LINE_ID, per_file=True).selectExpr(
        LINE_ID,
        f"coalesce(nullif({relative_path}, ''), substring_index({decoded_path}, '/', -1)) AS {FILE_NAME}",
        rf"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS {LINE_TEXT}",
    )


def parse_deliveries(lines_df: DataFrame) -> DataFrame:
    """Parse each non-empty line after its file's header into a typed observation with ``status`` and ``file_digest``.

    ``lines_df`` has ``line_id``, ``file_name`` and ``line_text``; a file's lowest ``line_id`` is its header. The status
    is the first match among ``missing_columns`` (the header lacks time, site or a coordinate), ``bad_shape``
    (field count differs from the header, or an unclosed quote), ``bad_value`` (an unparseable time or number) and
    ``ok``. Only ``ok`` lines have parsed values, and only rejected lines keep their raw text. Unknown columns are
    ignored and missing columns are null.
    """
    data_lines_df = (
        _build_header_lookup(lines_df)
        .attach(lines_df)
        .filter(f"{LINE_ID} > _header_id AND {LINE_TEXT} != ''")
    )

    def extract_fields_sql(indices: str, cleanup_template: str) -> str:
        selected_fields = (
            f"transform({indices}, at -> {cleanup_template.format('get(_fields, at)')})"
        )
        return f"transform({selected_fields}, field -> {nullify_missing_sql('field')})"

    line_columns = (LINE_ID, FILE_NAME, FILE_DIGEST, LINE_TEXT)
    has_unclosed_quote = f"""contains({LINE_TEXT}, '"') AND NOT {LINE_TEXT} || ',' RLIKE r'^(?:(?:{_FIELD_PATTERN}),)*+\\z'"""
    raw_fields_df = data_lines_df.selectExpr(
        "*", f"{_split_sql(LINE_TEXT)} AS _fields"
    ).selectExpr(
        *line_columns,
        "_usable",
        f"size(_fields) != _width OR ({has_unclosed_quote}) AS _misshapen",
        f"{extract_fields_sql('_time_at', 'trim({})')}[0] AS _time_text",
        f"{extract_fields_sql('_numbers_at', 'trim({})')} AS _number_texts",
        f"{extract_fields_sql('_texts_at', '{}')} AS _texts",
    )
    validated_df = raw_fields_df.selectExpr(
        "*",
        f"{parse_local_time_sql('_time_text')} AS _time",
        f"transform(_number_texts, text -> {parse_number_sql('text')}) AS _numbers",
    ).selectExpr(
        "*",
        f"""CASE
              WHEN NOT _usable THEN 'missing_columns'
              WHEN _misshapen THEN 'bad_shape'
              WHEN _time IS NULL AND _time_text IS NOT NULL THEN 'bad_value'
              WHEN size(array_compact(_numbers)) < size(array_compact(_number_texts)) THEN 'bad_value'
              ELSE 'ok'
            END AS {STATUS}""",
    )
    value_exprs = {
        TIME: "_time",
        **{name: f"_numbers[{index}]" for index, name in enumerate(_NUMERIC_COLUMNS)},
        **{name: f"_texts[{index}]" for index, name in enumerate(_STRING_COLUMNS)},
    }
    return validated_df.selectExpr(
        LINE_ID,
        FILE_NAME,
        FILE_DIGEST,
        f"if({STATUS} = 'ok', null, {LINE_TEXT}) AS {LINE_TEXT}",
        STATUS,
        *(
            f"if({STATUS} = 'ok', {value_exprs[name]}, null) AS {name}"
            for name in OBSERVATION_TYPES
        ),
    )


def summarize_by_file(lines_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Return line counts by status and the time range and mean target of valid lines per file, including header-only files."""
    all_files_df = lines_df.select(FILE_NAME).distinct()
    return (
        parsed_df.select(FILE_NAME, STATUS, TIME, TARGET)
        .unionByName(all_files_df, allowMissingColumns=True)
        .groupBy(FILE_NAME)
        .agg(
            *(
                count_if(col(STATUS) == status).alias(f"n_{status}")
                for status in STATUSES
            ),
            F.min(TIME).alias("first_time"),
            F.max(TIME).alias("last_time"),
            avg(TARGET).alias(f"mean_{TARGET}"),
        )
    )


def _split_sql(line: str) -> str:
    stripped = f"""regexp_replace(field, r'^"({_QUOTED_CONTENT_PATTERN})"', '$1')"""
    unquoted = f"""if(startswith(field, '"'), replace({stripped}, '""', '"'), field)"""
    quote_aware_split = rf"transform(regexp_extract_all({line} || ',', r'\G({_FIELD_PATTERN}),', 1), field -> {unquoted})"
    return f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def _build_header_lookup(lines_df: DataFrame) -> Lookup:
    """Build a per-file lookup of each known column's index in the header, or -1 if the column is missing."""

    def column_indices_sql(columns) -> str:
        source_names = ", ".join(
            f"'{CSV_COLUMN_NAMES.get(name, name)}'" for name in columns
        )
        return f"transform(array({source_names}), name -> int(array_position(names, name)) - 1)"

    first_lines_df = lines_df.groupBy(FILE_NAME).agg(
        F.min(LINE_ID).alias("_header_id"),
        min_by(LINE_TEXT, LINE_ID).alias("header"),
        bit_xor(xxhash64(LINE_ID, LINE_TEXT)).alias(FILE_DIGEST),
    )
    headers_df = first_lines_df.selectExpr(
        "*", f"{_split_sql('header')} AS names"
    ).selectExpr(
        FILE_NAME,
        FILE_DIGEST,
        "_header_id",
        "size(names) AS _width",
        f"array_min({column_indices_sql(REQUIRED_COLUMNS)}) >= 0 AS _usable",
        f"{column_indices_sql([TIME])} AS _time_at",
        f"{column_indices_sql(_NUMERIC_COLUMNS)} AS _numbers_at",
        f"{column_indices_sql(_STRING_COLUMNS)} AS _texts_at",
    )
    return Lookup(headers_df, [FILE_NAME])
