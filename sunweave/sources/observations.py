"""Readers that load observations from Parquet or CSV into the declared schema."""

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sunweave import storage
from sunweave.functions.clock import instant_to_local_sql, parse_local_time_sql
from sunweave.functions.values import nan_to_null
from sunweave.operators.blocks import take_top_n, add_row_numbers
from sunweave.schema import (
    CSV_COLUMN_NAMES,
    FEED_TYPES,
    LABELLED_TYPES,
    LINE_KEY,
    ROW_ID,
    quote_identifier,
)
from sunweave.sources.csv_files import is_exported_csv, read_csv
from sunweave.sources.deliveries import parse_number_sql, nullify_missing_sql
from sunweave.sources.file_order import FILE_PATH, number_records, with_file_metadata
from sunweave.sources.stored import AppendTable
from sunweave.sources.versions import compute_input_fingerprint, resolve_data_path

_DECLARED_TYPES = {**LABELLED_TYPES, **FEED_TYPES}
_SOURCE_TO_CANONICAL_NAMES = {
    source_name: canonical_name
    for canonical_name, source_name in CSV_COLUMN_NAMES.items()
}
_EXTERNAL_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "enforceSchema": False,
    "mode": "FAILFAST",
}
_VIEW_FILE = "_view.json"


@dataclass(frozen=True)
class ObservationSource:
    """A lazily read job input of stored observations, identified by a content fingerprint.

    If ``workspace`` is set, parsed rows are materialized there and are only readable for its lifetime.
    """

    spark: SparkSession
    path: str
    first_rows: int | None = None
    workspace: storage.Workspace | None = field(default=None, compare=False)

    @cached_property
    def rows(self) -> DataFrame:
        """See :func:`read_observations`. CSV and ingested inputs are materialized, as jobs scan them several times."""
        df = read_observations(self.spark, self.path, self.first_rows)
        data_path = resolve_data_path(self.spark, str(self.path))
        should_materialize = (
            _is_csv_path(self.spark, data_path)
            or AppendTable(self.spark, data_path).newest()
        )
        if not should_materialize:
            return df
        return (
            self.workspace.store(df, compact=True)
            if self.workspace
            else storage.materialize(df, "input")
        )

    @cached_property
    def tag(self) -> str:
        """A fingerprint of the input data, used as a cache key for derived outputs."""
        return f"{compute_input_fingerprint(self.spark, self.path)}_{self.first_rows}"

    def write_view(self, condition: str, path: str) -> None:
        """Write a view definition to ``path`` that filters this source by a SQL condition without copying data."""
        view = {
            "path": str(self.path),
            "first_rows": self.first_rows,
            "condition": condition,
        }
        storage.write_json(self.spark, f"{path}/{_VIEW_FILE}", view)


@dataclass(frozen=True)
class SubmissionTemplate:
    """The sample submission: its ``rows``, which always have a ``row_id``, and its original ``columns``."""

    rows: DataFrame
    columns: list[str]


def read_submission_template(spark: SparkSession, path: str) -> SubmissionTemplate:
    """Read a sample submission as is. If ``row_id`` is missing, it is assigned in file order, as for the test file."""
    raw_df = (
        spark.read.csv(path, **_EXTERNAL_CSV_OPTIONS)
        if _is_csv_path(spark, path)
        else spark.read.parquet(path)
    )
    return SubmissionTemplate(
        _with_row_id(raw_df).withColumn(ROW_ID, col(ROW_ID).cast("bigint")),
        raw_df.columns,
    )


def read_observations(
    spark: SparkSession, path: str, limit: int | None = None
) -> DataFrame:
    """Read a Parquet or CSV file or directory, a job's current output, or the table of ingested deliveries.

    Known columns get their declared names and types, timestamps are converted to local time and NaN becomes null. Data
    without ``row_id`` is numbered in file order. ``limit`` keeps only the first rows by ``row_id``, for trial runs.
    """
    data_path = resolve_data_path(spark, str(path))
    if storage.exists(spark, f"{data_path}/{_VIEW_FILE}"):
        view = storage.read_json(spark, f"{data_path}/{_VIEW_FILE}")
        df = ObservationSource(spark, view["path"], view["first_rows"]).rows.filter(
            view["condition"]
        )
    elif (ingested_table := AppendTable(spark, data_path)).newest():
        df = add_row_numbers(ingested_table.read(), LINE_KEY, ROW_ID).select(
            *LABELLED_TYPES
        )
    elif is_exported_csv(spark, data_path):
        df = conform_to_schema(_with_row_id(read_csv(spark, data_path)))
    elif _is_csv_path(spark, data_path):
        df = conform_to_schema(_read_external_csv(spark, data_path))
    else:
        df = conform_to_schema(_with_row_id(spark.read.parquet(data_path)))
    return df if limit is None else take_top_n(df, [ROW_ID], limit)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read stored live feed messages as a batch DataFrame."""
    return conform_to_schema(spark.read.parquet(path))


def conform_to_schema(df: DataFrame) -> DataFrame:
    """Rename and cast the known columns of a batch or stream to the declared schema, and replace NaN with null."""
    select_exprs = []
    for name, dtype in df.dtypes:
        canonical_name = _SOURCE_TO_CANONICAL_NAMES.get(name, name)
        declared_type = _DECLARED_TYPES.get(canonical_name, dtype)
        if declared_type == dtype:
            expr = quote_identifier(name)
        elif declared_type == "timestamp_ntz" and dtype == "timestamp":
            expr = instant_to_local_sql(quote_identifier(name))
        elif dtype == "string":
            expr = _strict_cast_sql(name, declared_type)
        else:
            expr = f"cast({quote_identifier(name)} AS {declared_type})"
        select_exprs.append(
            expr
            if expr == quote_identifier(canonical_name)
            else f"{expr} AS {quote_identifier(canonical_name)}"
        )
    is_unchanged = select_exprs == list(map(quote_identifier, df.columns))
    return nan_to_null(df if is_unchanged else df.selectExpr(*select_exprs))


def _is_csv_path(spark: SparkSession, path: str) -> bool:
    return ".csv" in path.rstrip("/").rpartition("/")[2].lower() or bool(
        storage.list_names(spark, path, "*.csv*")
    )


def _with_row_id(df: DataFrame) -> DataFrame:
    if ROW_ID in df.columns:
        return df
    return (
        number_records(with_file_metadata(df), ROW_ID)
        .drop(FILE_PATH)
        .select(ROW_ID, *map(quote_identifier, df.columns))
    )


def _read_external_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read and cast CSV files that share a header. An undeclared column is inferred as double if all its values are numeric."""
    raw_df = _with_row_id(spark.read.csv(path, **_EXTERNAL_CSV_OPTIONS))
    column_types = {
        name: _DECLARED_TYPES.get(_SOURCE_TO_CANONICAL_NAMES.get(name, name))
        for name, dtype in raw_df.dtypes
        if dtype == "string"
    }
    undeclared_columns = [name for name, dtype in column_types.items() if dtype is None]
    if undeclared_columns:
        cleaned_exprs = (
            nullify_missing_sql(f"trim({quote_identifier(name)})")
            for name in undeclared_columns
        )
        numeric_flags = raw_df.selectExpr(
            *(
                f"count({expr}) = count({parse_number_sql(expr)})"
                for expr in cleaned_exprs
            )
        ).first()
        column_types.update(
            {
                name: "double" if is_numeric else "string"
                for name, is_numeric in zip(undeclared_columns, numeric_flags)
            }
        )
    return raw_df.selectExpr(
        *(
            (
                f"{_strict_cast_sql(name, column_types[name])} AS {quote_identifier(name)}"
                if name in column_types
                else name
            )
            for name in raw_df.columns
        )
    )


def _strict_cast_sql(name: str, dtype: str) -> str:
    """Return SQL that casts a string column to ``dtype`` and fails the job on a value that is neither valid nor missing."""
    if dtype == "string":
        return nullify_missing_sql(quote_identifier(name))
    trimmed = f"trim({quote_identifier(name)})"
    parsers = {"double": parse_number_sql, "timestamp_ntz": parse_local_time_sql}
    parsed = (
        parsers[dtype](trimmed)
        if dtype in parsers
        else f"try_cast({trimmed} AS {dtype})"
    )
    error_expr = f"raise_error('not a valid {dtype}: ' || {trimmed})"
    return f"if({nullify_missing_sql(trimmed)} IS NULL, null, coalesce({parsed}, {error_expr}))"
