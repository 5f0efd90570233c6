"""Helpers for null handling, clipping and other numeric column operations."""

from collections.abc import Collection, Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import NumericType

from sunweave.schema import quote_identifier

_BITS_PER_WORD = 60


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(quote_identifier(value)) if isinstance(value, str) else value


def double_literal_sql(number: float) -> str:
    """Return a SQL double literal that represents ``number`` without loss of precision."""
    return f"double('{float(number)!r}')"


def transform_columns(
    df: DataFrame, columns: Collection[str], template: str
) -> DataFrame:
    """Apply a SQL template to each of ``columns``, preserving column order. ``{0}`` is the column placeholder."""
    return df.selectExpr(
        *(
            (
                f"{template} AS {{0}}".format(quote_identifier(name))
                if name in columns
                else quote_identifier(name)
            )
            for name in df.columns
        )
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns, since Spark aggregates do not treat NaN as missing."""
    float_cols = {name for name, dtype in df.dtypes if dtype in ("double", "float")}
    return transform_columns(df, float_cols, "nanvl({0}, null)")


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of all numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def clip_negative(value: Column | str) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return when(value < 0, 0.0).otherwise(value)


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of columns, or null if any column with a non-zero weight is null."""
    return expr(
        " + ".join(
            f"{double_literal_sql(weight)} * {quote_identifier(name)}"
            for name, weight in weights.items()
            if weight
        )
    )


def presence_bitmasks(columns: Sequence[str]) -> list[Column]:
    """Return integer bitmasks with one bit per column, set where the value is not null.

    There are few distinct null patterns, so grouping by the bitmasks first lets one aggregation cover all columns.
    """
    bits = [
        f"if({quote_identifier(name)} IS NULL, 0L, {1 << i % _BITS_PER_WORD}L)"
        for i, name in enumerate(columns)
    ]
    masks = (expr(" | ".join(chunk)) for chunk in batched(bits, _BITS_PER_WORD))
    return [
        mask.alias(name) for mask, name in zip(masks, bitmask_column_names(columns))
    ]


def bitmask_column_names(columns: Sequence[str]) -> list[str]:
    """Return the names of the columns produced by :func:`presence_bitmasks`."""
    return [f"_present_{start}" for start in range(0, len(columns), _BITS_PER_WORD)]


def explode_presence_bitmasks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode rows with :func:`presence_bitmasks` into one row per column, adding ``column_no`` and ``has_value``."""
    mask_sql = f"array({', '.join(bitmask_column_names(columns))})[int(column_no div {_BITS_PER_WORD})]"
    return df.selectExpr(
        "*", f"explode(sequence(0, {len(columns) - 1})) AS column_no"
    ).selectExpr(
        "*", f"getbit({mask_sql}, column_no % {_BITS_PER_WORD}) = 1 AS has_value"
    )
