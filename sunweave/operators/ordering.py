"""Sorting of observations by site and time, or by original file order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from sunweave.operators.blocks import add_row_numbers
from sunweave.schema import ROW_ID, SITE, TIME


def get_site_sort_columns(rows: DataFrame) -> list[str]:
    """Return the sort columns present in ``rows``: site, time, and the row id as a tie-breaker."""
    return [name for name in (SITE, TIME, ROW_ID) if name in rows.columns]


def sort_by_site_and_time(rows: DataFrame) -> DataFrame:
    """Sort by site and time, with nulls last."""
    return rows.orderBy(*map(asc_nulls_last, get_site_sort_columns(rows)))


def sort_by_file_order(rows: DataFrame) -> DataFrame:
    """Restore the order in which the rows were read."""
    return rows.orderBy(ROW_ID)


def with_positions(rows: DataFrame) -> DataFrame:
    """Add ``sorted_position`` and ``file_position`` as consecutive, zero-based row numbers."""
    numbered_df = add_row_numbers(rows, get_site_sort_columns(rows), "sorted_position")
    return add_row_numbers(numbered_df, [ROW_ID], "file_position", keys=rows)
