"""Exact and approximate medians of many columns at once."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sunweave.schema import quote_identifier
from sunweave.session import create_small_df

# Number of low-order bits of a 64-bit double ignored in each scan, which limits a scan to 2**20 bins.
_IGNORED_BITS = (44, 24, 4, 0)
_ROWS_PER_CHUNK = 100_000
_SKETCH_ACCURACY = 2_000


class Median(NamedTuple):
    """A column's non-null count, null count and median. The median is 0 if the column has no values."""

    n_values: int
    n_missing: int
    median: float


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, Median]:
    """Compute the exact median of each column in at most four scans (usually two), without shuffling the input rows.

    Spark's built-in exact median holds every distinct value of a column in one task. Instead, each scan here builds
    a histogram on the values' leading bits and finds the bin containing the median; the next scan refines that bin.
    """
    medians = dict.fromkeys(columns, Median(0, 0, 0.0))
    search_ranges = dict.fromkeys(columns, (-np.inf, np.inf))
    for ignored_bits in _IGNORED_BITS:
        if not search_ranges:
            break
        median_bins = _find_median_bins(
            _count_bins(df, search_ranges, ignored_bits)
        ).collect()
        search_ranges = {}
        for name, n_values, n_missing, n_bins, highest_low, lowest_high in median_bins:
            if n_bins == 1 and highest_low < lowest_high:
                search_ranges[name] = (highest_low, lowest_high)
            else:
                medians[name] = Median(
                    n_values,
                    n_missing,
                    highest_low / 2 + lowest_high / 2 if n_values else 0.0,
                )
    return medians


def compute_median_values(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the medians from :func:`compute_medians` without the counts."""
    return {name: stats.median for name, stats in compute_medians(df, columns).items()}


def compute_exact_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the result of :func:`compute_medians` as a DataFrame with one row per ``column_name``."""
    records = [(name, *stats) for name, stats in compute_medians(df, columns).items()]
    return create_small_df(
        df.sparkSession,
        records,
        "column_name string, n_values bigint, n_missing bigint, median double",
    )


def compute_approx_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_values`` and an approximate ``median`` per ``column_name`` in one scan, within 0.05% rank error."""
    summaries = (
        struct(
            lit(name).alias("column_name"),
            expr(f"count({quote_identifier(name)}) AS n_values"),
            expr(
                f"nvl(percentile_approx(double({quote_identifier(name)}), 0.5, {_SKETCH_ACCURACY}), 0) AS median"
            ),
        )
        for name in columns
    )
    return df.agg(F.array(*summaries).alias("columns")).select(inline("columns"))


def _count_bins(
    df: DataFrame, ranges: Mapping[str, tuple[float, float]], ignored_bits: int
) -> DataFrame:
    """Compute each task's partial count, minimum and maximum per column and bin. Nulls are counted in a null bin.

    Values outside a column's range are clipped to its bounds, which does not change the median.
    """
    rows_per_chunk = _ROWS_PER_CHUNK
    schema = StructType.fromDDL(
        "column_name string, bin bigint, n bigint, low double, high double"
    )
    arrow_schema = to_arrow_schema(schema)

    def build_histograms(chunk):
        tables = []
        for (name, (low, high)), column in zip(
            ranges.items(), pa.Table.from_batches(chunk).columns
        ):
            values = np.sort(np.clip(column.drop_null().to_numpy(), low, high) + 0.0)
            bits = values.view(np.int64)
            # Flip the non-sign bits of negative numbers so that the integers sort in the same order as the doubles.
            leading_bits = (
                np.where(bits < 0, bits ^ np.iinfo(np.int64).max, bits) >> ignored_bits
            )
            starts = np.flatnonzero(np.diff(leading_bits, prepend=leading_bits[:1] - 1))
            counts = np.diff(starts, append=len(values))
            bins = [
                leading_bits[starts],
                counts,
                values[starts],
                values[starts + counts - 1],
            ]
            tables.append(pa.table([pa.repeat(name, len(starts)), *bins], arrow_schema))
            tables.append(
                pa.Table.from_pylist(
                    [{"column_name": name, "n": column.null_count}], arrow_schema
                )
            )
        return pa.concat_tables(tables).combine_chunks().to_batches()

    def unpack_columns(batch):
        flat = batch[0].flatten()
        values, null_masks = (
            array.to_numpy(zero_copy_only=False).reshape(-1, len(ranges)).T
            for array in (flat, flat.is_null())
        )
        columns = [
            pa.array(data.copy(), mask=mask if mask.any() else None)
            for data, mask in zip(values, null_masks.copy())
        ]
        return pa.record_batch(columns, list(ranges))

    def count_partition_bins(batches):
        chunk = []
        for batch in batches:
            chunk.append(unpack_columns(batch))
            if sum(map(len, chunk)) >= rows_per_chunk:
                yield from build_histograms(chunk)
                chunk = []
        if chunk:
            yield from build_histograms(chunk)

    # Spark recomputes the size of every Arrow column after each row, so one array serializes faster than many columns.
    values = F.array(*(expr(f"double({quote_identifier(name)})") for name in ranges))
    return df.select(values.alias("values")).mapInArrow(count_partition_bins, schema)


def _find_median_bins(bin_counts: DataFrame) -> DataFrame:
    """Return each column's counts, and the number and bounds of the bins (one or two) holding its middle values."""
    column_window = Window.partitionBy("column_name")
    n_values = F.sum(when(col("bin").isNotNull(), col("n")).otherwise(0))
    median_bin_filter = "FILTER (WHERE bin IS NOT NULL AND total BETWEEN 2 * (up_to_here - n) AND 2 * up_to_here)"
    return (
        bin_counts.groupBy("column_name", "bin")
        .agg(
            F.sum("n").alias("n"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        .withColumns(
            {
                "up_to_here": n_values.over(column_window.orderBy("bin")),
                "total": n_values.over(column_window),
            }
        )
        .groupBy("column_name")
        .agg(
            n_values.alias("n_values"),
            (F.sum("n") - n_values).alias("n_missing"),
            expr(f"count(*) {median_bin_filter} AS n_bins"),
            expr(f"max(low) {median_bin_filter} AS highest_low"),
            expr(f"min(high) {median_bin_filter} AS lowest_high"),
        )
    )
