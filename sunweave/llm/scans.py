"""Row numbering and prefix scans (running totals) over groups too large for a single task."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    greatest,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from sunweave.operators.lookup import Lookup

BLOCK_BITS = 18


class ScanAggregate(NamedTuple):
    """An aggregate function and a null-safe function that merges two of its partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = ScanAggregate(F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right))
XOR = ScanAggregate(
    bit_xor, lambda left, right: zeroifnull(left).bitwiseXOR(zeroifnull(right))
)
MAX = ScanAggregate(F.max, greatest)


def add_monotonic_id(df: DataFrame, output_col: str, *order: str) -> DataFrame:
    """Add an id that increases, with gaps, along ``order``. The sort key must be unique for deterministic retries."""
    return df.orderBy(*order).withColumn(output_col, monotonically_increasing_id())


def add_sort_positions(df: DataFrame, *order: str) -> DataFrame:
    """Add a monotonic id, ``place``, and a ``block`` id per fixed-size range of ids. Materialize the result."""
    return add_monotonic_id(df, "place", *order).withColumn(
        "block", shiftright("place", BLOCK_BITS)
    )


def add_prefix_totals(
    df: DataFrame,
    scan: ScanAggregate,
    values: Mapping[str, Column],
    *,
    block: str,
    order: Sequence[str | Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a column per entry in ``values``, aggregating it over the preceding rows of the same ``within`` group.

    Rows are sorted by ``block`` and then by ``order``. Each window holds either one block's rows or one row per block
    of a group, so no task needs a whole group. ``block`` and ``within`` must be non-null. ``df`` is read three times.
    """
    keys = [*within, block]
    preceding_blocks = (
        Window.partitionBy(*within)
        .orderBy(block)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_totals_df = df.groupBy(*keys).agg(
        *(scan.aggregate(value).alias(name) for name, value in values.items())
    )
    carry = struct(
        *(
            scan.aggregate(col(name)).over(preceding_blocks).alias(name)
            for name in values
        )
    )
    carry_df = block_totals_df.select(
        *keys, when(count("*").over(preceding_blocks) > 0, carry).alias("_carried")
    )
    # Blocks are few and large, so range partitioning balances them better than hash partitioning.
    local_scan_df = df.repartitionByRange(*keys).withColumns(
        {
            name: scan.aggregate(value).over(preceding_rows)
            for name, value in values.items()
        }
    )
    joined_df = Lookup(carry_df.filter("_carried IS NOT NULL"), keys).attach(
        local_scan_df, keys_repeat=False
    )
    totals = {name: scan.combine(col("_carried")[name], col(name)) for name in values}
    return joined_df.withColumns(totals).drop("_carried")
