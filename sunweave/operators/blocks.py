"""Range-partition an ordered table into blocks of roughly equal size and assign row numbers.

A window partitioned by site or cluster sends the whole group to one task, and an unpartitioned window sends the
whole table. Order-dependent operators therefore work on blocks: contiguous ranges of the sort order with boundaries
sampled from the keys. A boundary can fall anywhere, even within one site or hour, so large groups cause no skew.

The boundaries are embedded in the plan as literals. A row's block thus depends only on its key, and a task retried
after executor loss partitions its rows exactly as the first attempt did. The block count scales with the number of
rows and columns, which bounds the block size. As with a range partitioner, the plan holds one key per task.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_if,
    expr,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from sunweave.schema import quote_identifier
from sunweave.session import compute_task_count
from sunweave.storage import checkpoint

BLOCK = "_block"
KEY = "_key"

MIN_ROWS_PER_BLOCK = 10_000
MOST_ROWS_PER_BLOCK = 1_000_000
# Each sort and window in a task buffers the whole block at eight bytes per value; above this, wide rows would spill.
MOST_VALUES_PER_BLOCK = 20_000_000

_MAX_ROWS_FOR_TOP_K = 10_000
_STEPS_PER_PROJECTION = 3
_SAMPLED_KEYS_PER_BLOCK = 200
_SAMPLED_KEYS_PER_TASK = 1_000_000
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def sort_key(order: Sequence[str]) -> Column:
    """Build a struct key that sorts like the ``order`` columns, ascending with nulls last."""
    template = "if({0} IS NULL, true, null) AS absent_{1}, {0} AS value_{1}"
    fields = (
        template.format(quote_identifier(name), i) for i, name in enumerate(order)
    )
    return expr(f"struct({', '.join(fields)})")


def block_count(spark: SparkSession, n_rows: int) -> int:
    """Return a block count that uses all cores while keeping each block within its size bounds."""
    return compute_task_count(
        spark, n_rows, least_rows=MIN_ROWS_PER_BLOCK, most_rows=MOST_ROWS_PER_BLOCK
    )


class RangeBlocks:
    """A range partitioning of ``df`` by the ``order`` columns. Rows with equal sort keys share a block.

    ``width`` is the expected column count after partitioning, for callers that add columns later.
    """

    def __init__(
        self,
        df: DataFrame,
        order: Sequence[str],
        n_blocks: int | None = None,
        width: int | None = None,
    ):
        self.rows = df
        self.order = tuple(order)
        keys = df.select(sort_key(order).alias(KEY))
        width = width or len(df.columns)
        self._limits = (
            []
            if n_blocks == 1
            else _sample_block_boundaries(
                df.select(*map(quote_identifier, order)), n_blocks, width
            )
        )
        self._limits_type = ArrayType(keys.schema[KEY].dataType)
        self.count = len(self._limits) + 1

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the ``KEY`` and ``BLOCK`` columns, using a codegen-friendly binary search over the boundaries."""
        df = df.withColumns({KEY: sort_key(self.order), BLOCK: lit(0)})
        steps = [2**power for power in reversed(range(len(self._limits).bit_length()))]
        for step_batch in batched(steps, _STEPS_PER_PROJECTION):
            df = df.withColumn(
                BLOCK, col(BLOCK) + self._advance(2 * step_batch[0], 0, step_batch)
            )
        return df

    def _advance(self, span: int, offset: int, steps: Sequence[int]) -> Column:
        """Return a row's offset within its range of ``span`` blocks after binary search ``steps`` from ``offset``."""
        if not steps:
            return lit(offset)
        next_offset = offset + steps[0]
        # Each comparison embeds only the boundaries it can test, so every boundary appears in the plan once.
        boundaries = from_json(
            lit(f"[{','.join(self._limits[next_offset - 1 :: span])}]"),
            self._limits_type,
            _JSON_TIMESTAMP_OPTIONS,
        )
        in_upper_half = col(KEY) >= get(boundaries, expr(f"int({BLOCK} div {span})"))
        return when(
            in_upper_half, self._advance(span, next_offset, steps[1:])
        ).otherwise(self._advance(span, offset, steps[1:]))

    def distribute(self, keyed_df: DataFrame) -> DataFrame:
        """Repartition to one partition per block, so windows partitioned by ``BLOCK`` need no further shuffle."""
        return keyed_df.drop(KEY).repartitionById(self.count, BLOCK)

    def window_sql(self, within: Sequence[str] = (), reverse: bool = False) -> str:
        """Return an ordered SQL window spec partitioned by block and by the leading sort columns ``within``."""
        if tuple(within) != self.order[: len(within)]:
            raise ValueError(
                f"{list(within)} must be the leading columns of the order {list(self.order)}"
            )
        direction = "DESC NULLS FIRST" if reverse else "ASC NULLS LAST"
        ordering = ", ".join(
            f"{quote_identifier(name)} {direction}"
            for name in self.order[len(within) :]
        )
        return f"PARTITION BY {', '.join(map(quote_identifier, (BLOCK, *within)))} ORDER BY {ordering}"

    def number(
        self,
        partitioned_df: DataFrame,
        predicates: Mapping[str, str],
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Add a zero-based row number column per name in ``predicates``, counting rows that match its SQL predicate.

        A row's number is its index within the block plus its group's row count in all preceding blocks. Only the
        first group of a block can start in a preceding block, so each task receives at most one offset row.
        """
        running_window = f"OVER ({self.window_sql(within)} ROWS UNBOUNDED PRECEDING)"
        row_numbers = {
            name: expr(
                f"if({predicate}, count_if({predicate}) {running_window} - 1 + nvl(_offsets[{i}], 0), null)"
            )
            for i, (name, predicate) in enumerate(predicates.items())
        }
        return (
            self._with_offsets(partitioned_df, predicates, within)
            .withColumns(row_numbers)
            .drop("_offsets")
        )

    def _with_offsets(
        self,
        partitioned_df: DataFrame,
        predicates: Mapping[str, str],
        within: Sequence[str],
    ) -> DataFrame:
        if self.count == 1:
            return partitioned_df.withColumn(
                "_offsets", lit(None).cast("array<bigint>")
            )
        counts_df = (
            self.locate(self.rows)
            .groupBy(BLOCK, *within)
            .agg(
                *(
                    count_if(expr(predicate)).alias(name)
                    for name, predicate in predicates.items()
                )
            )
        )
        preceding_blocks = (
            Window.partitionBy(*within)
            .orderBy(BLOCK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        group_key = struct(BLOCK, *within)
        totals = array(*(F.sum(name).over(preceding_blocks) for name in predicates))
        offsets_df = counts_df.select(
            BLOCK, group_key.alias("_piece"), totals.alias("_offsets")
        ).filter("_offsets[0] IS NOT NULL")
        joined_df = partitioned_df.join(
            self.distribute(offsets_df).hint("shuffle_hash"), BLOCK, "left"
        )
        group_offsets = when(group_key == col("_piece"), col("_offsets"))
        return joined_df.select(
            *map(quote_identifier, partitioned_df.columns),
            group_offsets.alias("_offsets"),
        )


def _sample_block_boundaries(
    keys: DataFrame, n_blocks: int | None, width: int
) -> list[str]:
    """Return the lower bound of each block after the first as JSON, evenly spaced over a block-sorted key sample."""
    n_rows = keys.count()
    if not n_blocks:
        n_blocks = max(
            block_count(keys.sparkSession, n_rows),
            math.ceil(n_rows * width / MOST_VALUES_PER_BLOCK),
        )
    if n_blocks == 1:
        return []
    n_sampled = min(n_blocks * _SAMPLED_KEYS_PER_BLOCK, n_rows)
    sample_df = keys.sample(n_sampled / n_rows, seed=0)
    n_tasks = math.ceil(n_sampled / _SAMPLED_KEYS_PER_TASK)
    blocks = RangeBlocks(
        sample_df if n_tasks == 1 else checkpoint(sample_df), keys.columns, n_tasks
    )
    boundaries_df = (
        blocks.number(blocks.distribute(blocks.locate(blocks.rows)), {"_place": "true"})
        .filter(f"_place > 0 AND _place * {n_blocks} % {n_sampled} < {n_blocks}")
        .select("_place", to_json(sort_key(keys.columns), _JSON_TIMESTAMP_OPTIONS))
    )
    return [boundary for _, boundary in sorted(boundaries_df.collect())]


def take_top_n(df: DataFrame, order: Sequence[str], n_rows: int) -> DataFrame:
    """Return the first ``n_rows`` by ``order``. ``limit`` ends in a single task, so it is used only for small N."""
    if n_rows <= _MAX_ROWS_FOR_TOP_K:
        return df.orderBy(
            *(asc_nulls_last(quote_identifier(name)) for name in order)
        ).limit(n_rows)
    return (
        add_row_numbers(df, order, "_position")
        .filter(col("_position") < n_rows)
        .drop("_position")
    )


def add_row_numbers(
    df: DataFrame,
    order: Sequence[str],
    output_columns: str | Mapping[str, str],
    within: Sequence[str] = (),
    keys: DataFrame | None = None,
) -> DataFrame:
    """Add zero-based row numbers by ``order`` (nulls last) per ``within`` group, using one balanced shuffle.

    ``output_columns`` is a column name, or a mapping from names to SQL predicates that select the rows to number;
    other rows get null. ``keys`` is an optional cheaper DataFrame with the same rows, used to size the blocks.
    """
    blocks = RangeBlocks(df if keys is None else keys, (*within, *order))
    predicates = (
        {output_columns: "true"} if isinstance(output_columns, str) else output_columns
    )
    return blocks.number(blocks.distribute(blocks.locate(df)), predicates, within).drop(
        BLOCK
    )
