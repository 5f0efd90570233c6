"""Exact forward fill and backfill for any gap length and group size.

The table is range-partitioned into balanced blocks (see :mod:`sunweave.operators.blocks`). For each column, a block
needs at most two outside rows: the nearest preceding and following rows with a non-null value. A narrow aggregation
finds these *donors*. They are replicated to the block during the single shuffle, ordinary window functions fill the
block, and the replicas are then dropped.

If only a few columns of a wide table contain nulls, complete rows shuffle only their sort keys and those columns.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_or,
    bool_and,
    col,
    collect_set,
    explode,
    expr,
    from_json,
    get,
    inline,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from sunweave.functions.values import (
    presence_bitmasks,
    transform_columns,
    explode_presence_bitmasks,
    bitmask_column_names,
)
from sunweave.operators.blocks import BLOCK, KEY, RangeBlocks, sort_key
from sunweave.operators.lookup import Lookup
from sunweave.schema import quote_identifier

Derivation = Callable[[DataFrame], DataFrame]

_SOURCE_BLOCK = "_home_block"
_KEY_HASH = "_key_digest"
_OTHER_COLUMNS = "_other_columns"
_BLOOM_WORDS_PER_BLOCK = 8
_SORT_POSITION = "_place"
# This many ids can be packed into 63 bits alongside a microsecond offset within a year.
_IDS_PER_RANGE = 2**18


@dataclass(frozen=True)
class FillRule:
    """The direction and scope of a fill over rows sorted by ``group`` and ``order``, with nulls last.

    A null is filled with the nearest non-null value of its group in the preferred direction. The fallback is the
    nearest value in the opposite direction, within the group or, with ``across_groups``, in any group. The sort
    columns must uniquely identify a row.
    """

    group: tuple[str, ...]
    order: tuple[str, ...]
    prefer_later: bool
    other_side: bool = True
    across_groups: bool = False


def identity(rows: DataFrame) -> DataFrame:
    """Return the input unchanged (the no-op derivation)."""
    return rows


def fill_gaps(
    rows: DataFrame,
    columns: Sequence[str],
    rule: FillRule,
    derive: Derivation = identity,
    position: str | None = None,
) -> DataFrame:
    """Fill nulls in each of ``columns`` independently according to ``rule``.

    ``derive`` can add row-level columns before filling. It runs after the shuffle, so only its inputs are shuffled.
    If ``position`` is given, a row number column of that name is added in sort order without another shuffle.
    """
    unfilled_df = derive(rows)
    if not columns:
        raise ValueError("there is no column to fill")
    blocks = RangeBlocks(
        rows, (*rule.group, *rule.order), width=len(unfilled_df.columns)
    )
    donors, fillable_columns = _find_donors(unfilled_df, columns, blocks)
    if not fillable_columns and not position:
        return unfilled_df
    if not position and 2 * len({*blocks.order, *fillable_columns}) < len(rows.columns):
        return _fill_column_subset(unfilled_df, fillable_columns, rule, blocks, donors)

    partitioned_df = derive(
        blocks.distribute(_replicate_donors(blocks.locate(rows), donors, blocks))
    )
    filled_df = _fill_blocks(partitioned_df, fillable_columns, rule, blocks)
    return (
        blocks.number(filled_df, {position: "true"}) if position else filled_df
    ).drop(BLOCK)


def _fill_column_subset(
    rows: DataFrame,
    columns: Sequence[str],
    rule: FillRule,
    blocks: RangeBlocks,
    donors: Lookup,
) -> DataFrame:
    """Fill ``columns``, shuffling the remaining non-key columns only for rows that have a null to fill."""
    required_columns = dict.fromkeys([*blocks.order, *columns])
    has_null = array_contains(
        array(*(isnull(quote_identifier(name)) for name in columns)), True
    )
    payload = struct(
        *(
            quote_identifier(name)
            for name in rows.columns
            if name not in required_columns
        )
    )
    narrow_df = rows.select(
        *map(quote_identifier, required_columns),
        when(has_null, payload).alias(_OTHER_COLUMNS),
    )
    partitioned_df = blocks.distribute(
        _replicate_donors(blocks.locate(narrow_df), donors, blocks)
    )
    filled_df = _fill_blocks(partitioned_df, columns, rule, blocks).filter(
        col(_OTHER_COLUMNS).isNotNull()
    )
    return rows.filter(~has_null).unionByName(
        filled_df.select(
            *map(quote_identifier, required_columns), f"{_OTHER_COLUMNS}.*"
        )
    )


def _find_donors(
    rows: DataFrame, columns: Sequence[str], blocks: RangeBlocks
) -> tuple[Lookup, list[str]]:
    """Return a lookup from donor key hash to the range of blocks that need it, and the columns that have donors.

    There are at most two donors per block and column. Columns with no nulls, or only nulls, have none.
    """
    patterns_df = _find_boundary_null_patterns(rows, columns, blocks)
    column_window = Window.partitionBy("column_no")
    endpoints_df = (
        explode_presence_bitmasks(patterns_df, columns)
        .groupBy("column_no", "has_value", BLOCK)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("is_complete", bool_and("has_value").over(column_window))
        .filter("has_value AND NOT is_complete")
    )
    previous_block = lag(BLOCK, 1, 0).over(column_window.orderBy(BLOCK))
    next_block = lead(BLOCK, 1, blocks.count - 1).over(column_window.orderBy(BLOCK))
    donor_ranges = array(
        struct(
            col("first").alias(KEY),
            previous_block.alias("low"),
            col(BLOCK).alias("high"),
        ),
        struct(
            col("last").alias(KEY), col(BLOCK).alias("low"), next_block.alias("high")
        ),
    )
    has_donor_exprs = [
        expr(f"bool_or(array_contains(_column_nos, {i})) AS lent_{i}")
        for i in range(len(columns))
    ]
    donors = Lookup(
        endpoints_df.select("column_no", donor_ranges.alias("loans"))
        .select("column_no", inline("loans"))
        .groupBy(xxhash64(KEY).alias(_KEY_HASH))
        .agg(
            F.min("low").alias("_low"),
            F.max("high").alias("_high"),
            collect_set("column_no").alias("_column_nos"),
        ),
        [_KEY_HASH],
        facts=has_donor_exprs,
    )
    return donors, [name for i, name in enumerate(columns) if donors.facts[f"lent_{i}"]]


def _find_boundary_null_patterns(
    rows: DataFrame, columns: Sequence[str], blocks: RangeBlocks
) -> DataFrame:
    """Return the first and last key per block and null pattern.

    A pattern is kept only if it holds some column's first non-null value, last non-null value or first null in the
    block. This leaves at most three rows per block and column, regardless of the number of distinct patterns.
    """
    mask_columns = bitmask_column_names(columns)
    keyed_df = blocks.locate(rows.select(*blocks.order, *presence_bitmasks(columns)))
    patterns_df = (
        _filter_series_endpoints(keyed_df, blocks.order, [*mask_columns, BLOCK])
        .groupBy(*mask_columns, BLOCK)
        .agg(F.min(KEY).alias("first"), F.max(KEY).alias("last"))
    )
    window_template = f"OVER (PARTITION BY {BLOCK} ORDER BY {{}} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    from_start = window_template.format("first")
    from_end = window_template.format("last DESC")
    new_bit_exprs = (
        f"{mask} & ~(bit_or({mask}) {from_start} & bit_or({mask}) {from_end}) | ~{mask} & bit_and({mask}) {from_start}"
        for mask in mask_columns
    )
    return patterns_df.withColumn("news", expr(" | ".join(new_bit_exprs))).filter(
        "news IS NULL OR news != 0"
    )


def _filter_series_endpoints(
    keyed_df: DataFrame, order: Sequence[str], group_columns: Sequence[str]
) -> DataFrame:
    """Keep only each group's candidate first and last keys, if ``order`` ends in a timestamp and an optional id.

    Taking the min of a composite key makes Spark sort a task's entire input, which spills on large files. Within one
    year and id range, the timestamp and id pack into a single number, whose min and max need only hash aggregation.
    """
    dtypes = dict(keyed_df.dtypes)
    n_trailing = 2 if dtypes[order[-1]] in ("int", "bigint") else 1
    leading_columns, (time_column, *id_columns) = (
        order[:-n_trailing],
        order[-n_trailing:],
    )
    if dtypes[time_column] != "timestamp_ntz":
        return keyed_df
    sort_sql = quote_identifier(time_column)
    bucket_exprs = []
    if id_columns:
        year_start = f"trunc(date({sort_sql}), 'year')"
        id_sql = f"nvl({quote_identifier(id_columns[0])}, 0L)"
        time_offset = f"{sort_sql} - cast({year_start} AS timestamp_ntz)"
        id_offset = f"pmod({id_sql}, {_IDS_PER_RANGE})"
        sort_sql = f"nvl({time_offset}, interval '0' second) * {_IDS_PER_RANGE} + interval '0.000001' second * {id_offset}"
        bucket_exprs = [expr(year_start), expr(f"{id_sql} - {id_offset}")]
    trailing_columns = [time_column, *id_columns]
    endpoints = (
        struct(
            *(
                agg_fn(quote_identifier(name), _SORT_POSITION).alias(name)
                for name in trailing_columns
            )
        )
        for agg_fn in (min_by, max_by)
    )
    return (
        keyed_df.withColumn(_SORT_POSITION, expr(sort_sql))
        .groupBy(
            *group_columns,
            *map(quote_identifier, leading_columns),
            *bucket_exprs,
            *(isnull(quote_identifier(name)) for name in trailing_columns),
        )
        .agg(array(*endpoints).alias("_ends"))
        .select(
            *group_columns, *map(quote_identifier, leading_columns), inline("_ends")
        )
        .withColumn(KEY, sort_key(order))
    )


def _replicate_donors(
    keyed_df: DataFrame, donors: Lookup, blocks: RangeBlocks
) -> DataFrame:
    """Replicate each donor to every block that needs it; all other rows stay in their source block.

    If the donor lookup is too large to broadcast, it is joined only with rows that pass a Bloom filter, which avoids
    shuffling the full table. A row whose hash collides with a donor's is also replicated, without affecting results.
    """
    rows = keyed_df.withColumnRenamed(BLOCK, _SOURCE_BLOCK).withColumn(
        _KEY_HASH, xxhash64(KEY)
    )
    replica_blocks = f"array_remove(sequence(_low, _high), {_SOURCE_BLOCK})"
    if donors.is_broadcast:
        target_blocks = f"if(_low IS NULL, array({_SOURCE_BLOCK}), array_append({replica_blocks}, {_SOURCE_BLOCK}))"
        replicated_df = donors.attach(rows).withColumn(
            BLOCK, explode(expr(target_blocks))
        )
    else:
        donor_df = donors.attach(
            rows.filter(_build_donor_bloom_filter(donors, blocks)),
            "inner",
            keys_repeat=False,
        )
        source_df = rows.withColumn(BLOCK, col(_SOURCE_BLOCK))
        replicated_df = source_df.unionByName(
            donor_df.withColumn(BLOCK, explode(expr(replica_blocks))),
            allowMissingColumns=True,
        )
    return replicated_df.drop(*donors.table.columns)


def _build_donor_bloom_filter(donors: Lookup, blocks: RangeBlocks) -> Column:
    """Build a Bloom filter predicate on donor key hashes. It adds about as much to the plan as the block boundaries."""
    n_words = _BLOOM_WORDS_PER_BLOCK * blocks.count
    word_index = expr(f"int(shiftrightunsigned({_KEY_HASH}, 18) % {n_words})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({_KEY_HASH}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    words = dict(donors.table.groupBy(word_index).agg(bit_or(bitmask)).collect())
    bitmap = from_json(
        lit(str([words.get(i, 0) for i in range(n_words)])), "array<bigint>"
    )
    return get(bitmap, word_index).bitwiseAND(bitmask) == bitmask


def _fill_blocks(
    partitioned_df: DataFrame,
    columns: Collection[str],
    rule: FillRule,
    blocks: RangeBlocks,
) -> DataFrame:
    """Fill each block with running windows, since Spark re-evaluates a current-row-to-end frame for every row."""
    preferred_window = blocks.window_sql(rule.group, reverse=rule.prefer_later)
    fill_template = (
        f"last({{0}}, true) OVER ({preferred_window} ROWS UNBOUNDED PRECEDING)"
    )
    if rule.other_side and not rule.across_groups:
        # With no value in the preferred direction, the window's first non-null is the nearest in the opposite one.
        full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        fill_template = f"coalesce({fill_template}, first({{0}}, true) OVER ({preferred_window} {full_frame}))"
    filled_df = transform_columns(partitioned_df, columns, fill_template)
    if rule.other_side and rule.across_groups:
        fallback_window = blocks.window_sql(reverse=not rule.prefer_later)
        filled_df = transform_columns(
            filled_df,
            columns,
            f"last({{0}}, true) OVER ({fallback_window} ROWS UNBOUNDED PRECEDING)",
        )
    return filled_df.filter(col(BLOCK) == col(_SOURCE_BLOCK)).drop(_SOURCE_BLOCK)
