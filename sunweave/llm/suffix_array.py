"""Generalized suffix array and longest common prefix (LCP) array construction by prefix doubling.

The input has one row per symbol: ``position`` (unique, and consecutive within a sequence), ``symbol`` (long),
``remaining`` (symbols from this position to the end of the sequence) and ``length`` (of the whole sequence).

Each suffix accumulates a ``ranks`` array: its first symbol, then the rank of its first 2, 4, 8, ... symbols, until the
prefix covers the whole suffix. These arrays sort in the same order as the suffixes. Ranks are assigned to distinct
pairs and joined back with hot keys salted, so even a prefix shared by a third of all suffixes is sorted as one row and
causes no skew. Fully ranked sequences are excluded from later iterations, so the cost is O(n log n) per sequence of
length n, and one long sequence adds no work for the others.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    element_at,
    expr,
    lead,
    least,
    lit,
    struct,
    when,
    zip_with,
)

from sunweave.llm.scans import (
    MAX,
    add_monotonic_id,
    add_prefix_totals,
    add_sort_positions,
)
from sunweave.operators.lookup import Lookup
from sunweave.storage import Workspace


def build_suffix_array(symbols_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each suffix's ``position``, sort position (``place``) and ``lcp`` length with the preceding suffix.

    ``place`` increases with gaps; ``block`` groups a bounded number of consecutive values. Ties between equal suffixes
    are broken by position.
    """
    ranked_df = _rank_by_prefix_doubling(symbols_df, workspace)
    sorted_df = workspace.store(add_sort_positions(ranked_df, "ranks", "position"))
    previous_suffix = {"before": struct("place", "position", "remaining", "ranks")}
    adjacent_pairs_df = add_prefix_totals(
        sorted_df, MAX, previous_suffix, block="block", order=["place"]
    ).select(
        "place",
        "block",
        "position",
        col("before.position").alias("other_position"),
        least("remaining", "before.remaining").alias("most"),
        lit(0).alias("lcp"),
        "ranks",
        col("before.ranks").alias("other_ranks"),
    )
    return _compute_lcp(
        adjacent_pairs_df, sorted_df.select("position", "ranks"), workspace
    )


def _rank_by_prefix_doubling(symbols_df: DataFrame, workspace: Workspace) -> DataFrame:
    (max_length,) = symbols_df.agg(F.max("length")).first()
    sequence_window = Window.partitionBy(col("position") + col("remaining")).orderBy(
        "position"
    )
    columns = ["position", "remaining", "length"]
    suffixes_df = symbols_df.select(*columns, array("symbol").alias("ranks"))
    completed_dfs, prefix_len = [], 1
    while prefix_len < (max_length or 0):
        paired_df = workspace.store(
            suffixes_df.withColumn(
                "second_half", lead("ranks", prefix_len).over(sequence_window)
            )
        )
        completed_dfs.append(
            paired_df.filter(col("length") <= prefix_len).drop("second_half")
        )
        short_df = paired_df.filter(
            (col("length") > prefix_len) & (col("remaining") <= prefix_len)
        ).drop("second_half")
        active_df = paired_df.filter(col("remaining") > prefix_len).withColumn(
            "first_half", element_at("ranks", -1)
        )
        join_keys = ["first_half", "second_half"]
        rank_lookup = Lookup(
            add_monotonic_id(
                active_df.select(*join_keys).distinct(), "rank", *join_keys
            ),
            join_keys,
        )
        extended_ranks = array_append("ranks", col("rank")).alias("ranks")
        extended_df = rank_lookup.attach(active_df, "inner").select(
            *columns, extended_ranks
        )
        suffixes_df = extended_df.unionByName(short_df)
        prefix_len = 2 * prefix_len
    return reduce(DataFrame.unionByName, completed_dfs, suffixes_df).drop("length")


def _compute_lcp(
    pairs_df: DataFrame, ranks_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Compute ``lcp`` by repeatedly skipping the longest prefix with matching ranks; each step resolves one bit."""
    resolved_dfs = []
    while True:
        bounds_df = workspace.store(_narrow_lcp_bounds(pairs_df))
        resolved_dfs.append(
            bounds_df.filter("lcp = most").select("place", "block", "position", "lcp")
        )
        unresolved_df = bounds_df.filter("lcp < most")
        if unresolved_df.isEmpty():
            return reduce(DataFrame.unionByName, resolved_dfs)
        pairs_df = unresolved_df
        for position_col, ranks_col in (
            ("position", "ranks"),
            ("other_position", "other_ranks"),
        ):
            pairs_df = pairs_df.withColumn("at", col(position_col) + col("lcp")).join(
                ranks_df.toDF("at", ranks_col), "at"
            )


def _narrow_lcp_bounds(pairs_df: DataFrame) -> DataFrame:
    """Tighten the lower (``lcp``) and upper (``most``) LCP bounds by comparing the ranks at offset ``lcp``."""
    rank_matches = zip_with(
        "ranks", "other_ranks", lambda left, right: left.eqNullSafe(right)
    )
    first_mismatch = coalesce(array_position(rank_matches, False), lit(1)).cast("int")
    return pairs_df.withColumn("differs_at", first_mismatch).select(
        "place",
        "block",
        "position",
        "other_position",
        _advance_lcp(expr("shiftright(shiftleft(1, differs_at - 1), 1)")).alias("lcp"),
        _advance_lcp(expr("shiftleft(1, differs_at - 1) - 1")).alias("most"),
    )


def _advance_lcp(n_symbols: Column) -> Column:
    return when(col("differs_at") == 0, col("most")).otherwise(
        least("most", col("lcp") + n_symbols)
    )
