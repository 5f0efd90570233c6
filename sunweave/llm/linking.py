"""Find connected components under a pairwise predicate within groups, without materialising the candidate pairs.

Each group is hash-partitioned into *cells* of bounded size. A task compares the members of a cell, skips pairs that it
has already connected, and emits a spanning forest, which has fewer edges than members. Most groups need only this pass.

If a group spans several cells, its most central member is replicated to each of them, which connects a large cluster of
near-duplicates in linear time. Pairs within the group's largest component then need no comparison. All remaining pairs
are compared in *tiles* of two cells. As a result, no pair is missed, no task holds more than two cells at a time, and
the cost is quadratic only for members that remain unconnected.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from sunweave.llm.components import connected_components, relabel
from sunweave.operators.lookup import Lookup
from sunweave.storage import Workspace

# Takes a member's row index and an array of candidate row indices, and returns which candidates match that member.
PairPredicate = Callable[[int, np.ndarray], np.ndarray]

_TILE_KEYS = ("group", "first_cell", "second_cell")


def find_components_within_groups(
    members: DataFrame,
    nodes: DataFrame,
    make_predicate: Callable[[pa.RecordBatch], PairPredicate],
    workspace: Workspace,
) -> DataFrame:
    """Return ``node`` and ``component`` for every node that matches another member of one of its groups.

    ``members`` has the columns ``group`` and ``node`` (longs), ``load`` (the fraction of a cell's capacity that the
    node uses) and ``centrality`` (which only affects performance). ``nodes`` has, for each ``node``, the columns that
    ``make_predicate`` needs to build the pairwise predicate for the rows of a tile.
    """
    large_groups = (
        members.groupBy("group")
        .agg(
            _cell_count(F.sum("load")).alias("n_cells"),
            F.max(struct("centrality", "node"))["node"].alias("centre"),
        )
        .filter("n_cells > 1")
    )
    large_lookup = Lookup(large_groups, ["group"])
    n_cells = coalesce("n_cells", lit(1))
    cells = when(col("node") == col("centre"), _index_range(n_cells)).otherwise(
        array(_assign_cell(n_cells))
    )
    single_cell_tiles = (
        large_lookup.attach(members)
        .select(
            "group", "node", col("node").alias("label"), explode(cells).alias("cell")
        )
        .withColumns({"first_cell": col("cell"), "second_cell": col("cell")})
    )
    components = connected_components(
        _compute_tile_edges(single_cell_tiles, nodes, make_predicate), workspace
    )
    if large_lookup.is_empty:
        return components

    labelled = relabel(
        large_lookup.attach(members, "left_semi").withColumn("label", col("node")),
        "label",
        components,
    )
    remaining_edges = _compute_tile_edges(
        _build_pending_tiles(workspace.store(labelled)), nodes, make_predicate
    )
    return connected_components(remaining_edges.union(components), workspace)


def _cell_count(load: Column) -> Column:
    return ceil(load).cast("int")


def _assign_cell(n_cells: Column) -> Column:
    return pmod(F.hash("group", "node"), n_cells)


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _build_pending_tiles(labelled: DataFrame) -> DataFrame:
    """Assign members to tiles that pair each cell outside the largest component with every cell of the group."""
    group_sizes = (
        labelled.groupBy("group", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(
            F.max(struct("load", "label")).alias("largest"),
            F.sum("load").alias("load"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
        .select(
            "group",
            col("largest.label").alias("largest"),
            _cell_count(col("largest.load")).alias("n_inside"),
            greatest(_cell_count(col("load") - col("largest.load")), lit(1)).alias(
                "n_outside"
            ),
        )
    )
    in_largest = col("label") == col("largest")
    n_inside = col("n_inside")
    n_outside = col("n_outside")
    cell = when(in_largest, n_outside + _assign_cell(n_inside)).otherwise(
        _assign_cell(n_outside)
    )
    paired_cells = _index_range(
        when(in_largest, n_outside).otherwise(n_outside + n_inside)
    )
    return (
        Lookup(group_sizes, ["group"])
        .attach(labelled, "inner")
        .select(
            "group",
            "node",
            "label",
            cell.alias("cell"),
            explode(paired_cells).alias("partner"),
        )
        .withColumns(
            {
                "first_cell": least("cell", "partner"),
                "second_cell": greatest("cell", "partner"),
            }
        )
        .drop("partner")
    )


def _compute_tile_edges(
    tiles: DataFrame,
    nodes: DataFrame,
    make_predicate: Callable[[pa.RecordBatch], PairPredicate],
) -> DataFrame:
    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = set()
        for tile in _rebatch_by_tile(batches):
            edges.update(_build_spanning_forest(tile, make_predicate(tile)))
            if len(edges) >= 100_000:
                yield _edges_to_batch(edges)
                edges.clear()
        yield _edges_to_batch(edges)

    # Set the partition count explicitly so that AQE does not coalesce partitions by size: the comparisons are far more
    # expensive than the input size suggests.
    n_tasks = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = (
        tiles.join(nodes, "node")
        .repartition(n_tasks, *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "cell", "node")
    )
    return partitioned.mapInArrow(generate_edges, "left long, right long")


def _edges_to_batch(edges: set[tuple[int, int]]) -> pa.RecordBatch:
    left, right = np.array(sorted(edges), np.int64).reshape(-1, 2).T
    return pa.record_batch({"left": left, "right": right})


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches into one batch per tile."""
    slices, current_key = [], None
    for batch in batches:
        keys = np.stack([batch[name].to_numpy() for name in _TILE_KEYS], axis=1)
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            key = keys[start].tolist()
            if slices and key != current_key:
                yield slices[0] if len(slices) == 1 else pa.concat_batches(slices)
                slices = []
            current_key = key
            slices.append(batch.slice(start, end - start))
    if slices:
        yield pa.concat_batches(slices)


def _build_spanning_forest(
    tile: pa.RecordBatch, predicate: PairPredicate
) -> Iterator[tuple[int, int]]:
    """Yield one edge for each merge of two component labels. In a two-cell tile, only cross-cell pairs are compared."""
    nodes = tile["node"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    cells = tile["cell"].to_numpy()
    is_single_cell = tile["first_cell"][0] == tile["second_cell"][0]
    second_cell_start = (
        0
        if is_single_cell
        else int(np.searchsorted(cells, tile["second_cell"][0].as_py()))
    )
    for row in range(len(nodes) - 1 if is_single_cell else second_cell_start):
        first_candidate = max(row + 1, second_cell_start)
        candidates = first_candidate + np.flatnonzero(
            labels[first_candidate:] != labels[row]
        )
        if len(candidates) and len(matches := candidates[predicate(row, candidates)]):
            merged_labels, first_indices = np.unique(labels[matches], return_index=True)
            labels[np.isin(labels, merged_labels)] = labels[row]
            yield from (
                (int(nodes[row]), neighbour)
                for neighbour in nodes[matches[first_indices]].tolist()
            )
