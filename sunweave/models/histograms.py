"""Histogram-based gradient boosting for datasets too large for MLlib, which stores them twice at four bytes per value.

Rows are stored in compressed blocks at one byte per value. Each tree level takes one aggregation: a histogram of row
counts and target sums by feature, node and bin. Only the smaller sibling is aggregated; the other is derived by
subtracting it from the parent. Rows are sampled by id and sums are exact, so trees do not depend on the data layout.

All fits share the same blocks. Each fit additionally persists only its own residuals.
"""

import math
import threading
import zlib
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, xxhash64

from sunweave.models.bundles import Bundle, bundle_features, unbundle_features
from sunweave.models.grid import N_LEVELS, VALUES, ValueGrid
from sunweave.models.settings import BoostingConfig
from sunweave.models.trees import Node, LeafRouter, to_mllib_model
from sunweave.schema import LABEL, ROW_ID

# The histograms of one tree level must fit in a task's memory.
MAX_LEAVES = 2**12

_BATCHES_PER_BLOCK = 12
# The joint histogram of a feature pair fits in the CPU cache up to this many cells.
_MAX_PAIRED_SUMS = 2**14
_MAX_CELLS_PER_ROW = 8
_UNSHUFFLED_SUMS_BYTES = 2**25
_TREES_PER_CHECKPOINT = 50


@dataclass(frozen=True)
class _StoredBlock:
    """A columnar block of rows: quantized feature ``levels``, labels, row id hashes and a checksum of the row order."""

    levels: Sequence[Bundle]
    labels: np.ndarray
    hashes: np.ndarray
    digest: int


@dataclass(frozen=True)
class _TrainingBlock:
    """A stored block mapped to the ``bins`` of one fit, with that fit's ``residuals``."""

    bins: Sequence[Bundle]
    residuals: np.ndarray
    hashes: np.ndarray
    digest: int


@dataclass(frozen=True)
class _HistogramTerms:
    """A bundle's histogram updates: ``rows`` indexes ``bins``, ``starts`` holds leaf offsets, ``values`` the addends."""

    bins: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    values: np.ndarray


class BinnedRows:
    """Training rows quantized on a grid and packed into ``blocks``, which the caller may persist across fits.

    A lost partition must be recomputed in the same row order, as it is for stored tables, or a running fit fails.
    """

    def __init__(self, train_df: DataFrame, grid: ValueGrid, max_partitions: int):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoded = (
                (grid.codes(batch[VALUES]), batch[LABEL], batch["hash"])
                for batch in filter(len, batches)
            )
            for group in batched(encoded, _BATCHES_PER_BLOCK):
                columns = [
                    [np.concatenate(column, axis=-1).tobytes()]
                    for column in zip(*group)
                ]
                yield pa.record_batch(columns, ["codes", "labels", "hashes"])

        def unpack(row: Row) -> _StoredBlock:
            labels = np.frombuffer(row.labels, np.float64)
            hashes = np.frombuffer(row.hashes, np.int64)
            levels = bundle_features(
                np.frombuffer(row.codes, np.uint8).reshape(-1, len(labels))
            )
            return _StoredBlock(levels, labels, hashes, zlib.crc32(row.hashes))

        hashed_df = train_df.select(
            VALUES, col(LABEL).cast("double"), xxhash64(ROW_ID).alias("hash")
        )
        packed_df = hashed_df.mapInArrow(
            pack, "codes binary, labels binary, hashes binary"
        )
        self.blocks = _disable_pickle_batching(
            packed_df.coalesce(max_partitions).rdd.map(unpack)
        )
        self._spark = train_df.sparkSession
        self._grid = grid
        self._counting = threading.Lock()
        self._counted = None

    def fit(
        self,
        settings: BoostingConfig,
        unit: float,
        categorical: Collection[int],
        params: dict,
    ) -> tuple[GBTRegressionModel, float]:
        """Fit the label scaled by ``1 / unit``; return a model with MLlib ``params`` and its mean absolute residual."""
        if self.blocks.is_cached:
            return self._fit(settings, unit, categorical, params)
        self.blocks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return self._fit(settings, unit, categorical, params)
        finally:
            self.blocks.unpersist()

    def _count_once(self) -> tuple[np.ndarray, float]:
        with self._counting:
            if self._counted is None:
                self._counted = self.blocks.map(_compute_block_stats).treeReduce(
                    lambda a, b: (a[0] + b[0], max(a[1], b[1]))
                )
            return self._counted

    def _fit(
        self,
        settings: BoostingConfig,
        unit: float,
        categorical: Collection[int],
        params: dict,
    ) -> tuple[GBTRegressionModel, float]:
        level_counts, max_abs_label = self._count_once()
        n_rows = int(level_counts[0].sum())
        boundaries = [
            (
                np.arange(len(limits))
                if i in categorical
                else _compute_bin_boundaries(level_counts[i], settings.max_bins)
            )
            for i, limits in enumerate(self._grid.limits)
        ]
        level_to_bin = [
            bounds.searchsorted(np.arange(N_LEVELS)).astype(np.uint8)
            for bounds in boundaries
        ]

        def scale_labels(labels: np.ndarray) -> np.ndarray:
            return (np.log1p(labels) if settings.log_target else labels) / unit

        def init_residuals(block: _StoredBlock) -> tuple[int, np.ndarray]:
            dither = (
                block.hashes
                / 2.0**63
                * (settings.rate if settings.steps_by_signs else 0)
            )
            return block.digest, scale_labels(block.labels) + dither

        def to_training_block(
            pair: tuple[_StoredBlock, tuple[int, np.ndarray]],
        ) -> _TrainingBlock:
            block, (digest, block_residuals) = pair
            if digest != block.digest:
                raise RuntimeError(
                    "lost training rows came back in another order; store them before training"
                )
            return _TrainingBlock(
                [bundle.translated(level_to_bin) for bundle in block.levels],
                block_residuals,
                block.hashes,
                digest,
            )

        grower = _TreeGrower(
            settings,
            categorical,
            n_rows,
            len(boundaries),
            max(1, *map(len, boundaries)) + 1,
        )
        trees = []
        cached_rdds = []
        residuals = _disable_pickle_batching(self.blocks.map(init_residuals))
        try:
            for tree_id in range(settings.n_trees):
                cached_rdds.append(residuals.persist(StorageLevel.MEMORY_AND_DISK))
                if (tree_id + 1) % _TREES_PER_CHECKPOINT == 0:
                    residuals.checkpoint()
                blocks = self.blocks.zip(residuals).map(to_training_block)
                targets = grower.draw_targets(
                    settings.loss if tree_id else None, scale_labels(max_abs_label)
                )
                root_histogram = grower.sums(blocks, targets, [Node(0, 0)], [0])
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
                weight, nodes = settings.step_size if tree_id else 1.0, grower.grow(
                    blocks, targets, root_histogram
                )
                trees.append((weight, nodes))
                residuals = _disable_pickle_batching(
                    _after_tree(blocks, LeafRouter(nodes, grower.n_bins), weight)
                )
            mean_abs_residual = (
                residuals.values().map(lambda values: np.abs(values).sum()).sum()
                / n_rows
            )
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()
        thresholds = [
            limits[bounds] for limits, bounds in zip(self._grid.limits, boundaries)
        ]
        return (
            to_mllib_model(self._spark, trees, thresholds, categorical, params),
            mean_abs_residual,
        )


@dataclass(frozen=True)
class _TreeTargets:
    """The row sample and targets of one tree: the negative gradient of ``loss``, or the labels if it is ``None``.

    Targets are multiples of ``precision``, so their sums have no rounding error.
    """

    multiplier: int
    row_share: float
    loss: str | None
    precision: float

    def is_drawn(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes * self.multiplier).view(np.uint64) >> 32 < round(
            self.row_share * 2**32
        )

    def of(self, residuals: np.ndarray) -> np.ndarray:
        if self.loss == "absolute":
            return np.where(residuals < 0, -1.0, 1.0)
        return np.rint(residuals / self.precision) * (
            self.precision * (2 if self.loss == "squared" else 1)
        )


class _TreeGrower:
    """Grows the trees of one model. Histogram cells are complex numbers: row count (real), target sum (imaginary)."""

    def __init__(
        self,
        settings: BoostingConfig,
        categorical: Collection[int],
        n_rows: int,
        n_features: int,
        n_bins: int,
    ):
        self.settings = settings
        self.categorical = categorical
        self.n_rows = n_rows
        self.n_features = n_features
        self.n_bins = n_bins
        self.least_rows = max(
            1, settings.min_leaf_rows, settings.least_leaf_share * n_rows
        )
        self.random = np.random.default_rng(settings.seed % 2**64)

    def draw_targets(self, loss: str | None, max_abs_label: float) -> _TreeTargets:
        precision = 2.0 ** (math.frexp(max_abs_label * self.n_rows)[1] - 51)
        return _TreeTargets(
            int(self.random.integers(2**63)) | 1,
            self.settings.row_share,
            loss,
            precision,
        )

    def grow(
        self, blocks: RDD, targets: _TreeTargets, root_histogram: np.ndarray
    ) -> list[Node]:
        """Grow a tree from ``root_histogram`` and return its nodes in breadth-first order."""
        nodes, level_histograms = [_node_from_sum(root_histogram[0, 0].sum())], {
            0: root_histogram[0]
        }
        for depth in range(1, self.settings.max_depth + 1):
            parents = [
                node_id
                for node_id, histogram in level_histograms.items()
                if self._split(nodes, node_id, histogram)
            ]
            if depth == self.settings.max_depth or not parents:
                break
            siblings = [
                sorted(
                    (nodes[i].left, nodes[i].left + 1),
                    key=lambda child: nodes[child].count,
                )
                for i in parents
            ]
            parent_histograms, level_histograms = level_histograms, {}
            smaller_histograms = self.sums(
                blocks, targets, nodes, [smaller for smaller, _ in siblings]
            )
            for parent, (smaller, larger), histogram in zip(
                parents, siblings, smaller_histograms
            ):
                level_histograms[smaller], level_histograms[larger] = (
                    histogram,
                    parent_histograms[parent] - histogram,
                )
        return nodes

    def sums(
        self,
        blocks: RDD,
        targets: _TreeTargets,
        nodes: Sequence[Node],
        leaf_ids: Sequence[int],
    ) -> np.ndarray:
        """Aggregate the histograms of ``leaf_ids``, indexed by leaf, feature and bin."""
        router = LeafRouter(nodes, self.n_bins)
        shape = (self.n_features, len(leaf_ids), self.n_bins)
        node_to_slot = np.full(len(nodes), -1)
        node_to_slot[leaf_ids] = np.arange(len(leaf_ids))
        histogram_fn = (
            _build_histograms_pairwise
            if len(leaf_ids) * self.n_bins**2 <= _MAX_PAIRED_SUMS
            else _build_histograms
        )

        def aggregate_partition(
            partition: Iterable[_TrainingBlock],
        ) -> Iterator[tuple[int, np.ndarray]]:
            histograms = np.zeros(shape, complex)
            for block in partition:
                slots = node_to_slot.take(router.leaves(block.bins))
                rows = np.flatnonzero((slots >= 0) & targets.is_drawn(block.hashes))
                leaves = slots.take(rows)
                values = np.ones(len(rows), complex)
                values.imag = targets.of(block.residuals.take(rows))
                for bundle in block.bins:
                    terms = _build_histogram_terms(
                        bundle, rows, leaves, values, *shape[1:]
                    )
                    histograms[bundle.features] += histogram_fn(
                        [terms], len(bundle.features), *shape[1:]
                    )
            return enumerate(histograms)

        partial_histograms = blocks.mapPartitions(aggregate_partition)
        n_reducers = math.ceil(
            16 * math.prod(shape) * blocks.getNumPartitions() / _UNSHUFFLED_SUMS_BYTES
        )
        if n_reducers > 1:
            reduced = partial_histograms.reduceByKey(
                add, min(n_reducers, self.n_features)
            )
            feature_histograms = reduced.collectAsMap()
            # The shuffle files of deep trees would fill the disk long before garbage collection removes them.
            reduced.cleanShuffleDependencies(blocking=True)
        else:
            feature_histograms = partial_histograms.reduceByKeyLocally(add)
        return np.stack(
            [feature_histograms[feature] for feature in range(self.n_features)], axis=1
        )

    def _split(self, nodes: list[Node], node_id: int, histogram: np.ndarray) -> bool:
        """Apply the split that most reduces a leaf's squared error, if any does. Categories are sorted by target mean."""
        bin_order = np.tile(np.arange(self.n_bins), (self.n_features, 1))
        for feature in self.categorical:
            counts = histogram[feature].real
            totals = histogram[feature].imag
            bin_order[feature] = np.argsort(
                np.where(counts, totals / np.maximum(counts, 1), np.inf), kind="stable"
            )
        n_sampled = math.ceil(self.settings.feature_share * self.n_features)
        sampled_features = np.sort(self.random.permutation(self.n_features)[:n_sampled])
        left = histogram[sampled_features[:, None], bin_order[sampled_features]].cumsum(
            axis=1
        )
        right = left[:, -1:] - left
        mean_diff = left.imag / np.maximum(left.real, 1) - right.imag / np.maximum(
            right.real, 1
        )
        gains = (
            mean_diff**2
            * left.real
            * right.real
            * (np.minimum(left.real, right.real) >= self.least_rows)
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        if not gains[best] > 0:
            return False
        node = nodes[node_id]
        feature = int(sampled_features[best[0]])
        node.left, node.feature, node.gain = (
            len(nodes),
            feature,
            gains[best] / node.count,
        )
        node.left_bins = bin_order[feature, : best[1] + 1].tolist()
        nodes += [_node_from_sum(left[best]), _node_from_sum(right[best])]
        return True


def _build_histogram_terms(
    bundle: Bundle,
    rows: np.ndarray,
    leaves: np.ndarray,
    values: np.ndarray,
    n_leaves: int,
    n_bins: int,
) -> _HistogramTerms:
    """Build a bundle's histogram terms, pre-aggregating rows by leaf and pattern unless the result is too sparse."""
    if bundle.numbers is None:
        return _HistogramTerms(bundle.patterns, rows, leaves * n_bins, values)
    pattern_ids = bundle.numbers.take(rows).astype(np.intp)
    n_patterns = bundle.patterns.shape[1]
    if n_leaves * n_patterns > _MAX_CELLS_PER_ROW * len(rows):
        return _HistogramTerms(bundle.patterns, pattern_ids, leaves * n_bins, values)
    cell_sums = np.zeros(n_leaves * n_patterns, complex)
    np.add.at(cell_sums, leaves * n_patterns + pattern_ids, values)
    cells = np.flatnonzero(cell_sums.real > 0)
    cell_leaves = cells // n_patterns
    return _HistogramTerms(
        bundle.patterns,
        cells - cell_leaves * n_patterns,
        cell_leaves * n_bins,
        cell_sums.take(cells),
    )


def _build_histograms(
    blocks: Iterable[_HistogramTerms], n_features: int, n_leaves: int, n_bins: int
) -> np.ndarray:
    """Accumulate terms into histograms indexed by feature, leaf and bin."""
    histograms = np.zeros((n_features, n_leaves * n_bins), complex)
    for terms in blocks:
        for histogram, bins in zip(histograms, terms.bins):
            np.add.at(histogram, terms.starts + bins.take(terms.rows), terms.values)
    return histograms.reshape(n_features, n_leaves, n_bins)


def _build_histograms_pairwise(
    blocks: Iterable[_HistogramTerms], n_features: int, n_leaves: int, n_bins: int
) -> np.ndarray:
    """Build the same histograms with half the additions, as the marginals of one joint histogram per feature pair."""
    pairs = [(pair[0], pair[-1]) for pair in batched(range(n_features), 2)]
    joint_histograms = np.zeros((len(pairs), n_leaves * n_bins**2), complex)
    for terms in blocks:
        offsets = (terms.starts * n_bins).astype(np.uint16)
        for histogram, (first, second) in zip(joint_histograms, pairs):
            cells = terms.bins[first].astype(np.uint16) * n_bins + terms.bins[second]
            np.add.at(
                histogram,
                (offsets + cells.take(terms.rows)).astype(np.intp),
                terms.values,
            )
    joint_histograms = joint_histograms.reshape(len(pairs), n_leaves, n_bins, n_bins)
    return np.stack(
        [joint_histograms.sum(axis=3), joint_histograms.sum(axis=2)], axis=1
    ).reshape(-1, n_leaves, n_bins)[:n_features]


def _node_from_sum(stats: complex) -> Node:
    return Node(float(stats.real), float(stats.imag))


def _compute_block_stats(block: _StoredBlock) -> tuple[np.ndarray, float]:
    """Return the row counts by feature and quantization level, and the maximum absolute label."""
    if not np.isfinite(block.labels).all():
        raise ValueError("a label is missing or infinite")
    counts = [
        np.bincount(levels, minlength=N_LEVELS)
        for levels in unbundle_features(block.levels)
    ]
    return np.stack(counts), np.abs(block.labels).max()


def _compute_bin_boundaries(counts: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the highest level of every bin but the last. Each bin takes a roughly equal share of the remaining rows."""
    nonempty_levels = np.flatnonzero(counts)
    cumulative_counts = counts.cumsum()
    if len(nonempty_levels) <= n_bins:
        return nonempty_levels[:-1]
    boundaries = []
    n_binned = 0
    candidates = nonempty_levels[:-1]
    while len(boundaries) < n_bins - 1 and len(candidates):
        target_count = n_binned + (cumulative_counts[-1] - n_binned) / (
            n_bins - len(boundaries)
        )
        boundaries.append(
            candidates[np.abs(cumulative_counts[candidates] - target_count).argmin()]
        )
        n_binned = cumulative_counts[boundaries[-1]]
        candidates = candidates[candidates > boundaries[-1]]
    return np.array(boundaries, np.intp)


def _after_tree(blocks: RDD, router: LeafRouter, weight: float) -> RDD:
    leaf_values = weight * router.means
    return blocks.map(
        lambda block: (
            block.digest,
            block.residuals - leaf_values.take(router.leaves(block.bins)),
        )
    )


def _disable_pickle_batching(blocks: RDD) -> RDD:
    """Pickle blocks with a batch size of 1. Otherwise ``zip`` would reserialize them on every scan."""
    return blocks._reserialize(BatchedSerializer(CPickleSerializer(), 1))
