"""Train several gradient-boosted tree ensembles at once, in at most one Spark pass per tree level.

The algorithm matches MLlib's ``GBTRegressor`` with squared error: the first tree fits the labels,
and later trees fit the gradient with shrinkage. Each is grown level by level from histograms of all
rows. Unlike in MLlib, the ensembles share every pass, rows are cached in columnar form with one
byte per predictor, and a large node's histogram is computed by subtracting its sibling's from its
parent's. No rows are collected to the driver to grow a tree.

A pass per level is only needed to merge histograms across tasks. If no ensemble is large enough to
be split across tasks, a single pass grows and returns several trees per ensemble.
"""

import gc
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    floor,
    least,
    lit,
    spark_partition_id,
)

from foliomill.domain import BoostingConfig
from foliomill.models.training import choose_task_count

# Tasks run code from this module. Pickle it by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BINS = 64
# As in MLlib, bin edges come from a sample of about this many rows. Histograms still use all rows.
BIN_EDGE_SAMPLE_SIZE = 10_000
ROWS_PER_BLOCK = 60_000
MIN_ROWS_PER_TASK = 50_000
# Above this many tasks, histograms are merged on the executors before they reach the driver.
MAX_FAN_IN = 64
# Below this many rows, histogram subtraction saves very little and a direct sum is more precise.
MIN_ROWS_TO_SUBTRACT = 20_000
# Intervals, in trees, for refreshing the cached predictions and for truncating their lineage.
CACHE_INTERVAL = 4
TREES_PER_CHECKPOINT = 60

# A chunk of one ensemble's rows: (ensemble ID, bins by predictor, labels, predictions).
Block = tuple[int, np.ndarray, np.ndarray, np.ndarray]
# Maps each node to (predictor index, last bin that goes to the left child).
Splits = dict[int, tuple[int, int]]
# A fitted tree's splits and each node's contribution to the prediction.
BoostingStep = tuple[Splits, np.ndarray]
# Maps (ensemble ID, node) to the count, sum and sum of squares of targets per predictor and bin.
Histograms = dict[tuple[int, int], np.ndarray]
# Yields the histograms of the blocks in one partition.
HistogramTask = Callable[[Iterable[Block]], Iterator[Histograms]]


@dataclass(frozen=True)
class TreeConfig:
    """Per-tree hyperparameters. Unlike ``BoostingConfig``, this is serialized with the tasks."""

    depth: int
    min_leaf_rows: int
    learning_rate: float


@dataclass
class BinnedTree:
    """A regression tree over binned predictors.

    The root is node 1, and the children of node n are 2n and 2n + 1. A node's ``moments`` are the
    count, sum and sum of squares of its rows' targets.
    """

    weight: float
    moments: dict[int, np.ndarray] = field(default_factory=dict)
    splits: Splits = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)

    def step(self) -> BoostingStep:
        values = np.zeros(max(self.moments) + 1)
        for node, (count, total, _) in self.moments.items():
            values[node] = total / count * self.weight
        return self.splits, values

    def split(self, node: int, histogram: np.ndarray, min_leaf_rows: int) -> list[int]:
        """Apply the split with the largest variance reduction, if any, and return the children."""
        left = histogram.cumsum(axis=2)
        right = left[:, :, -1:] - left
        parent = self.moments.setdefault(node, left[:, 0, 0] + right[:, 0, 0])
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = variance(parent) - left[0] / parent[0] * variance(left)
            gains -= right[0] / parent[0] * variance(right)
        gains[np.minimum(left[0], right[0]) < min_leaf_rows] = 0
        predictor, split_bin = divmod(int(gains.argmax()), MAX_BINS)
        if gains[predictor, split_bin] <= 0:
            return []
        self.splits[node], self.gains[node] = (predictor, split_bin), float(
            gains[predictor, split_bin]
        )
        self.moments[2 * node] = left[:, predictor, split_bin].copy()
        self.moments[2 * node + 1] = right[:, predictor, split_bin].copy()
        return [2 * node, 2 * node + 1]

    def can_split(self, node: int, min_leaf_rows: int) -> bool:
        moments = self.moments[node]
        return (
            moments[0] >= 2 * min_leaf_rows
            and abs(variance(moments)) >= sys.float_info.epsilon
        )


@dataclass(frozen=True)
class BatchScorer:
    """Vectorized ensemble scorer that applies each tree to a whole batch of rows at once."""

    edges: list[np.ndarray]
    steps: list[BoostingStep]

    @classmethod
    def from_nodes(
        cls, nodes: Sequence[Mapping], weights: Sequence[float], width: int
    ) -> "BatchScorer":
        """Build from nodes with ``tree, id, value, feature, threshold, left, right``; root is 0."""
        nodes_by_id = {(node["tree"], node["id"]): node for node in nodes}
        split_points = sorted(
            {
                (node["feature"], node["threshold"])
                for node in nodes
                if node["left"] >= 0
            }
        )
        edges = [
            [threshold for feature, threshold in split_points if feature == i]
            for i in range(width)
        ]
        steps = []
        for tree_id, weight in enumerate(weights):
            splits = {}
            leaves = {}
            pending = {1: nodes_by_id[tree_id, 0]}
            while pending:
                index, node = pending.popitem()
                if node["left"] < 0:
                    leaves[index] = node["value"] * weight
                    continue
                splits[index] = node["feature"], edges[node["feature"]].index(
                    node["threshold"]
                )
                pending[2 * index] = nodes_by_id[tree_id, node["left"]]
                pending[2 * index + 1] = nodes_by_id[tree_id, node["right"]]
            steps.append((splits, np.bincount(list(leaves), list(leaves.values()))))
        return cls(list(map(np.array, edges)), steps)

    def predict(self, predictors: Column) -> Column:
        """Return the ensemble's prediction for an array column of predictors."""
        edges, steps = self.edges, self.steps

        @arrow_udf("double")
        def predict_batch(batch: pa.Array) -> pa.Array:
            bins = _bin_predictors(
                edges, batch.flatten().to_numpy().reshape(-1, len(edges)).T
            )
            return pa.array(_apply_boosting_steps(steps, bins, np.zeros(len(batch))))

        return predict_batch(predictors)


def variance(moments: np.ndarray) -> np.ndarray:
    count, total, sum_squares = moments
    return (sum_squares - total * total / count) / count


def compute_bin_edges(rows: DataFrame, n_rows: int, seed: int) -> list[np.ndarray]:
    """Return the candidate split thresholds for each predictor in the ``features`` array."""
    sample = (
        rows.select("features")
        .sample(min(BIN_EDGE_SAMPLE_SIZE / n_rows, 1.0), seed)
        .toArrow()
    )
    return [_compute_quantile_edges(values) for values in _to_predictor_matrix(sample)]


def fit_boosted_trees(
    examples: Sequence[DataFrame],
    n_rows: Sequence[int],
    edges: Sequence[list[np.ndarray]],
    terms: BoostingConfig,
) -> list[list[BinnedTree]]:
    """Fit one ensemble per training DataFrame, each with a ``label`` and a ``features`` array."""
    tree_config = TreeConfig(terms.depth, terms.min_leaf_rows, terms.learning_rate)
    distributed = max(n_rows) // MIN_ROWS_PER_TASK > 1
    grow_trees = (
        partial(_grow_trees_distributed, len(examples))
        if distributed
        else _grow_trees_per_partition
    )
    ensembles: list[list[BinnedTree]] = [[] for _ in examples]
    cached_rdds = [
        _build_binned_blocks(examples, n_rows, edges, distributed).persist(
            StorageLevel.MEMORY_AND_DISK
        )
    ]
    try:
        for n_fitted in range(0, terms.trees, CACHE_INTERVAL):
            if n_fitted:
                recent_steps = [
                    [tree.step() for tree in trees[-CACHE_INTERVAL:]]
                    for trees in ensembles
                ]
                updated_rdd = cached_rdds[-1].map(
                    partial(_update_block_predictions, recent_steps)
                )
                cached_rdds.append(updated_rdd.persist(StorageLevel.MEMORY_AND_DISK))
                if n_fitted % TREES_PER_CHECKPOINT == 0:
                    updated_rdd.checkpoint()
            tree_indices = range(n_fitted, min(n_fitted + CACHE_INTERVAL, terms.trees))
            for ensemble_id, tree in grow_trees(
                cached_rdds[-1], tree_indices, tree_config
            ):
                ensembles[ensemble_id].append(tree)
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return ensembles


def _grow_trees_distributed(
    n_ensembles: int, blocks: RDD, positions: range, terms: TreeConfig
) -> Iterator[tuple[int, BinnedTree]]:
    """Grow the trees at ``positions`` in one pass per level, yielding (ensemble ID, tree) pairs."""
    reduce_depth = max(math.ceil(math.log(blocks.getNumPartitions(), MAX_FAN_IN)), 1)

    def aggregate_histograms(task: HistogramTask) -> Histograms:
        return (
            blocks.mapPartitions(_freeze_gc)
            .mapPartitions(task)
            .treeReduce(_merge_histograms, reduce_depth)
        )

    return _grow_trees_sequentially(
        aggregate_histograms, range(n_ensembles), positions, terms
    )


def _grow_trees_per_partition(
    blocks: RDD, positions: range, terms: TreeConfig
) -> Iterator[tuple[int, BinnedTree]]:
    """Grow the trees at ``positions`` in a single pass. Partition i must hold all of ensemble i."""

    def grow_partition(
        ensemble_id: int, partition: Iterable[Block]
    ) -> Iterator[tuple[int, dict]]:
        local_blocks = list(partition)
        for _, tree in _grow_trees_sequentially(
            lambda task: next(task(local_blocks)), [ensemble_id], positions, terms
        ):
            yield ensemble_id, vars(tree)

    fitted_trees = (
        blocks.mapPartitions(_freeze_gc)
        .mapPartitionsWithIndex(grow_partition)
        .collect()
    )
    return ((ensemble_id, BinnedTree(**fields)) for ensemble_id, fields in fitted_trees)


def _freeze_gc(blocks: Iterable[Block]) -> Iterable[Block]:
    """Exclude the worker's existing objects from garbage collection and return ``blocks`` as is.

    A worker runs GC after every task, and scanning its libraries takes longer than a short task.
    """
    if not gc.get_freeze_count():
        gc.collect()
        gc.freeze()
    return blocks


def _grow_trees_sequentially(
    total: Callable[[HistogramTask], Histograms],
    ensemble_ids: Sequence[int],
    positions: range,
    terms: TreeConfig,
) -> Iterator[tuple[int, BinnedTree]]:
    """Yield successive trees for ``ensemble_ids``. ``total`` sums histograms over all their rows."""
    recent_steps: dict[int, list[BoostingStep]] = {
        ensemble_id: [] for ensemble_id in ensemble_ids
    }
    for tree_index in positions:
        for ensemble_id, tree in _grow_next_trees(
            total, recent_steps, terms, first=tree_index == 0
        ).items():
            recent_steps[ensemble_id].append(tree.step())
            yield ensemble_id, tree


def _grow_next_trees(
    total: Callable[[HistogramTask], Histograms],
    recent: dict[int, list[BoostingStep]],
    terms: TreeConfig,
    first: bool,
) -> dict[int, BinnedTree]:
    """Grow each ensemble's next tree. ``recent`` holds steps not yet in the cached predictions."""
    # The negative gradient of squared error is twice the residual. The first tree fits raw labels.
    gradient_scale, weight = (1.0, 1.0) if first else (2.0, terms.learning_rate)
    trees = {ensemble_id: BinnedTree(weight) for ensemble_id in recent}
    splits = {ensemble_id: tree.splits for ensemble_id, tree in trees.items()}
    pending_nodes = {ensemble_id: [1] for ensemble_id in trees}
    parent_histograms = {}
    for _ in range(max(terms.depth, 1)):
        histograms = total(
            partial(
                _compute_partition_histograms,
                recent,
                splits,
                pending_nodes,
                gradient_scale,
            )
        )
        for (ensemble_id, node), parent in parent_histograms.items():
            difference = parent - histograms[ensemble_id, node ^ 1]
            # Zero out empty bins so that rounding error can't break ties between equal splits.
            histograms[ensemble_id, node] = difference * (difference[0] > 0)

        pending_nodes, parent_histograms = {}, {}
        min_rows = terms.min_leaf_rows if terms.depth else math.inf
        for (ensemble_id, node), histogram in histograms.items():
            tree = trees[ensemble_id]
            if node > 1 and not tree.can_split(node, min_rows):
                continue
            children = sorted(
                tree.split(node, histogram, min_rows), key=lambda n: tree.moments[n][0]
            )
            nodes_to_scan = [
                child for child in children if tree.can_split(child, min_rows)
            ]
            if nodes_to_scan and tree.moments[children[1]][0] >= MIN_ROWS_TO_SUBTRACT:
                parent_histograms[ensemble_id, children[1]], nodes_to_scan = (
                    histogram,
                    children[:1],
                )
            if nodes_to_scan:
                pending_nodes.setdefault(ensemble_id, []).extend(nodes_to_scan)
        if not pending_nodes:
            break
    return trees


def _compute_partition_histograms(
    recent: dict[int, list[BoostingStep]],
    splits: dict[int, Splits],
    wanted: dict[int, list[int]],
    slope: float,
    blocks: Iterable[Block],
) -> Iterator[Histograms]:
    """Yield the histograms of each ensemble's ``wanted`` nodes over the rows of one partition."""
    totals: dict[int, np.ndarray] = {}
    for block in blocks:
        if block[0] not in wanted:
            continue
        ensemble_id, bins, labels, predictions = block
        nodes, offsets = wanted[ensemble_id], np.zeros(1, np.intp)
        if splits[ensemble_id]:
            node_offsets = np.full(2 * max(splits[ensemble_id]) + 2, -1)
            node_offsets[nodes] = MAX_BINS * np.arange(len(nodes))
            offsets = node_offsets.take(_assign_leaves(splits[ensemble_id], bins))
            row_indices = np.flatnonzero(offsets >= 0)
            offsets, bins, labels, predictions = (
                array.take(row_indices, axis=-1)
                for array in (offsets, bins, labels, predictions)
            )
        targets = slope * (
            labels - _apply_boosting_steps(recent[ensemble_id], bins, predictions)
        )
        moment_weights = None, targets, targets * targets
        if ensemble_id not in totals:
            totals[ensemble_id] = np.zeros(
                (len(moment_weights), len(bins), len(nodes) * MAX_BINS)
            )
        for predictor, column in enumerate(bins):
            bin_indices = offsets + column
            for sums, weights in zip(totals[ensemble_id], moment_weights):
                sums[predictor] += np.bincount(
                    bin_indices, weights, len(nodes) * MAX_BINS
                )
    yield {
        (ensemble_id, node): sums[:, :, i * MAX_BINS : (i + 1) * MAX_BINS]
        for ensemble_id, sums in totals.items()
        for i, node in enumerate(wanted[ensemble_id])
    }


def _merge_histograms(one: Histograms, other: Histograms) -> Histograms:
    return one | {
        key: one[key] + sums if key in one else sums for key, sums in other.items()
    }


def _update_block_predictions(steps: list[list[BoostingStep]], block: Block) -> Block:
    ensemble_id, bins, labels, predictions = block
    return (
        ensemble_id,
        bins,
        labels,
        _apply_boosting_steps(steps[ensemble_id], bins, predictions),
    )


def _apply_boosting_steps(
    steps: list[BoostingStep], bins: np.ndarray, predictions: np.ndarray
) -> np.ndarray:
    for splits, values in steps:
        predictions = predictions + values.take(_assign_leaves(splits, bins))
    return predictions


def _assign_leaves(splits: Splits, bins: np.ndarray) -> np.ndarray:
    """Return each row's leaf node. Byte arithmetic is much faster than per-row tree traversal."""
    node_dtype = np.min_scalar_type(2 * max(splits, default=0) + 1).type
    subtree_leaves = {}
    for node in sorted(splits, reverse=True):
        predictor, split_bin = splits[node]
        left, right = (
            subtree_leaves.pop(child, node_dtype(child))
            for child in (2 * node, 2 * node + 1)
        )
        subtree_leaves[node] = left ^ (bins[predictor] > split_bin).view(np.uint8) * (
            left ^ right
        )
    return subtree_leaves[1] if splits else np.ones(bins.shape[1], node_dtype)


def _build_binned_blocks(
    examples: Sequence[DataFrame],
    n_rows: Sequence[int],
    edges: Sequence[list[np.ndarray]],
    distributed: bool,
) -> RDD:
    """Bin all rows into an RDD of blocks, with one partition per ensemble unless ``distributed``.

    If ``distributed``, tasks get contiguous row ranges of even size, so each handles few ensembles.
    """
    spark = examples[0].sparkSession
    total_rows = sum(n_rows)
    n_tasks = (
        choose_task_count(spark, total_rows, MIN_ROWS_PER_TASK)
        if distributed
        else len(examples)
    )
    schema = "part int, start bigint, size bigint, bins binary, labels binary"
    packed_dfs = []
    for ensemble_id, df in enumerate(examples):
        rows_per_partition = n_rows[ensemble_id] / df.rdd.getNumPartitions()
        block_midpoint = (
            sum(n_rows[:ensemble_id])
            + col("part") * rows_per_partition
            + expr("start + size / 2")
        )
        task_id = least(floor(block_midpoint * n_tasks / total_rows), lit(n_tasks - 1))
        packed_dfs.append(
            df.withColumn("part", spark_partition_id())
            .mapInArrow(partial(_pack_blocks, edges[ensemble_id]), schema)
            .withColumns(
                {
                    "number": lit(ensemble_id),
                    "task": task_id if distributed else lit(ensemble_id),
                }
            )
        )
    keyed_rdd = reduce(DataFrame.union, packed_dfs).rdd.keyBy(lambda row: row.task)
    return keyed_rdd.partitionBy(n_tasks, int).values().mapPartitions(_unpack_blocks)


def _pack_blocks(
    edges: list[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    start = 0
    for table in _coalesce_batches(batches):
        bins = _bin_predictors(edges, _to_predictor_matrix(table))
        metadata = {
            "part": table["part"][:1].combine_chunks(),
            "start": [start],
            "size": [len(table)],
        }
        payload = {
            "bins": [bins.tobytes()],
            "labels": [table["label"].to_numpy().tobytes()],
        }
        yield pa.record_batch(metadata | payload)
        start += len(table)


def _unpack_blocks(rows: Iterable[Row]) -> Iterator[Block]:
    """Deserialize blocks in a deterministic order so that floating-point sums are reproducible."""
    for row in sorted(rows, key=lambda row: (row.number, row.part, row.start)):
        bins = np.frombuffer(row.bins, np.uint8).reshape(-1, row.size)
        yield row.number, bins, np.frombuffer(row.labels), np.zeros(row.size)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= ROWS_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def _to_predictor_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["features"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1).T
    )


def _bin_predictors(
    edges: list[np.ndarray], predictor_matrix: np.ndarray
) -> np.ndarray:
    return np.array(list(map(np.searchsorted, edges, predictor_matrix)), np.uint8)


def _compute_quantile_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values that give roughly equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < MAX_BINS:
        return midpoints
    cumulative_counts = counts.cumsum().tolist()
    edge_indices = []
    for i in range(len(midpoints)):
        target_count = (len(edge_indices) + 1) * len(values) / MAX_BINS
        if abs(cumulative_counts[i] - target_count) < abs(
            cumulative_counts[i + 1] - target_count
        ):
            edge_indices.append(i)
    return midpoints[edge_indices]
