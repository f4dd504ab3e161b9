"""Train a random forest from label counts aggregated by Spark, with one pass per tree level.

MLlib allocates several objects per training row and traverses the trees one row at a time. Here,
tasks process whole blocks of rows with NumPy. The sampling and split rules are the same, so the
result matches MLlib's model and is saved, loaded and applied like any other MLlib model.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, lit

from tickloom.concurrency import run_concurrently
from tickloom.models.forest_blocks import (
    Routes,
    aggregate_label_counts,
    build_training_blocks,
)
from tickloom.models.forest_samples import (
    generate_feature_subsets,
    sample_for_thresholds,
    get_tree_queue_order,
)
from tickloom.models.pruning import NO_CHILD, SavedForest
from tickloom.sources.scratch import cached

# As in MLlib, bin thresholds are quantiles of a sample of approximately this many rows.
_THRESHOLD_SAMPLE_ROWS = 10_000
_BYTES_PER_BIN = 16

# Label metadata that declares two classes, even if the data contains only one.
_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass
class _Node:
    """A tree node. Rows go to ``left`` if their ``input`` bin is <= ``bin``, else ``left + 1``."""

    number: int
    depth: int
    labels: np.ndarray | None = None
    candidates: Sequence[int] = ()
    input: int = 0
    bin: int = 0
    gain: float = -1.0
    left: int | None = None


def _compute_bin_thresholds(
    sample: np.ndarray, expected_size: float, num_bins: int
) -> np.ndarray:
    """Return midpoints for equal-frequency binning, zero-padding the sample to ``expected_size``."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (
        zero_count := expected_size - counts.sum()
    ) > 100 * sys.float_info.epsilon * counts.sum():
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < num_bins:
        return midpoints
    thresholds = []
    cumulative_counts = np.cumsum(counts).tolist()
    target_count = expected_size / num_bins
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            thresholds.append(midpoint)
            target_count += expected_size / num_bins
    return np.array(thresholds)


def _gini(label_counts: np.ndarray) -> np.ndarray:
    negatives = label_counts[..., 0]
    positives = label_counts[..., 1]
    total = np.maximum(negatives + positives, 1)
    return 1 - np.square(negatives / total) - np.square(positives / total)


def _split_node(tree: list[_Node], node: _Node, histogram: np.ndarray) -> list[_Node]:
    """Apply the split with the highest positive Gini gain, if any, and return the child nodes."""
    cumulative_counts = histogram.cumsum(axis=1)
    node.labels = cumulative_counts[0, -1].copy()
    child_counts = np.stack([cumulative_counts, node.labels - cumulative_counts])
    child_sizes = child_counts.sum(axis=-1)
    left_impurity, right_impurity = (
        child_sizes / max(node.labels.sum(), 1) * _gini(child_counts)
    )
    gains = np.where(
        child_sizes.all(axis=0), _gini(node.labels) - left_impurity - right_impurity, 0
    )
    best_candidate, node.bin = divmod(int(gains.argmax()), gains.shape[1])
    if (gain := float(gains[best_candidate, node.bin])) <= 0:
        return []
    node.input, node.gain, node.left = node.candidates[best_candidate], gain, len(tree)
    for label_counts in child_counts[:, best_candidate, node.bin].copy():
        tree.append(_Node(len(tree), node.depth + 1, label_counts))
    return tree[-2:]


def _build_routes(
    tree: list[_Node], active_nodes: list[_Node], num_bins: int
) -> Routes:
    targets = np.repeat(np.arange(len(tree))[:, None], 2 * num_bins, axis=1)
    for node in tree:
        if node.left is not None:
            targets[node.number] = node.left + (np.arange(2 * num_bins) // 2 > node.bin)
    slots = np.full(len(tree), len(active_nodes))
    slots[[node.number for node in active_nodes]] = range(len(active_nodes))
    return Routes(
        depth=max(node.depth for node in active_nodes),
        inputs=np.array([node.input for node in tree]),
        targets=targets,
        slots=slots,
        candidates=np.column_stack(
            [node.candidates for node in (*active_nodes, active_nodes[0])]
        ),
    )


def _select_node_batch(
    node_stack: list[tuple[int, _Node]],
    feature_subsets: Iterator[list[int]],
    bins_per_feature: Sequence[int],
    budget_bytes: int,
) -> dict[int, list[_Node]]:
    """Pop nodes while their histograms fit in ``budget_bytes``, and return them grouped by tree."""
    nodes_by_tree = {}
    while node_stack:
        tree_id, node = node_stack[-1]
        node.candidates = next(feature_subsets)
        budget_bytes -= _BYTES_PER_BIN * sum(
            bins_per_feature[candidate] for candidate in node.candidates
        )
        if budget_bytes < 0 and nodes_by_tree:
            break
        nodes_by_tree.setdefault(tree_id, []).append(node)
        node_stack.pop()
    return nodes_by_tree


def _serialize_subtree(
    tree: list[_Node], node: _Node, node_id: int, thresholds: Sequence[np.ndarray]
) -> list[dict]:
    """Serialize a subtree in MLlib's pre-order format, as one leaf if it predicts a single class."""
    leaf = {
        "id": node_id,
        "prediction": float(node.labels.argmax()),
        "impurity": float(_gini(node.labels)),
        "impurityStats": node.labels.tolist(),
        "rawCount": int(node.labels.sum()),
        "gain": -1.0,
        "leftChild": NO_CHILD,
        "rightChild": NO_CHILD,
        "split": {
            "featureIndex": -1,
            "leftCategoriesOrThreshold": [],
            "numCategories": -1,
        },
    }
    if node.left is None:
        return [leaf]
    left = _serialize_subtree(tree, tree[node.left], node_id + 1, thresholds)
    right = _serialize_subtree(
        tree, tree[node.left + 1], node_id + 1 + len(left), thresholds
    )
    if len({descendant["prediction"] for descendant in left + right}) == 1:
        return [leaf]
    threshold = float(thresholds[node.input][node.bin])
    split = leaf["split"] | {
        "featureIndex": node.input,
        "leftCategoriesOrThreshold": [threshold],
    }
    children = {"leftChild": left[0]["id"], "rightChild": right[0]["id"]}
    return [leaf | children | {"gain": node.gain, "split": split}, *left, *right]


class BlockForestClassifier(RandomForestClassifier):
    """Binary random forest using Gini impurity, fitted on scalar columns: features, then the label.

    The fitted model expects a feature vector. Cache the training data, as it is scanned repeatedly.
    ``release_input`` is called once that data is no longer needed, before any tree is grown.
    """

    def __init__(
        self,
        trees: int,
        max_depth: int,
        seed: int,
        release_input: Callable[[], None] = lambda: None,
    ):
        super().__init__(numTrees=trees, maxDepth=max_depth, impurity="gini", seed=seed)
        self._release = release_input

    def _fit(self, train_df: DataFrame) -> RandomForestClassificationModel:
        spark = train_df.sparkSession
        num_features = len(train_df.columns) - 1
        # Let MLlib reject invalid hyperparameters before any data is read.
        self._transfer_params_to_java()
        template, nodes = run_concurrently(
            spark,
            lambda: self._bare_forest(spark, num_features),
            lambda: self._nodes(train_df),
        )
        return template.with_nodes(nodes)

    def _bare_forest(self, spark: SparkSession, num_features: int) -> SavedForest:
        """Save a template forest with these params and single-leaf trees to be replaced later."""
        dummy_df = spark.range(1, numPartitions=1).select(
            array_to_vector(array_repeat(lit(0.0), num_features)).alias("features"),
            lit(0.0).alias("label", metadata=_BINARY_LABEL),
        )
        return SavedForest(spark, super()._fit(dummy_df))

    def _nodes(self, train_df: DataFrame) -> list[dict]:
        num_rows = train_df.count()
        fraction = min(_THRESHOLD_SAMPLE_ROWS / num_rows, 1.0)
        num_bins = min(self.getMaxBins(), num_rows)
        sample = sample_for_thresholds(train_df, fraction, self.getSeed())
        thresholds = [
            _compute_bin_thresholds(values, fraction * num_rows, num_bins)
            for values in sample.T[:-1]
        ]
        blocks_df = build_training_blocks(
            train_df, thresholds, self.getNumTrees(), self.getSeed()
        )
        with cached(blocks_df):
            blocks_df.count()
            self._release()
            trees = self._grow(
                blocks_df,
                [len(feature_thresholds) + 1 for feature_thresholds in thresholds],
            )
        return [
            {"treeID": tree_id, "nodeData": node}
            for tree_id, tree in enumerate(trees)
            for node in _serialize_subtree(tree, tree[0], 0, thresholds)
        ]

    def _grow(
        self, blocks_df: DataFrame, bins_per_feature: Sequence[int]
    ) -> list[list[_Node]]:
        spark = blocks_df.sparkSession
        trees = [[_Node(0, 0)] for _ in range(self.getNumTrees())]
        feature_subsets = generate_feature_subsets(
            spark, len(bins_per_feature), len(trees), self.getSeed()
        )
        node_stack = [(tree_id, root) for tree_id, (root,) in enumerate(trees)]
        while nodes_by_tree := _select_node_batch(
            node_stack,
            feature_subsets,
            bins_per_feature,
            self.getMaxMemoryInMB() * 2**20,
        ):
            routes = {
                tree_id: _build_routes(
                    trees[tree_id], nodes_by_tree[tree_id], max(bins_per_feature)
                )
                for tree_id in nodes_by_tree
            }
            histograms = aggregate_label_counts(
                blocks_df, len(bins_per_feature), len(trees), routes
            )
            for tree_id in get_tree_queue_order(spark, nodes_by_tree):
                for node, histogram in zip(nodes_by_tree[tree_id], histograms[tree_id]):
                    node_stack += [
                        (tree_id, child)
                        for child in self._extend(trees[tree_id], node, histogram)
                    ]
        return trees

    def _extend(
        self, tree: list[_Node], node: _Node, histogram: np.ndarray
    ) -> list[_Node]:
        """Split ``node`` or make it a leaf, and return the children that can be split further."""
        max_depth = self.getMaxDepth()
        if node.depth == max_depth:
            node.labels = histogram[0].sum(axis=0)
            return []
        children = _split_node(tree, node, histogram)
        return [
            child
            for child in children
            if child.depth < max_depth and child.labels.all()
        ]
