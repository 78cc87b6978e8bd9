"""Brute-force reference implementations used to verify the distributed implementations."""

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd

from riskloom.sources.tables import table_path
from tests.helpers import run_sql


def query_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a SQL query and return a pandas DataFrame indexed and sorted by ``row_id``."""
    columns, rows = run_sql(data_dir, sql)
    return pd.DataFrame(rows, columns=columns).set_index("row_id").sort_index()


def encode(
    df: pd.DataFrame, train_df: pd.DataFrame, numeric_cols, categorical_cols=()
) -> np.ndarray:
    """Return standardised numeric features followed by one-hot categorical features, both fitted on ``train_df``."""
    features = []
    for name in numeric_cols:
        std = train_df[name].std(ddof=0) if train_df[name].nunique() > 1 else 1.0
        features.append((df[name] - train_df[name].mean()) / std)
    for name in categorical_cols:
        features += [
            [value == category for value in df[name]]
            for category in set(train_df[name])
        ]
    return np.array(features, dtype=float).T


def fit_balanced_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Fit with Newton's method and return the coefficients, with the intercept last."""
    design = np.column_stack([features, np.ones(len(features))])
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    coefficients = np.zeros(design.shape[1])
    for _ in range(60):
        scores = sigmoid(design @ coefficients)
        gradient = design.T @ (weights * (scores - labels)) + penalty @ coefficients
        hessian = (design.T * (weights * scores * (1 - scores))) @ design + penalty
        coefficients -= np.linalg.solve(hessian, gradient)
    assert np.abs(gradient).max() < 1e-6
    return coefficients


def sigmoid(margins):
    return 1 / (1 + np.exp(-margins))


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def neighbours(ids, points: np.ndarray, k: int) -> list[tuple]:
    """Return each point's exact ``k`` nearest neighbours as (id, rank, neighbour id, distance) rows."""
    rows = []
    for point_id, point in zip(ids, points, strict=True):
        distances = np.linalg.norm(points - point, axis=1).tolist()
        nearest = sorted(
            pair for pair in zip(distances, ids, strict=True) if pair[1] != point_id
        )[:k]
        rows += [
            (point_id, rank, other_id, distance)
            for rank, (distance, other_id) in enumerate(nearest, start=1)
        ]
    return rows


def components(edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    root = {node: node for edge in edges for node in edge}
    while any(root[a] != root[b] for a, b in edges):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


class ReferenceModel:
    """A deployed model loaded directly from its tables. Computes exact Shapley values by enumerating all coalitions."""

    def __init__(self, model_dir: str, name: str):
        inputs, nodes = (
            pd.read_parquet(table_path(model_dir, table))
            for table in ("model_inputs", "model_nodes")
        )
        self.inputs = list(
            inputs[inputs.model_name == name].sort_values("input_id").itertuples()
        )
        self.trees = defaultdict(dict)
        for node in nodes[nodes.model_name == name].itertuples():
            self.trees[node.tree_no][node.node_no] = node

    def features(self, row) -> dict[str, float]:
        return {
            spec.feature: (
                float(row[spec.input_column] == spec.category)
                if spec.kind == "cat"
                else (row[spec.input_column] - spec.center) / spec.spread
            )
            for spec in self.inputs
        }

    def value(self, row, known) -> float:
        features = self.features(row)
        return sum(
            self._tree_value(tree, features, known) for tree in self.trees.values()
        )

    def shapley_values(self, row) -> list[float]:
        features = self.features(row)
        contributions = dict.fromkeys(features, 0.0)
        for tree in self.trees.values():
            players = {node.feature for node in tree.values() if not node.is_leaf}
            coalitions = (
                frozenset(c)
                for size in range(len(players) + 1)
                for c in combinations(players, size)
            )
            payoffs = {
                coalition: self._tree_value(tree, features, coalition)
                for coalition in coalitions
            }
            for coalition in payoffs:
                for player in players - coalition:
                    inverse_weight = len(players) * math.comb(
                        len(players) - 1, len(coalition)
                    )
                    contributions[player] += (
                        payoffs[coalition | {player}] - payoffs[coalition]
                    ) / inverse_weight
        return list(contributions.values())

    def _tree_value(self, tree, features, known, node_id: int = 1) -> float:
        node = tree[node_id]
        if node.is_leaf:
            return node.leaf_value
        if node.feature in known:
            return self._tree_value(
                tree,
                features,
                known,
                2 * node_id + int(features[node.feature] >= node.threshold),
            )
        children = (2 * node_id, 2 * node_id + 1)
        return (
            sum(
                tree[child].cover * self._tree_value(tree, features, known, child)
                for child in children
            )
            / node.cover
        )
