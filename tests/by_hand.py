"""NumPy reference implementations used to validate the Spark models and metrics."""

import numpy as np
import pandas as pd


def to_pandas(data):
    """Convert a Spark DataFrame or Arrow table to a pandas DataFrame."""
    return (data.toArrow() if hasattr(data, "toArrow") else data).to_pandas()


def encode(train_df, df, numeric_columns, categorical_columns):
    """Standardise and one-hot encode ``df`` as fitted on ``train_df``, and add an intercept."""
    numeric_columns = list(numeric_columns)
    scale = (
        train_df[numeric_columns]
        .std(ddof=0)
        .where(train_df[numeric_columns].nunique() > 1, 1)
    )
    features = [(df[numeric_columns] - train_df[numeric_columns].mean()) / scale]
    for name in categorical_columns:
        for level in sorted(set(train_df[name].fillna("nan"))):
            features.append(
                (df[name].fillna("nan") == level)
                .astype(float)
                .rename(f"{name}_{level}")
            )
    return pd.concat(features, axis=1).assign(intercept=1.0)


def _penalty_matrix(features, strength):
    return np.diag([0.0 if name == "intercept" else strength for name in features])


def fit_ridge(features, target, alpha=1.0):
    """Fit ridge regression in closed form and return the coefficients."""
    x = features.to_numpy()
    coefficients = np.linalg.solve(
        x.T @ x + _penalty_matrix(features, alpha), x.T @ target.to_numpy()
    )
    return pd.Series(coefficients, features.columns)


def sigmoid(log_odds):
    """Convert log odds to probabilities."""
    return 1 / (1 + np.exp(-log_odds))


def fit_logistic(features, labels, c=1.0):
    """Fit L2-regularised logistic regression with Newton's method and return the coefficients."""
    x = features.to_numpy()
    penalty = _penalty_matrix(features, 1 / c)
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        p = sigmoid(x @ weights)
        gradient = x.T @ (p - labels.to_numpy()) + penalty @ weights
        weights -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, gradient)
    return pd.Series(weights, features.columns)


def auc(labels, scores):
    """Compute ROC AUC over all positive-negative pairs, counting ties as half correct."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def assign_deciles(count):
    """Return the decile of each position in a ranking of ``count`` items."""
    return np.maximum(1, -(-10 * np.arange(count) // max(count - 1, 1)))


def inertia(points, labels):
    """Compute the sum of squared distances from each point to its cluster centroid."""
    return sum(
        ((points[labels == k] - points[labels == k].mean(0)) ** 2).sum()
        for k in set(labels)
    )


def assign_nearest_centres(points, centres):
    """Return the index of each point's nearest cluster centre."""
    return ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)


def best_kmeans_inertia(points, n_clusters, starts):
    """Return the lowest inertia from Lloyd's algorithm over ``starts`` random initialisations."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(starts):
        labels = assign_nearest_centres(
            points, rng.choice(np.unique(points, axis=0), n_clusters, replace=False)
        )
        for _ in range(100):
            labels = assign_nearest_centres(
                points, np.array([points[labels == k].mean(0) for k in set(labels)])
            )
        inertias.append(inertia(points, labels))
    return min(inertias)


def silhouette(points, labels):
    """Compute the mean silhouette coefficient over all points."""
    scores = []
    for point, label in zip(points, labels):
        distances = np.linalg.norm(points - point, axis=1)
        n_other_members = (labels == label).sum() - 1
        intra_dist = distances[labels == label].sum() / max(n_other_members, 1)
        inter_dist = min(
            distances[labels == other].mean() for other in set(labels) - {label}
        )
        is_defined = n_other_members > 0 and max(intra_dist, inter_dist) > 0
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist) if is_defined else 0
        )
    return np.mean(scores)
