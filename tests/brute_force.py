"""In-memory NumPy reference implementations of the models."""

import numpy as np

from flatworth.schemas import FEATURES


def build_feature_matrix(rows) -> np.ndarray:
    return np.array([[row[name] for name in FEATURES] for row in rows], dtype=float)


def find_nearest_neighbours(points, queries, scales, k=5) -> np.ndarray:
    with np.errstate(over="ignore"):
        squared_distances = (((queries[:, None] - points[None]) / scales) ** 2).sum(
            axis=2
        )
    return np.argsort(squared_distances.round(9), axis=1, kind="stable")[:, :k]


def build_design_matrix(rows) -> np.ndarray:
    return np.array([[1.0, *(row[name] for name in FEATURES)] for row in rows])


def fit_least_squares(rows) -> np.ndarray:
    return np.linalg.lstsq(build_design_matrix(rows), [row["price"] for row in rows])[0]


def rmse(coefficients, rows) -> float | None:
    if not rows:
        return None
    return float(
        np.sqrt(
            np.mean(
                (
                    build_design_matrix(rows) @ coefficients
                    - [row["price"] for row in rows]
                )
                ** 2
            )
        )
    )


def predict_by_least_squares(train, test) -> np.ndarray:
    return build_design_matrix(test) @ fit_least_squares(train)


def compute_least_squares_metrics(train, test) -> dict[str, float]:
    prices = np.array([row["price"] for row in test])
    errors = predict_by_least_squares(train, test) - prices
    mse = np.mean(errors**2)
    return {
        "mae": np.abs(errors).mean(),
        "mse": mse,
        "rmse": np.sqrt(mse),
        "r2": 1 - mse / prices.var(),
    }
