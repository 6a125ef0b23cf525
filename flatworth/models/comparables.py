"""Predict a flat's price as the mean price of its k nearest neighbours."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatworth.models.neighbours import nearest_neighbours

_MEAN_PRICE = "aggregate(neighbours.price, double(0), (total, price) -> total + price) / size(neighbours)"


def predict_by_neighbours(
    train: DataFrame, test: DataFrame, key: Sequence[str] = ("url_id",)
) -> DataFrame:
    """Add ``prediction`` and ``last_distance`` from the five nearest training rows, breaking ties by lowest key."""
    return nearest_neighbours(test, train, (*key, "price")).selectExpr(
        *test.columns,
        f"{_MEAN_PRICE} AS prediction",
        "element_at(neighbours.distance, -1) AS last_distance",
    )


def _explode_neighbours(knn_df: DataFrame, key: str) -> DataFrame:
    return (
        knn_df.selectExpr(key, "neighbours", f"{_MEAN_PRICE} AS mean_price")
        .selectExpr(key, "mean_price", "posexplode(neighbours) AS (place, neighbour)")
        .withColumn("neighbour_rank", F.col("place") + 1)
    )


def approximate_neighbours(
    train: DataFrame, test: DataFrame, reach: float = 0
) -> DataFrame:
    """Return five approximate nearest neighbours per test listing, ranked by distance, and their mean price.

    By default only the listing's own region is searched. A region holds thousands of listings, so few lie near
    its boundary.
    """
    by_distance = "array_sort(neighbours, (a, b) -> int(a.distance > b.distance) - int(a.distance < b.distance))"
    knn_df = nearest_neighbours(test.drop("price"), train, reach=reach).withColumn(
        "neighbours", F.expr(by_distance)
    )
    return _explode_neighbours(knn_df, "url_id").selectExpr(
        "url_id",
        "neighbour_rank",
        "neighbour.url_id AS neighbour_id",
        "neighbour.distance",
        "mean_price AS prediction",
    )


def find_comparables(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the five listings most similar to each valid request, with their mean price as ``estimate``."""
    return _explode_neighbours(
        nearest_neighbours(requests, listings), "request_id"
    ).selectExpr(
        "request_id",
        "neighbour_rank",
        "neighbour.url_id",
        "neighbour.distance",
        "neighbour.price",
        "mean_price AS estimate",
    )
