"""The linear model, which is the only kind that is served."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from flatworth.models.moments import compute_moments, solve_least_squares
from flatworth.schemas import COEFFICIENTS, DOUBLE, FEATURES, WEIGHTS, build_schema


def _weighted_sum(coefficients: Iterable[str]) -> Column:
    intercept, *weights = coefficients
    return F.expr(
        intercept
        + "".join(f" + {weight} * {name}" for weight, name in zip(weights, FEATURES))
    )


def per_row_model_prediction() -> Column:
    """The prediction for rows that each carry a model in their coefficient columns."""
    return _weighted_sum(COEFFICIENTS)


@dataclass(frozen=True)
class LinearModel:
    """Predicts its intercept plus each weight times its feature."""

    name: str
    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def from_row(cls, row: Row) -> Self:
        return cls(
            row["model_name"], row["intercept"], tuple(row[name] for name in WEIGHTS)
        )

    def as_row(self) -> dict:
        return {
            "model_name": self.name,
            "intercept": self.intercept,
            **dict(zip(WEIGHTS, self.weights)),
        }

    def prediction(self) -> Column:
        """A plain expression, so scoring needs no join, broadcast or Python worker."""
        return _weighted_sum(_coefficient_literals(self))


def _coefficient_literals(model: LinearModel) -> list[str]:
    return [f"double('{value}')" for value in (model.intercept, *model.weights)]


def coefficients_array(models: Iterable[LinearModel]) -> Column:
    """A constant array with a struct of coefficients for each model."""
    structs = ", ".join(
        f"struct({', '.join(_coefficient_literals(model))})" for model in models
    )
    return F.expr(f"array({structs})").cast(
        ArrayType(build_schema(**dict.fromkeys(COEFFICIENTS, DOUBLE)))
    )


def model_prediction(model: LinearModel | None) -> Column:
    """The model's prediction, or null if there is no model."""
    return model.prediction() if model else F.lit(None).cast("double")


def fit_linear(train: DataFrame, name: str) -> LinearModel | None:
    """Unregularised least squares with intercept on usable rows, in one pass. No rows give no model."""
    fit = (
        solve_least_squares(compute_moments(train))
        .select(F.lit(name).alias("model_name"), *COEFFICIENTS)
        .first()
    )
    return None if fit["intercept"] is None else LinearModel.from_row(fit)
