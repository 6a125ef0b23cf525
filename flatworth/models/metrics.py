"""Regression metrics comparing ``prediction`` with ``price``. Each aggregate is null if there are no predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MSE = "avg((prediction - price) * (prediction - price))"
_METRICS = {
    "bias": "avg(prediction - price)",
    "mae": "avg(abs(prediction - price))",
    "mse": _MSE,
    "rmse": f"sqrt({_MSE})",
    # If all prices are equal the variance is zero, so a perfect fit scores 1 and any other fit scores 0.
    "r2": f"if(min(price) = max(price), double({_MSE} = 0), 1 - try_divide({_MSE}, var_pop(price)))",
}

# Accuracy metrics are used to compare models; drift metrics are used to monitor the served model.
ACCURACY_METRICS = ("mae", "mse", "rmse", "r2")
DRIFT_METRICS = ("bias", "mae", "rmse")

REPORT_FORMAT = "RMSE = %.4f; MAE = %.4f; R² = %.4f"


def metric_columns(*names: str) -> list[Column]:
    return [F.expr(f"{_METRICS[name]} AS {name}") for name in names]


def _format_four_decimals(name: str) -> Column:
    """Format a column to four decimal places.

    Java's ``%.4f`` rounds a double's shortest decimal representation, which is inexact for large values.
    """
    exact_sql = f"string(bigint({name}) + cast(bround({name} % 1, 4) AS decimal(5, 4)))"
    return F.expr(
        f"if(abs({name}) BETWEEN 1 AND 9e18, {exact_sql}, format_string('%.4f', {name}))"
    )


def format_metrics_report() -> Column:
    """Format each row's ``rmse``, ``mae`` and ``r2`` as one line of text."""
    return F.format_string(
        REPORT_FORMAT.replace("%.4f", "%s"),
        *map(_format_four_decimals, ("rmse", "mae", "r2")),
    )
