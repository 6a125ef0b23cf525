"""Feature standardisation, so that features with different units contribute equally to distances."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatworth.schemas import FEATURES


@dataclass(frozen=True)
class Scaler:
    """Standardises features by mean and population standard deviation. MLlib only supports the sample deviation.

    A constant feature has scale 1. A scaler fitted on an empty DataFrame has no means, and scales every value to null.
    """

    means: tuple[float | None, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame) -> Self:
        # Detect constant features by their range, since their computed deviation may be floating-point noise.
        summary = df.selectExpr(
            *(
                f"if(min({c}) < max({c}), array(avg({c}), stddev_pop({c})), array(min({c}), 1))"
                for c in FEATURES
            )
        ).first()
        means, stddevs = zip(*summary)
        return cls(
            means, tuple(stddev if 0 < stddev < math.inf else 1.0 for stddev in stddevs)
        )

    def scaled(self) -> list[Column]:
        """Return a z-score column ``z_NAME`` for each feature."""
        return [
            ((F.col(name) - F.lit(mean).cast("double")) / scale).alias(f"z_{name}")
            for name, mean, scale in zip(FEATURES, self.means, self.scales)
        ]
