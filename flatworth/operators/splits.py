"""Deterministic train/test splits.

Each row is assigned to a split by an MD5 hash of its key. The assignment does not depend on row order, partitioning
or other rows, so it is reproducible across jobs and a listing stays in the same split as the table grows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatworth.functions.numbers import is_finite
from flatworth.schemas import TRAINING_COLUMNS

_ROWS_PER_BUCKET = 1_000_000


def _hash_threshold(fraction: float) -> str:
    """Return the hex string below which the given fraction of all hashes sorts."""
    if not 0 <= fraction < 1:
        raise ValueError(
            f"A held-out share must be at least 0 and below 1, not {fraction}."
        )
    return f"{int(fraction * 16**8):08x}"


def is_usable() -> Column:
    """Return a predicate matching rows whose features and price are all finite."""
    return is_finite(*TRAINING_COLUMNS)


@dataclass(frozen=True)
class Holdout:
    """Hash-based holdout split configuration. ``key`` names the columns that identify a row."""

    test_share: float = 0.2
    seed: int = 42
    key: Sequence[str] = ("url_id",)

    def digest(self) -> Column:
        """Return the MD5 hex digest of the seed and key values joined by ``:``, treating nulls as empty strings."""
        key_exprs = ", ".join(f"coalesce(string({name}), '')" for name in self.key)
        return F.expr(f"md5(concat_ws(':', '{self.seed:d}', {key_exprs}))")

    def side(self, validation_share: float = 0) -> Column:
        """Return the split label: ``test``, ``train`` or, if ``validation_share`` is nonzero, ``validation``."""
        digest = self.digest()
        split_col = F.when(digest < _hash_threshold(self.test_share), "test")
        if validation_share:
            split_col = split_col.when(
                digest < _hash_threshold(self.test_share + validation_share),
                "validation",
            )
        return split_col.otherwise("train")

    def fold(self, num_folds: int) -> Column:
        """Return the row's zero-based fold index. With five folds, fold 0 is the default test split."""
        digest = self.digest()
        return sum(
            (digest > _hash_threshold(i / num_folds)).cast("int")
            for i in range(1, num_folds)
        )

    def label(self, df: DataFrame, validation_share: float = 0) -> DataFrame:
        """Filter to usable rows and add a ``split`` column."""
        return df.filter(is_usable()).withColumn("split", self.side(validation_share))

    def train(self, df: DataFrame) -> DataFrame:
        return self.label(df).filter("split = 'train'").drop("split")

    def test(self, df: DataFrame) -> DataFrame:
        return self.label(df).filter("split = 'test'").drop("split")


def exact_split(df: DataFrame, holdout: Holdout = Holdout()) -> DataFrame:
    """Number rows in hash order as ``shuffle_no`` and hold out exactly the first ``test_share``, rounded up.

    To avoid sorting the whole table in one task, rows are bucketed by hash prefix and numbered within each bucket,
    then offset by the cumulative row count of the preceding buckets.
    """
    row_count = df.count()
    test_count = math.ceil(row_count * Fraction(holdout.test_share).limit_denominator())
    # Use 256 buckets for up to 256 million rows, and never more than 65,536 buckets.
    prefix_len = next((d for d in (2, 3) if row_count <= 16**d * _ROWS_PER_BUCKET), 4)
    hashed_df = df.withColumn("digest", holdout.digest()).withColumn(
        "bucket", F.substring("digest", 1, prefix_len)
    )
    bucket_sizes = hashed_df.groupBy("bucket").agg(F.count("*").alias("size"))
    bucket_offsets = bucket_sizes.selectExpr(
        "bucket", "sum(size) OVER (ORDER BY bucket) - size AS rows_before"
    )
    bucket_row_number = F.row_number().over(
        Window.partitionBy("bucket").orderBy("digest", *holdout.key)
    )
    return (
        hashed_df.withColumn("place", bucket_row_number)
        .join(F.broadcast(bucket_offsets), "bucket")
        .withColumn("shuffle_no", F.col("rows_before") + F.col("place"))
        .selectExpr(
            *df.columns,
            "shuffle_no",
            f"if(shuffle_no <= {test_count}, 'test', 'train') AS split",
        )
    )
