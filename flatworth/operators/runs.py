"""Find runs of consecutive equal values within a key (gaps and islands), such as the versions of a listing.

A window over the key would sort the whole history of a hot key, such as a pinned listing, in one task. Instead, rows
are range-partitioned by key and sort order into equal-sized *slices*, so a hot key spans many slices. Runs are found
within each slice. Only a slice's first and last runs can cross its boundaries, so only those need to be merged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatworth.sources.scratch import ScratchDir


def value_runs(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_cols: Sequence[str],
    scratch: ScratchDir,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with equal ``value_cols``, using null-safe equality.

    ``key`` must be non-null and ``order_by`` unique within each key. The result has the key, ``run_no`` (from 1),
    ``n_rows``, and two structs of the other input columns: ``opening``, the run's first row, and
    ``successor``, the first row of the key's next run, or null. The result is backed by ``scratch``.
    """
    partial_runs = scratch.materialize(
        _runs_within_slices(df, key, order_by, value_cols)
    )
    edge_runs = _number_edge_runs(partial_runs, key, value_cols)
    merged_runs = edge_runs.groupBy(key, "run_no").agg(
        F.sum("n_rows").alias("n_rows"),
        F.min_by("opening", "slice").alias("opening"),
        F.max_by("successor", "slice").alias("successor"),
    )
    # Safe to broadcast: at most two rows per slice, and no more slices than shuffle partitions.
    offsets = edge_runs.groupBy("slice", key).agg(
        F.expr("min(run_no - piece_no) AS shift"),
        F.collect_list("piece_no").alias("edge_pieces"),
    )
    interior_runs = (
        partial_runs.join(F.broadcast(offsets), ["slice", key], "left")
        .filter("edge_pieces IS NULL OR NOT array_contains(edge_pieces, piece_no)")
        .selectExpr(
            key,
            "piece_no + coalesce(shift, 0) AS run_no",
            "n_rows",
            "opening",
            "successor",
        )
    )
    return interior_runs.unionByName(merged_runs)


def _opening_fields(names: Sequence[str]) -> list[Column]:
    return [F.col(f"opening.{name}") for name in names]


def _runs_within_slices(
    df: DataFrame, key: str, order_by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Find each key's partial runs within each slice, numbered from 1 in ``piece_no``."""
    slice_window = Window.partitionBy(key, "slice").orderBy(*_opening_fields(order_by))
    unbounded_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    current_values = F.struct(*_opening_fields(value_cols))
    row = F.struct(*(name for name in df.columns if name != key))
    return (
        df.repartitionByRange(key, *order_by)
        .select(F.spark_partition_id().alias("slice"), key, row.alias("opening"))
        .withColumns(
            {
                "opens_run": ~current_values.eqNullSafe(
                    F.lag(current_values).over(slice_window)
                ),
                "place": F.row_number().over(slice_window),
                "end_place": F.count("*").over(unbounded_window) + 1,
            }
        )
        .filter("opens_run")
        .select(
            "slice",
            key,
            F.row_number().over(slice_window).cast("bigint").alias("piece_no"),
            (
                F.coalesce(F.lead("place").over(slice_window), "end_place")
                - F.col("place")
            ).alias("n_rows"),
            "opening",
            F.lead("opening").over(slice_window).alias("successor"),
        )
    )


def _number_edge_runs(
    partial_runs: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Assign the final ``run_no`` to each slice's first and last partial run. Parts of one run share the number."""
    partial_run = F.struct(key, "piece_no", "n_rows", "opening", "successor")
    edge_runs = (
        partial_runs.groupBy("slice")
        .agg(
            F.array_distinct(F.array(F.min(partial_run), F.max(partial_run))).alias(
                "ends"
            )
        )
        .select("slice", F.inline("ends"))
    )
    key_window = Window.partitionBy(key).orderBy("slice", "piece_no")
    current_values = F.struct(*_opening_fields(value_cols))
    runs_since_last_edge = (
        F.when(
            F.lag("slice").over(key_window) == F.col("slice"),
            F.col("piece_no") - F.lag("piece_no").over(key_window),
        )
        .when(current_values.eqNullSafe(F.lag(current_values).over(key_window)), 0)
        .otherwise(F.col("piece_no"))
    )
    return edge_runs.withColumn("step", runs_since_last_edge).withColumns(
        {
            "run_no": F.sum("step").over(key_window),
            "successor": F.coalesce("successor", F.lead("opening").over(key_window)),
        }
    )
