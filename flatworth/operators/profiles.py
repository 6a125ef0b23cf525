"""Data profiling for the collected feed: exact counts, and sketches where exact results would need a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Each scan task produces a sketch. This is the maximum number that a single task should merge.
_SKETCHES_PER_MERGE = 4096


def rank_room_counts(records: DataFrame) -> DataFrame:
    """Count records per non-null room count, and rank the room counts by descending frequency."""
    counts = (
        records.filter("rooms_count IS NOT NULL")
        .groupBy("rooms_count")
        .agg(F.count("*").alias("n_records"))
    )
    return counts.withColumn(
        "count_rank",
        F.row_number().over(Window.orderBy(F.desc("n_records"), "rooms_count")),
    )


def listings_in_several_groups(records: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return the listings that appear in at least two of ``groups``, with each listing's most frequent group."""
    groups = sorted(set(groups))
    group_counts = (
        F.struct(
            F.count_if(F.col("src_group") == group).alias("n"),
            F.lit(group).alias("name"),
        )
        for group in groups
    )
    return (
        records.filter(F.col("src_group").isin(groups))
        .select("url_id", "src_group", "src_seq")
        .distinct()
        .groupBy("url_id")
        .agg(F.count("*").alias("n_records"), F.array(*group_counts).alias("tallies"))
        .withColumn("found", F.expr("filter(tallies, tally -> tally.n > 0)"))
        .filter("size(found) > 1")
        .selectExpr(
            "url_id",
            "size(found) AS n_groups",
            "array_join(found.name, ',') AS src_groups",
            "n_records",
            "element_at(found.name, int(array_position(found.n, array_max(found.n)))) AS main_group",
        )
    )


def estimate_reach(records: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Estimate each group's distinct listing count per day, per month and overall.

    Each record is added to one daily HyperLogLog sketch; longer periods merge the daily sketches.
    The default precision has a standard error of 0.6%.
    """
    daily_sketches = records.groupBy(
        "src_group", F.col("load_date").cast("date").alias("day")
    ).agg(F.hll_sketch_agg("url_id", precision_bits).alias("sketch"))
    periods = F.expr(
        "array(string(day), left(string(day), length(string(day)) - 3), 'all')"
    )
    return (
        daily_sketches.select(
            "src_group", F.explode(periods).alias("period_label"), "sketch"
        )
        .groupBy("src_group", "period_label")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_listings"))
    )


def estimate_percentiles(
    listings: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of finite prices and areas per room count, with a rank error of at most ``1 / accuracy``."""
    unpivoted = listings.unpivot(
        "rooms_count", ["price", "total_meters"], "measure", "value"
    )
    estimates = F.percentile_approx("value", [p / 100 for p in percentiles], accuracy)
    return (
        unpivoted.filter("abs(value) < double('Infinity')")
        .coalesce(_SKETCHES_PER_MERGE)
        .groupBy("rooms_count", "measure")
        .agg(
            F.count("*").alias("n_values"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("found"),
        )
        .select("*", F.explode("found").alias("percentile_no", "approx_value"))
        .select("rooms_count", "measure", "percentile_no", "n_values", "approx_value")
    )


def estimate_frequent_values(
    records: DataFrame, columns: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Find non-null values of ``columns`` that occur in at least a ``min_support`` fraction of rows, in one pass.

    The sketch is sized to keep the count error below ``0.1 * min_support * n_rows``. Every value with a frequency
    of at least ``min_support`` is therefore returned, and none below ``0.8 * min_support``.
    """
    threshold = 0.9 * min_support
    top_k = round(2 / min_support)
    max_tracked = round(40 / min_support)
    partial_sketches = records.groupBy(
        (F.spark_partition_id() % _SKETCHES_PER_MERGE).alias("team")
    ).agg(
        F.count("*").alias("n_rows"),
        *(
            F.expr(f"approx_top_k_accumulate({name}, {max_tracked}) AS {name}")
            for name in columns
        ),
    )
    estimates = (
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine({name}, {max_tracked}), {top_k}) AS {name}"
        )
        for name in columns
    )
    struct_arrays_sql = ", ".join(
        f"""transform({name}, top -> named_struct(
                'key_name', '{name}', 'key_value', string(top.item), 'approx_rows', top.count))"""
        for name in columns
    )
    # Group by a constant so that empty input yields no rows; Spark would otherwise fail combining zero sketches.
    return (
        partial_sketches.groupBy(F.lit(True))
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
        .selectExpr("n_rows", f"inline(concat({struct_arrays_sql}))")
        .filter(
            f"key_value IS NOT NULL AND approx_rows >= n_rows * double({threshold})"
        )
        .drop("n_rows")
    )
