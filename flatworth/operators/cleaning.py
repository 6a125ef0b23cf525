"""Turn listing records into training data: deduplicate, cap, then filter."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatworth.operators.ranking import last_per_key, top_per_group
from flatworth.operators.selection import ROOM_GROUPS, filter_by_groups
from flatworth.schemas import (
    ATTRIBUTES,
    FEATURES,
    FETCH_ORDER,
    TEXT,
    TRAINING_COLUMNS,
    build_schema,
)
from flatworth.sources.frames import create_small_df
from flatworth.sources.scratch import materialize

# Default number of newest listings kept per room group. Ids increase over time, so the newest have the highest ids.
GROUP_CAP = 1500

GROUP_KEY = ("src_group", "url_id")
UNKNOWN_ROOMS = -1


@dataclass(frozen=True)
class Limits:
    """Inclusive upper bounds of the market that the models cover. A null area or price fails the check."""

    max_area: float = 90
    max_price: int = 55_000_000

    def area_ok(self) -> Column:
        return F.col("total_meters") <= self.max_area

    def price_ok(self) -> Column:
        return F.col("price") <= self.max_price

    def passed(self, keep_null_rooms: bool = False) -> Column:
        """Combine all checks into one predicate. Stored tables require a room count; snapshot training sets do not."""
        return self.area_ok() & self.price_ok() & has_valid_room_count(keep_null_rooms)


def has_valid_room_count(keep_null: bool) -> Column:
    rooms = F.col("rooms_count")
    return ~rooms.eqNullSafe(UNKNOWN_ROOMS) if keep_null else rooms != UNKNOWN_ROOMS


def filter_within_limits(raw: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Return the raw rows within the limits, projected to the processed table's schema."""
    return raw.filter(limits.passed()).select("url_id", *TRAINING_COLUMNS)


def _top_ids_per_group(listings: DataFrame, cap: int) -> DataFrame:
    return top_per_group(listings, ["src_group"], [F.desc("url_id")], cap, "id_rank")


def get_latest_listings(
    records: DataFrame,
    order_by: Sequence[str],
    columns: Sequence[str],
    cap: int | None = None,
) -> DataFrame:
    """Return the latest record for each group and listing.

    If ``cap`` is set, keep only each group's ``cap`` highest ids and add ``id_rank``.
    """
    listings = last_per_key(records, GROUP_KEY, order_by, columns)
    return listings if cap is None else _top_ids_per_group(listings, cap)


def filter_within_cap(records: DataFrame, cap: int) -> DataFrame:
    """Keep the records of each group's ``cap`` highest ids, using only the two key columns to rank them."""
    return records.join(
        _top_ids_per_group(records.select(*GROUP_KEY).distinct(), cap),
        list(GROUP_KEY),
        "left_semi",
    )


def prefilter_by_cap(records: DataFrame, cap: int) -> DataFrame:
    """Return a close superset of the ``filter_within_cap`` result, without shuffling records or listings.

    Ids are hashed into buckets. The bucket maxima are distinct, so an id below ``cap`` of them is outside the cap.
    """
    bucket = F.pmod(F.xxhash64("url_id"), F.lit(4 * cap + 1))
    max_ids = records.groupBy("src_group", bucket).agg(F.max("url_id").alias("url_id"))
    bounds = (
        _top_ids_per_group(max_ids, cap)
        .filter(F.col("id_rank") == cap)
        .selectExpr("src_group", "url_id AS lowest_id")
    )
    with_bounds = records.join(F.broadcast(bounds), "src_group", "left")
    return with_bounds.filter("lowest_id IS NULL OR url_id >= lowest_id").drop(
        "lowest_id"
    )


def count_beyond_cap(records: DataFrame, cap: int) -> int:
    """Count the listings excluded by ``cap``, summed over all groups."""
    listing_counts = records.groupBy("src_group").agg(
        F.count_distinct("url_id").alias("n")
    )
    return (
        listing_counts.agg(F.sum(F.greatest(F.col("n") - cap, F.lit(0)))).first()[0]
        or 0
    )


def build_training_set(
    records: DataFrame,
    order_by: Sequence[str],
    cap: int | None = None,
    limits: Limits = Limits(),
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the features, price and ``passthrough_cols`` of each group's newest listings that are within the limits.

    The filter is deliberately applied last: a listing whose latest record fails is dropped rather than represented
    by a stale record, and still counts towards its group's cap.
    """
    columns = (*TRAINING_COLUMNS, *passthrough_cols)
    valid_listings = get_latest_listings(records, order_by, columns, cap).filter(
        limits.passed(keep_null_rooms=True)
    )
    return valid_listings.select(*GROUP_KEY, *columns)


def get_latest_fetched_records(records: DataFrame) -> DataFrame:
    """Return the most recently fetched record and the record count for each group and listing."""
    # Count separately, so that deduplication shuffles three columns rather than whole records.
    counts = records.groupBy(*GROUP_KEY).agg(
        F.count_distinct("src_seq").alias("n_records")
    )
    latest = last_per_key(
        records, GROUP_KEY, FETCH_ORDER, ("src_seq", "load_date", *ATTRIBUTES)
    )
    return counts.join(latest, list(GROUP_KEY))


def get_latest_valid_rows(
    raw: DataFrame, records: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Return each listing's latest row among those within the limits, preferring the feed over the table on ties."""
    history = records.unionByName(raw, allowMissingColumns=True).filter(limits.passed())
    return last_per_key(
        history, ["url_id"], FETCH_ORDER, (*FETCH_ORDER, *TRAINING_COLUMNS)
    )


def count_funnel_stages(
    records: DataFrame,
    order_by: Sequence[str],
    groups: Sequence[str] = ROOM_GROUPS,
    cap: int = GROUP_CAP,
    limits: Limits = Limits(),
) -> DataFrame:
    """Count each group's rows after each stage of ``build_training_set``, and those left with no null features."""
    n_records = F.count("*").alias("n_records")
    listings = materialize(
        last_per_key(
            filter_by_groups(records, groups),
            GROUP_KEY,
            order_by,
            TRAINING_COLUMNS,
            n_records,
        )
    )
    checks = {
        "n_capped": F.lit(True),
        "n_area_ok": limits.area_ok(),
        "n_price_ok": limits.price_ok(),
        "n_rooms_ok": has_valid_room_count(keep_null=True),
        "n_complete": F.expr(" AND ".join(f"{name} IS NOT NULL" for name in FEATURES)),
    }
    stage_counts, cumulative_check = [], F.lit(True)
    for name, check in checks.items():
        cumulative_check &= check
        stage_counts.append(F.count_if(cumulative_check).alias(name))
    after_cap = (
        _top_ids_per_group(listings, cap).groupBy("src_group").agg(*stage_counts)
    )
    before_cap = listings.groupBy("src_group").agg(
        F.sum("n_records").alias("n_records"), F.count("*").alias("n_distinct")
    )
    groups_df = create_small_df(
        listings.sparkSession,
        build_schema(src_group=TEXT),
        ({"src_group": g} for g in groups),
    )
    return (
        groups_df.join(before_cap, "src_group", "left")
        .join(after_cap, "src_group", "left")
        .fillna(0)
    )
