"""Filter feed records and assign their listing ids."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatworth.functions.ids import NO_ID, listing_id

# The room-count search groups used to build training sets.
ROOM_GROUPS = ("1", "2", "3", "4")


def filter_by_groups(
    records: DataFrame, groups: Sequence[str] = ROOM_GROUPS
) -> DataFrame:
    return records.filter(F.col("src_group").isin(list(groups)))


@dataclass(frozen=True)
class SearchFilter:
    """Filters feed records by search criteria. Strings must match exactly; ``None`` accepts any value."""

    location: str | None = "Москва"
    deal_type: str | None = "sale"
    market: str | None = "secondary"
    groups: tuple[str, ...] = ROOM_GROUPS

    def apply(self, feed: DataFrame) -> DataFrame:
        criteria = {
            "location": self.location,
            "deal_type": self.deal_type,
            "object_type": self.market,
        }
        for column, value in criteria.items():
            if value is not None:
                feed = feed.filter(F.col(column) == value)
        return filter_by_groups(feed, self.groups)


# Snapshots cover one to four rooms; the stored tables cover one to three.
SNAPSHOT_FILTER = SearchFilter()
TABLE_FILTER = SearchFilter(groups=("1", "2", "3"))


def with_listing_id(records: DataFrame) -> DataFrame:
    """Add ``url_id``, using ``NO_ID`` for records without a valid id."""
    return records.withColumn("url_id", listing_id())


def filter_valid_listing_ids(records: DataFrame) -> DataFrame:
    """Add ``url_id`` and drop records without a valid listing id."""
    return with_listing_id(records).filter(F.col("url_id") != NO_ID)


def split_by_date(feed: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split the feed into up to ``max_batches`` batches of consecutive ``batch_date`` values, earliest first."""
    min_date, max_date = feed.agg(F.min("batch_date"), F.max("batch_date")).first()
    if min_date is None:
        return [feed]
    n_days = (max_date - min_date).days + 1
    bounds = sorted(
        {
            min_date + timedelta(days=n_days * i // max_batches)
            for i in range(max_batches + 1)
        }
    )
    return [
        feed.filter((F.col("batch_date") >= start) & (F.col("batch_date") < end))
        for start, end in pairwise(bounds)
    ]
