"""Listing change history, derived from the feed because the stored tables overwrite earlier values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatworth.functions.ids import NO_ID
from flatworth.operators.runs import value_runs
from flatworth.schemas import ARRIVAL_ORDER, FETCH_ORDER, MUTABLE_ATTRIBUTES
from flatworth.sources.scratch import ScratchDir, materialize


def listing_versions(records: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return every version of each listing's author, price and area, with its validity period (SCD Type 2).

    Records are ordered by fetch time, so late-arriving records are sequenced correctly.
    """
    deduplicated = records.select(
        "url_id", *FETCH_ORDER, *MUTABLE_ATTRIBUTES
    ).distinct()
    return value_runs(
        deduplicated, "url_id", FETCH_ORDER, MUTABLE_ATTRIBUTES, scratch
    ).selectExpr(
        "url_id",
        "run_no AS version_no",
        *(f"opening.{name}" for name in MUTABLE_ATTRIBUTES),
        "n_rows AS n_records",
        "opening.load_date AS valid_from",
        "successor.load_date AS valid_to",
    )


def price_changes(records: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return one row per record whose price differs from the listing's previous record in arrival order."""
    runs = value_runs(records, "url_id", ARRIVAL_ORDER, ["price"], scratch)
    return runs.filter("successor IS NOT NULL").selectExpr(
        "successor.src_seq",
        "url_id",
        "successor.load_date",
        "opening.price AS old_price",
        "successor.price AS new_price",
    )


def lifetimes(raw: DataFrame, records: DataFrame) -> DataFrame:
    """Compute when each listing was first and last seen, and how many days it has been absent."""
    deduplicated = records.select("url_id", "load_date", "src_seq").distinct()
    stored = raw.select("url_id", "load_date").filter(F.col("url_id") != NO_ID)
    listings = materialize(
        deduplicated.unionByName(stored, allowMissingColumns=True)
        .groupBy("url_id")
        .agg(
            F.min("load_date").alias("first_seen"),
            F.max("load_date").alias("last_seen"),
            F.count("src_seq").alias("n_records"),
            F.expr(
                "count(DISTINCT if(src_seq IS NULL, NULL, date(load_date))) AS n_days_seen"
            ),
        )
    )
    max_last_seen = listings.agg(F.max("last_seen")).scalar()
    return listings.withColumns(
        {
            "days_listed": F.datediff("last_seen", "first_seen"),
            "days_absent": F.datediff(max_last_seen, "last_seen"),
        }
    )
