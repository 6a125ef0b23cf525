"""Schemas for all datasets. Amounts are in roubles, areas in square metres, and timestamps have no time zone."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# The 18 listing attributes provided by the collector, in storage order.
ATTRIBUTE_TYPES = {
    "author": TEXT,
    "author_type": TEXT,
    "url": TEXT,
    "location": TEXT,
    "deal_type": TEXT,
    "accommodation_type": TEXT,
    "floor": INT,
    "floors_count": INT,
    "rooms_count": INT,
    "total_meters": DOUBLE,
    "price_per_month": DOUBLE,
    "commissions": DOUBLE,
    "price": BIGINT,
    "district": TEXT,
    "street": TEXT,
    "house_number": TEXT,
    "underground": TEXT,
    "residential_complex": TEXT,
}
ATTRIBUTES = tuple(ATTRIBUTE_TYPES)
NUMERIC_ATTRIBUTES = tuple(
    name for name, data_type in ATTRIBUTE_TYPES.items() if data_type != TEXT
)

# Columns that an upsert may update in the raw table. All other columns keep their initial value.
MUTABLE_ATTRIBUTES = ("author", "price", "total_meters")

# Model features, in the same order as their weights, and the target column.
FEATURES = ("rooms_count", "floor", "floors_count", "total_meters")
TRAINING_COLUMNS = (*FEATURES, "price")
TRAINING_TYPES = {name: ATTRIBUTE_TYPES[name] for name in TRAINING_COLUMNS}
WEIGHTS = tuple(f"w_{name}" for name in FEATURES)
COEFFICIENTS = ("intercept", *WEIGHTS)

# Sort keys for ordering records by arrival, by fetch time, and by position in the snapshot folder.
ARRIVAL_ORDER = ("batch_date", "src_seq")
FETCH_ORDER = ("load_date", "src_seq")
SNAPSHOT_ORDER = ("load_date", "file_name", "record_no")
# Within the same minute, collected snapshot records count as newer than archived ones.
COMBINED_SNAPSHOT_ORDER = ("load_date", "is_collected", "file_name", "record_no")

FEED_SCHEMA = build_schema(
    src_seq=BIGINT,
    batch_date=DATE,
    load_date=TIMESTAMP_NTZ,
    src_group=TEXT,
    object_type=TEXT,
    **ATTRIBUTE_TYPES,
)
RAW_SCHEMA = build_schema(url_id=BIGINT, load_date=TIMESTAMP_NTZ, **ATTRIBUTE_TYPES)
PROCESSED_SCHEMA = build_schema(url_id=BIGINT, **TRAINING_TYPES)
TRAINING_FILE_SCHEMA = build_schema(row_index=BIGINT, **TRAINING_TYPES)
PACKED_FILES_SCHEMA = build_schema(file_name=TEXT, content=TEXT)
PACKED_SNAPSHOTS_SCHEMA = build_schema(
    file_name=TEXT, modified_at=TIMESTAMP_NTZ, content=TEXT
)
REJECTED_FILES_SCHEMA = build_schema(file_name=TEXT, status=TEXT)
REQUESTS_SCHEMA = build_schema(
    request_id=BIGINT, received_at=TIMESTAMP_NTZ, caller=TEXT, body=TEXT
)
SAVED_MODELS_SCHEMA = build_schema(
    model_name=TEXT, **dict.fromkeys(COEFFICIENTS, DOUBLE)
)
