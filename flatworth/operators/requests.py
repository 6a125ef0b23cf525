"""Parse and validate price requests, and build their responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from flatworth.functions.numbers import parse_double
from flatworth.functions.prices import format_prediction
from flatworth.schemas import FEATURES, TEXT, build_schema

# Maps each model feature to its request field.
REQUEST_FIELDS = {
    "rooms_count": "rooms",
    "floor": "floor",
    "floors_count": "total_floors",
    "total_meters": "area",
}
STATUSES = ("ok", "malformed", "floor_above_total", "negative_area")

# Clients send numbers as JSON strings, so the fields are read as text.
_BODY_SCHEMA = build_schema(**dict.fromkeys(REQUEST_FIELDS.values(), TEXT))
_ENVELOPE_SCHEMA = build_schema(items=ArrayType(_BODY_SCHEMA), damage=TEXT)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def _parse_request_body(requests: DataFrame) -> DataFrame:
    """Add a string column for each feature, which is null unless the body is exactly one JSON object.

    ``from_json`` ignores anything after the first value, so the body is wrapped in an array between two sentinels
    that contain its hash. The sentinels are parsed as the first and third elements only if the body is a single value.
    """
    digest = "string(xxhash64(body))"
    sentinel = f"""concat('{{"area":"', {digest}, '"}}')"""
    envelope = F.expr(
        f"""concat('{{"items":[', {sentinel}, ',', body, ',', {sentinel}, ']}}')"""
    )
    is_well_formed = f"""parsed.damage IS NULL AND size(parsed.items) = 3
                 AND get(parsed.items, 0).area = {digest} AND get(parsed.items, 2).area = {digest}"""
    return (
        requests.withColumn(
            "parsed", F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
        )
        .withColumn(
            "parsed", F.expr(f"if({is_well_formed}, get(parsed.items, 1), NULL)")
        )
        .withColumns(
            {
                feature: F.col(f"parsed.{field}")
                for feature, field in REQUEST_FIELDS.items()
            }
        )
    )


def validate(requests: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per ``request_id`` with the ``passthrough_cols``, a ``status`` and the four features.

    A request is ``malformed``, with null features, unless all four fields hold finite decimal numbers. It is then
    checked for ``floor_above_total`` and ``negative_area``. Anything else is ``ok``, even with implausible values.
    """
    is_incomplete = " OR ".join(f"{name} IS NULL" for name in FEATURES)
    status = f"""CASE WHEN {is_incomplete} THEN 'malformed' WHEN floors_count < floor THEN 'floor_above_total'
                      WHEN total_meters < 0 THEN 'negative_area' ELSE 'ok' END"""
    features = (
        f"if(status = 'malformed', NULL, {name}) AS {name}" for name in FEATURES
    )
    # Deduplicate after parsing, so that four numbers are shuffled rather than the whole body.
    return (
        _parse_request_body(requests)
        .withColumns({name: parse_double(name) for name in FEATURES})
        .groupBy("request_id", *passthrough_cols)
        .agg(*(F.first(name).alias(name) for name in FEATURES))
        .withColumn("status", F.expr(status))
        .selectExpr("request_id", *passthrough_cols, "status", *features)
    )


def filter_valid_requests(requests: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the requests that pass validation, with their features."""
    return validate(requests, *passthrough_cols).filter("status = 'ok'").drop("status")


def with_prediction(validated: DataFrame, prediction: Column) -> DataFrame:
    """Add ``prediction`` to valid requests, with status ``no_model`` if null or ``negative_prediction`` if negative."""
    status = """CASE WHEN status <> 'ok' THEN status WHEN prediction IS NULL THEN 'no_model'
                     WHEN prediction < 0 THEN 'negative_prediction' ELSE 'ok' END"""
    scored = validated.withColumn(
        "prediction", F.when(F.col("status") == "ok", prediction).cast("double")
    )
    return scored.withColumn("status", F.expr(status))


def build_responses(
    validated: DataFrame, model_name: str | None, prediction: Column
) -> DataFrame:
    """Build the response to each request. ``result`` is the client-facing value: a formatted price, or ``error``."""
    price = F.col("prediction")
    return with_prediction(validated, prediction).select(
        "request_id",
        "status",
        F.lit(model_name).cast("string").alias("model_name"),
        price,
        F.when(price.isNull(), "error")
        .otherwise(format_prediction(price))
        .alias("result"),
    )


def outside_training_range(requests: DataFrame, train: DataFrame) -> DataFrame:
    """Return one row per request and feature whose value is outside the range of the training data."""
    ranges = train.selectExpr(
        *(f"array(min({name}), max({name})) AS {name}" for name in FEATURES)
    ).first()
    checks = (
        F.struct(
            F.lit(name).alias("feature"),
            F.col(name).alias("request_value"),
            F.lit(ranges[name][0]).cast("double").alias("train_min"),
            F.lit(ranges[name][1]).cast("double").alias("train_max"),
        )
        for name in FEATURES
    )
    return requests.select("request_id", F.inline(F.array(*checks))).filter(
        "request_value NOT BETWEEN train_min AND train_max"
    )
