import csv
import io
from datetime import datetime
from decimal import Decimal
from itertools import product

from pyspark.sql import functions as F
from flatworth.functions.ids import id_status, listing_id
from flatworth.functions.numbers import is_finite, parse_double, parse_integer
from flatworth.functions.prices import Amount, format_prediction
from flatworth.functions.stamps import format_minute_timestamp, extract_timestamp
from flatworth.schemas import BIGINT, DOUBLE, INT, TEXT, TIMESTAMP_NTZ, build_schema
from flatworth.sources.frames import create_small_df


def evaluate_expression(spark, expression, inputs, column="x", data_type=TEXT) -> list:
    df = create_small_df(
        spark,
        build_schema(**{column: data_type}),
        ({column: value} for value in inputs),
    )
    return [row[0] for row in df.select(expression).collect()]


def assert_expression_results(spark, expression, cases, **column_kwargs):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, **column_kwargs)))
        == cases
    )


def test_listing_id_is_parsed_from_trailing_numeric_segment(spark):
    urls_without_id = [
        "/12/?a=1",
        "/a12/",
        "/12//",
        "/12/ ",
        "/12\n",
        "/１２/",
        "/-12",
        "/+12",
        "/1.0",
        "12",
        "12/",
        "/",
        "",
    ]
    cases = {
        "https://a.example/12": (12, "ok"),
        "/7/12/": (12, "ok"),
        "/" + "0" * 30 + "12/": (12, "ok"),
        "/0/": (0, "ok"),
        f"/{2**63 - 1}/": (2**63 - 1, "ok"),
        f"/{2**63}/": (0, "too_large"),
        None: (0, "null_url"),
        **dict.fromkeys(urls_without_id, (0, "no_id")),
    }
    assert_expression_results(
        spark, F.struct(listing_id(), id_status()), cases, column="url"
    )


def test_parse_double_accepts_only_finite_decimals(spark):
    invalid_inputs = [
        "",
        " ",
        ".",
        "nan",
        "Infinity",
        "1e999",
        "41,7",
        "14 300",
        "3F",
        "3d",
        "0x10",
        "٣",
        "1\n",
        "\t1",
    ]
    valid_cases = {
        " 41.7 ": 41.7,
        "+3": 3.0,
        "-.5": -0.5,
        "5.": 5.0,
        "007": 7.0,
        "4.85E1": 48.5,
        "1e-999": 0.0,
    }
    assert_expression_results(
        spark,
        parse_double("x"),
        {**valid_cases, **dict.fromkeys([*invalid_inputs, None])},
    )


def test_parse_integer_accepts_only_whole_numbers_in_range(spark):
    invalid_inputs = [
        "2.5",
        "2147483648",
        "3e9",
        "3.00000000000000000000001",
        "1e-999999999",
        "1e999999999",
        "3/9",
        "",
    ]
    valid_cases = {
        "3.0": 3,
        " -3. ": -3,
        "+3": 3,
        ".0": 0,
        "0e5": 0,
        "1.2e3": 1200,
        "300e-2": 3,
        "-2147483648": -(2**31),
    }
    assert_expression_results(
        spark, parse_integer("x", INT), {**valid_cases, **dict.fromkeys(invalid_inputs)}
    )
    high_precision_cases = {
        "9007199254740993.0": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
        str(2**63): None,
    }
    assert_expression_results(spark, parse_integer("x", BIGINT), high_precision_cases)


def test_parse_integer_matches_decimal_arithmetic(spark):
    integer_parts = [
        "0",
        "007",
        "120",
        "922337203685477580",
        str(2**63 - 1),
        str(2**63),
    ]
    fractions = ["", ".", ".00", ".5", ".05", ".7", ".8"]
    exponents = ["", "e0", "E1", "e+2", "e-1", "e-3", "e18"]
    texts = [
        "".join(parts)
        for parts in product(["", "+", "-"], integer_parts, fractions, exponents)
    ]
    numbers = map(Decimal, texts)
    expected = [
        int(n) if n == int(n) and -(2**63) <= n < 2**63 else None for n in numbers
    ]
    assert evaluate_expression(spark, parse_integer("x", BIGINT), texts) == expected


def test_is_finite_rejects_null_nan_and_infinity(spark):
    inputs = [1.0, None, float("nan"), float("inf"), float("-inf")]
    assert evaluate_expression(spark, is_finite("x"), inputs, data_type=DOUBLE) == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_extracts_timestamps_from_file_names(spark):
    cases = {
        "best_model_2025-05-19_20-08.bin": datetime(2025, 5, 19, 20, 8),
        "model_20250520_010203.bin": datetime(2025, 5, 20, 1, 2, 3),
        "20240101_000000_then_2025-03-09_02-30": datetime(2025, 3, 9, 2, 30),
        "2025-06-31_10-15_then_20250520_010203": None,
        "model_20250520_235960": None,
        "1_2025-05-19_24-00.csv": None,
        "1_0000-01-01_00-00.csv": None,
        "best_model.bin": None,
    }
    assert_expression_results(spark, extract_timestamp("x"), cases)


def test_format_minute_timestamp_ignores_daylight_saving(spark):
    assert_expression_results(
        spark,
        format_minute_timestamp("x"),
        {datetime(2025, 3, 9, 2, 30, 59, 999): "2025-03-09_02-30"},
        data_type=TIMESTAMP_NTZ,
    )


def test_formats_integer_prices(spark):
    cases = {
        7_000_000: "7 млн",
        3_000_250: "3 млн 250.0 руб",
        0: "0.0 руб",
        -1: "999 тыс 999.0 руб",
        -2_000_000: "",
        2**63 - 1: "9223372036854 млн 775 тыс 807.0 руб",
        -(2**63): "224 тыс 192.0 руб",
        None: None,
    }
    assert_expression_results(
        spark, Amount.of_whole(F.col("x")).label, cases, data_type=BIGINT
    )
    assert_expression_results(
        spark,
        Amount.of_whole(F.col("x")).millions,
        {-1: -1, -2_000_000: -2, 999_999: 0},
        data_type=BIGINT,
    )


def test_formats_predicted_prices(spark):
    cases = {
        12_345_678.9: "12 млн 345 тыс 678.9 руб",
        999.99: "999.99 руб",
        0.05: "0.05 руб",
        999_999.996: "1 млн",
        -0.001: "0.0 руб",
        -1500.0: "998 тыс 500.0 руб",
        1e300: "1.0E300 руб",
        float("-inf"): "-Infinity руб",
    }
    assert_expression_results(
        spark, format_prediction(F.col("x")), cases, data_type=DOUBLE
    )
