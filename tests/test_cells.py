"""Tests for type coercion and IP address parsing. The malformed values are synthetic test data."""

import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.operators.coercion import (
    RejectedRecordError,
    coerce_types,
    validate_records,
)
from riskloom.operators.geo import with_address_integer
from riskloom.schemas import PURCHASE_VALUE_TYPES
from tests.helpers import column, table

CELL_PARSING_CASES = {
    "double": {
        **{" 34 ": 34.0, "3.4e+01": 34.0, "+.5": 0.5, "5.": 5.0, "-1E-2": -0.01},
        **dict.fromkeys(
            [
                "18f",
                "1d",
                "inf",
                "NaN",
                "12,50",
                "1e999",
                "0x10",
                "1.2.3.4",
                "4\n",
                "\t4",
                "٣",
                ".",
                "",
                None,
            ]
        ),
    },
    "bigint": {
        **{
            " +007 ": 7,
            "-9223372036854775808": -(2**63),
            "9223372036854775807": 2**63 - 1,
            "0" * 40 + "1": 1,
        },
        **dict.fromkeys(["9223372036854775808", "7.0", "1e3", "-", "NA"]),
    },
    "timestamp_ntz": {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        " 2024-02-29T23:59:59.000001 ": datetime(2024, 2, 29, 23, 59, 59, 1),
        "1582-10-10 00:00:00.5": datetime(1582, 10, 10, 0, 0, 0, 500_000),
        **dict.fromkeys(
            [
                "2025-02-29 00:00:00",
                "2025-01-01",
                "2025-01-01 24:00:00",
                "2025-01-01 10:00:60",
            ]
        ),
        **dict.fromkeys(
            [
                "2025-01-01 10:00:00Z",
                "2025-01-01 10:00:00.1234567",
                "0000-01-01 00:00:00",
                "now",
            ]
        ),
    },
    "string": {" NA": " NA", "na": "na", " ": " ", "NA": None, "None": None, "": None},
}

IP_PARSING_CASES = {
    **{
        "192.168.1.1": 3232235777,
        "0.0.0.0": 0,
        "255.255.255.255": 2**32 - 1,
        " 010.0.0.1 ": 167772161,
    },
    **{
        "256.0.0.0": 2**32,
        "-1.+2.0.0": -(2**24) + 2**17,
        "549755813888.0.0.-1": 2**63 - 1,
    },
    **{
        f"{10**20}.{-256 * 10**20}.0.7": 7,
        " 42 ": 42,
        "1.9": 1,
        "-5.7": -5,
        "1.234e9": 1234000000,
    },
    **dict.fromkeys(
        [
            "549755813888.0.0.0",
            "9" * 60 + ".0.0.0",
            "9223372036854775808",
            "1e30",
            "10.2.3",
            "1.2.3.4.5",
        ]
    ),
    **dict.fromkeys(["1. 2.3.4", "a.b.c.d", "7d", "inf", "", None]),
}


@pytest.mark.parametrize("kind", CELL_PARSING_CASES)
def test_coerces_strings_to_target_type_or_null(spark, kind):
    df = table(spark, "row_id bigint, cell string", enumerate(CELL_PARSING_CASES[kind]))
    assert column(coerce_types(df, {"cell": kind}), "cell") == list(
        CELL_PARSING_CASES[kind].values()
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=30, max_size=60)
)
def test_finite_doubles_round_trip_through_strings(spark, numbers):
    df = table(spark, "row_id bigint, cell string", enumerate(map(repr, numbers)))
    assert column(coerce_types(df, {"cell": "double"}), "cell") == numbers


def test_skips_missing_columns_and_casts_typed_columns(spark):
    df = table(
        spark,
        "row_id bigint, age int, purchase_value double, class double",
        [(1, 30, math.nan, 1.0)],
    )
    coerced_df = coerce_types(df, PURCHASE_VALUE_TYPES)
    assert coerced_df.dtypes == [
        ("row_id", "bigint"),
        ("age", "double"),
        ("purchase_value", "double"),
        ("class", "int"),
    ]
    assert tuple(coerced_df.first()) == (1, 30.0, None, 1)


def test_invalid_labels_are_quarantined_or_raise_in_strict_mode(spark):
    df = table(
        spark,
        "row_id bigint, class string",
        enumerate(["1.0", " -0 ", "2", "true", None]),
    )
    result = validate_records(df, PURCHASE_VALUE_TYPES)
    assert column(result.accepted, "class") == [1, 0]
    assert column(result.quarantined, "reason") == ["bad_label"] * 3
    assert column(result.quarantined, "record")[0] == '{"class":"2"}'
    with pytest.raises(RejectedRecordError, match="Record 2 is rejected as bad_label"):
        validate_records(df, PURCHASE_VALUE_TYPES, strict=True)
    assert (
        validate_records(
            df.filter("row_id < 2"), PURCHASE_VALUE_TYPES, strict=True
        ).accepted.count()
        == 2
    )


def test_converts_string_ip_addresses_to_integers(spark):
    df = table(spark, "row_id bigint, ip_address string", enumerate(IP_PARSING_CASES))
    assert column(with_address_integer(df), "ip_int") == list(IP_PARSING_CASES.values())


def test_converts_numeric_ip_addresses_to_integers(spark):
    doubles = [3232235777.0, 167772161.9, -0.9, -(2.0**63), 2.0**63, math.nan, None]
    df = table(spark, "row_id bigint, ip_address double", enumerate(doubles))
    assert column(with_address_integer(df), "ip_int") == [
        3232235777,
        167772161,
        0,
        -(2**63),
        None,
        None,
        None,
    ]
    df = table(spark, "row_id bigint, ip_address bigint", [(1, 3232235777)])
    assert column(with_address_integer(df), "ip_int") == [3232235777]
