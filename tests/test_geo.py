import random

import pytest

from riskloom.operators.geo import CountryIndex
from riskloom.schemas import IP_RANGES_SCHEMA
from riskloom.sources.tables import create_local_dataframe
from tests.helpers import column, get_physical_plan, table


def locate(spark, ranges, addresses):
    index = CountryIndex.build(create_local_dataframe(spark, ranges, IP_RANGES_SCHEMA))
    return index.locate(
        table(spark, "row_id bigint, ip_int bigint", enumerate(addresses))
    )


def brute_force_country_lookup(ranges, address):
    candidates = [ip_range for ip_range in ranges if ip_range[0] <= address]
    best_match = max(
        candidates,
        key=lambda ip_range: (
            ip_range[0],
            ip_range[1],
            ip_range[2] is not None,
            ip_range[2],
        ),
        default=None,
    )
    return best_match[2] if best_match and address <= best_match[1] else "Unknown"


@pytest.mark.parametrize(
    ("ranges", "countries"),
    [
        (
            [(0, 150, "A"), (200, 300, "B"), (500, 600, "C")],
            {100: "A", 150: "A", 200: "B", 250: "B", 9999: "Unknown"},
        ),
        (
            [(0, 100, "A"), (10, 20, "B")],
            {5: "A", 15: "B", 50: "Unknown", -1: "Unknown", None: "Unknown"},
        ),
        (
            [(0, 100, "A"), (50, 40, "inverted"), (200, 300, None)],
            {49: "A", 50: "Unknown", 250: None},
        ),
        ([], {5: "Unknown"}),
    ],
    ids=[
        "inclusive bounds",
        "no fallback to an enclosing range",
        "inverted range and null country",
        "no ranges",
    ],
)
def test_lookup_rules(spark, ranges, countries):
    assert column(locate(spark, ranges, countries), "country") == list(
        countries.values()
    )


def test_lookup_overwrites_existing_country_and_parses_dotted_ip_addresses(spark):
    index = CountryIndex.build(
        create_local_dataframe(spark, [(0, 300, "A")], IP_RANGES_SCHEMA)
    )
    geolocated_df = index.locate(
        table(
            spark,
            "row_id bigint, country string, ip_address string",
            [(1, "old", "0.0.1.0")],
        )
    )
    assert geolocated_df.first().asDict() == {
        "row_id": 1,
        "ip_address": "0.0.1.0",
        "ip_int": 256,
        "country": "A",
    }


def test_small_range_table_uses_broadcast_hash_join(spark):
    assert "BroadcastHashJoin" in get_physical_plan(locate(spark, [(0, 9, "A")], [1]))
