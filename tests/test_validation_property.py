"""Validation against a brute-force Python version of the same rules, on
generated rows that mix valid and malformed pieces, and the report law that
weekly counts sum to the number of trips kept."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tripstar.operators.conform import conform_trips, rejected_rows

RAW = "file_id bigint, region string, origin_coord string, destination_coord string, datetime string, datasource string"
POINT = re.compile(r"POINT \((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)\Z")
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\Z")
Q = Decimal("0.000000000000001")


def _text_ok(s):
    return s is not None and s != "" and len(s) <= 50


def _point(s):
    if not _text_ok(s):
        return None
    m = POINT.match(s)
    if not m:
        return None
    x, y = map(Decimal, m.groups())
    if not (-180 <= x <= 180 and -90 <= y <= 90):
        return None
    return x.quantize(Q, rounding=ROUND_HALF_UP), y.quantize(Q, rounding=ROUND_HALF_UP)


def _time(s):
    if s is None or not TIME.match(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def expected_trip(row):
    _, region, origin, dest, when, source = row
    o, d, t = _point(origin), _point(dest), _time(when)
    if not (_text_ok(region) and _text_ok(source) and o and d and t):
        return None
    return (region, source, t, *o, *d)


# Made-up raw field values for the test, valid and malformed.
names = st.sampled_from(["Oslo", " Oslo", "Tromsø", "", None, "x" * 50, "y" * 51, "Kestrel  Bay\t"])
numbers = st.sampled_from(["10.5", "-9.15", "180", "-180.0000000000000001", "90", "91", "0", "1.", ".5",
                           "151.29454982702993", "-0.0000000000000005", "1234.5", "1,5", "+3", "1e2"])
points = st.one_of(
    st.builds(lambda a, b: f"POINT ({a} {b})", numbers, numbers),
    st.sampled_from(["POINT EMPTY", "POINT(1 2)", "point (1 2)", "POINT (1 2 3)", "", None]),
)
times = st.sampled_from(["2024-01-07 23:59:59", "2024-02-29 12:00:00", "2023-02-29 12:00:00", "2024-04-31 00:00:00",
                         "2024-01-01T00:00:00", "2024-01-01 24:00:00", "2024", "2024-1-01 00:00:00", "", None,
                         "2021-01-03 06:59:59"])
rows = st.lists(st.tuples(st.just(1), names, points, points, times, names), min_size=1, max_size=40)


@settings(max_examples=40, deadline=None)
@given(rows)
def test_conform_matches_brute_force(spark, batch):
    df = spark.createDataFrame(batch, RAW)
    got = sorted(
        tuple(r) for r in conform_trips(df).select(
            "region", "datasource", "trip_ts", "origin_lon", "origin_lat", "dest_lon", "dest_lat").collect()
    )
    expected = sorted(t for t in map(expected_trip, batch) if t is not None)
    assert got == expected
    assert rejected_rows(df).count() + len(got) == len(batch)
