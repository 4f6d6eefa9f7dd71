"""The point shape check accepts exactly the texts of the point pattern (as
Python's regex engine reads it), on generated texts, on every coordinate
text of the tables and on known edge cases."""

from __future__ import annotations

import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripstar.functions.wkt import MAX_FIELD_CHARS, POINT_PATTERN, point_shape

PATTERN = re.compile(POINT_PATTERN.replace(r"\z", r"\Z"))

PIECES = ["POINT (", "POINT(", "point (", "-", ".", "0", "7", "42", " ", ")", "(", "1.5", "e5", "+", "\t", "٣", ",", "\n", ""]


def expected(text):
    if text is None:
        return None
    return len(text) <= MAX_FIELD_CHARS and PATTERN.match(text) is not None


texts = st.one_of(
    st.lists(st.sampled_from(PIECES), max_size=8).map("".join),
    st.builds(lambda a, b: f"POINT ({a} {b})", st.text("-.0123456789 ", max_size=6), st.text("-.0123456789 ", max_size=6)),
    st.text(max_size=12),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=60))
def test_shape_matches_pattern_on_generated_texts(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r[0] for r in df.select(point_shape(F.col("t"))).collect()]
    assert got == [expected(t) for t in batch]


def test_shape_matches_pattern_on_table_texts(spark, sf_mid):
    rows = spark.read.parquet(os.path.join(sf_mid, "trip_rows.parquet"))
    texts = rows.select(F.explode(F.array("origin_coord", "destination_coord")).alias("t")).distinct()
    for text, got in texts.select("t", point_shape(F.col("t"))).collect():
        assert got == expected(text), text


def test_known_edge_texts(spark):
    cases = {
        "POINT (10.75 59.95)": True, "POINT (-9.15 38.749999999999999)": True, "POINT (151.2093 -33.85)": True,
        "POINT (-0.04 0)": True, "POINT (1 2 3)": False, "POINT EMPTY": False, "POINT(1 2)": False,
        "point (1 2)": False, "POINT (1,5 2)": False, "POINT (1. 2)": False, "POINT (.5 2)": False,
        "POINT (-.5 2)": False, "POINT (1-2 3)": False, "POINT (- 2)": False, "POINT ( 1 2)": False,
        "POINT (1  2)": False, "POINT (1 2) ": False, "POINT (+1 2)": False, "POINT (1e5 2)": False, "": False,
    }
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    got = dict(df.select("t", point_shape(F.col("t"))).collect())
    assert got == cases
