"""Property tests: the Spark parsers accept exactly what the stated patterns accept."""

import re
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meteoflow.functions.parse import DECIMAL_PATTERN, LOCAL_TIME_PATTERN, parse_local_timestamp, parse_reading
from meteoflow.functions.text import WHITESPACE_CHARS, strip_ws

DECIMAL = re.compile(DECIMAL_PATTERN)
LOCAL_TIME = re.compile(LOCAL_TIME_PATTERN)


def py_strip(s):
    return s.strip(WHITESPACE_CHARS)


def py_reading(s):
    t = py_strip(s)
    if not DECIMAL.match(t):
        return None
    v = float(t)
    return v if abs(v) < float("inf") else None


def py_time(s):
    t = py_strip(s)
    if not LOCAL_TIME.match(t):
        return None
    try:
        return datetime.fromisoformat(t.replace(" ", "T"))
    except ValueError:
        return None


reading_text = st.text(alphabet="0123456789+-.eE dfxNaI\t　", max_size=8)
time_text = st.builds(
    lambda y, mo, d, sep, h, mi, sec: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}{sec}",
    st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["T", " ", "t", "  "]),
    st.integers(0, 25), st.integers(0, 61), st.sampled_from(["", ":00", ":59", ":60", ".5", "Z"]),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(reading_text, min_size=1, max_size=40))
def test_reading_parser_matches_pattern(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.v for r in df.select(parse_reading(F.col("s")).alias("v")).collect()]
    assert got == [py_reading(t) for t in texts]


@settings(max_examples=40, deadline=None)
@given(st.lists(time_text, min_size=1, max_size=40))
def test_time_parser_matches_pattern(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.v for r in df.select(parse_local_timestamp(F.col("s")).alias("v")).collect()]
    assert got == [py_time(t) for t in texts]


def test_strip_matches_unicode_white_space(spark):
    text = "\t  x y　\n "
    assert spark.range(1).select(strip_ws(F.lit(text)).alias("s")).first().s == "x y"
