import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cadastral.functions import (
    decimal_comma,
    is_valid_yyyymmdd,
    is_well_formed_key,
    lenient_int,
    numeric_code_equals,
    person_name,
    snapshot_token,
)

LENIENT = [
    ("3", 3), ("03", 3), ("+3", 3), (" 3 ", 3), ("\t3\n", 3), ("3\x7f", 3),
    ("3.0", 3), ("3.", 3), ("3.9", 3), ("-3.9", -3), (".5", 0), (".", 0),
    ("3e0", None), ("0x3", None), ("1_0", None), ("3,0", None), ("3.x", None), ("x", None),
    ("-", None), ("+", None), ("2147483648", None), ("2147483647", 2147483647),
    ("-2147483648", -2147483648), ("", None), (None, None), ("n/d", None), ("XX", None),
    ("0000000000003", 3), ("3\n", 3), ("3\nx", None),
]

DECIMAL = [
    ("1000,50", 1000.5), ("000000001000,00", 1000.0), ("-1,5", -1.5), (",5", 0.5), ("5,", 5.0),
    ("1.5", 1.5), ("1e3", 1000.0), ("1.000,50", None), ("x", None), ("", None), (None, None),
    ("1d", 1.0), ("1f", 1.0), ("1_0", None), (" 12,5 ", 12.5), ("0x1p3", None), ("inf", math.inf),
    ("-Infinity", -math.inf), ("NaN", "nan"),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_int_cases(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(r,) for r, _ in LENIENT], "raw string")
        got = {r.raw: r.v for r in df.select("raw", lenient_int("raw").alias("v")).collect()}
        for raw, want in LENIENT:
            assert got[raw] == want, (raw, got[raw], want)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimal_comma_cases(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(r,) for r, _ in DECIMAL], "raw string")
        got = {r.raw: r.v for r in df.select("raw", decimal_comma("raw").alias("v")).collect()}
        for raw, want in DECIMAL:
            if want == "nan":
                assert math.isnan(got[raw])
            else:
                assert got[raw] == want, (raw, got[raw], want)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def _reference_lenient(s):
    """Plain-Python statement of the lenient integer reading."""
    if s is None:
        return None
    m = re.fullmatch(r"[\x00-\x20\x7f]*([+-]?)(?=[0-9.])([0-9]*)(?:\.[0-9]*)?[\x00-\x20\x7f]*", s)
    if not m:
        return None
    v = int(m.group(1) + "0" + m.group(2))
    return v if -2**31 <= v < 2**31 else None


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=" \t+-.0123456789xe,\x7f", max_size=8), min_size=200, max_size=200))
def test_lenient_int_matches_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    got = [r.v for r in df.select(lenient_int("raw").alias("v")).collect()]
    assert got == [_reference_lenient(v) for v in values]


def test_numeric_code_equals_never_null(spark):
    df = spark.createDataFrame([("3",), ("03",), (" 3",), ("3.9",), ("2",), ("x",), (None,)], "raw string")
    got = [r.f for r in df.select(numeric_code_equals("raw").alias("f")).collect()]
    assert got == [True, True, True, True, False, False, False]


def test_dates_keys_names_tokens(spark):
    dates = ["20240229", "20230229", "20250631", "00000000", "0", "17991231", "18000101", "2024022", None]
    df = spark.createDataFrame([(d,) for d in dates], "d string")
    got = [r.v for r in df.select(is_valid_yyyymmdd("d").alias("v")).collect()]
    assert got == [True, False, False, False, False, False, True, False, None]

    keys = ["00424200", " 0424200", "424200", "0042420a", None, "004242000", "00424200\n"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    assert [r.v for r in df.select(is_well_formed_key("k").alias("v")).collect()] == \
        [True, False, False, False, False, False, False]

    df = spark.createDataFrame([("  ana  silva ",), ("ÇÃO",)], "n string")
    assert [r.v for r in df.select(person_name("n").alias("v")).collect()] == ["ANA  SILVA", "ÇÃO"]

    paths = ["K3241.K03200Y0000.D50614.EMPRECSV", "sub/x.d50510.SOCIOCSV", "LAYOUT_00.CSV", "a.D5061.b"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    assert [r.v for r in df.select(snapshot_token("p").alias("v")).collect()] == ["D50614", "D50510", None, None]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=" \t\n+-.0123456789xe,", max_size=10), min_size=300, max_size=300))
def test_lenient_readings_match_spark_non_ansi_casts(spark, values):
    """The readings equal Spark's lenient (non-ANSI) casts, which they
    reproduce without depending on the session's ANSI setting."""
    from pyspark.sql import functions as F
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([(v,) for v in values], "raw string")
        rows = df.select(lenient_int("raw").alias("a"), F.col("raw").cast("int").alias("b"),
                         decimal_comma("raw").alias("c"),
                         F.regexp_replace("raw", ",", ".").cast("double").alias("d")).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    for v, r in zip(values, rows):
        assert r.a == r.b, (v, r.a, r.b)
        assert r.c == r.d or (r.c != r.c and r.d != r.d), (v, r.c, r.d)
