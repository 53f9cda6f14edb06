"""Column builders against plain-Python versions of the same rules, on random input."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vetload.functions import (
    clean_text,
    coerce_int,
    format_date,
    format_timestamp,
    month_from_text,
    parse_money,
    round_to_minute,
    strip_zone_suffix,
    year_from_text,
)

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
WS = " \t\n\r\x0b\x0c\x85\xa0 　\x1c"
pieces = st.sampled_from(["R$", ",", ".", "-", "+", " ", "\t", "1", "23", "0", "9", "abc", " -03", " GMT",
                          " +00", "-03", "Clube", "ç", "/"])
texts = st.lists(st.lists(pieces, max_size=6).map("".join) | st.none(), min_size=20, max_size=60)


def spark_values(spark, values, dtype, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[1] for r in df.select("i", fn(F.col("v"))).orderBy("i").collect()]


def py_clean(v):
    return "" if v is None else v.strip()


def py_money(v):
    if v is None:
        return Decimal(0)
    t = v.replace(",", ".").replace("R$", "").strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return Decimal(0)
    try:
        return Decimal(t).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return Decimal(0)


def py_cut(v):
    for suffix in (" -03", " +00", " GMT"):
        if suffix in v:
            return v.split(suffix)[0]
    return v


def py_year(v):
    if v is not None and len(v) >= 4 and re.fullmatch(r" *[+-]?[0-9]+ *", v[:4]):
        return int(v[:4])
    return 2023


def py_month(v):
    if v is not None and len(v) >= 7 and v[4] == "-" and re.fullmatch(r" *[+-]?[0-9]+ *", v[5:7]):
        return int(v[5:7])
    return 1


def py_coerce(v, default):
    if v is None or not re.fullmatch(r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *", v):
        return default
    return int(Decimal(v.strip()))


@SETTINGS
@given(st.lists(st.text(alphabet=WS + "ab Ç", max_size=8) | st.none(), min_size=20, max_size=60))
def test_clean_text_matches_python_strip(spark, values):
    assert spark_values(spark, values, "string", clean_text) == [py_clean(v) for v in values]


@SETTINGS
@given(texts)
def test_parse_money_matches_rule(spark, values):
    assert spark_values(spark, values, "string", parse_money) == [py_money(v) for v in values]


@SETTINGS
@given(texts)
def test_zone_suffix_cut_matches_rule(spark, values):
    values = [v for v in values if v is not None]
    assert spark_values(spark, values, "string", strip_zone_suffix) == [py_cut(v) for v in values]


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(["2024", "-", "07", " 3", "x", "1", "+1", "13", " ", "."]), max_size=4)
                .map("".join) | st.none(), min_size=20, max_size=60))
def test_text_year_month_and_coercion(spark, values):
    assert spark_values(spark, values, "string", year_from_text) == [py_year(v) for v in values]
    assert spark_values(spark, values, "string", month_from_text) == [py_month(v) for v in values]
    years = spark_values(spark, values, "string", lambda c: coerce_int(F.substring(c, 1, 4), 2023))
    assert years == [py_coerce(None if v is None else v[:4], 2023) for v in values]


@SETTINGS
@given(st.lists(st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2090, 12, 31)),
                min_size=20, max_size=60))
def test_round_and_format_match_python(spark, values):
    def py_round(t):
        base = t.replace(second=0, microsecond=0)
        return base + dt.timedelta(minutes=1) if t.second + t.microsecond / 1e6 >= 29.999 else base
    assert spark_values(spark, values, "timestamp_ntz", round_to_minute) == [py_round(t) for t in values]
    assert spark_values(spark, values, "timestamp_ntz", format_timestamp) == \
        [t.strftime("%Y-%m-%d %H:%M:%S") for t in values]
    assert spark_values(spark, values, "timestamp_ntz", format_date) == [t.strftime("%d-%m-%Y") for t in values]
