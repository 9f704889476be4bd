"""Column functions: field splitting, tokens, IPv4 numbers, log times, decoding, upper case."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickflow.functions import (
    clf_time_from_fields, decode_utf8, ipv4_to_long, parse_access_lines, split_fields, tokens, upper_text,
)


def one(spark, value, expr, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


@pytest.mark.parametrize("line, expected", [
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("a\tb\t ", ["a\tb\t"]),
])
def test_tokens_follow_jvm_split(spark, line, expected):
    assert one(spark, line, tokens("s")) == expected


def test_split_fields_other_separator(spark):
    assert one(spark, "a||b||", split_fields("s", "|")) == ["a", "", "b"]
    assert one(spark, "|||", split_fields("s", "|")) == []
    assert one(spark, "", split_fields("s", "|")) == [""]


@pytest.mark.parametrize("ip, expected", [
    ("1.0.63.255", 16793599),
    ("192.168.200.150", 3232286870),
    ("255.255.255.255", 4294967295),
    ("0.0.0.0", 0),
    ("001.002.003.004", 16909060),
    ("1.2.3", None),
    ("1.2.3.999", None),
    ("1.2.3.4.5", None),
    (" 1.2.3.4", None),
    ("x", None),
    ("", None),
    ("::1", None),
    (None, None),
])
def test_ipv4_to_long(spark, ip, expected):
    assert one(spark, ip, ipv4_to_long("s")) == expected


def test_clf_time_from_fields(spark):
    fields = F.split(F.col("s"), " ")
    assert one(spark, "x - - [28/Feb/2026:19:14:01 -0500] y", clf_time_from_fields(fields)) == dt.datetime(2026, 3, 1, 0, 14, 1)
    assert one(spark, "x - - [31/Feb/2026:19:14:01 -0500] y", clf_time_from_fields(fields)) is None
    assert one(spark, "x - - 28/Feb/2026:19:14:01 -0500 y", clf_time_from_fields(fields)) is None


def test_decode_utf8_replaces_each_ill_formed_subpart(spark):
    samples = [b"ab\xffcd", b"\xe2\x82", b"a\xe2\x82b", b"\xf0\x9f\x98", b"\xed\xa0\x80x", b"\xc0\xaf", b"ok", "é中".encode()]
    df = spark.createDataFrame([(b,) for b in samples], "b binary")
    got = [r.s for r in df.select(decode_utf8("b").alias("s")).collect()]
    assert got == [b.decode("utf-8", "replace") for b in samples]
    assert one(spark, None, decode_utf8("b"), "b binary") is None


def test_upper_is_full_unicode_mapping(spark):
    text = "straße ﬁx iı ǆ Ǳ ŉ 中文 1\t"
    assert one(spark, text, upper_text("s")) == text.upper()


# Made-up access lines for the test, covering the well-formed and malformed shapes.
ACCESS_CASES = [
    ('1.2.3.4 - bob [01/Mar/2026:10:00:00 +0000] "GET /a?q=1 HTTP/1.1" 200 512 "-" "Agent/1.0 (x; y)"', True),
    ('1.2.3.4 - - [01/Mar/2026:10:00:00 -0500] "GET /a HTTP/1.1" 304 -', True),
    ('1.2.3.4 - - [01/Mar/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 5 "" ""', True),
    ('1.2.3.4 - - [01/Mar/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 5 "-" "A" ', False),
    ('1.2.3.4  - - [01/Mar/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 5 "-" "A"', False),
    ('1.2.3.4 - - [01/Mar/2026:10:00:00 +0000] "\\x16\\x03\\x01" 400 226 "-" "-"', False),
    ('1.2.3.4 - - [31/Feb/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 5', False),
    ('1.2.3.4 - - [01/Mar/2026:10:00:00 +0000] "GET /a HTTP/1.1" 20 5', False),
    ('1.2.3.4 - - [01/Mar/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 5 "-"', False),
    ("", False),
]


def test_parse_access_lines_validity(spark):
    df = spark.createDataFrame([(line,) for line, _ in ACCESS_CASES], "line string")
    got = [r.valid for r in parse_access_lines(df).collect()]
    assert got == [ok for _, ok in ACCESS_CASES]


def test_parse_access_lines_fields(spark):
    df = spark.createDataFrame([(ACCESS_CASES[0][0],), (ACCESS_CASES[1][0],)], "line string")
    a, b = parse_access_lines(df).collect()
    assert (a.client_ip, a.user_name, a.method, a.target, a.protocol, a.status, a.bytes) == (
        "1.2.3.4", "bob", "GET", "/a?q=1", "HTTP/1.1", 200, 512)
    assert (a.referrer, a.agent, a.ts) == ("-", "Agent/1.0 (x; y)", dt.datetime(2026, 3, 1, 10, 0))
    assert (b.bytes, b.referrer, b.agent, b.ts) == (None, None, None, dt.datetime(2026, 3, 1, 15, 0))
