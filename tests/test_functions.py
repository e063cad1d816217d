"""Column functions: cleansing rules, ledger format, JSON lines and word counts."""

import ipaddress
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedkeeper.functions import (
    IP_SENTINEL,
    compact_timestamp,
    day_key,
    encode_json,
    format_ledger_line,
    inet_aton_accepts,
    normalize_date,
    parse_compact,
    parse_json_object,
    parse_ledger_line,
    sanitize_ipv4,
    title_case,
    validate_with,
    word_count,
)
from feedkeeper.functions.text import json_field
from feedkeeper.schemas import RAW_MESSAGE


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {dtype}")
    return [r.out for r in df.select(fn(F.col("c")).alias("out")).collect()]


def test_title_case(spark):
    got = one_column(spark, ["UNITED STATES", "guinea-bissau", "côte d'ivoire", None, " peru", "a  b"],
                     title_case)
    assert got == ["United States", "Guinea-bissau", "Côte D'ivoire", None, " Peru", "A  B"]


def test_title_case_is_idempotent_and_case_blind(spark):
    values = ["north korea", "NORTH KOREA", "nOrTh KoReA"]
    once = one_column(spark, values, title_case)
    assert len(set(once)) == 1
    assert one_column(spark, once, title_case) == once


def test_normalize_date_valid(spark):
    got = one_column(spark, ["23/03/2018", "5/6/2018", "29/02/2020"], normalize_date)
    assert got == ["2018-03-23", "2018-06-05", "2020-02-29"]


def test_normalize_date_invalid(spark):
    bad = ["31/02/2018", "29/02/2019", "05/06/18", "2018-05-06", "05/06/2018 x", " 12/04/2019", "",
           None, "005/06/2018", "05/06/02018"]
    assert one_column(spark, bad, normalize_date) == [None] * len(bad)


def test_sanitize_ipv4(spark):
    keep = ["192.0.2.1", "255.255.255.255", "0.0.0.0"]
    assert one_column(spark, keep, sanitize_ipv4) == keep
    bad = ["256.1.1.1", "1.2.3.4.5", "::1", "", None, "1.2.3", "010.1.1.1", "10.0.0.1\n", " 1.2.3.4"]
    assert one_column(spark, bad, sanitize_ipv4) == [IP_SENTINEL] * len(bad)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(
    st.ip_addresses(v=4).map(str),
    st.text(alphabet="0123456789.x: ", max_size=16)), min_size=1, max_size=30))
def test_sanitize_ipv4_agrees_with_ipaddress(spark, values):
    def expected(v):
        try:
            ipaddress.IPv4Address(v)
            return v
        except ValueError:
            return IP_SENTINEL
    assert one_column(spark, values, sanitize_ipv4) == [expected(v) for v in values]


def test_lenient_rule_follows_inet_aton():
    for ok in ["1", "1.2.3", "0x7f.0.0.1", "010.1.1.1", "192.0.2.1"]:
        assert inet_aton_accepts(ok), ok
    for bad in ["256.1.1.1", "::1", "", None, "1.2.3.4.5"]:
        assert not inet_aton_accepts(bad), bad


def test_validate_with_custom_predicate(spark):
    got = one_column(spark, ["keep", "drop", None], lambda c: validate_with(c, lambda v: v == "keep", "X"))
    assert got == ["keep", "X", "X"]


def test_ledger_line_parse(spark):
    lines = ["[id]=7:SUCCESS:20240101000004", "[id]=a:b:FAILURE:20240101000004", "[id]=3",
             "[id]=None:SUCCESS:20240101000004", "[id]=5:SUCCESS:20241301000004", "[id]=1788:SUCC"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = df.select(parse_ledger_line("line").alias("p")).select("p.*").collect()
    assert (rows[0].id, rows[0].status, str(rows[0].published_at)) == ("7", "SUCCESS", "2024-01-01 00:00:04")
    assert (rows[1].id, rows[1].status) == ("a:b", "FAILURE")
    assert (rows[2].id, rows[2].status, rows[2].published_at) == (None, None, None)
    assert (rows[3].id, rows[3].status) == (None, "SUCCESS")
    assert (rows[4].id, rows[4].published_at) == ("5", None)
    assert rows[5].status is None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(
    st.one_of(st.none(), st.text(alphabet="abc:123", min_size=1, max_size=6)),
    st.sampled_from(["SUCCESS", "FAILURE", "pending"]),
    st.integers(min_value=1_500_000_000, max_value=1_900_000_000)), min_size=1, max_size=20))
def test_format_then_parse_round_trips(spark, records):
    df = spark.createDataFrame(records, "id string, status string, epoch long").withColumn(
        "ts", F.timestamp_seconds("epoch"))
    line = format_ledger_line("id", "status", "ts")
    back = df.select("id", "status", "ts", parse_ledger_line(line).alias("p")).collect()
    for r in back:
        expected_id = None if r.id in (None, "None") else r.id
        assert (r.p.id, r.p.status, r.p.published_at) == (expected_id, r.status, r.ts)


def test_compact_timestamp_round_trip(spark):
    df = spark.createDataFrame([(1573507399,)], "e long").select(F.timestamp_seconds("e").alias("ts"))
    r = df.select(compact_timestamp("ts").alias("s"), day_key("ts").alias("d"),
                  parse_compact(compact_timestamp("ts")).alias("back"), "ts").first()
    assert (r.s, r.d) == ("20191111212319", "20191111")
    assert r.back == r.ts


def test_word_count(spark):
    texts = ["Male Female male", '{"last_name":"Male","gender":"Female"}', "Females FEMALE xMale Male_",
             "Male,Male"]
    assert one_column(spark, texts, lambda c: word_count(c, "Male")) == [1, 1, 0, 2]
    assert one_column(spark, texts, lambda c: word_count(c, "Female")) == [1, 1, 0, 0]


def test_encode_json_keeps_nulls_and_numbers(spark):
    df = spark.createDataFrame([(7, "Ada", None)], "id long, first_name string, country string")
    value = df.select(encode_json("id", "first_name", "country").alias("v")).first().v
    assert json.loads(bytes(value).decode("utf-8")) == {"id": 7, "first_name": "Ada", "country": None}
    assert list(json.loads(bytes(value).decode("utf-8"))) == ["id", "first_name", "country"]


def test_parse_json_object_cases(spark):
    # Made-up message lines covering the tolerated and the rejected shapes.
    lines = ['{"id":1,"country":"x"}', '{"id":2,"country":"y"},', '{"id":3}{"id":4}', "not json",
             "﻿{\"id\":5}", '{"id":6,"Country":"Z"}', "{'id':7}", '{"id":8', '  {"id":9}  ',
             '{"id":"10","extra":1}']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    parsed = df.select(parse_json_object("line", RAW_MESSAGE).alias("j"))
    rows = parsed.select(json_field("j", RAW_MESSAGE, "id").alias("id"),
                         json_field("j", RAW_MESSAGE, "country").alias("country")).collect()
    assert [r.id for r in rows] == ["1", "2", "3", None, None, "6", None, None, "9", "10"]
    assert rows[0].country == "x" and rows[5].country is None
