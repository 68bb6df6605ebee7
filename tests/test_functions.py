"""Edge cases of the column rules, on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordwise.functions import (
    default_region,
    fill_missing,
    fold_key,
    month_label,
    month_start,
    parse_amount,
    parse_quantity,
    parse_timestamp_utc,
    phone_blank_null,
    phone_last10,
    phone_normalize,
    trim_ws,
)
from ordwise.plans import fields


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


PHONES = [
    # raw, frame rule, warehouse rule, notebook rule
    ("+44 70000-00012", "447000000012", "7000000012", "447000000012"),
    ("007000000012", "7000000012", "7000000012", "7000000012"),
    ("910700000001", "910700000001", "0700000001", "910700000001"),
    ("++7", "+7", "+7", "+7"),
    ("0+7", "+7", "+7", "+7"),
    ("(700) 1", "(700)1", "(700)1", "(700)1"),
    ("000", "", "", ""),
    ("", "", "", None),
    ("   ", "", "", None),
    ("\t", "", "", None),
    (None, None, None, None),
    ("NA", "NA", "NA", "NA"),
    ("+91 9876543210", "919876543210", "9876543210", "919876543210"),
    ("0091 9876543210", "919876543210", "9876543210", "919876543210"),
    ("09876543210", "9876543210", "9876543210", "9876543210"),
    (" 98765\t43210 ", "98765\t43210", "8765\t43210", "98765\t43210"),
]


@pytest.mark.parametrize("col,fn", [(1, phone_normalize), (2, phone_last10), (3, phone_blank_null)])
def test_phone_rules(spark, col, fn):
    got = one_col(spark, [p[0] for p in PHONES], fn)
    assert got == [p[col] for p in PHONES]


def test_last10_applied_once_is_not_idempotent(spark):
    once = one_col(spark, ["910700000001"], phone_last10)[0]
    twice = one_col(spark, [once], phone_last10)[0]
    assert once == "0700000001" and twice == "700000001"


TIMES = [
    ("2024-03-01T01:02:03+05:30", dt.datetime(2024, 2, 29, 19, 32, 3)),
    ("2024-03-05T01:02:03Z", dt.datetime(2024, 3, 5, 1, 2, 3)),
    ("20240305T010203", dt.datetime(2024, 3, 5, 1, 2, 3)),
    ("2024-03-05", dt.datetime(2024, 3, 5)),
    ("2024-03-05T10:00", dt.datetime(2024, 3, 5, 10, 0)),
    ("2024-03-05T23:30:00-01:00", dt.datetime(2024, 3, 6, 0, 30)),
    ("  2024-03-05T01:02:03.987654 ", dt.datetime(2024, 3, 5, 1, 2, 3, 987654)),
    ("2024-03-05T01:02:03.5", dt.datetime(2024, 3, 5, 1, 2, 3, 500000)),
    ("2024", None), ("2024-3-5", None), ("T10:00:00", None), ("2026-02-30T10:00:00", None),
    ("05/03/2024 10:00", None), ("bad", None), ("", None), (None, None),
    ("2024-03-05T24:00:00", None), ("2024-03-05T10:60:00", None), ("2024-03-05T10:00:60", None),
    ("2024-03-05T01:02:03.1234567", None), ("a|b|c|d|e|f|g|h", None),
]


def test_parse_timestamp_utc(spark):
    got = one_col(spark, [t[0] for t in TIMES], parse_timestamp_utc)
    assert got == [t[1] for t in TIMES]


def test_truncate_seconds_drops_fraction_downward(spark):
    got = one_col(spark, ["2024-03-05T01:02:03.987654", "2024-03-05T01:02:03"],
                  lambda c: parse_timestamp_utc(c, keep_fraction=False))
    assert got == [dt.datetime(2024, 3, 5, 1, 2, 3)] * 2


QUANTITIES = [
    (None, 0, True), ("", 0, True), ("  ", 0, True), ("+2", 2, True), ("-1", -1, True),
    ("007", 7, True), ("0", 0, True), (" 3", 3, True), ("2147483647", 2147483647, True),
    ("-2147483648", -2147483648, True),
    ("2.0", None, False), ("1e1", None, False), ("x", None, False), ("two", None, False),
    ("3000000000", None, False), ("1_000", None, False), ("1 0", None, False),
]


def test_parse_quantity(spark):
    df = spark.createDataFrame([(q[0],) for q in QUANTITIES], "v string")
    value, ok = parse_quantity(F.col("v"))
    got = [(r[0], r[1]) for r in df.select(value, ok).collect()]
    assert got == [(q[1], q[2]) for q in QUANTITIES]


AMOUNTS = [
    (None, Decimal("0.00"), True), ("", Decimal("0.00"), True),
    ("1e3", Decimal("1000.00"), True), ("1.005", Decimal("1.01"), True),
    ("-1.005", Decimal("-1.01"), True), ("1234.500", Decimal("1234.50"), True),
    ("1234", Decimal("1234.00"), True), (" 12.5 ", Decimal("12.50"), True),
    (".5", Decimal("0.50"), True), ("9999999999.99", Decimal("9999999999.99"), True),
    ("1,234.50", None, False), ("INR 12.00", None, False), ("NaN", None, False),
    ("Infinity", None, False), ("10000000000", None, False), ("9999999999.995", None, False),
    ("1_000", None, False), ("1e400", None, False),
]


def test_parse_amount(spark):
    df = spark.createDataFrame([(a[0],) for a in AMOUNTS], "v string")
    value, ok = parse_amount(F.col("v"))
    got = [(r[0], r[1]) for r in df.select(value, ok).collect()]
    assert got == [(a[1], a[2]) for a in AMOUNTS]


def test_fill_missing_and_region(spark):
    values = [None, "NA", "N/A", "null", "None", "nan", " NA", "na", "", "West", "  "]
    assert one_col(spark, values, fill_missing) == ["", "", "", "", "", "", " NA", "na", "", "West", "  "]
    assert one_col(spark, values, default_region) == [
        "Unknown", "Unknown", "Unknown", "Unknown", "Unknown", "Unknown", " NA", "na", "Unknown",
        "West", "  "]


def test_fill_missing_twice_equals_once(spark):
    values = ["NA", "x", None, "null "]
    once = one_col(spark, values, fill_missing)
    assert one_col(spark, once, fill_missing) == once


def test_trim_ws_unicode(spark):
    values = ["\t A B \n", " x　", None, "  ", "in  side"]
    assert one_col(spark, values, trim_ws) == ["A B", "x", None, "", "in  side"]


def test_fold_key_groups(spark):
    values = ["West", "WEST", "Wést", "West ", "Wést", " West", None]
    keys = one_col(spark, values, fold_key)
    assert len(set(keys[:5])) == 1
    assert keys[5] != keys[0]
    assert keys[6] is None


def test_month_helpers(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 29, 19, 32, 3),), (None,)], "t timestamp_ntz")
    rows = df.select(month_label(F.col("t")), month_start(F.col("t"))).collect()
    assert rows[0][0] == "2024-02" and rows[0][1] == dt.datetime(2024, 2, 1)
    assert rows[1][0] is None and rows[1][1] is None


def test_time_text_by_cast_and_by_coercion(spark, monkeypatch):
    # Made-up order times for the test.
    texts = ["2026-01-05T10:15:00", "2026-01-05T10:15:00+05:30", "20260105T101500", "2026-01-05", "bad", None]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)],
                                  "file_name string, record_no long, order_date_time string")
    monkeypatch.setattr(fields, "_line_records", lambda t: lines)
    at = lambda h, m: dt.datetime(2026, 1, 5, h, m)
    got = fields.run_cast_timestamp(spark, "").selectExpr(
        "record_no", "cast(notebook_instant as timestamp_ntz)", "frame_utc").orderBy("record_no").collect()
    assert [tuple(r)[1:] for r in got] == [
        (at(10, 15), at(10, 15)), (at(4, 45), at(4, 45)), (None, at(10, 15)), (at(0, 0), at(0, 0)), (None, None), (None, None)]


def test_plain_times_read_like_padded_ones(spark):
    texts = ["2026-01-28T05:59:18", "2026-01-28T05:59:18Z", "2024-02-29T23:59:59", "2026-02-30T05:59:18",
             "1900-02-29T12:00:00", "2026-13-01T00:00:00", "0001-01-01T00:00:00", "9999-12-31T23:59:59Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for fraction in (True, False):
        plain = parse_timestamp_utc(F.col("t"), fraction)
        padded = parse_timestamp_utc(F.concat(F.lit(" "), "t"), fraction)
        assert df.filter(~plain.eqNullSafe(padded)).count() == 0
        assert df.filter(plain.isNotNull()).count() == 5


def test_tasks_share_out_a_large_shuffle(spark):
    hashes = spark.range(4_000_000).select(F.xxhash64("id").alias("a"), F.xxhash64("id", "id").alias("b")).repartition("a")
    shares = hashes.groupBy(F.spark_partition_id()).agg(F.bit_xor("b")).collect()
    assert len(shares) == 8  # of about 10 MB each
