"""Scalar conversions and status rules on hand-made values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanscope.functions import (
    canonical_status,
    is_current,
    is_historical,
    normalize_token,
    parse_numeric,
    term_months,
    zip_prefix,
)
from loanscope.operators.features import split_of


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_normalize_token(spark):
    values = ["10+ Years", None, " ", " Mortgage", "Fully Paid ", "A\tB", "ＡＢ"]
    assert _apply(spark, normalize_token, values) == ["10+years", "", "", "mortgage", "fullypaid", "a\tb", "ａｂ"]


def test_parse_numeric_accepts_plain_decimals(spark):
    values = [" 36 ", "1e3", "17.25", "-0.5", "+2", "1.", ".5", "\t9.5\n", "2E-2"]
    assert _apply(spark, parse_numeric, values) == [36.0, 1000.0, 17.25, -0.5, 2.0, 1.0, 0.5, 9.5, 0.02]


@pytest.mark.parametrize("raw", ["n/a", "13.5%", "", "1,000", "NaN", "Infinity", "1e400", "1d", "0x1p3",
                                 "1_000", ".", "e3", None])
def test_parse_numeric_rejects(spark, raw):
    assert _apply(spark, parse_numeric, [raw]) == [None]


def test_zip_prefix(spark):
    assert _apply(spark, zip_prefix, ["865xx", "007xx", "12", "xxxxx", None, "917"]) == [
        865.0, 7.0, None, None, None, 917.0]


def test_term_months(spark):
    assert _apply(spark, term_months, [" 36 months", "60", "36 Months", "months", None, " 60 months "]) == [
        36.0, 60.0, None, None, None, 60.0]


def test_status_rules(spark):
    raw = ["Late (16-30 days)", "Does not meet the credit policy. Status:Fully Paid",
           "Does not meet the credit policy. Status:Charged Off", "Default", "In Grace Period", "Charged Off",
           "Fully Paid", "current", "Fully Paid ", "Nov-2015"]
    assert _apply(spark, canonical_status, raw) == [
        "Late", "Fully Paid", "Late", "Late", "Late", "Late", "Fully Paid", "current", "Fully Paid ", "Nov-2015"]


def test_cohorts_partition_statuses(spark):
    raw = ["Current", None, "Oct-2015", "Issued", "Fully Paid", "current", "Current "]
    hist = _apply(spark, is_historical, raw)
    cur = _apply(spark, lambda c: F.coalesce(is_current(c), F.lit(False)), raw)
    assert hist == [False, False, False, False, True, True, True]
    assert cur == [True, False, False, False, False, False, False]


def test_split_is_keyed_and_about_seventy_percent(spark):
    df = spark.range(20000).select(split_of(F.col("id")).alias("s"))
    share = df.filter(F.col("s") == "train").count() / 20000
    assert 0.68 < share < 0.72
    again = spark.range(20000).repartition(7).select("id", split_of(F.col("id")).alias("s"))
    first = dict(spark.range(20000).select("id", split_of(F.col("id")).alias("s")).collect())
    assert all(first[r["id"]] == r["s"] for r in again.collect())
