"""Hand-worked cases for the column expressions, including the missing-value traps."""

from __future__ import annotations

from pyspark.sql import functions as F

from fiscalflow.functions import expr as X


def rows(df, col="v"):
    return [r[col] for r in df.collect()]


def test_parse_number_decimal_comma_and_point(spark):
    df = spark.createDataFrame([("1234,56",), ("-80",), ("0",), ("",), ("abc",), (None,)], "s string")
    assert rows(df.select(X.parse_number("s", ",").alias("v"))) == [1234.56, -80.0, 0.0, None, None, None]
    df2 = spark.createDataFrame([("12.5",), (" 3 ",)], "s string")
    assert rows(df2.select(X.parse_number("s", ".").alias("v"))) == [12.5, 3.0]


def test_parse_date_formats_and_bad_text(spark):
    import datetime as dt

    df = spark.createDataFrame([("2024-03-05",), ("2024-03-05 10:11:12",), ("05/03/2024",), ("31/02/2024",), ("x",)], "s string")
    got = rows(df.select(X.parse_date("s").alias("v")))
    d = dt.date(2024, 3, 5)
    assert got == [d, d, d, None, None]


def test_period_kind(spark):
    df = spark.createDataFrame([("03", "03"), ("01", "06"), ("07", "12"), ("01", "12")], "a string, b string")
    assert rows(df.select(X.period_kind("a", "b").alias("v"))) == [1, 2, 2, None]


def test_flag_is_never_null_and_missing_counts_as_large(spark):
    df = spark.createDataFrame([(None,), (0.5,), (2.0,)], "x double")
    assert rows(df.select(X.flag(F.col("x") > 1).alias("v"))) == [0, 0, 1]
    assert rows(df.select(X.flag(X.missing_or_above("x", 1)).alias("v"))) == [1, 0, 1]


def test_clamp_keeps_null(spark):
    df = spark.createDataFrame([(None,), (-1.0,), (0.5,), (3.0,)], "x double")
    assert rows(df.select(X.clamp("x", 0.0, 1.0).alias("v"))) == [None, 0.0, 0.5, 1.0]


def test_band_is_right_closed_with_zero_band(spark):
    df = spark.createDataFrame([(0.0,), (0.1,), (0.2,), (0.3,), (0.9,), (None,)], "x double")
    assert rows(df.select(X.band("x", [0.1, 0.3, 0.5]).alias("v"))) == [0, 1, 2, 2, 4, None]


def test_safe_ratio_and_row_sums(spark):
    df = spark.createDataFrame([(1.0, 0.0, None), (4.0, 2.0, 1.0)], "a double, b double, c double")
    assert rows(df.select(X.safe_ratio("a", "b").alias("v"))) == [None, 2.0]
    assert rows(df.select(X.row_sum(["a", "b", "c"]).alias("v"))) == [None, 7.0]
    assert rows(df.select(X.row_sum(["a", "b", "c"], skip_null=True).alias("v"))) == [1.0, 7.0]


def test_clean_identifier(spark):
    # Made-up hand-typed party numbers with stray marks.
    df = spark.createDataFrame([(" 17-9000.1234 001 ",), ("ÑA  12",)], "s string")
    assert rows(df.select(X.clean_identifier("s").alias("v"))) == ["179000.1234 001".replace(".", ""), "ÑA 12"]
