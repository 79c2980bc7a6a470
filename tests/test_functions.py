"""Column functions on hand-made odd values, and round trips of the text formats."""

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from featherlake.functions import times, transformations, values
from featherlake.operators.online import decode_keys


def _one(spark, column, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(column).collect()]


def test_decimal_text_parsing(spark):
    texts = [" ", "", "N/A", "nan", "-", "1,024.10", "  56.05", "56.05 ", "-3", "+2.5", "1e2",
             ".5", "5.", None]
    got = _one(spark, values.decimal_text_to_float("t"), [(t,) for t in texts], "t string")
    assert got[:6] == [None] * 6
    assert [round(x, 2) for x in got[6:10]] == [56.05, 56.05, -3.0, 2.5]
    assert got[10:] == [None, None, None, None]


def test_integer_text_truncates_toward_zero(spark):
    texts = ["41.7", " 29", "29 ", "-3", "-0.5", "1e2", "unknown", "", "sixty", "2147483647.9",
             "2147483648", None]
    got = _one(spark, values.text_to_int_truncated("t"), [(t,) for t in texts], "t string")
    assert got == [41, 29, 29, -3, 0, None, None, None, None, 2147483647, None, None]


def test_indicator_is_exact_and_never_null(spark):
    texts = ["Fiber optic", "fiber optic", "Fiber optic ", None, "DSL"]
    got = _one(spark, values.indicator("t", "Fiber optic"), [(t,) for t in texts], "t string")
    assert got == [1, 0, 0, 0, 0]


def test_value_text(spark):
    df = spark.createDataFrame([(30, 75.3, 2845.2, "Female")], "i int, d double, f float, s string")
    row = df.select(values.as_text("i", df.schema["i"].dataType),
                    values.as_text("d", df.schema["d"].dataType),
                    values.as_text("f", df.schema["f"].dataType),
                    values.as_text("s", df.schema["s"].dataType)).first()
    assert tuple(row) == ("30", "75.3", "2845.2", "Female")


def test_keys_split_from_the_right(spark):
    data = [("a:b:c:timestamp",), ("a:b",), ("x:timestamp",), ("health",), ("7-K:1:monthly_charges",)]
    df = spark.createDataFrame(data, "key string").withColumn("value", F.lit("v"))
    got = {r.key: (r.kind, r.entity_id, r.feature_name) for r in decode_keys(df).collect()}
    assert got == {
        "a:b:c:timestamp": ("timestamp", "a:b", "c"),
        "a:b": ("value", "a", "b"),
        "x:timestamp": ("value", "x", "timestamp"),
        "7-K:1:monthly_charges": ("value", "7-K:1", "monthly_charges"),
    }


def test_iso_parsing_rejects_other_shapes(spark):
    texts = ["2024-01-05T03:04:05.123456", "2024-01-05T03:04:05", "2024-01-05T03:04:05.1",
             "2024-01-05 03:04:05", "not a time", "2024-13-05T03:04:05", "2024-01-05T03:04:05.1234567"]
    got = _one(spark, times.parse_iso("t"), [(t,) for t in texts], "t string")
    assert got[:3] == [dt.datetime(2024, 1, 5, 3, 4, 5, 123456), dt.datetime(2024, 1, 5, 3, 4, 5),
                       dt.datetime(2024, 1, 5, 3, 4, 5, 100000)]
    assert got[3:] == [None, None, None, None]


@settings(max_examples=40, deadline=None)
@given(st.datetimes(min_value=dt.datetime(1000, 1, 1), max_value=dt.datetime(9999, 12, 31)))
def test_iso_round_trip(spark, stamp):
    df = spark.createDataFrame([(stamp,)], "t timestamp_ntz")
    text, back = df.select(times.iso_text("t").alias("x"),
                           times.parse_iso(times.iso_text("t")).alias("y")).first()
    assert text == stamp.isoformat(timespec="microseconds")
    assert back == stamp


def test_partition_folder_round_trip(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 1),), (dt.date(999, 1, 2),)], "d date")
    rows = df.select(times.partition_folder("d").alias("f"),
                     times.parse_partition_folder(times.partition_folder("d")).alias("back"),
                     times.midnight("d").alias("m")).collect()
    assert rows[0].f == "date=2024-02-01" and rows[0].back == dt.date(2024, 2, 1)
    assert rows[0].m == dt.datetime(2024, 2, 1)
    assert rows[1].f == "date=0999-01-02" and rows[1].back == dt.date(999, 1, 2)


def test_seconds_between_is_signed_and_fractional(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 0, 500000),)], "t timestamp_ntz")
    later = df.select(times.seconds_between(times.ts_literal("2024-01-01 00:00:10"), "t")).first()[0]
    earlier = df.select(times.seconds_between(times.ts_literal("2023-12-31 23:59:59"), "t")).first()[0]
    assert later == 9.5 and earlier == -1.5


def test_transformation_forms():
    assert transformations.parse("SELECT tenure FROM churn_extracts") == \
        transformations.Transformation("tenure", "churn_extracts")
    assert transformations.parse("  select  Upper(x)  from  t  ") == transformations.Transformation("Upper(x)", "t")
    assert transformations.parse("SELECT EXTRACT(YEAR FROM d) FROM t").expression == "EXTRACT(YEAR FROM d)"
    assert transformations.parse("CASE WHEN a = 'b' THEN 1 ELSE 0 END").table is None
    assert transformations.parse("SELECT a FROM t WHERE b > 1") is None
    assert transformations.parse("DELETE FROM t") is None
    assert transformations.parse("WITH x AS (SELECT 1) SELECT * FROM x") is None
    assert transformations.parse(None) is None and transformations.parse("  ") is None
    assert transformations.select_form_expression("SELECT a FROM other", "t") is None
