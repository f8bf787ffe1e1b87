"""Lenient event-time reading: rollover, one-digit fields, trailing text, zones."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventfeed.functions.times import calendar_seconds, counting_seconds, epoch_text
from eventfeed.plans.metrics import utc_day, utc_floor

# (input, UTC, Asia/Shanghai)
CASES = [
    ("2024-01-01 00:00:00", "1704067200", "1704038400"),
    ("2024-1-5 3:4:5", "1704423845", "1704395045"),
    ("2024-02-30 00:00:00", "1709251200", "1709222400"),
    ("2024-13-01 25:61:61", "1735783321", "1735754521"),
    ("2024-00-00 00:00:00", "1701302400", "1701273600"),
    ("2024-01-01 00:00:00.987", "1704067200", "1704038400"),
    ("2024-01-01 00:00:00Z", "1704067200", "1704038400"),
    ("1969-12-31 23:59:59", "-1", "-28801"),
    ("2024-01-01+00:00:00", "-", "-"),
    ("2024-01-01%2000:00:00", "-", "-"),
    ("2024-01-01T00:00:00", "-", "-"),
    ("2024-01-01", "-", "-"),
    ("1704067200", "-", "-"),
    ("-", "-", "-"),
    ("", "-", "-"),
]


def test_epoch_text_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    rows = df.select("t", epoch_text(F.col("t")).alias("utc"),
                     epoch_text(F.col("t"), "Asia/Shanghai").alias("sh")).collect()
    got = {r.t: (r.utc, r.sh) for r in rows}
    for text, utc, shanghai in CASES:
        assert got[text] == (utc, shanghai), text


def test_epoch_text_does_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        v = spark.createDataFrame([("2024-03-10 02:30:00",)], "t string").select(epoch_text(F.col("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert v == "1710037800"


def test_counting_seconds(spark):
    values = ["0", "-5", "123456789012345678", "1234567890123456789", "1.5", " 1", "1\n", "", None, "2024-01-01"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(counting_seconds(F.col("t"))).collect()]
    assert got == [0, -5, 123456789012345678, None, None, None, None, None, None, None]


def test_times_outside_the_calendar_are_null_and_leading_zeros_dont_count(spark):
    df = spark.createDataFrame([("12345678901234",), ("123456789012345678",), ("1704067200",)], "t string")
    got = [r[0] for r in df.select(utc_floor(calendar_seconds(F.col("t")), 3600).cast("long")).collect()]
    assert got == [None, None, 1704067200]
    assert [r[0] for r in df.select(utc_day(calendar_seconds(F.col("t"))).cast("string")).collect()] == [None, None, "2024-01-01"]
    padded = spark.createDataFrame([("0000002024-01-01 00:00:00",)], "t string").select(epoch_text(F.col("t")))
    assert padded.first()[0] == "1704067200"
