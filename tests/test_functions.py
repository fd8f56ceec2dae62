"""Column functions on tiny frames built here, odd values included."""

from __future__ import annotations

import datetime as dt

from contrail.functions import (
    delay_label,
    epoch_seconds,
    html_text,
    iso_utc_date,
    iso_utc_timestamp,
    route,
    strict_decimal,
    strict_int,
    tokens,
    with_date_parts,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_strict_int_accepts_only_sign_and_digits(spark):
    values = ["2015", " 3", "+4", "-5", "07", "", "07.0", "2015.0", "x", None, "99999999999", "\t6\n"]
    got = [r[0] for r in one_col(spark, values).select(strict_int("v")).collect()]
    assert got == [2015, 3, 4, -5, 7, None, None, None, None, None, None, 6]


def test_strict_decimal(spark):
    values = ["29", " -6.5 ", "+3.", ".5", "", "abc", None, "1e3", "--1"]
    got = [r[0] for r in one_col(spark, values).select(strict_decimal("v")).collect()]
    assert got == [29.0, -6.5, 3.0, 0.5, None, None, None, None, None]


def test_iso_dates_are_taken_in_utc(spark):
    values = ["2015-12-30T16:00:00.000-08:00", "2015-11-11T00:00:00Z", "2015-01-26T00:00:00", "2015-01-26", "",
              "2016/01/02", None]
    got = [r[0] for r in one_col(spark, values).select(iso_utc_date("v")).collect()]
    assert got == [dt.date(2015, 12, 31), dt.date(2015, 11, 11), dt.date(2015, 1, 26), dt.date(2015, 1, 26), None,
                   None, None]


def test_iso_timestamp_without_offset_is_utc(spark):
    got = one_col(spark, ["2015-01-01T01:07:46.299458"]).select(iso_utc_timestamp("v")).first()[0]
    assert got == dt.datetime(2015, 1, 1, 1, 7, 46, 299458)


def test_route_is_null_when_a_side_is_null(spark):
    df = spark.createDataFrame([("SFG", "EAW"), (None, "EAW"), ("SFG", None)], "Origin string, Dest string")
    assert [r[0] for r in df.select(route()).collect()] == ["SFG-EAW", None, None]


def test_day_parts_monday_numbering(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 4),), (dt.date(2016, 1, 10),), (None,)], "FlightDate date")
    one = [tuple(r) for r in with_date_parts(df).select("DayOfWeek", "DayOfMonth", "DayOfYear").collect()]
    zero = [r[0] for r in with_date_parts(df, monday=0).select("DayOfWeek").collect()]
    assert one == [(1, 4, 4), (7, 10, 10), (None, None, None)]
    assert zero == [0, 6, None]


def test_epoch_seconds(spark):
    df = spark.createDataFrame([(dt.datetime(1970, 1, 1, 0, 1, 1, 500000),)], "t timestamp")
    assert df.select(epoch_seconds("t")).first()[0] == 61


def test_delay_label(spark):
    got = [r[0] for r in one_col(spark, [0.0, 1.0, 2.0, 3.0, 4.0, None, 2.5], "double").select(delay_label("v")).collect()]
    assert got == ["Early (15+ Minutes Early)", "Slightly Early (0-15 Minute Early)",
                   "Slightly Late (0-30 Minute Delay)", "Very Late (30+ Minutes Late)", None, None, None]


def test_tokens_are_lowercased_unicode_runs(spark):
    # Made-up owner names for the test.
    values = ["SØNDERVIK Flight-Services & Co. 12", "", None, "  southwest  "]
    got = [r[0] for r in one_col(spark, values).select(tokens("v")).collect()]
    assert got == [["søndervik", "flight", "services", "co", "12"], [], None, ["southwest"]]


def test_html_text_decodes_entities_once(spark):
    values = ["  <b>A &amp; B</b> ", "&amp;lt;x&gt;", "<i></i>", "&quot;Q&quot; &#39;s"]
    got = [r[0] for r in one_col(spark, values).select(html_text("v")).collect()]
    assert got == ["A & B", "&lt;x>", "", "\"Q\" 's"]


def test_functions_stay_in_the_jvm(spark):
    df = one_col(spark, ["1"]).select(strict_int("v"), strict_decimal("v"), tokens("v"), iso_utc_date("v"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_frame_wrappers(spark):
    from contrail.functions import parse_iso_times, with_delay_label, with_epoch_seconds

    df = spark.createDataFrame([("2015-12-30T16:00:00.000-08:00", "1970-01-01T00:00:10Z", 3.0)],
                               "d string, t string, prediction double")
    r = with_delay_label(with_epoch_seconds(parse_iso_times(df, ["t"], dates=["d"]), ["t"])).first()
    assert (r.d, r.t, r.label) == (dt.date(2015, 12, 31), 10, "Very Late (30+ Minutes Late)")
