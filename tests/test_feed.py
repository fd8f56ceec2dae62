"""Summaries that follow the flight feed, history pages, and the training records."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from contrail.ml.models import regression_metrics
from contrail.operators import monthly, rollups
from contrail.plans import flights, training
from tests.frames import flights as flight_rows
from tests.frames import leg
from tests.oracle import norm, spark_rows


def sorted_rows(df):
    return sorted(spark_rows(df), key=repr)


def expected_traffic(rows):
    months = {}
    for r in {r.FlightId: r for r in rows}.values():
        months.setdefault((r.Origin, r.Dest, r.FlightDate.replace(day=1)), []).append(r.ArrDelay)
    out = []
    for (origin, dest, month), delays in months.items():
        known = [d for d in delays if d is not None]
        before = months.get((origin, dest, month.replace(year=month.year - 1)))
        out.append((origin, dest, month, len(delays), norm(sum(known) / len(known)) if known else None, before and len(before)))
    return sorted(out, key=repr)


def test_route_traffic_reads_only_months_that_changed(spark, fresh_warehouse, sf0001, monkeypatch):
    feed = spark.read.parquet(f"{sf0001}/on_time.parquet")
    assert sorted_rows(flights.route_traffic_by_month(spark, sf0001)) == expected_traffic(feed.collect())
    read, sums = [], monthly.month_sums

    def counted(months):
        read.extend(r[0] for r in months.select(F.trunc("FlightDate", "month")).distinct().collect())
        return sums(months)

    monkeypatch.setattr(monthly, "month_sums", counted)
    again = flights.route_traffic_by_month(spark, sf0001)
    assert read == [] and again.count() > 0
    # June is delivered again, with other delays and fewer flights.
    june, rest = F.trunc("FlightDate", "month") == dt.date(2015, 6, 1), F.col("FlightId") % 3 > 0
    corrected = feed.where(june & rest).withColumn("ArrDelay", F.col("ArrDelay") + 7)
    held = flights.deliver_flights(spark, sf0001, corrected)
    want = expected_traffic(feed.where(~june).collect() + corrected.collect())
    assert sorted_rows(flights.route_traffic_by_month(spark, sf0001)) == want
    assert read == [dt.date(2015, 6, 1)]
    # The other rollups made from the stored sums equal those over the whole feed.
    stored = flights.monthly_summary(spark, sf0001, "flight_month_sums", counted, ["Origin", "Dest"])
    for name in ("flights_by_month", "carrier_delay_by_weekday", "route_distances"):
        assert sorted_rows(getattr(monthly, name)(stored)) == sorted_rows(getattr(rollups, name)(held))


def test_fleet_sizes_of_all_periods(spark, fresh_warehouse, sf0001):
    tails, months = {}, set()
    for r in spark.read.parquet(f"{sf0001}/on_time.parquet").select("Carrier", "TailNum", "FlightDate").collect():
        month = r.FlightDate.replace(day=1)
        months.add(month)
        tails.setdefault((r.Carrier, month), set()).add(r.TailNum)
    got = {(r.Carrier, r.first_month, r.last_month): r.approx_tails for r in flights.fleet_sizes_by_period(spark, sf0001).collect()}
    want = {}
    for first in months:
        for last in months:
            for (carrier, month), flown in tails.items():
                if first <= month <= last:
                    want.setdefault((carrier, first, last), set()).update(flown)
    assert got.keys() == want.keys()
    exact = {key: len(flown - {None, ""}) for key, flown in want.items()}
    assert all(abs(got[key] - n) <= max(2, 0.05 * n) for key, n in exact.items())


def test_history_pages_join_to_the_whole_history(spark, fresh_warehouse, sf0001):
    whole = {r.TailNum: r.Flights for r in flights.flights_per_airplane(spark, sf0001).collect()}
    pages = {}
    for r in flights.airplane_history_pages(spark, sf0001).collect():
        pages.setdefault(r.TailNum, {})[r.page] = r
    assert pages.keys() == whole.keys() and None in whole and "" in whole
    for tail, found in pages.items():
        assert sorted(found) == list(range(1, len(found) + 1)) and {p.pages for p in found.values()} == {len(found)}
        assert all(len(found[n].Flights) == 15 for n in range(1, len(found)))
        assert [f for n in sorted(found) for f in found[n].Flights] == whole[tail]
    longest = max(whole, key=lambda tail: len(whole[tail]))
    second = flights.airplane_history_page(spark, sf0001, longest, 2)
    assert second.first().Flights == whole[longest][15:30]
    assert "PushedFilters: [IsNotNull(TailNum), IsNotNull(page)" in second._jdf.queryExecution().toString()


def test_training_records_are_read_back_as_exported(spark, fresh_warehouse, scratch):
    folder = os.path.join(scratch, "records")
    day = dt.date(2016, 12, 31)
    rows = [leg("A", day=day, FlightId=1, Cancelled=0, Year="bad", DayOfWeek="9", ArrDelay=1.5, CRSDepTime=dt.datetime(2016, 12, 31, 23, 59, 59, 123456)),
            leg("A", day=day, FlightId=1, Cancelled=0, Year="bad", DayOfWeek="9", ArrDelay=1.5, CRSDepTime=dt.datetime(2016, 12, 31, 23, 59, 59, 123456)),
            leg("B", num=' "7"\n', FlightId=2, Cancelled=0, Diverted=1), leg("C", FlightId=3, Cancelled=1)]
    flight_rows(spark, rows).write.parquet(f"{folder}/on_time.parquet")
    for _ in range(2):
        got = {r.FlightId: r for r in training.build_training_export(spark, folder).collect()}
        assert sorted(got) == [1, 2]
        assert (got[1].DayOfMonth, got[1].DayOfWeek, got[1].DayOfYear, got[1].FlightDate, got[1].ArrDelay) == (31, 6, 366, day, 1.5)
        assert got[1].CRSDepTime == dt.datetime(2016, 12, 31, 23, 59, 59, 123456) and got[2].FlightNum == ' "7"\n' and got[2].ArrDelay is None


def test_equal_labels_have_no_r2(spark):
    scored = spark.createDataFrame([(1.0, 2.0), (4.0, 2.0)], "prediction double, label double")
    assert [tuple(r) for r in regression_metrics(scored).collect()] == [(2, 1.5, None)]
