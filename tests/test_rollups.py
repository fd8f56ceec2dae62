"""Rollups on tiny frames: keys, nulls, ties, ordering and skew."""

from __future__ import annotations

import datetime as dt

from contrail import schemas
from contrail.operators import rollups
from tests.frames import flights, frame, leg


def test_month_keys_are_strict_integers(spark):
    rows = [dict(Year="2015", Month="1"), dict(Year="2015", Month=" 01"), dict(Year="2015", Month=""),
            dict(Year="2015.0", Month="07.0"), dict(Year="2015", Month="01")]
    got = {(r.Year, r.Month): r.total_flights for r in rollups.flights_by_month(flights(spark, rows)).collect()}
    assert got == {(2015, 1): 3, (2015, None): 1, (None, None): 1}


def test_peak_months_marks_every_tie(spark):
    monthly = spark.createDataFrame([(1, 2015, 5), (2, 2015, 5), (3, None, 2)], "Month int, Year int, total_flights long")
    got = {(r.Year, r.Month): r.is_peak for r in rollups.flag_peak_months(monthly).collect()}
    assert got == {(2015, 1): True, (2015, 2): True, (None, 3): False}


def test_weekday_delay_ignores_nulls(spark):
    rows = [dict(DayOfWeek="1", CarrierDelay=10.0), dict(DayOfWeek=" 1", CarrierDelay=None),
            dict(DayOfWeek="2", CarrierDelay=None), dict(DayOfWeek="9", CarrierDelay=4.0)]
    got = {r.DayOfWeek: r.AvgCarrierDelay for r in rollups.carrier_delay_by_weekday(flights(spark, rows)).collect()}
    assert got == {1: 10.0, 2: None, 9: 4.0}


def test_fleet_counts_null_and_blank_once(spark):
    rows = [leg("N1"), leg("N1"), leg(""), leg(None), leg(None), leg("n1")]
    r = rollups.airplanes_per_carrier(flights(spark, rows)).first()
    assert (r.TailNumbers, r.FleetCount) == (["N1", "n1"], 4)


def test_fleet_of_only_unknown_tails_is_empty(spark):
    r = rollups.airplanes_per_carrier(flights(spark, [leg(""), leg(None)])).first()
    assert (r.TailNumbers, r.FleetCount) == ([], 2)


def test_carrier_tail_pairs_keep_null_and_blank(spark):
    rows = [leg("N1"), leg("N1"), leg(""), leg(None)]
    got = sorted(rollups.carrier_tail_pairs(flights(spark, rows)).collect(), key=repr)
    assert len(got) == 3


def test_busiest_routes_break_ties_by_route_under_any_partitioning(spark):
    rows = [leg("N1", origin=o, dest=d) for o, d, n in [("B", "A", 3), ("A", "C", 3), ("A", "B", 3), ("C", "A", 1)]
            for _ in range(n)]
    df = flights(spark, rows)
    expected = [("A", "B", 3, 1), ("A", "C", 3, 2)]
    for parts in (1, 3, 7):
        got = [tuple(r) for r in rollups.busiest_routes(df.repartition(parts), k=2).orderBy("rank").collect()]
        assert got == expected


def test_history_sorts_flight_numbers_as_text(spark):
    rows = [leg("N1", num="9"), leg("N1", num="10"), leg("N1", num="10", day=dt.date(2016, 1, 1)),
            leg(None, num="5"), leg("", num="6")]
    got = {r.TailNum: [(e.FlightNum, e.FlightDate) for e in r.Flights]
           for r in rollups.flights_per_airplane(flights(spark, rows)).collect()}
    assert got["N1"] == [("10", dt.date(2016, 1, 1)), ("10", dt.date(2016, 1, 2)), ("9", dt.date(2016, 1, 2))]
    assert got[None] == [("5", dt.date(2016, 1, 2))] and got[""] == [("6", dt.date(2016, 1, 2))]


def test_history_of_a_hot_tail_keeps_every_leg_in_order(spark):
    rows = [leg("N404ZZ", num=str(i % 37), day=dt.date(2016, 1, 1 + i % 28), dest=f"D{i % 5}") for i in range(3000)]
    rows += [leg("N404ZZ", num="3")]  # a repeated leg
    hist = rollups.flights_per_airplane(flights(spark, rows).repartition(8)).first().Flights
    keys = [(e.FlightNum, e.FlightDate, e.Origin, e.Dest, e.Carrier) for e in hist]
    assert len(hist) == 3001 and keys == sorted(keys)


def test_cap_takes_null_then_blank_then_text(spark):
    rows = [leg("N2"), leg("N1"), leg(""), leg(None), leg("N1")]
    got = [(r.TailNum, len(r.Flights)) for r in rollups.cap_airplane_histories(flights(spark, rows), n=3).collect()]
    assert sorted(got, key=lambda t: (t[0] is not None, t[0] or "")) == [(None, 1), ("", 1), ("N1", 2)]


def test_manufacturer_share_rounds_half_up_exactly(spark):
    makers = ["A"] * 1 + ["B"] * 7 + ["C"] * 792
    aircraft = frame(spark, schemas.AIRCRAFT, [dict(TailNum=str(i), Manufacturer=m) for i, m in enumerate(makers)])
    got = {r.Manufacturer: (r.Total, r.PercentageTotal, r.rank)
           for r in rollups.manufacturer_share(aircraft, k=10).collect()}
    assert got == {"C": (792, 99.0, 1), "B": (7, 0.88, 2), "A": (1, 0.13, 3)}


def test_manufacturer_document_is_one_ordered_row(spark):
    shares = spark.createDataFrame([("B", 2, 20.0, 2), ("A", 8, 80.0, 1)],
                                   "Manufacturer string, Total long, PercentageTotal double, rank int")
    rows = rollups.manufacturer_chart_document(shares).collect()
    assert len(rows) == 1 and [e.Manufacturer for e in rows[0].data] == ["A", "B"]


def test_null_audit_lists_only_columns_with_nulls(spark):
    df = spark.createDataFrame([(1, None, ""), (2, None, None)], "a int, b string, c string")
    assert {r.column: r.null_count for r in rollups.null_audit(df).collect()} == {"b": 2, "c": 1}


def test_json_documents_keep_null_fields(spark):
    df = spark.createDataFrame([(None, 2015, 3)], "Month int, Year int, total_flights long")
    assert rollups.to_json_documents(df).first().document == '{"Month":null,"Year":2015,"total_flights":3}'
