"""Lookups, paging, profiles and status answers on tiny frames."""

from __future__ import annotations

import datetime as dt

from contrail import schemas
from contrail.operators import lookups
from tests.frames import flights, frame, leg


def test_find_flight_is_exact_and_first_by_departure(spark):
    rows = [leg("N1", num="3438", FlightId=2, CRSDepTime=dt.datetime(2016, 1, 2, 9)),
            leg("N1", num="3438", FlightId=1, CRSDepTime=dt.datetime(2016, 1, 2, 10)),
            leg("N1", num="3438 ", FlightId=0), leg("N1", num="3438", carrier="zx", FlightId=3)]
    got = lookups.find_flight(flights(spark, rows), "ZX", dt.date(2016, 1, 2), "3438").collect()
    assert [r.FlightId for r in got] == [2]
    assert lookups.find_flight(flights(spark, rows), "ZX", dt.date(2016, 1, 3), "3438").count() == 0


def test_route_listing_pages_and_totals(spark):
    rows = [leg("N1", FlightId=i, DepTime=dep, ArrTime=arr) for i, (dep, arr) in
            enumerate([(900, 1000), (None, 800), (700, None), (700, 600), (900, 1000)])]
    df = flights(spark, rows)
    page = lookups.list_route_flights(df, "SFG", "EAW", dt.date(2016, 1, 2), start=1, size=2).orderBy("position")
    assert [(r.position, r.total, r.FlightId) for r in page.collect()] == [(2, 5, 2), (3, 5, 0)]
    assert lookups.list_route_flights(df, "SFG", "EAW", dt.date(2016, 1, 2), start=5, size=2).count() == 0


def test_results_of_one_day_are_half_open(spark):
    rows = [dict(UUID="a", Timestamp=dt.datetime(2016, 1, 2)), dict(UUID="b", Timestamp=dt.datetime(2016, 1, 3)),
            dict(UUID="c", Timestamp=dt.datetime(2016, 1, 2, 23, 59, 59, 999999))]
    df = frame(spark, schemas.PREDICTION_RESULTS, rows)
    assert sorted(r.UUID for r in lookups.predictions_for_day(df, dt.date(2016, 1, 2)).collect()) == ["a", "c"]


def test_distance_is_per_directed_route(spark):
    ref = flights(spark, [leg("N1", origin="A", dest="B", Distance=100.0), leg("N1", origin="A", dest="B", Distance=None),
                          leg("N1", origin="A", dest="B", Distance=110.0), leg("N1", origin="B", dest="A", Distance=5.0)])
    from contrail.operators.rollups import route_distances
    req = spark.createDataFrame([(1, "A", "B"), (2, "B", "A"), (3, "A", "A"), (4, "a", "B")],
                                "request_id long, Origin string, Dest string")
    got = {r.request_id: r.Distance for r in lookups.attach_distance(req, route_distances(ref)).collect()}
    assert got == {1: 105.0, 2: 5.0, 3: None, 4: None}


def test_airplane_profile_defaults(spark):
    fl = flights(spark, [leg("N1"), leg("N2"), leg(""), leg(None)])
    aircraft = frame(spark, schemas.AIRCRAFT, [dict(TailNum="N1", Owner="X")])
    images = frame(spark, schemas.AIRCRAFT_IMAGES, [dict(TailNum="N2", Images=None), dict(TailNum="N3", Images=["u"])])
    got = {r.TailNum: r for r in lookups.airplane_profiles(fl, aircraft, images).collect()}
    assert set(got) == {"N1", "N2"}
    assert got["N1"].Description.Owner == "X" and got["N1"].Images == []
    assert got["N2"].Description is None and got["N2"].Images == []


def test_single_airplane_profile_from_any_input(spark):
    fl = flights(spark, [leg("N1")])
    aircraft = frame(spark, schemas.AIRCRAFT, [])
    images = frame(spark, schemas.AIRCRAFT_IMAGES, [dict(TailNum="N3", Images=["u"])])
    only_images = lookups.airplane_profile(fl, aircraft, images, "N3").collect()
    assert len(only_images) == 1 and only_images[0].Flights == [] and only_images[0].Images == ["u"]
    assert lookups.airplane_profile(fl, aircraft, images, "N9").count() == 0


def test_airline_profiles_keep_both_missing_sides(spark):
    airlines = frame(spark, schemas.AIRLINES, [dict(CarrierCode="AA", Name="A air"), dict(CarrierCode="B4", Name="B")])
    fl = flights(spark, [leg("N1", carrier="AA"), leg("N2", carrier="X6")])
    got = {r.CarrierCode: (r.Name, r.FleetCount) for r in lookups.airline_profiles(airlines, fl).collect()}
    assert got == {"AA": ("A air", 1), "B4": ("B", None), "X6": (None, 1)}


def test_status_is_ok_with_latest_prediction_else_wait(spark):
    results = frame(spark, schemas.PREDICTION_RESULTS, [
        dict(UUID="u1", written_at=dt.datetime(2016, 1, 1), prediction=3.0),
        dict(UUID="u1", written_at=dt.datetime(2016, 1, 2), prediction=None),
        dict(UUID="u1", written_at=dt.datetime(2016, 1, 2), prediction=1.0),
        dict(UUID="u2", written_at=dt.datetime(2016, 1, 2), prediction=None),
    ])
    polls = frame(spark, schemas.STATUS_POLLS, [dict(poll_id=1, UUID="u1"), dict(poll_id=2, UUID="U1"),
                                                dict(poll_id=3, UUID="u2")])
    got = {r.poll_id: (r.status, r.prediction, r.label) for r in lookups.prediction_status(polls, results).collect()}
    assert got == {1: ("OK", 1.0, "Slightly Early (0-15 Minute Early)"), 2: ("WAIT", None, None), 3: ("OK", None, None)}


def test_lookups_push_equalities_to_the_scan(spark, sf001):
    from contrail.sources import read_table
    df = lookups.find_flight(read_table(spark, sf001, "on_time"), "ZX", dt.date(2016, 1, 2), "3438")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Carrier)" in plan or "EqualTo(Carrier,ZX)" in plan
