"""Physical plan shapes: filters reach the scan, top-k stays bounded, no Python
evaluation in any operator, aggregates are partial before they shuffle."""

from __future__ import annotations

import datetime as dt

import pytest

from contrail.operators import lookups, requests, rollups, search
from contrail.sources import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf001):
    names = ("on_time", "aircraft", "aircraft_images", "airlines", "delay_requests", "request_messages",
             "prediction_results", "status_polls", "delay_features")
    return {n: read_table(spark, sf001, n) for n in names}


def operator_frames(t):
    ot = t["on_time"]
    return {
        "flights_by_month": rollups.flights_by_month(ot),
        "busiest_routes": rollups.busiest_routes(ot),
        "airplanes_per_carrier": rollups.airplanes_per_carrier(ot),
        "flights_per_airplane": rollups.flights_per_airplane(ot),
        "airplane_profiles": lookups.airplane_profiles(ot, t["aircraft"], t["aircraft_images"]),
        "route_page": lookups.list_route_flights(ot, "SFG", "EAW", dt.date(2016, 1, 2)),
        "search_flights": search.search_flights(ot, {"Origin": "sfg", "Carrier": "ZX"}),
        "decode": requests.decode_request_messages(t["request_messages"]),
        "status": lookups.prediction_status(t["status_polls"], t["prediction_results"]),
        "enrich": requests.enrich_requests(t["delay_requests"], rollups.route_distances(ot), stamp=False),
    }


def test_no_python_evaluation(tables):
    for name, df in operator_frames(tables).items():
        p = plan(df)
        assert not any(node in p for node in PYTHON_NODES), name


def test_lookup_filters_reach_the_parquet_scan(spark, tables):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    p = plan(lookups.find_flight(tables["on_time"], "ZX", dt.date(2016, 1, 2), "3438"))
    assert "EqualTo(Carrier,ZX)" in p and "EqualTo(FlightNum,3438)" in p and "EqualTo(FlightDate" in p
    day = plan(lookups.predictions_for_day(tables["prediction_results"], dt.date(2016, 1, 2)))
    assert "GreaterThanOrEqual(Timestamp" in day and "LessThan(Timestamp" in day


def test_scans_read_only_needed_columns(tables):
    p = plan(rollups.flights_by_month(tables["on_time"]))
    assert "ReadSchema: struct<Year:string,Month:string>" in p


def test_top_k_and_pages_are_bounded(tables):
    assert "TakeOrderedAndProject(limit=20" in plan(rollups.busiest_routes(tables["on_time"]))
    page = plan(lookups.list_route_flights(tables["on_time"], "SFG", "EAW", dt.date(2016, 1, 2), start=15, size=15))
    assert "TakeOrderedAndProject(limit=30, offset=15" in page


def test_rollups_aggregate_before_the_shuffle(tables):
    for df in (rollups.flights_by_month(tables["on_time"]), rollups.airplanes_per_carrier(tables["on_time"])):
        p = optimized(df)
        assert "Aggregate" in p
        assert "partial_" in plan(df)


def test_no_forced_broadcast_of_unbounded_sides(tables):
    p = optimized(requests.enrich_requests(tables["delay_requests"], rollups.route_distances(tables["on_time"]),
                                           stamp=False))
    assert "broadcast" not in p.lower()


def test_profile_joins_reuse_the_tail_partitioning(tables):
    p = plan(lookups.airplane_profiles(tables["on_time"], tables["aircraft"], tables["aircraft_images"]))
    assert p.count("hashpartitioning(TailNum") <= 4


def test_route_distances_are_broadcast_once_measured_small(tables):
    enriched = requests.enrich_requests(tables["delay_requests"], rollups.route_distances(tables["on_time"]),
                                        stamp=False)
    enriched.collect()
    final = enriched._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final
