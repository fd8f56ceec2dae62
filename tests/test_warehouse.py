"""Jobs on a cluster publish into a warehouse that all machines mount at a local path."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from contrail import schemas
from contrail.plans import aircraft, flights, requests, results, training
from tests.frames import frame, leg
from tests.test_registry import page

NOON = dt.datetime(2016, 1, 2, 12)

JOBS = [
    aircraft.aircraft_descriptions,
    aircraft.airline_directory,
    aircraft.airplane_term_postings,
    requests.attach_route_distance,
    flights.busiest_routes,
    flights.airplanes_per_carrier,
    flights.airplane_history_pages,
    flights.capped_airplane_histories,
    training.classifier_holdout_accuracy,
    training.category_indexes,
    requests.append_prediction_tasks,
    training.build_training_export,
    requests.classify_request_messages,
    training.classify_feature_rows,
    requests.enrich_requests,
    aircraft.extract_aircraft_records,
    flights.fleet_sizes_by_period,
    flights.flight_term_postings,
    flights.find_flight,
    flights.flights_per_airplane,
    training.load_training_export,
    flights.load_monthly_feed,
    aircraft.manufacturer_chart_document,
    results.merge_prediction_results,
]


@pytest.fixture(scope="module")
def small_tables(spark, scratch) -> str:
    """A few flights, aircraft and requests, made up for these tests."""
    legs = [leg(f"N{i % 3}", str(3438 + i), FlightId=i, Year="2016", Month="1", DayOfWeek="6", CRSDepTime=NOON, CRSArrTime=NOON, DepDelay=float(i),
                ArrDelay=float(3 * i - 20), Distance=300.0, Cancelled=0, Diverted=0) for i in range(24)]
    features = [{**row, "FlightDate": "2016-01-02T00:00:00.000Z", "DayOfMonth": 2, "DayOfWeek": 6, "DayOfYear": 2} for row in legs]
    request = dict(Carrier="ZX", DayOfMonth=2, DayOfWeek=6, DayOfYear=2, DepDelay=5.0, Dest="EAW", Distance=300.0, FlightDate="2016-01-02",
                   FlightNum="1", Origin="SFG", Timestamp="2016-01-02T12:00:00.000Z", UUID="made-up")
    rows = {
        "on_time": legs,
        "delay_features": features,
        "aircraft": [dict.fromkeys(schemas.AIRCRAFT_FIELDS, "N1")],
        "registry_pages": [dict(TailNum="N1", fetched_at=NOON, html=page())],
        "airlines": [dict.fromkeys(schemas.AIRLINE_FIELDS, "ZX")],
        "delay_requests": [dict(request_id=i, submitted_at=NOON, form=form, Carrier="ZX", FlightDate="2016-01-02", Origin="SFG", Dest="EAW",
                                FlightNum="1", DepDelay="5") for i, form in enumerate(("batch", "realtime"))],
        "request_messages": [dict(message_id=1, topic_partition=0, received_at=NOON, value=json.dumps(request))],
        "prediction_results": [{**request, "FlightDate": NOON.date(), "Timestamp": NOON, "Route": "SFG-EAW", "prediction": 2.0, "written_at": NOON}],
    }
    folder = os.path.join(scratch, "mounted-input")
    for name, records in rows.items():
        frame(spark, schemas.TABLES[name], records).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_publishes_on_a_cluster(spark, small_tables, monkeypatch, job):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    assert spark.conf.get("spark.sql.warehouse.dir").startswith("file:")
    assert job(spark, small_tables).count() > 0
