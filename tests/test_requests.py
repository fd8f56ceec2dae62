"""Request typing, enrichment, message round trips, decoding and rejects."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from contrail import schemas
from contrail.operators import requests as rq
from contrail.operators.rollups import route_distances
from tests.frames import flights, frame, leg


def raw_requests(spark):
    # Made-up form submissions, some typed badly on purpose.
    t = dt.datetime(2016, 1, 2, 10)
    rows = [
        dict(request_id=1, submitted_at=t, form="batch", Carrier="ZX", FlightDate="2016-01-04", Origin="A", Dest="B",
             FlightNum="1", DepDelay=" -6.5 "),
        dict(request_id=1, submitted_at=t, form="batch", Carrier="ZX", FlightDate="2016-01-04", Origin="A", Dest="B",
             FlightNum="1", DepDelay=" -6.5 "),
        dict(request_id=2, submitted_at=t, form="realtime", Carrier=" zx", FlightDate="2016/01/04", Origin="A",
             Dest="A", FlightNum=None, DepDelay="abc"),
        dict(request_id=3, submitted_at=t, form="regression", Carrier="A?", FlightDate="2016-02-30", Origin="B",
             Dest="A", FlightNum="7", DepDelay=""),
    ]
    return frame(spark, schemas.DELAY_REQUESTS, rows)


def test_coerce_never_fails_and_keeps_text(spark):
    got = {r.request_id: r for r in rq.coerce_requests(rq.distinct_requests(raw_requests(spark))).collect()}
    assert len(got) == 3
    assert (got[1].FlightDate, got[1].DepDelay) == (dt.date(2016, 1, 4), -6.5)
    assert (got[2].Carrier, got[2].FlightDate, got[2].DepDelay) == (" zx", None, None)
    assert (got[3].FlightDate, got[3].DepDelay) == (None, None)


def test_enrich_adds_day_parts_distance_and_stamps(spark):
    ref = flights(spark, [leg("N1", origin="A", dest="B", Distance=300.0), leg("N1", origin="B", dest="A", Distance=None)])
    got = {r.request_id: r for r in rq.enrich_requests(raw_requests(spark), route_distances(ref)).collect()}
    r1 = got[1]
    assert (r1.DayOfMonth, r1.DayOfWeek, r1.DayOfYear, r1.Distance) == (4, 1, 4, 300.0)
    assert got[2].Distance is None and got[3].Distance is None and got[2].DayOfWeek is None
    assert len({r.UUID for r in got.values()}) == 3 and all(len(r.UUID) == 36 for r in got.values())


def test_messages_decode_back_to_the_enriched_record(spark):
    ref = flights(spark, [leg("N1", origin="A", dest="B", Distance=300.0)])
    enriched = rq.enrich_requests(raw_requests(spark), route_distances(ref)).cache()
    values = rq.request_message_values(enriched)
    doc = json.loads(values.where("request_id = 2").first().value)
    assert set(doc) == set(schemas.REQUEST_FIELDS) and doc["Distance"] is None and doc["FlightNum"] is None
    messages = values.select(F.col("request_id").alias("message_id"), F.lit(0).alias("topic_partition"),
                             F.current_timestamp().alias("received_at"), "value")
    decoded = {r.message_id: r for r in rq.decode_request_messages(messages).collect()}
    source = {r.request_id: r for r in enriched.collect()}
    for key, d in decoded.items():
        for f in schemas.REQUEST_FIELDS:
            assert d[f] == source[key][f], f


def test_decoding_rules_and_reject_reasons(spark):
    # Made-up topic messages, including broken ones.
    values = [
        '{"Carrier": "ZX", "DepDelay": "13.0", "Distance": 100, "DayOfWeek": 0, "FlightDate": "2015-12-30T16:00:00.000-08:00", "Timestamp": "2015-01-01T01:00:00"}',
        '{"Carrier": "ZX", "DepDelay": null, "Distance": 100}',
        '{"Carrier": "ZX", "DepDelay": 1, "carrier": "no"}',
        'not json: {"Carrier": "K9", "DayO',
        '[1, 2]',
        '{"DepDelay": true, "Distance": "x"}',
    ]
    msgs = frame(spark, schemas.REQUEST_MESSAGES,
                 [dict(message_id=i, topic_partition=0, received_at=dt.datetime(2016, 1, 1), value=v)
                  for i, v in enumerate(values)])
    decoded = {r.message_id: r for r in rq.decode_request_messages(msgs).collect()}
    assert set(decoded) == {0, 1, 2, 5}
    d0 = decoded[0]
    assert (d0.DepDelay, d0.Distance, d0.DayOfWeek, d0.FlightDate) == (13.0, 100.0, 0, dt.date(2015, 12, 31))
    assert d0.Timestamp == dt.datetime(2015, 1, 1, 1)
    assert decoded[2].Carrier == "ZX" and decoded[5].DepDelay is None
    reasons = {r.message_id: r.reason for r in rq.rejected_request_messages(msgs).collect()}
    assert reasons == {1: "missing_dep_delay", 2: "missing_distance", 3: "malformed", 4: "malformed",
                       5: "missing_dep_delay"}


def test_unseen_categories_in_column_order(spark):
    training = spark.createDataFrame([("ZX", "A", "B")], "Carrier string, Origin string, Dest string")
    got = {r.request_id: r.unseen for r in rq.unseen_request_categories(raw_requests(spark), training).collect()}
    assert got == {2: ["Carrier", "Dest", "Route"], 3: ["Carrier", "Origin", "Dest", "Route"]}


def test_stamps_are_fresh_ids(spark):
    stamped = rq.stamp_requests(spark.range(0, 50)).collect()
    assert len({r.UUID for r in stamped}) == 50 and all(r.Timestamp is not None for r in stamped)


def test_message_numbers_may_use_exponents(spark):
    # Made-up messages with numbers in several JSON forms.
    values = ['{"DepDelay": 1e1, "Distance": "2.5E2"}', '{"DepDelay": "1.5", "Distance": -3}',
              '{"DepDelay": "x1", "Distance": 1}']
    msgs = frame(spark, schemas.REQUEST_MESSAGES,
                 [dict(message_id=i, topic_partition=0, received_at=dt.datetime(2016, 1, 1), value=v)
                  for i, v in enumerate(values)])
    got = {r.message_id: (r.DepDelay, r.Distance) for r in rq.decode_request_messages(msgs).collect()}
    assert got == {0: (10.0, 250.0), 1: (1.5, -3.0), 2: (None, 1.0)}
