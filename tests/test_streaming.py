"""Streaming: output equals batch, restarts neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F
from contrail import schemas
from contrail.operators import requests as rq
from contrail.plans import requests as request_jobs
from contrail.plans import results as result_jobs
from contrail.plans import streams, training
from contrail.streaming.requests import read_request_stream, score_request_stream, write_stream
from tests.frames import frame


def message(i: int, good: bool = True) -> str:
    # Made-up request messages; every fifth one is cut short.
    body = {"Carrier": "ZX", "DayOfMonth": 2, "DayOfWeek": 5, "DayOfYear": 2, "DepDelay": float(i % 40 - 10),
            "Dest": "EAW", "Distance": 900.0, "FlightDate": "2016-01-02T00:00:00", "FlightNum": str(i),
            "Origin": "SFG", "Timestamp": "2016-01-01T10:00:00", "UUID": f"id-{i}"}
    text = json.dumps(body)
    return text if good else text[:25]


def write_batch(spark, folder: str, ids: range) -> None:
    rows = [dict(message_id=i, topic_partition=0, received_at=dt.datetime(2016, 1, 1), value=message(i, i % 5 != 0))
            for i in ids]
    frame(spark, schemas.REQUEST_MESSAGES, rows).coalesce(1).write.mode("append").parquet(folder)


def test_scorer_restarts_without_loss_or_repeats(spark, sf001, scratch):
    model = training.delay_classifier(spark, sf001)
    base = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    topic, sink, ckpt = (os.path.join(base, p) for p in ("topic", "sink", "ckpt"))
    write_batch(spark, topic, range(0, 50))
    for upto in (50, 120):
        if upto == 120:
            write_batch(spark, topic, range(50, 120))
        scored = score_request_stream(model, read_request_stream(spark, topic))
        write_stream(scored, sink, ckpt, trigger="available_now").awaitTermination()
        got = spark.read.parquet(sink)
        expected_ids = {i for i in range(upto) if i % 5 != 0}
        ids = [r.message_id for r in got.select("message_id").collect()]
        assert len(ids) == len(set(ids)) and set(ids) == expected_ids
    batch = score_request_stream(model, spark.read.schema(schemas.REQUEST_MESSAGES).parquet(topic))
    diff = batch.select("message_id", "prediction").exceptAll(spark.read.parquet(sink).select("message_id", "prediction"))
    assert diff.count() == 0


def test_stream_job_equals_batch_backfill_and_rerun_adds_nothing(spark, sf001):
    first = streams.score_request_stream(spark, sf001)
    n = first.count()
    backfill = request_jobs.classify_request_messages(spark, sf001)
    assert n == backfill.count()
    assert first.select("message_id", "UUID", "Route", "prediction").exceptAll(backfill).count() == 0
    assert streams.score_request_stream(spark, sf001).count() == n
    rejected = streams.response_rejects(spark, sf001)
    assert rejected.count() + n == spark.read.parquet(f"{sf001}/request_messages.parquet").count()
    assert rejected.exceptAll(request_jobs.rejected_request_messages(spark, sf001)).count() == 0


def test_decoded_stream_and_status_stream_match_batch(spark, sf001):
    decoded = streams.stream_decoded_requests(spark, sf001)
    batch = request_jobs.decode_request_messages(spark, sf001)
    assert decoded.count() == batch.count() and decoded.exceptAll(batch).count() == 0
    rejects = streams.decoded_request_rejects(spark, sf001)
    expected = request_jobs.rejected_request_messages(spark, sf001)
    assert rejects.count() == expected.count() and rejects.exceptAll(expected).count() == 0
    status = streams.stream_prediction_status(spark, sf001)
    assert status.exceptAll(result_jobs.prediction_status(spark, sf001)).count() == 0
    assert streams.stream_prediction_status(spark, sf001).count() == status.count()


def test_usable_requests_need_both_numbers(spark):
    df = spark.createDataFrame([(1.0, None), (None, 1.0), (1.0, 1.0)], "DepDelay double, Distance double")
    assert rq.usable_requests(df).count() == 1


def test_published_requests_are_scored_by_the_stream(spark, fresh_warehouse, sf001, scratch):
    published = request_jobs.publish_request_messages(spark, sf001)
    topic = request_jobs.request_topic_path(spark, sf001)
    model = training.delay_classifier(spark, sf001)
    base = tempfile.mkdtemp(prefix="loop-", dir=scratch)
    sink, ckpt = os.path.join(base, "sink"), os.path.join(base, "ckpt")
    scored = score_request_stream(model, read_request_stream(spark, topic))
    write_stream(scored, sink, ckpt, trigger="available_now").awaitTermination()
    responses = spark.read.parquet(sink)
    usable = published.where(F.get_json_object("value", "$.DepDelay").isNotNull()
                             & F.get_json_object("value", "$.Distance").isNotNull())
    assert responses.count() == usable.count()
    assert {r.message_id for r in responses.select("message_id").collect()} == \
        {r.request_id for r in usable.select("request_id").collect()}


def test_streams_read_tables_stored_as_folders(spark, fresh_warehouse, sf0001, scratch):
    folder = tempfile.mkdtemp(prefix="parts-", dir=scratch)
    for name in ("request_messages", "status_polls", "prediction_results"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(2).write.parquet(f"{folder}/{name}.parquet")
    batch = request_jobs.decode_request_messages(spark, folder)
    decoded = streams.stream_decoded_requests(spark, folder)
    assert decoded.count() == batch.count() > 0 and decoded.exceptAll(batch).count() == 0
    assert streams.stream_prediction_status(spark, folder).count() == result_jobs.prediction_status(spark, folder).count() > 0


def test_only_a_whole_json_object_is_a_message(spark):
    # Made-up message texts, broken on purpose.
    texts = ['{"a": 1}', ' {"a": {"b": [1]}} ', '{"a": 1} more', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', "{'a': 1}", "[1]", "{", "", None]
    got = spark.createDataFrame([(t,) for t in texts], "value string").select(rq.is_json_object(F.col("value")).alias("ok")).collect()
    assert [r.ok for r in got] == [True, True] + [False] * 8
