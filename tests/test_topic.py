"""The request topic's log, the fields of its messages, missed requests and waits."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from contrail import schemas
from contrail.operators import results as operators
from contrail.plans import requests, results, streams
from contrail.streaming.requests import write_stream
from contrail.streaming.topic_log import Log
from tests.frames import frame
from tests.oracle import spark_rows


def messages(spark, ids, values=None):
    """Made-up messages, dealt to three partitions."""
    rows = [dict(message_id=i, topic_partition=i * i % 3, received_at=dt.datetime(2016, 1, 1, microsecond=i), value=(values or {}).get(i, f'"{i}\n'))
            for i in ids]
    return frame(spark, schemas.REQUEST_MESSAGES, rows)


def expected(ids):
    ends, out = {}, set()
    for i in sorted(ids):
        partition = i * i % 3
        out.add((partition, ends.get(partition, 0), i, f'"{i}\n'))
        ends[partition] = ends.get(partition, 0) + 1
    return out


def seen(df):
    rows = [(r.topic_partition, r.log_offset, r.message_id, r.value) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture()
def log(spark, fresh_warehouse, scratch):
    return streams.topic_log(spark, tempfile.mkdtemp(prefix="topic-", dir=scratch))


def test_reader_resumes_and_replays_from_any_offset(spark, log, scratch):
    base = tempfile.mkdtemp(prefix="log-", dir=scratch)
    for upto in (100, 100, 260):
        streams.append_messages(messages(spark, range(upto)).repartition(5), log)
        stream = spark.readStream.format("topic_log").load(log)
        write_stream(stream, f"{base}/sink", f"{base}/checkpoint", trigger="available_now").awaitTermination()
        assert seen(spark.read.parquet(f"{base}/sink")) == expected(range(upto))
    assert seen(spark.read.format("topic_log").load(log)) == expected(range(260))
    start = {"0": 40, "1": 0}
    replayed = spark.readStream.format("topic_log").option("startingOffsets", json.dumps(start)).load(log)
    write_stream(replayed, f"{base}/replay", f"{base}/replay-checkpoint", trigger="available_now").awaitTermination()
    assert seen(spark.read.parquet(f"{base}/replay")) == {r for r in expected(range(260)) if r[1] >= start.get(str(r[0]), 0)}
    # Only files that hold wanted offsets are opened.
    assert all(piece.until > 60 for piece in Log(log).pieces({"0": 60, "1": 10**6}, {"0": 87, "1": 100}))


def test_files_without_a_commit_are_not_read(spark, log, monkeypatch):
    streams.append_messages(messages(spark, range(10)), log)
    held = Log(log)
    held.append([], "stream", 3)
    before = held.head()
    held.append([streams.Log], "stream", 3)  # a batch that is held already, whatever it brings
    assert held.head() == before
    with held.files.open_output_stream(f"{held.root}/messages/orphan.parquet") as out:
        out.write(b"half a file")
    assert seen(spark.read.format("topic_log").load(log)) == expected(range(10))


def test_stream_writer_appends_a_stream(spark, log, scratch):
    base = tempfile.mkdtemp(prefix="follow-", dir=scratch)
    for ids in (range(0, 50), range(50, 70)):
        messages(spark, ids).coalesce(1).write.mode("append").parquet(f"{base}/topic")
        source = spark.readStream.schema(schemas.REQUEST_MESSAGES).parquet(f"{base}/topic")
        source.writeStream.format("topic_log").option("path", log).option("checkpointLocation", f"{base}/checkpoint").trigger(
            availableNow=True).start().awaitTermination()
    assert seen(spark.read.format("topic_log").load(log)) == expected(range(70))


def test_topic_job_equals_numbering_by_sql(spark, fresh_warehouse, sf0001):
    got = streams.request_topic_log(spark, sf0001)
    spark.read.parquet(f"{sf0001}/request_messages.parquet").createOrReplaceTempView("stored_messages")
    want = spark.sql("""SELECT topic_partition, row_number() OVER (PARTITION BY topic_partition ORDER BY message_id) - 1 AS log_offset,
                        message_id, received_at, value FROM stored_messages""")
    assert sorted(spark_rows(got)) == sorted(spark_rows(want))
    assert streams.request_topic_log(spark, sf0001).count() == want.count()


def test_field_types_keep_every_type(spark, fresh_warehouse, scratch):
    folder = tempfile.mkdtemp(prefix="fields-", dir=scratch)
    # Made-up messages whose fields change type; some are broken on purpose.
    values = ['{"a": 1, "b": "x"}', '{"a": "1", "A": null}', '{"a": 1.5, "a": true}', '{"b": [1], " b": {"c": 1}}', '{"a": 1} x', "[1]", "", '{"a": 1e400']
    messages(spark, range(8), dict(enumerate(values))).write.parquet(f"{folder}/request_messages.parquet")
    got = {(r.field, r.json_type): (r.messages, r.first_received.microsecond, r.last_received.microsecond)
           for r in requests.request_field_types(spark, folder).collect()}
    assert got == {("a", "number"): (1, 0, 0), ("a", "string"): (1, 1, 1), ("a", "boolean"): (1, 2, 2), ("b", "string"): (1, 0, 0),
                   ("b", "array"): (1, 3, 3), (" b", "object"): (1, 3, 3), ("A", "null"): (1, 1, 1)}


def test_field_types_cover_all_stored_messages(spark, fresh_warehouse, sf0001):
    kinds = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    want = {}
    for r in spark.read.parquet(f"{sf0001}/request_messages.parquet").collect():
        try:
            fields = json.loads(r.value)
        except ValueError:
            continue
        for name, value in fields.items() if isinstance(fields, dict) else ():
            want[name, kinds[type(value)]] = want.get((name, kinds[type(value)]), 0) + 1
    assert {(r.field, r.json_type): r.messages for r in requests.request_field_types(spark, sf0001).collect()} == want


def test_missed_requests_are_answered_once(spark, fresh_warehouse, sf0001):
    missed = requests.score_missed_requests(spark, sf0001)
    backfill = {r.message_id: r for r in requests.classify_request_messages(spark, sf0001).collect()}
    stored = {r.UUID for r in spark.read.parquet(f"{sf0001}/prediction_results.parquet").collect()}
    first = {}
    for r in backfill.values():
        if r.UUID is not None and r.UUID not in stored:
            first[r.UUID] = min(r.message_id, first.get(r.UUID, r.message_id))
    got = {r.UUID: r.message_id for r in missed.collect()}
    assert got == first and len(first) == missed.count() > 0
    assert all(r.prediction == backfill[r.message_id].prediction and r.Route == backfill[r.message_id].Route for r in missed.collect())
    again = requests.score_missed_requests(spark, sf0001)
    assert sorted(spark_rows(again), key=repr) == sorted(spark_rows(missed), key=repr)
    assert results.results_table(spark, sf0001).read().count() == len(first)
    assert results.served_predictions(spark, sf0001, list(first)[:3]).count() == 3


def test_waits_until_the_answer_was_seen(spark):
    def at(day, second):
        return dt.datetime(2016, 1 + day // 31, 1 + day % 31, 0, 0, second)

    polls = [("a", at(0, 1)), ("a", at(0, 5)), ("a", at(0, 9)), ("b", at(0, 3)), ("c", at(0, 2)), ("A", at(40, 0)), ("d", at(0, 0)), ("d", at(0, 1))]
    written = [("a", at(0, 4)), ("a", at(0, 8)), ("b", at(0, 3)), ("d", at(0, 2))]
    got = operators.prediction_waits(spark.createDataFrame([(i, *p) for i, p in enumerate(polls)], "poll_id long, UUID string, polled_at timestamp"),
                                     spark.createDataFrame(written, "UUID string, written_at timestamp"))
    assert sorted(map(tuple, got.collect())) == [(dt.date(2016, 1, 1), 4, 2, 2.0, 4.0), (dt.date(2016, 2, 1), 1, 1, None, None)]
