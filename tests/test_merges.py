"""Merged tables, the results that polls read, and the hourly counts of the request stream."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail import schemas
from contrail.operators import results as operators
from contrail.plans import results, streams
from contrail.sources.merges import MergedTable
from tests.frames import frame, rows_read

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("at", T.LongType()), T.StructField("text", T.StringType())])


@pytest.fixture()
def held(spark, scratch):
    return MergedTable(spark, tempfile.mkdtemp(prefix="merged-", dir=scratch), SCHEMA, ["id"], ["at"], lookup="id", compact_after=100)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_newest_version_wins_in_any_order(spark, held):
    versions = [[("a", 1, "old"), ("b", 5, "b"), (None, 1, "n")], [("a", 3, "new"), ("a", 2, "mid")], [("b", 4, "late"), ("c", None, None)]]
    for i, part in enumerate(versions):
        held.merge(spark.createDataFrame(part, SCHEMA), f"m{i}")
        assert len(held.live()[1]) == i + 1
    want = [("a", 3, "new"), ("b", 5, "b"), ("c", None, None), (None, 1, "n")]
    assert rows(held.read()) == sorted(want, key=repr)
    held.merge(spark.createDataFrame([("a", 9, "same name")], SCHEMA), "m1")
    assert rows(held.read()) == sorted(want, key=repr)


def test_compaction_changes_nothing_and_misses_no_merge(spark, held):
    held.merge(spark.createDataFrame([("a", 1, "x"), ("b", 1, "x")], SCHEMA), "one")
    held.merge(spark.createDataFrame([("a", 2, "y")], SCHEMA), "two")
    before, opened = rows(held.read()), held.read()
    write = held._write

    def merge_meanwhile(df, name):
        write(df, name)
        held._write = write
        held.merge(spark.createDataFrame([("c", 1, "meanwhile")], SCHEMA), "three")

    held._write = merge_meanwhile
    held.compact()
    assert [name.split("@")[0] for name in held.live()[1]] == ["three"]
    assert rows(held.read()) == sorted([*before, ("c", 1, "meanwhile")], key=repr)
    assert rows(opened) == before
    held.compact()
    assert held.live()[1] == [] and len(rows(held.read())) == 3


def test_stopped_merges_and_compactions_are_not_read(spark, held, monkeypatch):
    held.merge(spark.createDataFrame([("a", 1, "x")], SCHEMA), "one")

    def stop(*_):
        raise InterruptedError

    monkeypatch.setattr(held, "_commit", stop)
    for step in (held.compact, lambda: held.merge(spark.createDataFrame([("a", 2, "y")], SCHEMA), "two")):
        with pytest.raises(InterruptedError):
            step()
    assert rows(held.read()) == [("a", 1, "x")]
    monkeypatch.undo()
    held.merge(spark.createDataFrame([("a", 2, "y")], SCHEMA), "two")
    assert rows(held.read()) == [("a", 2, "y")]


def test_lookup_of_random_ids_skips_row_groups(spark, held):
    """Every file holds random ids of the whole range, so only the Bloom filters can tell where one is."""
    ids = spark.range(200_000).select(F.sha1(F.col("id").cast("string")).alias("id"), F.col("id").alias("at"), F.lit("x").alias("text"))
    held.merge(ids, "all")
    for part in range(4):
        held.merge(ids.where(F.col("at") % 4 == part).withColumn("at", F.col("at") + 1), f"part{part}")
    wanted = [r.id for r in ids.where("at in (7, 11)").collect()]
    found = held.read(F.col("id").isin(wanted))
    assert len(found.collect()) == 2
    assert 0 < rows_read(found) < 0.5 * rows_read(held.read())


def test_stored_results_and_responses_merge_in_either_order(spark, fresh_warehouse, sf0001):
    stored = rows(results.merge_prediction_results(spark, sf0001))
    merged = rows(streams.merge_stream_responses(spark, sf0001))
    assert len(merged) > len(stored)
    for _ in range(2):
        assert rows(results.merge_prediction_results(spark, sf0001)) == stored
        assert rows(streams.merge_stream_responses(spark, sf0001)) == merged
    some = [r[0] for r in merged[::40]]
    assert rows(results.served_predictions(spark, sf0001, some)) == merged[::40]


def test_responses_first_then_stored_results(spark, fresh_warehouse, sf0001):
    merged = rows(streams.merge_stream_responses(spark, sf0001))
    stored = rows(results.merge_prediction_results(spark, sf0001))
    table = spark.read.parquet(f"{sf0001}/prediction_results.parquet")
    assert len(stored) == table.select("UUID").distinct().count() and rows(streams.merge_stream_responses(spark, sf0001)) == merged


def test_served_result_is_the_newest_of_the_latest_origin(spark):
    def result(origin, message, written, prediction):
        return dict(UUID="u", came_from=origin, message_id=message, written_at=dt.datetime(2016, 1, written), prediction=prediction)

    held = [result(0, None, 9, 1.0), result(2, 5, 3, 2.0), result(2, 7, 2, 3.0), result(1, 9, 8, 0.0)]
    for upto, want in ((1, 1.0), (2, 2.0), (4, 3.0)):
        assert [r.prediction for r in operators.served_results(frame(spark, operators.HELD_RESULTS, held[:upto])).collect()] == [want]


def test_hourly_counts_follow_late_and_repeated_messages(spark, fresh_warehouse, scratch):
    """Made-up messages in three deliveries: late ones, retries, and some without time or id."""
    folder = tempfile.mkdtemp(prefix="hourly-", dir=scratch)
    hours = ["2016-01-01T10:05:00", "2016-01-01T10:59:59", "2016-01-01T11:00:00", None]
    deliveries = [
        [("a", 0, "ZX"), ("b", 1, "ZX"), ("c", 2, None)],
        [("a", 0, "ZX"), ("d", 0, "ZX"), ("e", 3, "ZX"), (None, 0, "ZX")],
        [("c", 2, None), ("f", 2, None), ("a", 0, "QQ")],
    ]
    expected, number = {}, 0
    for delivery in deliveries:
        messages = []
        for uuid, hour, carrier in delivery:
            value = json.dumps({"UUID": uuid, "Timestamp": hours[hour], "Carrier": carrier})
            messages.append(dict(message_id=number, topic_partition=0, received_at=dt.datetime(2016, 2, 1), value=value))
            number += 1
            if uuid and hours[hour]:
                expected.setdefault((int(hours[hour][11:13]), carrier), set()).add(uuid)
        frame(spark, schemas.REQUEST_MESSAGES, messages).coalesce(1).write.mode("append").parquet(f"{folder}/request_messages.parquet")
        for _ in range(2):
            got = {(r.hour.hour, r.Carrier): r.requests for r in streams.stream_hourly_requests(spark, folder).collect()}
            assert got == {key: len(ids) for key, ids in expected.items()}
    # The last delivery touched two of the counts, and its merge holds no others.
    sink = streams._sink(spark, folder, "requests_by_hour")
    last = sorted(p for p in MergedTable(spark, sink, SCHEMA, ["id"], ["at"]).live()[1])[-1]
    assert spark.read.parquet(f"{sink}/{last}").count() == 2
