"""Sources and sinks: round trips keep nested values and nulls; appends are keyed."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from contrail import schemas
from contrail.sources import append_new_rows, publish_table, read_drifting_jsonl, read_features, read_jsonl, replace_partitions, write_jsonl
from contrail.sources.sinks import JSON_OPTIONS
from tests.frames import frame


def test_jsonl_round_trip_keeps_nested_values_and_nulls(spark, scratch):
    df = spark.createDataFrame(
        [("N1", ["a.jpg", "b.jpg"], (1, None), dt.datetime(2017, 1, 2, 3, 4, 5, 678901)), ("N2", [], None, None),
         (None, None, (2, "x"), None)],
        "TailNum string, Images array<string>, d struct<n:int,s:string>, t timestamp",
    )
    path = os.path.join(tempfile.mkdtemp(dir=scratch), "out")
    write_jsonl(df, path, single_file=True)
    assert len([p for p in os.listdir(path) if p.startswith("part-")]) == 1
    back = spark.read.schema(df.schema).options(**JSON_OPTIONS).json(path)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    inferred = read_jsonl(spark, path)
    assert set(inferred.columns) == {"TailNum", "Images", "d", "t"}


def test_training_export_reads_from_bzip2_json_lines(spark, scratch):
    # A made-up training record in the export's JSON layout.
    rows = [dict(FlightId=1, ArrDelay=5.0, Carrier="ZX", DayOfMonth=12, DayOfWeek=2, DayOfYear=102, DepDelay=3.5,
                 Dest="EAW", Distance=741.0, FlightDate="2016-04-11T19:00:00.000-05:00", FlightNum="27",
                 Origin="SFG", CRSArrTime=dt.datetime(2016, 4, 12, 9), CRSDepTime=dt.datetime(2016, 4, 12, 7))]
    df = frame(spark, schemas.DELAY_FEATURES, rows)
    path = os.path.join(tempfile.mkdtemp(dir=scratch), "features")
    df.write.option("compression", "bzip2").json(path)
    assert any(p.endswith(".bz2") for p in os.listdir(path))
    back = read_features(spark, path).first()
    assert (back.Carrier, back.Distance, back.FlightDate, back.DayOfWeek) == ("ZX", 741.0,
                                                                          "2016-04-11T19:00:00.000-05:00", 2)


def test_published_tables_round_trip_and_overwrite(spark, scratch):
    df = spark.createDataFrame([("N2", (1, "x")), ("N1", None), ("N1", (2, None))], "TailNum string, d struct<n:int,s:string>")
    path = os.path.join(tempfile.mkdtemp(dir=scratch), "pub")
    for clustering in ("hash", "range", "sorted"):
        publish_table(df, path, "TailNum", clustering)
        assert sorted(map(repr, spark.read.parquet(path).collect())) == sorted(map(repr, df.collect()))


def test_keyed_append_adds_each_key_once_and_partition_replace(spark, scratch):
    path = os.path.join(tempfile.mkdtemp(dir=scratch), "tasks")
    day1, day2 = dt.date(2016, 1, 1), dt.date(2016, 1, 2)
    first = spark.createDataFrame([(1, day1, "a"), (2, day2, "b")], "request_id long, task_day date, v string")
    append_new_rows(first, path, "request_id", partition_by="task_day")
    more = spark.createDataFrame([(2, day2, "changed"), (3, day2, "c")], "request_id long, task_day date, v string")
    append_new_rows(more, path, "request_id", partition_by="task_day")
    got = sorted((r.request_id, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(1, "a"), (2, "b"), (3, "c")]
    replace_partitions(spark.createDataFrame([(9, day2, "z")], "request_id long, task_day date, v string"), path,
                       "task_day", "request_id")
    got = sorted((r.request_id, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(1, "a"), (9, "z")]


def test_partitioned_append_writes_few_files_and_splits_a_large_value(spark, scratch):
    path = os.path.join(tempfile.mkdtemp(dir=scratch), "queue")
    rows = [(i, dt.date(2016, 1, 1 + i % 20), "x") for i in range(400)]
    df = spark.createDataFrame(rows, "request_id long, task_day date, v string").repartition(7)
    append_new_rows(df, path, "request_id", partition_by="task_day")
    days = [d for d in os.listdir(path) if d.startswith("task_day=")]
    assert len(days) == 20
    files = [f for d in days for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet")]
    assert len(files) < 20 + 8  # eight writers, so at most seven days are cut
    large = os.path.join(tempfile.mkdtemp(dir=scratch), "queue")
    one_day = df.withColumn("task_day", F.lit(dt.date(2016, 1, 1)))
    append_new_rows(one_day, large, ["request_id", "task_day"], partition_by="task_day")
    assert len([f for f in os.listdir(os.path.join(large, "task_day=2016-01-01")) if f.endswith(".parquet")]) == 8
    append_new_rows(one_day, large, ["request_id", "task_day"], partition_by="task_day")
    assert spark.read.parquet(large).count() == 400


def test_fields_that_change_type_between_files_lose_no_value(spark, scratch):
    path = f"{scratch}/drifting"
    for lines in ([('{"Month": 7, "Carrier": "ZX"}',), ('{"Month": 7.5}',)], [('{"Month": "07", "Extra": [1]}',), ('{"Month": null}',)]):
        spark.createDataFrame(lines, "value string").coalesce(1).write.mode("append").text(path)
    records = read_drifting_jsonl(spark, path)
    months = records.select(F.try_variant_get("record", "$.Month", "string").alias("month"), F.try_variant_get("record", "$.Carrier", "string").alias("carrier"))
    assert sorted(map(tuple, months.collect()), key=repr) == sorted([("7", "ZX"), ("7.5", None), ("07", None), (None, None)], key=repr)
    assert records.select(F.schema_of_variant_agg("record")).first()[0] == "OBJECT<Carrier: STRING, Extra: ARRAY<BIGINT>, Month: VARIANT>"
