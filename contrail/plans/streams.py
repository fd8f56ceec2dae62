"""Streaming jobs.  Each starts its queries with an available-now trigger, so
a run drains what the topic holds and stops, and returns the sink's rows.
Rerunning resumes from the checkpoint: nothing is lost or repeated.  Pass a
processing-time ``trigger`` (e.g. ``"10 seconds"``) to run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import lookups
from contrail.operators import requests as rq
from contrail.operators.results import RESULT_FIELDS, STREAMED, served_results, with_origin
from contrail.plans import training
from contrail.plans.common import publish, table
from contrail.plans.results import merge_stored_results
from contrail.schemas import STATUS_POLLS
from contrail.session import ensure_utc, path_exists, share_package, stream_checkpoint, workspace
from contrail.sources.merges import MergedTable
from contrail.streaming import requests as stream_requests
from contrail.streaming.requests import merge_stream, read_request_stream, write_stream
from contrail.streaming.topic_log import Log, TopicLog


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_request_stream(spark, stream_path(data_dir, "request_messages"), "parquet")


def stream_path(data_dir: str, name: str) -> str:
    """A pattern that only the table matches: a stream then takes a single file as well as a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def _run(queries, trigger: str) -> None:
    if trigger == "available_now":
        for q in queries:
            q.awaitTermination()


def _sink(spark: SparkSession, data_dir: str, name: str) -> str:
    return workspace(spark, data_dir, "streams", name)


def _read_sink(spark: SparkSession, sink: str, stream: DataFrame, kind: str | None = None,
               columns=None) -> DataFrame:
    """The committed rows of a file sink (one ``kind`` of a partitioned sink),
    with the stream's schema even when empty."""
    columns = list(columns or [c for c in stream.columns if c != "kind"])
    schema = stream.select(*columns).schema
    if not path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    if kind is None:
        return spark.read.schema(stream.schema).parquet(sink).select(*columns)
    part = f"{sink}/kind={kind}"
    if not path_exists(spark, part):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(sink).where(F.col("kind") == kind).select(*columns)


def stream_decoded_requests(spark: SparkSession, data_dir: str, trigger: str = "available_now") -> DataFrame:
    """Decode the request topic continuously; rejects go to a side output.

    One query parses each message once and writes both outputs as the
    ``decoded`` and ``rejected`` folders of one checkpointed sink.
    """
    triaged = stream_requests.triage_for_decoding(_messages(spark, data_dir))
    sink = _sink(spark, data_dir, "decoded_requests")
    _run([write_stream(triaged, sink, stream_checkpoint(spark, sink), trigger, partition_by="kind")], trigger)
    return _read_sink(spark, sink, triaged, "decoded", rq.DECODED_FIELDS)


def stream_hourly_requests(spark: SparkSession, data_dir: str, trigger: str = "available_now") -> DataFrame:
    """Requests per hour and carrier, kept up as messages arrive.

    The stream's state holds the request ids of each hour and the counts; Spark
    commits it with the batch.  A batch reads and changes only the counts of the
    hours that it has new requests for, however late they are, and merges them
    under the batch's number, so a repeated batch changes nothing.
    """
    counts = rq.hourly_requests(rq.triage_messages(_messages(spark, data_dir)).where("is_object"))
    sink = _sink(spark, data_dir, "requests_by_hour")
    held = MergedTable(spark, sink, counts.schema, key=["hour", "Carrier"], version=["requests"])
    _run([merge_stream(counts, held, stream_checkpoint(spark, sink), trigger, mode="update")], trigger)
    return held.read()


def request_topic_log(spark: SparkSession, data_dir: str, trigger: str = "available_now") -> DataFrame:
    """Append the messages to the topic's log and follow the log as a stream.

    Messages reach the log in order of their id, so those up to the last id that
    a partition holds are in it already.
    """
    log = topic_log(spark, data_dir)
    append_messages(table(spark, data_dir, "request_messages"), log)
    stream = spark.readStream.format(TopicLog.name()).load(log)
    sink = _sink(spark, data_dir, "logged_requests")
    _run([write_stream(stream, sink, stream_checkpoint(spark, sink), trigger)], trigger)
    return _read_sink(spark, sink, stream)


def topic_log(spark: SparkSession, data_dir: str) -> str:
    """The folder of the topic's log; registers the format that reads and appends to it."""
    share_package(spark)
    spark.dataSource.register(TopicLog)
    return workspace(spark, data_dir, "topics", "request_log")


def append_messages(messages: DataFrame, log: str) -> None:
    """Append the messages that come after the last ones of their partitions."""
    last = Log(log).head()["ends"]
    held = F.coalesce(*(F.when(F.col("topic_partition") == int(partition), F.lit(message)) for partition, (_, message) in last.items()), F.lit(-(2**63)))
    order = ["topic_partition", "message_id"]
    new = messages.where(F.col("message_id") > held).repartitionByRange(*order).sortWithinPartitions(*order)
    new.write.format(TopicLog.name()).mode("append").save(log)


def decoded_request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side output of ``stream_decoded_requests``: ``message_id, reason, value``."""
    sink = _sink(spark, data_dir, "decoded_requests")
    triaged = stream_requests.triage_for_decoding(_messages(spark, data_dir))
    return _read_sink(spark, sink, triaged, "rejected", ["message_id", "reason", "value"])


def score_request_stream(spark: SparkSession, data_dir: str, trigger: str = "available_now") -> DataFrame:
    """Score the request topic continuously with the saved classifier.

    The model is loaded once, when the query is built.  One query parses each
    message once and writes responses and rejects (with their reasons) as the
    ``response`` and ``rejected`` folders of one checkpointed sink.
    """
    model = training.delay_classifier(spark, data_dir)
    triaged = stream_requests.triage_and_score(model, _messages(spark, data_dir))
    sink = _sink(spark, data_dir, "responses")
    _run([write_stream(triaged, sink, stream_checkpoint(spark, sink), trigger, partition_by="kind")], trigger)
    return _read_sink(spark, sink, triaged, "response", stream_requests.RESPONSE_FIELDS)


def response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side output of ``score_request_stream``: ``message_id, reason, value``."""
    sink = _sink(spark, data_dir, "responses")
    triaged = rq.triage_messages(_messages(spark, data_dir))
    return _read_sink(spark, sink, triaged, "rejected", ["message_id", "reason", "value"])


def merge_stream_responses(spark: SparkSession, data_dir: str, trigger: str = "available_now") -> DataFrame:
    """Fold the scorer's responses into the results that status polls look up.

    A response replaces any stored result of its request, and of several the
    one with the greatest message id counts.  ``written_at`` is the time of
    the sink's file.  The responses are read as a stream, so a merge holds only
    those that no earlier merge had.
    """
    score_request_stream(spark, data_dir, trigger)
    held = merge_stored_results(spark, data_dir)
    sink = _sink(spark, data_dir, "responses")
    delivered = table(spark, data_dir, "prediction_results").select("UUID")
    if path_exists(spark, f"{sink}/kind=response"):
        rows = spark.read.parquet(sink)
        responses = spark.readStream.schema(rows.schema).parquet(sink).where((F.col("kind") == "response") & F.col("UUID").isNotNull())
        written = responses.withColumn("written_at", F.col("_metadata.file_modification_time"))
        checkpoint = stream_checkpoint(spark, f"{sink}_merged")
        _run([merge_stream(with_origin(written, STREAMED), held, checkpoint, trigger)], trigger)
        delivered = delivered.unionByName(rows.where("kind = 'response'").select("UUID"))
    return served_results(held.versions()).join(delivered.distinct(), "UUID", "left_semi").select(*RESULT_FIELDS)


def stream_prediction_status(spark: SparkSession, data_dir: str, trigger: str = "available_now") -> DataFrame:
    """Answer status polls as they arrive from the stored results.

    The per-UUID answers are computed once into a table; each micro-batch of
    polls is joined to that static table.
    """
    answers = publish(spark, data_dir, "prediction_answers",
                      lookups.latest_results(table(spark, data_dir, "prediction_results")), "UUID",
                      clustering="sorted")
    polls = spark.readStream.schema(STATUS_POLLS).parquet(stream_path(data_dir, "status_polls"))
    status = lookups.prediction_status_from_answers(polls, answers)
    sink = _sink(spark, data_dir, "prediction_status")
    _run([write_stream(status, sink, stream_checkpoint(spark, sink), trigger)], trigger)
    return _read_sink(spark, sink, status)
