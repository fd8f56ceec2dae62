"""The prediction request topic and the streaming scorer.

Messages travel on a topic.  On a cluster that is Kafka
(``format="kafka"`` with ``kafka.bootstrap.servers`` and ``subscribe`` /
``topic`` options); without a broker, a folder of files stands in with the
same ``value`` column.  The scorer is stateless: each micro-batch is decoded,
split into usable and rejected messages, and scored by a model loaded once
when the query starts.  File sinks plus a checkpoint make every output
exactly-once across restarts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.ml import models
from contrail.operators import requests as rq
from contrail.schemas import REQUEST_MESSAGES
from contrail.session import path_exists
from contrail.sources.merges import MergedTable

RESPONSE_FIELDS = ("message_id", "UUID", "Carrier", "DayOfMonth", "DayOfWeek", "DayOfYear", "DepDelay", "Dest",
                   "Distance", "FlightDate", "FlightNum", "Origin", "Timestamp", "Route", "prediction")


def publish_requests(messages: DataFrame, target: str, format: str = "parquet",
                     options: Mapping[str, str] | None = None) -> None:
    """Send each message unkeyed to the topic.

    ``messages`` holds ``message_id, topic_partition, received_at, value``.
    ``format="kafka"`` appends the ``value`` of each to a Kafka topic
    (``options`` name the brokers and topic; Kafka assigns offsets and
    times).  A file format writes the topic folder as message records that
    ``read_request_stream`` consumes, and adds only those it doesn't hold yet.
    """
    writer_options = options or {}
    if format == "kafka":
        messages.select("value").write.options(**writer_options).format("kafka").save()
    else:
        records = messages.select(*[f.name for f in REQUEST_MESSAGES.fields])
        if path_exists(messages.sparkSession, target):
            sent = messages.sparkSession.read.schema(REQUEST_MESSAGES).format(format).load(target)
            records = records.join(sent.select("message_id"), "message_id", "left_anti").select(records.columns)
        records.write.options(**writer_options).mode("append").format(format).save(target)


def read_request_stream(spark: SparkSession, source: str, format: str = "parquet",
                        options: Mapping[str, str] | None = None) -> DataFrame:
    """Subscribe to the request topic as ``message_id, topic_partition, received_at, value``.

    For Kafka, ``message_id`` is derived from (partition, offset), which is
    unique and stable across replays.  For files the declared message schema
    is used.  ``options`` such as ``maxFilesPerTrigger`` set the batch size.
    """
    reader = spark.readStream.options(**(options or {}))
    if format == "kafka":
        raw = reader.format("kafka").load()
        return raw.select(
            (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("message_id"),
            F.col("partition").alias("topic_partition"),
            F.col("timestamp").alias("received_at"),
            F.col("value").cast("string").alias("value"),
        )
    return reader.schema(REQUEST_MESSAGES).format(format).load(source)


def score_request_stream(model: PipelineModel, messages: DataFrame) -> DataFrame:
    """Responses to usable messages: the decoded fields, Route and ``prediction``."""
    decoded = rq.usable_requests(rq.decode_request_messages(messages))
    scored = models.classify_delays(model, models.prepare_for_classifier(decoded))
    return scored.select(*RESPONSE_FIELDS)


def triage_and_score(model: PipelineModel, messages: DataFrame) -> DataFrame:
    """Every message once, with ``kind``: ``response`` (decoded, Route and
    ``prediction``) for a usable message, ``rejected`` (with ``reason``) otherwise.

    The topic is read and parsed once per micro-batch; both outputs come out
    of one query and one checkpoint.  Rejected rows are scored with zeros in
    place of their missing numbers and then lose the prediction, so the
    model sees only complete vectors and a response equals batch scoring.
    """
    triaged = rq.triage_messages(messages)
    usable = F.col("reason").isNull()
    filled = (
        triaged.withColumn("_dep_delay", F.col("DepDelay")).withColumn("_distance", F.col("Distance"))
        .withColumn("DepDelay", F.coalesce(F.col("DepDelay"), F.lit(0.0)))
        .withColumn("Distance", F.coalesce(F.col("Distance"), F.lit(0.0)))
    )
    scored = models.classify_delays(model, models.prepare_for_classifier(filled))
    return scored.select(
        *[F.col("_dep_delay").alias(c) if c == "DepDelay" else F.col("_distance").alias(c) if c == "Distance"
          else F.when(usable, F.col(c)).alias(c) if c == "prediction" else F.col(c) for c in RESPONSE_FIELDS],
        "reason", "value",
        F.when(usable, F.lit("response")).otherwise(F.lit("rejected")).alias("kind"),
    )


def triage_for_decoding(messages: DataFrame) -> DataFrame:
    """Every message once per output it belongs to, with ``kind``: ``decoded``
    for a JSON object, ``rejected`` (with ``reason``) for an unusable message.
    A JSON object lacking a number belongs to both."""
    triaged = rq.triage_messages(messages)
    kinds = F.filter(
        F.array(F.when(F.col("is_object"), F.lit("decoded")), F.when(F.col("reason").isNotNull(), F.lit("rejected"))),
        lambda k: k.isNotNull(),
    )
    return triaged.select(*rq.DECODED_FIELDS, "reason", "value", F.explode(kinds).alias("kind"))


def _trigger(writer, trigger: str):
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def write_stream(df: DataFrame, path: str, checkpoint: str, trigger: str = "10 seconds",
                 name: str | None = None, partition_by: str | None = None) -> StreamingQuery:
    """Append each non-empty micro-batch to Parquet at ``path``, checkpointed.

    ``trigger`` is a processing-time interval such as ``"10 seconds"``, or
    ``"available_now"`` to drain what is there and stop.  ``partition_by``
    splits the sink into one folder per value, e.g. responses and rejects.
    """
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


def merge_stream(df: DataFrame, held: MergedTable, checkpoint: str, trigger: str = "10 seconds", mode: str = "append") -> StreamingQuery:
    """Merge each non-empty micro-batch into a table, named by the batch's number so that a repeat counts once."""
    stream = hashlib.sha1(checkpoint.encode()).hexdigest()[:8]

    def merge(batch: DataFrame, number: int) -> None:
        if not batch.isEmpty():
            held.merge(batch, f"batch-{stream}-{number:012d}")

    return _trigger(df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(merge), trigger).start()


def write_response_stream(scored: DataFrame, path: str, checkpoint: str, trigger: str = "10 seconds") -> StreamingQuery:
    return write_stream(scored, path, checkpoint, trigger)
