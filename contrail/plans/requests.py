"""Jobs over prediction requests and the request topic: typing, enrichment,
the task queue, topic messages, decoding, rejects and batch scoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail.ml import models
from contrail.operators import requests as rq
from contrail.operators.lookups import attach_distance
from contrail.plans import training
from contrail.plans.flights import route_distance_table
from contrail.operators.results import BACKFILLED, with_origin
from contrail.plans.common import publish, published, published_path, state_of, table
from contrail.plans.results import results_table
from contrail.schemas import PREDICTION_TASK, REQUEST_FIELDS
from contrail.session import path_exists, workspace
from contrail.sources import append_new_rows
from contrail.streaming.requests import publish_requests

TASK_FIELDS = tuple(f.name for f in PREDICTION_TASK.fields)
ENRICHED_FIELDS = ("request_id",) + rq.ENRICHED_ORDER


def _distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_distance_table(spark, data_dir)


def _requests(spark: SparkSession, data_dir: str, form: str | None = None) -> DataFrame:
    raw = table(spark, data_dir, "delay_requests")
    return raw.where(F.col("form") == form) if form else raw


def coerce_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.coerce_requests(rq.distinct_requests(_requests(spark, data_dir)))


def enrich_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve-field scoring record of every request, freshly stamped."""
    enriched = rq.enrich_requests(_requests(spark, data_dir), _distances(spark, data_dir))
    return enriched.select(*ENRICHED_FIELDS)


def attach_route_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = rq.distinct_requests(_requests(spark, data_dir)).select("request_id", "Origin", "Dest")
    return attach_distance(requests, _distances(spark, data_dir)).select("request_id", "Origin", "Dest", "Distance")


def _queue_tasks(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> str:
    """Append the batch-form requests (of one ``day``) not queued yet to the day-partitioned task table."""
    requests = _requests(spark, data_dir, "batch")
    if day:
        requests = requests.where(F.to_date("submitted_at") == F.lit(day))
    enriched = rq.enrich_requests(requests, _distances(spark, data_dir))
    path = published_path(spark, data_dir, "prediction_tasks")
    rq.append_prediction_tasks(enriched, path)
    return path


def tasks_of_day(spark: SparkSession, tasks_path: str, day: dt.date) -> DataFrame:
    """The queued tasks of one day, read from that day's partition folder only."""
    day_path = f"{tasks_path}/task_day={day.isoformat()}"
    rest = [f for f in PREDICTION_TASK.fields if f.name != "task_day"]
    if not path_exists(spark, day_path):
        return spark.createDataFrame([], PREDICTION_TASK)
    stored = spark.read.schema(StructType(rest)).parquet(day_path)
    return stored.withColumn("task_day", F.lit(day)).select(*TASK_FIELDS)


def append_prediction_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue batch-form requests as tasks; returns the queued tasks of this input.

    A rerun appends nothing twice: requests already queued keep the row (and
    Timestamp) of their first queueing.
    """
    path = _queue_tasks(spark, data_dir)
    submitted = _requests(spark, data_dir, "batch").select("request_id").distinct()
    return spark.read.schema(PREDICTION_TASK).parquet(path).join(submitted, "request_id", "left_semi").select(*TASK_FIELDS)


def publish_request_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamp real-time requests once, then publish them as JSON messages.

    Stamps (Timestamp, UUID) are stored before publishing, so a replay of the
    job sends the very same ids.
    """
    enriched = rq.enrich_requests(_requests(spark, data_dir, "realtime"), _distances(spark, data_dir))
    stamped_path = published_path(spark, data_dir, "realtime_requests")
    append_new_rows(enriched.select(*ENRICHED_FIELDS), stamped_path, "request_id")
    submitted = _requests(spark, data_dir, "realtime").select("request_id").distinct()
    messages = rq.request_message_values(spark.read.parquet(stamped_path).join(submitted, "request_id", "left_semi"))
    records = messages.select(
        F.col("request_id").alias("message_id"), F.lit(0).alias("topic_partition"),
        F.get_json_object("value", "$.Timestamp").cast("timestamp").alias("received_at"), "value",
    )
    publish_requests(records, request_topic_path(spark, data_dir))
    return messages


def request_topic_path(spark: SparkSession, data_dir: str) -> str:
    """The folder standing in for the request topic of this input."""
    return workspace(spark, data_dir, "topics", "flight_delay_classification_request")


def decode_request_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.decode_request_messages(table(spark, data_dir, "request_messages"))


def rejected_request_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.rejected_request_messages(table(spark, data_dir, "request_messages"))


def unseen_request_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with values the training export never holds, checked against the
    published vocabularies of ``category_indexes`` (published first if absent or outdated)."""
    vocabulary = published(spark, data_dir, "category_vocabulary", ["delay_features"]) or training.category_indexes(spark, data_dir)
    return rq.unseen_against_vocabulary(table(spark, data_dir, "delay_requests"), vocabulary)


def regress_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted arrival delay (minutes) of regression-form requests that carry
    DepDelay, a FlightDate and a known route."""
    model = training.request_delay_regressor(spark, data_dir)
    enriched = rq.enrich_requests(_requests(spark, data_dir, "regression"), _distances(spark, data_dir),
                                  stamp=False)
    usable = enriched.where(F.col("DepDelay").isNotNull() & F.col("FlightDate").isNotNull()
                            & F.col("Distance").isNotNull())
    return models.regress_delays(model, usable, training.REQUEST_NUMERIC).select("request_id", "Delay")


def score_prediction_tasks(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2016, 1, 2)) -> DataFrame:
    """Score one day's queued tasks and store the results, replacing that day's."""
    model = training.delay_classifier(spark, data_dir)
    tasks_path = _queue_tasks(spark, data_dir, day)
    scored = models.score_prediction_tasks(model, tasks_of_day(spark, tasks_path, day), day)
    # A day's results are a table of their own: an empty new result replaces them too.
    return publish(spark, data_dir, f"prediction_task_results/{day.isoformat()}", scored.select("request_id", "Route", "prediction"))


def classify_request_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: score every usable stored message in one batch run."""
    model = training.delay_classifier(spark, data_dir)
    messages = table(spark, data_dir, "request_messages")
    decoded = rq.usable_requests(rq.decode_request_messages(messages))
    scored = models.classify_delays(model, models.prepare_for_classifier(decoded))
    responses = scored.select("message_id", "UUID", "Route", "prediction")
    return publish(spark, data_dir, "request_message_backfill", responses, "message_id")


def request_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields that request messages carry, and the JSON types that each takes."""
    setting = "spark.sql.variant.allowDuplicateKeys"  # of a repeated field, the last value counts
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        messages = table(spark, data_dir, "request_messages").select(
            "received_at", F.when(rq.is_json_object(F.col("value")), F.try_parse_json("value")).alias("fields"))
        return publish(spark, data_dir, "request_field_types", rq.field_types(messages), ["field", "json_type"], clustering="sorted")
    finally:
        spark.conf.set(setting, before)


def score_missed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requests that no stored result answers, and merge them into the table that polls read.

    A stored result or a response of the stream is not displaced: requests with
    stored results are left out, and a response counts as later.
    """
    model = training.delay_classifier(spark, data_dir)
    usable = rq.usable_requests(rq.decode_request_messages(table(spark, data_dir, "request_messages"))).where("UUID is not null")
    fields = [c for c in usable.columns if c not in ("UUID", "message_id")]
    first = usable.groupBy("UUID").agg(F.min_by(F.struct("message_id", *fields), "message_id").alias("first")).select("UUID", "first.*")
    missed = first.join(table(spark, data_dir, "prediction_results").select("UUID").distinct(), "UUID", "left_anti")
    scored = models.classify_delays(model, models.prepare_for_classifier(missed))
    columns = ["message_id", "UUID", *(c for c in REQUEST_FIELDS if c != "UUID"), "Route", "prediction"]
    answers = publish(spark, data_dir, "missed_requests", scored.select(*columns), "UUID")
    state = state_of(spark, data_dir, ["request_messages", "prediction_results", "delay_features"])
    stamped = answers.withColumn("written_at", F.current_timestamp())
    results_table(spark, data_dir).merge(with_origin(stamped, BACKFILLED), f"missed-{state}")
    return answers
