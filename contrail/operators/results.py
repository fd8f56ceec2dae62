"""Stored prediction results: the current result per request id, and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import delay_label
from contrail.ml.features import bucketize_delay
from contrail.schemas import PREDICTION_RESULTS

RESULT_FIELDS = tuple(f.name for f in PREDICTION_RESULTS.fields)


#: Where a held result came from.  Of several results of a request, the one of the greatest origin counts.
STORED, BACKFILLED, STREAMED = 0, 1, 2
HELD_RESULTS = T.StructType([*PREDICTION_RESULTS.fields, T.StructField("came_from", T.IntegerType()), T.StructField("message_id", T.LongType())])

#: Of the results of one origin, the greatest in these columns is the newest.
RESULT_VERSION = ("message_id", "written_at", "prediction")


def with_origin(results: DataFrame, origin: int) -> DataFrame:
    """Results as they are held: with their origin, and the message that they answer if there is one."""
    message = F.col("message_id") if "message_id" in results.columns else F.lit(None).cast("long")
    return results.select(*RESULT_FIELDS, F.lit(origin).alias("came_from"), message.alias("message_id"))


def served_results(held: DataFrame) -> DataFrame:
    """One result per UUID from all its versions: the newest one of the greatest origin."""
    order = list(dict.fromkeys(["came_from", *RESULT_VERSION, *HELD_RESULTS.names]))
    latest = held.groupBy("UUID").agg(F.max(F.struct(*(c for c in order if c != "UUID"))).alias("_latest"))
    return latest.select("UUID", *(f"_latest.{c}" for c in RESULT_FIELDS if c != "UUID"))


def label_predictions(results: DataFrame) -> DataFrame:
    """``UUID, prediction, label`` with the delay class text shown to users."""
    return results.select("UUID", "prediction", delay_label("prediction").alias("label"))


def prediction_outcomes(results: DataFrame, flights: DataFrame) -> DataFrame:
    """``prediction, actual, predictions``: how often each predicted class met each real one.

    Copies of a stored result count once.  ``actual`` is the delay class of the
    flight with the same carrier, date, number and airports, the earliest of
    several; it is null where no flight or no arrival delay is known.  Only
    flights that some prediction names are grouped.
    """
    key = ["Carrier", "FlightDate", "FlightNum", "Origin", "Dest"]
    predicted = results.distinct()
    first = F.min_by("ArrDelay", F.struct("CRSDepTime", "FlightId")).alias("ArrDelay")
    flown = flights.join(predicted.select(*key).distinct(), key, "left_semi").groupBy(*key).agg(first)
    compared = bucketize_delay(predicted.select(*key, "prediction").join(flown, key, "left"), output_col="actual")
    return compared.groupBy("prediction", "actual").agg(F.count("*").alias("predictions"))


def prediction_waits(polls: DataFrame, results: DataFrame) -> DataFrame:
    """``month, requests, unanswered, mean_wait, longest_wait``: how long users polled for their prediction.

    A request counts in the month of its first poll.  Its answer is seen at the
    first poll at or after its first result was written.  Waits are in seconds.
    """
    written = results.groupBy("UUID").agg(F.min("written_at").alias("answered_at"))
    asked = polls.join(written, "UUID", "left").groupBy("UUID").agg(
        F.min("polled_at").alias("first_poll"), F.min(F.when(F.col("polled_at") >= F.col("answered_at"), F.col("polled_at"))).alias("seen_at"))
    wait = (F.unix_micros("seen_at") - F.unix_micros("first_poll")) / 1e6
    return asked.groupBy(F.trunc("first_poll", "month").alias("month")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("seen_at").isNull()).alias("unanswered"),
        F.avg(wait).alias("mean_wait"), F.max(wait).alias("longest_wait"))
