"""Keyed lookups and paged listings: the reads behind the flight, route,
aircraft and airline pages.  Each one filters first, so the equality
predicates reach the Parquet scan, and then assembles the page.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import delay_label
from contrail.operators.rollups import airplanes_per_carrier, flights_per_airplane
from contrail.schemas import AIRCRAFT_FIELDS, AIRLINE_FIELDS

FLIGHT_DETAIL_FIELDS = (
    "FlightId", "Carrier", "FlightDate", "FlightNum", "Origin", "Dest", "TailNum", "CRSDepTime",
    "CRSArrTime", "DepTime", "ArrTime", "DepDelay", "ArrDelay", "AirTime", "Distance",
)


def paginate(df: DataFrame, order: Sequence[Column], start: int, size: int,
             position_col: str = "position", total_col: str = "total", total: Column | None = None) -> DataFrame:
    """One page of ``df`` under ``order`` with its 1-based position and the match count.

    The page is one ``TakeOrderedAndProject`` with an offset (each task keeps
    its best ``start + size`` rows); the total is a scalar subquery, or the
    ``total`` column a caller already has.  A start past the end gives no
    rows.  End ``order`` with a unique key.
    """
    if total is None:
        total = df.select(F.count(F.lit(1))).scalar()
    page = df.orderBy(*order).offset(start).limit(size)
    numbered = page.withColumn(position_col, (F.row_number().over(Window.orderBy(*order)) + start).cast("int"))
    return numbered.withColumn(total_col, total)


def find_flight(flights: DataFrame, carrier: str, date: dt.date | str, number: str) -> DataFrame:
    """At most one flight with the exact carrier, date and number: the first by
    CRSDepTime, Origin, FlightId."""
    day = F.lit(date).cast("date")
    hits = flights.where((F.col("Carrier") == carrier) & (F.col("FlightDate") == day) & (F.col("FlightNum") == number))
    return hits.orderBy("CRSDepTime", "Origin", "FlightId").limit(1).select(*FLIGHT_DETAIL_FIELDS)


def list_route_flights(flights: DataFrame, origin: str, dest: str, date: dt.date | str,
                       start: int = 0, size: int = 15) -> DataFrame:
    """One route's flights on one day by DepTime then ArrTime (nulls last), paged."""
    day = F.lit(date).cast("date")
    hits = flights.where((F.col("Origin") == origin) & (F.col("Dest") == dest) & (F.col("FlightDate") == day))
    order = [F.col("DepTime").asc_nulls_last(), F.col("ArrTime").asc_nulls_last(), F.col("FlightId").asc()]
    page = paginate(hits, order, start, size)
    return page.select("position", "total", "FlightId", "Carrier", "FlightNum", "FlightDate", "Origin", "Dest",
                       "TailNum", "DepTime", "ArrTime")


def predictions_for_day(results: DataFrame, day: dt.date | str) -> DataFrame:
    """Results whose Timestamp lies in ``[day, day + 1)``, UTC."""
    d = F.lit(day).cast("date")
    start = d.cast("timestamp")
    end = F.date_add(d, 1).cast("timestamp")
    return results.where((F.col("Timestamp") >= start) & (F.col("Timestamp") < end))


def attach_distance(requests: DataFrame, distances: DataFrame) -> DataFrame:
    """Add the mean Distance of each request's exact directed route (null if unknown).

    ``distances`` holds one row per route.  No broadcast is forced: adaptive
    execution turns the join into a broadcast at run time when the route
    table is measured to be small, and keeps a sort-merge join otherwise.
    """
    d = distances.select("Origin", "Dest", "Distance")
    return requests.join(d, ["Origin", "Dest"], "left")


def one_aircraft_record(aircraft: DataFrame) -> DataFrame:
    """One description per tail: among differing rows the greatest record."""
    record = F.struct(*[F.col(c) for c in AIRCRAFT_FIELDS])
    return aircraft.groupBy("TailNum").agg(F.max(record).alias("Description"))


def one_image_list(images: DataFrame) -> DataFrame:
    """One photo list per tail (repeated rows of a tail are identical)."""
    return images.groupBy("TailNum").agg(F.max("Images").alias("Images"))


def airplane_profiles(flights: DataFrame, aircraft: DataFrame, images: DataFrame) -> DataFrame:
    """``TailNum, Flights, Description, Images`` for every known tail of ``flights``.

    All three sides are aggregated on TailNum, so the joins reuse that hash
    partitioning and the (possibly large) histories are not shuffled again.
    """
    known = flights.where(F.col("TailNum").isNotNull() & (F.col("TailNum") != ""))
    histories = flights_per_airplane(known)
    joined = histories.join(one_aircraft_record(aircraft), "TailNum", "left").join(
        one_image_list(images), "TailNum", "left"
    )
    return joined.select(
        "TailNum", "Flights", "Description",
        F.coalesce(F.col("Images"), F.array().cast("array<string>")).alias("Images"),
    )


def airplane_profile(flights: DataFrame, aircraft: DataFrame, images: DataFrame, tail: str) -> DataFrame:
    """One tail's page: one row if the tail occurs in any input, else none."""
    eq = F.col("TailNum") == tail
    histories = flights_per_airplane(flights.where(eq))
    desc = one_aircraft_record(aircraft.where(eq))
    imgs = one_image_list(images.where(eq))
    joined = histories.join(desc, "TailNum", "full").join(imgs, "TailNum", "full")
    return joined.select(
        "TailNum",
        F.coalesce(F.col("Flights"), F.array().cast(histories.schema["Flights"].dataType)).alias("Flights"),
        "Description",
        F.coalesce(F.col("Images"), F.array().cast("array<string>")).alias("Images"),
    )


def airline_profiles(airlines: DataFrame, flights: DataFrame, carrier: str | None = None) -> DataFrame:
    """Profile beside fleet for every code that has either; missing sides are null."""
    if carrier is not None:
        airlines = airlines.where(F.col("CarrierCode") == carrier)
        flights = flights.where(F.col("Carrier") == carrier)
    fleets = airplanes_per_carrier(flights)
    joined = airlines.join(fleets, airlines["CarrierCode"] == fleets["Carrier"], "full")
    return joined.select(
        F.coalesce(airlines["CarrierCode"], fleets["Carrier"]).alias("CarrierCode"),
        *[airlines[c] for c in AIRLINE_FIELDS[1:]],
        "TailNumbers", "FleetCount",
    )


def latest_results(results: DataFrame) -> DataFrame:
    """Per UUID, the prediction of its latest written_at (greatest non-null on ties)."""
    latest = F.max(F.struct("written_at", "prediction"))
    return results.groupBy("UUID").agg(latest["prediction"].alias("prediction"))


def prediction_status(polls: DataFrame, results: DataFrame) -> DataFrame:
    """``poll_id, UUID, status, prediction, label``: OK with the stored prediction, else WAIT."""
    return prediction_status_from_answers(polls, latest_results(results))


def prediction_status_from_answers(polls: DataFrame, answers: DataFrame) -> DataFrame:
    """Answer polls from a table of one ``UUID, prediction`` per stored request.

    Works on a streaming ``polls`` too (a stream-static left join).
    """
    answers = answers.select("UUID", "prediction").withColumn("_found", F.lit(True))
    joined = polls.join(answers, "UUID", "left")
    return joined.select(
        "poll_id", "UUID",
        F.when(F.col("_found"), F.lit("OK")).otherwise(F.lit("WAIT")).alias("status"),
        "prediction",
        delay_label("prediction").alias("label"),
    )
