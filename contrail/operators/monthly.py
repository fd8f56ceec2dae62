"""Rollups that follow the feed: small sums per calendar month, from which any rollup of whole months is made.

Counts, sums and distinct-count sketches of different months add up, so when a
month is delivered again only its own flights are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import strict_int

#: 2 ** 14 registers per sketch: a standard error of 0.8% in at most 16 KB.
SKETCH_SIZE = 14


def month_sums(flights: DataFrame) -> DataFrame:
    """Counts and sums per month, calendar text and route.  Flights are held once, as the feed stores them."""
    keys = [F.trunc("FlightDate", "month").alias("month"), strict_int("Year").alias("Year"), strict_int("Month").alias("month_number"),
            strict_int("DayOfWeek").alias("DayOfWeek"), "Origin", "Dest"]
    measures = [f(c).alias(f"{c}_{name}") for c in ("ArrDelay", "CarrierDelay", "Distance") for f, name in ((F.sum, "sum"), (F.count, "known"))]
    return flights.groupBy(*keys).agg(F.count("*").alias("flights"), *measures)


def mean(column: str) -> Column:
    return F.try_divide(F.sum(f"{column}_sum"), F.sum(f"{column}_known"))


def flights_by_month(sums: DataFrame) -> DataFrame:
    """As ``rollups.flights_by_month``, from the stored sums."""
    return sums.groupBy("Year", F.col("month_number").alias("Month")).agg(F.sum("flights").alias("total_flights")).select("Month", "Year", "total_flights")


def carrier_delay_by_weekday(sums: DataFrame) -> DataFrame:
    """As ``rollups.carrier_delay_by_weekday``, from the stored sums."""
    return sums.groupBy("DayOfWeek").agg(mean("CarrierDelay").alias("AvgCarrierDelay"))


def route_distances(sums: DataFrame) -> DataFrame:
    """As ``rollups.route_distances``, from the stored sums."""
    return sums.groupBy("Origin", "Dest").agg(mean("Distance").alias("Distance"))


def route_traffic(sums: DataFrame) -> DataFrame:
    """``Origin, Dest, month, flights, mean_arr_delay, flights_year_before`` per route and month."""
    months = sums.groupBy("Origin", "Dest", "month").agg(
        F.sum("flights").alias("flights"), mean("ArrDelay").alias("mean_arr_delay"))
    # A route's months are few, and one of them is the month a year earlier or none is.
    by_month = Window.partitionBy("Origin", "Dest").orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-12, -12)
    return months.withColumn("flights_year_before", F.first("flights").over(by_month))


def fleet_sketches(flights: DataFrame) -> DataFrame:
    """``Carrier, month, tails``: a mergeable sketch of the distinct known tails."""
    known = F.when(F.col("TailNum") != "", F.col("TailNum"))
    return flights.groupBy("Carrier", F.trunc("FlightDate", "month").alias("month")).agg(
        F.hll_sketch_agg(known, F.lit(SKETCH_SIZE)).alias("tails"))


def fleet_sizes(sketches: DataFrame) -> DataFrame:
    """``Carrier, first_month, last_month, approx_tails`` for every period between two months of the table.

    From each first month on, sketches are merged one month at a time, so a
    period costs one merge however long it is.  The driver gets the months.
    """
    months = sorted(row[0] for row in sketches.select("month").distinct().collect())
    if not months:
        return sketches.select("Carrier", F.col("month").alias("first_month"), F.col("month").alias("last_month"), F.lit(0).cast("long").alias("approx_tails"))
    calendar = F.array(*map(F.lit, months))
    grid = sketches.select("Carrier").distinct().select("Carrier", F.explode(calendar).alias("last_month"))
    filled = grid.join(sketches.withColumnRenamed("Carrier", "c"), F.col("Carrier").eqNullSafe(F.col("c")) & (F.col("last_month") == F.col("month")), "left")
    starts = filled.select("Carrier", "last_month", "tails", F.explode(F.filter(calendar, lambda m: m <= F.col("last_month"))).alias("first_month"))
    so_far = Window.partitionBy("Carrier", "first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    merged = starts.withColumn("merged", F.hll_union_agg("tails").over(so_far)).withColumn("flown", F.count("tails").over(so_far))
    return merged.where("flown > 0").select("Carrier", "first_month", "last_month", F.hll_sketch_estimate("merged").alias("approx_tails"))
