"""Traffic, delay, route and fleet rollups over the on-time table.

Every rollup is one aggregate that Spark runs as a map-side partial aggregate
followed by a shuffle of the partial results, so skewed keys (a carrier with
a fifth of all legs, a hub airport) are combined before they move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import strict_int
from contrail.schemas import AIRCRAFT_FIELDS, AIRLINE_FIELDS, FLIGHT_LEG_FIELDS
from contrail.session import checkpoint_root

# Order of the elements of an aircraft's flight history.
HISTORY_ORDER = ("FlightNum", "FlightDate", "Origin", "Dest", "Carrier")


def cast_calendar_columns(flights: DataFrame) -> DataFrame:
    """Year, Month and DayOfWeek text to integers; bad text becomes null."""
    return (
        flights.withColumn("Year", strict_int("Year"))
        .withColumn("Month", strict_int("Month"))
        .withColumn("DayOfWeek", strict_int("DayOfWeek"))
    )


def flights_by_month(flights: DataFrame) -> DataFrame:
    """``Month, Year, total_flights``: flights per calendar month, repeats counted."""
    return (
        flights.select(strict_int("Year").alias("Year"), strict_int("Month").alias("Month"))
        .groupBy("Year", "Month")
        .agg(F.count(F.lit(1)).alias("total_flights"))
        .select("Month", "Year", "total_flights")
    )


def monthly_series(monthly: DataFrame) -> DataFrame:
    """The monthly rollup in calendar order (Year, then Month, nulls first) with
    its 1-based ``position``.  The rollup has one row per month, so the
    numbering runs over a calendar's worth of rows."""
    order = [F.col("Year").asc_nulls_first(), F.col("Month").asc_nulls_first()]
    return monthly.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")).orderBy(*order)


def flag_peak_months(monthly: DataFrame) -> DataFrame:
    """Add ``is_peak``: the month's count equals the largest monthly count.

    The maximum is a scalar subquery over the rollup, so every month is
    compared in parallel and nothing is gathered into one task.
    """
    peak = monthly.select(F.max("total_flights")).scalar()
    return monthly.withColumn("is_peak", F.coalesce(F.col("total_flights") == peak, F.lit(False)))


def carrier_delay_by_weekday(flights: DataFrame) -> DataFrame:
    """``DayOfWeek, AvgCarrierDelay``; null delays are ignored, not counted as zero."""
    return (
        flights.select(strict_int("DayOfWeek").alias("DayOfWeek"), "CarrierDelay")
        .groupBy("DayOfWeek")
        .agg(F.avg("CarrierDelay").alias("AvgCarrierDelay"))
    )


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows under ``order``; end ``order`` with a unique key.

    Spark plans this as one ``TakeOrderedAndProject``: each task keeps its own
    best ``k`` and only those are merged.  ``rank_col`` numbers the kept rows
    1..k; the numbering runs over at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    if rank_col:
        best = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return best


def busiest_routes(flights: DataFrame, k: int = 20) -> DataFrame:
    """``Origin, Dest, count, rank`` of the ``k`` busiest directed routes."""
    counts = flights.groupBy("Origin", "Dest").agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("Origin").asc(), F.col("Dest").asc()]
    return top_k(counts, order, k, rank_col="rank")


def route_distances(flights: DataFrame) -> DataFrame:
    """``Origin, Dest, Distance``: mean recorded distance of each directed route."""
    return flights.groupBy("Origin", "Dest").agg(F.avg("Distance").alias("Distance"))


def carrier_tail_pairs(flights: DataFrame) -> DataFrame:
    """Distinct ``Carrier, TailNum`` pairs; null and blank tails are pairs too."""
    return flights.select("Carrier", "TailNum").distinct()


def _known_tail(tail: Column) -> Column:
    return F.when(tail != F.lit(""), tail)


def airplanes_per_carrier(flights: DataFrame) -> DataFrame:
    """``Carrier, TailNumbers, FleetCount`` per carrier.

    TailNumbers: sorted distinct tails, null and blank left out.  FleetCount:
    distinct tails with null and blank each counted once when present, so it can
    exceed the list length by two.  The partial aggregate keeps one set of tails
    per carrier and task, which bounds the shuffle by the fleet sizes.
    """
    tail = F.col("TailNum")
    return (
        flights.groupBy("Carrier")
        .agg(
            F.array_sort(F.collect_set(_known_tail(tail))).alias("TailNumbers"),
            F.max(F.when(tail.isNull(), 1).otherwise(0)).alias("_has_null"),
            F.max(F.when(tail == F.lit(""), 1).otherwise(0)).alias("_has_blank"),
        )
        .select(
            "Carrier",
            "TailNumbers",
            (F.size("TailNumbers") + F.col("_has_null") + F.col("_has_blank")).cast("long").alias("FleetCount"),
        )
    )


def list_carriers(flights: DataFrame) -> DataFrame:
    """The carriers that have a fleet row, i.e. every carrier that flies."""
    return flights.select("Carrier").distinct()


def flight_legs(flights: DataFrame) -> DataFrame:
    """The six fields of one flight leg in an aircraft history."""
    return flights.select(*FLIGHT_LEG_FIELDS)


def flights_per_airplane(flights: DataFrame) -> DataFrame:
    """``TailNum, Flights``: each tail's legs as one list, sorted by FlightNum text,
    FlightDate, Origin, Dest, Carrier.  Null and blank tails form their own groups.

    Built in two levels so that a tail holding a large share of all legs is
    not sorted in one task: legs are first gathered and sorted per
    (TailNum, FlightNum), in parallel, and only the sorted runs are then
    concatenated per tail in FlightNum order.
    """
    leg = F.struct(*[F.col(c) for c in HISTORY_ORDER], F.col("TailNum"))
    runs = (
        flights.select("TailNum", "FlightNum", leg.alias("leg"))
        .groupBy("TailNum", "FlightNum")
        .agg(F.array_sort(F.collect_list("leg")).alias("run"))
    )
    ordered = (
        runs.groupBy("TailNum")
        .agg(F.array_sort(F.collect_list(F.struct("FlightNum", "run"))).alias("runs"))
    )
    flat = F.flatten(F.transform("runs", lambda r: r["run"]))
    as_leg = F.transform(flat, lambda e: F.struct(*[e[c].alias(c) for c in FLIGHT_LEG_FIELDS]))
    return ordered.select("TailNum", as_leg.alias("Flights"))


def history_pages(flights: DataFrame, size: int = 15) -> DataFrame:
    """``TailNum, page, pages, Flights``: each tail's history in pages of ``size`` legs.

    Joined in order, a tail's pages are its list in ``flights_per_airplane``.  All
    legs are dealt by ranges of that order and sorted within them; the ranges'
    sizes then number every leg.  So a tail of any length is spread over tasks,
    and no row holds more than a page.
    """
    order = ["TailNum", *HISTORY_ORDER]
    checkpoint_root(flights.sparkSession)
    ranged = flights.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    # The number is the partition's, shifted by 33 bits, and the leg's place in it.
    placed = ranged.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("place", 33)
    parts = placed.groupBy("TailNum", part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("legs"))
    tail = Window.partitionBy("TailNum")
    earlier = tail.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("TailNum").alias("tail"), "part", "first", F.coalesce(F.sum("legs").over(earlier), F.lit(0)).alias("before"),
                         F.ceil(F.sum("legs").over(tail) / size).cast("int").alias("pages"))
    numbered = placed.join(parts, F.col("TailNum").eqNullSafe(F.col("tail")) & (part == F.col("part")))
    at = F.col("place") - F.col("first") + F.col("before")
    leg = F.struct(at.alias("at"), F.struct(*FLIGHT_LEG_FIELDS).alias("leg"))
    pages = numbered.groupBy("TailNum", (F.floor(at / size) + 1).cast("int").alias("page"), "pages").agg(F.array_sort(F.collect_list(leg)).alias("legs"))
    return pages.select("TailNum", "page", "pages", F.col("legs.leg").alias("Flights"))


def cap_airplane_histories(flights: DataFrame, n: int = 4898) -> DataFrame:
    """The histories of the first ``n`` tails in TailNum order (null, blank, then text).

    The ``n`` tails are chosen first from the distinct tails, a top-n that
    moves only ``n`` keys per task; only their legs are then gathered.
    """
    chosen = flights.select("TailNum").distinct().orderBy(F.col("TailNum").asc_nulls_first()).limit(n)
    legs = flights.join(F.broadcast(chosen), flights["TailNum"].eqNullSafe(chosen["TailNum"]), "left_semi")
    return flights_per_airplane(legs)


def aircraft_descriptions(aircraft: DataFrame) -> DataFrame:
    """``TailNum, Description``: the whole aircraft record nested under its tail."""
    return aircraft.select("TailNum", F.struct(*[F.col(c) for c in AIRCRAFT_FIELDS]).alias("Description"))


def airline_directory(airlines: DataFrame) -> DataFrame:
    """The six airline profile fields."""
    return airlines.select(*AIRLINE_FIELDS)


def manufacturer_share(aircraft: DataFrame, k: int = 10) -> DataFrame:
    """``Manufacturer, Total, PercentageTotal, rank`` for the ``k`` largest makers.

    PercentageTotal is 100 x Total / all rows, rounded half up to 2 places in
    exact integer arithmetic; the denominator is a scalar subquery taken
    before the cut.
    """
    all_rows = aircraft.select(F.count(F.lit(1))).scalar()
    totals = aircraft.groupBy("Manufacturer").agg(F.count(F.lit(1)).alias("Total"))
    num = F.col("Total") * 20000 + all_rows
    den = F.lit(2) * all_rows
    hundredths = (num - F.pmod(num, den)) / den
    shares = totals.withColumn("PercentageTotal", hundredths / 100.0)
    order = [F.col("Total").desc(), F.col("Manufacturer").asc()]
    return top_k(shares, order, k, rank_col="rank").select("Manufacturer", "Total", "PercentageTotal", "rank")


def resolve_makers(aircraft: DataFrame) -> DataFrame:
    """Every record with ``Manufacturer`` in the most frequent spelling of its maker.

    Spellings that differ only in case or white space name one maker; ties go
    to the smallest in binary order.  Null stays null.
    """
    maker = F.lower(F.regexp_replace(F.regexp_replace("Manufacturer", r"^\s+|\s+$", ""), r"\s+", " "))
    spellings = aircraft.where("Manufacturer is not null").groupBy("Manufacturer").agg(F.count("*").alias("n"))
    names = spellings.groupBy(maker.alias("_maker")).agg(F.min_by("Manufacturer", F.struct(-F.col("n"), "Manufacturer")).alias("_name"))
    resolved = aircraft.withColumn("_maker", maker).join(names, "_maker", "left")
    return resolved.withColumn("Manufacturer", F.col("_name")).select(*aircraft.columns)


def manufacturer_chart_document(shares: DataFrame) -> DataFrame:
    """One row: ``data``, the ranked shares as the ordered array the chart reads."""
    entry = F.struct("rank", "Manufacturer", "Total", "PercentageTotal")
    return shares.agg(F.array_sort(F.collect_list(entry)).alias("_ranked")).select(
        F.transform(
            "_ranked",
            lambda e: F.struct(e["Manufacturer"].alias("Manufacturer"), e["Total"].alias("Total"),
                               e["PercentageTotal"].alias("PercentageTotal")),
        ).alias("data")
    )


def null_audit(df: DataFrame) -> DataFrame:
    """``column, null_count`` for each column holding nulls, in one scan."""
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    return (
        counts.unpivot([], list(df.columns), "column", "null_count")
        .where(F.col("null_count") > 0)
        .select("column", F.col("null_count").cast("long"))
    )


def to_json_documents(df: DataFrame, doc_col: str = "document", keep: Sequence[str] = ()) -> DataFrame:
    """One JSON object per row with every field, nulls written as JSON null."""
    doc = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(*keep, doc.alias(doc_col))


def carrier_punctuality(flights: DataFrame) -> DataFrame:
    """Delay classes, cancellations and diversions per carrier and month.

    ``rank`` orders the carriers of a month by their share of very late
    flights, best first; carriers without any arrival have neither.
    """
    delay = F.col("ArrDelay")
    classes = {"early": delay < -15, "slightly_early": (delay >= -15) & (delay < 0),
               "slightly_late": (delay >= 0) & (delay < 30), "very_late": delay >= 30}
    counted = flights.groupBy("Carrier", F.trunc("FlightDate", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
        F.count_if(F.col("Diverted") == 1).alias("diverted"), *(F.count_if(c).alias(n) for n, c in classes.items()))
    arrived = sum((F.col(n) for n in classes), F.lit(0))
    shares = counted.withColumn("very_late_share", F.when(arrived > 0, F.col("very_late") / arrived))
    by_share = Window.partitionBy("month").orderBy(F.col("very_late_share").asc_nulls_last())
    return shares.withColumn("rank", F.when(F.col("very_late_share").isNotNull(), F.rank().over(by_share)))
