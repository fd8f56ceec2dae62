"""Jobs over the on-time flight table: publishing, rollups, lookups, search."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import lookups, monthly, rollups, search
from contrail.plans.common import publish, published, published_path, table
from contrail.session import path_exists, workspace
from contrail.sources import replace_partitions, write_jsonl
from contrail.sources.versions import file_system, input_state


def publish_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the flight table clustered on (Carrier, FlightDate, FlightNum).

    Range partitioning plus a sort within files gives each Parquet file and
    row group a narrow key range, so lookups by carrier, date and number
    skip almost everything through min/max statistics.
    """
    flights = table(spark, data_dir, "on_time")
    return publish(spark, data_dir, "on_time", flights, ["Carrier", "FlightDate", "FlightNum"], clustering="range", inputs=["on_time"])


def clustered_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published flight table if it holds the flights as they are now, else the input itself."""
    flights = table(spark, data_dir, "on_time")
    return published(spark, data_dir, "on_time", ["on_time"]) or flights


def load_monthly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into the flight table by month, and report fed and stored rows.

    A delivery holds a whole month and replaces what the table held for it, so
    loading it again, or after a stop, neither loses nor repeats a flight.
    Other months stay as they were.
    """
    flights = table(spark, data_dir, "on_time")
    held = deliver_flights(spark, data_dir, flights)
    stored = held.select("FlightId", "feed_month").groupBy("feed_month").agg(F.count("*").alias("stored_rows"))
    fed = flights.groupBy(F.trunc("FlightDate", "month").alias("feed_month")).agg(F.count("*").alias("feed_rows"))
    loads = fed.join(stored, "feed_month").select(F.col("feed_month").alias("month"), "feed_rows", "stored_rows")
    return publish(spark, data_dir, "flight_feed_loads", loads, "month", inputs=["on_time"])


def deliver_flights(spark: SparkSession, data_dir: str, flights: DataFrame) -> DataFrame:
    """Replace the delivered months in the flight feed, each flight once, and return the feed."""
    path = published_path(spark, data_dir, "flight_feed")
    # Range partitioning splits a large month over tasks and also serves the deduplication.
    months = flights.withColumn("feed_month", F.trunc("FlightDate", "month"))
    once = months.repartitionByRange("feed_month", "FlightId").dropDuplicates(["feed_month", "FlightId"])
    once.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("feed_month").parquet(path)
    return spark.read.schema(once.schema).parquet(path)


def monthly_summary(spark: SparkSession, data_dir: str, name: str, summarise: Callable[[DataFrame], DataFrame],
                    key: Sequence[str]) -> DataFrame:
    """The stored summary ``name`` of the flight feed, one folder per month.

    Each month is stored with the state of the feed's files that it was made from,
    so only the flights of months that were delivered since are read.
    """
    if published(spark, data_dir, "flight_feed_loads", ["on_time"]) is None:
        load_monthly_feed(spark, data_dir)
    feed, path = published_path(spark, data_dir, "flight_feed"), published_path(spark, data_dir, name)
    pattern, files = file_system(spark, f"{feed}/feed_month=*")
    months = [status.getPath().getName().split("=")[1] for status in files.globStatus(pattern)]
    states = {month: input_state(spark, [f"{feed}/feed_month={month}"]) for month in months}
    held = {str(r.month): r.state for r in spark.read.parquet(path).select("month", "state").distinct().collect()} if path_exists(spark, path) else {}
    changed = sorted(month for month, state in states.items() if held.get(month) != state)
    if changed:
        flights = spark.read.parquet(feed).where(F.col("feed_month").isin([dt.date.fromisoformat(month) for month in changed]))
        state = F.element_at(F.create_map(*(F.lit(x) for month in changed for x in (month, states[month]))), F.col("month").cast("string"))
        replace_partitions(summarise(flights).withColumn("state", state), path, "month", key)
    return spark.read.parquet(path).drop("state")


def route_traffic_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's flights and mean arrival delay per month, beside the flights a year before."""
    sums = monthly_summary(spark, data_dir, "flight_month_sums", monthly.month_sums, ["Origin", "Dest"])
    return monthly.route_traffic(sums)


def fleet_sizes_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated numbers of aircraft per carrier and span of months, from sketches of a few KB per month."""
    return monthly.fleet_sizes(monthly_summary(spark, data_dir, "fleet_month_sketches", monthly.fleet_sketches, ["Carrier"]))


def airplane_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every aircraft's flight history in pages of fifteen, published for lookup by tail and page."""
    pages = rollups.history_pages(table(spark, data_dir, "on_time"))
    return publish(spark, data_dir, "airplane_history_pages", pages, ["TailNum", "page"], inputs=["on_time"])


def airplane_history_page(spark: SparkSession, data_dir: str, tail: str, page: int = 1) -> DataFrame:
    """One page of an aircraft's history; both keys reach the scan."""
    pages = published(spark, data_dir, "airplane_history_pages", ["on_time"]) or airplane_history_pages(spark, data_dir)
    return pages.where((F.col("TailNum") == tail) & (F.col("page") == page))


def monthly_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per (Year, Month), published for the monthly traffic chart."""
    by_month = rollups.flights_by_month(table(spark, data_dir, "on_time"))
    return publish(spark, data_dir, "flights_by_month", by_month, ["Year", "Month"], clustering="sorted")


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly flight counts in calendar order, numbered, as the chart pages them."""
    by_month = rollups.flights_by_month(table(spark, data_dir, "on_time"))
    return rollups.monthly_series(by_month).select("position", "Year", "Month", "total_flights")


def peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts with ``is_peak`` marking every month at the maximum."""
    by_month = rollups.flights_by_month(table(spark, data_dir, "on_time"))
    return rollups.flag_peak_months(by_month).select("Year", "Month", "total_flights", "is_peak")


def monthly_chart_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON document per month for the traffic chart feed."""
    by_month = rollups.flights_by_month(table(spark, data_dir, "on_time"))
    return rollups.to_json_documents(by_month, keep=("Year", "Month"))


def weekday_carrier_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean carrier-caused delay per day of week, published."""
    weekly = rollups.carrier_delay_by_weekday(table(spark, data_dir, "on_time"))
    return publish(spark, data_dir, "flights_delay_weekly", weekly, "DayOfWeek", clustering="sorted")


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 busiest directed routes, ranked, published."""
    top = rollups.busiest_routes(table(spark, data_dir, "on_time"), k=20)
    return publish(spark, data_dir, "busy_routes", top.select("Origin", "Dest", "count", "rank"))


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 busiest routes with their counts, within the allowed error.

    The per-route count is already a map-side combined aggregate whose
    shuffle is bounded by (routes x map tasks), so the exact count is the
    cheapest estimate there is: its error is zero.
    """
    top = rollups.busiest_routes(table(spark, data_dir, "on_time"), k=20)
    return top.select("Origin", "Dest", F.col("count").alias("approx_count"))


def carrier_tail_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.carrier_tail_pairs(table(spark, data_dir, "on_time"))


def airplanes_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's sorted known tails and fleet count, published."""
    fleets = rollups.airplanes_per_carrier(table(spark, data_dir, "on_time"))
    return publish(spark, data_dir, "airplanes_per_carrier", fleets, "Carrier", clustering="sorted")


def approx_fleet_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of each carrier's distinct known tails (1% target error)."""
    flights = table(spark, data_dir, "on_time")
    tail = F.col("TailNum")
    return flights.groupBy("Carrier").agg(
        F.approx_count_distinct(F.when(tail != F.lit(""), tail), rsd=0.01).cast("long").alias("approx_tails")
    )


def carrier_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's arrival delay classes per month, ranked by its share of very late flights."""
    return rollups.carrier_punctuality(table(spark, data_dir, "on_time"))


def list_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.list_carriers(table(spark, data_dir, "on_time"))


def route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance per route: one JSON Lines file, and a table keyed by route."""
    distances = rollups.route_distances(table(spark, data_dir, "on_time"))
    stored = publish(spark, data_dir, "origin_dest_distances", distances, ["Origin", "Dest"], clustering="sorted", inputs=["on_time"])
    write_jsonl(stored, workspace(spark, data_dir, "exports", "origin_dest_distances"), single_file=True)
    return stored


def route_distance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published route distances, made anew if the flight table has changed since.

    Request enrichment looks distances up here instead of aggregating the
    whole flight table for every batch of requests.
    """
    stored = published(spark, data_dir, "origin_dest_distances", ["on_time"])
    return (stored or route_distances(spark, data_dir)).select("Origin", "Dest", "Distance")


def flights_per_airplane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tail's ordered flight history, published keyed by TailNum."""
    histories = rollups.flights_per_airplane(table(spark, data_dir, "on_time"))
    return publish(spark, data_dir, "flights_per_airplane", histories, "TailNum", clustering="sorted")


def capped_airplane_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 4,898 histories in TailNum order, published."""
    capped = rollups.cap_airplane_histories(table(spark, data_dir, "on_time"), n=4898)
    return publish(spark, data_dir, "flights_per_airplane_capped", capped, "TailNum", clustering="sorted")


def find_flight(spark: SparkSession, data_dir: str, carrier: str = "ZX", date: dt.date = dt.date(2016, 1, 2),
                number: str = "3438") -> DataFrame:
    """The flight detail lookup: one flight by carrier, date and number."""
    return lookups.find_flight(clustered_flights(spark, data_dir), carrier, date, number)


def route_day_flights(spark: SparkSession, data_dir: str, origin: str = "SFG", dest: str = "EAW",
                      date: dt.date = dt.date(2016, 1, 2), start: int = 0, size: int = 15) -> DataFrame:
    """One page of a route's flights on one day, with the total."""
    return lookups.list_route_flights(clustered_flights(spark, data_dir), origin, dest, date, start, size)


def flight_term_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight search index: postings per (field, term, FlightId), published by
    term with the date that pages are sorted by, beside the per-field statistics
    that BM25 needs."""
    flights = table(spark, data_dir, "on_time")
    publish(spark, data_dir, "flight_term_statistics", search.field_statistics(flights, search.FLIGHT_SEARCH_FIELDS), inputs=["on_time"])
    postings = search.build_search_index(flights, "FlightId", search.FLIGHT_SEARCH_FIELDS, sort_fields=["FlightDate"])
    index = publish(spark, data_dir, "flight_search_index", postings, ["field", "term", "doc_id"], clustering="range", inputs=["on_time"])
    publish(spark, data_dir, "flight_term_documents", search.documents_per_term(index), ["field", "term"], clustering="range", inputs=["on_time"])
    return index.select(*search.POSTING_FIELDS)


def search_flights_indexed(spark: SparkSession, data_dir: str, criteria: dict | None = None, start: int = 0,
                           size: int = 15) -> DataFrame:
    """``search_flights`` answered from the published term index of this input."""
    criteria = criteria if criteria is not None else {"Origin": "sfg", "Carrier": "ZX", "FlightNum": "3438"}
    if not published(spark, data_dir, "flight_term_documents", ["on_time"]):
        flight_term_postings(spark, data_dir)
    postings, stats, counts = (published(spark, data_dir, name, ["on_time"]) for name in (
        "flight_search_index", "flight_term_statistics", "flight_term_documents"))
    order = [F.col("FlightDate").asc(), F.col("score").desc()]
    docs = table(spark, data_dir, "on_time").select(*search.FLIGHT_SEARCH_FIELDS, "FlightId")
    page = search.indexed_search(postings, stats, docs, F.col("FlightId"), criteria, order, start, size, counts)
    return page.select(*FLIGHT_RESULT_FIELDS, "TailNum")


FLIGHT_RESULT_FIELDS = ("position", "total", "score", "FlightId", "Carrier", "FlightDate", "FlightNum", "Origin",
                        "Dest")


def search_flights(spark: SparkSession, data_dir: str, criteria: dict | None = None, start: int = 0,
                   size: int = 15) -> DataFrame:
    """Flight search sorted by date then relevance, one page of 15 with the total."""
    criteria = criteria if criteria is not None else {"Origin": "sfg", "Carrier": "ZX", "FlightNum": "3438"}
    flights = table(spark, data_dir, "on_time")
    page = search.search_flights(flights, criteria, start=start, size=size)
    return page.select(*FLIGHT_RESULT_FIELDS, "TailNum")


def search_flights_by_departure(spark: SparkSession, data_dir: str, criteria: dict | None = None,
                                start: int = 0, size: int = 15) -> DataFrame:
    """Flight search sorted by date, departure time, carrier, number, then relevance."""
    criteria = criteria if criteria is not None else {"Dest": "eaw", "FlightDate": dt.date(2016, 1, 2)}
    flights = table(spark, data_dir, "on_time")
    page = search.search_flights(flights, criteria, by_departure=True, start=start, size=size)
    return page.select(*FLIGHT_RESULT_FIELDS, "DepTime")
