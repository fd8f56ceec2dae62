"""The serving store: every collection that the web pages and request enrichment read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.plans import aircraft, flights

#: Collection names as the web application knows them, and the jobs that publish them.
COLLECTIONS = {
    "on_time_performance": flights.publish_on_time,
    "flights_by_month": flights.monthly_flight_counts,
    "flights_delay_weekly": flights.weekday_carrier_delay,
    "busy_airports": flights.busiest_routes,
    "flights_per_airplane": flights.flights_per_airplane,
    "airplanes_per_carrier": flights.airplanes_per_carrier,
    "airplane_images": aircraft.publish_airplane_images,
    "flights_per_airplane_v2": aircraft.aircraft_descriptions,
    "airlines": aircraft.airline_directory,
    "airplane_manufacturer_totals": aircraft.manufacturer_chart_document,
    "origin_dest_distances": flights.route_distances,
}


def refresh_serving_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all collections anew and count the documents that each then holds."""
    held = [(name, job(spark, data_dir).count()) for name, job in COLLECTIONS.items()]
    return spark.createDataFrame(held, "collection string, documents long")
