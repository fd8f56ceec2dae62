"""Jobs over aircraft, registry pages, photos and airlines: the airplane and
airline pages, the manufacturer chart and the airplane search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import lookups, registry, rollups, search
from contrail.plans.common import publish, published, table
from contrail.schemas import AIRCRAFT_FIELDS
from contrail.session import workspace
from contrail.sources import read_jsonl, write_jsonl
from contrail.sources.sinks import JSON_OPTIONS


def publish_airplane_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """The photo lists as read, published keyed by TailNum."""
    images = table(spark, data_dir, "aircraft_images")
    return publish(spark, data_dir, "airplane_images", images, "TailNum")


def aircraft_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each aircraft record nested as ``Description`` under its tail, published."""
    described = rollups.aircraft_descriptions(table(spark, data_dir, "aircraft"))
    return publish(spark, data_dir, "aircraft_descriptions", described, "TailNum")


def airline_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airline profile directory, published keyed by CarrierCode."""
    directory = rollups.airline_directory(table(spark, data_dir, "airlines"))
    return publish(spark, data_dir, "airlines", directory, "CarrierCode")


def manufacturer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest manufacturers and their share of all aircraft records."""
    return rollups.manufacturer_share(table(spark, data_dir, "aircraft"), k=10)


def manufacturer_chart_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single chart document holding the top-ten shares, published."""
    shares = rollups.manufacturer_share(table(spark, data_dir, "aircraft"), k=10)
    document = rollups.manufacturer_chart_document(shares)
    return publish(spark, data_dir, "airplane_manufacturer_totals", document)


def resolve_aircraft_makers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft records with one spelling per maker, exported as JSON Lines for the
    manufacturer chart and read back as a loader without a schema does."""
    resolved = rollups.resolve_makers(table(spark, data_dir, "aircraft"))
    path = workspace(spark, data_dir, "exports", "resolved_aircraft")
    write_jsonl(resolved, path)
    loaded = read_jsonl(spark, path)
    return loaded.select(*AIRCRAFT_FIELDS) if loaded.columns else resolved  # no rows, nothing to infer from


def extract_aircraft_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft records of every complete registry page, exported as JSON Lines."""
    records = registry.extract_aircraft_records(table(spark, data_dir, "registry_pages"))
    path = workspace(spark, data_dir, "exports", "aircraft_records")
    write_jsonl(records, path)
    return spark.read.schema(records.schema).options(**JSON_OPTIONS).json(path)


def registry_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tail's description from its latest complete registry page, published."""
    records = registry.extract_aircraft_records(table(spark, data_dir, "registry_pages"))
    described = registry.registry_descriptions(records)
    return publish(spark, data_dir, "registry_descriptions", described, "TailNum", clustering="sorted")


def airplane_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known tail's page: history, description and photos."""
    return lookups.airplane_profiles(
        table(spark, data_dir, "on_time"), table(spark, data_dir, "aircraft"),
        table(spark, data_dir, "aircraft_images"),
    )


def airplane_profile_for_tail(spark: SparkSession, data_dir: str, tail: str = "N404ZZ") -> DataFrame:
    """One tail's page; the default is the placeholder tail, the largest group."""
    return lookups.airplane_profile(
        table(spark, data_dir, "on_time"), table(spark, data_dir, "aircraft"),
        table(spark, data_dir, "aircraft_images"), tail,
    )


def airline_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every airline's page: profile beside fleet, either side possibly missing."""
    return lookups.airline_profiles(table(spark, data_dir, "airlines"), table(spark, data_dir, "on_time"))


def airline_profile_for_carrier(spark: SparkSession, data_dir: str, carrier: str = "ZX") -> DataFrame:
    """One airline's page by carrier code."""
    return lookups.airline_profiles(table(spark, data_dir, "airlines"), table(spark, data_dir, "on_time"), carrier)


def airplane_term_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airplane search index, published by (field, term).

    Aircraft rows have no id, so a digest of the whole record identifies a
    document; identical records share it and are counted in ``copies``.
    """
    aircraft = table(spark, data_dir, "aircraft")
    publish(spark, data_dir, "airplane_term_statistics",
            search.field_statistics(aircraft, search.AIRPLANE_SEARCH_FIELDS), inputs=["aircraft"])
    postings = search.build_search_index(aircraft, search.row_digest(AIRCRAFT_FIELDS),
                                         search.AIRPLANE_SEARCH_FIELDS, sort_fields=["TailNum", "Owner", "SerialNumber"])
    index = publish(spark, data_dir, "airplane_search_index", postings, ["field", "term", "doc_id"], clustering="range", inputs=["aircraft"])
    publish(spark, data_dir, "airplane_term_documents", search.documents_per_term(index), ["field", "term"], clustering="range", inputs=["aircraft"])
    return index.select(*search.POSTING_FIELDS)


def search_airplanes_indexed(spark: SparkSession, data_dir: str, criteria: dict | None = None, start: int = 0,
                             size: int = 5) -> DataFrame:
    """``search_airplanes`` answered from the published term index of this input."""
    criteria = criteria if criteria is not None else {"Owner": "sundial airlines", "Manufacturer": "aviora"}
    if not published(spark, data_dir, "airplane_term_documents", ["aircraft"]):
        airplane_term_postings(spark, data_dir)
    postings, statistics, counts = (published(spark, data_dir, name, ["aircraft"]) for name in (
        "airplane_search_index", "airplane_term_statistics", "airplane_term_documents"))
    aircraft = table(spark, data_dir, "aircraft")
    order = [F.col("score").desc(), F.col("TailNum").asc(), F.col("Owner").asc(), F.col("SerialNumber").asc()]
    page = search.indexed_search(postings, statistics, aircraft,
                                 search.row_digest(AIRCRAFT_FIELDS), criteria, order, start, size, counts)
    return page.select("position", "total", "score", "TailNum", "Owner", "OwnerState", "Manufacturer", "Model",
                       "ManufacturerYear", "SerialNumber", "EngineManufacturer", "EngineModel")


def search_airplanes(spark: SparkSession, data_dir: str, criteria: dict | None = None, start: int = 0,
                     size: int = 5) -> DataFrame:
    """Airplane search by relevance: the best page of five with the total."""
    criteria = criteria if criteria is not None else {"Owner": "sundial airlines", "Manufacturer": "aviora"}
    page = search.search_airplanes(table(spark, data_dir, "aircraft"), criteria, start=start, size=size)
    return page.select("position", "total", "score", "TailNum", "Owner", "OwnerState", "Manufacturer", "Model",
                       "ManufacturerYear", "SerialNumber", "EngineManufacturer", "EngineModel")


def search_airplanes_by_owner(spark: SparkSession, data_dir: str, criteria: dict | None = None, start: int = 5,
                              size: int = 5) -> DataFrame:
    """Airplane search sorted by owner then relevance; the second page of five."""
    criteria = criteria if criteria is not None else {"Manufacturer": "nordwing", "EngineManufacturer": "turbovant"}
    page = search.search_airplanes(table(spark, data_dir, "aircraft"), criteria, by_owner=True, start=start,
                                   size=size)
    return page.select("position", "total", "score", "TailNum", "Owner", "Manufacturer", "EngineManufacturer",
                       "SerialNumber")
