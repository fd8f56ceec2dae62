"""Declared schemas of the input tables and of the records the jobs exchange.

Every column is nullable.  Times are UTC instants (``TimestampType``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, TS, DT = StringType(), IntegerType(), LongType(), DoubleType(), TimestampType(), DateType()

ON_TIME = _schema(
    ("FlightId", L), ("Year", S), ("Month", S), ("DayOfWeek", S), ("FlightDate", DT),
    ("Carrier", S), ("FlightNum", S), ("Origin", S), ("Dest", S), ("TailNum", S),
    ("CRSDepTime", TS), ("CRSArrTime", TS), ("DepTime", I), ("ArrTime", I),
    ("DepDelay", D), ("ArrDelay", D), ("AirTime", D), ("Distance", D), ("CarrierDelay", D),
    ("Cancelled", ByteType()), ("Diverted", ByteType()),
)

# The training export: the 13 declared training columns plus the feed record id.
# FlightDate stays text here; it is an ISO timestamp with the origin's offset.
DELAY_FEATURES = _schema(
    ("FlightId", L), ("ArrDelay", D), ("CRSArrTime", TS), ("CRSDepTime", TS), ("Carrier", S),
    ("DayOfMonth", I), ("DayOfWeek", I), ("DayOfYear", I), ("DepDelay", D), ("Dest", S),
    ("Distance", D), ("FlightDate", S), ("FlightNum", S), ("Origin", S),
)

AIRCRAFT_FIELDS = (
    "TailNum", "EngineManufacturer", "EngineModel", "Manufacturer", "ManufacturerYear",
    "Model", "Owner", "OwnerState", "SerialNumber",
)
AIRCRAFT = _schema(*[(c, S) for c in AIRCRAFT_FIELDS])

REGISTRY_PAGES = _schema(("TailNum", S), ("fetched_at", TS), ("html", S))

AIRCRAFT_IMAGES = _schema(("TailNum", S), ("Images", ArrayType(S, True)))

AIRLINE_FIELDS = ("CarrierCode", "Name", "domain", "logo_url", "summary", "url")
AIRLINES = _schema(*[(c, S) for c in AIRLINE_FIELDS])

DELAY_REQUESTS = _schema(
    ("request_id", L), ("submitted_at", TS), ("form", S), ("Carrier", S), ("FlightDate", S),
    ("Origin", S), ("Dest", S), ("FlightNum", S), ("DepDelay", S),
)

REQUEST_MESSAGES = _schema(
    ("message_id", L), ("topic_partition", I), ("received_at", TS), ("value", S),
)

# The twelve fields of a scored prediction request, in message order.
REQUEST_FIELDS = (
    "Carrier", "DayOfMonth", "DayOfWeek", "DayOfYear", "DepDelay", "Dest", "Distance",
    "FlightDate", "FlightNum", "Origin", "Timestamp", "UUID",
)
ENRICHED_REQUEST = _schema(
    ("Carrier", S), ("DayOfMonth", I), ("DayOfWeek", I), ("DayOfYear", I), ("DepDelay", D),
    ("Dest", S), ("Distance", D), ("FlightDate", DT), ("FlightNum", S), ("Origin", S),
    ("Timestamp", TS), ("UUID", S),
)

PREDICTION_RESULTS = _schema(
    ("UUID", S), ("Timestamp", TS), ("Carrier", S), ("FlightDate", DT), ("Origin", S),
    ("Dest", S), ("FlightNum", S), ("DepDelay", D), ("Distance", D), ("DayOfMonth", I),
    ("DayOfWeek", I), ("DayOfYear", I), ("Route", S), ("prediction", D), ("written_at", TS),
)

# A queued batch prediction task: the enriched request without its UUID.
PREDICTION_TASK = _schema(
    ("request_id", L), ("task_day", DT), ("Carrier", S), ("DayOfMonth", I), ("DayOfWeek", I), ("DayOfYear", I),
    ("DepDelay", D), ("Dest", S), ("Distance", D), ("FlightDate", DT), ("FlightNum", S), ("Origin", S),
    ("Timestamp", TS),
)

STATUS_POLLS = _schema(("poll_id", L), ("UUID", S), ("polled_at", TS))

TABLES: dict[str, StructType] = {
    "on_time": ON_TIME,
    "delay_features": DELAY_FEATURES,
    "aircraft": AIRCRAFT,
    "registry_pages": REGISTRY_PAGES,
    "aircraft_images": AIRCRAFT_IMAGES,
    "airlines": AIRLINES,
    "delay_requests": DELAY_REQUESTS,
    "request_messages": REQUEST_MESSAGES,
    "prediction_results": PREDICTION_RESULTS,
    "status_polls": STATUS_POLLS,
}

FLIGHT_LEG_FIELDS = ("Carrier", "FlightDate", "FlightNum", "Origin", "Dest", "TailNum")
