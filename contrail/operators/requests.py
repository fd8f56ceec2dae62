"""Delay-prediction requests: typing raw form fields, enrichment, stamping,
messages on the request topic and their decoding.

Bad input never fails a job: unparsable values become null, and a message
that cannot be scored is set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from contrail.functions import iso_utc_date, iso_utc_timestamp, route, strict_decimal, strict_int, with_date_parts
from contrail.functions.columns import iso_date, json_number
from contrail.operators.lookups import attach_distance
from contrail.schemas import PREDICTION_TASK, REQUEST_FIELDS
from contrail.sources import append_new_rows

ENRICHED_ORDER = (
    "Carrier", "DayOfMonth", "DayOfWeek", "DayOfYear", "DepDelay", "Dest", "Distance", "FlightDate",
    "FlightNum", "Origin", "Timestamp", "UUID",
)

# Every message field is read as JSON text first; numbers are then parsed
# strictly, so a wrong type nulls one field instead of the whole message.
MESSAGE_TEXT_SCHEMA = StructType([StructField(f, StringType(), True) for f in REQUEST_FIELDS])


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (rows sharing an id are copies)."""
    return requests.dropDuplicates(["request_id"])


def coerce_requests(raw: DataFrame) -> DataFrame:
    """Type the raw form fields; missing or unparsable values become null.

    FlightDate: trimmed ``yyyy-mm-dd`` that is a real date.  DepDelay: trimmed
    decimal number with optional sign.  Text fields are kept as typed.
    """
    return raw.select(
        "request_id", "submitted_at", "form", "Carrier",
        iso_date("FlightDate").alias("FlightDate"),
        "Origin", "Dest", "FlightNum",
        strict_decimal("DepDelay").alias("DepDelay"),
    )


def enrich_requests(raw: DataFrame, distances: DataFrame, stamp: bool = True) -> DataFrame:
    """Raw requests to the twelve-field scoring record (plus request_id and form).

    Day parts come from FlightDate (Monday = 1), Distance from the mean
    distance of the exact route.  With ``stamp`` each request gets the current
    Timestamp and a fresh random UUID; stamp once and store the result when
    the ids must survive a replay.
    """
    typed = with_date_parts(coerce_requests(distinct_requests(raw)))
    enriched = attach_distance(typed, distances)
    return stamp_requests(enriched) if stamp else enriched


def stamp_requests(df: DataFrame) -> DataFrame:
    """Give each request the current Timestamp and a fresh random UUID.

    Both change on every evaluation; store the stamped rows before anything
    that may be replayed (a topic, a task queue) reads them.
    """
    return df.withColumn("Timestamp", F.current_timestamp()).withColumn("UUID", F.uuid())


def append_prediction_tasks(requests: DataFrame, path: str) -> None:
    """Queue enriched requests as tasks in the table at ``path``, partitioned by
    the UTC day of submission; requests already queued are not added again."""
    tasks = requests.withColumn("task_day", F.to_date("submitted_at")).select(*[f.name for f in PREDICTION_TASK.fields])
    append_new_rows(tasks, path, ["request_id", "task_day"], partition_by="task_day")


def request_message_values(enriched: DataFrame) -> DataFrame:
    """``request_id, value``: each request as an unkeyed JSON message.

    FlightDate is ``yyyy-mm-dd``, Timestamp ISO-8601 in UTC, nulls are JSON null.
    """
    body = F.struct(*[F.col(c) for c in ENRICHED_ORDER])
    value = F.to_json(
        body,
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd"},
    )
    return enriched.select("request_id", value.alias("value"))


def is_json_object(value) -> F.Column:
    """True when the whole text is one JSON object with nothing after it."""
    # Within brackets, whatever follows the object breaks the text or adds an element.
    listed = F.concat(F.lit("["), value, F.lit("]"))
    one = F.try_parse_json(listed).isNotNull() & (F.json_array_length(listed) == 1)
    return F.coalesce(one & F.json_object_keys(value).isNotNull(), F.lit(False))


def hourly_requests(decoded: DataFrame) -> DataFrame:
    """``hour, Carrier, requests``: each request id once per hour of its own Timestamp and carrier.

    On a stream, the ids seen are kept for good, since messages may be any time
    late; keep the state on disk (RocksDB) where it outgrows memory.
    """
    dated = decoded.where("Timestamp is not null and UUID is not null")
    once = dated.select(F.date_trunc("hour", "Timestamp").alias("hour"), "Carrier", "UUID").dropDuplicates(["hour", "Carrier", "UUID"])
    return once.groupBy("hour", "Carrier").agg(F.count("*").alias("requests"))


def field_types(messages: DataFrame) -> DataFrame:
    """``field, json_type, messages, first_received, last_received`` over the top-level fields of JSON objects.

    ``fields`` of each message is a variant, which keeps every value with its own
    type, so a field may be a number in one message and text in another.
    """
    fields = messages.where("fields is not null").lateralJoin(
        messages.sparkSession.tvf.variant_explode(F.col("fields").outer()).select(F.col("key").alias("field"), F.schema_of_variant("value").alias("type")))
    kind = F.col("type")
    json_type = (
        F.when(kind == "VOID", "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number")
    )
    return fields.groupBy("field", json_type.alias("json_type")).agg(
        F.count("*").alias("messages"), F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))


DECODED_FIELDS = ("message_id", "received_at") + REQUEST_FIELDS


def triage_messages(messages: DataFrame) -> DataFrame:
    """Every message once, decoded where it can be, with ``is_object`` and ``reason``.

    Decoded fields are null for a message that is not a JSON object.
    ``reason`` is null for a usable message, else the first that applies of
    ``malformed``, ``missing_dep_delay`` and ``missing_distance``.  Decoding,
    rejects and scoring all start from this one projection, so a stream
    parses each message once.
    """
    is_object = is_json_object(F.col("value"))
    parsed = messages.withColumn("is_object", is_object).withColumn(
        "_m", F.when(F.col("is_object"), F.from_json("value", MESSAGE_TEXT_SCHEMA))
    )

    def m(field: str) -> F.Column:
        return F.col(f"_m.{field}")

    decoded = parsed.select(
        "message_id", "received_at",
        m("Carrier").alias("Carrier"),
        strict_int(m("DayOfMonth")).alias("DayOfMonth"),
        strict_int(m("DayOfWeek")).alias("DayOfWeek"),
        strict_int(m("DayOfYear")).alias("DayOfYear"),
        json_number(m("DepDelay")).alias("DepDelay"),
        m("Dest").alias("Dest"),
        json_number(m("Distance")).alias("Distance"),
        iso_utc_date(m("FlightDate")).alias("FlightDate"),
        m("FlightNum").alias("FlightNum"),
        m("Origin").alias("Origin"),
        iso_utc_timestamp(m("Timestamp")).alias("Timestamp"),
        m("UUID").alias("UUID"),
        "value", "is_object",
    )
    reason = (
        F.when(~F.col("is_object"), F.lit("malformed"))
        .when(F.col("DepDelay").isNull(), F.lit("missing_dep_delay"))
        .when(F.col("Distance").isNull(), F.lit("missing_distance"))
    )
    return decoded.withColumn("reason", reason)


def decode_request_messages(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """Typed twelve-field requests from messages whose value is a JSON object.

    Fields are read by exact key; a missing key is null.  DepDelay and
    Distance accept JSON numbers or numeric strings.  FlightDate is ISO date or
    date-time text (UTC when no offset) turned into its UTC date; Timestamp is
    ISO text read as UTC; day parts are copied as given.
    """
    extra = ["value"] if keep_value else []
    return triage_messages(messages).where(F.col("is_object")).select(*DECODED_FIELDS, *extra)


def message_reasons(messages: DataFrame) -> DataFrame:
    """Every message with ``reason`` (null when usable) and its ``value``."""
    return triage_messages(messages).select("message_id", "reason", "value")


def rejected_request_messages(messages: DataFrame) -> DataFrame:
    """``message_id, reason, value`` of the messages the scorer cannot use."""
    return message_reasons(messages).where(F.col("reason").isNotNull())


def usable_requests(decoded: DataFrame) -> DataFrame:
    """Decoded requests that carry both numeric features."""
    return decoded.where(F.col("DepDelay").isNotNull() & F.col("Distance").isNotNull())


def unseen_request_categories(requests: DataFrame, training: DataFrame) -> DataFrame:
    """``request_id, unseen``: the columns (Carrier, Origin, Dest, Route, in that
    order) whose request value never occurs in ``training``; null counts as unseen."""
    vocab = training_vocabulary(training)
    return unseen_against_vocabulary(requests, vocab)


UNSEEN_COLUMNS = ("Carrier", "Origin", "Dest", "Route")


def training_vocabulary(training: DataFrame) -> DataFrame:
    """``column, value``: the distinct non-null Carrier, Origin, Dest and Route values."""
    return _stack(training.select("Origin", "Dest", "Carrier"), []).where(F.col("value").isNotNull()) \
        .select("column", "value").distinct()


def _stack(df: DataFrame, key: list[str]) -> DataFrame:
    with_route = df.withColumn("Route", route())
    stacked = F.explode(F.array(*[
        F.struct(F.lit(i).alias("ord"), F.lit(c).alias("column"), F.col(c).alias("value"))
        for i, c in enumerate(UNSEEN_COLUMNS)
    ]))
    return with_route.select(*key, stacked.alias("p")).select(*key, "p.ord", "p.column", "p.value")


def unseen_against_vocabulary(requests: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The unseen check against a stored ``column, value`` vocabulary.

    The four vocabularies are one table of (column, value) pairs, so the
    check is one join and one aggregate, not one join per column.
    """
    seen = vocabulary.where(F.col("column").isin(list(UNSEEN_COLUMNS))).select("column", "value") \
        .withColumn("_seen", F.lit(True))
    asked = _stack(distinct_requests(requests).select("request_id", "Carrier", "Origin", "Dest"), ["request_id"])
    flagged = asked.join(seen, ["column", "value"], "left").where(F.col("_seen").isNull())
    return flagged.groupBy("request_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("ord", "column"))), lambda e: e["column"]).alias("unseen")
    )
