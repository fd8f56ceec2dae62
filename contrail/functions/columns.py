"""Column functions.  All are built-in Spark expressions, so they stay in codegen.

Text-to-number conversions are strict and never fail: a value that is not
exactly the expected form becomes null, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

INT_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Delay classes of the four-class arrival delay model, as shown to users.
DELAY_CLASS_LABELS = (
    (0, "Early (15+ Minutes Early)"),
    (1, "Slightly Early (0-15 Minute Early)"),
    (2, "Slightly Late (0-30 Minute Delay)"),
    (3, "Very Late (30+ Minutes Late)"),
)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: ColumnOrName) -> Column:
    """Text without surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def strict_int(c: ColumnOrName) -> Column:
    """Integer from text that, trimmed, is an optional sign and digits; else null.

    ``" 3"`` and ``"+3"`` give 3; ``""``, ``"07.0"`` and ``"x"`` give null, and so
    does a value outside the int range.
    """
    t = trimmed(_col(c).cast("string"))
    return F.when(t.rlike(INT_TEXT), t.try_cast("int"))


def strict_decimal(c: ColumnOrName) -> Column:
    """Double from text that, trimmed, is a decimal number with optional sign; else null."""
    t = trimmed(_col(c).cast("string"))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def json_number(c: ColumnOrName) -> Column:
    """Double from the text of a JSON number or of a string holding a number
    (exponent allowed); anything else, such as booleans or words, gives null."""
    t = trimmed(_col(c).cast("string"))
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def iso_date(c: ColumnOrName) -> Column:
    """Date from text that, trimmed, is ``yyyy-mm-dd`` and a real calendar date."""
    t = trimmed(c)
    return F.when(t.rlike(ISO_DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def iso_utc_timestamp(c: ColumnOrName) -> Column:
    """Instant from ISO-8601 date or date-time text; an absent offset means UTC.

    Needs the session time zone to be UTC (see ``contrail.session.ensure_utc``).
    Unparsable text, blank included, gives null.
    """
    t = trimmed(c)
    return F.when(t.rlike(ISO_TIME_TEXT), t.try_cast("timestamp"))


def iso_utc_date(c: ColumnOrName) -> Column:
    """UTC calendar date of ISO-8601 text: ``2015-12-30T16:00:00.000-08:00`` is 2015-12-31."""
    return F.to_date(iso_utc_timestamp(c))


def route(origin: ColumnOrName = "Origin", dest: ColumnOrName = "Dest") -> Column:
    """``Origin-Dest``; null when either side is null (``concat`` semantics)."""
    return F.concat(_col(origin), F.lit("-"), _col(dest))


def with_route(df: DataFrame) -> DataFrame:
    return df.withColumn("Route", route())


def with_date_parts(df: DataFrame, date_col: str = "FlightDate", monday: int = 1) -> DataFrame:
    """Add DayOfMonth, DayOfWeek and DayOfYear of a date column.

    DayOfWeek counts from Monday = ``monday``: 1..7 by default, 0..6 with
    ``monday=0``, the numbering the real-time form used to send.
    """
    d = F.col(date_col)
    return (
        df.withColumn("DayOfMonth", F.dayofmonth(d))
        .withColumn("DayOfWeek", (F.weekday(d) + F.lit(monday)).cast("int"))
        .withColumn("DayOfYear", F.dayofyear(d))
    )


def parse_iso_times(df: DataFrame, cols, dates=()) -> DataFrame:
    """Replace ISO-8601 text columns by instants (``cols``) or UTC dates (``dates``)."""
    for c in cols:
        df = df.withColumn(c, iso_utc_timestamp(c))
    for c in dates:
        df = df.withColumn(c, iso_utc_date(c))
    return df


def with_epoch_seconds(df: DataFrame, cols=("CRSArrTime", "CRSDepTime")) -> DataFrame:
    """Replace time columns by whole Unix seconds."""
    for c in cols:
        df = df.withColumn(c, epoch_seconds(c))
    return df


def with_delay_label(df: DataFrame, prediction_col: str = "prediction", label_col: str = "label") -> DataFrame:
    """Add the delay class text of ``prediction_col``."""
    return df.withColumn(label_col, delay_label(prediction_col))


def epoch_seconds(c: ColumnOrName) -> Column:
    """Whole seconds since 1970-01-01 00:00 UTC."""
    return F.unix_seconds(_col(c).cast("timestamp"))


def delay_label(c: ColumnOrName = "prediction") -> Column:
    """Text of a delay class 0..3; null for null or any other value."""
    p = _col(c)
    expr = None
    for code, text in DELAY_CLASS_LABELS:
        expr = (F.when(p == code, text) if expr is None else expr.when(p == code, text))
    return expr


def tokens(c: ColumnOrName) -> Column:
    """Search tokens: maximal runs of Unicode letters or digits, lower-cased."""
    parts = F.split(F.lower(_col(c).cast("string")), r"[^\p{L}\p{Nd}]+")
    return F.filter(parts, lambda t: t != F.lit(""))


def html_tables(html: ColumnOrName) -> Column:
    """Bodies of the ``<table>`` elements of a page, nested ones included, in document order."""
    return html_elements(html, "table")


def html_cells(table: ColumnOrName) -> Column:
    """Bodies of the ``<td>`` elements of one table body, those of nested tables included, in document order."""
    return html_elements(table, "td")


def html_elements(html: ColumnOrName, name: str) -> Column:
    """Bodies of all elements ``name``, in the order in which they begin.

    Where none is nested, a pattern finds them.  Else the tags are walked, and an
    element ends where their depth falls below its own, or with the text.
    """
    flat = F.regexp_extract_all(_col(html), F.lit(rf"(?is)<{name}\b[^>]*>(.*?)</{name}\s*>"), 1)
    nested = F.exists(flat, lambda body: body.rlike(rf"(?i)<{name}\b"))
    tag = rf"(?i)</?{name}\b[^>]*>"
    steps = F.transform(F.regexp_extract_all(_col(html), F.lit(tag), 0), lambda t: F.when(t.startswith("</"), -1).otherwise(1))
    depths = F.aggregate(steps, F.array().cast("array<int>"), lambda walked, step: F.concat(
        walked, F.array(F.coalesce(F.get(walked, F.size(walked) - 1), F.lit(0)) + step)))
    parts = F.struct(F.regexp_extract_all(_col(html), F.lit(tag), 0).alias("tags"), F.split(_col(html), tag, -1).alias("between"),
                     steps.alias("steps"), depths.alias("depths"))
    return F.when(nested, F.flatten(F.transform(F.array(parts), _element_bodies))).otherwise(flat)


def _element_bodies(page: Column) -> Column:
    count = F.size(page["tags"])

    def body(i: Column) -> Column:
        to_end = F.array_position(F.slice(page["depths"], i + 2, count), F.get(page["depths"], i) - 1).cast("int")
        inner = F.when(to_end > 0, to_end - 1).otherwise(count - i - 1)
        rest = F.zip_with(F.slice(page["tags"], i + 2, inner), F.slice(page["between"], i + 3, inner), lambda t, text: F.concat(t, text))
        return F.when(F.get(page["steps"], i) == 1, F.concat(F.get(page["between"], i + 1), F.array_join(rest, "")))

    return F.filter(F.transform(F.sequence(F.lit(0), count - 1), body), lambda found: found.isNotNull())


def html_text(cell: ColumnOrName) -> Column:
    """Cell text: tags removed, the five standard entities decoded, outer space stripped."""
    t = F.regexp_replace(_col(cell), r"<[^>]*>", "")
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        t = F.replace(t, F.lit(entity), F.lit(char))
    return trimmed(t)
