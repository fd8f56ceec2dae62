"""Aircraft records from fetched registry inquiry pages.

A page is HTML text.  Its ``<table>`` elements are numbered from 0 in document
order and the ``<td>`` cells of a table from 0.  The record's fields sit at
fixed (table, cell) positions; a page missing any of them (a failed fetch, a
"not found" page with fewer tables) yields no record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import html_cells, html_tables, html_text

# (field, zero-based table, zero-based cell) of each registry record field.
REGISTRY_CELLS = (
    ("SerialNumber", 3, 1),
    ("Manufacturer", 3, 5),
    ("Model", 3, 9),
    ("ManufacturerYear", 3, 25),
    ("Owner", 4, 1),
    ("OwnerState", 4, 9),
    ("EngineManufacturer", 5, 1),
    ("EngineModel", 5, 5),
)

REGISTRY_FIELDS = tuple(name for name, _, _ in REGISTRY_CELLS)


def extract_aircraft_records(pages: DataFrame, cells=REGISTRY_CELLS) -> DataFrame:
    """``TailNum, fetched_at`` and the eight registry fields of each complete page."""
    tables = html_tables("html")
    used = sorted({t for _, t, _ in cells})
    with_tables = pages.select("TailNum", "fetched_at", tables.alias("_tables"))
    with_cells = with_tables.select(
        "TailNum", "fetched_at",
        *[html_cells(F.get("_tables", t)).alias(f"_t{t}") for t in used],
    )
    raw = with_cells.select(
        "TailNum", "fetched_at", *[F.get(f"_t{t}", c).alias(name) for name, t, c in cells]
    )
    complete = raw.where(reduce(lambda a, b: a & b, [F.col(name).isNotNull() for name, _, _ in cells]))
    return complete.select("TailNum", "fetched_at", *[html_text(name).alias(name) for name, _, _ in cells])


def registry_descriptions(records: DataFrame) -> DataFrame:
    """Per tail, the record of its latest fetched page as a ``Description`` struct."""
    latest = F.max(F.struct("fetched_at", *[F.col(c) for c in REGISTRY_FIELDS]))
    per_tail = records.groupBy("TailNum").agg(latest.alias("_r"))
    return per_tail.select(
        "TailNum",
        F.col("_r.fetched_at").alias("fetched_at"),
        F.struct(F.col("TailNum"), *[F.col(f"_r.{c}").alias(c) for c in REGISTRY_FIELDS]).alias("Description"),
    )
