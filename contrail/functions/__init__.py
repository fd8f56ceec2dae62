"""Column expressions shared by batch and streaming code."""

from contrail.functions.columns import (
    DELAY_CLASS_LABELS,
    delay_label,
    epoch_seconds,
    html_cells,
    html_tables,
    html_text,
    iso_utc_date,
    iso_utc_timestamp,
    parse_iso_times,
    route,
    strict_decimal,
    strict_int,
    tokens,
    trimmed,
    with_date_parts,
    with_delay_label,
    with_epoch_seconds,
    with_route,
)

__all__ = [
    "DELAY_CLASS_LABELS",
    "delay_label",
    "epoch_seconds",
    "html_cells",
    "html_tables",
    "html_text",
    "iso_utc_date",
    "iso_utc_timestamp",
    "parse_iso_times",
    "route",
    "strict_decimal",
    "strict_int",
    "tokens",
    "trimmed",
    "with_date_parts",
    "with_delay_label",
    "with_epoch_seconds",
    "with_route",
]
