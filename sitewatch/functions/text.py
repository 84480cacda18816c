"""Small string expressions shared by the operators (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator used inside report cells that hold lists (issues, headings).
SEP = " | "
SEP_REGEX = r" \| "

# Unicode white space, as Python's str.strip() understands it.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_TAG = r"<[^>]+>"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def untag(col: Column) -> Column:
    """Delete every ``<...>`` tag without inserting a space."""
    return F.regexp_replace(col, _TAG, "")


def first_iso_date(col: Column) -> Column:
    """The first YYYY-MM-DD found in the text, as a date (null if none)."""
    found = F.regexp_extract(col, r"(\d{4}-\d{2}-\d{2})", 1)
    return F.when(found != "", F.try_to_date(found, "yyyy-MM-dd"))


def file_name(col: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(col, r"([^/]*)$", 1)


def decimal_text(col: Column) -> Column:
    """A double as Python prints it for normal magnitudes: 3.01, 4.0."""
    return col.cast("string")


def split_labels(col: Column) -> Column:
    """Split a ' | ' joined cell into stripped, non-empty labels."""
    pieces = F.split(F.coalesce(col, F.lit("")), SEP_REGEX)
    return F.filter(F.transform(pieces, strip_ws), lambda x: x != "")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def slug(col: Column) -> Column:
    """Lower-case, runs outside a-z0-9 become '-', outer dashes removed."""
    dashed = F.regexp_replace(F.lower(col), r"[^a-z0-9]+", "-")
    return F.regexp_replace(dashed, r"^-+|-+$", "")
