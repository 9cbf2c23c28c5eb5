"""Text helpers for labels, placeholders and map markers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label(value: Column, style: str = "title") -> Column:
    """Underscores to spaces, then 'title' (each word capitalised), 'upper' or 'first' case."""
    spaced = F.regexp_replace(value, "_", " ")
    if style == "title":
        return F.initcap(spaced)
    if style == "upper":
        return F.upper(spaced)
    if style == "first":
        return F.concat(F.upper(F.substring(spaced, 1, 1)), F.substring(spaced, 2, 1 << 30))
    raise ValueError(f"unknown label style {style!r}")


def or_placeholder(value: Column, text: str) -> Column:
    """``text`` when the value is null, empty or zero; otherwise the value as text."""
    s = value.cast("string")
    return F.when(value.isNull() | (s == "") | (s == "0") | (s == "0.0"), F.lit(text)).otherwise(s)


def ellipsis(text: Column, width: int = 50) -> Column:
    """The first ``width`` characters followed by '...' when the text is longer."""
    return F.when(F.length(text) > width, F.concat(F.substring(text, 1, width), F.lit("..."))).otherwise(text)


def coord_text(lat: Column, lon: Column) -> Column:
    """'lat, lon' to four places, or null when either is missing."""
    return F.when(lat.isNotNull() & lon.isNotNull(), F.format_string("%.4f, %.4f", lat, lon))


def marker_class(status: Column, severity: Column) -> Column:
    """Map marker class: 'resolved' wins, otherwise the severity."""
    return F.when(status == "resolved", F.lit("resolved")).otherwise(severity)


def changed(old: Column, new: Column) -> Column:
    """Null-safe inequality."""
    return ~old.eqNullSafe(new)


def file_extension(name: Column) -> Column:
    """Lower-cased text after the last dot; empty when there is no dot or the name starts with its only dot."""
    base = F.regexp_extract(name, r"([^/\\]*)$", 1)
    later = F.substring(base, 2, 2**31 - 1)  # a first character that is a dot starts no extension
    return F.when(name.isNull(), F.lit(None)).otherwise(
        F.lower(F.when(F.instr(later, ".") > 0, F.regexp_extract(later, r"\.([^.]*)$", 1)).otherwise(F.lit("")))
    )


def receipt_file_name(complaint_id: Column) -> Column:
    """The file name of a complaint's printed receipt, as mails attach it."""
    return F.concat(F.lit("complaint_report_"), complaint_id.cast("string"), F.lit(".pdf"))
