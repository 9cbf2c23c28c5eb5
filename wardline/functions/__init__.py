"""Column helpers built from Spark's built-in functions (no Python UDFs)."""

from wardline.functions.geo import great_circle_km
from wardline.functions.numeric import round_ratio
from wardline.functions.text import (
    changed,
    coord_text,
    ellipsis,
    file_extension,
    label,
    marker_class,
    or_placeholder,
    receipt_file_name,
)
from wardline.functions.time import (
    add_days,
    as_timestamp,
    calendar_days,
    days_pending,
    elapsed_days,
    elapsed_micros,
    month_key,
    timestamp_text,
    utc_date,
)

__all__ = [
    "add_days", "as_timestamp", "calendar_days", "changed", "coord_text", "days_pending", "elapsed_days",
    "elapsed_micros", "ellipsis", "file_extension", "great_circle_km", "label", "marker_class", "month_key",
    "or_placeholder", "receipt_file_name", "round_ratio", "timestamp_text", "utc_date",
]
