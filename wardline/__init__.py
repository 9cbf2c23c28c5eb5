"""wardline: Spark jobs for a municipal road-damage complaint service.

The package turns the service's tables (wards, citizens, workers, complaints,
their status history, outbox, feedback, material usage and advisories) and the
raw API request log into validated tables, reports and streams. Every job is a
lazy DataFrame plan; nothing is pulled through the driver.
"""

from wardline.tables import Tables

__all__ = ["Tables"]
