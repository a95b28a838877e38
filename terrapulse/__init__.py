"""terrapulse: environmental-monitoring analytics on Spark.

Landed feeds (satellite fire detections, yearly clearing releases, weather
station catalogs and daily readings, crop-price workbook rows) are validated,
merged idempotently into raw tables, staged incrementally and rolled up into
weekly, monthly and annual marts, headline indicators, alerts and
data-quality reports. Every job is a DataFrame plan; nothing is collected to
the driver except one-row run metadata.
"""

from terrapulse.session import build_session, work_root

__all__ = ["build_session", "work_root"]
