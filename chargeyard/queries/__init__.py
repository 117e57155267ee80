"""Named queries: every job and report as a function of ``(spark, data_dir)``.

``data_dir`` contains the raw tables. Reports also accept the folder of a built warehouse, in which
case they read its stored tables instead of recomputing them. Queries that write take an
``output_dir``, which defaults to a temporary folder that lasts as long as the Spark application.

``sql/`` contains plain SQL equivalents of many queries, and the tests compare their results.
"""

from datetime import date, datetime

# Default reference times for queries, based on the last days of the default calendar.
NIGHTLY_CUTOFFS = (datetime(2026, 7, 29, 2), datetime(2026, 7, 30, 2))
FORECAST_ORIGIN = datetime(2026, 7, 30)
CALENDAR_END = datetime(2026, 7, 31)
LAST_NIGHTLY_RUN = datetime(2026, 7, 31, 2)
EARLIER_REGISTRY_DATE = date(2026, 1, 1)
