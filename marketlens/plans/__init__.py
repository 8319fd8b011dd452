"""Runnable reports: each function takes a SparkSession and the folder holding the tables and
returns the report as a lazy DataFrame (jobs that must write, write under the session's
shared checkpoint folder and return what they wrote).

The reporting date defaults to REPORT_AS_OF; every function accepts ``as_of`` to override it.
"""

from __future__ import annotations

from datetime import datetime, timedelta

# Default reporting date: midnight after the last day of order history.
REPORT_AS_OF = datetime(2026, 1, 1)


def report_year(as_of: datetime) -> int:
    """The calendar year that ends just before ``as_of`` (the year being reported on)."""
    return (as_of - timedelta(days=1)).year
