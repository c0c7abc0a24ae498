"""Ready-to-run jobs: each takes ``(spark, root)`` and returns its result DataFrame.

``root`` is the folder holding the stored tables (``<root>/<table>.parquet``).
The run dates default to ``SAMPLE_CALENDAR``, the schedule of the tables this
library ships its examples for; a production scheduler passes its own
``Calendar`` for each run.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from pathlib import Path


@dataclass(frozen=True)
class Calendar:
    """The moments a set of jobs runs at."""

    crawl_date: date  # weekly listing crawl used by discovery
    run_date: date  # daily release check and notify day
    notify_as_of: str  # instant the notify job classifies at (UTC)
    stats_as_of: date  # statistics snapshot date
    quota_as_of: str  # instant the report's quota line is printed at (UTC)
    cap: int = 160
    ttl_hours: int = 50


SAMPLE_CALENDAR = Calendar(
    crawl_date=date(2026, 12, 27),
    run_date=date(2026, 12, 31),
    notify_as_of="2027-01-01 00:00:00",
    stats_as_of=date(2026, 12, 22),
    quota_as_of="2026-12-31 21:47:30",
)

_SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The DuckDB statement that states a job's result, for tests; tables are views by name."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
