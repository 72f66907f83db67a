"""One function per report or job, taking (spark, snapshot path, parameters).

Each reads the tables it needs from the snapshot folder with their declared
schemas and returns a lazy DataFrame (jobs that write return the written
result read back).  Parameters default to the snapshot's reference day,
Friday 2026-04-10, so that results are reproducible; pass other values to
ask about other days.
"""

from __future__ import annotations

import datetime as _dt
from pathlib import Path

# The reference day of a snapshot and "now" on it (10:00 UTC).
AS_OF = _dt.date(2026, 4, 10)
NOW = _dt.datetime(2026, 4, 10, 10, 0, tzinfo=_dt.timezone.utc)
# First day of the stored register.
REGISTER_START = _dt.date(2025, 10, 13)
# Monday of the reference week: the calendar's anchor.
ANCHOR = _dt.date(2026, 4, 6)


def reference_sql(name: str) -> str:
    """Text of a query's reference SQL (DuckDB dialect, tables as views)."""
    return (Path(__file__).with_name(f"{name}.sql")).read_text()
