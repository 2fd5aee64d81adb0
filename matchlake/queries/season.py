"""Dates used by the predefined queries. The underlying jobs take them as arguments."""

from datetime import UTC, date, datetime

# Timestamp of the scheduled run after the end of the current season.
RUN_TIMESTAMP = datetime(2026, 5, 4, 18, tzinfo=UTC)

# Date range of the current season's daily runs.
FIRST_RUN_DATE = date(2026, 1, 1)
LAST_RUN_DATE = date(2026, 5, 1)

# Last gold build time and holdout start date for the season stored in the warehouse.
GOLD_BUILT_AT = datetime(2025, 12, 24, tzinfo=UTC)
HOLDOUT_DATE = date(2025, 12, 10)
