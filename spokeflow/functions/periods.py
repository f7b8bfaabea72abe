"""Monthly periods (yyyyMM) to ingest, expect and expire for a given run date."""

from __future__ import annotations

from datetime import date, timedelta

RETENTION_DAYS = 180


def _period_before(run_date: date, days: int) -> str:
    """Return the period containing the date ``days`` days before the start of the run month."""
    return f"{run_date.replace(day=1) - timedelta(days=days):%Y%m}"


def previous_period(run_date: date) -> str:
    """Return the period before the run month."""
    return _period_before(run_date, 1)


def previous_periods(run_date: date, count: int) -> list[str]:
    """Return the ``count`` periods before the run month, oldest first."""
    run_month = run_date.year * 12 + run_date.month - 1
    return [
        f"{month // 12:04}{month % 12 + 1:02}"
        for month in range(run_month - count, run_month)
    ]


def retention_cutoff(run_date: date, retention_days: int = RETENTION_DAYS) -> str:
    """Return the oldest period in the retention window."""
    return _period_before(run_date, retention_days)


def retained_periods(run_date: date, retention_days: int = RETENTION_DAYS) -> list[str]:
    """Return all periods from the retention cutoff through the previous month."""
    return sorted(
        {_period_before(run_date, days) for days in range(1, retention_days + 1)}
    )
