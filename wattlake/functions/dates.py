"""Date helpers for daily loads."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import trunc, unix_date


def today_utc() -> date:
    """Return the current UTC date, used as the load date of a new run."""
    return datetime.now(UTC).date()


def load_month() -> Column:
    """Truncate the load date to the first day of its month."""
    return trunc("load_date", "month")


def load_week() -> Column:
    """Truncate the load date to the start of its week (Monday)."""
    return trunc("load_date", "week")


def trailing_days_window(window: WindowSpec, days: int) -> WindowSpec:
    """Set the window frame to the `days` calendar days ending on each row's load date."""
    return window.orderBy(unix_date("load_date")).rangeBetween(1 - days, 0)
