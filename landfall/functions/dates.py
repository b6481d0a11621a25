"""Date parsing and calendar features for feed rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, one- or two-digit month and day, nothing else (no spaces).
FEED_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_feed_date(text) -> Column:
    """Day named by ``text`` at 00:00 UTC, or null when the text is not a real day.

    The pattern guard rejects padding and extra characters; ``try_to_timestamp`` then
    rejects impossible days such as ``2023-02-30``. The session zone must be UTC.
    """
    t = _col(text)
    return F.when(t.rlike(FEED_DATE_PATTERN), F.try_to_timestamp(t, F.lit("yyyy-M-d")))


def feed_date_status(text) -> Column:
    """'missing' for null text, 'ok' for a valid day, else 'malformed'."""
    t = _col(text)
    return (
        F.when(t.isNull(), F.lit("missing"))
        .when(parse_feed_date(t).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("malformed"))
    )


def calendar_columns(ts) -> dict[str, Column]:
    """Year, month, day, weekday (Monday = 0) and a 0/1 weekend flag of a timestamp."""
    t = _col(ts)
    dow = F.weekday(t)
    return {
        "stats__year": F.year(t),
        "stats__month": F.month(t),
        "stats__day": F.dayofmonth(t),
        "stats__dow": dow,
        "stats__is_weekend": F.when(dow >= 5, F.lit(1)).otherwise(F.lit(0)),
    }


def utc_text(ts) -> Column:
    """Timestamp as 'YYYY-MM-DD HH:MM:SS+00:00' (session zone UTC)."""
    return F.concat(F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss"), F.lit("+00:00"))
