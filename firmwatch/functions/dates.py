"""Date and time expressions.

The service stores dates as ``YYYY/M/D`` text.  Parsing is strict: a value is a
date only when the whole text is a four-digit year, a one- or two-digit month and
a one- or two-digit day naming a real calendar day.  Everything else, including
surrounding white space, becomes null so that bad text never compares as a date.

Time arithmetic is done on epoch values so results do not depend on the session
time zone: ``utc_date`` and ``utc_floor`` are exact in UTC.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text shape of a stored date: four-digit year, one- or two-digit month and day.
# Java's ``$`` would accept a trailing newline, so the end anchor is ``\z``.
DATE_TEXT_PATTERN = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd(c) -> Column:
    """Strictly parse ``YYYY/M/D`` text to DATE; anything else gives null.

    The pattern check fixes the shape, and ``try_to_date`` rejects impossible
    calendar days such as 2026/2/30 without raising under ANSI mode.
    """
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT_PATTERN), F.try_to_date(c, "yyyy/M/d"))


def is_bad_date_text(c) -> Column:
    """True for non-null text that is not a valid stored date (empty text included)."""
    c = _col(c)
    return c.isNotNull() & parse_ymd(c).isNull()


def format_ymd(c) -> Column:
    """Write a DATE back as unpadded ``YYYY/M/D`` text (null stays null)."""
    c = _col(c)
    return F.when(
        c.isNotNull(),
        F.concat_ws("/", F.year(c).cast("string"), F.month(c).cast("string"), F.dayofmonth(c).cast("string")),
    )


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def on_utc_day(ts, value: str | date) -> Column:
    """Whether a timestamp lies on a UTC day, as a plain range that reaches the Parquet scan."""
    start = (to_date_value(value) - date(1970, 1, 1)).days * _MICROS_PER_DAY
    return (_col(ts) >= F.timestamp_micros(F.lit(start))) & (_col(ts) < F.timestamp_micros(F.lit(start + _MICROS_PER_DAY)))


def utc_floor(ts, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch (UTC aligned)."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(step)).cast("long") * F.lit(step))


def utc_midnight(d) -> Column:
    """UTC midnight of a DATE as a timestamp."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("long") * F.lit(_MICROS_PER_DAY))


def day(value: str | date) -> Column:
    """A DATE literal from ``YYYY-MM-DD`` text or a date."""
    d = value if isinstance(value, date) else date.fromisoformat(value)
    return F.date_from_unix_date(F.lit((d - date(1970, 1, 1)).days))


def to_date_value(value: str | date) -> date:
    return value if isinstance(value, date) and not isinstance(value, datetime) else date.fromisoformat(str(value)[:10])


def epoch_micros(value: str | datetime) -> int:
    if isinstance(value, datetime):
        dt = value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    else:
        text = value.strip()
        for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"):
            try:
                dt = datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)
                break
            except ValueError:
                continue
        else:
            raise ValueError(f"not a UTC instant: {value!r}")
    return int(dt.timestamp() * 1_000_000)
