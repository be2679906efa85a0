"""Date and time expressions: week labels, whole-day differences, sale-date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A week runs Monday to Sunday and is labelled by its Sunday.
WEEK_DAYS = 7

_DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9]\z"


def week_end(ts: Column | str) -> Column:
    """The Sunday ending the Monday-to-Sunday week of a date or timestamp.

    `next_day` alone would move a Sunday to the following week, so step back one day
    first: a Sunday maps to itself and a Monday to the Sunday six days later.
    """
    day = F.to_date(F.col(ts) if isinstance(ts, str) else ts)
    return F.next_day(F.date_sub(day, 1), "Sun")


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from `start` to `end`, rounded down; 36 hours is one day."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("DAY", start, end)


def parse_sale_text(text: Column | str) -> Column:
    """Parse sale-date text into a zone-less timestamp, or null when it is not a date.

    Leading and trailing spaces are removed; the rest must be a valid calendar date
    `yyyy-MM-dd` (read as midnight) or `yyyy-MM-dd HH:mm:ss`. Impossible dates such as
    `2023-02-31`, day-first dates and junk give null instead of failing the load.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    shaped = t.rlike(_DATE_ONLY) | t.rlike(_DATE_TIME)
    has_time = F.length(t) > 10

    def part(pos: int, length: int) -> Column:
        return F.substring(t, pos, length).cast("int")

    hour = F.when(has_time, part(12, 2)).otherwise(F.lit(0))
    minute = F.when(has_time, part(15, 2)).otherwise(F.lit(0))
    second = F.when(has_time, part(18, 2)).otherwise(F.lit(0))
    return F.when(
        shaped,
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), hour, minute, second),
    )
