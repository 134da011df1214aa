"""Time, calendar and business period buckets for resampling time series.

Timestamps are timezone-naive and never localized, so results do not depend on the session time zone.
"""

import datetime
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_add,
    date_sub,
    greatest,
    lit,
    make_dt_interval,
    next_day,
    timestamp_diff,
    trunc,
    when,
)

from tabmill.functions import maps
from tabmill.functions.columns import ColumnLike, col

Holidays = Collection[datetime.date]

# Maps each alias to its canonical frequency code.
FREQUENCY_ALIASES = {
    "min": "T",
    "ms": "L",
    "us": "U",
    "Y": "A",
    "YS": "AS",
    "BY": "BA",
    "BYS": "BAS",
}

_MICROSECONDS = {
    "H": 3_600_000_000,
    "T": 60_000_000,
    "S": 1_000_000,
    "L": 1_000,
    "U": 1,
}
_PERIODS = {"M": ("month", 1), "Q": ("quarter", 3), "A": ("year", 12)}
_FRIDAY = 4
_FIRST_BUSINESS_HOUR, _LAST_BUSINESS_HOUR = 9, 16


def clock_bucket(moment: ColumnLike, freq: str) -> Column:
    """Floor a timestamp to the given frequency.

    Supports hour (H), minute (T), second (S), millisecond (L), microsecond (U) and business hour (BH).
    """
    freq = FREQUENCY_ALIASES.get(freq, freq)
    if freq == "BH":
        return _floor_to_business_hour(col(moment))
    if freq not in _MICROSECONDS:
        raise ValueError(f"Unknown clock frequency {freq!r}.")
    midnight = col(moment).cast("date").cast("timestamp_ntz")
    elapsed_micros = timestamp_diff("MICROSECOND", midnight, col(moment))
    return col(moment) - (elapsed_micros % _MICROSECONDS[freq]) * lit(
        datetime.timedelta(microseconds=1)
    )


def date_bucket(day: ColumnLike, freq: str, holidays: Holidays = ()) -> Column:
    """Return the date that labels the period containing ``day``.

    ==================  =========================================================================
    D                   the date itself
    W                   the Sunday on or after the date
    M, Q, A             month, quarter or year end
    MS, QS, AS          month, quarter or year start
    SM                  the latest 15th or month end on or before the date
    SMS                 the latest 1st or 15th on or before the date
    B                   the latest weekday on or before the date
    C                   the latest custom business day on or before the date
    BM, BQ, BA          the earliest business period end (last weekday) on or after the date
    BMS, BQS, BAS       the latest business period start (first weekday) on or before the date
    CBM                 the latest custom business month end on or before the date
    CBMS                the latest custom business month start on or before the date
    ==================  =========================================================================

    Custom business days (workdays) are weekdays that are not in ``holidays``.
    """
    day, freq = col(day), FREQUENCY_ALIASES.get(freq, freq)
    match freq:
        case "D":
            return day
        case "W":
            return date_add(day, 6 - F.weekday(day))
        case "M" | "Q" | "A":
            return _period_end(day, freq)
        case "MS" | "QS" | "AS":
            return _period_start(day, freq[0])
        case "SM":
            return _latest_on_or_before(
                day, _period_end(day, "M"), _mid_month(day), _period_end(day, "M", -1)
            )
        case "SMS":
            return _latest_on_or_before(day, _mid_month(day), _period_start(day, "M"))
        case "B":
            return workday_on_or_before(day)
        case "C":
            return workday_on_or_before(day, holidays)
        case "BM" | "BQ" | "BA":
            current_end, next_end = (
                workday_on_or_before(_period_end(day, freq[1], shift))
                for shift in (0, 1)
            )
            return when(current_end >= day, current_end).otherwise(next_end)
        case "BMS" | "BQS" | "BAS":
            return _latest_on_or_before(
                day,
                *(
                    workday_on_or_after(_period_start(day, freq[1], shift))
                    for shift in (0, -1)
                ),
            )
        case "CBM":
            return _latest_on_or_before(
                day,
                *(
                    workday_on_or_before(_period_end(day, "M", shift), holidays)
                    for shift in (0, -1)
                ),
            )
        case "CBMS":
            return workday_on_or_after(
                _period_start(workday_on_or_before(day, holidays), "M"), holidays
            )
    raise ValueError(f"Unknown calendar frequency {freq!r}.")


def workday_on_or_before(day: Column, holidays: Holidays = ()) -> Column:
    """Roll weekends and holidays back to the previous workday."""
    return _skip_holidays(
        date_sub(day, greatest(F.weekday(day) - _FRIDAY, lit(0))), holidays, -1
    )


def workday_on_or_after(day: Column, holidays: Holidays = ()) -> Column:
    """Roll weekends and holidays forward to the next workday."""
    return _skip_holidays(
        when(F.weekday(day) > _FRIDAY, next_day(day, "Mon")).otherwise(day), holidays, 1
    )


def _skip_holidays(weekday: Column, holidays: Holidays, direction: int) -> Column:
    def roll_to_workday(day: datetime.date) -> datetime.date:
        while day in holidays or day.weekday() > _FRIDAY:
            day += datetime.timedelta(days=direction)
        return day

    if not holidays:
        return weekday
    holiday_to_workday = maps.literal(
        {holiday: roll_to_workday(holiday) for holiday in holidays}
    )
    return coalesce(maps.lookup(holiday_to_workday, weekday), weekday)


def _period_start(day: Column, period: str, shift: int = 0) -> Column:
    unit, months = _PERIODS[period]
    return add_months(trunc(day, unit), shift * months)


def _period_end(day: Column, period: str, shift: int = 0) -> Column:
    return date_sub(_period_start(day, period, shift + 1), 1)


def _mid_month(day: Column) -> Column:
    return date_add(trunc(day, "month"), 14)


def _latest_on_or_before(day: Column, *anchors: Column) -> Column:
    return greatest(*[when(anchor <= day, anchor) for anchor in anchors])


def _floor_to_business_hour(moment: Column) -> Column:
    day, hour = moment.cast("date"), F.hour(moment)
    workday = workday_on_or_before(
        date_sub(day, (hour < _FIRST_BUSINESS_HOUR).cast("int"))
    )
    start_hour = when((workday == day) & (hour < _LAST_BUSINESS_HOUR), hour).otherwise(
        _LAST_BUSINESS_HOUR
    )
    return workday.cast("timestamp_ntz") + make_dt_interval(hours=start_hour)
