"""Date, timestamp and calendar effect helpers, all independent of the session and system time zones."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.values import ColumnOrName, as_column
from tillcast.settings import DAYS_PER_YEAR

# Major holidays as (month, day), and the day in December when the holiday season starts.
HOLIDAYS = ((1, 1), (7, 4), (11, 24), (12, 25))
HOLIDAY_SEASON_START_DAY = 16

# Default calendar effects, in units sold per day.
HOLIDAY_BOOST = 50
SEASON_BOOST = 25
WEEKEND_BOOST = 15
ANNUAL_AMPLITUDE = 30.0
DAILY_GROWTH = 0.02


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def current_hour_start() -> datetime:
    """Return the start of the current UTC hour, so a restart within that hour gets the original run's timestamp."""
    return utc_now().replace(minute=0, second=0, microsecond=0)


def timestamp(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Dates map to midnight; timezone-aware datetimes are converted to UTC."""
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_calendar_date(timestamp_col: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp_col).cast("date")


def day_start(date_col: ColumnOrName) -> Column:
    """Cast a date to a ``timestamp_ntz`` at the start of that day."""
    return as_column(date_col).cast("timestamp_ntz")


def days(num_days: int) -> Column:
    """Return an interval of ``num_days`` days for timestamp arithmetic."""
    return F.make_dt_interval(F.lit(num_days))


def hour_start(timestamp_col: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour, avoiding the session time zone conversion in ``date_trunc``."""
    return day_start(to_calendar_date(timestamp_col)) + F.make_dt_interval(
        F.lit(0), F.hour(timestamp_col)
    )


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(to_calendar_date(date_col), "month")


def horizon_dates(date_col: ColumnOrName, horizon: int) -> Column:
    """Return an array of the ``horizon`` dates after ``date_col``."""
    if horizon < 1:
        raise ValueError(f"the horizon must be at least one day, not {horizon}")
    return F.sequence(F.date_add(date_col, 1), F.date_add(date_col, horizon))


def is_weekend(date_col: ColumnOrName) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (F.weekday(date_col) >= 5).cast("int")


def is_holiday(date_col: ColumnOrName) -> Column:
    """Return whether a date is one of the major holidays."""
    return (F.month(date_col) * 100 + F.dayofmonth(date_col)).isin(
        [month * 100 + day for month, day in HOLIDAYS]
    )


def in_holiday_season(date_col: ColumnOrName) -> Column:
    """Return whether a date is in the December holiday season, excluding the holidays themselves."""
    return (
        (F.month(date_col) == 12)
        & (F.dayofmonth(date_col) >= HOLIDAY_SEASON_START_DAY)
        & ~is_holiday(date_col)
    )


def holiday_boost(date_col: ColumnOrName) -> Column:
    """Return the expected uplift in units sold on a holiday or during the holiday season."""
    return (
        F.when(is_holiday(date_col), HOLIDAY_BOOST)
        .when(in_holiday_season(date_col), SEASON_BOOST)
        .otherwise(0)
    )


def annual_wave(
    date_col: ColumnOrName, amplitude: float | Column = ANNUAL_AMPLITUDE
) -> Column:
    """Return annual seasonality as a sine wave that rises from the start of the year."""
    return F.sin(2 * F.pi() * F.dayofyear(date_col) / DAYS_PER_YEAR) * amplitude


def linear_growth(
    date_col: ColumnOrName, origin: date, rate: float | Column = DAILY_GROWTH
) -> Column:
    """Return a linear trend of ``rate`` units per day since ``origin``, negative for earlier dates."""
    return F.datediff(date_col, F.lit(origin)) * rate
