"""Date and time arithmetic in plant-local time.

``date_trunc`` and ``timestamp_diff`` convert through the session time zone, which shifts timestamps that fall in a
daylight-saving gap. To avoid this, these helpers use only dates, intervals and ``timestamp_ntz`` values.
"""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    expr,
    floor,
    hour,
    inline,
    lit,
    next_day,
    struct,
    trunc,
    when,
)

from heliofleet.functions.numeric import ColumnOrName, to_column

# (start date, end date), both inclusive.
Period = tuple[date | None, date | None]

STEP_MINUTES = 5
MINUTES_PER_DAY = 1440
SECONDS_PER_DAY = 86400
EPOCH = datetime(1970, 1, 1)

# Sampling intervals, in minutes, for datasets sampled less often than the default.
DATASET_STEP_MINUTES = {"meter_register": 15, "satellite": 15, "soiling": 60}


def dataset_step_minutes(
    steps: Mapping[str, int] = DATASET_STEP_MINUTES, default: int = STEP_MINUTES
) -> Column:
    """Return the sampling interval, in minutes, for the row's ``dataset``."""
    overrides = [
        when(col("dataset") == dataset, minutes) for dataset, minutes in steps.items()
    ]
    return coalesce(*overrides, lit(default))


def watt_hours(summed_watts: ColumnOrName, step_minutes: int = STEP_MINUTES) -> Column:
    """Convert a sum of power samples in W, each covering ``step_minutes``, to energy in Wh."""
    return to_column(summed_watts) / (60 / step_minutes)


def kilowatt_hours(
    summed_watts: ColumnOrName, step_minutes: int = STEP_MINUTES
) -> Column:
    """Like ``watt_hours``, but in kWh. For five-minute samples, this divides the sum by 12000."""
    return to_column(summed_watts) / (60_000 / step_minutes)


def timestamp_literal(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal for a wall-clock time, ignoring any time zone."""
    return lit(dt.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def truncate_to_day(ts: ColumnOrName = "ts") -> Column:
    """Return the date part of a timestamp."""
    return to_column(ts).cast("date")


def truncate_to_month(ts: ColumnOrName = "ts") -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(truncate_to_day(ts), "month")


def start_of_day(day: ColumnOrName) -> Column:
    """Return midnight at the start of a date, as ``timestamp_ntz``."""
    return to_column(day).cast("timestamp_ntz")


def add_seconds(ts: ColumnOrName, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return to_column(ts) + expr("INTERVAL 1 SECOND") * seconds


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (to_column(end) - to_column(start)).cast("long")


def steps_between(
    start: ColumnOrName, end: ColumnOrName, step_seconds: Column | int
) -> Column:
    """Return the number of whole ``step_seconds`` intervals from ``start`` to a later ``end``."""
    return floor(seconds_between(start, end) / step_seconds)


def distance(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` as a double: fractional seconds for timestamps, or the difference of numeric positions."""
    return (to_column(end) - to_column(start)).cast("decimal(18,6)").cast("double")


def period_label(resolution: str, ts: ColumnOrName = "ts") -> Column:
    """Return the label of the period containing ``ts``: its start timestamp or, for weeks, the week-ending Sunday."""
    match resolution:
        case "sample":
            return to_column(ts)
        case "hour":
            return add_seconds(start_of_day(truncate_to_day(ts)), hour(ts) * 3600)
        case "day":
            return start_of_day(truncate_to_day(ts))
        case "week":
            return start_of_day(next_day(date_sub(truncate_to_day(ts), 1), "Sun"))
        case "month":
            return start_of_day(truncate_to_month(ts))
    raise ValueError(f"Unknown resolution: {resolution!r}")


def explode_periods(
    resolutions: Iterable[str], ts: ColumnOrName = "ts", name: str = "period_start"
) -> Column:
    """Explode into one row per resolution, with a ``resolution`` column and a period label aliased as ``name``."""
    periods = [
        struct(lit(res).alias("resolution"), period_label(res, ts).alias(name))
        for res in resolutions
    ]
    return inline(array(*periods))
