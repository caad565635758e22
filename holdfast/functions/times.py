"""UTC date and time expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    when,
)

_DAY_MILLIS = 86_400_000


def utc_date(epoch_millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    midnight_millis = epoch_millis - pmod(epoch_millis, lit(_DAY_MILLIS))
    return date_from_unix_date((midnight_millis / _DAY_MILLIS).try_cast("int"))


def format_utc_iso(epoch_millis: Column) -> Column:
    """An instant like '2025-03-04T05:06:07.089000', without the fraction when it is zero."""
    millis_of_day = pmod(epoch_millis, lit(_DAY_MILLIS))
    millis = millis_of_day % 1000
    time_part = format_string(
        "T%02d:%02d:%02d",
        floor(millis_of_day / 3_600_000),
        floor(millis_of_day / 60_000) % 60,
        floor(millis_of_day / 1000) % 60,
    )
    fraction = when(millis == 0, "").otherwise(format_string(".%03d000", millis))
    return concat(utc_date(epoch_millis).cast("string"), time_part, fraction)
