"""Column expressions for access-log timestamps.

A log time reads ``dd/Mon/yyyy:HH:mm:ss +hhmm``: two-digit day, English
month abbreviation in any letter case, four-digit year, 24-hour clock, a
space and a signed four-digit UTC offset. Spark's strict datetime parser
rejects other shapes and dates that do not exist (day 00, 31 Feb), which
then give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def epoch_utc(time_local: Column) -> Column:
    """Whole epoch seconds of the UTC instant, honouring the offset."""
    return F.unix_seconds(F.try_to_timestamp(time_local, F.lit(LOG_TIME_FORMAT)))


def epoch_wall(time_local: Column) -> Column:
    """Epoch seconds of the wall time read as if it were UTC.

    The offset is ignored, but it must still be present and well formed:
    the value is NULL whenever :func:`epoch_utc` is.
    """
    wall_as_utc = F.concat(F.substring(time_local, 1, 20), F.lit(" +0000"))
    return F.when(
        epoch_utc(time_local).isNotNull(),
        F.unix_seconds(F.try_to_timestamp(wall_as_utc, F.lit(LOG_TIME_FORMAT))),
    )
