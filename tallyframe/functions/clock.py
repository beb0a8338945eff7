"""Time zone conversion that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

Zone = timedelta | str


def to_local_time(utc_timestamp: Column, zone: Zone) -> Column:
    """Convert a timezone-naive UTC timestamp to local time in ``zone``.

    The zone is a fixed offset, which costs one addition per row, or a name such as ``"Europe/Berlin"``,
    which accounts for daylight saving time.
    """
    if isinstance(zone, timedelta):
        return utc_timestamp + F.make_dt_interval(secs=F.lit(int(zone.total_seconds())))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_timestamp)
