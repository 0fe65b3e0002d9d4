"""Time bucketing for timestamps without time zone (UTC wall-clock values).

Spark's ``date_trunc`` returns a zoned timestamp computed in the session time
zone, so an hour bucket can shift across a daylight-saving change.  These
helpers rebuild the bucket from the value's own date and clock fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(wall_time: Column) -> Column:
    """The start of the hour holding ``wall_time``, as timestamp_ntz."""
    return F.make_timestamp_ntz(
        F.year(wall_time),
        F.month(wall_time),
        F.dayofmonth(wall_time),
        F.hour(wall_time),
        F.lit(0),
        F.lit(0),
    )


_DAY_MICROS = 86_400_000_000


def utc_instant(wall_time: Column) -> Column:
    """The instant of a UTC wall-clock time (timestamp without time zone).

    Built from the date and clock fields with plain arithmetic, so neither
    the session time zone nor its daylight-saving changes play a part.
    """
    days = F.datediff(F.to_date(wall_time), F.lit("1970-01-01").cast("date")).cast("bigint")
    micros = (
        days * F.lit(_DAY_MICROS)
        + F.hour(wall_time).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(wall_time).cast("bigint") * F.lit(60_000_000)
        + (F.date_part(F.lit("SECOND"), wall_time) * F.lit(1_000_000)).cast("bigint")
    )
    return F.timestamp_micros(micros)


def utc_wall_time(instant: Column) -> Column:
    """The UTC wall-clock time (timestamp without time zone) of an instant."""
    micros = F.unix_micros(instant)
    days = F.floor(micros / F.lit(_DAY_MICROS)).cast("int")
    rest = micros - days.cast("bigint") * F.lit(_DAY_MICROS)
    date = F.date_add(F.lit("1970-01-01").cast("date"), days)
    return F.make_timestamp_ntz(
        F.year(date),
        F.month(date),
        F.dayofmonth(date),
        (rest / F.lit(3_600_000_000)).cast("int"),
        ((rest / F.lit(60_000_000)).cast("bigint") % 60).cast("int"),
        ((rest % F.lit(60_000_000)) / F.lit(1_000_000)).cast("decimal(16,6)"),
    )
