"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400


def utc_year_from_epoch_seconds(seconds: Column | str) -> Column:
    """UTC calendar year of an epoch-seconds value (null stays null).

    Goes through a ``date`` built from the day number, so the result is the
    same whatever ``spark.sql.session.timeZone`` is.
    """
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    days = F.floor(s / F.lit(_SECONDS_PER_DAY)).cast("int")
    return F.year(F.date_from_unix_date(days))
