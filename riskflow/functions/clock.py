"""Insert times."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now_seconds() -> Column:
    """The current UTC time, whole seconds, as ``timestamp_ntz``.

    Fixed when the column is built, so every row written by one append or
    one micro-batch carries the same insert time.
    """
    now = datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)
    return F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")
