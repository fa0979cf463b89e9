"""Zone-less timestamp literals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(moment: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal for a wall-clock moment.

    Built from text, so neither the Python process's nor the session's time
    zone shifts it.
    """
    text = moment.isoformat(sep=" ") if isinstance(moment, datetime) else moment
    return F.lit(text).cast("timestamp_ntz")
