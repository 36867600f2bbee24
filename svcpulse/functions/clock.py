"""Run-time values as literals that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: datetime) -> Column:
    """A naive UTC ``datetime`` as a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def utc_micros(ts: str | Column) -> Column:
    """Microseconds from 1970 to a UTC ``timestamp_ntz``, whatever the session's time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    seconds = (F.datediff(t, F.lit("1970-01-01").cast("date")).cast("long") * 86_400
               + F.hour(t) * 3600 + F.minute(t) * 60)
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")
