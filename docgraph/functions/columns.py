"""Small column builders: element ids, message order, review helpfulness."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def element_id(label: str, key: Column | str) -> Column:
    """Graph-wide vertex id ``label:key``; labels contain no ':' so ids of labels never collide.

    A null key gives a null id.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    return F.concat(F.lit(label + ":"), key_col)


def key_of(label: str, element: Column | str) -> Column:
    """The natural key back from an id made by :func:`element_id`."""
    col = F.col(element) if isinstance(element, str) else element
    return F.substring(col, len(label) + 2, 1 << 30)


def seq(offset: str = "offset", partition: str = "partition") -> Column:
    """Order of a message among those of one key: by offset, then partition.

    Never the batch id or the clock, so a replay orders records exactly as the first load did.
    """
    return F.struct(F.col(offset).alias("offset"), F.col(partition).alias("partition"))


def seconds_to_timestamp(seconds: Column | str) -> Column:
    col = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_seconds(col)


def helpful_ratio(helpful: Column | str) -> Column:
    """Helpful votes over total votes; null without two elements or with zero total votes."""
    col = F.col(helpful) if isinstance(helpful, str) else helpful
    return F.try_divide(F.get(col, 0).cast("double"), F.get(col, 1).cast("double"))


def utc_date(timestamp: Column | str) -> Column:
    """The UTC day of an instant, whatever the session's time zone."""
    col = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / 86_400_000_000).cast("int"))
