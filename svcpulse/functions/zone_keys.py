"""Object keys of the raw and processed zones, and ISO-8601 text for UTC times.

Raw-zone keys are ``<event_type>/YYYY/MM/DD/YYYYMMDDTHHMMSSZ-<uuid>.json`` and processed-zone
keys ``<dataset>/YYYY/MM/DD/YYYYMMDDTHHMMSSZ.json``, both named by a UTC time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FOLDERS = "yyyy/MM/dd"
STAMP = "yyyyMMdd'T'HHmmss'Z'"
_KEY_DATE = r"^[^/]+/([0-9]{4})/([0-9]{2})/([0-9]{2})/"
_KEY_STAMP = r"/([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2})Z[^/]*$"


def iso_utc_text(ts: Column) -> Column:
    """A UTC ``timestamp_ntz`` as ISO-8601 text with microseconds and offset ``+00:00``."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def stable_uuid(*parts: Column) -> Column:
    """A UUID-shaped id derived from the given values, equal on every replay of a row."""
    h = F.md5(F.concat_ws("\u0001", *[p.cast("string") for p in parts]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def object_key(prefix: str | Column, ts: Column, unique_id: Column | None = None) -> Column:
    """``<prefix>/YYYY/MM/DD/YYYYMMDDTHHMMSSZ[-<id>].json`` for a UTC time."""
    p = F.lit(prefix) if isinstance(prefix, str) else prefix
    name = F.date_format(ts, STAMP)
    if unique_id is not None:
        name = F.concat(name, F.lit("-"), unique_id)
    return F.concat_ws("/", p, F.date_format(ts, DATE_FOLDERS), F.concat(name, F.lit(".json")))


def key_prefix(key: Column) -> Column:
    """Text before the first '/', the event type or dataset of an object."""
    return F.substring_index(key, "/", 1)


def key_partition_date(key: Column) -> Column:
    """The date of the key's YYYY/MM/DD folders, or null if they do not form one."""
    return F.try_to_date(
        F.concat_ws("-", F.regexp_extract(key, _KEY_DATE, 1),
                    F.regexp_extract(key, _KEY_DATE, 2), F.regexp_extract(key, _KEY_DATE, 3)),
        "yyyy-MM-dd")

def key_stamp(key: Column) -> Column:
    """The UTC time encoded by the file name's YYYYMMDDTHHMMSSZ, as ``timestamp_ntz``."""
    def g(i: int) -> Column:
        return F.regexp_extract(key, _KEY_STAMP, i).cast("int")
    return F.when(key.rlike(_KEY_STAMP), F.call_function(
        "try_make_timestamp_ntz", g(1), g(2), g(3), g(4), g(5), g(6).cast("decimal(8,6)")))
