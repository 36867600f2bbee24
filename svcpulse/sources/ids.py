"""One sequence of row ids for each stored table, shared by every writer.

Batch ingest, streams and recovery reserve a range of ids before they write. A range is a small
file with the next free number, which only one writer can create; so writers never get the same
ids, in whatever order they run and however often they restart. Unused ids leave gaps.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import SparkSession

from svcpulse.sources import storage


def reserve(spark: SparkSession, store: str, table: str, owner: str, count: int,
            above: int = 0) -> int:
    """Reserve ``count`` ids for ``owner`` and return the id before the first of them.

    All are greater than ``above``, the greatest id stored before anyone reserved one, and than
    every id reserved so far. An owner that asks again for as many, as a batch does when it runs
    again after a failure, gets the same ids.
    """
    base = f"{store.rstrip('/')}/_ids/{table}"
    mine = f"{base}/owners/{quote(owner, safe='')}-{count}"
    held = storage.read_text(spark, mine)
    while held is None:
        number, last = storage.last_entry(spark, f"{base}/ranges")
        after = max(above, int(last.split()[1]) if last else 0)
        if storage.add_entry(spark, f"{base}/ranges", number + 1, f"{after} {after + count} {owner}"):
            storage.create_whole(spark, mine, str(after))
            held = storage.read_text(spark, mine)
    return int(held)
