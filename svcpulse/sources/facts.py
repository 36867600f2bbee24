"""Stored fact tables: the batches that ingest appended, and what compaction made of them.

A table is a folder to which every writer adds ``batch=<name>/event_date=<day>/``. Batches count
once their ``_SUCCESS`` marker stands. Compaction writes merged days to ``_compacted`` beside them
and then adds one entry to a log, which says what it replaced and which folders now hold the days.
That entry is created whole, so readers see a table before or after a compaction, never between,
and batches that arrive meanwhile count on top. Streams over the table's folder skip ``_compacted``.

Expiry of old days uses the same log: its entry leaves their folders out and names the archive folders
that hold them now, and the sums by which they go on counting in all-time reports.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from svcpulse.sources import storage

COMPACTED = "_compacted"


@dataclass
class Layout:
    """What a table consists of now; folders are named relative to the table's."""

    path: str
    loose: list[str] = field(default_factory=list)    # files and folders not laid out by day
    batches: list[str] = field(default_factory=list)  # appended since the last compaction
    days: list[str] = field(default_factory=list)     # folders of one day, from the last compaction
    replaced: list[str] = field(default_factory=list)
    archived: list[str] = field(default_factory=list)  # full paths of expired rows
    totals: str | None = None                          # folder with the sums of expired rows
    entry: int = -1


def layout(spark: SparkSession, path: str) -> Layout:
    """The table's current layout. A single file is a table too."""
    path = path.rstrip("/")
    fs, p = storage._fs(spark, path)
    if fs.getFileStatus(p).isFile():
        return Layout(path, loose=[path])
    # The log comes first: a batch that arrives after it was read is not among those replaced.
    entry, text = storage.last_entry(spark, f"{path}/{COMPACTED}/log")
    last = json.loads(text) if text else {"replaced": [], "days": []}
    gone = set(last["replaced"])
    found = {name.rsplit("/", 1)[-1] for name in storage.matching(spark, f"{path}/*")}
    done = {name.rsplit("/", 2)[-2] for name in storage.matching(spark, f"{path}/batch=*/_SUCCESS")}
    loose = sorted(n for n in found if n[0] not in "_." and not n.startswith("batch="))
    return Layout(path, [f"{path}/{n}" for n in loose if n not in gone], sorted(done - gone),
                  last["days"], sorted(gone & found), last.get("archived", []), last.get("totals"),
                  entry)


def switch(spark: SparkSession, held: Layout, days: list[str], split: bool,
           archived: list[str] | None = None, totals: str | None = None) -> None:
    """Make `days` all that the table consists of, beside batches added since `held` was read.

    With `split`, the files not laid out by day are replaced as well.
    """
    gone = held.replaced + held.batches
    if split:
        gone += [name.rsplit("/", 1)[-1] for name in held.loose]
    entry = json.dumps({"replaced": sorted(gone), "days": sorted(days),
                        "archived": archived or held.archived, "totals": totals or held.totals})
    if not storage.add_entry(spark, f"{held.path}/{COMPACTED}/log", held.entry + 1, entry):
        raise RuntimeError(f"other upkeep of {held.path} finished first; run this again")


def parts(spark: SparkSession, held: Layout, schema: StructType) -> list[DataFrame]:
    """The table's rows with their ``event_date``, one frame for each way they are laid out."""
    read = spark.read
    fields = [f for f in schema.fields if f.name != "event_date"]
    day = StructField("event_date", DateType())
    out = []
    if held.loose:
        out.append(read.schema(StructType(fields)).option("recursiveFileLookup", "true")
                   .parquet(*held.loose).withColumn("event_date", F.to_date("timestamp")))
    merged = [d for d in held.days if d.startswith(COMPACTED)]
    appended = [*held.batches, *(d for d in held.days if not d.startswith(COMPACTED))]
    for base, folders in ((held.path, appended), (f"{held.path}/{COMPACTED}", merged)):
        if folders:
            out.append(spark.read.schema(StructType([*fields, StructField("batch", StringType()), day]))
                       .option("basePath", base)
                       .parquet(*[f"{held.path}/{name}" for name in folders]))
    return out


def rows(spark: SparkSession, held: Layout, schema: StructType, since=None, until=None) -> DataFrame:
    """All rows of a layout, or those of the days from ``since`` to ``until``."""
    out = None
    for part in parts(spark, held, schema):
        if since is not None:
            part = part.where(F.col("event_date") >= F.lit(since))
        if until is not None:
            part = part.where(F.col("event_date") <= F.lit(until))
        part = part.select(schema.fieldNames())
        out = part if out is None else out.unionByName(part)
    return spark.createDataFrame([], schema) if out is None else out


def read_facts(spark: SparkSession, path: str, schema: StructType, since=None, until=None
               ) -> DataFrame:
    """The rows of a table now, or those of some days.

    Days filter on the partition column, so other days' files are not opened.
    """
    return rows(spark, layout(spark, path), schema, since, until)


def read_archived(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows that have expired from a table."""
    folders = layout(spark, path).archived
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*folders)


def read_totals(spark: SparkSession, path: str) -> DataFrame | None:
    """Sums of the rows that have expired from a table, or None if none have."""
    held = layout(spark, path)
    return held.totals and spark.read.parquet(f"{held.path}/{held.totals}")
