"""Upkeep of the stored fact tables."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from svcpulse import schemas
from svcpulse.operators import aggregates, health
from svcpulse.sources import facts, storage
from svcpulse.sources.tables import expired_totals, read_table, table_path

FILE_BYTES = 128 << 20
FACTS = ("service_metrics", "incidents")


def _files_by_day(spark: SparkSession, held: facts.Layout, schema) -> DataFrame:
    """event_date, file, loose, rows and bytes: how much of each file is of each day.

    Only row counts are read. A file of several days counts for each by its share of rows.
    """
    meta = F.col("_metadata")
    found = spark.createDataFrame(
        [], "event_date date, file string, loose boolean, rows long, size long")
    for number, part in enumerate(facts.parts(spark, held, schema)):
        loose = F.lit(bool(held.loose) and number == 0)
        found = found.unionByName(part.groupBy(
            "event_date", meta["file_path"].alias("file"), meta["file_size"].alias("size"),
            loose.alias("loose")).agg(F.count("*").alias("rows")))
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy("file"))
    return found.select("event_date", "file", "loose", "rows", (F.col("size") * share).alias("bytes"))


def _days(files: DataFrame, target: int) -> DataFrame:
    """One row per day: rows, files, loose, and how many files its data need."""
    days = files.groupBy("event_date").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("bytes").alias("bytes"),
        F.max("loose").alias("loose"))
    needed = F.greatest(F.lit(1), F.least("files", F.ceil(F.col("bytes") / target)))
    return days.select("event_date", "rows", "files", "loose", needed.cast("int").alias("needed"))


def compact_table(spark: SparkSession, root: str, table: str, target: int = FILE_BYTES) -> DataFrame:
    """Merge the small files of each day of a stored fact table, without changing any row.

    A day is rewritten if it has more files than its data need at ``target`` bytes each. Rows are
    dealt to files by id, so that a large day is many tasks' work. The switch to the new files is a
    single log entry (see :mod:`svcpulse.sources.facts`); a run that fails before it changes
    nothing. Replaced files stay for readers that still use them; delete them by retention.

    Returns event_date, row_count, files_before and files_after. One compaction of a table may run
    at a time; ingest may go on.
    """
    path = table_path(root, table)
    schema = schemas.stored_facts(table)
    held = facts.layout(spark, path)
    with storage.persisted(_files_by_day(spark, held, schema)) as files:
        days = _days(files, target).collect()
        before = {day.event_date: day.files for day in days}
        crowded = [day for day in days if day.files > day.needed]
        # A file that holds several days can only be replaced with all of them.
        split = any(day.loose for day in crowded)
        if held.loose != [path] and crowded:
            chosen = [day for day in days if split and day.loose or day in crowded]
            _rewrite(spark, held, schema, files, {d.event_date: d.needed for d in chosen}, split)
    after = _days(_files_by_day(spark, facts.layout(spark, path), schema), target)
    known = spark.createDataFrame(list(before.items()), "day date, files_before long")
    return after.join(known, F.col("event_date").eqNullSafe(F.col("day")), "left").select(
        "event_date", F.col("rows").alias("row_count"),
        F.coalesce("files_before", F.lit(0)).alias("files_before"),
        F.col("files").alias("files_after"))


def _rewrite(spark: SparkSession, held: facts.Layout, schema, files: DataFrame,
             needed: dict[date, int], split: bool) -> None:
    """Write the given days anew, in as many files as they need, and switch the table to them."""
    run = f"{facts.COMPACTED}/batch={uuid4().hex}"
    # Each file is a task of its own: dealt out by hash, many large days could meet in one task.
    first = accumulate(needed.values(), initial=0)
    # One row per day is small enough to send everywhere, however long the history is.
    chosen = F.broadcast(spark.createDataFrame(
        [(day, n, start) for (day, n), start in zip(needed.items(), first)],
        "day date, needed int, first int"))
    same_day = F.col("event_date").eqNullSafe(F.col("day"))
    file = (F.col("first") + F.pmod(F.xxhash64("id"), F.col("needed"))).cast("int").alias("file")
    (facts.rows(spark, held, schema).join(chosen, same_day).select(*schema.fieldNames(), file)
     .repartitionById(sum(needed.values()), "file").drop("file")
     .sortWithinPartitions("event_date", "id")
     .write.partitionBy("event_date").parquet(f"{held.path}/{run}"))
    folder = F.regexp_extract("file", r"((?:_compacted/)?batch=[^/]+/event_date=[^/]+)/[^/]+$", 1)
    kept = files.where(~F.col("loose")).join(chosen, same_day, "left_anti").select(folder).distinct()
    days = [row[0] for row in kept.collect()]
    days += [f"{run}/{name.rsplit('/', 1)[-1]}"
             for name in storage.matching(spark, f"{held.path}/{run}/event_date=*")]
    facts.switch(spark, held, days, split)


def compact_facts(spark: SparkSession, root: str, target: int = FILE_BYTES) -> DataFrame:
    """Compact both fact tables; one row per table and day."""
    done = [compact_table(spark, root, table, target).select(F.lit(table).alias("table_name"), "*")
            for table in FACTS]
    return done[0].unionByName(done[1])


def _sums(table: str, rows: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """What all-time reports need of expired rows, added to the sums of those before."""
    if table == "service_metrics":
        return aggregates.with_earlier(aggregates.metric_partials(rows, "service_name"), earlier,
                                       "service_name")
    return aggregates.with_earlier(aggregates.incident_partials(rows), earlier,
                                   "service_name", "severity")


def expire_table(spark: SparkSession, root: str, table: str, border: date, archive: str) -> str | None:
    """Move a stored fact table's rows of days before `border` to the archive, unchanged.

    The rows are first written to a folder of their own under `archive`, which this returns. Then one
    log entry of the table takes them out, so each row is always in exactly one of the two places,
    and a run that fails earlier changes nothing. Rows that arrive late stay until the next run.
    """
    path, run = table_path(root, table), f"batch={uuid4().hex}"
    schema = schemas.stored_facts(table)
    held = facts.layout(spark, path)
    if held.loose == [held.path]:
        raise ValueError(f"{path} is a single file; only tables kept in a folder can expire")
    old = facts.rows(spark, held, schema, until=border - timedelta(days=1))
    if old.isEmpty():
        return None
    moved = f"{table_path(archive, table)}/{run}"
    old.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(moved)
    totals = f"{facts.COMPACTED}/totals-{run}"
    _sums(table, spark.read.schema(schema).parquet(moved), facts.read_totals(spark, path)).write.parquet(
        f"{held.path}/{totals}")

    appended = [name.split("/")[-2:] for name in storage.matching(
        spark, f"{held.path}/batch=*/event_date=*")]
    days = held.days + [f"{batch}/{of}" for batch, of in appended if batch in held.batches]
    if held.loose:  # files that may hold several days: what stays of them is laid out by day
        loose = facts.Layout(held.path, loose=held.loose)
        kept = facts.parts(spark, loose, schema)[0].where(
            F.coalesce(F.col("event_date") >= F.lit(border), F.lit(True)))
        (kept.select(schema.fieldNames()).hint("rebalance", "event_date")
         .write.partitionBy("event_date").parquet(f"{held.path}/{facts.COMPACTED}/{run}"))
        days += [f"{facts.COMPACTED}/{run}/{name.rsplit('/', 1)[-1]}" for name in storage.matching(
            spark, f"{held.path}/{facts.COMPACTED}/{run}/event_date=*")]
    # Days are ISO dates, which sort as text; rows without a day come last and stay.
    days = [name for name in days if name.rsplit("=", 1)[-1] >= border.isoformat()]
    facts.switch(spark, held, days, bool(held.loose), [*held.archived, moved], totals)
    return moved


def expire_facts(spark: SparkSession, root: str, archive: str, keep_days: int = 30) -> DataFrame:
    """Archive all facts from more than `keep_days` days before the newest one's day.

    All-time health and summaries stay as they are: expired rows go on counting by their sums, and the
    archive isn't read for them. Returns per service how many rows stayed and moved, and its health.
    """
    tables = {"metric": "service_metrics", "incident": "incidents"}
    newest = [read_table(spark, root, t).agg(F.max("timestamp")).first()[0] for t in tables.values()]
    newest = [t for t in newest if t is not None]
    counts = spark.createDataFrame([], "service_name string, place string, n long")
    for kind, table in tables.items():
        moved = newest and expire_table(spark, root, table,
                                        max(newest).date() - timedelta(days=keep_days), archive)
        places = {"kept": read_table(spark, root, table)}
        if moved:
            places["moved"] = spark.read.schema(schemas.TABLES[table]).parquet(moved)
        for place, rows in places.items():
            counts = counts.unionByName(rows.groupBy("service_name").agg(F.count("*").alias("n"))
                                        .withColumn("place", F.lit(f"{kind}_rows_{place}")))
    columns = [f"{kind}_rows_{place}" for kind in tables for place in ("kept", "moved")]
    scores = health.service_health(*[read_table(spark, root, t) for t in tables.values()],
                                   *expired_totals(spark, root)).select("service_name", "health_score")
    return counts.groupBy("service_name").agg(*[
        F.coalesce(F.sum(F.when(F.col("place") == c, F.col("n"))), F.lit(0)).alias(c)
        for c in columns]).join(scores, "service_name", "left")
