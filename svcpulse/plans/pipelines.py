"""Jobs that write: batch ingest, registry upsert, health refresh, curated rollup,
health backfill and incremental refresh.

Each library function takes DataFrames and an output folder. The ``(spark, root)`` jobs at
the end read the tables under ``root`` and write under a fresh folder of the session's
shared checkpoint root (see :mod:`svcpulse.session`).
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from svcpulse import schemas
from svcpulse.functions.clock import ntz_literal
from svcpulse.operators import aggregates, health, ingest, snapshot, validation
from svcpulse.session import run_dir, utc_now
from svcpulse.sources import storage
from svcpulse.sources.ids import reserve
from svcpulse.sources.tables import expired_totals, read_table, spread, table_path

# Request kind -> (event type / fact table name, line checker, stored columns).
INGEST_KINDS = {
    "metric": ("metrics", "service_metrics", validation.check_metric_requests,
               schemas.METRIC_VALUE_COLUMNS),
    "incident": ("incidents", "incidents", validation.check_incident_requests,
                 schemas.INCIDENT_VALUE_COLUMNS),
}


@dataclass
class IngestResult:
    stored: DataFrame     # line_id, id and the stored columns, as written
    receipts: DataFrame   # line_id, status, record, location
    facts_path: str
    raw_path: str
    rejects_path: str


def _scalar(df: DataFrame, default: int) -> int:
    v = df.first()[0]
    return default if v is None else int(v)


def _writers(spark: SparkSession) -> int:
    """Tasks for writing outputs with at most one row per service and key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_id(table: DataFrame) -> int:
    """The greatest stored id (0 when empty): one global aggregate over the id column."""
    return _scalar(table.agg(F.max("id")), 0)


def ingest_batch(spark: SparkSession, requests: DataFrame, kind: str, out: str,
                 after_id: int, first_line: int, batch: str) -> IngestResult:
    """Validate a batch of request lines and write facts, raw envelopes and rejects.

    Writes, each under a folder named by ``batch`` and overwritten if it already exists (so
    a retried batch replaces its own output instead of adding to it):

    * ``out/<table>.parquet/batch=<batch>/event_date=<d>/`` accepted rows with new ids, a part of
      the table that every report on ``out`` reads;
    * ``out/raw/<event_type>/batch=<batch>/ingest_date=<d>/`` one JSON envelope per row
      (with its object key and line id beside it);
    * ``out/rejects/<kind>/batch=<batch>/`` rejected lines with body and reasons.

    Validation runs once; the checked lines are persisted for the three writes.
    """
    event_type, table, check, columns = INGEST_KINDS[kind]
    facts = os.path.join(table_path(out, table), f"batch={batch}")
    raw = os.path.join(out, "raw", event_type, f"batch={batch}")
    rej = os.path.join(out, "rejects", kind, f"batch={batch}")
    checked = ingest.assign_ids(check(requests), after_id, first_line)

    def write_facts(df: DataFrame) -> None:
        (df.where("accepted").select("line_id", "received_at", "id", *columns,
                                     F.to_date("timestamp").alias("event_date"))
         .hint("rebalance", "event_date")
         .write.mode("overwrite").partitionBy("event_date").parquet(facts))

    def write_raw(df: DataFrame) -> None:
        (ingest.raw_envelopes(df, event_type, batch)
         .hint("rebalance", "ingest_date")
         .write.mode("overwrite").partitionBy("ingest_date").json(raw))

    def write_rejects(df: DataFrame) -> None:
        ingest.rejects(df).write.mode("overwrite").parquet(rej)

    storage.write_all(checked, [write_facts, write_raw, write_rejects])
    stored = spark.read.schema(schemas.stored_facts(table)).parquet(facts)
    return IngestResult(stored.select("line_id", "id", *columns),
                        ingest.receipts(stored, columns, event_type, batch, raw), facts, raw, rej)


def ingest_requests(spark: SparkSession, requests: DataFrame, current: DataFrame, kind: str,
                    out: str, batch: str | None = None) -> IngestResult:
    """Batch ingest: ids above every stored id, increasing with ``line_id``.

    ``batch`` names the batch; by default its lines do, through their ids and a checksum of what
    they hold, so that other lines with the same ids are another batch. A caller that names its
    batches spares that look at every body. The batch reserves its ids in ``out``
    (see :mod:`svcpulse.sources.ids`); run again, it gets the same ones and replaces its own rows.
    """
    bounds = [F.min("line_id"), F.max("line_id")]
    if batch is None:
        line = F.xxhash64("line_id", "received_at", "sender", "body")
        bounds += [F.bit_xor(line), F.count(F.lit(1))]
    found = requests.agg(*bounds).first()
    first_line, last_line = (found[0] or 0), (found[1] or 0)
    if batch is None:
        batch = f"{first_line}-{last_line}-{found[3]}-{(found[2] or 0) % 2**64:016x}"
    after_id = reserve(spark, out, INGEST_KINDS[kind][1], batch, last_line - first_line + 1,
                       max_id(current))
    return ingest_batch(spark, spread(requests), kind, out, after_id, first_line, batch)


def register(spark: SparkSession, requests: DataFrame, current: DataFrame, out: str,
             batch: str | None = None) -> DataFrame:
    """Upsert accepted registration lines into the registry and publish a new snapshot.

    The registry is the versioned table ``out/services``; the new version is written whole
    and becomes visible only once complete. Rejected lines go to ``out/rejects/service``.
    Applying the same batch twice gives the same registry.
    """
    table = os.path.join(out, "services")
    checked = validation.check_service_requests(spread(requests))
    first_line = _scalar(requests.agg(F.min("line_id")), 0)
    batch = batch or storage.next_version(spark, table)

    def write_registry(df: DataFrame) -> None:
        accepted = df.where("accepted").select("line_id", "received_at", "service_name", "team",
                                               "environment", "criticality")
        new = ingest.upsert_services(current, accepted, max_id(current), first_line)
        storage.write_version(new, table, batch)

    def write_rejects(df: DataFrame) -> None:
        (ingest.rejects(df).write.mode("overwrite")
         .parquet(os.path.join(out, "rejects", "service", f"batch={batch}")))

    storage.write_all(checked, [write_registry, write_rejects])
    return storage.read_latest(spark, table, schemas.SERVICES)


def refresh(spark: SparkSession, metrics: DataFrame, incidents: DataFrame, out: str,
            calculated_at: datetime | None = None,
            earlier: tuple[DataFrame | None, DataFrame | None] = (None, None)) -> DataFrame:
    """All-time health recompute: publish a snapshot and replace the summary table.

    Both hold the same rows, computed once and stamped with one ``calculated_at``. The snapshot
    under ``out/processed`` is written first; the summary, a new version of
    ``out/service_health_summary``, comes last and is seen only once complete. So a run that fails
    anywhere leaves the previous summary in place. ``earlier`` holds the sums of expired rows.
    """
    calc = calculated_at or utc_now()
    table = os.path.join(out, "service_health_summary")
    rows = health.health_from_partials(
        health.service_partials(metrics, incidents, *earlier)).withColumn(
        "calculated_at", ntz_literal(calc))
    with storage.persisted(rows) as kept:
        snapshot.export_snapshot(spark, kept.drop("calculated_at"),
                                 os.path.join(out, "processed"), calc)
        storage.write_version(kept, table, storage.next_version(spark, table))
    stored = storage.read_latest(spark, table, schemas.HEALTH_SUMMARY)
    return stored.orderBy("health_score", "service_name")


def curated_daily(spark: SparkSession, metrics: DataFrame, incidents: DataFrame,
                  out: str) -> DataFrame:
    """Write the per-service daily rollup to the curated zone, partitioned by day."""
    path = os.path.join(out, "curated", "service_daily_metrics")
    rollup = aggregates.daily_service_rollup(metrics, incidents)
    # A day holds at most one row per service, so hashing rows by day cannot skew; each day
    # becomes one file, written in parallel across the shuffle partitions.
    (rollup.repartition(_writers(spark), "day")
     .write.mode("overwrite").partitionBy("day").parquet(path))
    return spark.read.schema(rollup.schema).parquet(path).select(
        "service_name", "day", "samples", *aggregates.MEAN_COLUMNS, "total_requests",
        "incident_count")


def backfill_health(spark: SparkSession, metrics: DataFrame, incidents: DataFrame,
                    out: str) -> DataFrame:
    """For every event date D of the metrics, each service's all-time health as of D.

    Rows are first reduced to per-service daily partial sums. A grid of (service, D) for
    every metric date D on or after the service's first metric date is built from the numbers of
    the distinct dates, so dates without any metric cost nothing.
    Running sums over a window per service then give the cumulative state at each D; a
    service's window holds one row per active day, so hot services do not skew it. Each
    D is written as its own partition of ``out/health_daily``.
    """
    path = os.path.join(out, "health_daily")
    day = F.to_date("timestamp").alias("day")
    m = aggregates.metric_partials(metrics, "service_name", day)
    i = aggregates.incident_counts(incidents, "service_name", day)
    with storage.persisted(m.join(i, ["service_name", "day"], "full").fillna(0)) as daily:
        result = _health_by_date(daily)
        # A date holds at most one row per service: hashing by date cannot skew.
        (result.repartition(_writers(spark), "as_of_date").write.mode("overwrite")
         .partitionBy("as_of_date").parquet(path))
    return spark.read.schema(result.schema).parquet(path).select("as_of_date",
                                                                 *schemas.HEALTH_COLUMNS)


def _health_by_date(daily: DataFrame) -> DataFrame:
    """Health as of each date with metrics, from the daily partial sums of each service."""
    sampled = daily.where("metric_rows > 0")
    # One row for each date: few enough for one task, however many facts there are.
    dates = sampled.select("day").distinct().select(
        F.col("day").alias("as_of_date"), F.row_number().over(Window.orderBy("day")).alias("number"))
    first = (sampled.groupBy("service_name").agg(F.min("day").alias("as_of_date"))
             .join(dates, "as_of_date").withColumnRenamed("number", "first"))
    last = dates.agg(F.max("number")).first()[0] or 0
    grid = first.select("service_name", F.explode(F.sequence("first", F.lit(last)))
                        .alias("number")).join(dates, "number")
    partial_cols = aggregates.METRIC_PARTIALS + ["incident_count"]
    events = (daily.select("service_name", F.col("day").alias("as_of_date"), *partial_cols,
                           F.lit(0).alias("is_grid"))
              .unionByName(grid.select("service_name", "as_of_date",
                                       *[F.lit(0).cast("long").alias(c) for c in partial_cols],
                                       F.lit(1).alias("is_grid"))))
    w = (Window.partitionBy("service_name").orderBy("as_of_date", "is_grid")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cumulative = events.select("service_name", "as_of_date", "is_grid",
                               *[F.sum(c).over(w).alias(c) for c in partial_cols])
    return health.health_from_partials(cumulative.where("is_grid = 1"), ("as_of_date",))


# Saved state of the incremental refresh: one 'service' row per exact name with its partial
# sums, and one 'cuts' row with the greatest metric and incident ids folded in. Both live in
# the same version, so state and cuts are saved together.
HEALTH_STATE = (StructType()
                .add("row_kind", "string").add("service_name", "string")
                .add("metric_rows", "long").add("cpu_h", "long").add("memory_h", "long")
                .add("response_time_sum", "long").add("error_h", "long")
                .add("total_requests", "long").add("incident_count", "long")
                .add("metric_cut", "long").add("incident_cut", "long"))
_STATE_SUMS = aggregates.METRIC_PARTIALS + ["incident_count"]


def _save_health_state(spark: SparkSession, added: DataFrame, prev: DataFrame | None,
                       metric_cut: int, incident_cut: int, state_table: str) -> None:
    """Write the sums of ``prev`` and ``added`` with their cuts as the next version."""
    parts = added.select("service_name", *_STATE_SUMS)
    if prev is not None:
        parts = parts.unionByName(prev.where("row_kind = 'service'").select(
            "service_name", *_STATE_SUMS))
    merged = parts.groupBy("service_name").agg(*[F.sum(c).cast("long").alias(c)
                                                 for c in _STATE_SUMS])
    cuts_row = spark.createDataFrame([("cuts", metric_cut, incident_cut)],
                                     "row_kind string, metric_cut long, incident_cut long")
    state = (merged.withColumn("row_kind", F.lit("service"))
             .unionByName(cuts_row, allowMissingColumns=True)
             .select(*[f.name for f in HEALTH_STATE.fields]))
    storage.write_version(state, state_table, storage.next_version(spark, state_table))


def incremental_refresh(spark: SparkSession, metrics: DataFrame, incidents: DataFrame,
                        state_table: str, publish_table: str | None = None,
                        calculated_at: datetime | None = None) -> DataFrame:
    """Health from saved per-service partial sums merged with only the rows added since.

    Reads the newest saved state and its cuts, scans only rows with ``id`` above the cuts
    (the filter reaches the Parquet scan), folds their per-service partial sums into the
    state by exact name, saves state and new cuts as one new version, and returns the
    health rows of that state. Without a saved state it starts cold; with no new rows the
    saved state is rewritten unchanged. The result equals a full recompute because sums
    and counts are associative. With ``publish_table``, the health rows are also published
    there as a new summary version stamped with ``calculated_at``.
    """
    prev = storage.read_latest(spark, state_table, HEALTH_STATE)
    metric_cut = incident_cut = None
    if prev is not None:
        cuts = prev.where("row_kind = 'cuts'").select("metric_cut", "incident_cut").first()
        metric_cut, incident_cut = cuts["metric_cut"], cuts["incident_cut"]
    new_m = metrics if metric_cut is None else metrics.where(F.col("id") > metric_cut)
    new_i = incidents if incident_cut is None else incidents.where(F.col("id") > incident_cut)
    m = new_m.groupBy("service_name").agg(
        *aggregates.metric_partial_aggs(), F.lit(0).cast("long").alias("incident_count"),
        F.max("id").alias("metric_cut"))
    i = new_i.groupBy("service_name").agg(
        F.count(F.lit(1)).alias("incident_count"), F.max("id").alias("incident_cut"))
    with storage.persisted(m.unionByName(i, allowMissingColumns=True).fillna(
            0, _STATE_SUMS)) as added:
        tops = added.agg(F.max("metric_cut"), F.max("incident_cut")).first()
        new_metric_cut, new_incident_cut = (
            max(v for v in (before, top, -1) if v is not None)
            for before, top in zip((metric_cut, incident_cut), tops))
        _save_health_state(spark, added, prev, new_metric_cut, new_incident_cut, state_table)
    saved = storage.read_latest(spark, state_table, HEALTH_STATE)
    rows = health.health_from_partials(saved.where("row_kind = 'service'"))
    if publish_table is not None:
        stamped = rows.withColumn("calculated_at", ntz_literal(calculated_at or utc_now()))
        storage.write_version(stamped, publish_table, storage.next_version(spark, publish_table))
    return health.order_worst_first(rows)


# ---- Jobs over the tables under a root -------------------------------------------------


def ingest_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the whole metric request log against the stored metric table."""
    return ingest_requests(spark, read_table(spark, root, "metric_payloads"),
                           read_table(spark, root, "service_metrics"), "metric",
                           run_dir(spark, "ingest_metrics"), "request-log").stored


def ingest_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the whole incident request log against the stored incident table."""
    return ingest_requests(spark, read_table(spark, root, "incident_payloads"),
                           read_table(spark, root, "incidents"), "incident",
                           run_dir(spark, "ingest_incidents"), "request-log").stored


def register_services(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the whole registration log into the stored registry."""
    return register(spark, read_table(spark, root, "service_payloads"),
                    read_table(spark, root, "services"), run_dir(spark, "register_services"))


def refresh_health(spark: SparkSession, root: str,
                   calculated_at: datetime | None = None) -> DataFrame:
    return refresh(spark, read_table(spark, root, "service_metrics"),
                   read_table(spark, root, "incidents"), run_dir(spark, "refresh_health"),
                   calculated_at, expired_totals(spark, root))


def curated_daily_service_metrics(spark: SparkSession, root: str) -> DataFrame:
    return curated_daily(spark, read_table(spark, root, "service_metrics"),
                         read_table(spark, root, "incidents"),
                         run_dir(spark, "curated_daily_service_metrics"))


def health_backfill_daily(spark: SparkSession, root: str) -> DataFrame:
    return backfill_health(spark, read_table(spark, root, "service_metrics"),
                           read_table(spark, root, "incidents"),
                           run_dir(spark, "health_backfill_daily"))


def incremental_health_refresh(spark: SparkSession, root: str, metric_cut: int | None = None,
                               incident_cut: int | None = None) -> DataFrame:
    """Health from a saved state of the rows up to the cuts, and the rows with greater ids.

    The state is made first, in a fresh folder. Without cuts it holds the older half of the ids.
    """
    base = run_dir(spark, "incremental_health_refresh")
    state = os.path.join(base, "health_state")
    metrics, incidents = (read_table(spark, root, t) for t in ("service_metrics", "incidents"))
    metric_cut = max_id(metrics) // 2 if metric_cut is None else metric_cut
    incident_cut = max_id(incidents) // 2 if incident_cut is None else incident_cut
    incremental_refresh(spark, metrics.where(F.col("id") <= metric_cut),
                        incidents.where(F.col("id") <= incident_cut), state)
    return incremental_refresh(spark, metrics, incidents, state,
                               os.path.join(base, "service_health_summary"))


def ingest_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the metric request log and return the response per accepted line: status
    'created', the stored record (id and stored values) and its raw-zone object location."""
    res = ingest_requests(spark, read_table(spark, root, "metric_payloads"),
                          read_table(spark, root, "service_metrics"), "metric",
                          run_dir(spark, "ingest_receipts"), "request-log")
    return res.receipts


def incident_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the incident request log and return the response for each accepted line."""
    res = ingest_requests(spark, read_table(spark, root, "incident_payloads"),
                          read_table(spark, root, "incidents"), "incident",
                          run_dir(spark, "incident_receipts"), "request-log")
    return res.receipts.select("line_id", "status", "record.*", "location")


def ingest_and_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """One platform cycle: apply the three request logs under ``root``, then refresh health.

    New rows go to the tables under ``store``, created where missing; these may be ``root``'s own.
    By default a fresh folder takes them, ``root`` stays as it is, and both are read together.
    Running a log again stores nothing twice. Returns the refreshed summary with the registry.
    """
    store = store or run_dir(spark, "ingest_and_refresh")
    storage.init_tables(spark, store)

    def held(table: str) -> DataFrame:
        rows = read_table(spark, store, table)
        return rows if store == root else read_table(spark, root, table).unionByName(rows)

    known = storage.read_latest(spark, os.path.join(store, "services"), schemas.SERVICES)
    services = register(spark, read_table(spark, root, "service_payloads"),
                        read_table(spark, root, "services") if known is None else known, store)
    for kind, log, table in (("metric", "metric_payloads", "service_metrics"),
                             ("incident", "incident_payloads", "incidents")):
        ingest_requests(spark, read_table(spark, root, log), held(table), kind, store)
    summary = refresh(spark, held("service_metrics"), held("incidents"), store,
                      earlier=expired_totals(spark, root))
    return health.health_with_registry(summary, services)
