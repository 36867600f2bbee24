"""What daily ingest runs did: a report of each run, and the health changes each one brought.

A backlog of several days is ingested as one batch, and split into its days afterwards by the time
each line was received. So many days cost one pass over the request logs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from svcpulse import schemas
from svcpulse.operators import aggregates, health
from svcpulse.plans import pipelines
from svcpulse.session import run_dir
from svcpulse.sources.tables import read_table


def _run_date(time: str = "received_at") -> Column:
    return F.to_date(time).alias("run_date")


def _per_run(rows: DataFrame, name: str, time: str = "received_at") -> DataFrame:
    return rows.groupBy(_run_date(time)).agg(F.count("*").alias(name))


def _report(endpoint: str, counts: list[DataFrame], held: int) -> DataFrame:
    """Join counts by day, and carry the table's size from run to run."""
    joined = counts[0]
    for more in counts[1:]:
        joined = joined.join(more, "run_date", "full")
    so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    return joined.fillna(0).select(
        F.lit(endpoint).alias("endpoint"), "run_date",
        (F.col("accepted") + F.col("rejected")).alias("lines"), "accepted", "rejected", "added",
        (F.lit(held) + F.sum("added").over(so_far)).alias("table_rows"), "archived")


def ingest_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the three request logs and report, per endpoint and day, what was received, accepted,
    rejected and archived, and how the stored table grew.

    The counts come from what the runs wrote, not from another look at the requests. The report is
    kept beside the stored tables, as ``ingest_runs``.
    """
    store = run_dir(spark, "ingest_run_report")
    reports = []
    for name, (kind, table, _, _) in pipelines.INGEST_KINDS.items():
        current = read_table(spark, root, table)
        done = pipelines.ingest_requests(spark, read_table(spark, root, f"{name}_payloads"), current,
                                         name, store, "request-log")
        stored = spark.read.schema(schemas.stored_facts(table)).parquet(done.facts_path)
        envelopes = spark.read.schema("line_id long, ingest_date date").json(done.raw_path)
        reports.append(_report(kind, [
            _per_run(stored, "accepted"), _per_run(stored, "added"),
            _per_run(spark.read.schema(schemas.REQUEST_LOG).parquet(done.rejects_path), "rejected"),
            _per_run(envelopes, "archived", "ingest_date")], current.count()))
    registry, log = (read_table(spark, root, t) for t in ("services", "service_payloads"))
    grown = pipelines.register(spark, log, registry, store)
    rejects = spark.read.schema(schemas.REQUEST_LOG).option("recursiveFileLookup", "true").parquet(
        os.path.join(store, "rejects", "service"))
    lines = _per_run(log, "lines").join(_per_run(rejects, "rejected"), "run_date", "left").fillna(0)
    new = grown.join(registry.select("service_name"), "service_name", "left_anti")
    reports.append(_report("services", [
        lines.select("run_date", (F.col("lines") - F.col("rejected")).alias("accepted"), "rejected",
                     F.lit(0).cast("long").alias("archived")),
        _per_run(new, "added", "created_at")], registry.count()))
    path = os.path.join(store, "ingest_runs")
    reports[0].unionByName(reports[1]).unionByName(reports[2]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def health_changes(before: DataFrame, added: DataFrame) -> DataFrame:
    """Health rows that a run made new or different, with the score before the run.

    ``before`` has the partial sums of each service, and ``added`` those of each service and
    ``run_date``. Only services with new facts can change, so the others are never looked at.
    """
    sums = aggregates.METRIC_PARTIALS + ["incident_count"]
    touched = before.join(added.select("service_name").distinct(), "service_name", "left_semi")
    rows = touched.withColumn("run_date", F.lit(None).cast("date")).unionByName(added).fillna(0, sums)
    # A service has one row for each run that touched it.
    runs = Window.partitionBy("service_name").orderBy("run_date")
    so_far = runs.rowsBetween(Window.unboundedPreceding, 0)
    totals = rows.select("service_name", "run_date", *[F.sum(c).over(so_far).alias(c) for c in sums])
    states = health.health_from_partials(totals, ("run_date",))
    shown = F.struct(*schemas.HEALTH_COLUMNS)
    return (states.withColumn("previous", F.lag(shown).over(runs))
            .where(F.col("run_date").isNotNull() & ~F.col("previous").eqNullSafe(shown))
            .select("run_date", *schemas.HEALTH_COLUMNS,
                    F.col("previous.health_score").alias("previous_score")))


def publish_health_changes(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the metric and incident logs and publish, for each day, the services whose health it
    changed.

    Each day is a folder of its own in ``health_changes``; days published before stay as they are,
    and applying the days in order to the first state gives the current one.
    """
    store = run_dir(spark, "publish_health_changes")
    stored = {}
    for name, (kind, table, _, _) in pipelines.INGEST_KINDS.items():
        done = pipelines.ingest_requests(
            spark, read_table(spark, root, f"{name}_payloads"), read_table(spark, root, table), name,
            store, "request-log")
        stored[kind] = spark.read.schema(schemas.stored_facts(table)).parquet(done.facts_path)

    def partials(metrics: DataFrame, incidents: DataFrame, *keys) -> DataFrame:
        names = ["service_name", *(["run_date"] if keys else [])]
        return aggregates.metric_partials(metrics, "service_name", *keys).join(
            aggregates.incident_counts(incidents, "service_name", *keys), names, "full")

    before = partials(read_table(spark, root, "service_metrics"), read_table(spark, root, "incidents"))
    changes = health_changes(before, partials(stored["metrics"], stored["incidents"], _run_date()))
    path = os.path.join(store, "health_changes")
    changes.repartition("run_date").write.partitionBy("run_date").parquet(path)
    return spark.read.schema(changes.schema).parquet(path).select(changes.columns)
