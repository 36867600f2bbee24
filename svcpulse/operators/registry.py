"""Registry views: who is registered, who reports, and names that split one identity."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.sql.types import StringType

from svcpulse.functions.clock import utc_micros
from svcpulse.operators.aggregates import incident_counts
from svcpulse.operators.timelines import greatest_so_far


def list_services(services: DataFrame) -> DataFrame:
    """The whole registry, ordered by name."""
    return services.select("id", "service_name", "team", "environment", "criticality",
                           "created_at").orderBy("service_name", "id")


def _fact_names(metrics: DataFrame) -> DataFrame:
    """Distinct metric service names; aggregated first so anti joins see no fact rows."""
    return metrics.select("service_name").distinct()


def unregistered_services(metrics: DataFrame, incidents: DataFrame,
                          services: DataFrame) -> DataFrame:
    """Names in the facts with no exact registry match, with volumes and time range."""
    m = metrics.groupBy("service_name").agg(
        F.count(F.lit(1)).alias("metric_rows"), F.min("timestamp").alias("m_first"),
        F.max("timestamp").alias("m_last"))
    i = incidents.groupBy("service_name").agg(
        F.count(F.lit(1)).alias("incident_rows"), F.min("timestamp").alias("i_first"),
        F.max("timestamp").alias("i_last"))
    both = m.join(i, "service_name", "full")
    unreg = both.join(services.select("service_name"), "service_name", "left_anti")
    return unreg.select(
        "service_name",
        F.coalesce("metric_rows", F.lit(0)).alias("metric_rows"),
        F.coalesce("incident_rows", F.lit(0)).alias("incident_rows"),
        F.least("m_first", "i_first").alias("first_seen"),
        F.greatest("m_last", "i_last").alias("last_seen"))


def incident_only_services(metrics: DataFrame, incidents: DataFrame) -> DataFrame:
    """Services with incidents but no metric rows, which the health summary leaves out."""
    i = incidents.groupBy("service_name").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.count(F.when(~F.col("resolved"), 1)).alias("unresolved_count"),
        F.min("timestamp").alias("first_incident_at"),
        F.max("timestamp").alias("last_incident_at"))
    return i.join(_fact_names(metrics), "service_name", "left_anti")


def services_without_metrics(services: DataFrame, metrics: DataFrame,
                             incidents: DataFrame) -> DataFrame:
    """Registered services that never reported a metric sample, with their incident count."""
    s = services.join(_fact_names(metrics), "service_name", "left_anti")
    j = s.join(incident_counts(incidents, "service_name"), "service_name", "left")
    return j.select("id", "service_name", "team", "environment", "criticality", "created_at",
                    F.coalesce("incident_count", F.lit(0)).cast("long").alias("incident_count"))


def _normal_name(name: Column) -> Column:
    """Unicode NFC, then trimmed, then full case folding.

    The function is defined in here so that it travels with the query: workers need not have this
    package installed.
    """
    @F.pandas_udf(StringType())
    def normal(names: pd.Series) -> pd.Series:
        return names.map(lambda n: None if n is None else
                         unicodedata.normalize("NFC", n).strip().casefold())

    return normal(name)


def near_duplicate_service_names(services: DataFrame, metrics: DataFrame,
                                 incidents: DataFrame) -> DataFrame:
    """Normal forms shared by two or more exact names across registry and facts.

    Each table is first reduced to one row per exact name, so the Python normalisation runs
    once per distinct name (Arrow batches), never per fact row.
    """
    reg = services.groupBy("service_name").agg(F.lit(1).alias("registered"))
    m = metrics.groupBy("service_name").agg(F.count(F.lit(1)).alias("metric_rows"))
    i = incidents.groupBy("service_name").agg(F.count(F.lit(1)).alias("incident_rows"))
    names = (reg.join(m, "service_name", "full").join(i, "service_name", "full")
             .select("service_name",
                     F.coalesce("registered", F.lit(0)).alias("registered"),
                     F.coalesce("metric_rows", F.lit(0)).alias("metric_rows"),
                     F.coalesce("incident_rows", F.lit(0)).alias("incident_rows"))
             .withColumn("normal_name", _normal_name(F.col("service_name"))))
    g = names.groupBy("normal_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list("service_name")).alias("names"),
        F.sum("registered").cast("long").alias("registered"),
        F.sum("metric_rows").cast("long").alias("metric_rows"),
        F.sum("incident_rows").cast("long").alias("incident_rows"))
    return g.where(F.col("n") >= 2).drop("n")


def registry_changes(current: DataFrame, accepted: DataFrame,
                     lines_per_part: int = 1_000_000) -> DataFrame:
    """Attributes that accepted registration lines changed, with their old and new values.

    A line is compared with the service's line before it, or with its registry row; the first line
    of an unknown service changes nothing. Lines are compared within parts of the log, and a
    part's first line with the end of the part before, so one busy service is many tasks' work.
    """
    names = ["team", "environment", "criticality"]
    held = current.withColumn("line_id", F.lit(-1).cast("long"))
    rows = held.unionByName(accepted, allowMissingColumns=True).select(
        "line_id", "received_at", "service_name", F.struct(*names).alias("new"),
        F.expr(f"line_id div {lines_per_part}").alias("part"))
    ends = rows.groupBy("service_name", "part").agg(F.max_by("new", "line_id").alias("end"))
    earlier = ends.select("service_name", "part", F.lag("end").over(
        Window.partitionBy("service_name").orderBy("part")).alias("earlier"))
    before = F.lag("new").over(Window.partitionBy("service_name", "part").orderBy("line_id"))
    known = (rows.withColumn("before", before).join(earlier, ["service_name", "part"])
             .withColumn("old", F.coalesce("before", "earlier"))
             .where("line_id >= 0 and old is not null"))
    changes = known.select("line_id", "received_at", "service_name", F.inline(F.array(*[
        F.struct(F.lit(n).alias("attribute"), F.col(f"old.{n}").alias("old_value"),
                 F.col(f"new.{n}").alias("new_value")) for n in names])))
    return changes.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def incident_owners(incidents: DataFrame, current: DataFrame, accepted: DataFrame) -> DataFrame:
    """Team, environment and criticality that a service had when each incident happened.

    In force is the latest registration line received by then, or else the registry row, if it
    existed. ``changed_since`` tells whether the registry says something else today. Everything is
    null for a service that was unknown then.
    """
    names = ["team", "environment", "criticality"]

    def entries(rows: DataFrame, line, since: str) -> DataFrame:
        return rows.select("service_name", utc_micros(since).alias("at"),
                           F.struct(line.alias("line_id"), *names).alias("entry"))

    known = entries(current, F.lit(-1).cast("long"), "created_at").unionByName(
        entries(accepted, F.col("line_id"), "received_at"))
    happened = incidents.select("id", "service_name", "timestamp", utc_micros("timestamp").alias("at"),
                                F.lit(True).alias("incident"))
    dated = greatest_so_far(happened.unionByName(known, allowMissingColumns=True), "entry")
    today = known.groupBy("service_name").agg(F.max("entry").alias("today"))
    now, then = (F.struct(*[F.col(f"{entry}.{n}") for n in names]) for entry in ("today", "so_far"))
    return dated.where("incident").join(today, "service_name", "left").select(
        "id", "service_name", "timestamp", *[F.col(f"so_far.{n}").alias(n) for n in names],
        F.when(F.col("so_far.line_id") >= 0, F.col("so_far.line_id")).alias("line_id"),
        F.when(F.col("so_far").isNotNull(), ~now.eqNullSafe(then)).alias("changed_since"))
