"""Ingest building blocks: row ids, raw-zone envelopes, receipts and the registry upsert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svcpulse.functions import zone_keys
from svcpulse.operators.validation import INCIDENT_FIELDS, METRIC_FIELDS

# Percentages are archived as accepted, before storage rounding.
_RAW_PERCENT = {"cpu_usage": "raw_cpu_usage", "memory_usage": "raw_memory_usage",
                "error_rate": "raw_error_rate"}


def assign_ids(accepted: DataFrame, after_id: int, first_line: int,
               order_col: str = "line_id") -> DataFrame:
    """Give rows ids above ``after_id`` that increase with ``order_col``.

    ``order_col`` is unique, so ``after_id + order_col - first_line + 1`` is unique and
    increasing; rejected lines leave gaps. No window or single-partition step is needed.
    """
    return accepted.withColumn(
        "id", (F.lit(after_id) + F.col(order_col) - F.lit(first_line) + 1).cast("long"))


def envelope_key(event_type: str, batch: str) -> Column:
    """Object key of a line's envelope, equal on every replay of its batch."""
    return zone_keys.object_key(event_type, F.col("received_at"), zone_keys.stable_uuid(
        F.lit(event_type), F.lit(batch), F.col("line_id")))


def raw_envelopes(checked: DataFrame, event_type: str, batch: str) -> DataFrame:
    """One envelope per accepted line, keyed by ingest (receipt) time.

    Columns: ``line_id``, ``object_key``, ``ingest_date``, and the envelope fields
    ``event_type``, ``ingested_at`` (ISO text, +00:00) and ``payload`` (accepted fields with
    coerced types, percentages before rounding, timestamp as ISO text; unknown fields are
    dropped).
    """
    fields = METRIC_FIELDS if event_type == "metrics" else INCIDENT_FIELDS
    payload = []
    for f in fields:
        if f == "timestamp":
            payload.append(zone_keys.iso_utc_text(F.col(f)).alias(f))
        elif f in _RAW_PERCENT and event_type == "metrics":
            payload.append(F.col(_RAW_PERCENT[f]).alias(f))
        else:
            payload.append(F.col(f))
    ts = F.col("received_at")
    return checked.where("accepted").select(
        "line_id", envelope_key(event_type, batch).alias("object_key"), F.to_date(ts).alias("ingest_date"),
        F.lit(event_type).alias("event_type"), zone_keys.iso_utc_text(ts).alias("ingested_at"),
        F.struct(*payload).alias("payload"))


def receipts(stored: DataFrame, columns: list[str], event_type: str, batch: str,
             archive: str) -> DataFrame:
    """Per stored row: status 'created', the stored record and where its envelope is archived.

    A location is the folder of the batch's envelopes of that day, '#', and the envelope's key.
    """
    day = F.to_date("received_at").cast("string")
    return stored.select(
        "line_id", F.lit("created").alias("status"), F.struct("id", *columns).alias("record"),
        F.concat(F.lit(f"{archive}/ingest_date="), day, F.lit("#"),
                 envelope_key(event_type, batch)).alias("location"))


def rejects(checked: DataFrame) -> DataFrame:
    """Rejected lines with their body and reasons (quarantine)."""
    return checked.where(~F.col("accepted")).select("line_id", "received_at", "sender", "body",
                                                    "errors")


def upsert_services(current: DataFrame, accepted: DataFrame, after_id: int,
                    first_line: int) -> DataFrame:
    """The registry after applying accepted registration lines, keyed by exact name.

    Per name, attributes come from the accepted line with the greatest ``line_id``; existing
    rows keep ``id`` and ``created_at``; new names get an id above ``after_id`` (from their
    first line) and ``created_at`` = receipt time of their first line. The lines are
    reduced to one row per name first (map-side partial aggregation absorbs hot names), so
    the full outer join sees at most one row per name on each side.
    """
    latest = accepted.groupBy("service_name").agg(
        F.max_by(F.struct("team", "environment", "criticality"), "line_id").alias("attrs"),
        F.min_by("received_at", "line_id").alias("first_received_at"),
        F.min("line_id").alias("first_line_id"))
    j = current.join(latest, "service_name", "full")
    new_id = (F.lit(after_id) + F.col("first_line_id") - F.lit(first_line) + 1).cast("long")

    def attr(name: str) -> Column:
        return F.coalesce(F.col(f"attrs.{name}"), F.col(name)).alias(name)

    return j.select(
        F.coalesce(F.col("id"), new_id).alias("id"), "service_name",
        attr("team"), attr("environment"), attr("criticality"),
        F.coalesce(F.col("created_at"), F.col("first_received_at")).alias("created_at"))
