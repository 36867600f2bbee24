"""Continuous ingest and registry upsert from request logs read as streams.

Each micro-batch runs the batch job over its lines inside ``foreachBatch``. Outputs are
folders named by the stream and the batch id, and written with overwrite, so a micro-batch
replayed after a failure replaces its own output and never adds to it, while repeated bodies on
different lines are still stored separately. Each micro-batch reserves its row ids from the sequence that
batch ingest and recovery use too, so all of them may write to one folder.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from svcpulse import schemas
from svcpulse.plans import pipelines
from svcpulse.sources import storage
from svcpulse.sources.facts import read_facts
from svcpulse.sources.ids import reserve
from svcpulse.sources.payloads import number_lines
from svcpulse.sources.tables import spread, table_path
from svcpulse.streaming.summaries import DEFAULT_TRIGGER


def stream_name(spark: SparkSession, checkpoint: str) -> str:
    """The id that a stream keeps in its checkpoint, across restarts."""
    return json.loads(storage.read_text(spark, os.path.join(checkpoint, "metadata")))["id"]


def start_ingest_stream(spark: SparkSession, requests: DataFrame, current: DataFrame,
                        kind: str, out: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Validate, store, archive and quarantine request lines continuously.

    Writes the same folders as :func:`pipelines.ingest_batch`, one for each micro-batch. ``current``
    is the stored table; new ids lie above those it holds when the stream starts. Lines read from
    request files get their row ids as line ids.
    """
    started = {}

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        if not started:
            started.update(name=stream_name(spark, checkpoint), above=pipelines.max_id(current))
        name = f"{started['name']}-{storage.version_name(batch_id)}"
        from_files = "line_id" not in batch.columns
        if from_files:
            batch = number_lines(batch)
        first, last = batch.agg(F.min("line_id"), F.max("line_id")).first()
        after_id = reserve(spark, out, pipelines.INGEST_KINDS[kind][1], name, last - first + 1,
                           started["above"])
        if from_files:
            batch = batch.withColumn("line_id", F.col("line_id") + after_id)
            first += after_id
        pipelines.ingest_batch(spark, spread(batch), kind, out, after_id, first, name)

    return (requests.writeStream.foreachBatch(per_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def stored_rows(spark: SparkSession, out: str, kind: str) -> DataFrame:
    """Every row that ingest has stored so far, with the line it came from."""
    _, table, _, columns = pipelines.INGEST_KINDS[kind]
    path, schema = table_path(out, table), schemas.stored_facts(table)
    rows = (read_facts(spark, path, schema) if storage.exists(spark, path)
            else spark.createDataFrame([], schema))
    return rows.where("line_id is not null").select("line_id", "id", *columns)


def start_register_stream(spark: SparkSession, requests: DataFrame, initial: DataFrame,
                          out: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Upsert registrations continuously, publishing a whole registry per micro-batch.

    Each micro-batch starts from the newest registry published before it (``initial`` for the
    first) and publishes version ``<batch id>``. A replayed micro-batch so never reads what it
    overwrites, and gives the same registry again; later micro-batches win for
    attributes because they publish later versions.
    """
    table = os.path.join(out, "services")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        current = storage.read_latest(spark, table, schemas.SERVICES,
                                      below=storage.version_name(batch_id))
        if current is None:
            current = initial
        if batch.isEmpty():
            storage.write_version(current, table, storage.version_name(batch_id))
            return
        pipelines.register(spark, batch, current, out, storage.version_name(batch_id))

    return (requests.writeStream.foreachBatch(per_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())
