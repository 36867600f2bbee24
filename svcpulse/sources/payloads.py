"""Request lines from JSON Lines files, in batch or as a stream.

Each line of a file is one request body. ``received_at`` is the file's modification time, the time
the batch of requests was received, and ``sender`` is the file path. ``line_id`` numbers the lines
by file time, file path and place in the file. The result has the request-log schema, so every
validator and job applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svcpulse.operators.numbering import numbered


def _as_requests(lines: DataFrame) -> DataFrame:
    """Request lines without ids, with the place in the file that their split begins at."""
    meta = F.col("_metadata")
    return lines.select(
        meta["file_modification_time"].cast("timestamp_ntz").alias("received_at"),
        meta["file_path"].alias("sender"), meta["file_block_start"].alias("split_start"),
        F.col("value").alias("body"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Give lines of request files their ``line_id``, from 1."""
    return numbered(lines, "line_id", "received_at", "sender", "split_start").drop("split_start")


def read_request_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines request files under ``path`` (nested folders included) as request lines."""
    return number_lines(_as_requests(spark.read.option("recursiveFileLookup", "true").text(path)))


def stream_request_lines(spark: SparkSession, path: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """New JSON Lines request files under ``path`` as a stream of request lines.

    Streams cannot number rows, so ingest numbers each micro-batch by :func:`number_lines`.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _as_requests(reader.text(path))
