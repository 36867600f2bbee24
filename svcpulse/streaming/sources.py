"""Tables read as file streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from svcpulse import schemas
from svcpulse.sources import storage
from svcpulse.sources.tables import table_path


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` as a stream with the table's declared schema.

    New files added to a table folder arrive as new micro-batches. A table stored as a
    single file is matched through a one-file glob, since a file stream source needs a
    folder as its base path.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        reader = reader.option("recursiveFileLookup", "true")
    else:
        reader = reader.option("basePath", os.path.dirname(path))
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = storage._fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
