"""Writers and readers for versioned snapshot tables and append-only outputs.

Parquet has no MERGE or DELETE, and overwriting a path that is being read destroys it, so
a replaced table (the registry, the health summary, saved state) is a folder of versions:
each run writes ``<table>/version=<v>/`` and readers take the greatest version whose
``_SUCCESS`` marker exists. A failed or half-written run leaves no marker, so readers keep
seeing the previous version. One writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and the path itself."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def create_whole(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file that others see whole or not at all; False if it exists already."""
    fs, target = _fs(spark, path)
    target = fs.makeQualified(target)
    jvm = spark.sparkContext._jvm
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_draft-{uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text, "utf-8"))
    out.close()
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(
        getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        files.rename(draft, target, no_options)
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if fs.exists(target):
            return False
        raise error
    return True


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is no such file."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    opened = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(opened, "UTF-8")
    finally:
        opened.close()


def _entry(log: str, number: int) -> str:
    return f"{log.rstrip('/')}/{number:012d}"


def add_entry(spark: SparkSession, log: str, number: int, text: str) -> bool:
    """Add an entry to a log of small files numbered from 0; False if the number is taken."""
    return create_whole(spark, _entry(log, number), text)


def last_entry(spark: SparkSession, log: str) -> tuple[int, str | None]:
    """Number and text of the newest entry of a log, or (-1, None) while it has none.

    Numbers have no gaps, so doubling and halving steps find it without listing the folder.
    """
    last, step = -1, 1
    while exists(spark, _entry(log, last + step)):
        last, step = last + step, 2 * step
    while step > 1:
        step //= 2
        if exists(spark, _entry(log, last + step)):
            last += step
    return last, read_text(spark, _entry(log, last)) if last >= 0 else None


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths that match a glob pattern, in order of name."""
    fs, p = _fs(spark, pattern)
    return sorted(found.getPath().toString() for found in fs.globStatus(p) or ())


def committed_versions(spark: SparkSession, table: str) -> list[str]:
    """Version names of ``table`` that finished writing, in increasing order."""
    fs, p = _fs(spark, table)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(name[len(VERSION_PREFIX):])
    return sorted(out)


def version_name(n: int) -> str:
    """Zero-padded so that text order is numeric order."""
    return f"{n:012d}"


def latest_version(spark: SparkSession, table: str, below: str | None = None) -> str | None:
    """The newest finished version, or the newest before ``below``.

    Names are listed once and looked into from the newest on, so old versions cost no calls.
    """
    fs, p = _fs(spark, table)
    if not fs.exists(p):
        return None
    names = sorted((st.getPath().getName() for st in fs.listStatus(p)), reverse=True)
    for name in names:
        version = name.removeprefix(VERSION_PREFIX)
        if version != name and (below is None or version < below) and exists(
                spark, f"{version_path(table, version)}/_SUCCESS"):
            return version
    return None


def version_path(table: str, version: str) -> str:
    return f"{table.rstrip('/')}/{VERSION_PREFIX}{version}"


def write_version(df: DataFrame, table: str, version: str, *partition_by: str) -> str:
    """Write ``df`` as one version of ``table`` (overwriting a half-written same version)."""
    path = version_path(table, version)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_latest(spark: SparkSession, table: str, schema: StructType,
                below: str | None = None) -> DataFrame | None:
    """The newest committed version of ``table`` (before ``below``), or None without one."""
    v = latest_version(spark, table, below)
    if v is None:
        return None
    return spark.read.schema(schema).parquet(version_path(table, v))


def next_version(spark: SparkSession, table: str) -> str:
    v = latest_version(spark, table)
    return version_name(0 if v is None else int(v) + 1)


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` for several writes of the same rows, spilling to disk as needed.

    Lost blocks are recomputed from lineage, which is deterministic here.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()


def write_all(df: DataFrame, writers: list[Callable[[DataFrame], None]]) -> None:
    """Run several writers over the same rows, computing them once."""
    with persisted(df) as kept:
        for write in writers:
            write(kept)


def init_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Create the stored tables and zone folders under ``root`` if they do not exist.

    Idempotent: an existing table or folder is left as it is. Returns the paths by name.
    """
    from svcpulse import schemas

    paths = {}
    for name in ["services", "service_metrics", "incidents"]:
        path = f"{root.rstrip('/')}/{name}.parquet"
        spark.createDataFrame([], schemas.TABLES[name]).write.mode("ignore").parquet(path)
        paths[name] = path
    summary = f"{root.rstrip('/')}/service_health_summary"
    if latest_version(spark, summary) is None:
        write_version(spark.createDataFrame([], schemas.HEALTH_SUMMARY), summary,
                      version_name(0))
    paths["service_health_summary"] = summary
    for zone in ["raw", "processed", "curated"]:
        path = f"{root.rstrip('/')}/{zone}"
        fs, p = _fs(spark, path)
        fs.mkdirs(p)
        paths[zone] = path
    return paths


def list_zone_objects(spark: SparkSession, zone_root: str, dataset: str | None = None,
                      limit: int | None = None, documents: bool = False) -> DataFrame:
    """Inventory of the files stored under a zone (optionally one dataset's folder).

    Columns: ``object_key`` (path relative to the zone root), ``size_bytes`` and
    ``last_modified``. File contents are not read. With ``documents``, the part files of a
    document written as ordered parts (see ``operators.snapshot``) count as one object
    under the document's key, with their total size. With ``limit``, the first objects by
    key, as a spot check.
    """
    from pyspark.sql import functions as F

    base = zone_root.rstrip("/")
    path = f"{base}/{dataset}" if dataset else base
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select("path", "length", "modificationTime"))
    prefix = _fs(spark, base)[1].toUri().getPath().rstrip("/") + "/"
    out = files.select(
        F.substring_index(F.col("path"), prefix, -1).alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("last_modified"))
    out = out.where(~F.col("object_key").rlike(r"(^|/)[._]"))
    if documents:
        out = (out.withColumn("object_key",
                              F.regexp_replace("object_key", r"/part-[^/]*$", ""))
               .groupBy("object_key")
               .agg(F.sum("size_bytes").alias("size_bytes"),
                    F.max("last_modified").alias("last_modified")))
    out = out.orderBy("object_key")
    return out.limit(limit) if limit else out
