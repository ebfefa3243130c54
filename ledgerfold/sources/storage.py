"""Warehouse storage: Parquet tables under one shared root.

The root is ``spark.ledgerfold.warehouse.dir`` when set, otherwise a folder
inside the session's checkpoint directory, which on a cluster is shared
storage every executor can reach. Tables are written whole and read back, so
a written table also cuts the lineage of the plan that produced it.
"""

from __future__ import annotations

import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("ledgerfold")

WAREHOUSE_CONF = "spark.ledgerfold.warehouse.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    found = spark.sparkContext.getCheckpointDir()
    return found or spark.conf.get("spark.checkpoint.dir", None) or None


def storage_root(spark: SparkSession) -> str:
    """Shared folder that holds the warehouse tables, marts and quarantines."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    shared = checkpoint_dir(spark)
    if not shared:
        raise RuntimeError(
            f"No storage location: set {WAREHOUSE_CONF} or spark.checkpoint.dir to a shared folder."
        )
    return f"{shared.rstrip('/')}/ledgerfold"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def fresh_folder(root: str, prefix: str) -> str:
    """A new, unused folder under ``root`` for one run's state."""
    return table_path(root, f"{prefix}-{uuid.uuid4().hex[:12]}")


def write_table(
    df: DataFrame,
    path: str,
    *,
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
    slices: int = 1,
    mode: str = "overwrite",
) -> DataFrame:
    """Write ``df`` as Parquet and return the stored table.

    ``sort_by`` clusters rows inside each file so that row-group statistics
    let later scans skip data; ``partition_by`` lays out one folder per value, which ``slices``
    tasks fill.
    """
    out = df
    order = [*(partition_by or []), *(sort_by or [])]
    if partition_by:
        # Ranges would need a sample first, which computes ``df`` twice.
        slice_of_row = F.pmod(F.xxhash64(*(sort_by or df.columns)), F.lit(slices))
        out = out.repartition(*partition_by, slice_of_row)
    if order:
        out = out.sortWithinPartitions(*order)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The declared schema also reads a table without rows, which has no files when partitioned.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths``: it changes when one is added, removed or rewritten."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    seen = []
    for path in paths:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(conf).listFiles(folder, True)
        while files.hasNext():
            file = files.next()
            seen.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()


def write_report(df: DataFrame, path: str, what: str) -> DataFrame:
    """Store a report of rejected or suspicious rows and raise an alert when it is not empty."""
    stored = write_table(df, path)
    n = stored.count()
    if n:
        log.warning("%s: %d row(s) reported in %s", what, n, path)
    return stored
