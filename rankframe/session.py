"""Session helpers: table loading and the shared scratch folder."""

from __future__ import annotations

import atexit
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# Tables of text lines whose parsing is the heavy per-row work.
TEXT_TABLES = ("judged_lines", "candidate_lines", "ranking_lines")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``.

    Text-line tables are spread over the cores (see :func:`spread`).
    """
    df = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    return spread(df) if name in TEXT_TABLES else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan over the session's cores when it has fewer splits.

    A table stored as one file with one row group scans as a single task,
    which would leave every per-row step (parsing, validation, scaling) on one
    core. Large inputs already have more splits than cores and pass through
    unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores)
    return df


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach; jobs put
    their intermediate tables, stream checkpoints and training state under it,
    and a session without it is refused. Only a session whose executors run in
    the driver's own process gets a folder under the system temporary folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not conf_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        conf_dir = tempfile.mkdtemp(prefix="rankframe-")
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir() or conf_dir


# Scratch folders that this process has named and not yet removed, with their sessions.
_written: dict[str, SparkSession] = {}


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/rankframe/{name}-{uuid.uuid4().hex[:12]}"
    _written[path] = spark
    return path


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names in the folder ``path``; none when it does not exist. Any other failure is raised."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(conf)
    return [x.getPath().getName() for x in system.listStatus(folder)] if system.exists(folder) else []


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size layouts."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def materialize(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Jobs that pass over the same derived rows several times (fit a scale,
    then score, then rank) read the written table instead of recomputing its
    plan; the write also cuts the lineage, so a lost executor re-reads the
    table rather than recomputing it. ``compression`` names a Parquet codec other than the session's.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.scratch = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that :func:`materialize` returned, once nothing will read them again."""
    for table in tables:
        _remove(table.scratch)


def _remove(path: str) -> None:
    spark = _written.pop(path, None)
    if spark is not None:
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(conf).delete(folder, True)


@atexit.register
def _remove_all() -> None:
    """At the end of the process, remove the intermediate tables that results may have read until now."""
    for path in list(_written):
        try:
            _remove(path)
        except Exception:  # the session may have ended before
            _written.clear()
