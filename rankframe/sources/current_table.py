"""A stored table of current judgments, kept up to date by merging batches.

The table is a folder of numbered parts: ``base-N`` holds the whole table as of N, ``changes-N`` the
latest valid judgments of one batch. A merge writes its batch only. Reading takes the newest base and the
changes after it, and keeps the latest row per (qid, doc_id) -- later ``judged_at``, ties to the larger
``judgment_id``. After a number of merges a new base is written, so reads stay short.

A part counts once Spark has marked it complete, so a merge that stops half-way changes nothing, and
merging the same batch again gives the same table. Parts before the newest base are not read any more;
they stay until the storage's own retention removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankframe import FEATURE_WIDTH
from rankframe.session import child_names
from rankframe.sources.judgments import (CURRENT_COLUMNS, CURRENT_SCHEMA, latest_per_document,
                                         valid_judgments)

# Changes that are read beside the base before a new base is written.
MAX_CHANGES = 20


def _number(name: str) -> int:
    return int(name.rpartition("-")[2])


def _parts(spark: SparkSession, path: str) -> list[str]:
    """The parts that make up the table now, the base first."""
    names = sorted((n for n in child_names(spark, path) if n.startswith(("base-", "changes-"))), key=_number)
    names = [n for n in names if "_SUCCESS" in child_names(spark, f"{path}/{n}")]
    bases = [n for n in names if n.startswith("base-")]
    since = _number(bases[-1]) if bases else 0
    return bases[-1:] + [n for n in names if n.startswith("changes-") and _number(n) > since]


def _write(spark: SparkSession, path: str, kind: str, rows: DataFrame) -> None:
    """Write the next part; its number follows all there are, complete or not."""
    numbers = [_number(n) for n in child_names(spark, path) if n.startswith(("base-", "changes-"))]
    (rows.select(*CURRENT_COLUMNS).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
     .parquet(f"{path}/{kind}-{max(numbers, default=0) + 1:09d}"))


def write_current(current: DataFrame, path: str) -> None:
    """Create (or replace) the stored table from current judgments."""
    _write(current.sparkSession, path, "base", current)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current judgments; none when nothing has been stored at ``path``."""
    parts = _parts(spark, path)
    if not parts:
        return spark.createDataFrame([], CURRENT_SCHEMA).select(*CURRENT_COLUMNS)
    rows = spark.read.schema(CURRENT_SCHEMA).parquet(*(f"{path}/{n}" for n in parts)).select(*CURRENT_COLUMNS)
    return rows if len(parts) == 1 and parts[0].startswith("base-") else latest_per_document(rows)


def merge_judgments(spark: SparkSession, path: str, batch: DataFrame, width: int = FEATURE_WIDTH,
                    max_changes: int = MAX_CHANGES) -> None:
    """Merge raw judgment rows into the stored table.

    Invalid batch rows change nothing. A batch row replaces the stored row of
    its (qid, doc_id) only when it is later (or equally late with a larger
    judgment_id); a new key is inserted.
    """
    _write(spark, path, "changes", latest_per_document(valid_judgments(batch, width)))
    if len(_parts(spark, path)) > max_changes:
        _write(spark, path, "base", read_current(spark, path))
