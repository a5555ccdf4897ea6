"""Structured Streaming jobs over judgments arriving as Parquet files.

Every job reads a folder (or file glob) of judgment rows with a fixed schema,
keeps its progress in a checkpoint folder and can be stopped and started
again: the engine replays an unfinished micro-batch, and every sink here is
idempotent per batch, so nothing is lost or counted twice.

* :func:`ingest` -- quarantine invalid rows with their reason and upsert the
  valid ones into the stored current-judgments table.
* :func:`daily_counts` -- distinct valid judgment records per UTC day and
  label; late rows are counted in their own day (no watermark drops them).
* :func:`running_max_abs` -- max-abs scale statistics and distinct valid rows.
* :func:`score_stream` -- score each distinct valid row with fixed weights and
  fixed scale statistics, appending to a Parquet table.

Exact repeated rows share a ``judgment_id``; the jobs that count rows remove
them with streaming deduplication on that id, whose state grows with the
number of distinct ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankframe import FEATURE_WIDTH
from rankframe.functions.dates import utc_date
from rankframe.operators.scoring import linear_score
from rankframe.sources.current_table import merge_judgments
from rankframe.sources.judgments import JUDGMENT_SCHEMA, invalid_reason, valid_judgments


def read_stream(spark: SparkSession, source: str, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Judgment rows from the Parquet files of folder ``source`` (names matching ``pattern``)."""
    reader = spark.readStream.schema(JUDGMENT_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_disk_state(spark: SparkSession) -> None:
    """Keep deduplication state in RocksDB unless the session chose a provider.

    The set of seen judgment ids grows with the input; RocksDB keeps it on
    local disk with checkpointed changes instead of in executor memory.
    """
    if spark.conf.get(_STATE_PROVIDER, None) is None:
        spark.conf.set(_STATE_PROVIDER, _ROCKSDB)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest(spark: SparkSession, source: str, pattern: str | None, table_path: str, quarantine_path: str,
           checkpoint: str, width: int = FEATURE_WIDTH,
           max_files_per_trigger: int | None = None) -> None:
    """Quarantine invalid rows and upsert valid ones into the current table."""
    def process(batch: DataFrame, batch_id: int) -> None:
        bad = (batch.select("judgment_id", invalid_reason(width).alias("reason"))
               .where(F.col("reason").isNotNull()).dropDuplicates(["judgment_id"]))
        bad.write.mode("overwrite").parquet(f"{quarantine_path.rstrip('/')}/batch={batch_id}")
        merge_judgments(spark, table_path, batch, width)

    stream = read_stream(spark, source, pattern, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(process), checkpoint)


def daily_counts(spark: SparkSession, source: str, pattern: str | None, out_path: str, checkpoint: str,
                 width: int = FEATURE_WIDTH, max_files_per_trigger: int | None = None) -> None:
    """Distinct valid judgment records per UTC day and label, rewritten after each batch."""
    _use_disk_state(spark)
    valid = valid_judgments(read_stream(spark, source, pattern, max_files_per_trigger), width)
    counts = (valid.dropDuplicates(["judgment_id"])
              .groupBy(utc_date("judged_at").alias("day"), "label")
              .agg(F.count(F.lit(1)).alias("n_judgments")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    _run(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def running_max_abs(spark: SparkSession, source: str, pattern: str | None, out_path: str, checkpoint: str,
                    width: int = FEATURE_WIDTH, max_files_per_trigger: int | None = None) -> None:
    """Max-abs per feature and distinct valid rows seen, rewritten after each batch."""
    _use_disk_state(spark)
    valid = valid_judgments(read_stream(spark, source, pattern, max_files_per_trigger), width)
    stats = (valid.dropDuplicates(["judgment_id"])
             .select(F.posexplode("features").alias("_pos", "v"))
             .groupBy("_pos").agg(F.max(F.abs("v")).alias("max_abs"),
                                  F.count(F.lit(1)).alias("n_rows")))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select((F.col("_pos") + 1).cast("int").alias("feature_idx"),
                      (F.col("max_abs") + F.lit(0.0)).alias("max_abs"), "n_rows")
         .write.mode("overwrite").parquet(out_path))

    _run(stats.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def score_stream(spark: SparkSession, source: str, pattern: str | None, out_path: str, checkpoint: str,
                 weights: Sequence[float], max_abs: Sequence[float], width: int = FEATURE_WIDTH,
                 max_files_per_trigger: int | None = None) -> None:
    """Append ``judgment_id, qid, doc_id, score`` for each distinct valid row."""
    _use_disk_state(spark)
    valid = valid_judgments(read_stream(spark, source, pattern, max_files_per_trigger), width)
    # Scored before repeats are dropped, so that only the score is shuffled, not the features.
    scored = linear_score(valid, {"m": list(weights)}, max_abs, keys=("judgment_id", "qid", "doc_id"))
    _run(scored.select("judgment_id", "qid", "doc_id", "score").dropDuplicates(["judgment_id"]).writeStream
         .format("parquet").option("path", out_path).outputMode("append"), checkpoint)
