"""Large groups and lists, stored tables that survive faults, and tables stored as folders."""
import glob
import os

import pytest
from pyspark.sql import functions as F

from rankframe.operators.ranking import rank_within_groups
from rankframe.plans import jobs, standard
from rankframe.session import read_table
from rankframe.sources.current_table import merge_judgments, read_current, write_current
from rankframe.sources.judgments import current_judgments


@pytest.mark.parametrize("parts", [8, 40])
def test_a_large_group_gets_every_position_once(spark, parts):
    rows = (spark.range(100_000, numPartitions=parts)
            .select(F.lit(1).alias("q"), F.xxhash64("id").alias("v"), F.repeat(F.lit("x"), 50).alias("extra"), "id"))
    ranked = rank_within_groups(rows, ["q"], ["v", "id"], max_group_rows=10_000)
    values = [r["v"] for r in ranked.orderBy("rank").collect()]
    assert values == sorted(values)
    assert ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first() == (100_000, 1, 100_000)


@pytest.fixture()
def judgments(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.001"), "judgments")


def _ids(table):
    return sorted((r["qid"], r["doc_id"], r["judgment_id"]) for r in table.collect())


def test_stored_judgments_survive_faults(spark, judgments, tmp_dir):
    path = os.path.join(tmp_dir, "current")
    assert read_current(spark, path).count() == 0
    cutoff = F.lit("2026-06-01T00:00:00Z").cast("timestamp")
    write_current(current_judgments(judgments.where(F.col("judged_at") < cutoff)), path)
    merge_judgments(spark, path, judgments.where(F.col("judged_at") >= cutoff))
    whole = _ids(current_judgments(judgments))
    assert _ids(read_current(spark, path)) == whole
    # A merge that stopped before its end leaves files without the mark of completion.
    merge_judgments(spark, path, judgments.withColumn("judgment_id", F.col("judgment_id") + 10**9))
    os.remove(os.path.join(path, "changes-000000003", "_SUCCESS"))
    assert _ids(read_current(spark, path)) == whole
    # Another number of partitions and a new base change nothing.
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        merge_judgments(spark, path, judgments.limit(5), max_changes=1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert any(n.startswith("base-000000005") for n in os.listdir(path))
    assert _ids(read_current(spark, path)) == whole
    # An unreadable file fails the read and leaves the files alone.
    damaged = max(glob.glob(f"{path}/base-000000005/*.parquet"), key=os.path.getsize)
    with open(damaged, "wb") as file:
        file.write(b"damaged for this test")
    names = sorted(glob.glob(f"{path}/*/*"))
    with pytest.raises(Exception):
        merge_judgments(spark, path, judgments.limit(5), max_changes=0)
    assert set(names) <= set(glob.glob(f"{path}/*/*"))


def test_streams_read_a_table_stored_as_a_folder(spark, data_dir, judgments, tmp_dir):
    judgments.repartition(3).write.parquet(os.path.join(tmp_dir, "judgments.parquet"))
    source = os.path.join(data_dir, "sf0.001")
    read_table(spark, source, "model_files").write.parquet(os.path.join(tmp_dir, "model_files.parquet"))
    for query in (standard.judgments_stream_ingest, standard.daily_judgment_counts,
                  standard.stream_feature_max_abs, standard.stream_scoring):
        one, folder = (query(spark, d) for d in (source, tmp_dir))
        keys = [c for c in one.columns if c not in ("features", "score")]
        rows = [sorted(map(str, t.select(keys).collect())) for t in (one, folder)]
        assert rows[0] and rows[0] == rows[1]


def test_training_goes_on_from_its_state_folder(spark, data_dir, tmp_dir):
    source, state = os.path.join(data_dir, "sf0.001"), os.path.join(tmp_dir, "state")
    docs = read_table(spark, source, "judgments")
    jobs.train_resume(docs, state, iterations=4)
    first = {n: os.path.getmtime(os.path.join(state, n)) for n in os.listdir(state)}
    resumed = standard.train_resume(spark, source, state_dir=state)
    assert {n: os.path.getmtime(os.path.join(state, n)) for n in first} == first
    whole = standard.train_resume(spark, source)
    assert [r["weight"] for r in resumed.collect()] == pytest.approx([r["weight"] for r in whole.collect()])
