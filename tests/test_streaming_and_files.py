"""Streams over several files and restarts; jobs that round-trip through files."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from rankframe.operators.features import fit_max_abs
from rankframe.operators.pointwise import pointwise_train_linear, pointwise_train_logistic
from rankframe.plans import jobs
from rankframe.session import read_table
from rankframe.sources.current_table import merge_judgments, read_current, write_current
from rankframe.sources.judgments import current_judgments
from rankframe.sources.models import collect_models, model_load, read_model_lines
from rankframe.streaming import judgments as stream


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "odd"), "judgments")


def _split_files(raw, folder, n):
    """Write the rows as ``n`` files by judgment_id range, in id order."""
    ids = sorted({r["judgment_id"] for r in raw.select("judgment_id").collect()})
    cuts = [ids[len(ids) * i // n] for i in range(1, n)]
    parts = []
    lo = None
    for c in cuts + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("judgment_id") >= lo)
        if c is not None:
            cond = cond & (F.col("judgment_id") < c)
        parts.append(cond)
        lo = c
    for i, cond in enumerate(parts):
        raw.where(cond).coalesce(1).write.parquet(os.path.join(folder, f"part{i:02d}"))
    return [os.path.join(folder, f"part{i:02d}") for i in range(n)]


def _key(rows, cols):
    return sorted(tuple(r[c] for c in cols) for r in rows)


def test_ingest_with_restart_matches_batch(spark, raw, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    os.makedirs(src)
    folders = _split_files(raw, os.path.join(tmp_dir, "staged"), 4)
    table, quarantine, ckpt = (os.path.join(tmp_dir, x) for x in ("table", "q", "ckpt"))
    # First run sees two files, the second run (same checkpoint) the rest.
    for i, f in enumerate(folders):
        os.rename(f, os.path.join(src, f"batch{i:02d}"))
        if i in (1, 3):
            stream.ingest(spark, src + "/*", None, table, quarantine, ckpt,
                          max_files_per_trigger=1)
    cols = ["qid", "doc_id", "judgment_id", "label", "split"]
    assert _key(read_current(spark, table).collect(), cols) == \
        _key(current_judgments(raw).collect(), cols)
    bad = spark.read.parquet(quarantine).select("judgment_id", "reason").distinct()
    exp = {r["judgment_id"] for r in raw.collect() if brute.reason(r.asDict()) is not None}
    assert {r["judgment_id"] for r in bad.collect()} == exp


def test_counts_and_stats_streams(spark, raw, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    os.makedirs(src)
    for i, f in enumerate(_split_files(raw, os.path.join(tmp_dir, "staged"), 3)):
        os.rename(f, os.path.join(src, f"batch{i:02d}"))
    stream.daily_counts(spark, src + "/*", None, os.path.join(tmp_dir, "counts"),
                        os.path.join(tmp_dir, "c1"), max_files_per_trigger=1)
    got = {(r["day"], r["label"]): r["n_judgments"]
           for r in spark.read.parquet(os.path.join(tmp_dir, "counts")).collect()}
    exp = {}
    seen = set()
    for r in raw.collect():
        if brute.reason(r.asDict()) is None and r["judgment_id"] not in seen:
            seen.add(r["judgment_id"])
            key = (r["judged_at"].date(), r["label"])
            exp[key] = exp.get(key, 0) + 1
    assert got == exp
    stream.running_max_abs(spark, src + "/*", None, os.path.join(tmp_dir, "stats"),
                           os.path.join(tmp_dir, "c2"), max_files_per_trigger=2)
    stats = {r["feature_idx"]: (r["max_abs"], r["n_rows"])
             for r in spark.read.parquet(os.path.join(tmp_dir, "stats")).collect()}
    valid = [r.asDict() for r in raw.collect() if brute.reason(r.asDict()) is None]
    exp_max = brute.max_abs(valid)
    assert [stats[i + 1][0] for i in range(136)] == exp_max
    assert {v[1] for v in stats.values()} == {len(seen)}


def test_merge_is_idempotent(spark, raw, tmp_dir):
    cutoff = F.lit("2026-06-01T00:00:00Z").cast("timestamp")
    path = os.path.join(tmp_dir, "current")
    write_current(current_judgments(raw.where(F.col("judged_at") < cutoff)), path)
    batch = raw.where(F.col("judged_at") >= cutoff)
    merge_judgments(spark, path, batch)
    once = _key(read_current(spark, path).collect(), ["qid", "doc_id", "judgment_id"])
    merge_judgments(spark, path, batch)
    twice = _key(read_current(spark, path).collect(), ["qid", "doc_id", "judgment_id"])
    assert once == twice == _key(current_judgments(raw).collect(), ["qid", "doc_id", "judgment_id"])


def test_train_job_model_round_trip(spark, data_dir, tmp_dir):
    lines = read_table(spark, os.path.join(data_dir, "sf0.001"), "judged_lines")
    weights = {r["feature_idx"]: r["weight"] for r in jobs.train_job(lines, tmp_dir, 2, 1e-4).collect()}
    back = collect_models(model_load(read_model_lines(spark, tmp_dir)))
    assert back["listwise"] == pytest.approx([weights[k] for k in range(len(weights))], abs=0)
    assert abs(weights[0]) < 1e-12
    result = jobs.evaluate_job(lines, back["listwise"], tmp_dir).first()
    assert result["n_queries"] > 0 and 0 < result["mean_ndcg"] <= 1
    text = spark.read.text(os.path.join(tmp_dir, "mean_ndcg", "text")).first()[0]
    assert float(text) == pytest.approx(result["mean_ndcg"])


def test_train_resume_continues(spark, raw, tmp_dir):
    state = os.path.join(tmp_dir, "state")
    part = jobs.train_resume(raw, state, iterations=2, step=1e-3)
    full = jobs.train_resume(raw, state, iterations=4, step=1e-3)
    fresh = jobs.train_resume(raw, os.path.join(tmp_dir, "fresh"), iterations=4, step=1e-3)
    a = sorted((r["feature_idx"], r["weight"]) for r in full.collect())
    b = sorted((r["feature_idx"], r["weight"]) for r in fresh.collect())
    assert [x for _, x in a] == pytest.approx([x for _, x in b], abs=1e-12)
    assert {r["iteration"] for r in full.collect()} == {4}
    assert len(part.collect()) == 137


def test_pointwise_fits_reach_their_optimum(spark, raw):
    docs = current_judgments(raw).where("split = 'train'")
    stats = fit_max_abs(docs)
    rows = docs.collect()
    x = np.array([[1.0] + brute.scaled(r["features"], stats) for r in rows])
    y = np.array([float(r["label"]) for r in rows])
    w_lin = np.array(pointwise_train_linear(docs, stats))
    best, *_ = np.linalg.lstsq(x, y, rcond=None)
    mse = lambda w: float(np.mean((x @ w - y) ** 2))
    assert mse(w_lin) <= mse(best) * 1.001
    b = (y > 0).astype(float)
    w_log = np.array(pointwise_train_logistic(docs, stats))

    def logloss(w):
        z = x @ w
        return float(np.mean(np.logaddexp(0, z) - b * z))

    w = np.zeros(x.shape[1])
    for _ in range(3000):
        p = 1 / (1 + np.exp(-(x @ w)))
        w -= 2.0 * x.T @ (p - b) / len(b)
    assert np.all(np.isfinite(w_log))
    assert logloss(w_log) <= logloss(w) * 1.001
