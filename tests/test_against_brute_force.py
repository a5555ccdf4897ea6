"""Spark results against plain-Python computations over the given tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

import brute
from rankframe.operators.features import feature_max_abs, fit_max_abs
from rankframe.operators.listwise import QueryLayout
from rankframe.operators.metrics import graded_ndcg, positional_ndcg
from rankframe.operators.ranking import rank_within_groups
from rankframe.operators.scoring import linear_score
from rankframe.session import read_table
from rankframe.sources.candidates import candidates_quarantine, candidates_read
from rankframe.sources.judgments import current_judgments, judgments_quarantine
from rankframe.sources.models import collect_models, model_load


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def raw(spark, tables):
    return read_table(spark, tables, "judgments")


@pytest.fixture(scope="module")
def expected_current(raw):
    return brute.current([r.asDict() for r in raw.collect()])


def test_current_judgments(raw, expected_current):
    got = {(r["qid"], r["doc_id"]): r.asDict() for r in current_judgments(raw).collect()}
    assert set(got) == set(expected_current)
    for key, row in got.items():
        exp = expected_current[key]
        assert row["judgment_id"] == exp["judgment_id"]
        assert row["split"] == exp["split"]
        assert row["label"] == exp["label"]


def test_quarantine(raw):
    expected = {}
    for r in raw.collect():
        why = brute.reason(r.asDict())
        if why is not None:
            expected[r["judgment_id"]] = why
    got = {r["judgment_id"]: r["reason"] for r in judgments_quarantine(raw).collect()}
    assert got == expected


def test_feature_max_abs(raw, expected_current):
    got = {r["feature_idx"]: r["max_abs"] for r in feature_max_abs(current_judgments(raw)).collect()}
    exp = brute.max_abs(list(expected_current.values()))
    assert [got[i + 1] for i in range(len(exp))] == exp


def test_ndcg_against_python(spark, tables, raw, expected_current):
    test_docs = [d for d in expected_current.values() if d["split"] == "test"]
    models = collect_models(model_load(read_table(spark, tables, "model_files")), width=137)
    docs = current_judgments(raw).where("split = 'test'")
    stats = fit_max_abs(docs)
    assert stats == brute.max_abs(test_docs)
    scores = linear_score(docs, models, stats, keep=["label"]).cache()
    pos = {(r["qid"], r["model"]): r["ndcg"] for r in positional_ndcg(scores, docs).collect()}
    gra = {(r["qid"], r["model"]): r["ndcg"] for r in graded_ndcg(scores, docs).collect()}
    by_q = {}
    for d in test_docs:
        by_q.setdefault(d["qid"], []).append(d)
    for name, w in models.items():
        for q, ds in by_q.items():
            sc = {d["doc_id"]: brute.score(d["features"], stats, w) for d in ds}
            pairs = [(d["doc_id"], d["label"]) for d in ds]
            assert pos[(q, name)] == pytest.approx(brute.positional(pairs, sc), abs=1e-9)
            assert gra[(q, name)] == pytest.approx(brute.graded(pairs, sc), abs=1e-9)


def test_layout_with_large_queries(spark, raw, expected_current):
    train = [d for d in expected_current.values() if d["split"] == "train"]
    docs = current_judgments(raw).where("split = 'train'").select("qid", "doc_id", "label", "features")
    stats = fit_max_abs(docs)
    w = [0.0] + [((-1) ** j) * 0.01 * (j % 7) for j in range(136)]
    by_q = {}
    for d in train:
        by_q.setdefault(d["qid"], []).append((d["label"], [1.0] + brute.scaled(d["features"], stats)))
    exp_loss, exp_grad = brute.listwise_gradient(list(by_q.values()), w)
    for n_partitions in (3, 20):
        layout = QueryLayout(docs, stats, n_partitions=n_partitions)
        try:
            if n_partitions == 20:
                assert layout.hot_queries, "the largest query should be split"
            loss, grad = layout.loss_and_gradient(w)
        finally:
            layout.release()
        assert loss == pytest.approx(exp_loss, rel=1e-10)
        assert grad == pytest.approx(exp_grad, abs=1e-9)
        assert abs(grad[0]) < 1e-12


def test_rank_within_groups_splits_large_groups(spark, raw):
    docs = current_judgments(raw).select("qid", "doc_id", "label")
    order = [F.col("label").desc(), F.col("doc_id").asc()]
    split = rank_within_groups(docs, ["qid"], order, "rank", max_group_rows=20)
    plain = rank_within_groups(docs, ["qid"], order, "rank", max_group_rows=10 ** 9)
    a = {(r["qid"], r["doc_id"]): r["rank"] for r in split.collect()}
    b = {(r["qid"], r["doc_id"]): r["rank"] for r in plain.collect()}
    assert a == b
    sizes = {}
    for (q, _), r in a.items():
        sizes.setdefault(q, []).append(r)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in sizes.values())


def test_candidates_against_python(spark, tables):
    lines = read_table(spark, tables, "candidate_lines")
    rows = [(r["line_id"], r["value"]) for r in lines.collect()]
    kept, reasons = brute.candidates(rows)
    got = {r["line_id"]: (r["qid"], r["doc_id"], r["features"]) for r in candidates_read(lines).collect()}
    assert got == kept
    got_reasons = {r["line_id"]: r["reason"] for r in candidates_quarantine(lines).collect()}
    assert got_reasons == reasons
