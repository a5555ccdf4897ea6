"""The remaining table queries against plain-Python computations or their stated properties."""

import datetime
import math
import os
from collections import defaultdict

import pytest

import brute
from rankframe.plans import standard
from rankframe.session import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def raw(spark, tables):
    return [r.asDict() for r in read_table(spark, tables, "judgments").collect()]


@pytest.fixture(scope="module")
def cur(raw):
    return list(brute.current(raw).values())


@pytest.fixture(scope="module")
def weights(spark, tables):
    w = defaultdict(dict)
    for r in standard.model_load(spark, tables).collect():
        w[r["model"]][r["feature_idx"]] = r["weight"]
    return {m: [ws[k] for k in range(len(ws))] for m, ws in w.items()}


def test_as_of(spark, tables, raw):
    as_of = datetime.datetime(2026, 6, 1, tzinfo=datetime.timezone.utc)
    rows = [dict(r, judged_at=r["judged_at"].astimezone(datetime.timezone.utc)) for r in raw]
    exp = brute.current(rows, as_of=as_of)
    got = {(r["qid"], r["doc_id"]): r["judgment_id"]
           for r in standard.current_judgments_as_of(spark, tables).collect()}
    assert got == {k: v["judgment_id"] for k, v in exp.items()}


def test_drift_and_distinct_docs(spark, tables, cur):
    drift = {(r["month"], r["feature_idx"]): (r["n_docs"], r["mean"])
             for r in standard.feature_drift_by_month(spark, tables).collect()}
    months = defaultdict(list)
    for d in cur:
        t = d["judged_at"].astimezone(datetime.timezone.utc)
        months[datetime.date(t.year, t.month, 1)].append(d)
    for m, ds in months.items():
        for j in (1, 96):
            n, mean = drift[(m, j)]
            assert n == len(ds)
            assert mean == pytest.approx(sum(d["features"][j - 1] for d in ds) / len(ds), rel=1e-9)
    approx = {r["split"]: r["n_docs_approx"] for r in standard.approx_distinct_docs(spark, tables).collect()}
    for s in ("train", "vali", "test"):
        exact = len({d["doc_id"] for d in cur if d["split"] == s})
        assert abs(approx[s] - exact) <= 0.05 * exact


def test_pointwise_rank_and_lists(spark, tables, cur, weights):
    test = [d for d in cur if d["split"] == "test"]
    stats = brute.max_abs(test)
    got = {(r["qid"], r["model"]): r["doc_ids"] for r in standard.pointwise_rank(spark, tables).collect()}
    for name in ("lir", "lr"):
        per_q = defaultdict(list)
        for d in test:
            per_q[d["qid"]].append((-brute.score(d["features"], stats, weights[name]), d["doc_id"]))
        for q, items in per_q.items():
            assert got[(q, name)] == [d for _, d in sorted(items)]
    lists = defaultdict(list)
    for r in standard.pointwise_best_model_lists(spark, tables).collect():
        lists[(r["qid"], r["model"])].append((r["rank"], r["doc_id"]))
    kept = {r["qid"]: set() for r in standard.candidates_read(spark, tables).collect()}
    for r in standard.candidates_read(spark, tables).collect():
        kept[r["qid"]].add(r["doc_id"])
    for (q, name), entries in lists.items():
        ranks = sorted(r for r, _ in entries)
        assert ranks == list(range(1, len(ranks) + 1))
        assert {d for _, d in entries} == kept[q]
    for q in kept:
        a = [d for _, d in sorted(lists[(q, "0-1")])]
        b = [d for _, d in sorted(lists[(q, "1-0")])]
        if len(set(a)) == len(a):
            assert a == b[::-1]


def test_train_scale_evaluation_and_sweep(spark, tables, cur, weights):
    train = [d for d in cur if d["split"] == "train"]
    test = [d for d in cur if d["split"] == "test"]
    stats = brute.max_abs(train)
    per_q = defaultdict(list)
    for d in test:
        per_q[d["qid"]].append(d)
    got = {r["model"]: r for r in standard.evaluate_with_train_scale(spark, tables).collect()}
    for name, w in weights.items():
        pos, gra = [], []
        for q, ds in per_q.items():
            sc = {d["doc_id"]: brute.score(d["features"], stats, w) for d in ds}
            pairs = [(d["doc_id"], d["label"]) for d in ds]
            pos.append(brute.positional(pairs, sc))
            gra.append(brute.graded(pairs, sc))
        assert got[name]["n_queries"] == len(per_q)
        assert got[name]["mean_positional"] == pytest.approx(sum(pos) / len(pos), abs=1e-12)
        assert got[name]["mean_graded"] == pytest.approx(sum(gra) / len(gra), abs=1e-12)
    sweep = {r["step"]: r for r in standard.step_size_sweep(spark, tables).collect()}
    assert sorted(sweep) == [1e-6, 1e-5, 1e-4]
    vali_q = {d["qid"] for d in cur if d["split"] == "vali"}
    assert all(r["n_queries"] == len(vali_q) for r in sweep.values())
    sizes = defaultdict(int)
    for d in train:
        sizes[d["qid"]] += 1
    start = sum(math.log(n) for n in sizes.values())
    assert all(r["final_loss"] < start for r in sweep.values())


def test_train_from_table_matches_python(spark, tables, cur):
    train = [d for d in cur if d["split"] == "train"]
    stats = brute.max_abs(train)
    per_q = defaultdict(list)
    for d in train:
        per_q[d["qid"]].append((d["label"], [1.0] + brute.scaled(d["features"], stats)))
    w = [0.0] * 137
    for _ in range(10):
        _, g = brute.listwise_gradient(list(per_q.values()), w)
        w = [a - 1e-4 * b for a, b in zip(w, g)]
    got = {r["feature_idx"]: r["weight"] for r in standard.train_from_table(spark, tables).collect()}
    assert [got[k] for k in range(137)] == pytest.approx(w, abs=1e-12)
    resumed = {r["feature_idx"]: r["weight"] for r in standard.train_resume(spark, tables).collect()}
    assert [resumed[k] for k in range(137)] == pytest.approx(w, abs=1e-12)


def test_evaluate_job_matches_python(spark, tables, weights):
    rows = read_table(spark, tables, "judged_lines").collect()
    docs = [d for d in brute.letor([(r["line_id"], r["file"], r["value"]) for r in rows])
            if d["file"] == "test.txt"]
    stats = brute.max_abs(docs)
    per_q = defaultdict(list)
    for d in docs:
        per_q[d["qid"]].append(d)
    vals = []
    for ds in per_q.values():
        sc = {d["doc_id"]: brute.score(d["features"], stats, weights["listwise-a"]) for d in ds}
        vals.append(brute.positional([(d["doc_id"], d["label"]) for d in ds], sc))
    got = standard.evaluate_job(spark, tables).first()
    assert got["n_queries"] == len(per_q)
    assert got["mean_ndcg"] == pytest.approx(sum(vals) / len(vals), abs=1e-12)
