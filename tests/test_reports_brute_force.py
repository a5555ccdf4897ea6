"""Reports, rankings and metrics against plain-Python computations (sf0.01 and odd)."""

import math
import os
from collections import Counter, defaultdict

import pytest

import brute
from rankframe.plans import standard
from rankframe.session import read_table
from rankframe.sources.judgments import current_judgments
from rankframe.operators.features import fit_max_abs
from rankframe.sources.models import collect_models, model_load


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def cur(spark, tables):
    rows = read_table(spark, tables, "judgments").collect()
    return list(brute.current([r.asDict() for r in rows]).values())


@pytest.fixture(scope="module")
def models(spark, tables):
    return collect_models(model_load(read_table(spark, tables, "model_files")), width=137)


def by_query(docs):
    out = defaultdict(list)
    for d in docs:
        out[d["qid"]].append(d)
    return out


def test_label_softmax(spark, tables, cur):
    got = {(r["qid"], r["doc_id"]): r["p_label"] for r in standard.label_softmax(spark, tables).collect()}
    for q, ds in by_query([d for d in cur if d["split"] == "train"]).items():
        m = max(d["label"] for d in ds)
        s = sum(math.exp(d["label"] - m) for d in ds)
        for d in ds:
            assert got[(q, d["doc_id"])] == pytest.approx(math.exp(d["label"] - m) / s, abs=1e-12)


def test_score_softmax_and_loss(spark, tables, cur, models):
    train = [d for d in cur if d["split"] == "train"]
    stats = brute.max_abs(train)
    w = models["listwise-a"]
    got = {(r["qid"], r["doc_id"]): r["p_score"] for r in standard.score_softmax(spark, tables).collect()}
    loss = {r["qid"]: (r["n_docs"], r["loss"]) for r in standard.listwise_loss(spark, tables).collect()}
    for q, ds in by_query(train).items():
        z = {d["doc_id"]: brute.score(d["features"], stats, w) for d in ds}
        mz = max(z.values())
        sz = sum(math.exp(v - mz) for v in z.values())
        my = max(d["label"] for d in ds)
        sy = sum(math.exp(d["label"] - my) for d in ds)
        exp_loss = 0.0
        for d in ds:
            pz = math.exp(z[d["doc_id"]] - mz) / sz
            py = math.exp(d["label"] - my) / sy
            assert got[(q, d["doc_id"])] == pytest.approx(pz, abs=1e-12)
            exp_loss -= py * (z[d["doc_id"]] - mz - math.log(sz))
        assert loss[q][0] == len(ds)
        assert loss[q][1] == pytest.approx(exp_loss if len(ds) > 1 else 0.0, abs=1e-9)


def test_rank_and_top_k(spark, tables, cur, models):
    test = [d for d in cur if d["split"] == "test"]
    stats = brute.max_abs(test)
    ranks = {(r["qid"], r["doc_id"], r["model"]): r["rank"] for r in standard.rank_by_score(spark, tables).collect()}
    top = {(r["qid"], r["model"], r["rank"]): r["doc_id"] for r in standard.top_k_per_query(spark, tables).collect()}
    exp_top = {}
    for name, w in models.items():
        for q, ds in by_query(test).items():
            order = sorted(ds, key=lambda d: (-brute.score(d["features"], stats, w), d["doc_id"]))
            for i, d in enumerate(order, 1):
                assert ranks[(q, d["doc_id"], name)] == i
                if i <= 5:
                    exp_top[(q, name, i)] = d["doc_id"]
    assert top == exp_top


def test_ndcg_curve_wins_overlap_worst(spark, tables, cur, models):
    test = [d for d in cur if d["split"] == "test"]
    stats = brute.max_abs(test)
    qs = by_query(test)
    sc = {name: {(d["qid"], d["doc_id"]): brute.score(d["features"], stats, w) for d in test}
          for name, w in models.items()}

    def graded(name, q, k):
        pairs = [(d["doc_id"], d["label"]) for d in qs[q]]
        return brute.graded(pairs, {d["doc_id"]: sc[name][(q, d["doc_id"])] for d in qs[q]}, k)

    curve = {(r["model"], r["k"]): r["mean_ndcg"] for r in standard.ndcg_curve(spark, tables).collect()}
    for name in models:
        for k in range(1, 11):
            exp = sum(graded(name, q, k) for q in qs) / len(qs)
            assert curve[(name, k)] == pytest.approx(exp, abs=1e-9)
    wins = {(r["model_a"], r["model_b"]): (r["wins"], r["ties"], r["losses"])
            for r in standard.query_wins(spark, tables).collect()}
    names = sorted(models)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            c = Counter()
            for q in qs:
                diff = graded(a, q, 5) - graded(b, q, 5)
                c["w" if diff > 1e-9 else "l" if diff < -1e-9 else "t"] += 1
            assert wins[(a, b)] == (c["w"], c["t"], c["l"])
    overlap = {(r["model_a"], r["model_b"]): r["mean_overlap"]
               for r in standard.model_overlap_at_k(spark, tables).collect()}

    def top5(name, q):
        return {d["doc_id"] for d in sorted(qs[q], key=lambda d: (-sc[name][(q, d["doc_id"])],
                                                                  d["doc_id"]))[:5]}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            exp = sum(len(top5(a, q) & top5(b, q)) / min(5, len(qs[q])) for q in qs) / len(qs)
            assert overlap[(a, b)] == pytest.approx(exp, abs=1e-12)
    worst = [(r["position"], r["qid"]) for r in standard.worst_queries(spark, tables).collect()]
    ranked = sorted((graded("listwise-a", q, 5), q) for q in qs
                    if any(d["label"] > 0 for d in qs[q]))
    assert [q for _, q in sorted(worst)] == [q for _, q in ranked[:20]]


def test_single_feature_ndcg(spark, tables, cur):
    test = [d for d in cur if d["split"] == "test"]
    qs = by_query(test)
    got = {r["feature_idx"]: r["mean_ndcg"] for r in standard.single_feature_ndcg(spark, tables).collect()}
    for j in (1, 50, 134):
        exp = sum(brute.graded([(d["doc_id"], d["label"]) for d in ds],
                               {d["doc_id"]: d["features"][j - 1] for d in ds}) for ds in qs.values())
        assert got[j] == pytest.approx(exp / len(qs), abs=1e-12)


def test_feature_reports(spark, tables, cur):
    summary = {r["feature_idx"]: r for r in standard.feature_summary(spark, tables).collect()}
    quant = {r["feature_idx"]: r for r in standard.feature_quantiles(spark, tables).collect()}
    corr = {r["feature_idx"]: r["correlation"] for r in standard.feature_label_correlation(spark, tables).collect()}
    card = {r["feature_idx"]: r["n_distinct_approx"] for r in standard.approx_feature_cardinality(spark, tables).collect()}
    n = len(cur)
    labels = [d["label"] for d in cur]
    for j in (1, 20, 96, 134, 136):
        v = [d["features"][j - 1] for d in cur]
        s = summary[j]
        assert s["n"] == n and s["min"] == min(v) and s["max"] == max(v)
        assert s["mean"] == pytest.approx(sum(v) / n, rel=1e-9, abs=1e-12)
        assert s["zero_share"] == pytest.approx(sum(1 for x in v if x == 0) / n)
        for p, col in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            q = quant[j][col]
            assert q in v
            assert sum(1 for x in v if x < q) <= (p + 0.01) * n
            assert sum(1 for x in v if x <= q) >= (p - 0.01) * n
        exact = len({x + 0.0 for x in v})
        assert abs(card[j] - exact) <= 0.05 * exact
        mv, ml = sum(v) / n, sum(labels) / n
        sv = math.sqrt(sum((x - mv) ** 2 for x in v))
        sl = math.sqrt(sum((y - ml) ** 2 for y in labels))
        if sv == 0:
            assert corr[j] is None
        else:
            r = sum((x - mv) * (y - ml) for x, y in zip(v, labels)) / (sv * sl)
            assert corr[j] == pytest.approx(r, abs=1e-9)
    assert corr[134] is None and card[134] == 1


def test_training_history_starts_at_sum_of_logs(spark, tables, cur):
    hist = sorted((r["iteration"], r["loss"]) for r in standard.training_loss_history(spark, tables).collect())
    sizes = Counter(d["qid"] for d in cur if d["split"] == "train")
    assert hist[0][1] == pytest.approx(sum(math.log(n) for n in sizes.values()), rel=1e-12)
    assert all(b[1] <= a[1] + 1e-12 for a, b in zip(hist, hist[1:]))
    weights = standard.listwise_train(spark, tables).collect()
    assert {r["iteration"] for r in weights} == set(range(1, 11))
    assert all(abs(r["weight"]) < 1e-12 for r in weights if r["feature_idx"] == 0)
