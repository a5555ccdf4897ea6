"""Pairwise training, retrieval, significance and feature selection against plain-Python computations."""
import itertools
import math
import os
import re
import tracemalloc
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from rankframe import FEATURE_WIDTH
from rankframe.operators import features, pairwise, ranking, retrieval, significance
from rankframe.plans import experiments, standard


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def current(spark, tables):
    rows = spark.read.parquet(os.path.join(tables, "judgments.parquet")).collect()
    found = defaultdict(list)
    for r in brute.current([r.asDict() for r in rows]).values():
        found[r["split"]].append(r)
    return found


@pytest.mark.parametrize("part_docs", [20_000, 3])
def test_pairwise_minimum(spark, part_docs):
    random = np.random.default_rng(4)
    docs = [(q, d, int(random.integers(0, 1 if q == 3 else 4)), random.uniform(-1, 1, 3).round(1).tolist())
            for q, n in ((1, 12), (2, 5), (3, 4), (4, 1)) for d in range(n)]
    rows = spark.createDataFrame(docs, "qid long, doc_id long, label int, features array<double>").repartition(3)
    weights = np.array(pairwise.pairwise_train(rows, [0.0] * 3, 0.01, part_docs))
    gradient, queries = 0.02 * weights[1:], 0
    pairs = {q: [np.subtract(a[3], b[3]) for a in docs for b in docs if a[0] == b[0] == q and a[2] > b[2]] for q in (1, 2, 3, 4)}
    queries = sum(map(bool, pairs.values()))
    for differences in filter(None, pairs.values()):
        for x in differences:
            gradient = gradient - 2 * max(0.0, 1 - x @ weights[1:]) * x / len(differences) / queries
    assert weights[0] == 0 and queries == 2
    assert np.linalg.norm(gradient) / 0.02 < 1e-7  # bounds the distance to the minimum
    with pytest.raises(ValueError, match="different labels"):
        pairwise.pairwise_train(rows.where("qid > 2"), [0.0] * 3)


@pytest.mark.parametrize("spread", [0, 0.3, 5])
def test_pair_sums_over_several_blocks(monkeypatch, spread):
    monkeypatch.setattr(pairwise, "BLOCK_DOCS", 7)
    random = np.random.default_rng(7)
    x, total = random.uniform(-1, 1, (90, 3)), np.zeros((5, 3))
    z, better, worse = x @ np.array([1, -2, 0.5]) * spread, np.arange(0, 50), np.arange(50, 90)
    pairwise._add_pairs(total, 0.5, x, z, better, worse)
    expected = np.zeros((5, 3))
    for a, b in itertools.product(better, worse):
        short, d = max(0.0, 1 - z[a] + z[b]), x[a] - x[b]
        expected[4, 0] += 0.5 * short ** 2
        expected[3] -= short * d
        expected[:3] += np.outer(d, d) * (short > 0)
    assert total == pytest.approx(expected, abs=1e-8)


def test_pair_sums_copy_few_features():
    random = np.random.default_rng(5)
    x, label = random.uniform(-1, 1, (20_000, 40)), random.integers(0, 2, 20_000)
    total = np.zeros((42, 40))
    tracemalloc.start()
    try:
        pairwise._add_pairs(total, 1.0, x, x @ random.normal(size=40), np.flatnonzero(label), np.flatnonzero(label == 0))
        assert total[41, 0] > 0 and tracemalloc.get_traced_memory()[1] < x.nbytes / 2
    finally:
        tracemalloc.stop()


def test_pairwise_weights_of_the_judgments(spark, tables):
    rows = {r.feature_idx: r.weight for r in standard.pairwise_train(spark, tables).collect()}
    assert sorted(rows) == list(range(FEATURE_WIDTH + 1)) and rows[0] == 0 and any(rows.values())


def words(text):
    return [w.lower() for w in "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text or "").split(" ") if w]


@pytest.mark.parametrize("k", [1, 100])
def test_retrieval(spark, k):
    docs = {1: "The cat, the CAT!", 2: None, 3: "--", 4: "a dog's life", 5: "a dog's life", 6: "Été 42 — cat dog", 7: "cat " * 50}
    asked = {1: "the cat the dog", 2: "ÉTÉ été 42", 3: "nothing here", 4: None, 5: "", 6: "s a"}
    held = {d: Counter(words(t)) for d, t in docs.items() if words(t)}
    mean = sum(sum(c.values()) for c in held.values()) / len(held)
    expected = {}
    for item, text in asked.items():
        found = []
        for d, counts in held.items():
            shared, score, length = set(words(text)) & set(counts), 0.0, sum(counts.values())
            for w in shared:
                df = sum(w in c for c in held.values())
                score += math.log(1 + (len(held) - df + 0.5) / (df + 0.5)) * 2.2 * counts[w] / (
                    counts[w] + 1.2 * (0.25 + 0.75 * length / mean))
            if shared:
                found.append((-round(score, 6), d, len(shared), sum(counts[w] for w in shared), length))
        expected |= {(item, i): x for i, x in enumerate(sorted(found)[:k], 1)}
    frame = lambda rows, key: spark.createDataFrame(list(rows.items()), f"{key} long, text string")
    found = retrieval.retrieve_candidates(frame(docs, "doc_id"), frame(asked, "item_id"), k)
    assert {(r.item_id, r["rank"]): (pytest.approx(-r.score, abs=2e-6), r.doc_id, r.n_covered, r.sum_tf, r.n_words)
            for r in found.collect()} == expected
    lines = [r.line for r in retrieval.retrieved_lines(found).collect()]
    assert len(lines) == len(expected) and all(re.fullmatch(r"\d+#\d+:\d+,\d+,\d+,[\d.E-]+", x) for x in lines)
    assert retrieval.retrieve_candidates(frame(docs, "doc_id").limit(0), frame(asked, "item_id"), k).count() == 0


def test_retrieval_spreads_matches_over_tasks(spark, monkeypatch):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("the cat and the dog").alias("text"))
    asked = spark.range(10).select(F.col("id").alias("item_id"), F.lit("the dog").alias("text"))
    tasks = []

    def best(scored, *rest):
        tasks.extend(r["count"] for r in scored.groupBy(F.spark_partition_id()).count().collect())
        return ranking.top_k_per_group(scored, *rest)
    monkeypatch.setattr(retrieval, "top_k_per_group", best)
    monkeypatch.setattr(retrieval, "TASK_MATCHES", 8000, raising=False)
    found = retrieval.retrieve_candidates(docs, asked, 3).collect()
    assert sorted((r.item_id, r["rank"], r.doc_id) for r in found) == [(i, d + 1, d) for i in range(10) for d in range(3)]
    # Each of the 40,000 pairs has two matches, so ten tasks share them.
    assert sum(tasks) == 40_000 and max(tasks) < 8000


def test_significance_is_near_the_exact_share(spark):
    random = np.random.default_rng(6)
    grades = {"a": random.uniform(0, 1, 12), "b": random.uniform(0, 1, 12)}
    grades |= {"c": grades["a"] * 0.8, "copy": grades["a"]}
    rows = [(q * 7, m, float(v)) for m, x in grades.items() for q, v in enumerate(x)]
    per_query = spark.createDataFrame(rows, "qid long, model string, ndcg double")
    found = {(r.model_a, r.model_b): r for r in significance.model_significance(per_query.repartition(5)).collect()}
    assert set(found) == set(itertools.combinations(sorted(grades), 2))
    signs = np.array(list(itertools.product([-1, 1], repeat=12)))
    for (a, b), r in found.items():
        d = grades[a] - grades[b]
        exact = (abs(signs @ d) >= abs(d.sum()) - 12e-9).mean()
        assert r.n_queries == 12 and r.mean_difference == pytest.approx(d.mean(), abs=1e-9)
        assert r.p_value == pytest.approx(exact, abs=0.02)
    assert found["a", "copy"].p_value == 1
    assert {r.p_value for r in significance.model_significance(per_query.where("qid = 7")).collect()} == {1.0}
    assert significance.model_significance(per_query.limit(0)).count() == 0


def test_selected_features(spark, tables, current):
    steps = standard.select_features(spark, tables, 4).orderBy("step").collect()
    stats = brute.max_abs(current["train"])
    x = np.array([[1.0, *brute.scaled(r["features"], stats)] for r in current["train"]])
    y = np.array([r["label"] for r in current["train"]], float)
    error = lambda chosen: ((x[:, chosen] @ np.linalg.lstsq(x[:, chosen], y, rcond=None)[0] - y) ** 2).mean()
    chosen = [0]
    for row in steps:
        errors = {j: error([*chosen, j]) for j in range(1, FEATURE_WIDTH + 1) if j not in chosen}
        best = min(j for j, e in errors.items() if e <= min(errors.values()) + 1e-9)
        assert row.feature_idx == best and row.mse == pytest.approx(errors[best], abs=1e-9)
        chosen.append(best)
    weights = np.zeros(FEATURE_WIDTH + 1)
    weights[chosen] = np.linalg.lstsq(x[:, chosen], y, rcond=None)[0]
    stats, queries = brute.max_abs(current["vali"]), defaultdict(list)
    for r in current["vali"]:
        queries[r["qid"]].append(r)
    grades = [brute.graded([(r["doc_id"], r["label"]) for r in rows],
                           {r["doc_id"]: brute.score(r["features"], stats, weights) for r in rows}) for rows in queries.values()]
    assert len(steps) == 4 and steps[-1].mean_graded == pytest.approx(np.mean(grades), abs=1e-6)


def test_scaling_within_queries(spark, tables, tmp_dir):
    docs = spark.createDataFrame([(1, 1, [1.0, -5.0, 2.0]), (1, 2, [3.0, -5.0, 0.0]), (1, 3, [2.0, -5.0, -2.0]), (2, 1, [9.0, 0.0, 1.0])],
                                 "qid long, doc_id long, features array<double>")
    found = {(r.qid, r.doc_id): r.features for r in features.scale_within_queries(docs).collect()}
    assert found == {(1, 1): [0, 0, 1], (1, 2): [1, 0, 0.5], (1, 3): [0.5, 0, 0], (2, 1): [0, 0, 0]}
    split = lambda name: standard.current_judgments(spark, tables).where(F.col("split") == name)
    rows = {r.scaling: r for r in experiments.compare_feature_scaling(split("train"), split("test"), tmp_dir, 2).collect()}
    assert set(rows) == {"dataset", "query"} and all(0 < r.mean_graded <= 1 for r in rows.values())
    assert spark.read.text(f"{tmp_dir}/models/query").count() == FEATURE_WIDTH + 1
    with pytest.raises(ValueError, match="no documents"):
        experiments.compare_feature_scaling(split("none"), split("test"), tmp_dir)


def test_penalties(spark, tables):
    rows = standard.penalty_sweep(spark, tables, [1.0, 0.01]).collect()
    assert sorted((r.model, r.penalty) for r in rows) == [("lir", 0.01), ("lir", 1.0), ("lr", 0.01), ("lr", 1.0)]
    for name in ("lir", "lr"):
        own = [r for r in rows if r.model == name]
        highest = max(r.mean_graded for r in own)
        assert [r.penalty for r in own if r.best] == [min(r.penalty for r in own if r.mean_graded >= highest - 1e-9)]
    lines = spark.read.parquet(os.path.join(tables, "judged_lines.parquet")).where("file = 'train.txt'")
    assert {tuple(r)[2:] for r in experiments.penalty_sweep(lines, [0.1]).collect()} == {(0, None, None, False)}
