"""Model experiments, text round trips and reports, each against a plain-Python computation."""
import math
import os

import numpy as np
import pytest
from rankframe.operators.features import feature_correlations
from rankframe.operators.pointwise import best_model_lists, rank_by_probability
from rankframe.operators.queries import flatten_queries, relevance_contrast
from rankframe.operators.ridge import fit_ridge
from rankframe.plans import experiments, standard


def judged(spark, rows):
    return spark.createDataFrame(rows, "qid long, doc_id long, label int, features array<double>")


def test_ridge_reaches_the_minimum(spark):
    random = np.random.default_rng(3)
    x = np.round(random.uniform(-1, 1, (300, 4)), 2)
    x[:, 3] = 0
    y = (x[:, 0] + random.normal(0, 0.5, 300) > 0).astype(int)
    rows = spark.createDataFrame([(r.tolist(), int(t)) for r, t in zip(x, y)], "features array<double>, target int")
    full = np.column_stack([np.ones(300), x])
    expected = np.linalg.solve(full.T @ full / 300 + 0.001 * np.eye(5), full.T @ y / 300)
    assert fit_ridge(rows, 4, "squares") == pytest.approx(expected, abs=1e-7)
    w = np.array(fit_ridge(rows.repartition(5), 4, "logistic"))
    gradient = full.T @ (1 / (1 + np.exp(-full @ w)) - y) / 300 + 0.002 * w
    assert np.linalg.norm(gradient) / 0.002 < 1e-7
    assert fit_ridge(rows.limit(0), 4, "logistic") == [0.0] * 5
    with pytest.raises(ValueError, match="penalty"):
        fit_ridge(rows, 4, "squares", 0.0)


def test_calibration_ranks_by_margin(spark):
    docs = judged(spark, [(1, 0, 1, [900.0]), (1, 1, 0, [950.0]), (1, 2, 0, [-900.0]), (1, 3, 2, [900.0]), (2, 0, 0, [0.0])])
    rows = {(r.qid, r.doc_id): r for r in rank_by_probability(docs, [0.0, 1.0]).collect()}
    assert [rows[1, d]["rank"] for d in range(4)] == [2, 1, 4, 3]
    assert rows[1, 2].probability == 0.0 and rows[1, 1].probability == 1.0
    assert rows[1, 0].mean_probability == 0.75 and rows[1, 0].relevant_share == 0.5
    assert rows[2, 0].probability == 0.5 and not rows[2, 0].relevant
    with pytest.raises(Exception, match="width|values"):
        rank_by_probability(docs, [0.0, 1.0, 2.0]).collect()


def test_correlations_match_numpy(spark):
    random = np.random.default_rng(5)
    x = random.normal(1e6, 1, (200, 4))
    x[:, 1] = x[:, 0] + random.normal(0, 0.1, 200)
    x[:, 2] = 0.1
    docs = judged(spark, [(1, i, 0, v.tolist()) for i, v in enumerate(x)])
    found = {(r.feature_a, r.feature_b): r.correlation for r in feature_correlations(docs, 4).collect()}
    assert len(found) == 6
    for (a, b), value in found.items():
        if 3 in (a, b):
            assert value is None
        else:
            assert value == pytest.approx(np.corrcoef(x[:, a - 1], x[:, b - 1])[0, 1], abs=1e-6)
    assert all(r.correlation is None for r in feature_correlations(docs.limit(1), 4).collect())
    assert feature_correlations(docs.limit(0), 4).count() == 6


def test_contrast_of_relevant_documents(spark):
    docs = judged(spark, [(1, 0, 2, [1.0, 0.5]), (1, 1, 1, [0.0, 0.5]), (1, 2, 0, [-1.0, 0.5]), (2, 0, 1, [1.0, 1.0]),
                          (3, 0, 0, [1.0, 1.0])])
    row, = relevance_contrast(docs).collect()
    assert (row.qid, row.n_relevant, row.n_other, row.contrast, row.distance) == (1, 2, 1, [1.5, 0.0], 1.5)


def test_flattened_records_are_numbered_per_query(spark):
    records = spark.createDataFrame([(1, [(9, 0, [1.0]), (3, 1, [2.0])]), (1, [(5, 2, [3.0])]), (2, [(7, 0, [4.0])])],
                                    "qid long, docs array<struct<doc_id:long,label:int,features:array<double>>>")
    assert {tuple(r)[:4] for r in flatten_queries(records).collect()} == {(1, 0, 3, 1), (1, 1, 5, 2), (1, 2, 9, 0), (2, 0, 7, 0)}


def test_best_model_lists_keep_large_ids_apart(spark):
    low = 2 ** 60
    lines = [(0, "1", str(low + 1), [1.0]), (1, "1", str(low), [1.0]), (2, "1", "4", [-1.0])]
    candidates = spark.createDataFrame(lines, "line_id long, qid string, doc_id string, features array<double>")
    lists = {}
    for r in best_model_lists(candidates, [0.0, 1.0], [0.0, 1.0]).orderBy("model", "rank").collect():
        lists.setdefault(r.model, []).append(int(r.doc_id))
    best_first = [low, low + 1, 4]
    assert lists == {"LIR": best_first, "LR": best_first, "0-1": best_first, "1-0": best_first[::-1]}


def test_query_sizes_add_up_to_the_model_means(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    means = {r.model: r for r in standard.model_comparison(spark, tables).collect()}
    buckets = {}
    for r in standard.query_size_buckets(spark, tables).collect():
        buckets.setdefault(r.model, []).append(r)
    assert set(buckets) == set(means)
    for model, rows in buckets.items():
        n = sum(r.n_queries for r in rows)
        assert n == means[model].n_queries
        for value in ("mean_positional", "mean_graded"):
            assert sum(r.n_queries * r[value] for r in rows) / n == pytest.approx(means[model][value], abs=1e-12)


def test_blend_ends_equal_the_single_models(spark, tmp_dir):
    random = np.random.default_rng(9)
    docs = judged(spark, [(q, d, int(random.integers(0, 3)), random.normal(0, 1, 2).tolist()) for q in range(6) for d in range(7)])
    a, b = [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]
    rows = {r.percent: r for r in experiments.blend_models(docs, a, b, tmp_dir).collect()}
    assert sorted(rows) == list(range(0, 101, 10))
    top = max(r.mean_graded for r in rows.values())
    assert [p for p, r in rows.items() if r.best] == [min(p for p, r in rows.items() if r.mean_graded >= top - 1e-9)]
    for percent, weights in ((0, a), (100, b)):
        alone = experiments.blend_models(docs, weights, weights, f"{tmp_dir}/{percent}", percents=(0,)).first()
        assert (alone.mean_graded, alone.mean_positional) == (rows[percent].mean_graded, rows[percent].mean_positional)
    saved = [float(r.value) for r in spark.read.text(f"{tmp_dir}/models/blend").collect()]
    best = next(p for p, r in rows.items() if r.best)
    assert saved == pytest.approx([0.0, 1 - best / 100, best / 100])
    with pytest.raises(ValueError, match="weights"):
        experiments.blend_models(docs, a, b[:2], tmp_dir)


def test_cross_validation_covers_every_query_once(spark):
    random = np.random.default_rng(4)
    docs = judged(spark, [(q, d, d % 2, random.normal(d % 2, 1, 3).tolist()) for q in (-3, -1, 0, 2, 4) for d in range(6)])
    rows = experiments.cross_validate(docs, folds=2, iterations=2).orderBy("fold").collect()
    assert [(r.fold, r.n_train_queries, r.n_test_queries) for r in rows] == [(0, 2, 3), (1, 3, 2)]
    assert all(0 < r.mean_graded <= 1 and 0 < r.mean_positional <= 1 for r in rows)
    alone, = experiments.cross_validate(docs, folds=1).collect()
    assert (alone.n_train_queries, alone.n_test_queries) == (0, 5)
