"""Tuning for NDCG against a plain computation that grades every changed model by itself."""
import math
import os

import numpy as np
import pytest

from rankframe.operators import tuning
from rankframe.plans import standard


def mean_ndcg(docs, weights, k=5):
    """``docs``: (qid, doc_id, label, features); features are scaled by their largest absolute value."""
    scale = np.abs([d[3] for d in docs]).max(axis=0)
    scale[scale == 0] = 1
    total = []
    for q in sorted({d[0] for d in docs}):
        own = [d for d in docs if d[0] == q]
        dcg = lambda order: sum((2 ** d[2] - 1) / math.log2(i + 2) for i, d in enumerate(order[:k]))
        ideal = dcg(sorted(own, key=lambda d: -d[2]))
        ranked = sorted(own, key=lambda d: (-(weights[0] + np.divide(d[3], scale) @ weights[1:]), d[1]))
        total.append(dcg(ranked) / ideal if ideal else 0.0)
    return float(np.mean(total))


def expected(train, vali, weights, rounds, changes):
    weights, rows, step = np.array(weights, float), [], (None, None)
    for number in range(rounds + 1):
        now = mean_ndcg(train, weights)
        rows.append((number, *step, now, mean_ndcg(vali, weights)))
        trials = {(j, c): mean_ndcg(train, weights + c * np.eye(len(weights))[j])
                  for j in range(1, len(weights)) for c in changes}
        if max(trials.values()) <= now + 1e-9:
            break
        step = min(t for t, mean in trials.items() if mean >= max(trials.values()) - 1e-9)
        weights[step[0]] += step[1]
    return rows[:rounds + 1]


@pytest.mark.parametrize("part_docs", [2000, 4])
def test_rounds_match_plain_trials(spark, part_docs):
    random = np.random.default_rng(7)
    make = lambda sizes: [(q, d, int(random.integers(0, 1 if q == 3 else 5)), random.normal(size=4).tolist())
                          for q, n in sizes.items() for d in range(n)]
    train, vali = make({1: 30, 2: 9, 3: 4, 4: 1, 5: 12}), make({1: 8, 7: 11})
    frames = [spark.createDataFrame(x, "qid long, doc_id long, label int, features array<double>") for x in (train, vali)]
    start, changes = [0.5, 0.2, -0.3, 0.0, 0.1], (0.1, -0.1, 0.4)
    weights, rows = tuning.tune_for_ndcg(*frames, start, 3, changes, part_docs=part_docs)
    wanted = expected(train, vali, start, 3, changes)
    assert [r[:3] for r in rows] == [r[:3] for r in wanted] and len(rows) > 2
    assert np.allclose([r[3:] for r in rows], [r[3:] for r in wanted], atol=1e-12)
    assert weights[0] == 0.5 and np.isclose(sum(weights) - sum(start), sum(r[2] for r in rows[1:]))


def test_splits_without_queries_and_other_widths(spark):
    docs = spark.createDataFrame([(1, 1, 2, [1.0, 2.0]), (1, 2, 0, [2.0, 1.0])],
                                 "qid long, doc_id long, label int, features array<double>")
    _, rows = tuning.tune_for_ndcg(docs.limit(0), docs, [0.0, 1.0, 0.0])
    assert rows == [(0, None, None, None, pytest.approx(1 / math.log2(3)))]
    with pytest.raises(Exception, match="feature"):
        tuning.tune_for_ndcg(docs, docs, [0.0, 1.0])


def test_first_round_grades_the_saved_model(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    rows = standard.tune_for_ndcg(spark, tables, rounds=1, changes=(0.1,)).collect()
    for split, column in (("train", "mean_train"), ("vali", "mean_vali")):
        graded = standard.graded_ndcg(spark, tables, split).where("model = 'listwise-a'").toPandas()
        assert rows[0][column] == pytest.approx(graded.ndcg.mean(), abs=1e-12)
    assert rows[-1]["mean_train"] >= rows[0]["mean_train"]
