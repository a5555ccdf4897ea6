"""Positional NDCG@5 on small hand-made rankings."""

import math

import pytest

from rankframe.operators.metrics import positional_ndcg
from rankframe.plans.jobs import pointwise_evaluate_job


def _ndcg(spark, ranking, ideal):
    """Documents named by id; ``ideal`` lists them by ascending label, ``ranking`` by ascending score."""
    docs = spark.createDataFrame([(1, d, i) for i, d in enumerate(ideal)],
                                 "qid long, doc_id long, label int")
    scores = spark.createDataFrame([(1, d, "m", float(i)) for i, d in enumerate(ranking)],
                                   "qid long, doc_id long, model string, score double")
    return positional_ndcg(scores, docs).first()["ndcg"]


@pytest.mark.parametrize("ranking, ideal, expected", [
    ([2, 3, 1, 4, 5], [1, 2, 3, 4, 5], 0.940102849),
    ([2, 1, 3, 4, 5], [1, 2, 3, 4, 5], 1.0),
    ([5, 4, 3, 2, 1], [1, 2, 3, 4, 5], 0.734060709),
    ([0, 1, 2, 3, 4, 7, 6, 5], list(range(8)), 1.0),
])
def test_score_rankings(spark, ranking, ideal, expected):
    assert _ndcg(spark, ranking, ideal) == pytest.approx(expected, abs=1e-9)


def _lists(spark, lists):
    # Made-up judged lines and ranking lines: three documents with labels 3, 2, 1.
    judged = spark.createDataFrame([(0, "test.txt", "3 qid:1 1:1"), (1, "test.txt", "2 qid:1 1:2"),
                                    (2, "test.txt", "1 qid:1 1:3")],
                                   "line_id long, file string, value string")
    lines = spark.createDataFrame([(i, f"1\t{{LIR=[{', '.join(map(str, ids))}]}}")
                                   for i, ids in enumerate(lists)], "line_id long, value string")
    return pointwise_evaluate_job(judged, lines).first()


def test_short_list(spark):
    # Best-first ideal: doc 0 (label 3), doc 1, doc 2; the list holds only doc 0.
    row = _lists(spark, [[0]])
    assert row["mean_ndcg"] == pytest.approx(0.532771697, abs=1e-9)


def test_unjudged_id_gains_zero(spark):
    row = _lists(spark, [[9, 0, 1]])
    idcg = 3 + 2 + 1 / math.log2(3)
    assert row["mean_ndcg"] == pytest.approx((0 + 3 + 2 / math.log2(3)) / idcg, abs=1e-12)


def test_repeated_id_list_left_out(spark):
    row = _lists(spark, [[0, 0, 0], [0, 1, 2]])
    assert row["n_queries"] == 1 and row["mean_ndcg"] == pytest.approx(1.0)
