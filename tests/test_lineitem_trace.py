"""Training and evaluation on a ranking table derived from lineitem.

Queries are parts, documents their line items in a fixed order, the label a
function of the quantity; so the numbers check mechanics, not model quality.
"""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from rankframe.operators.features import fit_max_abs
from rankframe.operators.listwise import QueryLayout, listwise_train
from rankframe.operators.metrics import graded_ndcg, positional_ndcg
from rankframe.operators.scoring import linear_score
from rankframe.session import read_table


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    li = read_table(spark, os.path.join(data_dir, "sf0.01"), "lineitem")
    w = Window.partitionBy("l_partkey").orderBy("l_orderkey", "l_linenumber", "l_extendedprice")
    q = F.col("l_quantity").cast("double")
    return li.select(
        F.col("l_partkey").cast("long").alias("qid"),
        (F.row_number().over(w) - 1).cast("long").alias("doc_id"),
        F.floor((q - 1) / 10).cast("int").alias("label"),
        F.array(q, F.col("l_extendedprice").cast("double"), F.col("l_discount").cast("double"),
                F.col("l_tax").cast("double")).alias("features")).cache()


def _means(docs, weights, stats):
    scores = linear_score(docs, {"m": weights}, stats, keep=["label"])
    pos = positional_ndcg(scores, docs).agg(F.avg("ndcg")).first()[0]
    gra = graded_ndcg(scores, docs).agg(F.avg("ndcg")).first()[0]
    return pos, gra


def test_three_iterations(docs):
    stats = fit_max_abs(docs)
    layout = QueryLayout(docs, stats)
    try:
        run = listwise_train(layout, 3, 1 / 2000)
    finally:
        layout.release()
    w = run.final
    assert w[1:] == pytest.approx([0.787587838, 0.002726652, -0.000107834, 0.004358479], abs=1e-9)
    assert abs(w[0]) < 1e-12
    assert _means(docs, [0.0] * 5, stats) == pytest.approx((0.639432, 0.355392), abs=1e-6)
    assert _means(docs, w, stats) == pytest.approx((0.956015, 1.0), abs=1e-6)
