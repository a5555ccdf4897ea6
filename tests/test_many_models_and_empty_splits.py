"""Scoring with many models, ideal positions, the stored training layout, parameters and tables without test rows."""
import os
import random

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from rankframe.operators import metrics, scoring
from rankframe.operators.listwise import QueryLayout
from rankframe.operators.ranking import rank_within_groups, top_k_per_group
from rankframe.plans import standard


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [(q, d, rng.randrange(4), [rng.choice([0.0, -1.5, 2.0, rng.random()]) for _ in range(5)])
            for q in range(12) for d in rng.sample(range(900), rng.randrange(1, 40))]
    return spark.createDataFrame(rows, "qid long, doc_id long, label int, features array<double>").cache()


def test_blocks_of_models_give_the_scores_of_literal_weights(spark, docs):
    rng = random.Random(2)
    models = {f"m{i}": [rng.uniform(-1, 1) for _ in range(6)] for i in range(60)}
    table = spark.createDataFrame([(m, k, w) for m, ws in models.items() for k, w in enumerate(ws)],
                                  "model string, feature_idx int, weight double").repartition(3)
    scale = [1.0, 2.0, 0.0, 1.5, 2.0]
    order = ["qid", "doc_id", "model"]
    want = scoring.linear_score(docs, models, scale, keep=["label"]).orderBy(order).collect()
    assert scoring.linear_score(docs, table, scale, keep=["label"]).orderBy(order).collect() == want
    small = scoring.score_in_blocks(docs, table, scale, keep=["label"], block_docs=30, block_models=7)
    assert small.orderBy(order).collect() == want
    few = table.where("model in ('m1', 'm2')")
    assert scoring.linear_score(docs, few, scale).count() == 2 * docs.count()
    with pytest.raises(Exception, match="does not have the weights"):
        scoring.score_in_blocks(docs, table.where("model <> 'm3' or feature_idx <> 2"), scale).collect()


@pytest.mark.parametrize("direction", ["asc", "desc"])
def test_ideal_positions_are_those_of_the_full_order(docs, direction):
    scores = docs.select("qid", "doc_id", F.lit("m").alias("model"), F.hash("doc_id").alias("score"))
    top = top_k_per_group(scores, ["qid"], ["score"], 5)
    label = F.col("label").asc() if direction == "asc" else F.col("label").desc()
    ranked = rank_within_groups(docs, ["qid"], [label, "doc_id"], "ideal").join(metrics.query_sizes(docs), "qid")
    want = top.join(ranked, ["qid", "doc_id"]).select("qid", "doc_id", "ideal", "n_docs").orderBy("qid", "doc_id")
    found = top.select("qid", "doc_id").join(metrics.ideal_positions(top, docs, direction), ["qid", "doc_id"])
    assert found.orderBy("qid", "doc_id").collect() == want.collect()


def test_training_layout_is_read_again_from_its_buckets(spark, docs):
    layout = QueryLayout(docs, [2.0] * 5, n_partitions=4)
    weights = [0.0, 0.3, -0.2, 0.1, 0.5, -0.4]
    loss, gradient = layout.loss_and_gradient(weights)
    for _ in range(2):  # from the cache, then from the files
        plan = layout.docs.groupBy("qid", "part").count()._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert layout.loss_and_gradient(weights) == (pytest.approx(loss), pytest.approx(gradient))
        layout.docs.unpersist(blocking=True)
        layout.docs = spark.table(layout.table).withColumn("_xv", array_to_vector("_x"))
    table = layout.table
    layout.release()
    assert not spark.catalog.tableExists(table)


@pytest.fixture(scope="module")
def training_only(spark, data_dir, tmp_path_factory):
    """The small tables with training judgments only."""
    folder = str(tmp_path_factory.mktemp("tables"))
    source = os.path.join(data_dir, "sf0.001")
    rows = spark.read.parquet(f"{source}/judgments.parquet")
    rows.where(F.trim(F.lower("split")) == "train").write.parquet(f"{folder}/judgments.parquet")
    spark.read.parquet(f"{source}/model_files.parquet").write.parquet(f"{folder}/model_files.parquet")
    return folder


@pytest.mark.parametrize("name", [
    "model_comparison", "ndcg_per_query", "top_k_per_query", "evaluate_from_table", "query_size_buckets",
    "pointwise_rank", "worst_queries", "linear_score", "rank_by_score", "graded_ndcg", "ndcg_curve", "query_wins",
    "evaluate_with_train_scale"])
def test_no_test_judgments_give_no_rows(spark, training_only, name):
    assert getattr(standard, name)(spark, training_only).count() == 0


def test_models_agree_on_nothing_without_test_judgments(spark, training_only):
    rows = standard.model_overlap_at_k(spark, training_only).collect()
    assert {(r["n_queries"], r["mean_overlap"]) for r in rows} <= {(0, 0.0)}


def test_parameters_reach_the_jobs(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    train = standard.feature_max_abs(spark, tables, split="train").toPandas().set_index("feature_idx").max_abs
    whole = standard.feature_max_abs(spark, tables).toPandas().set_index("feature_idx").max_abs
    assert (train <= whole).all() and (train < whole).any()
    scaled = standard.max_abs_scale(spark, tables, split="vali")
    assert scaled.count() == standard.ideal_ranking(spark, tables, split="vali").count()
    assert scaled.select(F.max(F.array_max(F.transform("features", F.abs)))).first()[0] == 1.0
    assert standard.top_k_per_query(spark, tables, k=2, split="vali").agg(F.max("rank")).first()[0] == 2
    history = standard.training_loss_history(spark, tables, split="vali", iterations=2, step=1e-5).collect()
    steps = standard.listwise_train(spark, tables, split="vali", iterations=2, step=1e-5)
    assert [r["iteration"] for r in history] == [1, 2] and steps.count() == 2 * 137
    loss = standard.listwise_loss(spark, tables, split="vali", model="zero").agg(F.sum("loss")).first()[0]
    assert history[0]["loss"] == pytest.approx(loss)
    gradient = standard.listwise_gradient(spark, tables, split="vali", model="zero").toPandas().gradient
    assert history[0]["grad_norm"] == pytest.approx((gradient ** 2).sum() ** .5)
    assert {r["model"] for r in standard.pointwise_rank(spark, tables, models=["zero"]).collect()} == {"zero"}
    assert {s for s, in standard.stream_scoring(spark, tables, model="zero").select("score").distinct().collect()} == {0.0}
    ideal = [standard.graded_ndcg(spark, tables, k=k).agg(F.max("idcg")).first()[0] for k in (1, 5)]
    assert ideal[0] < ideal[1]
