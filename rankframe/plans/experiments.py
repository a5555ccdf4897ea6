"""Experiments that train or mix several models and compare them on held-out queries."""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankframe import FEATURE_WIDTH
from rankframe.operators.features import fit_max_abs, max_abs_scale, scale_within_queries
from rankframe.operators.listwise import QueryLayout, listwise_train
from rankframe.operators.metrics import graded_ndcg, mean_ndcg, model_comparison, positional_ndcg
from rankframe.operators.ridge import fit_ridge, loss_sums
from rankframe.operators.scoring import linear_score
from rankframe.plans.jobs import judged_file, score_and_grade, train_listwise, write_table
from rankframe.session import materialize
from rankframe.sources.exports import binarize_label, printed_features
from rankframe.sources.models import model_save, weights_frame


def mean_metrics(per_query: DataFrame, *by: str) -> DataFrame:
    """``n_queries``, ``mean_positional`` and ``mean_graded`` of per-query metrics."""
    return per_query.groupBy(*by).agg(F.count(F.lit(1)).alias("n_queries"),
                                      F.avg("ndcg_positional").alias("mean_positional"),
                                      F.avg("ndcg_graded").alias("mean_graded"))


def listwise_vs_pointwise(lines: DataFrame, out_dir: str, penalty: float = 1e-3, iterations: int = 10,
                          step: float = 1e-4, k: int = 5) -> DataFrame:
    """Train a listwise, a linear (``lir``) and a logistic (``lr``) model and grade them on the test lines.

    The pointwise models see what the text exports print: binary labels and values of two decimals. The
    models are saved under ``<out_dir>/models``, their mean NDCG as text under ``<out_dir>/mean_ndcg``.
    """
    spark = lines.sparkSession
    train = judged_file(lines, "train.txt")
    run, stats = train_listwise(train, iterations, step)
    printed = materialize(printed_features(train, stats).select("features", binarize_label().alias("target")), "printed")
    models = {"listwise": run.final, "lir": fit_ridge(printed, len(stats), "squares", penalty),
              "lr": fit_ridge(printed, len(stats), "logistic", penalty)}
    for name, weights in models.items():
        model_save(weights, os.path.join(out_dir, "models", name), spark)

    test = judged_file(lines, "test.txt")
    stats = fit_max_abs(test, width=FEATURE_WIDTH)
    scores = linear_score(test, {"listwise": models.pop("listwise")}, stats, keep=["label"]).unionByName(
        linear_score(printed_features(test, stats), models, [0.0] * len(stats), keep=["label"]))
    scores = materialize(scores, "scores")
    result = write_table(model_comparison(positional_ndcg(scores, test, k), graded_ndcg(scores, test, k)),
                         os.path.join(out_dir, "table"))
    (result.coalesce(1).sortWithinPartitions("model")
     .select(F.concat_ws("\t", "model", "mean_positional", "mean_graded").alias("value"))
     .write.mode("overwrite").text(os.path.join(out_dir, "mean_ndcg")))
    return result


def cross_validate(current: DataFrame, folds: int = 5, iterations: int = 10, step: float = 1e-4,
                   k: int = 5) -> DataFrame:
    """Train on all folds but one and grade on that one, for every fold that holds a query.

    A query belongs to fold ``qid`` modulo ``folds``. Either side is scaled by its own largest values.
    Without queries to train on, the weights are 0.
    """
    fold = F.pmod("qid", F.lit(folds)).cast("int")
    docs = materialize(current.select("qid", "doc_id", "label", "features", fold.alias("fold")), "folds")
    queries = {r["fold"]: r["n"] for r in docs.groupBy("fold").agg(F.count_distinct("qid").alias("n")).collect()}
    rows = []
    for held_out, n_test in sorted(queries.items()):
        test = docs.where(F.col("fold") == held_out)
        n_train = sum(queries.values()) - n_test
        stats = fit_max_abs(test)
        weights = [0.0] * (len(stats) + 1)
        if n_train and iterations:
            train = docs.where(F.col("fold") != held_out).drop("fold")
            layout = QueryLayout(train, fit_max_abs(train))
            try:
                weights = listwise_train(layout, iterations, step).final
            finally:
                layout.release()
        mean = mean_metrics(score_and_grade(test, {"m": weights}, stats, k)).first()
        rows.append((held_out, n_train, n_test, mean["mean_positional"], mean["mean_graded"]))
    return current.sparkSession.createDataFrame(
        rows, "fold int, n_train_queries long, n_test_queries long, mean_positional double, mean_graded double")


def blend_models(docs: DataFrame, a: Sequence[float], b: Sequence[float], out_dir: str,
                 percents: Sequence[int] = tuple(range(0, 101, 10)), k: int = 5) -> DataFrame:
    """Grade mixes of two weight vectors on ``docs`` and save the best one under ``<out_dir>/models/blend``.

    A mix of p percent takes that share of ``b`` and the rest of ``a``. The best has the highest mean
    graded NDCG; of equals (within 1e-9) the smallest percent wins.
    """
    if len(a) != len(b):
        raise ValueError(f"the models have {len(a)} and {len(b)} weights")
    spark = docs.sparkSession
    mixes = {p: [(1 - p / 100) * x + p / 100 * y for x, y in zip(a, b)] for p in percents}
    docs = materialize(docs, "blend-docs")
    per_query = score_and_grade(docs, {str(p): w for p, w in mixes.items()}, fit_max_abs(docs, width=len(a) - 1), k)
    found = {int(r["model"]): r for r in mean_metrics(per_query, "model").collect()}
    grades = {p: found[p]["mean_graded"] if p in found else 0.0 for p in mixes}
    best = min(p for p, grade in grades.items() if grade >= max(grades.values()) - 1e-9)
    model_save(mixes[best], os.path.join(out_dir, "models", "blend"), spark)
    rows = [(p, found[p]["n_queries"], found[p]["mean_positional"], found[p]["mean_graded"], p == best)
            if p in found else (p, 0, None, None, p == best) for p in mixes]
    return spark.createDataFrame(
        rows, "percent int, n_queries long, mean_positional double, mean_graded double, best boolean")


def penalty_sweep(lines: DataFrame, penalties: Sequence[float] = (1e-4, 1e-3, 1e-2, 1e-1, 1.0), k: int = 5) -> DataFrame:
    """Grade linear (``lir``) and logistic (``lr``) models of several penalties on the validation lines.

    The models are trained as in :func:`listwise_vs_pointwise`. ``best`` marks each model's highest mean graded
    NDCG; of equals (within 1e-9) the smallest penalty wins. Without validation queries nothing is best.
    """
    spark = lines.sparkSession
    penalties = sorted(set(penalties))
    train = materialize(judged_file(lines, "train.txt"), "train-lines")
    printed = materialize(printed_features(train, fit_max_abs(train, width=FEATURE_WIDTH))
                          .select("features", binarize_label().alias("target")), "printed")
    kinds = {"lir": "squares", "lr": "logistic"}
    models = {f"{name} {p!r}": fit_ridge(printed, FEATURE_WIDTH, loss, p) for name, loss in kinds.items() for p in penalties}

    vali = materialize(judged_file(lines, "vali.txt"), "validation-lines")
    vali = materialize(printed_features(vali, fit_max_abs(vali, width=FEATURE_WIDTH)), "validation-printed")
    per_query = score_and_grade(vali, models, [0.0] * FEATURE_WIDTH, k)
    found = {r["model"]: r for r in mean_metrics(per_query, "model").collect()}
    rows = []
    for name in kinds:
        graded = {p: found[f"{name} {p!r}"] for p in penalties if f"{name} {p!r}" in found}
        highest = max((r["mean_graded"] for r in graded.values()), default=None)
        best = min((p for p, r in graded.items() if r["mean_graded"] >= highest - 1e-9), default=None)
        rows += [(name, p, *graded[p][1:], p == best) if p in graded else (name, p, 0, None, None, False) for p in penalties]
    return spark.createDataFrame(
        rows, "model string, penalty double, n_queries long, mean_positional double, mean_graded double, best boolean")


def compare_feature_scaling(train: DataFrame, test: DataFrame, out_dir: str, iterations: int = 10, step: float = 1e-4,
                            k: int = 5) -> DataFrame:
    """Train and grade the listwise model on features scaled over all documents (``dataset``) and within each ``query``.

    Scaling within queries needs no statistics of the training data when the model is used. Both models are
    saved under ``<out_dir>/models``. Without documents to train on, the job fails.
    """
    spark = train.sparkSession
    columns = ["qid", "doc_id", "label", "features"]
    train, test = (materialize(docs.select(columns), "scaling") for docs in (train, test))
    if train.isEmpty():
        raise ValueError("there are no documents to train on")
    unscaled = [0.0] * FEATURE_WIDTH
    sides = {"dataset": (train, test, None, fit_max_abs(test, width=FEATURE_WIDTH)),
             "query": (scale_within_queries(train), materialize(scale_within_queries(test), "scaled"), unscaled, unscaled)}
    rows = []
    for name, (fitted, graded, train_stats, test_stats) in sides.items():
        weights = train_listwise(fitted, iterations, step, train_stats)[0].final
        model_save(weights, os.path.join(out_dir, "models", name), spark)
        rows.append((name, *mean_metrics(score_and_grade(graded, {name: weights}, test_stats, k)).first()))
    return spark.createDataFrame(rows, "scaling string, n_queries long, mean_positional double, mean_graded double")


def select_features(train: DataFrame, vali: DataFrame, most: int = 20, k: int = 5) -> DataFrame:
    """Add the feature that helps a linear model most, step by step, and grade each model on ``vali``.

    ``mse`` is the smallest mean squared error that a model with a bias and the features so far reaches on
    ``train``. Of equal features (within 1e-9) the first is taken; it ends when none lowers the error further.
    One pass over the documents gives the products of all features, from which every error follows.
    """
    spark = train.sparkSession
    train, vali = (materialize(docs.select("qid", "doc_id", "label", "features"), "selection") for docs in (train, vali))
    scaled = max_abs_scale(train, fit_max_abs(train, width=FEATURE_WIDTH))
    n, squares, gradient, curvature = loss_sums(scaled.select("features", F.col("label").alias("target")),
                                                np.zeros(FEATURE_WIDTH + 1), "squares")
    schema = "step int, feature_idx int, mse double, mean_graded double"
    if not n:
        return spark.createDataFrame([], schema)
    products, with_label = curvature / (2 * n), -gradient / (2 * n)
    chosen, steps, models = [0], [], {}
    error = squares / n - with_label[0] ** 2
    while len(steps) < most:
        # What the chosen features leave unexplained of the others, and of their product with the label.
        explained = np.linalg.solve(products[np.ix_(chosen, chosen)], products[chosen])
        left = np.diag(products) - (products[chosen] * explained).sum(axis=0)
        gain = np.where(left > 1e-10 * np.diag(products), (with_label - with_label[chosen] @ explained) ** 2
                        / np.maximum(left, 1e-300), 0.0)
        gain[chosen] = 0.0
        if gain.max() <= 1e-9:
            break
        following = int(np.flatnonzero(gain >= gain.max() - 1e-9)[0])
        chosen.append(following)
        error -= gain[following]
        weights = np.zeros(FEATURE_WIDTH + 1)
        weights[chosen] = np.linalg.solve(products[np.ix_(chosen, chosen)], with_label[chosen])
        steps.append((len(chosen) - 1, following, float(error)))
        models[str(len(steps))] = weights.tolist()
    if not models:
        return spark.createDataFrame([], schema)
    scores = linear_score(vali, weights_frame(spark, models), fit_max_abs(vali, width=FEATURE_WIDTH), keep=["label"])
    means = {r["model"]: r["mean_ndcg"] for r in mean_ndcg(graded_ndcg(scores, vali, k), ["model"]).collect()}
    return spark.createDataFrame([(*row, means.get(str(row[0]))) for row in steps], schema)
