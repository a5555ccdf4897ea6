"""Pointwise models: fitting with Spark ML and ranking candidates with several models.

Pointwise models score each document on its own. Two kinds are fitted on the
scaled training judgments with Spark ML's distributed solvers and saved like
the listwise weights (bias first):

* ``lir`` -- least-squares linear regression of the label;
* ``lr``  -- logistic regression of binary relevance (label above 0).

Ranking uses the linear margin ``w · x`` for both kinds, since the logistic
probability saturates and would create false ties.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankframe.functions.vectors import check_width, dot_literal, scaled_vector
from rankframe.operators.ranking import DEFAULT_MAX_GROUP_ROWS, rank_within_groups
from rankframe.operators.scoring import linear_score
from rankframe.session import materialize


def _training_vectors(docs: DataFrame, max_abs: Sequence[float]) -> DataFrame:
    return docs.select(array_to_vector(scaled_vector("features", max_abs)).alias("_v"),
                       F.col("label").cast("double").alias("_y"))


def pointwise_train_linear(docs: DataFrame, max_abs: Sequence[float]) -> list[float]:
    """Least-squares weights (bias first) of the label on scaled features."""
    lr = LinearRegression(featuresCol="_v", labelCol="_y", regParam=0.0, elasticNetParam=0.0,
                          fitIntercept=True, standardization=True, solver="normal")
    model = lr.fit(_training_vectors(docs, max_abs))
    return [float(model.intercept)] + [float(c) for c in model.coefficients]


def pointwise_train_logistic(docs: DataFrame, max_abs: Sequence[float],
                             max_iter: int = 300, tol: float = 1e-10) -> list[float]:
    """Logistic-regression weights (bias first) of ``label > 0`` on scaled features."""
    data = _training_vectors(docs, max_abs).withColumn("_y", (F.col("_y") > 0).cast("double"))
    lr = LogisticRegression(featuresCol="_v", labelCol="_y", regParam=0.0, elasticNetParam=0.0,
                            fitIntercept=True, standardization=True, maxIter=max_iter, tol=tol,
                            family="binomial")
    model = lr.fit(data)
    return [float(model.intercept)] + [float(c) for c in model.coefficients]


def pointwise_rank(docs: DataFrame, models: Mapping[str, Sequence[float]],
                   max_abs: Sequence[float]) -> DataFrame:
    """``qid, model, doc_ids``: each query's documents by margin, best first.

    The list of a query is one record by definition of the output; it is
    sorted inside the aggregate, ties to the smaller doc_id.
    """
    scores = linear_score(docs, models, max_abs)
    order = F.struct((-F.col("score")).alias("_neg"), F.col("doc_id").alias("doc_id"))
    return (scores.groupBy("qid", "model")
            .agg(F.array_sort(F.collect_list(order)).alias("_l"))
            .select("qid", "model", F.col("_l.doc_id").alias("doc_ids")))


def score_candidates(candidates: DataFrame, models: Mapping[str, Sequence[float]],
                     width: int | None = None) -> DataFrame:
    """``line_id, qid, doc_id, model, score``: ``w0 + Σ w_j v_j`` on unscaled values."""
    widths = {len(ws) for ws in models.values()}
    if len(widths) != 1:
        raise ValueError("models differ in width")
    model_width = widths.pop()
    if width is not None and model_width != width + 1:
        raise ValueError(f"models have {model_width} weights; candidates need {width + 1}")
    x = candidates.withColumn("_f", check_width("features", model_width - 1, "candidate vector"))
    x = x.withColumn("_x", F.concat(F.array(F.lit(1.0)), F.col("_f")))
    per_model = F.array(*[F.struct(F.lit(n).alias("model"), dot_literal("_x", ws).alias("score"))
                          for n, ws in models.items()])
    return x.select("line_id", "qid", "doc_id", F.inline(per_model))


def rank_candidates(scores: DataFrame, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """``qid, model, rank, doc_id`` by score descending, ties to the smaller numeric doc id."""
    ranked = rank_within_groups(
        scores.withColumn("_num", F.col("doc_id").cast("long")), ["qid", "model"],
        [F.col("score").desc(), F.col("_num").asc(), F.col("line_id").asc()], "rank",
        max_group_rows)
    return ranked.select("qid", "model", "rank", "doc_id")


def best_model_lists(candidates: DataFrame, linear: Sequence[float], logistic: Sequence[float],
                     max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """The four named lists per query from a linear and a logistic model.

    * ``LIR``: by the linear score, best first;
    * ``LR``: by the logistic margin, best first;
    * ``0-1``: the logistic model's relevance decision (margin above 0) first,
      then the linear score within each class;
    * ``1-0``: the ``0-1`` list reversed, the worst-first floor.

    Ties go to the smaller numeric doc id (the larger one in ``1-0``).
    """
    if len(linear) != len(logistic):
        raise ValueError("models differ in width")
    x = candidates.withColumn("_f", check_width("features", len(linear) - 1, "candidate vector"))
    x = x.withColumn("_x", F.concat(F.array(F.lit(1.0)), F.col("_f")))
    both = x.select("line_id", "qid", "doc_id", dot_literal("_x", linear).alias("LIR"),
                    dot_literal("_x", logistic).alias("LR"))
    cls = (F.col("LR") > 0).cast("double")
    num, line, zero = F.col("doc_id").cast("long"), F.col("line_id"), F.lit(0.0)
    # Every list's order as the same four ascending keys, so one ranking
    # pass over (qid, list) serves all four lists.
    orders = {"LIR": (-F.col("LIR"), zero, num, line),
              "LR": (-F.col("LR"), zero, num, line),
              "0-1": (-cls, -F.col("LIR"), num, line),
              "1-0": (cls, F.col("LIR"), -num, -line)}
    per_list = F.array(*[F.struct(F.lit(name).alias("model"), *[k.alias(f"_k{i}") for i, k in
                                                                enumerate(keys)])
                         for name, keys in orders.items()])
    rows = both.select("qid", "doc_id", F.inline(per_list))
    ranked = rank_within_groups(rows, ["qid", "model"], ["_k0", "_k1", "_k2", "_k3"], "rank",
                                max_group_rows)
    return ranked.select("qid", "model", "rank", "doc_id")



def rank_by_probability(docs: DataFrame, weights: Sequence[float],
                        max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """Documents ranked by a logistic model, with what it predicts and what was judged.

    Adds ``rank``, ``margin``, ``probability`` and ``relevant`` to each document, and the query's means
    of the last two: the closer these are, the better the model is calibrated there. Documents are
    ranked by margin, since large margins have equal probabilities.
    """
    x = docs.withColumn("_f", check_width("features", len(weights) - 1, "candidate vector"))
    x = x.withColumn("_x", F.concat(F.array(F.lit(1.0)), F.col("_f")))
    scored = x.select("qid", "doc_id", dot_literal("_x", weights).alias("margin"), (F.col("label") > 0).alias("relevant"))
    scored = materialize(scored.withColumn("probability", 1 / (1 + F.exp(-F.col("margin")))), "margins")
    means = scored.groupBy("qid").agg(F.avg("probability").alias("mean_probability"),
                                      F.avg(F.col("relevant").cast("double")).alias("relevant_share"))
    ranked = rank_within_groups(scored, ["qid"], [F.col("margin").desc(), F.col("doc_id").asc()],
                                max_group_rows=max_group_rows)
    return ranked.join(means, "qid").select("qid", "doc_id", "rank", "margin", "probability", "relevant",
                                            "mean_probability", "relevant_share")
