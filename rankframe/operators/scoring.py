"""Linear scoring and within-query softmax.

Scores: ``z = w · x`` with ``x = [1, scaled features]``. The weights of a few
models enter the plan as literals, and all of them are scored in one pass over
the documents, without a join. Many models stay in their table: blocks of models
meet blocks of documents, and each two blocks are multiplied in one task.

Softmax: ``p_d = exp(v_d) / Σ_q exp(v)`` is computed as
``exp(v_d - C_q) / Σ exp(v - C_q)`` with a per-query shift ``C_q`` that keeps
every exponent in range, so scores far above 710 or far below -745 stay exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankframe.functions.vectors import check_width, dot_literal, scaled_vector
from rankframe.sources.models import collect_models

# Values within one bucket of this width share a shift, so exp() of the
# shifted value lies in [1, e^BUCKET) and cannot overflow.
_SHIFT_BUCKET = 500.0
#: Models whose weights may stand in a plan as literals.
LITERAL_MODELS = 50
#: Documents and models of one block, about; a task scores one block of each.
BLOCK_DOCS, BLOCK_MODELS = 1000, 1000


def model_inputs(docs: DataFrame, max_abs: Sequence[float], features: str = "features",
                 name: str = "_x") -> DataFrame:
    """Add the model input ``x = [1, v_j / m_j ...]``; rows of another width fail."""
    checked = docs.withColumn("_checked", check_width(features, len(max_abs), "feature vector"))
    return checked.withColumn(name, scaled_vector("_checked", max_abs, bias=True)).drop("_checked")


def linear_score(docs: DataFrame, models: Mapping[str, Sequence[float]] | DataFrame,
                 max_abs: Sequence[float], keys: Sequence[str] = ("qid", "doc_id"),
                 keep: Sequence[str] = (), features: str = "features") -> DataFrame:
    """One row per document and model: ``keys, model, score`` (plus ``keep`` columns).

    ``models`` maps names to weights, or is a table ``model, feature_idx, weight`` of any number of models.
    Every model must have one weight more than the feature width (the bias).
    """
    width = len(max_abs) + 1
    if isinstance(models, DataFrame):
        if models.select("model").distinct().limit(LITERAL_MODELS + 1).count() > LITERAL_MODELS:
            return score_in_blocks(docs, models, max_abs, keys, keep, features)
        models = collect_models(models)
    for name, ws in models.items():
        if len(ws) != width:
            raise ValueError(f"model {name!r} has {len(ws)} weights; the features need {width}")
    if not models:
        raise ValueError("no models to score with")
    x = model_inputs(docs, max_abs, features)
    per_model = F.array(*[F.struct(F.lit(name).alias("model"), dot_literal("_x", ws).alias("score"))
                          for name, ws in models.items()])
    return x.select(*keys, *keep, F.inline(per_model))


def score_in_blocks(docs: DataFrame, weights: DataFrame, max_abs: Sequence[float], keys: Sequence[str] = ("qid", "doc_id"),
                    keep: Sequence[str] = (), features: str = "features", block_docs: int = BLOCK_DOCS,
                    block_models: int = BLOCK_MODELS) -> DataFrame:
    """The scores of :func:`linear_score` for a table of many models, whose weights never reach the driver.

    Documents are copied once for each block of models, and models once for each block of documents, which is
    little beside the scores themselves. ``keys`` should tell documents apart, as they are dealt out by them.
    Terms are added in index order, so the scores equal those of literal weights to the last bit.
    """
    width = len(max_abs) + 1
    x = model_inputs(docs, max_abs, features).select(*keys, *keep, "_x")
    ordered = F.array_sort(F.collect_list(F.struct("feature_idx", "weight")))
    models = weights.groupBy("model").agg(ordered.alias("_w"))
    whole = F.col("_w.feature_idx") == F.sequence(F.lit(0), F.lit(width - 1))
    models = models.select("model", F.when(whole, F.col("_w.weight")).otherwise(F.raise_error(F.concat(
        F.lit("model "), "model", F.lit(f" does not have the weights 0 to {width - 1}")))).alias("_w"))
    doc_blocks = max(1, -(-x.count() // block_docs))
    model_blocks = max(1, -(-weights.select("model").distinct().count() // block_models))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = (x.withColumn("_docs", F.pmod(F.xxhash64(*keys), F.lit(doc_blocks)))
            .withColumn("_models", every(model_blocks)))
    right = (models.withColumn("_models", F.pmod(F.xxhash64("model"), F.lit(model_blocks)))
             .withColumn("_docs", every(doc_blocks)))
    schema = x.select(*keys, *keep).schema.add("model", "string").add("score", "double")
    names = schema.names

    def multiply(some_docs: pa.Table, some_models: pa.Table) -> pa.Table:
        n, m = some_docs.num_rows, some_models.num_rows
        x, w = (np.ascontiguousarray(t[c].combine_chunks().flatten().to_numpy().reshape(-1, width).T)
                for t, c in ((some_docs, "_x"), (some_models, "_w")))
        scores = np.zeros((n, m))
        for own, weight in zip(x, w):
            scores += own[:, None] * weight
        held = some_docs.select(names[:-2]).take(pa.array(np.repeat(np.arange(n), m)))
        model = some_models["model"].take(pa.array(np.tile(np.arange(m), n)))
        return held.append_column("model", model).append_column("score", pa.array(scores.ravel()))
    return (left.groupBy("_docs", "_models").cogroup(right.groupBy("_docs", "_models"))
            .applyInArrow(multiply, schema))


def group_log_sum_exp(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group: ``_shift`` and ``_sum`` with ``Σ exp(v) = exp(_shift) · _sum``.

    Rows are first reduced per (group, value bucket) with map-side partial
    aggregation, so a very large group costs one partial row per task; the
    buckets of a group are then combined around the largest bucket's shift.
    """
    keys = list(keys)
    bucket_shift = F.floor(F.col(value) / F.lit(_SHIFT_BUCKET)) * F.lit(_SHIFT_BUCKET)
    buckets = (df.select(*keys, F.col(value).alias("_v"), bucket_shift.alias("_c"))
               .groupBy(*keys, "_c").agg(F.sum(F.exp(F.col("_v") - F.col("_c"))).alias("_s")))
    top = F.max("_c").over(Window.partitionBy(*keys))
    return (buckets.withColumn("_shift", top)
            .groupBy(*keys).agg(F.first("_shift").alias("_shift"),
                                F.sum(F.col("_s") * F.exp(F.col("_c") - F.col("_shift"))).alias("_sum")))


def softmax_within_groups(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name = exp(value) / Σ exp(value)`` over each group of ``keys``."""
    lse = group_log_sum_exp(df, keys, value)
    return (df.join(lse, list(keys))
            .withColumn(name, F.exp(F.col(value) - F.col("_shift")) / F.col("_sum"))
            .drop("_shift", "_sum"))


def label_softmax(docs: DataFrame) -> DataFrame:
    """``qid, doc_id, p_label``: the target top-one probability within each query."""
    d = docs.select("qid", "doc_id", F.col("label").cast("double").alias("_y"))
    return softmax_within_groups(d, ["qid"], "_y", "p_label").select("qid", "doc_id", "p_label")


def score_softmax(docs: DataFrame, weights: Sequence[float], max_abs: Sequence[float]) -> DataFrame:
    """``qid, doc_id, p_score``: the predicted top-one probability within each query."""
    scores = linear_score(docs, {"m": weights}, max_abs)
    return softmax_within_groups(scores, ["qid"], "score", "p_score").select("qid", "doc_id", "p_score")
