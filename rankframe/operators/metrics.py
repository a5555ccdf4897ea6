"""Ranking metrics per query and model.

Two NDCG variants are provided.

*Positional* NDCG (the metric the listwise jobs report): documents are ranked
by score and by label, both **ascending**, ties to the smaller doc_id; a
document's gain is ``n - ideal + 1`` where ``ideal`` is its position in the
label order; the discount is ``max(1, log2 rank)``, so ranks 1 and 2 are both
undiscounted. It therefore grades the k lowest-scored documents.

*Graded* NDCG (the usual one): best first, gain ``2^label - 1``, discount
``log2(rank + 1)``, and 0 for a query whose labels are all 0.

Only the top k of each (query, model) enter a DCG, so the score side uses a
window group limit; the positional metric also needs each top-k document's
position in the full label order, which comes from counts of the documents
before it, without ranking the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankframe.operators.ranking import direction_order, top_k_per_group


def _log2(c: Column) -> Column:
    return F.log2(c)


def positional_discount(rank: Column) -> Column:
    return F.greatest(F.lit(1.0), _log2(rank.cast("double")))


def graded_discount(rank: Column) -> Column:
    return _log2(rank.cast("double") + F.lit(1.0))


def graded_gain(label: Column) -> Column:
    return F.pow(F.lit(2.0), label.cast("double")) - F.lit(1.0)


def positional_gain(n: Column, ideal: Column) -> Column:
    """Gain of a document at 1-based ideal position ``ideal`` in a query of ``n``: n - ideal + 1."""
    return (n - ideal + F.lit(1)).cast("double")


def dcg_at_k(ranked: DataFrame, keys: Sequence[str], gain: Column, discount, k: int) -> DataFrame:
    """Per group: ``dcg = Σ_{rank <= k} gain / discount(rank)`` over rows with a ``rank`` column."""
    term = F.when(F.col("rank") <= F.lit(int(k)), gain / discount(F.col("rank"))).otherwise(F.lit(0.0))
    return ranked.groupBy(*keys).agg(F.sum(term).alias("dcg"))


def positional_idcg(n: Column, k: int) -> Column:
    """``Σ_{i=1}^{min(k,n)} (n - i + 1) / max(1, log2 i)`` for a query of n documents."""
    return F.aggregate(F.sequence(F.lit(1), F.least(F.lit(int(k)), n.cast("int"))), F.lit(0.0),
                       lambda acc, i: acc + (n - i + F.lit(1)).cast("double")
                       / F.greatest(F.lit(1.0), F.log2(i.cast("double"))))


def query_sizes(docs: DataFrame) -> DataFrame:
    """``qid, n_docs`` of the judged documents."""
    return docs.groupBy("qid").agg(F.count(F.lit(1)).alias("n_docs"))


def ideal_positions(top: DataFrame, docs: DataFrame, direction: str = "asc") -> DataFrame:
    """Where the documents of ``top`` (``qid``, ``doc_id``) stand when their query is ordered by label.

    Returns ``qid, doc_id, ideal, n_docs``. The ids in ``top`` cut each query's documents into cells of one
    label and one range of ids. A document of ``top`` is the first of its cell, so the cells before it hold
    just the documents before it. Only cells are shuffled and ordered, never all documents of a query. Rows of
    cells that begin with another document are of no use, and go when the result is joined to ``top``.
    """
    ids = top.groupBy("qid").agg(F.array_sort(F.collect_set("doc_id")).alias("_ids"))
    cells = (docs.select("qid", "doc_id", "label").join(ids, "qid")
             .withColumn("_cell", F.size(F.filter("_ids", lambda x: x <= F.col("doc_id"))))
             .groupBy("qid", "label", "_cell").agg(F.count(F.lit(1)).alias("_n"), F.min("doc_id").alias("doc_id")))
    query = Window.partitionBy("qid")
    before = query.orderBy(direction_order("label", direction, "_cell")).rowsBetween(Window.unboundedPreceding, -1)
    return cells.select("qid", "doc_id", (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).alias("ideal"),
                        F.sum("_n").over(query).alias("n_docs"))


def positional_ndcg(scores: DataFrame, docs: DataFrame, k: int = 5,
                    score_direction: str = "asc", ideal_direction: str = "asc") -> DataFrame:
    """``qid, model, n_docs, dcg, idcg, ndcg`` of the positional metric.

    ``scores`` has ``qid, doc_id, model, score``; ``docs`` has ``qid, doc_id, label``.
    """
    top = top_k_per_group(scores.select("qid", "doc_id", "model", "score"), ["qid", "model"],
                          direction_order("score", score_direction), k, "rank")
    gains = (top.join(ideal_positions(top, docs, ideal_direction), ["qid", "doc_id"])
             .select("qid", "model", "n_docs",
                     (positional_gain(F.col("n_docs"), F.col("ideal"))
                      / positional_discount(F.col("rank"))).alias("_g")))
    return (gains.groupBy("qid", "model")
            .agg(F.first("n_docs").alias("n_docs"), F.sum("_g").alias("dcg"))
            .withColumn("idcg", positional_idcg(F.col("n_docs"), k))
            .withColumn("ndcg", F.col("dcg") / F.col("idcg"))
            .select("qid", "model", "n_docs", "dcg", "idcg", "ndcg"))


def graded_ndcg_at(scores: DataFrame, docs: DataFrame, ks: Sequence[int] = (5,)) -> DataFrame:
    """``qid, model, k, n_docs, dcg, idcg, ndcg`` of the graded metric at each cutoff.

    ``scores`` has ``qid, doc_id, model, score, label``; ``docs`` has
    ``qid, doc_id, label``. One pass over the top ``max(ks)`` rows serves
    every cutoff.
    """
    ks = sorted({int(k) for k in ks})
    kmax = ks[-1]
    top = top_k_per_group(scores.select("qid", "doc_id", "model", "score", "label"),
                          ["qid", "model"], direction_order("score", "desc"), kmax, "rank")
    term = graded_gain(F.col("label")) / graded_discount(F.col("rank"))
    dcg = top.groupBy("qid", "model").agg(
        *[F.sum(F.when(F.col("rank") <= F.lit(k), term).otherwise(F.lit(0.0))).alias(f"_d{k}")
          for k in ks])
    ideal_top = top_k_per_group(docs.select("qid", "doc_id", "label"), ["qid"],
                                direction_order("label", "desc"), kmax, "rank")
    idcg = ideal_top.groupBy("qid").agg(
        *[F.sum(F.when(F.col("rank") <= F.lit(k), term).otherwise(F.lit(0.0))).alias(f"_i{k}")
          for k in ks])
    per = dcg.join(idcg, "qid").join(query_sizes(docs), "qid")
    rows = F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"_d{k}").alias("dcg"),
                              F.col(f"_i{k}").alias("idcg")) for k in ks])
    return (per.select("qid", "model", "n_docs", F.inline(rows))
            .withColumn("ndcg", F.when(F.col("idcg") > 0, F.col("dcg") / F.col("idcg"))
                        .otherwise(F.lit(0.0)))
            .select("qid", "model", "k", "n_docs", "dcg", "idcg", "ndcg"))


def graded_ndcg(scores: DataFrame, docs: DataFrame, k: int = 5) -> DataFrame:
    """``qid, model, n_docs, dcg, idcg, ndcg`` of the graded metric at ``k``."""
    return graded_ndcg_at(scores, docs, [k]).drop("k")


def mean_ndcg(per_query: DataFrame, by: Sequence[str] = (), value: str = "ndcg") -> DataFrame:
    """``n_queries`` and the plain mean of ``value`` (null mean on empty input)."""
    aggs = [F.count_distinct("qid").alias("n_queries"), F.avg(value).alias("mean_ndcg")]
    return per_query.groupBy(*by).agg(*aggs) if by else per_query.agg(*aggs)


def model_comparison(positional: DataFrame, graded: DataFrame) -> DataFrame:
    """Per model: ``n_queries, mean_positional, mean_graded``."""
    both = positional.select("qid", "model", F.col("ndcg").alias("_p")) \
        .join(graded.select("qid", "model", F.col("ndcg").alias("_g")), ["qid", "model"])
    return both.groupBy("model").agg(F.count(F.lit(1)).alias("n_queries"),
                                     F.avg("_p").alias("mean_positional"),
                                     F.avg("_g").alias("mean_graded"))


def query_size_buckets(per_query: DataFrame) -> DataFrame:
    """Per model and query size (1, 2-10, 11-100, more): queries and both mean NDCG values.

    ``per_query`` has ``qid, model, n_docs, ndcg_positional, ndcg_graded``.
    """
    n = F.col("n_docs")
    bucket = F.when(n <= 1, "1").when(n <= 10, "2-10").when(n <= 100, "11-100").otherwise("more")
    return per_query.groupBy("model", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_queries"), F.avg("ndcg_positional").alias("mean_positional"),
        F.avg("ndcg_graded").alias("mean_graded"))


def ndcg_curve(graded_at: DataFrame) -> DataFrame:
    """Per model and cutoff: plain mean graded NDCG over queries."""
    return graded_at.groupBy("model", "k").agg(F.avg("ndcg").alias("mean_ndcg"),
                                              F.count(F.lit(1)).alias("n_queries")) \
        .select("model", F.col("k").cast("int").alias("k"), "mean_ndcg", "n_queries")


def worst_queries(graded: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` lowest-NDCG queries with a non-zero ideal DCG, ties to the smaller qid."""
    worst = (graded.where(F.col("idcg") > 0)
             .orderBy(F.col("ndcg").asc(), F.col("qid").asc()).limit(int(n)))
    w = Window.orderBy(F.col("ndcg").asc(), F.col("qid").asc())
    return worst.select(F.row_number().over(w).cast("int").alias("position"), "qid",
                        "n_docs", "ndcg")


def query_wins(graded: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """For each model pair a < b: queries on which a wins, ties or loses by graded NDCG."""
    a = graded.select("qid", F.col("model").alias("model_a"), F.col("ndcg").alias("_a"))
    b = graded.select("qid", F.col("model").alias("model_b"), F.col("ndcg").alias("_b"))
    pairs = a.join(b, "qid").where(F.col("model_a") < F.col("model_b"))
    diff = F.col("_a") - F.col("_b")
    counted = pairs.groupBy("model_a", "model_b").agg(
        F.sum((diff > tolerance).cast("long")).alias("wins"),
        F.sum((F.abs(diff) <= tolerance).cast("long")).alias("ties"),
        F.sum((diff < -tolerance).cast("long")).alias("losses"))
    return counted.select("model_a", "model_b", "wins", "ties", "losses")


def model_overlap_at_k(scores: DataFrame, docs: DataFrame, models: Sequence[str],
                       k: int = 5) -> DataFrame:
    """For each model pair a < b: mean over queries of |top_a ∩ top_b| / min(k, n)."""
    top = top_k_per_group(scores.select("qid", "doc_id", "model", "score"), ["qid", "model"],
                          direction_order("score", "desc"), k, "rank")
    a = top.select("qid", "doc_id", F.col("model").alias("model_a"))
    b = top.select("qid", "doc_id", F.col("model").alias("model_b"))
    shared = (a.join(b, ["qid", "doc_id"]).where(F.col("model_a") < F.col("model_b"))
              .groupBy("qid", "model_a", "model_b").agg(F.count(F.lit(1)).alias("_shared")))
    sizes = query_sizes(docs)
    n_queries = sizes.count()
    spark = scores.sparkSession
    names = sorted(set(models))
    all_pairs = spark.createDataFrame([(x, y) for i, x in enumerate(names) for y in names[i + 1:]],
                                      "model_a string, model_b string")
    per_pair = (shared.join(sizes, "qid")
                .groupBy("model_a", "model_b")
                .agg(F.sum(F.col("_shared") / F.least(F.lit(int(k)), F.col("n_docs")))
                     .alias("_total")))
    return (all_pairs.join(per_pair, ["model_a", "model_b"], "left")
            .select("model_a", "model_b", F.lit(n_queries).cast("long").alias("n_queries"),
                    (F.coalesce(F.col("_total"), F.lit(0.0)) / F.lit(max(n_queries, 1)))
                    .alias("mean_overlap")))


def single_feature_ndcg(docs: DataFrame, k: int = 5, features: str = "features") -> DataFrame:
    """Mean graded NDCG@k per feature when each feature alone ranks the documents."""
    long = docs.select("qid", "doc_id", "label",
                       F.posexplode(features).alias("_pos", "score"))
    scores = long.select("qid", "doc_id", "label", "score",
                         (F.col("_pos") + 1).cast("int").alias("model"))
    per_query = graded_ndcg(scores, docs, k)
    return per_query.groupBy(F.col("model").alias("feature_idx")) \
        .agg(F.count(F.lit(1)).alias("n_queries"), F.avg("ndcg").alias("mean_ndcg")) \
        .select(F.col("feature_idx").cast("int"), "n_queries", "mean_ndcg")
