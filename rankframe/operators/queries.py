"""Per-query and per-split reports over judged documents."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankframe.functions.vectors import vec_dot, vec_sub, without_negative_zero
from rankframe.operators.ranking import assign_doc_ids


def query_groups(docs: DataFrame) -> DataFrame:
    """One record per query: ``qid, n_docs, docs`` sorted by doc_id.

    This nested form exists for export and inspection: by definition it puts
    all of a query's documents into one row, so the training and evaluation
    jobs never build it and work on the flat rows instead.
    """
    entry = F.struct(F.col("doc_id"), F.col("label"), F.col("features"))
    return (docs.groupBy("qid")
            .agg(F.count(F.lit(1)).alias("n_docs"), F.array_sort(F.collect_list(entry)).alias("docs"))
            .select("qid", "n_docs", "docs"))


def flatten_queries(groups: DataFrame) -> DataFrame:
    """Query records ``qid, docs`` back to rows ``qid, position, doc_id, label, features``.

    ``position`` numbers a query's documents from 0 by ``doc_id``, however many records they come from.
    """
    docs = groups.select("qid", F.inline("docs"))
    return (assign_doc_ids(docs, "doc_id", name="position")
            .select("qid", "position", "doc_id", "label", "features"))


def relevance_contrast(docs: DataFrame) -> DataFrame:
    """Per query: mean features of its relevant documents (label above 0) minus those of the others.

    ``distance`` is the length of that ``contrast``. Queries with only one kind of document are left out.
    Both means are combined within each task first, so a query may have any size.
    """
    kinds = (docs.groupBy("qid", (F.col("label") > 0).alias("_relevant"))
             .agg(F.count(F.lit(1)).alias("_n"),
                  vector_to_array(Summarizer.mean(array_to_vector("features"))).alias("_mean")))
    side = lambda relevant, name: kinds.where(F.col("_relevant") == relevant).select(
        "qid", F.col("_n").alias(f"n_{name}"), F.col("_mean").alias(f"_{name}"))
    return (side(True, "relevant").join(side(False, "other"), "qid")
            .withColumn("contrast", vec_sub("_relevant", "_other"))
            .select("qid", "n_relevant", "n_other", "contrast",
                    F.sqrt(vec_dot("contrast", "contrast")).alias("distance")))


def query_profile(docs: DataFrame, n_labels: int = 5) -> DataFrame:
    """Per query: size, counts of labels 0..4 (zeros included), mean and max label."""
    counts = [F.sum((F.col("label") == F.lit(v)).cast("long")).alias(f"_c{v}")
              for v in range(n_labels)]
    agg = docs.groupBy("qid").agg(F.count(F.lit(1)).alias("n_docs"), *counts,
                                  F.avg("label").alias("mean_label"),
                                  F.max("label").alias("max_label"))
    return agg.select("qid", "n_docs", F.array(*[F.col(f"_c{v}") for v in range(n_labels)])
                      .alias("label_counts"), "mean_label", "max_label")


def label_distribution(docs: DataFrame) -> DataFrame:
    """Per split and label: documents and the label's share of its split."""
    counts = docs.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n_docs"))
    per_split = F.sum("n_docs").over(Window.partitionBy("split"))
    return counts.select("split", "label", "n_docs",
                         (F.col("n_docs") / per_split).alias("share"))


def split_leakage(docs: DataFrame) -> DataFrame:
    """Queries whose documents fall in two or more splits."""
    return (docs.groupBy("qid")
            .agg(F.array_sort(F.collect_set("split")).alias("splits"),
                 F.count(F.lit(1)).alias("n_docs"))
            .where(F.size("splits") >= 2).select("qid", "splits", "n_docs"))


def largest_queries(docs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest queries with their share of all documents, ties to the smaller qid."""
    sizes = docs.groupBy("qid").agg(F.count(F.lit(1)).alias("n_docs"))
    total = sizes.agg(F.sum("n_docs")).first()[0] or 0
    top = sizes.orderBy(F.col("n_docs").desc(), F.col("qid").asc()).limit(int(n))
    w = Window.orderBy(F.col("n_docs").desc(), F.col("qid").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "qid", "n_docs",
                      (F.col("n_docs") / F.lit(float(max(total, 1)))).alias("share"))


def approx_distinct_docs(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct documents judged in each split."""
    return docs.groupBy("split").agg(
        F.approx_count_distinct("doc_id", rsd).cast("long").alias("n_docs_approx"))


def contradictory_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of 2+ documents of one query with equal feature vectors (0.0 = -0.0).

    ``conflicting`` marks groups whose documents carry different labels.
    """
    key = F.transform("features", lambda x: without_negative_zero(x))
    return (docs.groupBy("qid", key.alias("_key"))
            .agg(F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("doc_id")).alias("doc_ids"),
                 F.array_sort(F.collect_set("label")).alias("labels"))
            .where(F.col("_n") >= 2)
            .select("qid", "doc_ids", "labels", (F.size("labels") > 1).alias("conflicting")))
