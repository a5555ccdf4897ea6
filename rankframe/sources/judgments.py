"""The judgments table: validation, quarantine and the current judgment per document.

A judgment row carries ``judgment_id, qid, doc_id, label, features, split,
judged_at``. Records arrive dirty: exact copies of a row, re-judgments of the
same (qid, doc_id), late arrivals, invalid labels or vectors, and split names in
mixed case with stray white space. The *current* judgments keep, per
(qid, doc_id), the latest valid record (latest ``judged_at``, ties to the
largest ``judgment_id``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankframe import FEATURE_WIDTH, SPLITS
from rankframe.functions.vectors import all_finite

CURRENT_COLUMNS = ["qid", "doc_id", "judgment_id", "label", "features", "split", "judged_at"]

JUDGMENT_SCHEMA = T.StructType([
    T.StructField("judgment_id", T.LongType()),
    T.StructField("qid", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("split", T.StringType()),
    T.StructField("judged_at", T.TimestampType()),
])

# The stored current table: current columns plus the key bucket it is partitioned by.
CURRENT_SCHEMA = T.StructType([JUDGMENT_SCHEMA[c] for c in CURRENT_COLUMNS]
                              + [T.StructField("bucket", T.IntegerType())])


def normalized_split(c: str = "split") -> Column:
    """Split name with surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def invalid_reason(width: int = FEATURE_WIDTH) -> Column:
    """First failing check of a judgment row, or null when the row is valid.

    The checks, in order: ``label`` (null or outside 0-4), ``features_null``,
    ``width`` (not exactly ``width`` elements), ``value`` (an element that is
    null, NaN or infinite), ``split`` (not train, vali or test once trimmed and
    lower-cased).
    """
    split = normalized_split()
    return (F.when(F.col("label").isNull() | ~F.col("label").between(0, 4), F.lit("label"))
            .when(F.col("features").isNull(), F.lit("features_null"))
            .when(F.size("features") != F.lit(width), F.lit("width"))
            .when(~all_finite("features"), F.lit("value"))
            .when(split.isNull() | ~split.isin(*SPLITS), F.lit("split")))


def valid_judgments(judgments: DataFrame, width: int = FEATURE_WIDTH) -> DataFrame:
    """Valid rows with the split normalized; copies and superseded rows remain."""
    return (judgments.where(invalid_reason(width).isNull())
            .withColumn("split", normalized_split()))


def latest_per_document(rows: DataFrame) -> DataFrame:
    """Keep one row per (qid, doc_id): latest ``judged_at``, ties to the largest id.

    Groups are single documents, so no group is large even inside a very large
    query; the rank-1 filter lets Spark apply a per-partition group limit before
    the shuffle.
    """
    w = Window.partitionBy("qid", "doc_id").orderBy(F.col("judged_at").desc(),
                                                    F.col("judgment_id").desc())
    return (rows.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def current_judgments(judgments: DataFrame, width: int = FEATURE_WIDTH,
                      as_of=None) -> DataFrame:
    """The current valid judgment per (qid, doc_id).

    With ``as_of`` (a timestamp or its text), only rows judged at or before
    that moment are considered, which reproduces the table as it stood then.
    """
    rows = judgments
    if as_of is not None:
        rows = rows.where(F.col("judged_at") <= F.lit(as_of).cast("timestamp"))
    return latest_per_document(valid_judgments(rows, width)).select(*CURRENT_COLUMNS)


def judgments_quarantine(judgments: DataFrame, width: int = FEATURE_WIDTH) -> DataFrame:
    """One row per distinct invalid ``judgment_id`` with its first failing check."""
    return (judgments.select("judgment_id", invalid_reason(width).alias("reason"))
            .where(F.col("reason").isNotNull())
            .dropDuplicates(["judgment_id"]))


def judgment_conflicts(judgments: DataFrame, width: int = FEATURE_WIDTH) -> DataFrame:
    """Documents whose valid judgments carry two or more distinct labels.

    ``current_label`` is the label of the row the current table keeps.
    """
    valid = valid_judgments(judgments, width).dropDuplicates(["judgment_id"])
    return (valid.groupBy("qid", "doc_id")
            .agg(F.count_distinct("judgment_id").alias("n_judgments"),
                 F.array_sort(F.collect_set("label")).alias("labels"),
                 F.max_by("label", F.struct("judged_at", "judgment_id")).alias("current_label"))
            .where(F.size("labels") >= 2)
            .select("qid", "doc_id", "n_judgments", "labels", "current_label"))


def split_documents(current: DataFrame, split: str | None) -> DataFrame:
    """Rows of one split, or all rows when ``split`` is None."""
    return current if split is None else current.where(F.col("split") == F.lit(split))
