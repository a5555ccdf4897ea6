"""Per-feature statistics and max-abs scaling of feature vectors.

Statistics are computed on the long form (one row per document and feature),
produced by ``posexplode`` inside the scan stage; the aggregation groups on the
feature index, so each task combines its rows map-side and the shuffle carries
one partial row per feature and task whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankframe.functions.dates import utc_month
from rankframe.functions.vectors import scaled_vector, without_negative_zero


def unpivot_features(docs: DataFrame, keys: Sequence[str] = ("qid", "doc_id"),
                     features: str = "features") -> DataFrame:
    """One row per document and feature: keys, ``feature_idx`` (from 1) and ``value``."""
    return (docs.select(*keys, F.posexplode(features).alias("_pos", "value"))
            .select(*keys, (F.col("_pos") + 1).cast("int").alias("feature_idx"), "value"))


def feature_max_abs(docs: DataFrame, features: str = "features") -> DataFrame:
    """``feature_idx, max_abs``: the largest absolute value of every feature."""
    return (docs.select(F.posexplode(features).alias("_pos", "v"))
            .groupBy("_pos").agg(F.max(F.abs("v")).alias("max_abs"))
            .select((F.col("_pos") + 1).cast("int").alias("feature_idx"),
                    (F.col("max_abs") + F.lit(0.0)).alias("max_abs")))


def fit_max_abs(docs: DataFrame, features: str = "features", width: int | None = None) -> list[float]:
    """The max-abs statistics as a Python list in feature order.

    Only one value per feature reaches the driver. Features that never occur
    (a width larger than every row) get 0, meaning "leave unchanged". An empty
    input has no statistics: it fails unless ``width`` says how many features there are.
    """
    rows = feature_max_abs(docs, features).collect()
    if not rows and width is None:
        raise ValueError("cannot fit a scale on an empty input")
    out = [0.0] * max([width or 0, *(r["feature_idx"] for r in rows)])
    for r in rows:
        out[r["feature_idx"] - 1] = float(r["max_abs"] or 0.0)
    return out


def stats_frame(spark, max_abs: Sequence[float]) -> DataFrame:
    """The statistics as a table ``feature_idx int, max_abs double``."""
    return spark.createDataFrame([(i + 1, float(m)) for i, m in enumerate(max_abs)],
                                 "feature_idx int, max_abs double")


def stats_from_frame(stats: DataFrame) -> list[float]:
    rows = stats.collect()
    width = max(r["feature_idx"] for r in rows)
    out = [0.0] * width
    for r in rows:
        out[r["feature_idx"] - 1] = float(r["max_abs"])
    return out


def max_abs_scale(docs: DataFrame, max_abs: Sequence[float] | None = None,
                  features: str = "features", bias: bool = False) -> DataFrame:
    """Replace ``features`` by ``v_j / m_j`` (``v_j`` where ``m_j`` is 0).

    ``max_abs`` defaults to the statistics of ``docs`` itself. With ``bias``
    the constant 1.0 is prepended, giving the model input ``x``.
    """
    if max_abs is None:
        max_abs = fit_max_abs(docs, features)
    return docs.withColumn(features, scaled_vector(features, max_abs, bias=bias))


def scale_within_queries(docs: DataFrame) -> DataFrame:
    """``docs`` with each feature's values from 0, the smallest in the document's query, to 1, the largest.

    A feature that is the same throughout a query becomes 0 there.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer
    metrics = Summarizer.metrics("min", "max").summary(array_to_vector("features"))
    ranges = docs.groupBy("qid").agg(metrics.alias("_m")).select(
        "qid", vector_to_array("_m.min").alias("_lo"), vector_to_array("_m.max").alias("_hi"))
    lo, hi = (lambda i: F.get("_lo", i)), (lambda i: F.get("_hi", i))
    scaled = F.transform("features", lambda x, i: F.when(hi(i) > lo(i), (x - lo(i)) / (hi(i) - lo(i))).otherwise(0.0))
    return docs.join(ranges, "qid").withColumn("features", scaled).select(docs.columns)


def add_bias(docs: DataFrame, features: str = "features") -> DataFrame:
    """Prepend the constant 1.0 (the bias input) to every feature vector."""
    return docs.withColumn(features, F.array_prepend(F.col(features), F.lit(1.0)))


def feature_summary(docs: DataFrame, features: str = "features") -> DataFrame:
    """Count, min, max, mean, sample standard deviation, sum and share of zeros."""
    long = docs.select(F.posexplode(features).alias("_pos", "v"))
    return (long.groupBy("_pos")
            .agg(F.count("v").alias("n"), F.min("v").alias("min"), F.max("v").alias("max"),
                 F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"),
                 F.sum("v").alias("sum"),
                 F.avg((F.col("v") == 0).cast("double")).alias("zero_share"))
            .select((F.col("_pos") + 1).cast("int").alias("feature_idx"), "n",
                    without_negative_zero("min").alias("min"),
                    without_negative_zero("max").alias("max"),
                    "mean", "stddev", "sum", "zero_share"))


def feature_quantiles(docs: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.99),
                      accuracy: int = 10000, features: str = "features") -> DataFrame:
    """Approximate percentiles of every feature (rank error about 1/accuracy).

    ``percentile_approx`` keeps a mergeable quantile summary per task, so the
    shuffle is bounded by the summary size, not by the data.
    """
    long = docs.select(F.posexplode(features).alias("_pos", "v"))
    q = F.percentile_approx("v", list(probabilities), accuracy)
    names = [f"q{round(p * 100):d}" for p in probabilities]
    return (long.groupBy("_pos").agg(q.alias("_q"))
            .select((F.col("_pos") + 1).cast("int").alias("feature_idx"),
                    *[without_negative_zero(F.col("_q")[i]).alias(n) for i, n in enumerate(names)]))


def feature_label_correlation(docs: DataFrame, label: str = "label",
                              features: str = "features") -> DataFrame:
    """Pearson correlation of every feature with the label; null at zero variance."""
    long = docs.select(F.col(label).cast("double").alias("_y"),
                       F.posexplode(features).alias("_pos", "v"))
    agg = long.groupBy("_pos").agg(F.count("v").alias("n"), F.covar_pop("v", "_y").alias("_c"),
                                   F.stddev_pop("v").alias("_sv"),
                                   F.stddev_pop("_y").alias("_sy"))
    defined = (F.col("_sv") > 0) & (F.col("_sy") > 0)
    r = F.when(defined, F.greatest(F.lit(-1.0), F.least(
        F.lit(1.0), F.col("_c") / (F.col("_sv") * F.col("_sy"))))).otherwise(F.lit(None))
    return agg.select((F.col("_pos") + 1).cast("int").alias("feature_idx"), "n",
                      r.cast("double").alias("correlation"))


def feature_correlations(docs: DataFrame, width: int, features: str = "features") -> DataFrame:
    """``feature_a, feature_b, correlation`` for every two of ``width`` features, a before b.

    Null when one of the two has a single value, or with fewer than two documents. Only a matrix as wide
    as the features reaches the driver.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Correlation
    spark = docs.sparkSession
    ranges = (docs.select(F.posexplode(features).alias("_pos", "v")).groupBy("_pos")
              .agg((F.min("v") < F.max("v")).alias("varies")).where("varies").collect())
    varies = sorted(r["_pos"] for r in ranges)
    found = {}
    if len(varies) > 1:
        chosen = F.array(*[F.get(features, F.lit(i)) for i in varies])
        matrix = Correlation.corr(docs.select(array_to_vector(chosen).alias("_v")), "_v").first()[0].toArray()
        found = {(a, b): float(matrix[i, j]) for i, a in enumerate(varies) for j, b in enumerate(varies) if a < b}
    return spark.createDataFrame([(a + 1, b + 1, found.get((a, b))) for a in range(width) for b in range(a + 1, width)],
                                 "feature_a int, feature_b int, correlation double")


def approx_feature_cardinality(docs: DataFrame, rsd: float = 0.01,
                               features: str = "features") -> DataFrame:
    """HyperLogLog++ estimate of the distinct values of every feature (0.0 = -0.0)."""
    long = docs.select(F.posexplode(features).alias("_pos", "v"))
    return (long.groupBy("_pos")
            .agg(F.approx_count_distinct(without_negative_zero("v"), rsd).alias("n_distinct_approx"))
            .select((F.col("_pos") + 1).cast("int").alias("feature_idx"),
                    F.col("n_distinct_approx").cast("long").alias("n_distinct_approx")))


def feature_drift_by_month(docs: DataFrame, ts: str = "judged_at",
                           features: str = "features") -> DataFrame:
    """Per UTC calendar month of ``ts`` and feature: documents and mean value."""
    long = docs.select(utc_month(ts).alias("month"),
                       F.posexplode(features).alias("_pos", "v"))
    return (long.groupBy("month", "_pos")
            .agg(F.count("*").alias("n_docs"), F.avg("v").alias("mean"))
            .select("month", (F.col("_pos") + 1).cast("int").alias("feature_idx"),
                    "n_docs", "mean"))


def vector_sum(df: DataFrame, vec: str = "features", by: Sequence[str] = (),
               weight: str | None = None) -> DataFrame:
    """Element-wise sum of a vector column over all rows (or per group of ``by``).

    A single vector-valued aggregate (Spark ML's summarizer) with map-side
    partial sums, so the width never multiplies the plan; with ``weight`` it
    sums ``weight * vec``.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer
    w = F.col(weight) if weight else F.lit(1.0)
    total = vector_to_array(Summarizer.metrics("sum").summary(array_to_vector(vec), w)
                            .getField("sum")).alias("sum")
    return df.groupBy(*by).agg(total) if by else df.agg(total)
