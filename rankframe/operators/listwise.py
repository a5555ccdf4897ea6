"""Listwise (top-one ListNet) loss, gradient and full-batch gradient descent.

For a query with documents d, labels y and model inputs x, with
``Py = softmax(y)`` and ``Pz = softmax(w · x)`` within the query::

    loss_q = -Σ_d Py_d · ln Pz_d = lse_q(z) - Σ_d Py_d · z_d
    grad   = Σ_q Σ_d x_d · (Pz_d - Py_d) = Σ_q V_q / S_q - Σ_q Y_q

with ``S_q = Σ_d e^{z_d - c_q}``, ``V_q = Σ_d x_d e^{z_d - c_q}`` and the label
side ``Y_q = Σ_d Py_d x_d``, which does not change between iterations. So an
iteration needs, per query, one scalar and one vector *sum* -- never a
per-document probability -- and the loss comes from the same sums.

The documents are laid out once (:class:`QueryLayout`): hash-partitioned by
(qid, part), where ``part`` is 0 except for queries larger than an average
partition, whose documents are spread over several parts. Each iteration then
aggregates per (qid, part) inside the task that holds it -- no document is
shuffled -- and only one partial vector per task and large query crosses the
network. The number of large queries is at most the number of partitions,
which bounds the broadcast table that marks them.

The shift ``c_q`` keeps the exponentials in range: when the weights bound
every score to |z| <= 300 it is 0, otherwise it is the maximum score of the
query (for large queries, collected once per iteration; there are at most as
many as partitions).
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer

from rankframe.functions.vectors import dot_literal
from rankframe.operators.scoring import model_inputs
from rankframe.session import scratch_path, shuffle_partitions

# With |z| at most this, exp(z) neither overflows nor loses precision.
_SAFE_SCORE_BOUND = 300.0
# Default layouts keep at least this many documents per partition.
_MIN_DOCS_PER_PARTITION = 1_000


def _vector_sum(vec, weight):
    """Σ weight · vec over a group, as a vector (Spark ML's weighted summarizer)."""
    return Summarizer.metrics("sum").summary(vec, weight).getField("sum")


class QueryLayout:
    """Documents of a listwise problem, laid out for per-query reductions.

    ``docs`` has ``qid, doc_id, label, features``; ``max_abs`` are the scale
    statistics. When they were fitted on ``docs`` itself (``own_scale``), every
    scaled value lies in [-1, 1], which lets the score bound come from the
    weights alone.

    The layout is a stored table with one bucket for each partition, and is cached while iterations run. A
    block that is lost with its executor is read again from its bucket, without another shuffle.
    """

    def __init__(self, docs: DataFrame, max_abs: Sequence[float], own_scale: bool = True,
                 n_partitions: int | None = None, compiled_scores: bool = False):
        spark = docs.sparkSession
        self.spark = spark
        self.width = len(max_abs) + 1
        base = model_inputs(docs, max_abs).select(
            "qid", "doc_id", F.col("label").cast("double").alias("_y"), "_x")
        head = base.agg(F.count(F.lit(1)).alias("n"), F.max("_y").alias("ymax")).first()
        self.n_docs = int(head["n"])
        if self.n_docs == 0:
            raise ValueError("no documents to train on")
        # The session's shuffle partition count, but no partition smaller than
        # _MIN_DOCS_PER_PARTITION documents: an explicit repartition is not
        # coalesced by adaptive execution.
        n = int(n_partitions or max(1, min(shuffle_partitions(spark),
                                           math.ceil(self.n_docs / _MIN_DOCS_PER_PARTITION))))
        self.n_partitions = n
        self.label_shift = float(head["ymax"])
        # The lambda form of the score is faster than the unrolled sum at every
        # size measured (see ``dot_literal``), and it does not recompile when
        # only the weights change.
        self.compiled_scores = bool(compiled_scores)
        target = max(1, math.ceil(self.n_docs / n))
        hot = (base.groupBy("qid").agg(F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") > F.lit(target)).collect())
        # At most n queries can exceed n_docs / n rows each.
        hot_rows = [(r["qid"], int(math.ceil(r["_n"] / target))) for r in hot]
        self.hot_queries = {q for q, _ in hot_rows}
        hot_df = spark.createDataFrame(hot_rows, "qid long, _parts int")
        laid = (base.join(F.broadcast(hot_df), "qid", "left")
                .withColumn("part", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("_parts")),
                                               F.lit(0)).cast("int"))
                .withColumn("hot", F.col("_parts").isNotNull())
                .drop("_parts")
                .repartition(n, "qid", "part")
                .sortWithinPartitions("qid", "part"))
        # Buckets keep the hash partitioning, which every iteration's per-(qid, part)
        # aggregate reuses without an exchange.
        self.table = f"query_layout_{uuid.uuid4().hex}"
        (laid.write.bucketBy(n, "qid", "part").sortBy("qid", "part").format("parquet")
         .option("path", scratch_path(spark, "query-layout")).saveAsTable(self.table))
        self.docs = (spark.table(self.table).withColumn("_xv", array_to_vector("_x"))
                     .persist(StorageLevel.MEMORY_AND_DISK))
        self.docs.count()
        if own_scale:
            self.x_bound = [1.0] + [1.0 if m != 0 else 0.0 for m in max_abs]
        else:
            from rankframe.operators.features import fit_max_abs
            self.x_bound = fit_max_abs(self.docs, "_x")
        ey = F.exp(F.col("_y") - F.lit(self.label_shift))
        self.label_side = self._combine(self.docs.withColumn("_c", F.lit(0.0))
                                        .withColumn("_e", ey))[0]

    def release(self) -> None:
        """Forget the cached blocks and the table's name; its files go with the other intermediate tables."""
        self.docs.unpersist()
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def _score(self, weights: Sequence[float]):
        return dot_literal("_x", weights, unrolled=self.compiled_scores)

    def _scored(self, weights: Sequence[float]) -> DataFrame:
        """Rows with ``_z`` (score), ``_c`` (shift) and ``_e = exp(_z - _c)``."""
        scored = self.docs.withColumn("_z", self._score(weights))
        bound = sum(abs(w) * b for w, b in zip(weights, self.x_bound))
        if bound <= _SAFE_SCORE_BOUND:
            shift = F.lit(0.0)
        else:
            local_max = F.max("_z").over(Window.partitionBy("qid", "part"))
            shift = local_max
            if self.hot_queries:
                rows = (scored.where(F.col("hot")).groupBy("qid")
                        .agg(F.max("_z").alias("_hc")).collect())
                hot_max = self.spark.createDataFrame(
                    [(r["qid"], float(r["_hc"])) for r in rows], "qid long, _hc double")
                scored = scored.join(F.broadcast(hot_max), "qid", "left")
                shift = F.coalesce(F.col("_hc"), local_max)
        return (scored.withColumn("_c", shift)
                .withColumn("_e", F.exp(F.col("_z") - F.col("_c"))))

    def _combine(self, scored: DataFrame) -> tuple[list[float], float]:
        """Σ over queries with 2+ documents of V_q / S_q, and of c_q + ln S_q.

        Level 1 aggregates each (qid, part) where it is stored. Complete
        queries are normalized there and summed map-side into one vector per
        task; parts of large queries are summed per query. At most one row per
        large query, plus one, reaches the driver.
        """
        level1 = scored.groupBy("qid", "part").agg(
            F.first("hot").alias("hot"), F.first("_c").alias("_c"),
            F.count(F.lit(1)).alias("_n"), vector_to_array(_vector_sum(F.col("_xv"), F.col("_e")))
            .alias("_v"))
        hot = F.col("hot")
        s = F.col("_v")[0]
        contrib = (level1.where(hot | (F.col("_n") > 1))
                   .select(F.when(hot, F.col("qid")).alias("_g"), "_n", "_c",
                           F.when(hot, F.lit(0.0)).otherwise(F.col("_c") + F.log(s)).alias("_l"),
                           array_to_vector(F.when(hot, F.col("_v"))
                                           .otherwise(F.transform("_v", lambda x: x / s)))
                           .alias("_v")))
        level2 = contrib.groupBy("_g").agg(
            F.sum("_n").alias("_n"), F.max("_c").alias("_c"), F.sum("_l").alias("_l"),
            vector_to_array(_vector_sum(F.col("_v"), F.lit(1.0))).alias("_v")).collect()
        vec = [0.0] * self.width
        lse = 0.0
        for r in level2:
            v = r["_v"]
            if r["_g"] is None:
                part, l_part = v, r["_l"]
            elif r["_n"] > 1:
                part, l_part = [x / v[0] for x in v], r["_c"] + math.log(v[0])
            else:
                continue
            vec = [a + b for a, b in zip(vec, part)]
            lse += l_part
        return vec, lse

    def loss_and_gradient(self, weights: Sequence[float]) -> tuple[float, list[float]]:
        """Total listwise loss and its gradient at ``weights``."""
        if len(weights) != self.width:
            raise ValueError(f"model has {len(weights)} weights; the features need {self.width}")
        score_side, lse = self._combine(self._scored(weights))
        grad = [a - b for a, b in zip(score_side, self.label_side)]
        loss = lse - sum(w * y for w, y in zip(weights, self.label_side))
        return loss, grad

    def per_query_loss(self, weights: Sequence[float]) -> DataFrame:
        """``qid, n_docs, loss`` at ``weights``; a one-document query has loss 0."""
        if len(weights) != self.width:
            raise ValueError(f"model has {len(weights)} weights; the features need {self.width}")
        ey = F.exp(F.col("_y") - F.lit(self.label_shift))
        per = (self._scored(weights).groupBy("qid")
               .agg(F.count(F.lit(1)).alias("n_docs"), F.max("_c").alias("_c"),
                    F.sum("_e").alias("_s"), F.sum(ey).alias("_a"),
                    F.sum(ey * F.col("_z")).alias("_b")))
        loss = F.when(F.col("n_docs") > 1,
                      F.col("_c") + F.log(F.col("_s")) - F.col("_b") / F.col("_a")) \
            .otherwise(F.lit(0.0))
        return per.select("qid", "n_docs", loss.alias("loss"))


@dataclass
class TrainingRun:
    """Weights after every iteration, with the loss and gradient norm before it."""

    weights: list[list[float]] = field(default_factory=list)
    losses: list[float] = field(default_factory=list)
    grad_norms: list[float] = field(default_factory=list)

    @property
    def final(self) -> list[float]:
        return self.weights[-1]


def listwise_train(layout: QueryLayout, iterations: int = 10, step: float = 1e-4,
                   start: Sequence[float] | None = None, first_iteration: int = 1,
                   on_iteration: Callable[[int, list[float]], None] | None = None) -> TrainingRun:
    """Full-batch gradient descent from ``start`` (zeros by default).

    ``on_iteration(t, w_t)`` is called after every finished iteration, which
    lets a caller record progress and resume later from ``first_iteration``.
    """
    if iterations < 0:
        raise ValueError("iterations must be non-negative")
    w = list(start) if start is not None else [0.0] * layout.width
    run = TrainingRun()
    for t in range(first_iteration, iterations + 1):
        loss, grad = layout.loss_and_gradient(w)
        w = [wk - step * gk for wk, gk in zip(w, grad)]
        run.losses.append(loss)
        run.grad_norms.append(math.sqrt(sum(g * g for g in grad)))
        run.weights.append(list(w))
        if on_iteration is not None:
            on_iteration(t, list(w))
    return run
