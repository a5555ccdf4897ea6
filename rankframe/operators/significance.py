"""Is one model better than another, or did the choice of queries favour it?

A paired randomisation test: if two models were equally good, each query's difference could as well have
the other sign. The test gives the differences random signs many times and counts how often their
mean is as far from 0 as the real one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rankframe.operators.features import vector_sum
from rankframe.session import materialize

#: Random signs for each query. The standard error of a p-value is at most 0.0035.
TRIALS = 20_000
TRIALS_PER_ROW = 1_000
#: Queries and models that a task adds up at a time.
QUERIES_AT_ONCE = 256
MODELS_AT_ONCE = 256


def _signs(qids: np.ndarray) -> np.ndarray:
    """Each query's random signs; they depend on its id alone, so all tasks and models see the same."""
    drawn = [np.random.default_rng(int(q) & 0xFFFFFFFFFFFFFFFF).bytes(TRIALS // 8) for q in qids]
    bits = np.unpackbits(np.frombuffer(b"".join(drawn), np.uint8)).reshape(len(qids), TRIALS)
    return bits * 2.0 - 1.0


def model_significance(per_query: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """``model_a, model_b, n_queries, mean_difference, p_value`` of every two models.

    ``per_query`` has ``qid``, ``model`` and ``ndcg``, with a row for each query and model. With one set of signs
    for all models, a pair's signed sums are the differences of its models' sums, so queries are read once
    for each model, not for each pair.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}

        def result() -> pa.RecordBatch:
            rows = [(m, i, part.tolist()) for m, x in sums.items() for i, part in enumerate(x.reshape(-1, TRIALS_PER_ROW))]
            names, places, values = zip(*rows)
            sums.clear()
            return pa.record_batch([pa.array(names), pa.array(places, pa.int32()), pa.array(values)],
                                   names=["model", "part", "features"])
        for batch in batches:
            qids, row = np.unique(batch.column(0).to_numpy(), return_inverse=True)
            models, value = np.array(batch.column(1).to_pylist(), object), batch.column(2).to_numpy()
            for start in range(0, len(qids), QUERIES_AT_ONCE):
                signs = _signs(qids[start:start + QUERIES_AT_ONCE])
                here = (row >= start) & (row < start + QUERIES_AT_ONCE)
                for model in np.unique(models[here]):
                    own = here & (models == model)
                    sums[model] = sums.get(model, 0.0) + value[own] @ signs[row[own] - start]
                    if len(sums) >= MODELS_AT_ONCE:
                        yield result()
        if sums:
            yield result()
    per_query = materialize(per_query.select("qid", "model", "ndcg"), "per-query")
    signed = vector_sum(per_query.mapInArrow(add_up, "model string, part int, features array<double>"), by=["model", "part"])
    totals = per_query.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.sum("ndcg").alias("total"))
    sums = materialize(signed.join(totals, "model").select("model", "part", "n", "total", "sum"), "signed-sums")

    a, b = sums.alias("a"), sums.alias("b")
    difference, n = F.col("a.total") - F.col("b.total"), F.col("a.n")
    far = F.filter(F.zip_with("a.sum", "b.sum", lambda x, y: F.abs(x - y)), lambda x: x >= F.abs(difference) - tolerance * n)
    return (a.join(b, (F.col("a.part") == F.col("b.part")) & (F.col("a.model") < F.col("b.model")))
            .select(F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b"), n.alias("n_queries"),
                    (difference / n).alias("mean_difference"), F.size(far).alias("far"))
            .groupBy("model_a", "model_b", "n_queries", "mean_difference")
            .agg((F.sum("far") / TRIALS).alias("p_value")))
