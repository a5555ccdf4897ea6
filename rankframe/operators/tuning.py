"""Hill climbing on the weights of a linear model, straight for its mean graded NDCG.

NDCG does not change smoothly with the weights, so no gradient leads there. Instead each round tries many
models that differ from the current one in a single weight. Such a change moves a document's score by
``change * x``, so one pass over the stored documents grades all of them at little more than the cost of one.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rankframe.operators.features import fit_max_abs
from rankframe.operators.metrics import graded_discount, graded_gain
from rankframe.operators.ranking import direction_order, top_k_per_group
from rankframe.operators.scoring import model_inputs
from rankframe.session import discard, materialize

#: Documents of one query that a task grades at a time.
PART_DOCS = 2000
_KEYS = ["split", "qid"]
_GRADES = "trial int, split string, qid long, doc_id long, score double, gain double, ideal double, ndcg double"


def tuning_table(splits: Mapping[str, DataFrame], width: int, k: int = 5, part_docs: int = PART_DOCS) -> DataFrame:
    """The documents of all ``splits``, scaled by split and stored by query, with their query's size and ideal DCG.

    Queries of more than ``part_docs`` documents are spread over several tasks.
    """
    docs = None
    for name, rows in splits.items():
        scale = fit_max_abs(rows, width=width)
        if len(scale) != width:
            raise ValueError(f"the model has weights for {width} features; the documents have {len(scale)}")
        rows = model_inputs(rows, scale, name="x").select(
            F.lit(name).alias("split"), "qid", "doc_id", "label", "x")
        docs = rows if docs is None else docs.unionByName(rows)
    docs = materialize(docs, "scaled")
    best = top_k_per_group(docs.select(*_KEYS, "doc_id", "label"), _KEYS, direction_order("label", "desc"), k)
    ideal = best.groupBy(*_KEYS).agg(F.sum(graded_gain(F.col("label")) / graded_discount(F.col("rank"))).alias("ideal"))
    queries = docs.groupBy(*_KEYS).agg(F.count("*").alias("n")).join(ideal, _KEYS)
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / part_docs))
    table = materialize(docs.join(queries, _KEYS).withColumn("part", part)
                        .select(*_KEYS, "doc_id", graded_gain(F.col("label")).alias("gain"), "ideal", "n", "part", "x")
                        .repartition(*_KEYS, "part").sortWithinPartitions(*_KEYS, "part", "doc_id"), "tuning")
    discard(docs)
    return table


def _queries(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """Runs of up to ``most`` rows of one query in a sorted stream."""
    held, rows, last = [], 0, None
    for batch in batches:
        split, qid = (batch.column(c).to_pylist() for c in _KEYS)
        start = 0
        for at, key in enumerate(zip(split, qid)):
            if key != last or rows + at - start == most:
                if at > start:
                    held.append(batch.slice(start, at - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, rows, start, last = [], 0, at, key
        held.append(batch.slice(start))
        rows += batch.num_rows - start
    if held:
        yield pa.Table.from_batches(held)


def grade_changes(table: DataFrame, weights: Sequence[float], changes: Sequence[float], tuned: str,
                  k: int = 5, part_docs: int = PART_DOCS) -> dict[tuple[str, int], float]:
    """Mean graded NDCG by split and trial.

    Trial 0 is the model itself. On the split ``tuned`` trial ``1 + j * len(changes) + i`` adds ``changes[i]`` to the
    weight of feature ``j + 1``. A task that holds a whole query grades it and returns only its sums; of a
    query in several tasks each returns its best ``k`` documents for every trial, which are then ranked together.
    """
    weights, steps = np.array(weights, float), np.array(changes, float)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for rows in _queries(batches, part_docs):
            split, n = rows["split"][0].as_py(), rows.num_rows
            rows = rows.sort_by("doc_id")  # the first of equal scores has the smallest id
            x = rows["x"].combine_chunks().flatten().to_numpy().reshape(n, -1)
            scores = np.zeros(n)
            for weight, own in zip(weights, x.T):
                scores += weight * own
            scores = scores[:, None]
            if split == tuned and len(steps):
                scores = np.hstack([scores, scores + (x[:, 1:, None] * steps).reshape(n, -1)])
            gain, ideal, trials = rows["gain"].to_numpy(), rows["ideal"][0].as_py(), np.arange(scores.shape[1])
            whole, left = n == rows["n"][0].as_py(), scores.copy()
            found = np.zeros(len(trials))
            for rank in range(1, min(k, n) + 1):
                best = left.argmax(axis=0)
                left[best, trials] = -np.inf
                found += gain[best] / np.log2(rank + 1)
                if not whole:
                    same = lambda value, kind: pa.array([value] * len(trials), kind)
                    yield pa.record_batch([
                        pa.array(trials, pa.int32()), same(split, pa.string()), same(rows["qid"][0].as_py(), pa.int64()),
                        pa.array(rows["doc_id"].to_numpy()[best]), pa.array(scores[best, trials]), pa.array(gain[best]),
                        same(ideal, pa.float64()), same(None, pa.float64())], names=names)
            if whole:
                sums[split] = sums.get(split, 0.0) + (found / ideal if ideal > 0 else 0.0 * found)
        for split, total in sums.items():
            empty = [pa.nulls(len(total), kind) for kind in (pa.int64(), pa.int64(), *[pa.float64()] * 3)]
            yield pa.record_batch([pa.array(np.arange(len(total)), pa.int32()), pa.array([split] * len(total)), *empty,
                                   pa.array(total)], names=names)

    names = [field.split()[0] for field in _GRADES.split(", ")]
    grades = materialize(table.mapInArrow(grade, _GRADES), "grades")
    top = top_k_per_group(grades.where("qid is not null"), [*_KEYS, "trial"], direction_order("score", "desc"), k)
    dcg = F.sum(F.col("gain") / graded_discount(F.col("rank")))
    parted = top.groupBy(*_KEYS, "trial", "ideal").agg(dcg.alias("dcg")).select(
        "split", "trial", F.when(F.col("ideal") > 0, F.col("dcg") / F.col("ideal")).otherwise(0.0).alias("ndcg"))
    sums = (grades.where("qid is null").select("split", "trial", "ndcg").unionByName(parted)
            .groupBy("split", "trial").agg(F.sum("ndcg").alias("ndcg")).collect())
    discard(grades)
    queries = {r["split"]: r["n"] for r in table.groupBy("split").agg(F.countDistinct("qid").alias("n")).collect()}
    return {(r["split"], r["trial"]): r["ndcg"] / queries[r["split"]] for r in sums}


def tune_for_ndcg(train: DataFrame, vali: DataFrame, weights: Sequence[float], rounds: int = 5,
                  changes: Sequence[float] = (-0.1, -0.03, -0.01, 0.01, 0.03, 0.1), k: int = 5,
                  part_docs: int = PART_DOCS) -> tuple[list[float], list[tuple]]:
    """Change one weight a round, always the one that raises the mean graded NDCG of ``train`` most.

    Trials within 1e-9 of the best tie: the smallest feature wins, then the smallest change. Tuning ends after
    ``rounds`` rounds or where no change gains more than 1e-9. Returns the tuned weights and for each round, from
    0 for the model as given, ``round, feature_idx, change, mean_train, mean_vali``. The bias stays as it is.
    """
    weights, changes = list(map(float, weights)), sorted(set(map(float, changes)))
    table = tuning_table({"train": train, "vali": vali}, len(weights) - 1, k, part_docs)
    history, feature, change = [], None, None
    for number in range(rounds + 1):
        trials = changes if number < rounds else []
        means = grade_changes(table, weights, trials, "train", k, part_docs)
        now = means.get(("train", 0))
        history.append((number, feature, change, now, means.get(("vali", 0))))
        tried = {trial: mean for (split, trial), mean in means.items() if split == "train" and trial > 0}
        if not tried or max(tried.values()) <= now + 1e-9:
            break
        best = min(trial for trial, mean in tried.items() if mean >= max(tried.values()) - 1e-9)
        feature, at = divmod(best - 1, len(changes))
        feature, change = feature + 1, changes[at]
        weights[feature] += change
    discard(table)
    return weights, history
