"""A linear ranking model trained on pairs: of two documents of a query, the better judged one should score higher.

The loss of a pair is ``max(0, 1 - difference of the scores) ** 2``. Pairs are never listed. With the worse
documents in order of score, those that a better one fails to beat by 1 stand at the end, so running
sums over that order give the loss, gradient and curvature of all its pairs at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rankframe.functions.vectors import scaled_vector
from rankframe.operators.features import vector_sum
from rankframe.operators.ridge import minimise
from rankframe.session import materialize

#: Documents of one query that are compared at a time. Larger queries are split, and every two parts meet.
PART_DOCS = 20_000
#: Documents whose features are copied at a time while pairs are added up.
BLOCK_DOCS = 1000


def pair_cells(docs: DataFrame, max_abs: Sequence[float], part_docs: int = PART_DOCS) -> DataFrame:
    """The scaled documents of queries with pairs, copied to each cell (``qid``, ``low``, ``high``) they are compared in.

    ``weight`` is what one pair counts: each query weighs the same, however many pairs it has.
    """
    labels = docs.groupBy("qid", "label").agg(F.count(F.lit(1)).alias("n"))
    # Of all ordered pairs in a query, those within one label are no pairs; of the others, half are.
    queries = labels.groupBy("qid").agg(F.sum("n").alias("n"), F.sum(F.col("n").cast("double") * F.col("n")).alias("same"))
    queries = materialize(queries.select("qid", F.ceil(F.col("n") / part_docs).cast("int").alias("parts"), (
        (F.col("n").cast("double") * F.col("n") - F.col("same")) / 2).alias("pairs")).where("pairs > 0"), "pair-queries")
    n = queries.count()
    if not n:
        raise ValueError("no query has two documents with different labels")
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    return (docs.join(queries, "qid").withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("qid", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part",
                    F.col("label").cast("int").alias("label"), (1 / (F.col("pairs") * n)).alias("weight"),
                    scaled_vector("features", max_abs).alias("features")))


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """The batches of each cell in a stream that is sorted by cell."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("qid", "low", "high")])
        starts = np.append(0, np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1)
        for start, end in zip(starts, np.append(starts[1:], batch.num_rows)):
            if held and (keys[:, start] != last).any():
                yield held
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[:, start]
    if held:
        yield held


def _take_features(cell: list[pa.RecordBatch], width: int) -> np.ndarray:
    """The features of a cell. Each batch is given up once copied, so that they are not held twice."""
    x, end = np.empty((sum(b.num_rows for b in cell), width)), 0
    while cell:
        values = cell.pop(0).column("features").flatten().to_numpy().reshape(-1, width)
        x[end:end + len(values)] = values
        end += len(values)
    return x


def _add_pairs(total: np.ndarray, weight: float, x: np.ndarray, z: np.ndarray, better: np.ndarray, worse: np.ndarray) -> None:
    """Add loss, gradient and curvature of all pairs of a ``better`` and a ``worse`` document to ``total``.

    Running sums of features are held for ``BLOCK_DOCS`` of the worse documents at a time.
    """
    if not len(better) or not len(worse):
        return
    width = x.shape[1]
    better, worse = better[np.argsort(-z[better])], worse[np.argsort(-z[worse])]
    a, b = z[better], z[worse]
    beaten = np.searchsorted(-b, 1 - a, side="left")  # how many of the worse are too close to each better one
    close = np.searchsorted(a[::-1], b + 1, side="left")  # and how many of the better to each worse one
    if not beaten.any():
        return
    before = lambda values: np.append(0, np.cumsum(values))
    sums, squares = before(b)[beaten], before(b * b)[beaten]
    short = 1 - a
    total[width + 1, 0] += weight * (beaten * short ** 2 + 2 * short * sums + squares).sum()
    push, pull = beaten * short + sums, close * (1 + b) - before(a[::-1])[close]
    passed = np.zeros((1, width))
    for start in range(0, beaten[-1], BLOCK_DOCS):
        rows = x[worse[start:start + BLOCK_DOCS]]
        end = start + len(rows)
        total[width] += 2 * weight * (pull[start:end] @ rows)
        total[:width] += 2 * weight * (rows.T @ (rows * close[start:end, None]))
        nearest = np.cumsum(np.concatenate([passed, rows]), axis=0)
        passed = nearest[-1:]
        # The better documents, in order of how many they fail to beat, whose last one is in this block.
        first, last = np.searchsorted(beaten, [start, end], side="right")
        for at in range(first, last, BLOCK_DOCS):
            block = slice(at, min(at + BLOCK_DOCS, last))
            rows = x[better[block]]
            mixed = rows.T @ nearest[beaten[block] - start]
            total[width] -= 2 * weight * (push[block] @ rows)
            total[:width] += 2 * weight * (rows.T @ (rows * beaten[block, None]) - mixed - mixed.T)


def pairwise_train(docs: DataFrame, max_abs: Sequence[float], penalty: float = 1e-3,
                   part_docs: int = PART_DOCS) -> list[float]:
    """Weights, bias first, that minimise the mean pair loss of all queries plus ``penalty`` times the squared weights.

    ``docs`` has ``qid``, ``doc_id``, ``label`` and ``features``. A query counts by the mean over all its pairs;
    one whose documents share a label has none. The bias cancels in every pair and is 0.
    """
    width = len(max_abs)
    cells = pair_cells(docs, max_abs, part_docs).repartition("qid", "low", "high").sortWithinPartitions("qid", "low", "high")
    cells = cells.persist()  # lost blocks are computed again from the documents

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Rows 0 to width - 1 hold the curvature, the next one the gradient, the last one the loss.
            total = np.zeros((width + 2, width))
            for cell in _cells(batches):
                low, high, weight = (cell[0].column(c)[0].as_py() for c in ("low", "high", "weight"))
                part, label = (np.concatenate([b.column(c).to_numpy() for b in cell]) for c in ("part", "label"))
                x = _take_features(cell, width)
                z = x @ weights
                for left, right in {(low, high), (high, low)}:
                    for value in np.unique(label)[1:]:
                        _add_pairs(total, weight, x, z, np.flatnonzero((label == value) & (part == left)),
                                   np.flatnonzero((label < value) & (part == right)))
                del x  # before the next cell is read
            yield pa.record_batch([pa.array(range(width + 2), pa.int32()), pa.array(total.tolist())],
                                  names=["row", "features"])
        parts = vector_sum(cells.mapInArrow(add_up, "row int, features array<double>"), by=["row"])
        sums = np.array([r["sum"] for r in parts.orderBy("row").collect()])
        return (sums[-1, 0] + penalty * weights @ weights, sums[width] + 2 * penalty * weights,
                sums[:width] + 2 * penalty * np.eye(width))
    try:
        return [0.0, *minimise(objective, width, penalty).tolist()]
    finally:
        cells.unpersist()
