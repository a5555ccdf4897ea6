"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rankframe.session import discard, materialize


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a task's links by one from each node to the smallest that these links let it reach."""
    links = [np.stack([column.to_numpy() for column in batch.columns]) for batch in batches]
    if not links:
        return
    ids, at = np.unique(np.concatenate(links, axis=1), return_inverse=True)
    left, right = at.reshape(2, -1)
    least = np.arange(len(ids))
    while (least[left] != least[right]).any():
        low = np.minimum(least[left], least[right])
        for side in (left, right):
            np.minimum.at(least, least[side], low)
        while (least[least] != least).any():
            least = least[least]
    moved = np.flatnonzero(least != np.arange(len(ids)))
    yield pa.record_batch([pa.array(ids[moved]), pa.array(ids[least[moved]])], names=["node", "root"])


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: ``node``, ``root``.

    ``links`` has two columns of ids; its direction, repeats and loops do not matter, nulls are left out.
    Every task first replaces its own links by stars around their smallest nodes, so that no node keeps more
    links than there are tasks. Then each link moves on to the smallest node that its end is linked to, and
    the links of a node meet in one task, which makes stars of them again. This ends when nothing changes,
    after a number of steps that grows with the logarithm of the longest path. Each step is written and read again.
    """
    schema = "node long, root long"
    links = links.toDF("node", "root").where("node <> root")
    links = materialize(links.mapInArrow(_stars, schema), "links")
    state = None
    while True:
        onward = links.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("next"))
        moved = links.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        following = materialize(moved.repartition("node").mapInArrow(_stars, schema), "links")
        discard(links)
        links = following
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return links
        state = now
