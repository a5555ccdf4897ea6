"""Ranking documents within their query.

Two shapes of per-group ordering appear in every job:

* **top k per group** -- ``row_number`` over a window with a ``rank <= k``
  filter. Spark turns this into a window group limit that keeps only the first
  k rows of each group inside every task before the shuffle, so even a query
  holding a large share of all rows sends at most k rows per task.
* **full ranking** -- every row gets its 1-based position. A plain window puts
  each group into one task, which is fine for ordinary queries but not for a
  query holding a large share of the data. :func:`rank_within_groups`
  therefore ranks ordinary groups with a window and splits groups above a row
  threshold across range partitions, numbering rows inside each partition and
  adding the counts of the partitions before it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankframe.session import materialize

# Groups with more rows than this are ranked across several tasks.
DEFAULT_MAX_GROUP_ROWS = 200_000
# Above this many large groups their key list is joined rather than broadcast.
_BROADCAST_KEYS_LIMIT = 100_000


def _order_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc() if isinstance(c, str) else c for c in order]


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                    k: int, name: str = "rank") -> DataFrame:
    """Rows ranked ``1..k`` within each group (all rows of smaller groups)."""
    w = Window.partitionBy(*keys).orderBy(*_order_columns(order))
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= F.lit(int(k)))


def rank_within_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                       name: str = "rank",
                       max_group_rows: int = DEFAULT_MAX_GROUP_ROWS, as_type: str = "int") -> DataFrame:
    """Every row with its 1-based position in its group under ``order``.

    ``order`` must be a total order within a group (end it with a unique key)
    so that positions are reproducible. Groups larger than ``max_group_rows``
    are split across range partitions; their key list is bounded by
    ``rows / max_group_rows``. Groups of over two billion rows need ``as_type="long"``.
    """
    keys = list(keys)
    order_cols = _order_columns(order)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_group_rows"))
    hot = counts.where(F.col("_group_rows") > F.lit(int(max_group_rows)))
    hot_stats = hot.agg(F.count(F.lit(1)).alias("n"), F.sum("_group_rows").alias("rows")).first()
    n_hot, hot_rows = int(hot_stats["n"]), int(hot_stats["rows"] or 0)

    window = Window.partitionBy(*keys).orderBy(*order_cols)
    if n_hot == 0:
        return df.withColumn(name, F.row_number().over(window).cast(as_type))

    hot_keys = hot.select(*keys)
    if n_hot <= _BROADCAST_KEYS_LIMIT:
        hot_keys = F.broadcast(hot_keys)
    normal = df.join(hot_keys, keys, "left_anti") \
        .withColumn(name, F.row_number().over(window).cast(as_type))

    n_ranges = max(2, math.ceil(hot_rows / max_group_rows))
    sort_cols = [F.col(k).asc() for k in keys] + order_cols
    tagged = (df.join(hot_keys, keys, "left_semi")
              .repartitionByRange(n_ranges, *sort_cols)
              .sortWithinPartitions(*sort_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    # Range partitions are cut by a sample, so a second evaluation could cut elsewhere. Rows and
    # offsets therefore both come from one written table.
    tagged = materialize(tagged, "ranges")
    # One row per (range partition, group): bounded by ranges + large groups.
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_pid", *keys)
               .agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
               .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select("_pid", *keys, "_first", "_before"))
    # Offsets have one row per (range partition, large group): at most
    # n_ranges + n_hot rows, broadcast while that bound is small.
    if n_ranges + n_hot <= _BROADCAST_KEYS_LIMIT:
        offsets = F.broadcast(offsets)
    ranked_hot = (tagged.join(offsets, ["_pid", *keys])
                  .withColumn(name, (F.col("_before") + F.col("_mid") - F.col("_first")
                                     + F.lit(1)).cast(as_type))
                  .drop("_pid", "_mid", "_first", "_before"))
    return normal.unionByName(ranked_hot.select(*normal.columns))


def assign_doc_ids(rows: DataFrame, order: str = "line_id", query: str = "qid",
                   name: str = "doc_id", max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """Number each query's rows from 0 in ``order`` (source order for text lines)."""
    ranked = rank_within_groups(rows, [query], [order], "_pos", max_group_rows, "long")
    return ranked.withColumn(name, F.col("_pos") - 1).drop("_pos")


def direction_order(value: str, direction: str, tiebreak: str = "doc_id") -> list[Column]:
    """Order by ``value`` in ``direction`` ('asc' or 'desc'), ties to smaller ``tiebreak``."""
    if direction not in ("asc", "desc"):
        raise ValueError(f"direction must be 'asc' or 'desc', not {direction!r}")
    v = F.col(value).asc() if direction == "asc" else F.col(value).desc()
    return [v, F.col(tiebreak).asc()]


def rank_by_score(scores: DataFrame, direction: str = "desc",
                  max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """Number each query's documents by score per model, ties to the smaller doc_id."""
    return rank_within_groups(scores, ["qid", "model"], direction_order("score", direction),
                              "rank", max_group_rows) \
        .select("qid", "doc_id", "model", "score", "rank")


def ideal_ranking(docs: DataFrame, direction: str = "desc",
                  max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """Number each query's documents by label, ties to the smaller doc_id."""
    return rank_within_groups(docs.select("qid", "doc_id", "label"), ["qid"],
                              direction_order("label", direction), "rank", max_group_rows) \
        .select("qid", "doc_id", "label", "rank")


def sort_by_query(df: DataFrame, qid: str = "qid") -> DataFrame:
    """Sort rows globally by numeric query id (text ids are cast first)."""
    return df.orderBy(F.col(qid).cast("long"))
